"""Token ids of whole texts, worked out once per distinct word where that gives the same ids."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from arledger.llm.frames import batch_slices

#: Words whose ids a Python worker remembers between batches.
REMEMBERED_WORDS = 300_000
#: Words given to the tokenizer in one call; its results take about a kilobyte each.
ENCODED_AT_ONCE = 1 << 12
#: Words that show whether the model alone gives a plain word's ids, and the marks that are split off.
PROBES = ["It", "naïve", "ÉCOLE", ".", ","]
#: Byte-level models write every byte as a visible sign: itself if it is one, else the next free one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - _VISIBLE))}
_loaded: dict[int, tuple[Tokenizer, bool, dict[str, bytes]]] = {}


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content; tasks get this text, so executors need no copy of the file.

    ``path`` is the file; without it, the file ``name`` in the folder TOKENIZER_DIR is read.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _tokenizer(content: str) -> tuple[Tokenizer, bool, dict[str, bytes]]:
    key = hash(content)
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(content)
        _loaded[key] = tokenizer, _words_stand_alone(tokenizer), {}
    return _loaded[key]


def _words_stand_alone(tokenizer: Tokenizer) -> bool:
    """Whether white space only separates words: then a text's ids are those of its words."""

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return ids(" It's\n\tso,  so. 12 ") == ids("It's") + ids("so") + ids(",") + ids("so") + ids(".") + ids("12")


def id_type(content: str, *more: int) -> np.dtype:
    """The smallest unsigned type that holds all of the tokenizer's ids and some more ids."""
    return np.dtype("<u2" if max(_tokenizer(content)[0].get_vocab_size(), *more) < 1 << 16 else "<u4")


def encoded(content: str, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts in order: the number of ids of each text, and all ids in a row."""
    tokenizer, by_word, known = _tokenizer(content)
    for part in batch_slices(pc.fill_null(texts, "")):
        if not by_word:
            ids = [e.ids for e in tokenizer.encode_batch(part.to_pylist(), add_special_tokens=False)]
            yield np.array([len(i) for i in ids], np.int64), np.array([x for i in ids for x in i], np.uint32)
            continue
        words = pc.ascii_split_whitespace(part)
        distinct = words.flatten().dictionary_encode()
        per_word = _word_ids(tokenizer, known, distinct.dictionary.to_pylist())
        sizes = np.fromiter(map(len, per_word), np.int32, len(per_word)) // 4
        starts, flat = np.cumsum(sizes, dtype=np.int32) - sizes, np.frombuffer(b"".join(per_word), np.uint32)
        place = distinct.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[place]
        ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
        ids = flat[np.repeat(starts[place] - ends[:-1], lengths) + np.arange(ends[-1], dtype=np.int32)]
        offsets = words.offsets.to_numpy()
        yield np.diff(ends[offsets - offsets[0]]).astype(np.int64), ids


def ended_ids(content: str, texts: pa.Array, end_id: int) -> Iterator[pa.Array]:
    """For slices of the texts in order: the ids of each text and the end mark, in bytes of :func:`id_type`."""
    kind = id_type(content, end_id)
    for counts, ids in encoded(content, texts):
        ends = np.cumsum(counts + 1)
        whole = np.full(ends[-1], end_id, kind)
        inside = np.ones(len(whole), bool)
        inside[ends - 1] = False
        whole[inside] = ids
        borders = pa.py_buffer(np.append(0, ends * kind.itemsize).astype(np.int32))
        yield pa.Array.from_buffers(pa.binary(), len(ends), [None, borders, pa.py_buffer(whole)])


def _plain(word: str) -> bool:
    """Whether a word has only Latin letters, each with one lower-case form of one letter."""
    return word.isalpha() and max(word) < "\u0250" and word.lower().isalpha()


def _plain_ids(tokenizer: Tokenizer, word: str) -> bytes:
    """Ids of a plain word, straight from the model: lower case and byte signs are all that comes before it."""
    text = word.lower()
    if not text.isascii():
        text = text.encode().decode("latin-1").translate(BYTE_SIGNS)
    return array("I", [token.id for token in tokenizer.model.tokenize(text)]).tobytes()


def _whole_ids(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    for some in (words[i : i + ENCODED_AT_ONCE] for i in range(0, len(words), ENCODED_AT_ONCE)):
        for encoding in tokenizer.encode_batch_fast(some, add_special_tokens=False):
            yield array("I", encoding.ids).tobytes()


def _word_ids(tokenizer: Tokenizer, known: dict[str, bytes], words: list[str]) -> list[bytes]:
    """Ids of each word.  A full stop or comma after a plain word is a token of its own."""
    if not known:
        known.update(zip(PROBES, _whole_ids(tokenizer, PROBES)))
    model_alone = all(_plain_ids(tokenizer, word) == known.get(word) for word in PROBES if _plain(word))
    ids = list(map(known.get, words))
    fresh = [place for place, found in enumerate(ids) if found is None]
    others = []
    for place in fresh:
        word = words[place]
        mark = word[-1:] if word[-1:] in (".", ",") else ""
        base = word[: len(word) - len(mark)]
        if model_alone and _plain(base):
            ids[place] = _plain_ids(tokenizer, base) + (known[mark] if mark else b"")
        else:
            others.append(place)
    for place, found in zip(others, _whole_ids(tokenizer, [words[place] for place in others])):
        ids[place] = found
    for place in fresh[: max(0, REMEMBERED_WORDS - len(known))]:
        known[words[place]] = ids[place]
    return ids
