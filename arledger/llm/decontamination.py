"""Benchmark items that stand in documents, exactly or with a few edits.

An item of n characters may differ in a tenth of them.  It is split into one
piece more than it may have edits, so at least one piece of any occurrence is
intact.  One automaton finds all pieces in a single pass over a text.  Around a
hit, the piece is joined to its neighbour, both to theirs, and so on up to the
whole item; each time Myers' bit-parallel distance must stay below the number
of pieces joined.  An occurrence always has one path to the top that passes, and
a chance hit ends at the first or second step.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.frames import free_name

LEAKS = "array<struct<item_id:bigint,edits:int,start:int,stop:int>>"
_between_words = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower case, with one space for everything between words."""
    return _between_words.sub(" ", text.lower()).strip()


def _plain_places(text: str) -> np.ndarray:
    """For each character of ``plain(text)``, its place in the text."""
    lower = text.lower()
    origin = np.arange(len(lower))
    if len(lower) != len(text):
        origin = np.repeat(np.arange(len(text)), [len(c.lower()) for c in text])
    places, words = [], re.compile(r"[^\W_]+")
    for word in words.finditer(lower):
        if places:
            places.append(word.start() - 1)
        places.extend(range(*word.span()))
    return origin[np.array(places, np.int64)]


def closest(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Fewest edits between a pattern and any part of the text, and where that part ends.

    ``masks`` has a bit for each place of each character in the pattern.
    """
    top, full = 1 << length - 1, (1 << length) - 1
    more, less, edits = full, 0, length
    best, end = length, 0
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | less
        across = (((equal & more) + more) ^ more) | equal
        up, down = less | ~(across | more), more & across
        if up & top:
            edits += 1
        elif down & top:
            edits -= 1
        up, down = up << 1, down << 1
        more, less = (down | ~(vertical | up)) & full, up & vertical & full
        if edits < best:
            best, end = edits, at
    return best, end


def character_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for place, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << place
    return masks


@dataclass
class Node:
    """Joined pieces of an item: its characters from ``start`` to ``stop``."""

    item: int
    start: int
    stop: int
    edits: int
    parent: int
    masks: dict[str, int]


class ItemIndex:
    """All pieces of some items, and the nodes that join them."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, least_chars: int):
        self.nodes: list[Node] = []
        self.texts: list[tuple[int, str]] = []
        self.least_chars = least_chars
        pieces: dict[str, list[int]] = {}
        for item_id, text in items:
            text = plain(text)
            if text:
                self.texts.append((item_id, text))
                edits = int(len(text) * edit_share) if len(text) >= least_chars else 0
                cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
                self._split(len(self.texts) - 1, text, cuts, -1, pieces)
        self.automaton = ahocorasick.Automaton()
        for piece, nodes in pieces.items():
            self.automaton.add_word(piece, (len(piece), nodes))
        self.automaton.make_automaton()

    def _split(self, item: int, text: str, cuts: list[int], parent: int, pieces: dict[str, list[int]]) -> None:
        part = text[cuts[0] : cuts[-1]]
        self.nodes.append(Node(item, cuts[0], cuts[-1], len(cuts) - 2, parent, character_masks(part)))
        here = len(self.nodes) - 1
        if len(cuts) == 2:
            pieces.setdefault(part, []).append(here)
            return
        middle = len(cuts) // 2
        self._split(item, text, cuts[: middle + 1], here, pieces)
        self._split(item, text, cuts[middle:], here, pieces)

    def leaks(self, text: str) -> list[dict]:
        """For each item found, its occurrence with the fewest edits (the first of equals)."""
        if not self.texts:
            return []
        text, raw = plain(text), text
        found: dict[int, tuple[int, int]] = {}
        seen: set[tuple[int, int]] = set()
        for last, (length, leaves) in self.automaton.iter(text):
            inside_word = text[last + 1 : last + 2].strip() or text[max(0, last - length) : last + 1 - length].strip()
            for leaf in leaves:
                if inside_word and len(self.texts[self.nodes[leaf].item][1]) < self.least_chars:
                    continue
                # Where the item would begin without edits.
                origin = last + 1 - length - self.nodes[leaf].start
                node, edits, end = leaf, 0, last + 1
                while edits <= self.nodes[node].edits:
                    at = self.nodes[node]
                    if at.parent < 0:
                        found[at.item] = min(found.get(at.item, (edits, end)), (edits, end))
                        break
                    node = at.parent
                    if (node, origin) in seen:
                        break
                    seen.add((node, origin))
                    at = self.nodes[node]
                    begin = max(0, origin + at.start - at.edits)
                    edits, end = closest(at.masks, at.stop - at.start, text[begin : max(0, origin + at.stop + at.edits)])
                    end += begin
        return self._placed(raw, text, found) if found else []

    def _placed(self, raw: str, text: str, found: dict[int, tuple[int, int]]) -> list[dict]:
        places, leaks = _plain_places(raw), []
        for item, (edits, end) in found.items():
            item_id, wanted = self.texts[item]
            # Read backwards from its end, the occurrence stops where it begins.
            before = text[max(0, end - len(wanted) - edits) : end][::-1]
            start = end - closest(character_masks(wanted[::-1]), len(wanted), before)[1]
            leaks.append({"item_id": item_id, "edits": edits, "start": int(places[start]), "stop": int(places[end - 1]) + 1})
        return sorted(leaks, key=lambda leak: leak["item_id"])


def benchmark_blocks(
    benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text", most_bytes: int = 1 << 25
) -> list[list[tuple[int, str]]]:
    """The items in lists of about ``most_bytes`` of text each; items without id or text are left out."""
    items = benchmark.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    items = items.where("id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // most_bytes)
    block = F.pmod(F.xxhash64("id", "text"), F.lit(max(blocks, 1)))
    return [sorted(map(tuple, items.where(block == i).distinct().collect())) for i in range(blocks)]


def leaks_in(text: Column, items: list[tuple[int, str]], edit_share: float = 0.1, least_chars: int = 30) -> Column:
    """Array of the items that stand in a text: ``item_id, edits, start, stop``.

    ``start`` and ``stop`` are character places in the whole text.  Case and
    everything between words are the same to the comparison.  Items of fewer than
    ``least_chars`` characters count only where all their words stand unchanged.
    Items without letters and digits say nothing.  A null or empty text holds no item.
    """
    built: list[ItemIndex] = []

    @F.arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(ItemIndex(items, edit_share, least_chars))
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
        return pa.array([built[0].leaks(text.as_py() or "") for text in texts], kind)

    return find.asNondeterministic()(text)


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """A row per document and benchmark item that it holds: the id, ``item_id, edits, start, stop``.

    The benchmark is taken in blocks of bounded size, each held against all
    documents.  Repeated documents and items are reported as often as documents
    repeat.  Without items, the result is empty.
    """
    found = None
    for items in benchmark_blocks(benchmark) or [[]]:
        leaks = documents.select(F.col(id_column), leaks_in(F.col(text_column), items).alias("leaks"))
        rows = leaks.select(id_column, F.inline("leaks"))
        found = rows if found is None else found.union(rows)
    return found


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for items in benchmark_blocks(benchmark):
        leaks = free_name(documents, "leaks")
        documents = documents.withColumn(leaks, leaks_in(F.col(text_column), items)).where(F.size(leaks) == 0).drop(leaks)
    return documents
