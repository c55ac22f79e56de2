"""Language of a text, from a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word forwards and backwards and gives every
byte position a probability for each language.  A document's probabilities are
the mean over all its positions.  Since a sequence is a word, a word that
occurs many times in a batch is read once and counted as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.training import Adam, sigmoid
from arledger.llm.words import class_sample, word_batches

UNKNOWN = "und"
#: Words of more bytes are read in pieces of this length.
LONGEST = 24
#: Byte sequences that are read side by side.
ROWS = 1024


def gru_forward(inputs: np.ndarray, mask: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """States after every step, and what the way back needs.

    ``inputs`` is (steps, rows, 3 x units): reset gate, update gate, candidate.
    Where ``mask`` is 0, a row keeps its state.
    """
    units = len(recurrent)
    state, states, kept = np.zeros((inputs.shape[1], units), np.float32), [], []
    for x, on in zip(inputs, mask):
        inner = state @ recurrent
        gates = sigmoid(x[:, : 2 * units] + inner[:, : 2 * units])
        reset, update = gates[:, :units], gates[:, units:]
        candidate = np.tanh(x[:, 2 * units :] + reset * inner[:, 2 * units :])
        kept.append((state, reset, update, candidate, inner[:, 2 * units :]))
        state = np.where(on[:, None], update * state + (1 - update) * candidate, state)
        states.append(state)
    return np.stack(states), kept


def gru_backward(wanted: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights, given those of all states."""
    grad_inputs = np.zeros((*wanted.shape[:2], recurrent.shape[1]), np.float32)
    grad_recurrent, carried = np.zeros_like(recurrent), np.zeros_like(wanted[0])
    for step in reversed(range(len(wanted))):
        before, reset, update, candidate, inner = kept[step]
        total, on = carried + wanted[step], mask[step][:, None]
        here = total * on
        to_candidate = here * (1 - update) * (1 - candidate**2)
        to_reset = to_candidate * inner * reset * (1 - reset)
        to_update = here * (before - candidate) * update * (1 - update)
        grad_inputs[step] = np.hstack([to_reset, to_update, to_candidate])
        to_inner = np.hstack([to_reset, to_update, to_candidate * reset])
        grad_recurrent += before.T @ to_inner
        carried = total * (1 - on) + here * update + to_inner @ recurrent.T
    return grad_inputs, grad_recurrent


@dataclass
class LanguageModel:
    """``weights``: byte inputs and recurrent weights of both directions, then the output layer."""

    languages: list[str]
    weights: list[np.ndarray]

    def positions(self, codes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability of each language at every position: (steps, rows, languages)."""
        return self._run(codes, mask)[0]

    def _run(self, codes: np.ndarray, mask: np.ndarray) -> tuple:
        ahead_in, ahead, back_in, back, out, bias = self.weights
        first, first_kept = gru_forward(ahead_in[codes], mask, ahead)
        second, second_kept = gru_forward(back_in[codes[::-1]], mask[::-1], back)
        states = np.concatenate([first, second[::-1]], axis=2)
        scores = states @ out + bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states, first_kept, second_kept

    def gradients(self, codes: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Loss over all positions and its gradients, by backpropagation through time."""
        _, ahead, _, back, out, _ = self.weights
        found, states, first_kept, second_kept = self._run(codes, mask)
        rows, total = np.arange(codes.shape[1]), mask.sum()
        loss = -(np.log(found[:, rows, wanted] + 1e-9) * mask).sum() / total
        delta = found.copy()
        delta[:, rows, wanted] -= 1
        delta *= mask[:, :, None] / total
        to_states = delta @ out.T
        units = len(ahead)
        grads = []
        for wanted_states, order, recurrent, kept in (
            (to_states[:, :, :units], slice(None), ahead, first_kept),
            (to_states[:, :, units:], slice(None, None, -1), back, second_kept),
        ):
            inputs, grad = gru_backward(wanted_states[order], mask[order], recurrent, kept)
            is_byte = np.eye(256, dtype=np.float32)[codes[order].ravel()]
            grads += [is_byte.T @ inputs.reshape(-1, inputs.shape[2]), grad]
        flat = delta.reshape(-1, delta.shape[2])
        return float(loss), [*grads, states.reshape(-1, 2 * units).T @ flat, flat.sum(axis=0)]


def byte_sequences(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of the words in blocks of similar length: ``codes, mask, word``, steps first."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(words.to_pylist()).encode() + b"\0" * LONGEST, np.uint8)
    pieces = -(-sizes // LONGEST)
    word = np.repeat(np.arange(len(words)), pieces)
    inside = (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * LONGEST
    start, length = (np.cumsum(sizes) - sizes)[word] + inside, np.minimum(sizes[word] - inside, LONGEST)
    order = np.argsort(length, kind="stable")
    for rows in (order[i : i + ROWS] for i in range(0, len(order), ROWS)):
        steps = np.arange(length[rows].max())[:, None]
        yield data[start[rows] + steps], (steps < length[rows]).astype(np.float32), word[rows]


def train_language_model(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = 600,
    words_per_text: int = 60,
    units: int = 16,
    steps: int = 300,
    seed: int = 7,
) -> LanguageModel:
    """Fit the network on a bounded sample: some texts of each language, some words of each text.

    Rows without a text or a language teach nothing.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = np.random.default_rng(seed)
            for text, language in zip(batch.column(0), batch.column(1)):
                words = [w for w in text.as_py().lower().split() if any(c.isalpha() for c in w)]
                if len(words) > words_per_text:
                    words = [words[i] for i in chance.integers(0, len(words), words_per_text)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array([language.as_py()] * len(words), pa.string())], ["word", "language"]
                )

    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).where("text IS NOT NULL")
    sample = class_sample(rows, "language", texts_per_language).mapInArrow(pick, "word string, language string").toPandas()
    sample = sample.sort_values(["language", "word"]).reset_index(drop=True)
    languages = sorted(sample["language"].unique())
    chance = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return (chance.standard_normal(shape) * 0.2).astype(np.float32)

    inputs, outputs = 3 * units, len(languages)
    weights = [start(256, inputs), start(units, inputs), start(256, inputs), start(units, inputs), start(2 * units, outputs), start(outputs)]
    model = LanguageModel(languages, weights)
    if outputs < 2:
        return model
    wanted = np.searchsorted(languages, sample["language"])
    of_language = [np.flatnonzero(wanted == i) for i in range(outputs)]
    adam = Adam(weights, steps)
    for _ in range(steps):
        rows = np.concatenate([chance.choice(known, 384 // outputs + 1) for known in of_language])
        for codes, mask, word in byte_sequences(pa.array(sample["word"].to_numpy()[rows])):
            adam.update(model.gradients(codes, mask, wanted[rows][word])[1])
    return model


def text_languages(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Most probable language of each text, and its probability."""
    names, scores = [], [np.zeros(0)]
    for batch in word_batches(pc.utf8_lower(texts)):
        lettered = np.flatnonzero(pc.match_substring_regex(batch.distinct, r"\p{L}").to_numpy(zero_copy_only=False))
        sums = np.zeros((len(batch.distinct), len(model.languages)))
        sizes = np.zeros(len(batch.distinct))
        for codes, mask, word in byte_sequences(batch.distinct.take(pa.array(lettered))):
            found = (model.positions(codes, mask) * mask[:, :, None]).sum(axis=0)
            np.add.at(sums, lettered[word], found)
            np.add.at(sizes, lettered[word], mask.sum(axis=0))
        positions = batch.total(sizes)
        pooled = np.stack([batch.total(column) for column in sums.T], axis=1) / np.maximum(positions, 1)[:, None]
        names += [model.languages[i] if n else UNKNOWN for i, n in zip(pooled.argmax(axis=1), positions)]
        scores.append(np.clip(pooled.max(axis=1), 0, 1))
    return names, np.concatenate(scores)


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct ``lang, score`` for each whole text.

    A text that is null or has no letters gives ``und`` with score 0.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        if not model.languages:
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        else:
            names, scores = text_languages(model, texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict.asNondeterministic()(text)
