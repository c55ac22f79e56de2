"""Quality of documents: plain counts, and a classifier on hashed word and character n-grams.

The classifier is a logistic regression trained on labelled documents.  Its
features are a document's words and their character trigrams, hashed into
fixed tables.  Every word adds the weight of its own hash and the mean weight
of its trigrams; the mean over all words is the document's score.  A second,
two-parameter regression on rows kept back from training turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.training import sigmoid
from arledger.llm.words import WordBatch, class_sample, word_batches

HASH_BITS = 18
SIZE = 1 << HASH_BITS
ODD = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _slots(numbers: np.ndarray) -> np.ndarray:
    return ((numbers.astype(np.uint64) * ODD) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each word; then slot and word of each of their byte trigrams.

    A trigram may take in the space on either side of the word.  Trigrams use a
    table of their own, after that of the words.
    """
    data = np.frombuffer((" " + " ".join(words.to_pylist()) + " ").encode(), np.uint8).astype(np.uint64)
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    grams = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    owner = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner] - 1
    # A word's hash adds its mixed trigrams, each weighed by its place.
    mixed = (grams[at] + ODD) * ((at - starts[owner] + 2).astype(np.uint64) * np.uint64(2) + np.uint64(1)) * ODD
    mixed ^= mixed >> np.uint64(29)
    whole = np.zeros(len(words), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        whole[full] = np.add.reduceat(mixed, (np.cumsum(sizes) - sizes)[full])
    return _slots(whole), _slots(grams[at]) + SIZE, owner


@dataclass
class QualityModel:
    """``weights`` of all slots; ``scale`` and ``shift`` turn a score into log odds."""

    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def probabilities(self, batch: WordBatch) -> np.ndarray:
        """Probability that each text is good; texts without words get that of score zero."""
        slots, grams, owner = word_features(batch.distinct)
        sizes = np.maximum(np.bincount(owner, minlength=len(slots)), 1)
        per_word = self.weights[slots] + np.bincount(owner, self.weights[grams], len(slots)) / sizes
        return sigmoid(self.scale * batch.total(per_word) / np.maximum(batch.counts, 1) + self.shift)


def _vector(batch: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Used slots of a single text and their shares."""
    slots, grams, owner = word_features(batch.distinct)
    times = np.bincount(batch.word, minlength=len(slots)) / max(len(batch.word), 1)
    sizes = np.maximum(np.bincount(owner, minlength=len(slots)), 1)
    total = np.bincount(np.concatenate([slots, grams]), np.concatenate([times, (times / sizes)[owner]]), 2 * SIZE)
    used = np.flatnonzero(total)
    return used, total[used]


def train_quality_model(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "quality",
    texts_per_class: int = 1500,
    rounds: int = 150,
) -> QualityModel:
    """Fit the classifier on a bounded sample of labelled texts (1 good, 0 bad), the same of both.

    A fifth of the sample is kept back for the probabilities.  With one class
    only, every text gets that class's side of one half.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                slots, shares = _vector(WordBatch(batch.column(0)[row : row + 1]))
                columns = [pa.array([slots], pa.list_(pa.int64())), pa.array([shares], pa.list_(pa.float64())), batch.column(1)[row : row + 1]]
                yield pa.RecordBatch.from_arrays(columns, ["slots", "shares", "label"])

    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
    sample = class_sample(rows.where("text IS NOT NULL"), "label", texts_per_class)
    sample = sample.mapInArrow(vectors, "slots array<long>, shares array<double>, label int").toPandas()
    # Tasks hand rows over in any order; the same sample is to give the same model.
    order = sorted(range(len(sample)), key=lambda row: hash(tuple(sample["shares"][row])))
    return _fit(sample.iloc[order], rounds)


def _fit(sample: pd.DataFrame, rounds: int) -> QualityModel:
    weights = np.zeros(2 * SIZE)
    labels = sample["label"].to_numpy(float)
    if len(set(labels)) < 2:
        return QualityModel(weights, shift=float(labels[0] * 2 - 1) if len(labels) else 0.0)
    kept_back = np.arange(len(sample)) % 5 == 0
    row = np.repeat(np.arange(len(sample)), sample["slots"].map(len))
    slot, share = np.concatenate(sample["slots"].to_numpy()), np.concatenate(sample["shares"].to_numpy())
    learnt = ~kept_back[row]
    row_l, slot_l, share_l = row[learnt], slot[learnt], share[learnt]
    squares, total = np.full(2 * SIZE, 1e-8), (~kept_back).sum()
    for _ in range(rounds):
        scores = np.bincount(row_l, weights[slot_l] * share_l, len(sample))
        wrong = (sigmoid(scores) - labels) * ~kept_back / total
        slope = np.bincount(slot_l, wrong[row_l] * share_l, 2 * SIZE) + 1e-7 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    scores = np.bincount(row, weights[slot] * share, len(sample))[kept_back]
    return QualityModel(weights, *_calibrated(scores, labels[kept_back]))


def _calibrated(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make scores the log odds of the labels, by Newton's method.

    Labels are drawn in a little, as if each class had one more row on the other side.
    """
    good = labels.sum()
    wanted = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    inputs, found = np.stack([scores, np.ones_like(scores)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(inputs @ found)
        slope = inputs.T @ (p - wanted) + 1e-3 * found
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        found = found - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(found[0]), float(found[1])


def text_counts(batch: WordBatch) -> list[np.ndarray]:
    """For each text: words, code points in words, symbols, repeated lines, words in repeated windows."""
    chars = pc.utf8_length(batch.distinct).to_numpy(zero_copy_only=False)
    symbols = pc.count_substring_regex(batch.distinct, r"[#*$%&|<>]").to_numpy(zero_copy_only=False)
    return [batch.counts, batch.total(chars), batch.total(symbols), _repeated_lines(batch.texts), _repeated_words(batch)]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lists = pc.split_pattern(texts, "\n")
    coded = lists.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    line = coded.indices.to_numpy(zero_copy_only=False)
    line, text = line[worded[line]].astype(np.int64), text[worded[line]]
    _, first = np.unique(text * max(len(worded), 1) + line, return_index=True)
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def _repeated_words(batch: WordBatch) -> np.ndarray:
    """Words that stand in a three-word window found more than once in their text."""
    word, text = batch.word.astype(np.uint64), batch.text
    if len(word) < 3:
        return np.zeros(len(batch.texts), np.int64)
    a, b, c = word[:-2], word[1:-1], word[2:]
    code = ((a * ODD ^ b) * ODD ^ c) * ODD ^ text[:-2].astype(np.uint64)
    code = (code * ODD)[inside] if not (inside := text[:-2] == text[2:]).all() else code * ODD
    at = np.flatnonzero(inside)
    order = np.argsort(code)
    left, right = at[order[:-1]], at[order[1:]]
    same = (code[order[:-1]] == code[order[1:]]) & (text[left] == text[right])
    for ahead in range(3):
        same &= word[left + ahead] == word[right + ahead]
    starts = np.concatenate([left[same], right[same]])
    covered = np.zeros(len(word), bool)
    for ahead in range(3):
        covered[starts + ahead] = True
    return np.bincount(text[covered], minlength=len(batch.texts))


def quality_of(model: QualityModel, text: Column) -> Column:
    """Struct of the counts and ``p_good``, the probability that the whole text is good.

    A null text counts as one without words.
    """

    @F.arrow_udf(f"{COUNTS}, p_good double")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [[*text_counts(batch), model.probabilities(batch)] for batch in word_batches(texts)]
        columns = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0)] * 6
        kinds = [np.int64] * 5 + [np.float64]
        names = [field.split()[0] for field in f"{COUNTS}, p_good".split(", ")]
        return pa.StructArray.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds)], names)

    return judge.asNondeterministic()(text)


def judge_documents(documents: DataFrame, model: QualityModel, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """``documents`` with the struct ``quality``, and ``base_failed`` and ``kept``.

    A document fails the base rule with fewer than 50 words, or if over half of
    its words stand in repeated three-word windows.  The others are kept if they
    are good with a probability of at least ``threshold``.
    """
    judged = documents.withColumn("quality", quality_of(model, F.col(text_column)))
    failed = (F.col("quality.n_words") < 50) | (100 * F.col("quality.n_repeat_words") > 50 * F.col("quality.n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality.p_good") >= threshold)
    )
