"""The words of a batch of texts, each distinct word held once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.llm.frames import batch_slices


class WordBatch:
    """Texts split at ASCII white space.

    ``distinct`` holds the different words; ``word`` says for every word of the
    texts, in order, which of them it is, and ``text`` which text it stands in.
    """

    def __init__(self, texts: pa.Array):
        self.texts = pc.fill_null(texts, "")
        lists = pc.ascii_split_whitespace(self.texts)
        coded = lists.flatten().dictionary_encode()
        self.distinct = coded.dictionary
        word = coded.indices.to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
        # White space at an end of a text leaves an empty word there.
        full = pc.not_equal(self.distinct, "").to_numpy(zero_copy_only=False)
        if not full.all():
            word, text = word[full[word]], text[full[word]]
        self.word, self.text = word, text

    @cached_property
    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.texts))

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given a value for each distinct word."""
        return np.bincount(self.text, weights=per_word[self.word], minlength=len(self.texts))


def word_batches(texts: pa.Array) -> Iterator[WordBatch]:
    """The texts in order, in batches of bounded size."""
    return (WordBatch(part) for part in batch_slices(texts))


def class_sample(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``label``; all rows where there are fewer.

    Rows are chosen by their hash, so the same table gives the same sample.
    """
    # One row per class.
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = F.lit(False)
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30))
    for value, count in counts:
        chosen |= (F.col(label) == F.lit(value)) & (place < int((1 << 30) * min(1.0, per_class / count)))
    return rows.where(chosen)
