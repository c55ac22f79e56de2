"""Stretches of text that repeat themselves word by word, however long the repeated part is.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that holds at least two periods and can't be made longer.  All runs of a
text are found through a dictionary of basic factors: every stretch of 1, 2, 4,
8, ... words gets a number, equal stretches the same one.

Let a run start at ``s``, and let ``size`` be the largest power of two up to its
period.  Then the factor of ``size`` words at ``s`` returns one period later,
within twice its length.  Occurrences of a factor that lie close together form
arithmetic progressions, and in at least one of the two progressions that hold
``s`` and its return, that occurrence comes first: otherwise the run would start
earlier.  So the first occurrence of each progression, paired with those of its
few neighbours, proposes every period.  A proposal is kept if the run really starts there,
and the numbers of the factors tell how far it goes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from arledger.llm.words import WordBatch, word_batches

REPEATS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def periodic_runs(words: np.ndarray, least: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``least`` words, by start, then period.

    Equal numbers in ``words`` stand for equal words.  Texts can be put after
    each other if they share no number; then no run crosses a border.
    """
    factors, places, periods, size = [], [], [], 1
    alive, keys = np.arange(len(words)), words
    while len(alive):
        order = np.argsort(keys, kind="stable")
        position, keys = alive[order], keys[order]
        fresh = np.append(True, keys[1:] != keys[:-1])
        shared = ~(fresh & np.append(fresh[1:], True))
        position, number = position[shared], np.cumsum(fresh)[shared]
        # Factors that occur once are alike to no other: -1.
        names = np.full(len(words), -1)
        names[position] = number
        factors.append(names)
        for place, period in _proposals(position, number, size):
            starts = (place == 0) | (words[place - 1] != words[place + period - 1])
            places.append(place[starts])
            periods.append(period[starts])
        alive = np.sort(position)
        alive = alive[alive + size < len(words)]
        alive = alive[names[alive + size] >= 0]
        keys = names[alive] * (len(words) + 1) + names[alive + size]
        size *= 2
    if not places:
        return (np.zeros(0, np.int64),) * 3
    start, period = np.concatenate(places), np.concatenate(periods)
    length = period + _common_length(factors, start, start + period)
    whole = length >= np.maximum(2 * period, least)
    start, length, period = start[whole], length[whole], period[whole]
    # A multiple of the period has the same stretch; the smallest one comes first.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _proposals(position: np.ndarray, number: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places and periods from ``size`` to twice ``size`` that occurrences of equal factors propose.

    Occurrences at most half a factor apart are one progression, so at most three more begin within twice ``size``.
    """
    if not len(position):
        return []
    begins = np.append(True, (number[1:] != number[:-1]) | (2 * (position[1:] - position[:-1]) > size))
    progression = np.cumsum(begins) - 1
    first, of = position[begins], number[begins]
    found = []
    for hop in (1, 2, 3):
        for other in (progression + hop, progression - hop):
            near = (other >= 0) & (other < len(first))
            near[near] = of[other[near]] == number[near]
            here, there = position[near], first[other[near]]
            place, period = np.minimum(here, there), np.abs(there - here)
            fits = (period >= size) & (period < 2 * size)
            found.append((place[fits], period[fits]))
    return found


def _common_length(factors: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words from ``left`` on equal those from ``right`` on."""
    length, count = np.zeros(len(left), np.int64), len(factors[0])
    for level in reversed(range(len(factors))):
        inside = np.flatnonzero(right + length < count)
        here = factors[level][left[inside] + length[inside]]
        equal = (here >= 0) & (here == factors[level][right[inside] + length[inside]])
        length[inside[equal]] += 1 << level
    return length


def _repeats(batch: WordBatch, least: int) -> pa.StructArray:
    first = np.append(0, np.cumsum(batch.counts))
    words = batch.text.astype(np.int64) * (len(batch.distinct) + 1) + batch.word
    start, length, period = periodic_runs(words, least)
    text = batch.text[start]
    # Words after the first period of a run say nothing new.
    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    kept = np.cumsum(change)[: len(words)] == 0
    left = batch.distinct.take(pa.array(batch.word[kept]))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(_borders(batch.text[kept], len(first) - 1), left), " ")
    runs = pa.StructArray.from_arrays(
        [pa.array(start - first[text], pa.int64()), pa.array(length, pa.int64()), pa.array(period, pa.int64())], ["start", "length", "period"]
    )
    lists = pa.ListArray.from_arrays(_borders(text, len(first) - 1), runs)
    return pa.StructArray.from_arrays([pa.array(batch.counts, pa.int64()), lists, collapsed], ["n_words", "runs", "collapsed"])


def _borders(text: np.ndarray, texts: int) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=texts))), pa.int32())


def repeats_of(text: Column, least_words: int = 12) -> Column:
    """Struct ``n_words, runs, collapsed`` of each whole text.

    Words are what ASCII white space separates.  ``runs`` holds the start (a
    word number from 0), length and smallest period of every run of at least
    ``least_words`` words.  ``collapsed`` is the text with one space between
    words, in which each run keeps its first period only.  A null text and one
    without words have no runs and an empty ``collapsed``.
    """

    @F.arrow_udf(REPEATS)
    def read(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_repeats(batch, least_words) for batch in word_batches(texts)] or [_repeats(WordBatch(texts), least_words)])

    return read.asNondeterministic()(text)
