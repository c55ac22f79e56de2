"""Periodic runs against a search through every period."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from arledger.llm.periodic_runs import periodic_runs, repeats_of
from arledger.llm.queries import run_digests


def plain_runs(words, least=2):
    """Start, length and smallest period of every run."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_of(texts):
    """Runs of many texts at once; numbers of different texts differ."""
    offsets = np.cumsum([0, *map(len, texts)])
    words = np.array([10 * i + word for i, text in enumerate(texts) for word in text], np.int64)
    found = [[] for _ in texts]
    for start, length, period in zip(*map(np.ndarray.tolist, periodic_runs(words))):
        text = int(np.searchsorted(offsets, start, "right")) - 1
        found[text].append((start - int(offsets[text]), length, period))
    return found


def test_all_short_texts():
    for letters, longest in ((2, 14), (3, 8)):
        texts = [text for size in range(1, longest + 1) for text in itertools.product(range(letters), repeat=size)]
        assert runs_of(texts) == [plain_runs(text) for text in texts]


def test_nested_repeats():
    chance, texts = random.Random(4), []
    for _ in range(3000):
        words = [chance.randrange(3) for _ in range(chance.randrange(1, 24))]
        for _ in range(chance.randrange(4)):
            start = chance.randrange(len(words))
            stop = chance.randrange(start + 1, len(words) + 1)
            words = words[:stop] + words[start:stop] * chance.randrange(1, 4) + words[stop:]
        texts.append((words * 2)[:200])
    assert runs_of(texts) == [plain_runs(text) for text in texts]


def test_texts(spark):
    verse = "la la\tlo  " * 4
    rows = [
        (1, f"so {verse}end"),
        (2, None),
        (3, " \n "),
        (4, "one two three"),
        (5, "na " * 60_000),
        (6, "na " * 11),
        (7, f"so {verse}end"),
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = {row["doc_id"]: row["found"] for row in texts.select("doc_id", repeats_of(F.col("text")).alias("found")).collect()}
    assert found[1]["runs"] == [(1, 12, 3)] and found[1]["collapsed"] == "so la la lo end"
    assert found[7] == found[1]
    assert (found[2]["n_words"], found[2]["runs"], found[2]["collapsed"]) == (0, [], "") == tuple(found[3])
    assert found[4]["collapsed"] == "one two three"
    assert found[5]["runs"] == [(0, 60_000, 1)] and found[5]["collapsed"] == "na"
    assert found[6]["runs"] == []


def test_digests(spark):
    text = "a b " * 6 + "c " * 12 + "a b " * 7
    rows = [(1, text), (2, None)]
    found = {row["id"]: row for row in run_digests(spark.createDataFrame(rows, "id long, words string"), "id", "words").collect()}
    lines = spark.range(1).select(F.sha2(F.lit("0,12,2\n12,12,1\n24,14,2\n").cast("binary"), 256), F.sha2(F.lit("a b c a b").cast("binary"), 256))
    assert tuple(found[1])[1:6] == (3, 24, 14, 2, 7000)
    assert tuple(found[1])[6:] == tuple(lines.first())
    assert tuple(found[2])[1:6] == (0, None, None, None, None)
    assert run_digests(spark.createDataFrame([], "id long, words string"), "id", "words").collect() == []
