"""Vector codes against Lloyd's algorithm written out plainly."""

import math

import numpy as np
import pytest

from arledger.llm.vector_codes import EntryTree, PartTree, entry_sums, nearest_entries, vector_codes


def plain_codes(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks of ``(id, vector)`` rows."""
    rows = sorted(rows)
    points = np.array([[math.floor(x * scale) for x in vector] for _, vector in rows]).reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def assigned():
        distance = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assigned()
        for part, entry in np.ndindex(*books.shape[:2]):
            near = points[codes[:, part] == entry, part]
            if len(near):
                books[part, entry] = [int(total) // len(near) for total in near.sum(axis=0)]
    codes, errors = assigned()
    return {row[0]: (code.tolist(), int(error)) for row, code, error in zip(rows, codes, errors)}, books


def test_codes_equal_plain_rounds(spark):
    chance = np.random.default_rng(3)
    middles = chance.standard_normal((5, 8))
    rows = [(i, (middles[i % 5] + 0.1 * chance.standard_normal(8)).tolist()) for i in range(700)]
    rows += [(700 + i, rows[3][1]) for i in range(300)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").repartition(5)
    found, books = vector_codes(vectors, "id", "vector", parts=2, entries=6, rounds=4, scale=100)
    wanted, plain = plain_codes(rows, 2, 6, 4, 100)
    assert {row["id"]: (row["code"], row["error"]) for row in found.collect()} == wanted
    assert [book.tolist() for book in books] == plain.tolist()


def test_trees_assign_as_a_full_comparison_does():
    chance = np.random.default_rng(1)
    for spread in (1, 3, 40, 3000):
        for rows in (1, 31, 64, 333):
            middles = chance.integers(-spread, spread + 1, (3, 4)) * 20
            points = middles[chance.integers(0, 3, rows)] + chance.integers(-2, 3, (rows, 4))
            entries = np.concatenate([middles, chance.integers(-spread, spread + 1, (int(chance.integers(0, 9)), 4))])
            distance = ((points[:, None] - entries) ** 2).sum(axis=2)
            tree, groups = PartTree.build(points), EntryTree(entries)
            entry, error = nearest_entries(tree, groups)
            assert entry.tolist() == distance.argmin(axis=1).tolist()
            assert error.tolist() == distance.min(axis=1).tolist()
            sums, counts = entry_sums(tree, groups)
            assert counts.tolist() == np.bincount(entry, minlength=len(entries)).tolist()
            assert sums.tolist() == [points[entry == i].sum(axis=0).tolist() for i in range(len(entries))]


def test_unusable_vectors_are_left_out_and_other_columns_stay(spark):
    rows = [
        (3, [0.5, -0.5], "a"),
        (None, [0.25, 0.0], None),
        (1, [1.0, 1.0], "b"),
        (1, [1.0, 0.0], "c"),
        (4, None, "null"),
        (5, [], "empty"),
        (6, [0.0, None], "gap"),
        (7, [0.0, float("nan")], "nan"),
        (8, [float("-inf"), 0.0], "infinite"),
        (9, [0.0, 0.0, 0.0], "long"),
    ]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>, code string")
    found, books = vector_codes(vectors, "id", "vector", parts=2, entries=2, rounds=0, scale=4)
    assert [book.tolist() for book in books] == [[[4], [4]], [[0], [4]]]
    # Both first entries are alike: the lower number wins.
    assert sorted((row["code"], row["code_"], row["error"]) for row in found.where("code IS NOT NULL").collect()) == [
        ("a", [0, 0], 8),
        ("b", [0, 1], 0),
        ("c", [0, 0], 0),
    ]
    assert found.where("code IS NULL").count() == 1


def test_no_vectors_and_uneven_parts(spark):
    empty, books = vector_codes(spark.createDataFrame([], "id long, vector array<float>"), "id", "vector")
    assert empty.collect() == [] and books == []
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes(spark.createDataFrame([(1, [0.0, 1.0, 2.0])], "id long, vector array<double>"), "id", "vector", parts=2)
