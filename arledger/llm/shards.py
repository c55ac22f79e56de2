"""Shards of nearly equal size, cut by a histogram sort.

Every document has a place in one long order, in which equal texts are
neighbours.  Tasks count the exact bytes below candidate places, and the
candidates close in on the wanted sizes until every cut is near enough.  The
documents then move once, straight to their part of a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.frames import free_name, saved

PROBES = 16


def place_of(documents: DataFrame, text_column: str) -> Column:
    """Place in the order: 31 bits from the text, then 32 from the whole row."""
    text = F.shiftright(F.xxhash64(text_column), 33).bitwiseAND(F.lit((1 << 31) - 1))
    row = F.xxhash64(*documents.columns).bitwiseAND(F.lit((1 << 32) - 1))
    return F.shiftleft(text.cast("long"), 32).bitwiseOR(row)


def counts_below(places: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows whose place lies below each of the ascending probes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            gap = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            size += np.bincount(gap, batch.column(1).to_numpy(), len(size))
            rows += np.bincount(gap, minlength=len(size))
        used = np.flatnonzero(rows)
        columns = [pa.array(used), pa.array(size[used].astype(np.int64)), pa.array(rows[used])]
        yield pa.RecordBatch.from_arrays(columns, ["gap", "size", "n"])

    gaps = places.mapInArrow(count, "gap long, size long, n long").groupBy("gap").agg(F.sum("size"), F.sum("n")).collect()
    totals = np.zeros((2, len(probes) + 1), np.int64)
    for gap, size, n in gaps:
        totals[:, gap] = size, n
    below = np.cumsum(totals, axis=1)[:, :-1]
    return below[0], below[1]


def splitters(places: DataFrame, total: int, parts: int, tolerance: int) -> np.ndarray:
    """``parts - 1`` ascending places that cut the rows into parts of nearly equal bytes.

    Each cut is off by at most ``tolerance`` bytes, or by the rows that share one place.
    """
    wanted = np.arange(1, parts) * total / parts
    low, high = np.zeros(parts - 1, np.int64), np.full(parts - 1, (1 << 63) - 1)
    best, miss = low.copy(), wanted.copy()
    while (open_cuts := (miss > tolerance) & (high - low > 1)).any():
        step = (high - low)[open_cuts, None] // (PROBES + 1)
        probes = low[open_cuts, None] + np.maximum(step, 1) * np.arange(1, PROBES + 1)
        probes = np.unique(np.minimum(probes, high[open_cuts, None]))
        below, _ = counts_below(places, probes)
        after = np.searchsorted(below, wanted)
        for near in (np.clip(after - 1, 0, None), np.clip(after, None, len(probes) - 1)):
            off = np.abs(below[near] - wanted)
            best, miss = np.where(off < miss, probes[near], best), np.minimum(off, miss)
        low = np.where(after > 0, np.maximum(low, probes[np.clip(after - 1, 0, None)]), low)
        high = np.where(after < len(probes), np.minimum(high, probes[np.clip(after, None, len(probes) - 1)]), high)
    return np.maximum.accumulate(best)


def balanced_shards(
    documents: DataFrame,
    shards: int,
    text_column: str = "text",
    row_bytes: int = 16,
    part_bytes: int = 1 << 27,
    tolerance: float = 0.001,
) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot``, a gapless number within the shard.

    A document counts as the UTF-8 bytes of its text (null: none) and
    ``row_bytes`` more.  Shard sizes differ by less than ``tolerance`` of a shard
    and one document.  Equal texts lie side by side, and so does a group that
    is cut.  Rows that are alike in every column stay together.  A shard larger
    than ``part_bytes`` is written by several tasks.  An empty table gives an
    empty result.  The new columns get underscores if their names are taken.
    """
    place, part = free_name(documents, "place"), free_name(documents, "part")
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + row_bytes
    places = saved(documents.select(place_of(documents, text_column).alias("place"), size.cast("long").alias("size")))
    total = places.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (shards * part_bytes)))
    parts = shards * per_shard
    cuts = splitters(places, total, parts, int(total / shards * tolerance / 2))
    before = np.append(0, counts_below(places, cuts)[1]) if len(cuts) else np.zeros(1, np.int64)
    first = before - before[np.arange(parts) // per_shard * per_shard]

    @F.arrow_udf("int")
    def part_of(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, places.to_numpy(), "right").astype(np.int32))

    moved = documents.withColumn(place, place_of(documents, text_column)).withColumn(part, part_of(F.col(place)))
    moved = moved.repartitionById(parts, part).sortWithinPartitions(place)
    # A task holds one part, and its low bits count the rows from 0.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    start = F.element_at(F.lit([int(n) for n in first]), F.col(part) + 1)
    return moved.select(
        *documents.columns,
        F.floor(F.col(part) / per_shard).cast("int").alias(free_name(documents, "shard")),
        (start + row).alias(free_name(documents, "slot")),
    )
