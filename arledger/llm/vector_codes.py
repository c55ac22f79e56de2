"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in that part's codebook.

The codebooks come from Lloyd's algorithm on whole numbers, so their result
doesn't depend on how the rows are spread.  Both the vectors and the entries
stand in trees.  From the distances between the boxes of a tree node and those
of a group of entries follows which groups can't hold the nearest entry.  Where
one entry is left, it takes all vectors of the node by their stored sums.
Only in leaves that stay uncertain is each vector compared with each entry.

The trees are built once, a batch of vectors each, and saved as a table that
every round reads.  A round sends the codebooks out and gets one sum for each
entry back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arledger.llm.frames import free_name, saved

#: Vectors in a leaf, at least; a leaf has less than twice as many.
LEAF = 32
#: Components are exact up to this size after scaling; beyond it, squared distances would pass 64 bits.
LARGEST = 1 << 28


@dataclass
class PartTree:
    """One part of a batch of vectors as a binary tree; nodes are numbered level by level from 1, as in a heap.

    ``order`` holds the row of each leaf place.  Places from ``rows`` on repeat a row and count for nothing.
    """

    order: np.ndarray
    points: np.ndarray
    rows: int

    @classmethod
    def build(cls, points: np.ndarray) -> PartTree:
        """Halve the rows again and again, across the component that spreads most."""
        rows, width = points.shape
        levels = max(0, int(rows // LEAF).bit_length() - 1)
        size = -(-rows // (1 << levels)) << levels
        order = np.arange(size)
        points = np.concatenate([points, np.repeat(points[-1:], size - rows, axis=0)])
        for level in range(levels):
            here = points[order].reshape(1 << level, -1, width)
            widest = np.ptp(here, axis=1).argmax(axis=1)
            along = np.take_along_axis(here, widest[:, None, None], axis=2)[:, :, 0]
            order = np.take_along_axis(order.reshape(1 << level, -1), np.argsort(along, axis=1), axis=1).ravel()
        return cls(order, points[order], rows)

    @property
    def leaves(self) -> int:
        return 1 << max(0, int(self.rows // LEAF).bit_length() - 1)

    @cached_property
    def nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lowest and highest corner of every node, and the sum and number of its vectors."""
        points = self.points.reshape(self.leaves, -1, self.points.shape[1])
        real = (self.order < self.rows).reshape(self.leaves, -1)
        levels = [(points.min(axis=1), points.max(axis=1), (points * real[:, :, None]).sum(axis=1), real.sum(axis=1))]
        while len(levels[0][0]) > 1:
            low, high, total, count = levels[0]
            above = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2], count[::2] + count[1::2]
            levels.insert(0, above)
        nothing = tuple(np.zeros_like(column[:1]) for column in levels[0])
        low, high, total, count = (np.concatenate(column) for column in zip(nothing, *levels))
        return low, high, total, count


class EntryTree:
    """A codebook as groups of entries that get smaller from level to level, down to single ones."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        groups = [np.arange(len(entries))]
        #: Per level: lowest and highest corners of the groups, and the group of the level above each comes from.
        self.levels = []
        above = np.zeros(1, np.int64)
        while True:
            corners = [(entries[group].min(axis=0), entries[group].max(axis=0)) for group in groups]
            self.levels.append((np.array([low for low, _ in corners]), np.array([high for _, high in corners]), above))
            if all(len(group) == 1 for group in groups):
                self.single = np.concatenate(groups)
                return
            halves = [half for group in groups for half in self._halves(group)]
            above = np.repeat(np.arange(len(groups)), [len(self._halves(group)) for group in groups])
            groups = halves

    def _halves(self, group: np.ndarray) -> list[np.ndarray]:
        if len(group) == 1:
            return [group]
        widest = np.ptp(self.entries[group], axis=0).argmax()
        ordered = group[np.argsort(self.entries[group, widest], kind="stable")]
        return [ordered[: len(group) // 2], ordered[len(group) // 2 :]]


def settled_nodes(tree: PartTree, entries: EntryTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes whose vectors all have the same nearest entry, those entries, and the leaves left uncertain."""
    low, high, _, _ = tree.nodes
    node, open_groups, level = np.ones(1, np.int64), np.ones((1, 1), bool), 0
    settled, nearest = [], []
    while True:
        group_low, group_high, _ = entries.levels[level]
        under, over = group_low - high[node][:, None], low[node][:, None] - group_high
        closest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(group_high - low[node][:, None], high[node][:, None] - group_low) ** 2).sum(axis=2)
        # Some entry of each group is at most this far from every vector of the node; a tie stays open.
        reach = np.where(open_groups, farthest, np.iinfo(np.int64).max).min(axis=1)
        open_groups &= closest <= reach[:, None]
        last = level == len(entries.levels) - 1
        if last:
            sure = open_groups.sum(axis=1) == 1
            settled.append(node[sure])
            nearest.append(entries.single[open_groups[sure].argmax(axis=1)])
            node, open_groups = node[~sure], open_groups[~sure]
        else:
            level += 1
            open_groups = open_groups[:, entries.levels[level][2]]
        leaf = len(node) == 0 or node[0] >= tree.leaves
        if leaf and last:
            return np.concatenate(settled), np.concatenate(nearest), node - tree.leaves
        if not leaf:
            node = np.stack([2 * node, 2 * node + 1], axis=1).ravel()
            open_groups = np.repeat(open_groups, 2, axis=0)


def _nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Nearest entry of each vector, the lower number on a tie, in whole numbers."""
    return ((entries**2).sum(axis=1) - 2 * (points @ entries.T)).argmin(axis=1)


def entry_sums(tree: PartTree, entries: EntryTree) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the vectors nearest to each entry."""
    _, _, total, count = tree.nodes
    sums, counts = np.zeros_like(entries.entries), np.zeros(len(entries.entries), np.int64)
    node, nearest, leaf = settled_nodes(tree, entries)
    np.add.at(sums, nearest, total[node])
    np.add.at(counts, nearest, count[node])
    place = _places(tree, leaf)
    place = place[tree.order[place] < tree.rows]
    points = tree.points[place]
    chosen = (_nearest(points, entries.entries)[:, None] == np.arange(len(counts))).astype(np.int64)
    return sums + chosen.T @ points, counts + chosen.sum(axis=0)


def nearest_entries(tree: PartTree, entries: EntryTree) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row of the batch, and its squared distance."""
    found = np.zeros(len(tree.order), np.int64)
    node, nearest, leaf = settled_nodes(tree, entries)
    depth = np.frexp(node)[1] - 1
    size = len(found) >> depth
    first = (node - (1 << depth)) * size
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    found[np.repeat(first, size) + inside] = np.repeat(nearest, size)
    place = _places(tree, leaf)
    found[place] = _nearest(tree.points[place], entries.entries)
    distance = ((tree.points - entries.entries[found]) ** 2).sum(axis=1)
    real = tree.order < tree.rows
    entry, error = np.zeros(tree.rows, np.int64), np.zeros(tree.rows, np.int64)
    entry[tree.order[real]], error[tree.order[real]] = found[real], distance[real]
    return entry, error


def _places(tree: PartTree, leaf: np.ndarray) -> np.ndarray:
    size = len(tree.order) // tree.leaves
    return (leaf[:, None] * size + np.arange(size)).ravel()


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and has no null, infinite or NaN component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _trees(vectors: DataFrame, vector: str, parts: int, width: int, scale: int) -> DataFrame:
    """One row per batch of vectors: its other columns, and for each part the order and the components of its tree."""
    kept = vectors.drop(vector)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = len(batch)
            if not rows:
                continue
            components = np.floor(batch.column(0).flatten().to_numpy().astype(np.float64) * scale)
            if np.abs(components).max() >= LARGEST:
                raise ValueError(f"a component is {LARGEST / scale:g} or more")
            points = components.astype(np.int64).reshape(rows, parts, width)
            trees = [PartTree.build(points[:, part]) for part in range(parts)]
            others = pa.StructArray.from_arrays(batch.columns[1:], batch.schema.names[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), others),
                    pa.array([[tree.order.astype(np.int32).tobytes() for tree in trees]], pa.list_(pa.binary())),
                    pa.array([[tree.points.astype(np.int32).tobytes() for tree in trees]], pa.list_(pa.binary())),
                ],
                ["others", "orders", "points"],
            )

    binaries = T.ArrayType(T.BinaryType())
    schema = T.StructType().add("others", T.ArrayType(kept.schema)).add("orders", binaries).add("points", binaries)
    return vectors.select(vector, *kept.columns).mapInArrow(build, schema)


def _read_trees(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, list[PartTree]]]:
    others = batch.column("others")
    for row in range(len(batch)):
        orders, points = batch.column("orders")[row].as_py(), batch.column("points")[row].as_py()
        trees = [
            PartTree(np.frombuffer(order, np.int32), np.frombuffer(point, np.int32).astype(np.int64).reshape(-1, width), len(others[row]))
            for order, point in zip(orders, points)
        ]
        yield others[row].values, trees


def _round(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the middle of the vectors nearest to it, rounded down; entries without any stay."""
    width = codebooks[0].shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [EntryTree(codebook) for codebook in codebooks]
        sums, counts = [np.zeros_like(codebook) for codebook in codebooks], [np.zeros(len(codebook), np.int64) for codebook in codebooks]
        for batch in batches:
            for _, parts in _read_trees(batch, width):
                for part, tree in enumerate(parts):
                    total, count = entry_sums(tree, entries[part])
                    sums[part] += total
                    counts[part] += count
        for part, (total, count) in enumerate(zip(sums, counts)):
            used = np.flatnonzero(count)
            columns = [pa.array(np.full(len(used), part)), pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "vectors", "total"])

    found = trees.mapInArrow(assign, "part long, entry long, vectors long, total array<long>")
    exact = T.DecimalType(38, 0)
    totals = F.array(*[F.sum(F.col("total")[i].cast(exact)) for i in range(width)])
    moved = [codebook.copy() for codebook in codebooks]
    # One row for each entry.
    for part, entry, vectors, total in found.groupBy("part", "entry").agg(F.sum("vectors"), totals).collect():
        moved[part][entry] = [int(component) // vectors for component in total]
    return moved


def vector_codes(
    vectors: DataFrame, id_column: str, vector_column: str, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, and the codebook of each part.

    A component ``x`` counts as ``floor(scale * x)``.  Each codebook starts as
    the parts of the vectors with the smallest ids.  In each of ``rounds``
    rounds all vectors go to the nearest entry, the first one on a tie, and the
    entries move to their middle.

    Returns ``vectors`` without the vector column, but with ``code`` (the entry
    of each part, from 0) and ``error`` (the squared distance to those entries).
    Underscores are added to these names if ``vectors`` has such columns.
    Vectors that are null, empty, or hold a null or non-finite component are
    left out, and so are those of another length than the first one by id.
    Equal ids are ordered by their vectors, and null ids come last.  Without a
    usable vector there are no rows and no codebooks.
    """
    good = vectors.where(usable(F.col(vector_column)))
    by_id = [F.col(id_column).asc_nulls_last(), F.col(vector_column)]
    lead = good.orderBy(*by_id).select(vector_column).first()
    length = len(lead[0]) if lead else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    good = good.where(F.size(vector_column) == length)
    width = length // parts
    first = [row[0] for row in good.orderBy(*by_id).select(vector_column).limit(entries).collect()]
    start = np.floor(np.array(first, np.float64).reshape(-1, parts, width) * scale).astype(np.int64)
    codebooks = [start[:, part] for part in range(parts)] if lead else []
    trees = saved(_trees(good, vector_column, parts, width, scale))
    for _ in range(rounds if lead else 0):
        codebooks = _round(trees, codebooks)
    others = good.drop(vector_column)
    new = [free_name(others, "code"), free_name(others, "error")]
    names = [*others.columns, *new]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [EntryTree(codebook) for codebook in codebooks]
        for batch in batches:
            for kept, trees in _read_trees(batch, width):
                chosen = [nearest_entries(tree, part) for tree, part in zip(trees, found)]
                codes = np.stack([entry for entry, _ in chosen], axis=1).astype(np.int32)
                borders = pa.array(np.arange(len(codes) + 1) * parts, pa.int32())
                columns = [pa.ListArray.from_arrays(borders, pa.array(codes.ravel())), pa.array(sum(error for _, error in chosen))]
                yield pa.RecordBatch.from_arrays([*kept.flatten(), *columns], names)

    schema = T.StructType([*others.schema.fields]).add(new[0], T.ArrayType(T.IntegerType())).add(new[1], T.LongType())
    return trees.mapInArrow(encode, schema), codebooks
