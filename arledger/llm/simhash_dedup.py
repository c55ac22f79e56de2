"""Near-duplicate documents by SimHash, found through a Gray-order hierarchical index.

A document's fingerprint has 64 bits; documents whose fingerprints differ in few
bits are linked, and linked documents form one group.

The index orders fingerprints by Gray rank, so that neighbours in the order
differ in few bits.  Its upper nodes hold the bit patterns that fingerprints
share under a mask.  The masks are chosen so that two fingerprints within the
distance share a whole pattern under at least one of them, so upper nodes can be
searched on their own, each inside one task.  Below, a node splits byte by byte;
pairs of nodes are followed down together, their differences add up, and a pair
is dropped with everything under it once the sum passes the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.components import connected_components
from arledger.llm.frames import free_name, saved

SEED = 42
#: Pairs of nodes that one step of the search looks at together.
STEP_PAIRS = 1 << 20


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is set
    if it is set in over half of the shingles' XXH64 values.  A text with fewer
    words than a shingle has is one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest, join, count = xxhash.xxh64_digest, b" ".join, len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        window = words[start : start + (1 << 16) + shingle_words - 1]
        shingles = map(join, zip(*(window[i:] for i in range(shingle_words))))
        hashes = b"".join([digest(shingle, SEED) for shingle in shingles])
        ones += _set_bits(np.frombuffer(hashes, np.uint8).reshape(-1, 8))
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def _set_bits(digests: np.ndarray) -> np.ndarray:
    """How many rows have each of the 64 bits set, highest bit first."""
    total = np.zeros(64, np.int64)
    for start in range(0, len(digests), 255):
        total += np.unpackbits(digests[start : start + 255], axis=1).sum(axis=0, dtype=np.uint8)
    return total


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each text as a signed 64-bit number with the same bits."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = [text_fingerprint(text, shingle_words) for text in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return fingerprint(text)


def mask_blocks(max_distance: int) -> list[tuple[tuple[int, int], ...]]:
    """For each mask of the index, the (lowest bit, width) of all blocks, kept blocks first.

    The 64 bits fall into two blocks more than the distance, and a mask keeps
    two blocks.  As many differing bits as the distance leave at least two
    blocks untouched, so close fingerprints agree under one of the masks.
    """
    edges = np.linspace(0, 64, max_distance + 3).round().astype(int).tolist()
    blocks = [(low, high - low) for low, high in zip(edges, edges[1:])]
    return [
        (*kept, *(block for block in blocks if block not in kept))
        for kept in combinations(blocks, 2)
    ]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each unsigned code in the reflected Gray order."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def gray_code(ranks: np.ndarray) -> np.ndarray:
    """The code at each place of the Gray order."""
    return ranks ^ (ranks >> np.uint64(1))


def arranged(codes: np.ndarray, blocks: tuple[tuple[int, int], ...]) -> np.ndarray:
    """The codes with their blocks moved together in the given order, highest first."""
    out = np.zeros_like(codes)
    for low, width in blocks:
        out = (out << np.uint64(width)) | ((codes >> np.uint64(low)) & np.uint64((1 << width) - 1))
    return out


def restored(codes: np.ndarray, blocks: tuple[tuple[int, int], ...]) -> np.ndarray:
    """Undo ``arranged``."""
    out, place = np.zeros_like(codes), 64
    for low, width in blocks:
        place -= width
        out |= ((codes >> np.uint64(place)) & np.uint64((1 << width) - 1)) << np.uint64(low)
    return out


def close_links(codes: np.ndarray, shared_bits: int, max_distance: int) -> np.ndarray:
    """For each of the distinct codes, in Gray order, the place of one code that stands for its group.

    Codes are searched within upper nodes: runs that share the top
    ``shared_bits``.  Groups are those of codes linked within a node.
    """
    parent = np.arange(len(codes))
    levels = [*range(shared_bits, 64, 8), 64]
    starts = [_runs(codes, bits) for bits in levels]
    # Nodes with a single code have no partner.
    wide = np.flatnonzero(np.diff(np.append(starts[0], len(codes))) > 1)
    todo = [(0, wide[i : i + STEP_PAIRS], wide[i : i + STEP_PAIRS], None) for i in range(0, len(wide), STEP_PAIRS)]
    while todo:
        level, left, right, spent = todo.pop()
        spent = np.zeros(len(left), np.int8) if spent is None else spent
        if level == len(levels) - 1:
            _unite(parent, left, right)
            continue
        below = starts[level + 1]
        ends = np.append(starts[level][1:], len(codes))
        first, last = (np.searchsorted(below, edge) for edge in (starts[level], ends))
        sizes = (last - first)[left] * (last - first)[right]
        for part in _parts(sizes):
            l, r, s, n = left[part], right[part], spent[part], sizes[part]
            pair = np.repeat(np.arange(len(l)), n)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            across = (last - first)[r][pair]
            a, b = first[l][pair] + place // across, first[r][pair] + place % across
            fresh = (codes[below[a]] ^ codes[below[b]]) >> np.uint64(64 - levels[level + 1])
            fresh &= np.uint64((1 << (levels[level + 1] - levels[level])) - 1)
            total = s[pair] + np.bitwise_count(fresh).astype(np.int8)
            near = (total <= max_distance) & (a <= b)
            if level + 1 == len(levels) - 1:
                near &= a < b
            if near.any():
                todo.append((level + 1, a[near], b[near], total[near]))
    return parent


def _runs(codes: np.ndarray, bits: int) -> np.ndarray:
    """Where runs of codes that share their top bits begin."""
    top = codes >> np.uint64(64 - bits) if bits < 64 else codes
    return np.flatnonzero(np.append(True, top[1:] != top[:-1])) if len(codes) else np.arange(0)


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of the pairs that make about STEP_PAIRS pairs of children each."""
    marks = np.cumsum(sizes) // STEP_PAIRS
    edges = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(sizes)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if b > a)


def _unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of linked codes; afterwards every code points at its group's first."""
    while True:
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def close_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within the distance.

    ``fingerprints`` has one long column.  Of the links inside an upper node only
    as many are returned as its groups need to hang together, so a large group
    of near copies gives a row per fingerprint and mask, not one per pair.
    """
    (name,) = fingerprints.columns
    masks = mask_blocks(max_distance)
    kept_bits = [sum(width for _, width in blocks[:2]) for blocks in masks]

    def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for mask, blocks in enumerate(masks):
                ranks = gray_rank(arranged(codes, blocks))
                nodes = ranks >> np.uint64(64 - kept_bits[mask])
                columns = [np.full(len(codes), mask, np.int32), nodes.view(np.int64), ranks.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["mask", "node", "rank"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, ranks in _whole_nodes(batches):
            codes = gray_code(ranks)
            group = close_links(codes, kept_bits[mask], max_distance)
            linked = np.flatnonzero(group != np.arange(len(group)))
            plain = restored(codes, masks[mask]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(plain[linked]), pa.array(plain[group[linked]])], ["a", "b"]
            )

    nodes = fingerprints.where(F.col(name).isNotNull()).distinct().mapInArrow(index_rows, "mask int, node long, rank long")
    ordered = nodes.repartition("mask", "node").sortWithinPartitions("mask", "node", "rank")
    return ordered.mapInArrow(search, "a long, b long")


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Ranks of one mask at a time, cut between upper nodes only."""
    kept: list[np.ndarray] = []
    mask_now = node_now = None
    for batch in batches:
        masks, nodes, ranks = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        ranks = ranks.view(np.uint64)
        edges = [0, *(np.flatnonzero(np.diff(masks)) + 1).tolist(), len(masks)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if kept and (masks[start], nodes[start]) != (mask_now, node_now):
                yield int(mask_now), np.concatenate(kept)
                kept = []
            mask_now, node_now = masks[start], nodes[end - 1]
            last = start + int(np.searchsorted(nodes[start:end], node_now))
            if last > start:
                yield int(mask_now), np.concatenate([*kept, ranks[start:last]])
                kept = []
            kept.append(ranks[last:end])
    if kept:
        yield int(mask_now), np.concatenate(kept)


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns a row per row of ``documents``: the id, ``fingerprint`` (long, the 64
    bits as a signed number) and ``component_id``, the smallest id in the group,
    itself included.  A null or blank text has fingerprint zero and is linked
    like any other; repeated rows share a group; a row whose id is null gets the
    smallest id of its group, or null if the group has none.  Other columns are
    not read.  An empty table gives an empty result.
    """
    prints = saved(
        documents.select(
            F.col(id_column).alias("id"),
            fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint"),
        )
    )
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("low")))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_distance))
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    return (
        prints.join(placed.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint")
        .select(F.col("id").alias(id_column), "fingerprint", "component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    All columns are kept.  Rows that share an id stay or go together.  Rows
    without an id stay, since no other row can be named in their place.
    """
    groups = near_duplicate_groups(documents, id_column, text_column, shingle_words, max_distance)
    key = free_name(documents, "copy_id")
    copies = groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias(key)).distinct()
    return documents.join(copies, documents[id_column] == copies[key], "left_anti")
