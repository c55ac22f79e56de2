"""Batches of token sequences with little padding, from optimal length buckets.

Documents are cut into sequences no longer than the model's context.  A
sequence is padded to the length of its bucket.  Dynamic programming over the
histogram of all lengths chooses the bucket lengths that need the least padding
in total.  Inside a bucket, as many sequences as the token budget allows form a
batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arledger.llm.frames import saved
from arledger.llm.tokens import ended_ids, id_type

#: Lengths whose costs are worked out at once; this bounds the memory at long contexts.
ROWS = 256


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Up to ``buckets`` bucket lengths that minimise the padding of all sequences.

    ``lengths`` ascend; ``counts`` says how many sequences have each length.
    """
    n = len(lengths)
    if n <= buckets:
        return lengths.tolist()
    rows = np.append(0, np.cumsum(counts)).astype(np.float64)
    # The tokens to pad are the padded ones less the given ones, and those are fixed.
    best = lengths * rows[1:]
    cuts = []
    for _ in range(buckets - 1):
        # best[i]: least padded tokens up to length i; the last bucket begins after length j.
        cut, shared = np.zeros(n, np.int64), np.full(n, np.inf)
        for start in range(1, n, ROWS):
            some = np.arange(start, min(n, start + ROWS))
            cost = best[None, : some[-1]] + lengths[some, None] * (rows[some + 1, None] - rows[None, 1 : some[-1] + 1])
            cost[np.arange(some[-1])[None, :] >= some[:, None]] = np.inf
            cut[some] = cost.argmin(axis=1)
            shared[some] = cost.min(axis=1)
        cuts.append(np.where(shared < best, cut, -1))
        best = np.minimum(shared, best)
    found, i = [], n - 1
    for cut in reversed(cuts):
        if cut[i] >= 0:
            found.append(int(lengths[i]))
            i = cut[i]
    return sorted({*found, int(lengths[i])})


def _token_ids(documents: DataFrame, tokenizer: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """The ids of every document and its end mark, in as few bytes as hold them: ``doc_id, ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids in ended_ids(tokenizer, batch.column(1), end_id):
                yield pa.RecordBatch.from_arrays([batch.column(0)[done : done + len(ids)], ids], ["doc_id", "ids"])
                done += len(ids)

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {kind}, ids binary")


def _numbers(ids: Column, size: np.dtype) -> Column:
    """Ids in bytes as an array of numbers."""

    @F.arrow_udf("array<int>")
    def read(parts: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False) // size.itemsize))
        numbers = np.frombuffer(b"".join(part.as_py() for part in parts), size)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers.astype(np.int32)))

    return read(ids)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    context: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65536,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """A row per sequence: its tokens, and where it lies in its document and in its batch.

    Returns ``doc_id, start, n_tokens`` (the tokens of the document that the
    sequence covers), ``padded_length``, ``batch``, ``position`` and ``tokens``, the
    ids without padding.  Each document ends with ``end_id``.  Together the
    sequences hold every token once.  A null or blank text is one sequence
    that holds only the end mark; a repeated row is packed each time; other
    columns aren't read; an empty table gives an empty result.
    """
    if batch_tokens < context:
        raise ValueError("a batch must have room for one sequence of full length")
    size = id_type(tokenizer, end_id)
    encoded_texts = saved(_token_ids(documents, tokenizer, end_id, id_column, text_column))
    count = F.floor(F.octet_length("ids") / size.itemsize)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), count - 1, F.lit(context).cast("long")))
    first_byte, most_bytes = (F.col("start") * size.itemsize + 1).cast("int"), F.lit(context * size.itemsize)
    pieces = encoded_texts.select("doc_id", count.alias("all"), "ids", starts.alias("start")).select(
        "doc_id",
        "start",
        F.least(F.col("all") - F.col("start"), F.lit(context)).alias("n_tokens"),
        F.substring("ids", first_byte, most_bytes).alias("ids"),
    )
    # At most a row per length up to the context.
    histogram = pieces.groupBy("n_tokens").count().toPandas().sort_values("n_tokens")
    chosen = bucket_lengths(histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy(), buckets)
    padded = F.array_min(F.filter(F.lit(chosen or [context]), lambda length: length >= F.col("n_tokens")))
    # Hash order mixes the documents of a bucket.
    order = ["padded_length", "mix", "doc_id", "start"]
    pieces = pieces.withColumn("padded_length", padded.cast("long")).withColumn("mix", F.xxhash64("doc_id", "start"))
    ordered = saved(
        pieces.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
        .drop("mix")
    )
    # A row per bucket and part.
    runs = ordered.groupBy("padded_length", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    capacity = F.floor(F.lit(batch_tokens) / F.col("padded_length"))
    # A row per bucket.
    batches = runs.groupBy("padded_length").agg(F.sum("n").alias("n")).withColumn("batches", F.ceil(F.col("n") / capacity))
    shorter = Window.orderBy("padded_length").rowsBetween(Window.unboundedPreceding, -1)
    first_batch = batches.select("padded_length", F.coalesce(F.sum("batches").over(shorter), F.lit(0)).alias("first_batch"))
    placed = ordered.join(F.broadcast(runs.join(first_batch, "padded_length").drop("n")), ["padded_length", "part"])
    index = F.col("before") + F.col("at") - F.col("first")
    return placed.select(
        "doc_id",
        "start",
        "n_tokens",
        "padded_length",
        (F.col("first_batch") + F.floor(index / capacity)).alias("batch"),
        (index % capacity).cast("int").alias("position"),
        _numbers(F.col("ids"), size).alias("tokens"),
    )
