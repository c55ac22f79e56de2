"""Token files: every document's token ids, in document order, in a compact byte-aligned code.

Ids are replaced by their frequency rank, so that common tokens have small
numbers.  A number takes one to four bytes.  Its length stands in a separate
stream of control bytes, four numbers to a control byte, so a reader finds all
lengths by one table lookup and gathers the bytes without branching.

A token folder holds two Parquet tables: ``blocks`` (``part``, ``before``: tokens
before the block in its part, ``doc_ids``, ``counts``, ``control``, ``data``) and
``ranks`` (``rank``, ``token_id``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arledger.llm.tokens import ended_ids, id_type

#: A block is closed once it holds so many tokens; a document is never cut.
BLOCK_TOKENS = 1 << 20
#: Bytes of each of the four numbers that a control byte stands for.
LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.uint8)
BLOCKS = "part int, before long, doc_ids array<long>, counts array<long>, control binary, data binary"


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    lengths = 1 + sum((numbers >= 1 << bits).astype(np.uint8) for bits in (8, 16, 24))
    codes = np.zeros(-len(numbers) % 4 + len(numbers), np.uint8)
    codes[: len(numbers)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Undo ``pack_numbers`` for ``count`` numbers."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    used = np.arange(4) < lengths[:, None]
    numbers = np.zeros((count, 4), np.uint8)
    numbers[used] = np.frombuffer(data, np.uint8)
    return numbers.view("<u4").ravel()


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the token ids of all whole texts, ascending by id, into a new ``folder``.

    ``tokenizer`` is the content of a tokenizer file.  ``end_id`` closes every
    document.  A null or blank text has only the end id.  Documents without an id
    come first; of documents that share an id, the order is that of their tokens'
    hash.  An empty table gives empty token files.  The folder must be one that
    all executors share.
    """
    spark = documents.sparkSession
    kind = id_type(tokenizer, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids in ended_ids(tokenizer, batch.column(1), end_id):
                yield pa.RecordBatch.from_arrays([batch.column(0)[done : done + len(ids)], ids], ["id", "ids"])
                done += len(ids)

    encoded_path = f"{folder}/unsorted"
    documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        encode, "id long, ids binary"
    ).write.option("compression", "zstd").parquet(encoded_path)
    rows = spark.read.parquet(encoded_path)

    _token_counts(rows, kind).withColumn(
        "rank", (F.row_number().over(Window.orderBy(F.desc("count"), "token_id")) - 1).cast("int")
    ).select("rank", "token_id").write.parquet(f"{folder}/ranks")
    ranks = _ranks(spark, folder)
    rank_of = np.zeros(int(ranks.max(initial=0)) + 1, np.uint32)
    rank_of[ranks] = np.arange(len(ranks))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, waiting, tokens = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(ids for _, ids in waiting), kind)
            control, data = pack_numbers(rank_of[ids])
            counts = [len(ids) // kind.itemsize for _, ids in waiting]
            columns = [[part], [before], [[i for i, _ in waiting]], [counts], [control], [data]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            names = ["part", "before", "doc_ids", "counts", "control", "data"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, types)], names)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.append((doc, ids.as_py()))
                tokens += len(waiting[-1][1]) // kind.itemsize
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    before, waiting, tokens = before + tokens, [], 0
        if waiting:
            yield block()

    order = [F.col("id"), F.xxhash64("ids")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, BLOCKS).write.parquet(f"{folder}/blocks")


def _token_counts(rows: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each token occurs: ``token_id, count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["token_id", "n"])

    return rows.select("ids").mapInArrow(count, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("count"))


def _ranks(spark: SparkSession, folder: str) -> np.ndarray:
    """Token id at each rank; there are no more than the vocabulary has."""
    rows = spark.read.parquet(f"{folder}/ranks").toPandas().sort_values("rank")
    return rows["token_id"].to_numpy(np.uint32)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the tokens of all documents before it.  ``ids`` are unsigned
    32-bit numbers, little-endian.
    """
    token_at = _ranks(spark, folder)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # One row per part.
    parts = blocks.select("part", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = parts.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, docs, counts, control, data = (column[row].as_py() for column in batch.columns)
                counts = np.array(counts, np.int64)
                ids = token_at[unpack_numbers(control, data, counts.sum())].astype("<u4")
                ends = np.append(0, np.cumsum(counts))
                values = pa.Array.from_buffers(
                    pa.binary(), len(docs), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)]
                )
                columns = [pa.array(docs, pa.int64()), pa.array(first + ends[:-1]), pa.array(counts), values]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(F.broadcast(starts), "part").select(
        (F.col("part_start") + F.col("before")).alias("first"), "doc_ids", "counts", "control", "data"
    )
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
