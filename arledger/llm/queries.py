"""Corpus jobs over the stored tables: each reads whole tables and returns its full result.

Every job takes (spark, data_dir), where ``data_dir`` holds the Parquet tables.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.llm.decontamination import benchmark_leaks
from arledger.llm.frames import saved
from arledger.llm.language import language_of, train_language_model
from arledger.llm.length_buckets import pack_documents
from arledger.llm.main_text import main_text_of, train_block_model
from arledger.llm.periodic_runs import repeats_of
from arledger.llm.quality import judge_documents, train_quality_model
from arledger.llm.shards import balanced_shards
from arledger.llm.simhash_dedup import near_duplicate_groups
from arledger.llm.token_files import read_token_files, write_token_files
from arledger.llm.tokens import tokenizer_json
from arledger.llm.vector_codes import vector_codes
from arledger.llm.words import class_sample
from arledger.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in batches with little padding."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_json())


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and return what the files say of each document."""
    folder = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_json(), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rule and classifier verdict of every document."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where("quality IS NOT NULL").select("doc_id", "quality")
    # The sample has about 1500 labels of either kind, however many there are.
    labelled = documents.select("doc_id", "text").join(F.broadcast(class_sample(labels, "quality", 1500)), "doc_id")
    model = train_quality_model(saved(labelled))
    judged = judge_documents(documents.select("doc_id", "text"), model)
    return judged.select("doc_id", "quality.*", "base_failed", "kept")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them teaches the model nothing."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(documents.where(~held_out).select("text", "lang"))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with their places."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document; all shards have nearly the same bytes."""
    placed = balanced_shards(_table(spark, data_dir, "documents").select("doc_id", "text"), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    text = main_text_of(train_block_model(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, the error of all with its label, and a hash of the codebooks."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = vector_codes(vectors, "vec_id", "embedding")
    coded = saved(coded)
    # One row per label.
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    components = ",".join(str(component) for codebook in codebooks for component in codebook.ravel())
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def run_digests(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Number of periodic runs of each text, its longest run, and hashes of all runs and of the text without repeats."""
    found = texts.select(id_column, repeats_of(F.col(text_column)).alias("found")).select(id_column, "found.*")
    # The greatest entry is the longest run, the first one on a tie.
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
