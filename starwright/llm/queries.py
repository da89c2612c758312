"""Corpus jobs over a folder of tables: each takes the session and the folder's path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import (
    decontamination,
    fuzzy_hash,
    html_text,
    jaccard_join,
    license_scan,
    packing,
    sharding,
    source_divergence,
    suffix_dedup,
    token_files,
    toxicity,
)
from starwright.llm.storage import shared_folder
from starwright.llm.tokens import tokenizer_path


def _documents(spark: SparkSession, sources_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sources_dir}/documents.parquet")


def token_id_files(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum."""
    folder = shared_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, sources_dir), folder, tokenizer_path(), end_id=0)
    return token_files.read_token_files(spark, folder)


def byte_balanced_shards(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Deal all documents into 40 contiguous shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_documents(spark, sources_dir), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("int").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 2048 ids."""
    return packing.pack_documents(_documents(spark, sources_dir), tokenizer_path(), end_id=1)


def near_duplicate_classes(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents for every document."""
    return jaccard_join.near_duplicates(_documents(spark, sources_dir))


def piecewise_fingerprints(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and with the next document."""
    return fuzzy_hash.compare_with_next(_documents(spark, sources_dir))


def toxicity_model(spark: SparkSession, docs: DataFrame, sources_dir: str) -> toxicity.ToxicityModel:
    """A model of the labels in ``sources_dir``, without the documents kept for testing."""
    labels = spark.read.parquet(f"{sources_dir}/labels.parquet").filter(~toxicity.is_held_out())
    return toxicity.fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of three quarters of the ids."""
    docs = _documents(spark, sources_dir)
    model = toxicity_model(spark, docs, sources_dir)
    return (docs.select("doc_id", toxicity.is_held_out().alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def benchmark_leaks(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Documents that repeat or paraphrase benchmark passages, with the places."""
    benchmark = spark.read.parquet(f"{sources_dir}/benchmark.parquet")
    return decontamination.find_leaks(_documents(spark, sources_dir), benchmark)


def license_notices(spark: SparkSession, sources_dir: str) -> DataFrame:
    """License notices in all documents, with coverage and place."""
    return license_scan.scan_licenses(_documents(spark, sources_dir))


def repeated_passages(spark: SparkSession, sources_dir: str) -> DataFrame:
    """What stays of every document when passages from earlier documents are removed."""
    return suffix_dedup.remove_repeated_passages(_documents(spark, sources_dir)).drop("kept")


def source_divergence_audit(spark: SparkSession, sources_dir: str) -> DataFrame:
    """How the sources of each language differ in their vocabulary, pair by pair and term by term."""
    return source_divergence.source_divergence(_documents(spark, sources_dir))


def page_texts(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(spark.read.parquet(f"{sources_dir}/pages.parquet"))
