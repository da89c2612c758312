"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the folder with the
labels and the benchmark. Its result is written as Parquet and read again, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import decontamination, jaccard_join, packing, suffix_dedup, toxicity
from starwright.llm.queries import toxicity_model
from starwright.llm.storage import shared_folder
from starwright.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sources_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity_model(spark, docs, sources_dir)
    return docs.filter(model.score("text") < toxicity.THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sources_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    surplus = jaccard_join.near_duplicates(docs).filter("class_id <> doc_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sources_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those of which nothing is left go."""
    rest = suffix_dedup.remove_repeated_passages(docs, carry=["lang", "source"], as_text=True)
    return (rest.filter("n_removed = 0 OR n_removed < n_bytes")
            .select("doc_id", F.col("kept").alias("text"), "lang", "source", F.char_length("kept").alias("n_chars")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sources_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sources_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sources_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sources_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{sources_dir}/documents.parquet"), shared_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sources_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
