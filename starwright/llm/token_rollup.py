"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

The state folder holds two Parquet tables. ``deltas`` has the additive change of every group per
batch attempt; ``commits`` names the attempts that finished. Totals sum one attempt of each
committed batch, so a batch that is sent again, or stopped halfway and sent again, counts once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.storage import bound_batches
from starwright.llm.tokens import encoder

GROUP = ["source", "lang", "tokenizer_version"]
_DELTAS = ("source string, lang string, tokenizer_version string, documents bigint, tokens bigint, "
           "batch_id string, attempt string")
_COMMITS = "batch_id string, attempt string"


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count of every whole text: ``doc_id, source, lang, tokenizer_version, tokens``.

    The version is the tokenizer file's name without its ending. Null texts have no tokens.
    """
    bound_batches(docs.sparkSession)
    version = os.path.basename(tokenizer).rsplit(".", 1)[0]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for frame in frames:
            tokens = [len(raw) // 4 for raw in encode(frame.pop("text"))]
            yield frame.assign(tokenizer_version=version, tokens=pd.Series(tokens, dtype="int64", index=frame.index))

    return docs.select("doc_id", "source", "lang", "text").mapInPandas(
        count, "doc_id bigint, source string, lang string, tokenizer_version string, tokens bigint")


def changes_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """Signed changes that turn the counts ``old`` into ``new`` (both as ``count_tokens`` returns).

    A deleted or revised document takes its old count out (sign -1); an inserted or revised one
    brings its new count in (sign +1). Documents whose row is the same in both give no change.
    """
    columns = ["doc_id", *GROUP, "tokens"]
    both = old.select(*columns, F.lit(-1).alias("sign")).unionByName(new.select(*columns, F.lit(1).alias("sign")))
    net = both.groupBy(*columns).agg(F.sum("sign").alias("sign"))
    return net.filter("sign <> 0")


def open_state(spark: SparkSession, folder: str) -> None:
    """Make sure that the state tables exist; existing ones stay as they are."""
    for name, schema in (("deltas", _DELTAS), ("commits", _COMMITS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{folder}/{name}")


def _committed(spark: SparkSession, folder: str) -> DataFrame:
    commits = spark.read.schema(_COMMITS).parquet(f"{folder}/commits")
    return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def commit_batch(spark: SparkSession, folder: str, batch_id: str, changes: DataFrame) -> bool:
    """Add the batch ``changes`` (group columns, ``tokens`` and ``sign``) to the totals once.

    Returns False, without reading the changes, where ``batch_id`` is already committed. Null
    sources and languages form groups of their own.
    """
    if _committed(spark, folder).filter(F.col("batch_id") == batch_id).take(1):
        return False
    attempt = uuid.uuid4().hex
    (changes.groupBy(*GROUP)
     .agg(F.sum("sign").cast("bigint").alias("documents"),
          F.sum(F.col("sign") * F.col("tokens")).cast("bigint").alias("tokens"))
     .withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)})
     .write.mode("append").parquet(f"{folder}/deltas"))
    # One row in one file: the batch counts from the moment this file appears.
    (spark.createDataFrame([(batch_id, attempt)], _COMMITS).coalesce(1)
     .write.mode("append").parquet(f"{folder}/commits"))
    return True


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` per source, language and tokenizer version."""
    deltas = spark.read.schema(_DELTAS).parquet(f"{folder}/deltas")
    return (deltas.join(_committed(spark, folder), ["batch_id", "attempt"], "left_semi")
            .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents <> 0 OR tokens <> 0"))
