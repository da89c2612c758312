"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.ordering import with_running_totals

ROW_OVERHEAD_BYTES = 16


def shard_of(before: Column, size: Column, total: Column, shards: int) -> Column:
    """The shard of a document that has ``before`` of ``total`` bytes ahead of it: where its middle falls.

    In whole numbers, so that the last document of any table stays in the last shard.
    """
    middle = (2 * before + size).cast("decimal(28,0)") * F.lit(shards).cast("decimal(9,0)")
    return F.call_function("div", middle, (2 * total).cast("decimal(28,0)")).cast("int")


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Put ``docs(doc_id, text)`` into ``shards`` runs of consecutive ids with near-equal bytes.

    A document weighs its UTF-8 bytes plus a fixed overhead. The global prefix sum of the weights
    is cut at equal targets, so a shard is off by at most one document at each end. Returns
    ``doc_id, size, text_crc32, shard, slot``; ``slot`` counts the rows of a shard from 0.

    A null text weighs only the overhead. Null ids come first, repeated ids stay separate rows,
    other columns are ignored and an empty table gives an empty result.
    """
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    placed = with_running_totals(sized, ["doc_id", "size", "text_crc32"],
                                 {"bytes_before": F.col("size"), "rows_before": F.lit(1)})
    total = placed.agg(F.max(F.col("bytes_before") + F.col("size")).alias("total_bytes"))
    cut = placed.join(F.broadcast(total)).withColumn(  # one row
        "shard", shard_of(F.col("bytes_before"), F.col("size"), F.col("total_bytes"), shards))
    first = cut.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return (cut.join(F.broadcast(first), "shard")  # one row per shard
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("rows_before") - F.col("first_row")).alias("slot")))
