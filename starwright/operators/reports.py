"""Report operators: top-k, hierarchy rollups, cubes and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.config import reliable_checkpoint

def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k.

    The limit runs as a distributed take-ordered (each task keeps its best ``k``), so only
    ``k`` rows per task reach the final sort.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_few(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Ranks 1, 2, ... by ``order`` in one task, for results that are small by their nature."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ordinal_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Distinct ranks 1, 2, ... over all rows by ``order`` (ties must be broken in ``order``).

    Rows are range-partitioned by ``order``; the rank is the row's position inside its partition
    plus the rows of all earlier partitions, so no task holds more than its range.
    """
    # The sorted frame is used twice, so it is checkpointed: both uses see the same ranges.
    sorted_df = reliable_checkpoint(df.orderBy(*order).withColumn("__pid", F.spark_partition_id()))
    sorted_df = sorted_df.withColumn(
        "__pos", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    sizes = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__off", F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = sorted_df.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
    return (ranked.withColumn(rank_col, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__pos")).cast("bigint"))
            .drop("__pid", "__pos", "__off"))


def hierarchy_rollup(df: DataFrame, levels: Sequence[str], measures: Sequence[Column],
                     level_col: str = "level") -> DataFrame:
    """Subtotals along an ordered hierarchy: one row per group at each depth plus a total.

    ``level`` is the number of hierarchy columns kept (``len(levels)`` for detail rows, 0 for the
    grand total). Partial aggregation runs before the shuffle, so hot groups do not gather in
    one task.
    """
    kept = sum(1 - F.grouping(c) for c in levels) if levels else F.lit(0)
    out = df.rollup(*levels).agg(*measures, kept.cast("int").alias(level_col))
    return out


def cube_report(df: DataFrame, dims: Sequence[str], measures: Sequence[Column],
                id_col: str = "grouping_id") -> DataFrame:
    """Every combination of subtotals over ``dims``; ``grouping_id`` has a bit set per dropped
    column, the first dimension being the most significant bit."""
    return df.cube(*dims).agg(*measures, F.grouping_id(*dims).cast("int").alias(id_col))
