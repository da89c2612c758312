"""Global running totals without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.storage import checkpointed, partitions


def with_running_totals(df: DataFrame, order: Sequence[str | Column],
                        totals: dict[str, Column]) -> DataFrame:
    """Add, per entry ``name: weight`` of ``totals``, the sum of the weights of all earlier rows.

    Rows are range-partitioned by ``order`` (nulls first). Each partition adds its own total to
    a table with one row per partition, whose prefix sums give the partition's base; a window
    inside the partition does the rest. Ties in ``order`` get distinct places in any order. The
    frame should be narrow: it is sorted, and kept once in the checkpoint folder.
    """
    names = list(totals)
    ranged = (df.withColumns({f"_w_{n}": totals[n].cast("bigint") for n in names})
              .repartitionByRange(partitions(df.sparkSession), *order)
              .sortWithinPartitions(*order)
              .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    ranged = checkpointed(ranged)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (ranged.groupBy("_part").agg(*[F.sum(f"_w_{n}").alias(f"_s_{n}") for n in names])
             .select("_part", *[F.coalesce(F.sum(f"_s_{n}").over(before), F.lit(0)).alias(f"_b_{n}")
                                for n in names]))
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(bases), "_part")  # one row per partition
            .withColumns({n: F.col(f"_b_{n}") + F.coalesce(F.sum(f"_w_{n}").over(inside), F.lit(0))
                          for n in names})
            .drop("_part", "_row", *[f"_{k}_{n}" for k in "wb" for n in names]))
