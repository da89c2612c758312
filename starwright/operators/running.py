"""Running totals over a whole table in a given order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.config import reliable_checkpoint


def running_totals(df: DataFrame, order: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """Add the sum of each value in ``totals`` over the row and every row before it by ``order``.

    ``order`` must tell all rows apart. Rows are range-partitioned by it, and each partition starts from
    the sums of the earlier ones, so a key with very many rows is dealt over many tasks.
    """
    # Read twice below, so it is checkpointed: both uses see the same ranges.
    placed = reliable_checkpoint(df.withColumns(dict(totals)).orderBy(*order).withColumn("__range", F.spark_partition_id()))
    sums = placed.groupBy("__range").agg(*[F.sum(name).alias(f"__{name}") for name in totals])
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    starts = sums.select("__range", *[F.coalesce(F.sum(f"__{name}").over(earlier), F.lit(0)).alias(f"__{name}") for name in totals])
    here = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumns({name: F.sum(name).over(here) for name in totals})
            .join(F.broadcast(starts), "__range")
            .withColumns({name: F.col(name) + F.col(f"__{name}") for name in totals})
            .drop("__range", *[f"__{name}" for name in totals]))
