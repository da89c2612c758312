"""Split rows that break a not-null rule from rows that can be loaded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_required(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into (rows with every ``required`` column set, rejected rows).

    Rejected rows keep all their columns plus ``failed_columns``, the comma-separated names of the
    NULL columns, so they can be fixed at the source and retried. Split a table before it is joined:
    then each part filters the scan, and the few rejected rows need no copy of the table's joins.
    """
    absent = reduce(Column.__or__, [F.col(c).isNull() for c in required], F.lit(False))
    failed = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return df.filter(~absent), df.filter(absent).withColumn("failed_columns", failed)
