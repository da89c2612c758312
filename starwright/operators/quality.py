"""Data-quality checks as data: every check yields one result row, pass or fail.

A check is declared as an aggregate expression over one table plus the labels of its row. All
checks over the same table are evaluated in a single aggregation, so each table is scanned once
however many checks read it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ("checked_at", "category", "table_name", "column_name", "check_type", "status",
                  "description", "affected_rows", "detail")


@dataclass(frozen=True)
class Check:
    """One check: ``measure`` aggregates the affected rows; ``fail_status`` applies when > 0."""

    category: str
    table_name: str
    column_name: str
    check_type: str
    description: str
    measure: Column
    fail_status: str
    pass_status: str


def run_checks(df: DataFrame, checks: Sequence[Check], checked_at: datetime) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregation; one result row per check."""
    values = df.agg(*[c.measure.cast("bigint").alias(f"m{i}") for i, c in enumerate(checks)])
    rows = [F.struct(
        F.lit(c.category).alias("category"), F.lit(c.table_name).alias("table_name"),
        F.lit(c.column_name).alias("column_name"), F.lit(c.check_type).alias("check_type"),
        F.when(F.col(f"m{i}") > 0, F.lit(c.fail_status)).otherwise(F.lit(c.pass_status)).alias("status"),
        F.lit(c.description).alias("description"),
        F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("bigint").alias("affected_rows"),
        F.lit(None).cast("string").alias("detail"),
    ) for i, c in enumerate(checks)]
    out = values.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return with_time(out, checked_at)


def with_time(df: DataFrame, checked_at: datetime) -> DataFrame:
    return df.select(F.lit(checked_at).cast("timestamp_ntz").alias("checked_at"),
                     *[c for c in RESULT_COLUMNS if c != "checked_at"])


def blank_count(col: str) -> Column:
    """Rows whose value is NULL or empty after trimming spaces at both ends."""
    return F.count_if(F.col(col).isNull() | (F.trim(F.col(col)) == F.lit("")))


def status_rank(status: Column, ranks: Sequence[tuple[str, int]], other: int) -> Column:
    out = None
    for s, r in ranks:
        out = F.when(status == s, F.lit(r)) if out is None else out.when(status == s, F.lit(r))
    return out.otherwise(F.lit(other)).cast("int")
