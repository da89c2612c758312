"""Duplicate detection, orphan keys, purges, deduplication and constraint checks.

Duplicate groups are found with one aggregation on the comparison key followed by a semi join,
never with a self join, so no pairs within a group are formed and a hot key aggregates map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import drop_existing, task_count, unknown_keys


def shared_values(df: DataFrame, key: Column, include: Column | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` value is shared with at least one other row.

    ``include`` limits the rows that take part (for instance non-empty values). The key may be a
    collated expression, which makes the comparison case- or space-insensitive.
    """
    base = df if include is None else df.filter(include)
    keyed = base.withColumn("__dup_key", key)
    groups = (keyed.groupBy("__dup_key").agg(F.count(F.lit(1)).alias("__n"))
              .filter(F.col("__n") > 1).select("__dup_key"))
    return keyed.join(groups, "__dup_key", "left_semi").drop("__dup_key")


def one_per_key(df: DataFrame, key: str, near: str | None = None, rows: int | None = None) -> DataFrame:
    """One row per ``key`` of a table that repeats few of its rows.

    Rows move to their key's partition before they are compared. Comparing them where they are read
    would hold nearly every row of a large file block in memory and drop hardly any. ``near`` names a
    column in which copies agree: rows are dealt by it instead, and a join on it needn't move them again.
    The partitions follow ``rows`` (an upper bound; counted when not given), so none outgrows a task's memory.
    """
    parts = task_count(df.sparkSession, df.count() if rows is None else rows)
    return df.repartition(parts, near or key).dropDuplicates([key] if near is None else [near, key])


def surplus_count(df: DataFrame, key: Column) -> Column:
    """Aggregate: rows minus distinct non-NULL keys (surplus rows of duplicate groups)."""
    return F.count(F.lit(1)) - F.count_distinct(key)


def orphans(df: DataFrame, key: str, target: DataFrame, target_key: str,
            null_is_orphan: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` matches no ``target_key``; see :func:`drop_existing`."""
    return drop_existing(df, key, target, target_key, null_is_orphan=null_is_orphan)


def keep_known_or_missing(df: DataFrame, key: str, target: DataFrame, target_key: str) -> DataFrame:
    """Rows whose ``key`` is NULL or matches a ``target_key``: a purge that spares missing keys.

    The unknown keys are looked up, so the rows stay in place.
    """
    return df.join(unknown_keys(df, key, target, target_key), F.col(key) == F.col("__k"), "left_anti")


def lowest_per_group(df: DataFrame, keys: Sequence[Column | str], order_col: str) -> DataFrame:
    """One row per group of equal ``keys`` (NULLs equal): the row with the smallest ``order_col``.

    ``min`` over a struct led by ``order_col`` carries the whole row through a partial
    aggregation, so even a group holding a third of the rows is reduced map-side.
    """
    cols = [order_col] + [c for c in df.columns if c != order_col]
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    best = df.groupBy(*[k.alias(f"__g{i}") for i, k in enumerate(key_cols)]).agg(
        F.min(F.struct(*cols)).alias("__row"))
    return best.select(*[F.col(f"__row.{c}").alias(c) for c in df.columns])


def rule_violations(df: DataFrame, id_col: str, table: str,
                    rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """(table_name, row_id, rule, column_name) for each row and each (rule, column, broken) held.

    All rules of a table are evaluated in one projection and exploded, so the table is read once.
    """
    items = [F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
             for rule, col, cond in rules]
    exploded = df.select(F.col(id_col).alias("row_id"),
                         F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v"))
    return exploded.select(F.lit(table).alias("table_name"), "row_id",
                           F.col("v.rule").alias("rule"), F.col("v.column_name").alias("column_name"))


def repeated_keys(df: DataFrame, id_col: str, table: str) -> DataFrame:
    """(table_name, row_id, 'key', id_col) for ids held by more than one row."""
    return (df.groupBy(id_col).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
            .select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                    F.lit("key").alias("rule"), F.lit(id_col).alias("column_name")))


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs in the given columns by per-column defaults; other columns are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})
