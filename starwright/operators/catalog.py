"""Cataloging and profiling: per-table storage facts and per-column value profiles."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starwright.operators.joins import known_row_count


def value_text(c: Column, data_type) -> Column:
    """A value as text: numbers in decimal digits, money with its scale, timestamps to the
    microsecond, text unchanged."""
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, StringType):
        return c
    return c.cast("string")


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to two places; NULL when whole is 0."""
    # In whole numbers: a quotient that is rounded twice can come out one hundredth too high.
    hundredths = F.call_function("div", part * 20000 + whole, F.nullif(whole * 2, F.lit(0)))
    return (hundredths.cast("decimal(5,0)") * F.lit(Decimal("0.01"))).cast("decimal(5,2)")


def _table_stats(df: DataFrame, table: str) -> DataFrame:
    """Rows, non-NULL values, minimum and maximum of every column in one global aggregation.

    Minimum and maximum are taken in the column's own type order, then written as text.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("values"),
                     value_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                     value_text(F.col(f"hi{i}"), f.dataType).alias("max_value"))
            for i, f in enumerate(fields)]
    return one.select(F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"),
                      F.explode(F.array(*rows)).alias("r")).select("table_name", "row_count", "r.*")


def _values(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, v) for every non-NULL value, ``v`` being the value as text.

    Text of a typed value is unique to it, so distinct text stands for distinct values.
    """
    items = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("string").alias("v"))
             for f in df.schema.fields]
    return (df.select(F.explode(F.array(*items)).alias("x"))
            .select(F.lit(table).alias("table_name"), "x.column_name", "x.v")
            .filter(F.col("v").isNotNull()))


def column_facts(df: DataFrame, column: str) -> DataFrame:
    """One row with ``distinct_count`` (exact), ``values`` (non-NULL rows), ``min_value`` and ``max_value`` of ``column``.

    Whole numbers are marked in words of 64 neighbours, so ids that lie close together are grouped,
    moved and counted by the word. Other values are grouped one by one. Equal values combine before
    they are shuffled, so extremes are looked for among few values, and only this column is read.
    """
    value, data_type = F.col(f"`{column}`"), df.schema[column].dataType
    rows, n = df.filter(value.isNotNull()), F.count(F.lit(1)).alias("n")
    if isinstance(data_type, IntegralType):
        whole = value.cast("bigint")
        mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), whole.bitwiseAND(F.lit(63)).cast("int"))
        groups = rows.groupBy(F.shiftright(whole, 6).alias("word")).agg(
            F.bit_or(mark).alias("seen"), n, F.min(whole).alias("low"), F.max(whole).alias("high"))
        found, low, high = F.sum(F.bit_count("seen")), F.min("low"), F.max("high")
    else:
        groups = rows.groupBy(value.alias("v")).agg(n)
        found, low, high = F.count(F.lit(1)), F.min("v"), F.max("v")
    return groups.agg(found.alias("found"), F.sum("n").alias("n"), low.alias("low"), high.alias("high")).select(
        F.coalesce("found", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("values"),
        value_text(F.col("low"), data_type).alias("min_value"), value_text(F.col("high"), data_type).alias("max_value"))


def _exact_stats(frames: dict[str, DataFrame]) -> DataFrame:
    """:func:`column_facts` of every column of every frame, with the frame's ``row_count``."""
    parts = []
    for t, df in frames.items():
        known = known_row_count(df)
        rows = F.lit(df.count() if known is None else known).cast("bigint")
        parts += [column_facts(df, c).select(F.lit(t).alias("table_name"), rows.alias("row_count"),
                                             F.lit(c).alias("column_name"), "*") for c in df.columns]
    return reduce(DataFrame.unionByName, parts)


def _approx_stats(frames: dict[str, DataFrame], rsd: float) -> DataFrame:
    """Counts and extremes of every column, with a distinct count from one HyperLogLog++ sketch a column.

    Sketches merge map-side, so no values are shuffled.
    """
    stats = reduce(DataFrame.unionByName, [_table_stats(df, t) for t, df in frames.items()])
    longs = reduce(DataFrame.unionByName, [_values(df, t) for t, df in frames.items()])
    return stats.join(longs.groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("v", rsd).cast("bigint").alias("distinct_count")), ["table_name", "column_name"], "left")


def column_profile(frames: dict[str, DataFrame], approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row per column of each frame: rows, NULLs, NULL share, distinct count, min and max.

    Extremes follow the column's own type order. ``approx`` estimates the distinct counts.
    """
    out = _approx_stats(frames, rsd) if approx else _exact_stats(frames)
    null_count = (F.col("row_count") - F.col("values")).cast("bigint")
    return out.select(
        "table_name", "column_name", F.col("row_count").cast("bigint").alias("row_count"),
        null_count.alias("null_count"), pct(null_count, F.col("row_count")).alias("null_pct"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value", "max_value")


def storage_facts(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    """Size in KB and first and last modification time of the data files of a stored table.

    The files are listed by Spark's binary-file source with only path, length and time selected,
    so no file content is read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(folders)
             .select("length", "modificationTime"))
    return files.agg(
        (F.sum("length").cast("decimal(38,2)") / F.lit(1024)).cast("decimal(18,2)").alias("size_kb"),
        F.min("modificationTime").cast("timestamp_ntz").alias("created_at"),
        F.max("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    ).select(F.lit(table).alias("table_name"), "*")
