"""Dimension builders: calendar, literal dimensions, source-copy dimensions and locations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.functions.dates import date_key, sunday_week
from starwright.functions.keys import prefixed_key, stable_id
from starwright.functions.rules import map_values
from starwright.functions.text import comparison_key, fold
from starwright.operators.quarantine import split_required


def calendar(spark: SparkSession, start: date, end: date, month_names: Sequence[str],
             weekday_names: Sequence[str], quarter_label: str = "Trimestre {q} de {y}") -> DataFrame:
    """One row per day from ``start`` to ``end``, both inclusive, with the date hierarchy.

    A single ``sequence`` is exploded, so the calendar is built without a loop; its size is fixed
    by the bounds, not by the data.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    d = F.col("date")
    months = F.array(*[F.lit(m) for m in month_names])
    weekdays = F.array(*[F.lit(w) for w in weekday_names])
    q_prefix, q_mid = quarter_label.split("{q}")[0], quarter_label.split("{q}")[1].split("{y}")[0]
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.element_at(months, F.month(d)).alias("month_name"),
        sunday_week(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("weekday"),
        F.element_at(weekdays, F.dayofweek(d)).alias("weekday_name"),
        F.concat(F.lit(q_prefix), F.quarter(d).cast("string"), F.lit(q_mid),
                 F.year(d).cast("string")).alias("quarter_name"),
    )


def holiday_flags(cal: DataFrame, month_days: Sequence[tuple[int, int]]) -> DataFrame:
    """Add ``is_holiday``: true exactly on the given (month, day) pairs of every year."""
    codes = [m * 100 + d for m, d in month_days]
    flag = (F.col("month") * 100 + F.col("day")).isin(codes)
    return cal.withColumn("is_holiday", flag)


def calendar_window(as_of: datetime | date, years_before: int, years_after: int) -> tuple[date, date]:
    """Bounds of a calendar spanning whole years around ``as_of``; 29 February maps to the 28th."""
    d = as_of.date() if isinstance(as_of, datetime) else as_of

    def shift(y: int) -> date:
        try:
            return d.replace(year=d.year + y)
        except ValueError:
            return d.replace(year=d.year + y, day=28)

    return shift(-years_before), shift(years_after)


def literal_dimension(spark: SparkSession, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """A dimension given as literal rows with explicit ids."""
    return spark.createDataFrame(list(rows), schema)


def audit_columns(as_of: datetime) -> list[Column]:
    """created_at = load time, modified_at NULL, is_active true."""
    return [F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
            F.lit(None).cast("timestamp_ntz").alias("modified_at"),
            F.lit(True).alias("is_active")]


def build_dimension(src: DataFrame, id_col: str, out_id: str, key_col: str, key_prefix: str,
                    columns: Sequence[Column], required: Sequence[str], as_of: datetime,
                    distinct_ids: bool = False) -> tuple[DataFrame, DataFrame]:
    """Copy a source table into a dimension keyed by its source id.

    Returns (dimension, quarantine). ``columns`` are the projected attributes; rows with a NULL in
    any ``required`` source column go to quarantine. ``distinct_ids`` keeps one row per id for
    sources that may repeat rows; sources whose ids are unique need no such shuffle.
    """
    base = src.dropDuplicates([id_col]) if distinct_ids else src
    good, rejected = split_required(base, required)
    return good.select(
        F.col(id_col).alias(out_id),
        prefixed_key(key_prefix, F.col(id_col)).alias(key_col),
        *columns,
        *audit_columns(as_of),
    ), rejected


def region_lookup(city: Column, regions, default: str) -> Column:
    """Region of a city by whole-name comparison ignoring case and trailing spaces."""
    return map_values(city, regions, default)


def locations(details: DataFrame, routes: DataFrame, regions, default_region: str,
              country: str, as_of: datetime) -> DataFrame:
    """Location dimension: destinations of shipments, then route endpoints not yet present.

    Cities compare ignoring case and trailing spaces. Detail rows give (city, postal code)
    pairs; route origins and destinations add their city with a NULL postal code when no
    location has that city. The spelling kept for a group of equal cities is its smallest.
    ``location_id`` is a hash of the folded city and postal code, so it is stable across runs.
    """
    dest = (details.filter(F.col("city").isNotNull())
            .groupBy(fold("city").alias("city_key"), F.col("postal_code"))
            .agg(F.min("city").alias("city")))
    ends = (routes.select(F.col("origin").alias("city"))
            .unionByName(routes.select(F.col("destination").alias("city")))
            .filter(F.col("city").isNotNull())
            .groupBy(fold("city").alias("city_key"))
            .agg(F.min("city").alias("city")))
    known = dest.select("city_key").distinct()
    extra = (ends.join(known, "city_key", "left_anti")
             .select("city_key", F.lit(None).cast("string").alias("postal_code"), "city"))
    allrows = dest.unionByName(extra)
    return allrows.select(
        stable_id(comparison_key("city"), F.col("postal_code"),
                  F.col("postal_code").isNull()).alias("location_id"),
        F.col("city"),
        F.col("postal_code"),
        F.lit(country).alias("country"),
        region_lookup(F.col("city"), regions, default_region).alias("region"),
        *audit_columns(as_of),
    )
