"""As-of join: each event with the version of its key that was in force at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month(ts: Column) -> Column:
    return (F.year(ts) * 12 + F.month(ts)).cast("int")


def join_version_in_force(events: DataFrame, versions: DataFrame, key: str, ts: str,
                          valid_from: str = "valid_from", valid_to: str = "valid_to",
                          times: DataFrame | None = None) -> DataFrame:
    """Join every event to the one version of ``key`` with ``valid_from <= ts < valid_to``.

    A version without an end is open. Events before a key's first version get that one; events whose key has no
    version get none and drop out. ``versions`` must follow each other without gaps.

    Versions are laid out by calendar month and joined on key and month, so an event meets only the versions of
    its own month, and a key with very many events is dealt over its months. ``times`` may be a table with a
    column ``ts`` that holds all times of the events and is cheaper to read than ``events``.
    """
    span = (events if times is None else times).agg(F.min(_month(F.col(ts))).alias("low"), F.max(_month(F.col(ts))).alias("high")).first()
    low, high = F.lit(span["low"] or 0), F.lit(span["high"] or 0)
    first = versions.groupBy(key).agg(F.min(valid_from).alias("__first"))
    since = F.when(F.col(valid_from) == F.col("__first"), low).otherwise(F.greatest(low, _month(F.col(valid_from))))
    until = F.least(high, F.coalesce(_month(F.col(valid_to)), high))
    monthly = (versions.join(first, key)
               .withColumns({"__since": since, "__until": until}).filter("__since <= __until")
               .withColumn("__month", F.explode(F.sequence("__since", "__until"))).drop("__since", "__until"))
    rows = events.withColumn("__month", _month(F.col(ts))).join(monthly, [key, "__month"])
    begun = (F.col(ts) >= F.col(valid_from)) | (F.col(valid_from) == F.col("__first"))
    return (rows.filter(begun & (F.col(valid_to).isNull() | (F.col(ts) < F.col(valid_to))))
            .drop("__month", "__first"))
