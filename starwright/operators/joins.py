"""Join helpers that broadcast only inputs of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.config import BROADCAST_MAX_ROWS, ROWS_PER_TASK, reliable_checkpoint


ROW_COUNT_ATTR = "_starwright_row_count"


def known_row_count(df: DataFrame) -> int | None:
    """Row count recorded for a stored table when it was written, if any."""
    return getattr(df, ROW_COUNT_ATTR, None)


def with_row_count(df: DataFrame, n: int) -> DataFrame:
    """Attach a row count measured while the table was written."""
    setattr(df, ROW_COUNT_ATTR, n)
    return df


def task_count(spark: SparkSession, rows: int) -> int:
    """Partitions for ``rows`` rows: one for each core at least, and more as a table grows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``known_rows`` skips the count when the size follows from parameters (a calendar window,
    a fixed list). Above the bound the frame is returned unmarked, and Spark shuffles both
    sides, with adaptive execution splitting skewed keys.
    """
    if known_rows is None:
        known_rows = known_row_count(df)
    n = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def is_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a lookup table has at most ``max_rows`` rows."""
    rows = known_row_count(dim)
    return (dim.count() if rows is None else rows) <= max_rows


def unknown_keys(df: DataFrame, col: str, dim: DataFrame, dim_col: str,
                 max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``__k``: the different keys of ``df`` that a large ``dim`` lacks, NULL not among them.

    Only different keys move to meet the dimension. The unknown ones are few as a rule, so they are broadcast,
    and neither a large table nor its frequent keys are shuffled.
    """
    keys = df.select(F.col(col).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    unknown = reliable_checkpoint(keys.join(dim.select(F.col(dim_col).alias("__k")), "__k", "left_anti"))
    return bounded_broadcast(unknown, max_broadcast_rows)


def keep_existing(df: DataFrame, col: str, dim: DataFrame, dim_col: str,
                  max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``df`` whose ``col`` exists in ``dim``; a NULL key never exists.

    The dimension's keys are broadcast when their count is within ``max_broadcast_rows``, otherwise
    the :func:`unknown_keys` are.
    """
    if is_small(dim, max_broadcast_rows):
        keys = dim.select(F.col(dim_col).alias("__k"))
        return df.join(F.broadcast(keys), F.col(col) == F.col("__k"), "left_semi")
    unknown = unknown_keys(df, col, dim, dim_col, max_broadcast_rows)
    return df.filter(F.col(col).isNotNull()).join(unknown, F.col(col) == F.col("__k"), "left_anti")


def drop_existing(df: DataFrame, col: str, dim: DataFrame, dim_col: str,
                  null_is_orphan: bool = False, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``df`` whose ``col`` matches no ``dim_col`` (orphans).

    With ``null_is_orphan`` false a NULL key is not an orphan, also against an empty dimension;
    with it true, a NULL key always is. Rows stay in place unless NULL keys count: then ``df``
    should hold few rows per key.
    """
    if not null_is_orphan and not is_small(dim, max_broadcast_rows):
        return df.join(unknown_keys(df, col, dim, dim_col, max_broadcast_rows), F.col(col) == F.col("__k"), "left_semi")
    keys = dim.select(F.col(dim_col).alias("__k"))
    if null_is_orphan:
        return df.join(keys, F.col(col) == F.col("__k"), "left_anti")
    return df.filter(F.col(col).isNotNull()).join(F.broadcast(keys), F.col(col) == F.col("__k"), "left_anti")


def map_distinct(df: DataFrame, col, outputs: dict, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add columns computed from ``col`` by evaluating each expression once per distinct value.

    ``col`` is a column name or a list of names; ``outputs`` maps new column names to functions
    of the value column(s). Rule chains over text (collation-aware matching) cost far more per
    row than a hash lookup, and columns such as categories, cities or statuses hold few distinct
    values, so the rules run on the distinct values and the results join back on the raw values
    (NULL matching NULL). The lookup is broadcast when its size allows, else shuffled.
    """
    cols = [col] if isinstance(col, str) else list(col)
    keys = [f"__v{i}" for i in range(len(cols))]
    vals = df.select(*[F.col(c).alias(k) for c, k in zip(cols, keys)]).distinct()
    lookup = vals.select(*keys, *[fn(*[F.col(k) for k in keys]).alias(name) for name, fn in outputs.items()])
    lookup = bounded_broadcast(lookup, max_rows)
    cond = None
    for c, k in zip(cols, keys):
        one = df[c].eqNullSafe(lookup[k])
        cond = one if cond is None else (cond & one)
    return df.join(lookup, cond, "left").drop(*keys)
