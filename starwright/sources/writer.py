"""Writing warehouse tables as Parquet.

``overwrite`` replaces a table (truncate and reload), ``append`` adds rows and ``ignore`` creates
the table only when absent. A table is never overwritten by a plan that reads it: callers write
changed versions to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MODES = {"append", "overwrite", "ignore", "error"}


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                sort_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``; ``sort_by`` orders rows inside each file for min/max pruning."""
    if mode not in _MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode(mode).option("compression", "zstd").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark resolves it to."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
