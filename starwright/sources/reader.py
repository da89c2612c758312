"""Schema-checked access to the operational tables.

Each table is a Parquet file or folder named ``<table>.parquet`` under a source root. The reader
compares the stored column names and types with the declared schema and fails on any difference,
so a changed extract stops the load instead of loading wrong values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType, name: str = "") -> DataFrame:
    """Read Parquet at ``path`` and check it against ``schema``; raise :class:`SchemaMismatch`."""
    df = spark.read.parquet(path)
    found, wanted = _shape(df.schema), _shape(schema)
    if found != wanted:
        raise SchemaMismatch(f"{name or path}: stored columns {found} differ from declared {wanted}")
    return df


class Sources:
    """Lazy, schema-checked views of the operational tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root
        self.schemas = dict(RAW_SCHEMAS if schemas is None else schemas)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_declared(
                self.spark, table_path(self.root, name), self.schemas[name], name)
        return self._cache[name]

    def names(self) -> list[str]:
        return list(self.schemas)
