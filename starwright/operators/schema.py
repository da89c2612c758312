"""Conforming a DataFrame to a declared table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, schema: StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order and types, omitted columns filled.

    Omitted columns take their entry in ``defaults`` (a literal) or NULL. A column present with an
    explicit NULL stays NULL; defaults only stand in for columns the input does not have. Columns
    not in the schema are dropped.
    """
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)
