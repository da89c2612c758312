"""Catalog jobs: table and column catalogs of the warehouse and profiles of the raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from starwright.config import DEFAULT_AS_OF
from starwright.operators import catalog as profiling
from starwright.operators.catalog import storage_facts
from starwright.operators.reports import top_k
from starwright.plans import rules as R
from starwright.plans.model import MODEL_TABLES, SPECS, table_kind
from starwright.plans.warehouse import warehouse_for
from starwright.sources.schemas import RAW_TABLES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Exact profile of every column of the twelve raw tables."""
    wh = warehouse_for(spark, sources_dir, as_of)
    return profiling.column_profile({t: wh.src(t) for t in RAW_TABLES})


def column_profile_approx(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Profile of every raw column with sketch-based distinct counts (1% relative error)."""
    wh = warehouse_for(spark, sources_dir, as_of)
    prof = profiling.column_profile({t: wh.src(t) for t in RAW_TABLES}, approx=True)
    return prof.select("table_name", "column_name", "row_count", "null_pct",
                       F.col("distinct_count").cast("double").alias("approx_distinct"))


def catalog_tables(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per model table with kind, description, rows, size, times, references and grain;
    stored as ``meta_tables``."""
    wh = warehouse_for(spark, sources_dir, as_of)
    spec_rows = [(t, table_kind(t), SPECS[t].description or R.DEFAULT_DESCRIPTION,
                  ", ".join(SPECS[t].dependencies) or None, SPECS[t].grain) for t in MODEL_TABLES]
    specs = spark.createDataFrame(spec_rows, StructType([
        StructField("table_name", StringType()), StructField("kind", StringType()),
        StructField("description", StringType()), StructField("dependencies", StringType()),
        StructField("grain", StringType())]))
    counts = _union([wh.table(t).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(t).alias("table_name"), "row_count") for t in MODEL_TABLES])
    storage = _union([storage_facts(spark, wh.entries()[t]["folders"], t) for t in MODEL_TABLES])
    out = (specs.join(counts, "table_name").join(storage, "table_name", "left")
           .select("table_name", "kind", "description", F.col("row_count").cast("bigint"), "size_kb",
                   "created_at", "modified_at", "dependencies", "grain"))
    return wh.store("meta_tables", out)


def _column_specs(spark: SparkSession) -> DataFrame:
    rows = []
    for t in MODEL_TABLES:
        spec = SPECS[t]
        for i, (c, typ) in enumerate(spec.columns):
            ref = spec.references.get(c)
            rows.append((t, c, typ, i == 0, ref is not None, ref[0] if ref else None, ref[1] if ref else None,
                         not (i == 0 or c in spec.not_null), i == 0 or ref is not None,
                         f"{c} de {t}"))
    return spark.createDataFrame(rows, StructType([
        StructField("table_name", StringType()), StructField("column_name", StringType()),
        StructField("data_type", StringType()), StructField("is_pk", BooleanType()),
        StructField("is_fk", BooleanType()), StructField("ref_table", StringType()),
        StructField("ref_column", StringType()), StructField("nullable", BooleanType()),
        StructField("indexed", BooleanType()), StructField("description", StringType())]))


def _catalog_columns(wh) -> DataFrame:
    prof = profiling.column_profile({t: wh.table(t) for t in MODEL_TABLES})
    return (_column_specs(wh.spark).join(prof, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "data_type", "is_pk", "is_fk", "ref_table", "ref_column",
                    "nullable", "indexed", "description", "null_pct", "distinct_count", "min_value",
                    "max_value"))


def catalog_columns(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every column of the model tables with type, key roles, references and profile; stored as
    ``meta_columns``."""
    return warehouse_for(spark, sources_dir, as_of).derived("meta_columns", MODEL_TABLES, _catalog_columns)


def catalog_report(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The first ten fact-table columns of the column catalog by table and column name."""
    cols = catalog_columns(spark, sources_dir, as_of).filter(F.col("table_name").startswith("fact_"))
    best = top_k(cols, 10, [F.col("table_name"), F.col("column_name")])
    return best.select("rank", "table_name", "column_name", "data_type", "is_pk", "is_fk", "ref_table") \
        .orderBy("rank")
