"""The warehouse's validation suite and its summaries.

Fifteen checks: five foreign keys, three completeness, three range, one date order, one
uniqueness, one mean bound and one distribution row per category. Results are stored in
``dq_results``, replacing the previous run.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.config import DEFAULT_AS_OF
from starwright.functions.text import fold
from starwright.operators.integrity import orphans
from starwright.operators.quality import (
    Check,
    blank_count,
    run_checks,
    status_rank,
    with_time,
)
from starwright.plans import rules as R
from starwright.plans.warehouse import warehouse_for

FK = "Integridad Referencial"
COMPLETE = "Completitud de Datos"
LOGIC = "Lógica de Negocio"

# Type of the checks that look keys up in their dimension.
KEYS = "FK Validation"


def _fk(fact: str, key: str, dim: str) -> Check:
    return Check(FK, fact, key, KEYS, f"Registros en {fact} con {key} que no existe en {dim}",
                 F.sum("rows"), R.STATUS_ERROR, R.STATUS_PASS)


def unknown_keys(fact: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    """``key, rows``: each key of ``fact`` that is NULL or not in ``dim``, with its fact rows.

    Rows are counted per key first, so a large fact doesn't move to meet its dimension.
    """
    return orphans(fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows")), key, dim, key, null_is_orphan=True)


def _fact_checks(wh, fact: str, keys: dict[str, str], checks: list[Check], only: str | None) -> DataFrame:
    """Run ``checks`` of type ``only`` (None: all) on a fact, each key check on the unknown keys."""
    f = wh.table(fact)
    wanted = [c for c in checks if only in (None, c.check_type)]
    parts = [run_checks(unknown_keys(f, c.column_name, wh.table(keys[c.column_name])), [c], wh.as_of)
             for c in wanted if c.check_type == KEYS]
    if others := [c for c in wanted if c.check_type != KEYS]:
        parts.append(run_checks(f, others, wh.as_of))
    return reduce(DataFrame.unionByName, parts)


def _sales_checks(wh, only: str | None = None) -> DataFrame:
    checks = [
        _fk("fact_sales", "date_key", "dim_date"),
        _fk("fact_sales", "product_id", "dim_product"),
        _fk("fact_sales", "customer_id", "dim_customer"),
        Check(COMPLETE, "fact_sales", "quantity", "NULL Check", "Ventas sin cantidad",
              F.count_if(F.col("quantity").isNull()), R.STATUS_ERROR, R.STATUS_PASS),
        Check(LOGIC, "fact_sales", "quantity", "Range Check", "Ventas con cantidad menor o igual a cero",
              F.count_if(F.col("quantity") <= 0), R.STATUS_ERROR, R.STATUS_PASS),
        Check(LOGIC, "fact_sales", "unit_price", "Range Check",
              "Ventas con precio unitario menor o igual a cero",
              F.count_if(F.col("unit_price") <= 0), R.STATUS_ERROR, R.STATUS_PASS),
    ]
    keys = {"date_key": "dim_date", "product_id": "dim_product", "customer_id": "dim_customer"}
    return _fact_checks(wh, "fact_sales", keys, checks, only)


def _mean_check(wh) -> DataFrame:
    f = wh.table("fact_sales")
    lo, hi = R.MEAN_TOTAL_BOUNDS
    agg = f.agg(F.sum("total").cast("decimal(38,2)").alias("s"), F.count(F.lit(1)).alias("n"))
    mean = F.round(F.col("s") / F.col("n"), 6).cast("decimal(38,6)")
    empty = F.col("n") == 0
    out = agg.select(
        F.lit("Estadísticas").alias("category"), F.lit("fact_sales").alias("table_name"),
        F.lit("total").alias("column_name"), F.lit("Stats Check").alias("check_type"),
        F.when(empty, F.lit(R.STATUS_PASS))
         .when((F.col("s") < F.lit(lo) * F.col("n")) | (F.col("s") > F.lit(hi) * F.col("n")),
               F.lit(R.STATUS_WARNING))
         .otherwise(F.lit(R.STATUS_PASS)).alias("status"),
        F.when(empty, F.lit("Verificación de promedio de ventas: sin ventas"))
         .otherwise(F.concat(F.lit("Verificación de promedio de ventas: "), mean.cast("string")))
         .alias("description"),
        F.col("n").cast("bigint").alias("affected_rows"),
        F.lit(None).cast("string").alias("detail"))
    return with_time(out, wh.as_of)


def _inventory_checks(wh, only: str | None = None) -> DataFrame:
    return _fact_checks(wh, "fact_inventory", {"product_id": "dim_product"}, [
        _fk("fact_inventory", "product_id", "dim_product"),
        Check(LOGIC, "fact_inventory", "quantity", "Range Check", "Inventario con cantidad negativa",
              F.count_if(F.col("quantity") < 0), R.STATUS_WARNING, R.STATUS_PASS),
    ], only)


def _shipment_checks(wh, only: str | None = None) -> DataFrame:
    # Day keys are yyyymmdd, so comparing keys compares the calendar days they name.
    return _fact_checks(wh, "fact_shipments", {"customer_id": "dim_customer"}, [
        _fk("fact_shipments", "customer_id", "dim_customer"),
        Check(LOGIC, "fact_shipments", "delivery_date_key", "Date Logic",
              "Envíos entregados antes de la fecha de envío",
              F.count_if(F.col("delivery_date_key") < F.col("ship_date_key")), R.STATUS_ERROR, R.STATUS_PASS),
    ], only)


def _product_checks(wh, only: str | None = None) -> DataFrame:
    checks = [
        Check(COMPLETE, "dim_product", "product_name", "NULL Check", "Nombre de producto ausente o en blanco",
              blank_count("product_name"), R.STATUS_ERROR, R.STATUS_PASS),
        Check("Calidad de Datos", "dim_product", "product_name", "Duplicate Check",
              "Posibles valores duplicados en nombres de producto",
              F.count(F.lit(1)) - F.count_distinct(fold(F.col("product_name"))), R.STATUS_WARNING, R.STATUS_PASS),
    ]
    return run_checks(wh.table("dim_product"), [c for c in checks if only in (None, c.check_type)], wh.as_of)


def _customer_checks(wh) -> DataFrame:
    return run_checks(wh.table("dim_customer"), [
        Check(COMPLETE, "dim_customer", "customer_name", "NULL Check", "Nombre de cliente ausente o en blanco",
              blank_count("customer_name"), R.STATUS_ERROR, R.STATUS_PASS),
    ], wh.as_of)


def _distribution(wh) -> DataFrame:
    p = wh.table("dim_product")
    per = p.groupBy(fold(F.col("category")).alias("k")).agg(
        F.min("category").alias("category_shown"), F.count(F.lit(1)).alias("n"))
    out = per.select(
        F.lit("Distribución de Datos").alias("category"), F.lit("dim_product").alias("table_name"),
        F.lit("category").alias("column_name"), F.lit("Distribution Check").alias("check_type"),
        F.lit(R.STATUS_INFO).alias("status"),
        F.lit("Distribución de productos por categoría").alias("description"),
        F.col("n").cast("bigint").alias("affected_rows"),
        F.concat(F.lit("Categoría: "), F.col("category_shown"), F.lit(" - Cantidad: "),
                 F.col("n").cast("string")).alias("detail"))
    return with_time(out, wh.as_of)


def check_foreign_keys(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = warehouse_for(spark, sources_dir, as_of)
    return (_sales_checks(wh, KEYS)
            .unionByName(_inventory_checks(wh, KEYS))
            .unionByName(_shipment_checks(wh, KEYS)))


def check_completeness(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = warehouse_for(spark, sources_dir, as_of)
    return (_product_checks(wh, "NULL Check")
            .unionByName(_customer_checks(wh))
            .unionByName(_sales_checks(wh, "NULL Check")))


def check_ranges(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = warehouse_for(spark, sources_dir, as_of)
    return (_sales_checks(wh, "Range Check")
            .unionByName(_inventory_checks(wh, "Range Check")))


def check_date_order(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = warehouse_for(spark, sources_dir, as_of)
    return _shipment_checks(wh, "Date Logic")


def check_uniqueness(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = warehouse_for(spark, sources_dir, as_of)
    return _product_checks(wh, "Duplicate Check")


def check_mean_bounds(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _mean_check(warehouse_for(spark, sources_dir, as_of))


def check_distribution(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _distribution(warehouse_for(spark, sources_dir, as_of))


def _suite(wh) -> DataFrame:
    return (_sales_checks(wh).unionByName(_inventory_checks(wh)).unionByName(_shipment_checks(wh))
            .unionByName(_product_checks(wh)).unionByName(_customer_checks(wh))
            .unionByName(_mean_check(wh)).unionByName(_distribution(wh)))


CHECKED = ("dim_date", "dim_product", "dim_customer", "fact_sales", "fact_inventory", "fact_shipments")


def validation_suite(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """All checks of this run; ``dq_results`` is replaced with them."""
    wh = warehouse_for(spark, sources_dir, as_of)
    wh.load(CHECKED)
    return wh.store("dq_results", _suite(wh), made_of={t: wh.entries()[t]["folders"] for t in CHECKED})


def _results(wh) -> DataFrame:
    """The stored results, renewed when a checked table was loaded again since."""
    return wh.derived("dq_results", CHECKED, _suite)


def validation_summary(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Result rows per status, errors first."""
    res = _results(warehouse_for(spark, sources_dir, as_of))
    per = res.groupBy("status").agg(F.count(F.lit(1)).alias("checks"))
    return (per.withColumn("rank", status_rank(F.col("status"), R.STATUS_RANK, R.STATUS_RANK_OTHER))
            .orderBy("rank", "status"))


def _findings(spark, sources_dir, status: str, as_of: datetime) -> DataFrame:
    res = _results(warehouse_for(spark, sources_dir, as_of))
    return (res.filter(F.col("status") == status)
            .select("table_name", "column_name", "check_type", "description", "affected_rows")
            .orderBy(F.col("affected_rows").desc(), "table_name", "column_name"))


def validation_errors(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _findings(spark, sources_dir, R.STATUS_ERROR, as_of)


def validation_warnings(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _findings(spark, sources_dir, R.STATUS_WARNING, as_of)
