"""Data hygiene jobs: duplicate findings, orphan keys, purges, deduplication and constraints."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.config import DEFAULT_AS_OF
from starwright.functions.text import fold
from starwright.operators import integrity
from starwright.operators.graph import connected_components
from starwright.plans.warehouse import warehouse_for


def _duplicate_emails(wh) -> DataFrame:
    c = wh.table("dim_customer")
    key = fold(F.col("email"))
    dups = integrity.shared_values(c, key, F.col("email").isNotNull() & (key != F.lit("")))
    return dups.select("customer_id", "email",
                       F.concat(F.lit("Email duplicado: "), F.col("email")).alias("note"))


def _duplicate_product_names(wh) -> DataFrame:
    p = wh.table("dim_product")
    dups = integrity.shared_values(p, fold(F.col("product_name")), F.col("product_name").isNotNull())
    return dups.select("product_id", "product_name",
                       F.concat(F.lit("Nombre similar: "), F.col("product_name")).alias("note"))


def duplicate_emails(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers whose e-mail (ignoring trailing spaces) another customer also has."""
    return _duplicate_emails(warehouse_for(spark, sources_dir, as_of))


def duplicate_product_names(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Products whose name (ignoring case and trailing spaces) another product also has."""
    return _duplicate_product_names(warehouse_for(spark, sources_dir, as_of))


def duplicate_report(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Both duplicate findings as one stored list; nothing is deleted."""
    wh = warehouse_for(spark, sources_dir, as_of)
    emails = _duplicate_emails(wh).select(
        F.lit("dim_customer").alias("table_name"), F.lit("customer_id").alias("id_column"),
        F.col("customer_id").alias("id"), "note")
    names = _duplicate_product_names(wh).select(
        F.lit("dim_product").alias("table_name"), F.lit("product_id").alias("id_column"),
        F.col("product_id").alias("id"), "note")
    return wh.store("duplicate_findings", emails.unionByName(names))


# (source table, key column, target table) of the source-level orphan report.
ORPHAN_KEYS = (
    ("invoice_lines", "product_id", "products"),
    ("invoice_lines", "invoice_id", "invoices"),
    ("invoices", "customer_id", "customers"),
    ("invoices", "employee_id", "employees"),
    ("stock_readings", "product_id", "products"),
    ("shipment_orders", "sale_id", "invoices"),
)


def orphan_report(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Source rows whose non-NULL foreign key points to no row of its target."""
    wh = warehouse_for(spark, sources_dir, as_of)
    out = None
    for table, key, target in ORPHAN_KEYS:
        # Repeated rows are removed among the few orphans, not in the whole table.
        bad = integrity.orphans(wh.src(table).select("id", key), key, wh.src(target), "id").distinct()
        part = bad.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                          F.lit(key).alias("column_name"), F.col(key).cast("bigint").alias("value"),
                          F.lit(target).alias("target_table"),
                          F.concat(F.lit(f"{key} sin registro en {target}: "),
                                   F.col(key).cast("string")).alias("note"))
        out = part if out is None else out.unionByName(part)
    return out


def purge_orphan_lines(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct sale lines without those whose non-NULL product is unknown; stored."""
    wh = warehouse_for(spark, sources_dir, as_of)
    lines = wh.src("invoice_lines").dropDuplicates(["id"])
    kept = integrity.keep_known_or_missing(lines, "product_id", wh.src("products"), "id")
    return wh.store("purged/invoice_lines", kept.select(*wh.src("invoice_lines").columns))


def purge_orphan_shipments(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Shipment rows whose product or customer is unknown; both they and the fact without them are stored.

    Rows are those of the unique shipment fact before its existence rules. One finding per row and
    failing key; a missing key is no finding, and its row stays in the fact.
    """
    wh = warehouse_for(spark, sources_dir, as_of)
    loaded = wh.store("purged/fact_shipments_loaded", wh.shipments(unique=True, require_known=False))
    found, kept = None, loaded
    for key, target in (("product_id", "dim_product"), ("customer_id", "dim_customer")):
        part = integrity.orphans(loaded, key, wh.table(target), key).select(
            "source_shipment_id", "source_line_id", "source_detail_id", F.lit(key).alias("column_name"),
            F.col(key).alias("value"), F.lit(target).alias("target_table"))
        found = part if found is None else found.unionByName(part)
        kept = integrity.keep_known_or_missing(kept, key, wh.table(target), key)
    wh.store("purged/fact_shipments", kept)
    return wh.store("shipment_orphans", found)


def deduplicate_lines(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One line per (invoice, product, quantity, price) group: the lowest id."""
    wh = warehouse_for(spark, sources_dir, as_of)
    lines = wh.src("invoice_lines")
    return integrity.lowest_per_group(lines, ["invoice_id", "product_id", "quantity", "unit_price"], "id")


def deduplicate_customers(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One customer per lower-cased e-mail, the lowest id; customers without e-mail all stay."""
    wh = warehouse_for(spark, sources_dir, as_of)
    c = wh.src("customers")
    has_email = F.col("email").isNotNull() & (F.col("email") != F.lit(""))
    kept = integrity.lowest_per_group(c.filter(has_email), [F.lower(F.col("email"))], "id")
    return kept.unionByName(c.filter(~has_email))


def constraint_violations(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Source rows that break the warehouse's key, not-null, length or foreign-key rules."""
    wh = warehouse_for(spark, sources_dir, as_of)
    products, customers = wh.src("products"), wh.src("customers")
    lines, invoices = wh.src("invoice_lines"), wh.src("invoices")

    def too_long(c: str, n: int):
        return F.length(F.col(c)) > n

    parts = [
        integrity.repeated_keys(products, "id", "products"),
        integrity.repeated_keys(customers, "id", "customers"),
        integrity.repeated_keys(lines, "id", "invoice_lines"),
        integrity.repeated_keys(invoices, "id", "invoices"),
        integrity.rule_violations(products, "id", "products", [
            ("not_null", "name", F.col("name").isNull()),
            ("not_null", "category", F.col("category").isNull()),
            ("not_null", "price", F.col("price").isNull()),
            ("length", "name", too_long("name", 255)),
            ("length", "category", too_long("category", 100)),
        ]),
        integrity.rule_violations(customers, "id", "customers", [
            ("not_null", "name", F.col("name").isNull()),
            ("length", "name", too_long("name", 255)),
            ("length", "email", too_long("email", 255)),
            ("length", "phone", too_long("phone", 50)),
            ("length", "city", too_long("city", 100)),
            ("length", "postal_code", too_long("postal_code", 20)),
        ]),
        integrity.rule_violations(lines, "id", "invoice_lines", [
            ("not_null", "quantity", F.col("quantity").isNull()),
            ("not_null", "unit_price", F.col("unit_price").isNull()),
        ]),
    ]
    for key, target in (("product_id", products), ("invoice_id", invoices)):
        bad = integrity.orphans(lines.select("id", key), key, target, "id")
        parts.append(bad.select(F.lit("invoice_lines").alias("table_name"), F.col("id").alias("row_id"),
                                F.lit("foreign_key").alias("rule"), F.lit(key).alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def customer_duplicate_clusters(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers linked through equal e-mail or phone, directly or through chains."""
    wh = warehouse_for(spark, sources_dir, as_of)
    wh.checkpoint_dir()
    c = wh.table("dim_customer")
    edges = (c.filter(F.col("email").isNotNull() & (F.col("email") != ""))
             .select(F.col("customer_id").alias("entity"), F.concat(F.lit("e:"), F.col("email")).alias("value"))
             .unionByName(
                 c.filter(F.col("phone").isNotNull() & (F.col("phone") != ""))
                 .select(F.col("customer_id").alias("entity"),
                         F.concat(F.lit("p:"), F.col("phone")).alias("value"))))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").filter(F.col("cluster_size") >= 2)
            .select(F.col("entity").alias("customer_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))
