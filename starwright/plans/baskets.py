"""Product jobs over sales: what is bought together, and what each version of a product sold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.config import DEFAULT_AS_OF
from starwright.operators.asof import join_version_in_force
from starwright.operators.integrity import one_per_key
from starwright.operators.joins import bounded_broadcast, known_row_count, task_count
from starwright.plans.history import product_history
from starwright.plans.warehouse import warehouse_for

# An invoice with more products is paired in blocks of about this many.
BLOCK_PRODUCTS = 200


def pair_counts(baskets: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """``product_a, product_b, invoices`` for every pair in distinct ``baskets(source_sale_id, product_id)``.

    The products of an invoice are paired inside one row. Those of a very large invoice are dealt into blocks
    first, and each pair of blocks is a row of its own, so no task gathers all its pairs. The number of
    tasks follows the rows, so the pairs that one of them counts stay few as the table grows.
    """
    rows = known_row_count(baskets)
    tasks = task_count(baskets.sparkSession, baskets.count() if rows is None else rows)
    large = (baskets.groupBy("source_sale_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
             .filter("blocks > 1").withColumnRenamed("source_sale_id", "large_id"))
    parts = (baskets.join(bounded_broadcast(large), F.col("source_sale_id") == F.col("large_id"), "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("part", F.expr("CAST(pmod(xxhash64(product_id), blocks) AS int)"))
             .repartition(tasks, "source_sale_id", "blocks", "part").groupBy("source_sale_id", "blocks", "part")
             .agg(F.collect_list("product_id").alias("products")))
    own = parts.select("products", F.col("products").alias("others"), F.lit(True).alias("same"))
    split = parts.filter("blocks > 1")
    later = split.select("source_sale_id", F.col("part").alias("other"), F.col("products").alias("others"))
    across = (split.filter("part < blocks - 1").withColumn("other", F.explode(F.expr("sequence(part + 1, blocks - 1)")))
              .join(later, ["source_sale_id", "other"]).select("products", "others", F.lit(False).alias("same")))
    return (own.unionByName(across)
            .select("same", "others", F.explode("products").alias("one")).select("same", "one", F.explode("others").alias("other"))
            .filter("one < other OR NOT same")
            .groupBy(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"))
            .agg(F.count("*").alias("invoices")))


def products_bought_together(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every pair of products that share an invoice, with support, confidences and lift."""
    wh = warehouse_for(spark, sources_dir, as_of)
    sales = wh.table("fact_sales")
    baskets = wh.store("baskets", one_per_key(sales.select("source_sale_id", "product_id"), "product_id",
                                              near="source_sale_id", rows=known_row_count(sales)))
    total = baskets.agg(F.count_distinct("source_sale_id")).first()[0]
    bought = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    a, b = (bounded_broadcast(bought.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")))
            for x in "ab")
    both = F.col("invoices").cast("double")
    return (pair_counts(baskets).join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "invoices", (both / total).alias("support"),
                    (both / F.col("n_a")).alias("confidence_ab"), (both / F.col("n_b")).alias("confidence_ba"),
                    (both * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def sales_by_product_version(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sales of each product version while it was in force, against its list price."""
    wh = warehouse_for(spark, sources_dir, as_of)
    sold = (wh.src("invoices").filter(wh.calendar.contains(F.col("sold_at")))
            .select(F.col("id").alias("source_sale_id"), "sold_at"))
    # Lines of a product seldom share their time, so they combine only once their version is known.
    sales = wh.table("fact_sales").join(sold, "source_sale_id").select("product_id", "sold_at", "quantity", "total")
    versions = (product_history(wh.src("products"), wh.src("product_changes"), wh.as_of)
                .select("product_id", "valid_from", "valid_to", "category", F.col("price").alias("list_price")))
    value = (F.col("units").cast("decimal(12,0)") * F.col("list_price")).cast("decimal(28,2)")
    return (join_version_in_force(sales, versions, "product_id", "sold_at", times=sold)
            .groupBy("product_id", "valid_from", "category", "list_price")
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("total").cast("decimal(28,2)").alias("revenue"))
            .withColumn("list_value", value)
            .withColumn("realization", F.col("revenue").cast("double") / F.nullif(F.col("list_value").cast("double"), F.lit(0.0))))
