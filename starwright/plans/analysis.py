"""Business reports over the stored warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.config import DEFAULT_AS_OF
from starwright.functions.dates import date_key, date_of_key
from starwright.functions.text import ci_equal
from starwright.operators.joins import bounded_broadcast, map_distinct
from starwright.operators.reports import cube_report, hierarchy_rollup, rank_few, top_k
from starwright.plans import retail
from starwright.plans.model import DIMENSIONS, FACTS, table_kind
from starwright.plans import rules as R
from starwright.plans.warehouse import warehouse_for

SUM_MONEY = "decimal(28,2)"


def _revenue(col: str = "total") -> F.Column:
    return F.sum(col).cast(SUM_MONEY)


def _calendar(wh) -> DataFrame:
    cal = wh.table("dim_date")
    return bounded_broadcast(cal, known_rows=wh.calendar.days)


def top_products(spark: SparkSession, sources_dir: str, k: int = 5,
                 as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` products with the highest revenue; ties go to the lower id.

    Sales aggregate on the product id first; only the ``k`` winners are joined to their names.
    """
    wh = warehouse_for(spark, sources_dir, as_of)
    per = (wh.table("fact_sales").groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("units"),
                _revenue().alias("revenue")))
    best = top_k(per, k, [F.col("revenue").desc(), F.col("product_id").asc()])
    names = wh.table("dim_product").select("product_id", "product_name", "category")
    return (best.join(names, "product_id", "left")
            .select("rank", "product_id", "product_name", "category", "line_count", "units", "revenue")
            .orderBy("rank"))


def top_customers(spark: SparkSession, sources_dir: str, k: int = 5,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` customers with the highest spend; ties go to the lower id."""
    wh = warehouse_for(spark, sources_dir, as_of)
    per = (wh.table("fact_sales").groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("line_count"), _revenue().alias("spend")))
    best = top_k(per, k, [F.col("spend").desc(), F.col("customer_id").asc()])
    names = wh.table("dim_customer").select("customer_id", "customer_name")
    return (best.join(names, "customer_id", "left")
            .select("rank", "customer_id", "customer_name", "line_count", "spend").orderBy("rank"))


def employee_sales_ranking(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Employees ranked by revenue, ties to the lower id."""
    wh = warehouse_for(spark, sources_dir, as_of)
    per = (wh.table("fact_sales").groupBy("employee_id")
           .agg(F.count_distinct("source_sale_id").alias("invoices"),
                F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue")))
    ranked = rank_few(per, [F.col("revenue").desc(), F.col("employee_id").asc()])
    names = wh.table("dim_employee").select("employee_id", "employee_name", "job_title")
    return (ranked.join(names, "employee_id", "left")
            .select(F.col("rank").cast("int"), "employee_id", "employee_name", "job_title",
                    "invoices", "lines", "revenue"))


def sales_time_rollup(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, units and lines along year > quarter > month > day, with subtotals."""
    wh = warehouse_for(spark, sources_dir, as_of)
    sales = wh.table("fact_sales").join(_calendar(wh), "date_key")
    out = hierarchy_rollup(sales, ["year", "quarter", "month", "day"],
                           [_revenue().alias("revenue"), F.sum("quantity").cast("bigint").alias("units"),
                            F.count(F.lit(1)).alias("lines")])
    return out.select("level", "year", "quarter", "month", "day", "revenue", "units", "lines")


def sales_category_rollup(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue per product with category subtotals and a grand total."""
    wh = warehouse_for(spark, sources_dir, as_of)
    sales = wh.table("fact_sales").join(wh.table("dim_product").select("product_id", "category"),
                                        "product_id")
    out = hierarchy_rollup(sales, ["category", "product_id"],
                           [_revenue().alias("revenue"), F.sum("quantity").cast("bigint").alias("units"),
                            F.count(F.lit(1)).alias("lines")])
    return out.select("level", "category", "product_id", "revenue", "units", "lines")


def _customer_regions(wh) -> DataFrame:
    """Customer id, city and region; the region rules run once per distinct city."""
    c = wh.table("dim_customer").select("customer_id", "city")
    return map_distinct(c, "city", {"region": retail.region_of})


def sales_geo_rollup(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue per customer city with region subtotals and a grand total."""
    wh = warehouse_for(spark, sources_dir, as_of)
    sales = wh.table("fact_sales").join(_customer_regions(wh), "customer_id")
    out = hierarchy_rollup(sales, ["region", "city"],
                           [_revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"),
                            F.count_distinct("customer_id").alias("customers")])
    return out.select("level", "region", "city", "revenue", "lines", "customers")


def sales_cube(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue over year x category x region with every subtotal combination."""
    wh = warehouse_for(spark, sources_dir, as_of)
    sales = (wh.table("fact_sales")
             .join(_calendar(wh).select("date_key", "year"), "date_key")
             .join(wh.table("dim_product").select("product_id", "category"), "product_id")
             .join(_customer_regions(wh).select("customer_id", "region"), "customer_id"))
    out = cube_report(sales, ["year", "category", "region"],
                      [_revenue().alias("revenue"), F.count(F.lit(1)).alias("lines")])
    return out.select("grouping_id", "year", "category", "region", "revenue", "lines")


def monthly_category_revenue(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue and units per category with the category's share of the month."""
    wh = warehouse_for(spark, sources_dir, as_of)
    sales = (wh.table("fact_sales")
             .join(_calendar(wh).select("date_key", "year", "month"), "date_key")
             .join(wh.table("dim_product").select("product_id", "category"), "product_id"))
    per = (sales.groupBy("year", "month", "category")
           .agg(_revenue().alias("revenue"), F.sum("quantity").cast("bigint").alias("units")))
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    share = F.when(month_total == 0, F.lit(None)).otherwise(
        F.col("revenue").cast("double") / month_total.cast("double"))
    return per.select("year", "month", "category", "revenue", "units", share.alias("share"))


def holiday_sales_summary(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sales on flagged holidays against other days, per year."""
    wh = warehouse_for(spark, sources_dir, as_of)
    sales = wh.table("fact_sales").join(_calendar(wh).select("date_key", "year", "is_holiday"),
                                        "date_key")
    per = (sales.groupBy("year", "is_holiday")
           .agg(_revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"),
                F.count_distinct("date_key").alias("sale_days")))
    return per.withColumn("revenue_per_day",
                          F.col("revenue").cast("double") / F.col("sale_days").cast("double"))


def inventory_daily_snapshot(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Closing, minimum and maximum stock per product and day, with the number of readings.

    The closing reading is the one with the latest time (then the larger id), taken with an
    aggregate rather than a window, so a product read very often still aggregates map-side.
    """
    wh = warehouse_for(spark, sources_dir, as_of)
    fact, _ = retail.fact_inventory(wh.src("stock_readings"), wh.calendar, wh.table("dim_product"),
                                    wh.as_of, keep_reading_time=True)
    return (fact.groupBy("product_id", "date_key")
            .agg(F.max_by("quantity", F.struct("updated_at", "source_inventory_id")).alias("closing_quantity"),
                 F.count(F.lit(1)).alias("readings"),
                 F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity")))


def _orders_of_unique_fact(wh) -> DataFrame:
    """One row per shipment order of the unique shipment fact; its rows agree on these columns."""
    f = wh.table("fact_shipments_unique")
    return (f.groupBy("source_shipment_id")
            .agg(F.min("carrier_id").alias("carrier_id"), F.min("ship_date_key").alias("ship_date_key"),
                 F.min("est_date_key").alias("est_date_key"),
                 F.min("delivery_date_key").alias("delivery_date_key"),
                 F.min("est_hours").alias("est_hours"), F.min("actual_hours").alias("actual_hours"),
                 F.min("cost").alias("cost"), F.min("method").alias("method")))


def carrier_monthly_cost(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cost and orders per carrier and month, each order's cost counted once."""
    wh = warehouse_for(spark, sources_dir, as_of)
    orders = _orders_of_unique_fact(wh).join(
        _calendar(wh).select(F.col("date_key").alias("ship_date_key"), "year", "month"), "ship_date_key")
    return (orders.groupBy("carrier_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("cost").cast(SUM_MONEY).alias("cost"),
                 F.count_if(ci_equal(F.col("method"), R.EXPRESS_METHOD)).alias("express_orders")))


def carrier_on_time_rate(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of delivered orders per carrier that arrived within the estimated hours."""
    wh = warehouse_for(spark, sources_dir, as_of)
    orders = _orders_of_unique_fact(wh).filter(F.col("actual_hours").isNotNull())
    per = (orders.groupBy("carrier_id")
           .agg(F.count(F.lit(1)).alias("delivered"),
                F.count_if(F.col("actual_hours") <= F.col("est_hours")).alias("on_time")))
    names = wh.table("dim_carrier").select("carrier_id", "carrier_name")
    return (per.join(names, "carrier_id", "left")
            .select("carrier_id", "carrier_name", "delivered", "on_time",
                    (F.col("on_time") / F.col("delivered")).alias("rate")))


def late_shipments(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Delivered orders whose delivery day came after the estimated day."""
    wh = warehouse_for(spark, sources_dir, as_of)
    orders = _orders_of_unique_fact(wh).filter(F.col("delivery_date_key").isNotNull())
    late = F.datediff(date_of_key(F.col("delivery_date_key")), date_of_key(F.col("est_date_key")))
    return (orders.withColumn("days_late", late.cast("int"))
            .filter(F.col("days_late") >= 1)
            .select(F.col("source_shipment_id").alias("shipment_id"), "carrier_id", "ship_date_key",
                    "est_date_key", "delivery_date_key", "days_late"))


def shipments_by_status(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Delivered shipment fact rows per status with the mean whole days to delivery."""
    wh = warehouse_for(spark, sources_dir, as_of)
    cal = _calendar(wh)
    f = (wh.table("fact_shipments").filter(F.col("delivery_date_key").isNotNull())
         .join(cal.select(F.col("date_key").alias("ship_date_key"), F.col("date").alias("ship_day")),
               "ship_date_key")
         .join(cal.select(F.col("date_key").alias("delivery_date_key"), F.col("date").alias("delivery_day")),
               "delivery_date_key")
         .join(F.broadcast(wh.table("dim_ship_status").select("status_id", "status_name")), "status_id"))
    per = (f.groupBy("status_name")
           .agg(F.count(F.lit(1)).alias("shipments"),
                F.sum(F.datediff("delivery_day", "ship_day")).alias("__days")))
    mean_days = F.expr("cast(__days / shipments as int)")
    return rank_few(per.withColumn("mean_days", mean_days),
                        [F.col("shipments").desc(), F.col("status_name").asc()]) \
        .select(F.col("rank").cast("int"), "status_name", "shipments", "mean_days")


def table_row_counts(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Row count of each model table, dimensions first, then by name."""
    wh = warehouse_for(spark, sources_dir, as_of)
    parts = [wh.table(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), F.lit(table_kind(t)).alias("kind"), "row_count")
             for t in DIMENSIONS + FACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    group = F.when(F.col("kind") == "Dimensión", 0).otherwise(1)
    return rank_few(out, [group, F.col("table_name")]).select(
        "table_name", "kind", "row_count", F.col("rank").cast("int"))


SAMPLE_KEYS = (
    ("dim_product", ("product_id",)),
    ("dim_customer", ("customer_id",)),
    ("dim_date", ("date_key",)),
    ("fact_sales", ("source_line_id",)),
    ("fact_inventory", ("source_inventory_id",)),
    ("fact_shipments", ("source_shipment_id", "source_line_id", "source_detail_id", "source_route_id")),
)


def table_samples(spark: SparkSession, sources_dir: str, n: int = 3,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ``n`` rows with the lowest key of six main tables, as key text."""
    wh = warehouse_for(spark, sources_dir, as_of)
    out = None
    for name, key in SAMPLE_KEYS:
        rows = wh.table(name).select(*key).orderBy(*key).limit(n)
        part = (rows.withColumn("position", F.row_number().over(Window.orderBy(*key)).cast("int"))
                .select(F.lit(name).alias("table_name"), "position",
                        F.concat_ws("/", *[F.col(c).cast("string") for c in key]).alias("key_text")))
        out = part if out is None else out.unionByName(part)
    return out


def shipments_by_region(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Shipment orders per destination region: orders, delivered orders and mean delivery days.

    Over the unique shipment fact: an order counts once per region it ships to; the mean is over
    delivered orders, from ship day to delivery day.
    """
    wh = warehouse_for(spark, sources_dir, as_of)
    regions = bounded_broadcast(wh.table("dim_location").select(
        F.col("location_id").alias("destination_id"), "region"))
    f = wh.table("fact_shipments_unique").join(regions, "destination_id")
    per_order = (f.groupBy("region", "source_shipment_id")
                 .agg(F.min("ship_date_key").alias("s"), F.min("delivery_date_key").alias("d")))
    days = F.datediff(date_of_key(F.col("d")), date_of_key(F.col("s")))
    return (per_order.groupBy("region")
            .agg(F.count(F.lit(1)).alias("orders"), F.count("d").alias("delivered"),
                 F.avg(F.when(F.col("d").isNotNull(), days)).cast("double").alias("mean_days")))


def inventory_stock_value(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Closing stock per day and category, valued at the product's list price.

    A product keeps its last closing stock on days without a reading, up to the last day with any reading.
    """
    wh = warehouse_for(spark, sources_dir, as_of)
    read = inventory_daily_snapshot(spark, sources_dir, as_of).select(
        "product_id", "closing_quantity", date_of_key(F.col("date_key")).alias("day"))
    last = F.lit(read.agg(F.max("day")).first()[0]).cast("date")
    following = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))  # one row a day at most
    snap = (read.withColumn("until", F.coalesce(F.date_sub(following, 1), last))
            .select("product_id", "closing_quantity", F.explode(F.sequence("day", "until")).alias("day"))
            .withColumn("date_key", date_key("day")))
    prices = wh.table("dim_product").select("product_id", "category", "price")
    j = snap.join(prices, "product_id")
    return (j.groupBy("date_key", "category")
            .agg(F.count(F.lit(1)).alias("products"), F.sum("closing_quantity").cast("bigint").alias("units"),
                 F.sum(F.col("closing_quantity").cast("decimal(10,0)") * F.col("price")).cast(SUM_MONEY)
                 .alias("stock_value")))
