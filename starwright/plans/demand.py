"""Demand jobs: what each product will sell, how long its stock lasts, and where stock went missing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.config import DEFAULT_AS_OF
from starwright.functions.dates import date_of_key
from starwright.operators.running import running_totals
from starwright.plans import retail
from starwright.plans.warehouse import Warehouse, warehouse_for

PERIOD_DAYS = 28
# A forecast looks back over a year of periods, or over a younger product's own, but never over fewer than three.
YEAR_PERIODS, LEAST_PERIODS = 13, 3


def _sales_until_last_day(wh: Warehouse) -> DataFrame:
    """``product_id, quantity, ago`` of every sale line; ``ago`` counts the days to the latest sale day."""
    sales = wh.table("fact_sales")
    last = date_of_key(F.lit(sales.agg(F.max("date_key")).first()[0]))
    day = date_of_key(F.col("date_key"))
    return sales.select("product_id", "quantity", F.datediff(last, day).alias("ago"))


def _readings(wh: Warehouse) -> DataFrame:
    """The inventory fact's rows with the time of each reading."""
    return retail.fact_inventory(wh.src("stock_readings"), wh.calendar, wh.table("dim_product"), wh.as_of,
                                 keep_reading_time=True)[0]


def _usual_units(periods: str, start: int, known: Column) -> Column:
    """Median of the units in up to a year of ``periods`` from place ``start`` on; ``known`` of them have sales data."""
    count = F.least(F.greatest(known, F.lit(LEAST_PERIODS)), F.lit(YEAR_PERIODS)).cast("int")
    ordered = F.array_sort(F.slice(periods, start, count))
    low, high = (F.floor((count + more) / 2).cast("int") for more in (1, 2))
    return F.greatest((F.element_at(ordered, low) + F.element_at(ordered, high)) / 2, F.lit(0.0))


def forecast_product_demand(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Units that each product will sell in the 28 days after the latest sale, beside a test on the last 28 days.

    The forecast is the median of the product's 28-day totals over the last year. A mistyped quantity spoils only its own
    period, so it doesn't move the median. ``backtest`` is the same forecast made 28 days earlier, for comparison with
    ``actual``. Products first sold within the last 28 days have no history and no row.
    """
    sales = _sales_until_last_day(warehouse_for(spark, sources_dir, as_of))
    period = F.floor(F.col("ago") / PERIOD_DAYS)
    totals = [F.coalesce(F.sum(F.when(period == i, F.col("quantity"))), F.lit(0)) for i in range(YEAR_PERIODS + 1)]
    products = (sales.groupBy("product_id").agg(F.array(*totals).alias("periods"), F.max(period).alias("oldest"))
                .filter("oldest > 0"))
    return products.select("product_id", F.col("periods")[0].alias("actual"),
                           _usual_units("periods", 2, F.col("oldest")).alias("backtest"),
                           _usual_units("periods", 1, F.col("oldest") + 1).alias("forecast"))


def stock_cover(spark: SparkSession, sources_dir: str, days: int = PERIOD_DAYS, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days that each product's latest stock lasts if it sells on as in the last ``days`` days.

    Products that sell but were never counted have no stock; products that don't sell have no end.
    """
    wh = warehouse_for(spark, sources_dir, as_of)
    latest = F.max_by(F.struct("quantity", "date_key"), F.struct("updated_at", "source_inventory_id"))
    stock = _readings(wh).groupBy("product_id").agg(latest.alias("last"))
    sold = _sales_until_last_day(wh).filter(F.col("ago") < days).groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    return (stock.join(sold, "product_id", "full")
            .select("product_id", F.col("last.quantity").alias("stock"), F.col("last.date_key").alias("stock_date_key"),
                    F.coalesce("sold", F.lit(0)).alias("sold"))
            .withColumn("cover_days", F.when(F.col("sold") > 0, F.col("stock").cast("bigint") * days / F.col("sold"))))


def stock_discrepancies(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every stock reading against the one before it, less the units sold in between.

    ``difference`` is positive where units came in and negative where units are missing. Sales and readings are put in one
    order, with running totals of units and readings. What was sold between two readings is then a
    difference of totals, and no sale is paired with a reading.
    """
    wh = warehouse_for(spark, sources_dir, as_of)
    sold = wh.src("invoices").select(F.col("id").alias("source_sale_id"), F.col("sold_at").alias("at"))
    sales = (wh.table("fact_sales").join(sold, "source_sale_id").groupBy("product_id", "at").agg(F.sum("quantity").alias("units"))
             .select("product_id", "at", F.lit(0).alias("reading"), F.lit(0).cast("bigint").alias("source_inventory_id"),
                     "units", F.lit(None).cast("int").alias("stock")))
    counted = _readings(wh).select("product_id", F.col("updated_at").alias("at"), F.lit(1).alias("reading"),
                                   "source_inventory_id", F.lit(0).cast("bigint").alias("units"), F.col("quantity").alias("stock"))
    # A sale at the very time of a reading comes before it.
    ordered = running_totals(sales.unionByName(counted), ["product_id", "at", "reading", "source_inventory_id"],
                             {"sold_so_far": F.col("units"), "place": F.col("reading").cast("bigint")}).filter("reading = 1")
    before = ordered.select("product_id", (F.col("place") + 1).alias("place"), F.col("source_inventory_id").alias("previous_inventory_id"),
                            F.col("stock").alias("stock_before"), F.col("sold_so_far").alias("sold_before"))
    return (ordered.join(before, ["place", "product_id"])
            .withColumn("sold", F.col("sold_so_far") - F.col("sold_before"))
            .select("source_inventory_id", "product_id", "previous_inventory_id", "stock_before", "sold", "stock",
                    (F.col("stock") - F.col("stock_before") + F.col("sold")).alias("difference")))
