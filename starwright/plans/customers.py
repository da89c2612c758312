"""Customer jobs: one record per person, who comes back after a first purchase, and whom to address."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.config import DEFAULT_AS_OF
from starwright.functions.dates import date_of_key
from starwright.functions.keys import prefixed_key
from starwright.operators.joins import bounded_broadcast
from starwright.operators.reports import ordinal_rank
from starwright.plans import rules as R
from starwright.plans.hygiene import customer_duplicate_clusters
from starwright.plans.warehouse import warehouse_for

PERSONAL = ("customer_name", "email", "phone", "address", "city", "postal_code")


def surviving_value(column: str, order: str) -> Column:
    """Aggregate: the value of the row with the lowest ``order`` whose value isn't blank, else of the lowest row."""
    told = F.trim(column) != ""
    return F.coalesce(F.min_by(F.when(told, F.col(column)), F.when(told, F.col(order))), F.min_by(column, order)).alias(column)


def merge_duplicate_customers(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One customer per person, with the number of records merged and the sales of all of them.

    The merged customers and both facts with the surviving ids are stored under ``merged/``, all at once.
    """
    wh = warehouse_for(spark, sources_dir, as_of)
    clusters = customer_duplicate_clusters(spark, sources_dir, as_of).select(F.col("customer_id").alias("member"), "cluster_id")
    # Only customers that change their id are looked up; the walk-in customer's sales stay where they are.
    moved = wh.store("merged/customer_ids", clusters.filter("member <> cluster_id"))

    def with_survivor(rows: DataFrame) -> DataFrame:
        return (rows.join(bounded_broadcast(moved), F.col("customer_id") == F.col("member"), "left")
                .withColumn("person", F.coalesce("cluster_id", "customer_id")).drop("member", "cluster_id"))

    people = (with_survivor(wh.table("dim_customer")).groupBy("person")
              .agg(*[surviving_value(c, "customer_id") for c in PERSONAL], F.min_by("country", "customer_id").alias("country"),
                   F.min("created_at").alias("created_at"), F.count("*").alias("members")))
    with wh.together():
        customers = wh.store("merged/dim_customer", people.select(
            F.col("person").alias("customer_id"), prefixed_key(R.KEY_PREFIX["customer"], F.col("person")).alias("customer_key"),
            *PERSONAL, "country", "created_at", "members"))
        for fact in ("fact_sales", "fact_shipments_unique"):
            rows = wh.table(fact)
            wh.store(f"merged/{fact}", with_survivor(rows).withColumn("customer_id", F.col("person")).select(*rows.columns))
    spend = (wh.stored("merged/fact_sales").groupBy("customer_id")
             .agg(F.count("*").alias("lines"), F.sum("total").cast("decimal(28,2)").alias("spend")))
    return (customers.join(spend, "customer_id", "left")
            .select("customer_id", *PERSONAL, "members", F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend")))


def customer_retention(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers of each first month who buy again in later months, and their revenue there."""
    sales = warehouse_for(spark, sources_dir, as_of).table("fact_sales")
    month = F.expr("date_key div 10000 * 12 + date_key div 100 % 100 - 1").cast("int")  # keys read yyyymmdd
    monthly = sales.groupBy("customer_id", month.alias("month")).agg(F.sum("total").alias("total"))
    # At most one row per customer and month is left, so a customer's rows fit one window.
    cohorts = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counted = cohorts.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("total").cast("decimal(28,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_size", size).select(
        F.expr("cohort div 12").cast("int").alias("cohort_year"), (F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def score_by_rank(rows: DataFrame, measure: str, key: str, total: int, scores: int = 5) -> Column:
    """A score of 1 for the lowest values of ``measure`` up to ``scores`` for the highest; equal values score alike.

    A row scores one more for each ``1 / scores`` of the ``total`` rows that lie below it. The few values at those
    marks decide, so only they leave the range sort. ``key`` tells rows with equal values apart.
    """
    marks = [-(-total * part // scores) for part in range(1, scores)]  # rounded up
    ranked = ordinal_rank(rows.select(measure, key), [F.col(measure), F.col(key)])
    limits = {r["rank"]: r[measure] for r in ranked.filter(F.col("rank").isin(marks)).collect()}
    above = [(F.col(measure) > F.lit(limits[mark])).cast("int") for mark in marks if mark in limits]
    return sum(above, F.lit(1)).cast("int")


def customer_value_scores(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought."""
    wh = warehouse_for(spark, sources_dir, as_of)
    # An invoice has one customer, so its lines combine before its customer's do: no distinct count of a busy customer.
    invoices = (wh.table("fact_sales").groupBy("customer_id", "source_sale_id")
                .agg(F.max("date_key").alias("date_key"), F.sum("total").alias("total")))
    bought = wh.store("customer_value", invoices.groupBy("customer_id").agg(
        F.max("date_key").alias("latest"), F.count("*").alias("invoices"), F.sum("total").cast("decimal(28,2)").alias("spend")))
    known = bought.agg(F.count("*").alias("customers"), F.max("latest").alias("last")).first()
    recency, frequency, monetary = (score_by_rank(bought, m, "customer_id", known["customers"]) for m in ("latest", "invoices", "spend"))
    return bought.select(
        "customer_id", F.datediff(date_of_key(F.lit(known["last"])), date_of_key(F.col("latest"))).alias("days_since"),
        "invoices", "spend", recency.alias("recency"), frequency.alias("frequency"), monetary.alias("monetary"))
