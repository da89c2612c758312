"""Steps that must not grow faster than the tables: the shipment fan-out, key checks and distinct counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from starwright.operators import joins
from starwright.operators.asof import join_version_in_force
from starwright.operators.catalog import column_facts
from starwright.operators.integrity import keep_known_or_missing, one_per_key
from starwright.plans.baskets import pair_counts
from starwright.plans.checks import unknown_keys
from starwright.plans.warehouse import warehouse_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shipments_are_sorted_before_they_fan_out(spark, sf0001):
    wh = warehouse_for(spark, sf0001)
    plan = _plan(wh._build_fact_shipments())
    assert 0 < plan.index("Generate posexplode") < plan.index("Sort [ship_date_key")
    stored = wh.table("fact_shipments").select(F.input_file_name().alias("file"), "ship_date_key").collect()
    days: dict[str, list[int]] = {}
    for r in stored:
        days.setdefault(r["file"], []).append(r["ship_date_key"])
    assert stored and all(d == sorted(d) for d in days.values())


def test_rows_of_a_shipment_line_have_neighbouring_unique_ids(spark, sf0001):
    fact = warehouse_for(spark, sf0001).table("fact_shipments")
    rows = fact.count()
    found = fact.agg(F.count_distinct("shipment_fact_id"), F.count_distinct(F.shiftright("shipment_fact_id", 6)),
                     F.min("shipment_fact_id")).first()
    assert found[0] == rows and found[1] * 5 < rows and found[2] > 0


def test_distinct_counts_are_exact(spark):
    ids = [-2**63, -65, -64, -1, 0, 63, 64, 64, 2**63 - 1, None]
    df = spark.createDataFrame([(i, None if i is None else str(i % 3), None) for i in ids], "i bigint, s string, n int")
    assert [column_facts(df, c).first()[0] for c in ("i", "s", "n")] == [8, 3, 0]


def test_column_facts_count_values_and_keep_the_order_of_the_type(spark):
    df = spark.createDataFrame([(9, "b"), (10, "a"), (10, None), (None, "b")], "i int, s string")
    assert [tuple(column_facts(df, c).first()) for c in ("i", "s")] == [(2, 3, "9", "10"), (2, 3, "a", "b")]


def test_sale_lines_move_once(spark, sf0001):
    kept, rejected = warehouse_for(spark, sf0001)._build_fact_sales()
    moves = [x for x in _plan(kept).splitlines() if "Exchange hashpartitioning(invoice_id" in x]
    assert len(moves) == 1 and "Exchange hashpartitioning(id" not in _plan(kept)


def test_shipment_lines_move_once(spark, sf0001):
    plan = _plan(warehouse_for(spark, sf0001)._build_fact_shipments())
    assert plan.count("Exchange hashpartitioning(invoice_id") == 1
    assert "Exchange hashpartitioning(id" not in plan


def test_partitions_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    assert one_per_key(spark.range(1000), "id").rdd.getNumPartitions() == 100


def test_rejected_rows_filter_the_scan(spark, sf0001):
    _, rejected = warehouse_for(spark, sf0001)._build_fact_sales()
    assert "isnull(quantity" in _plan(rejected)


def test_bounds_of_an_as_of_join_can_come_from_a_cheaper_table(spark):
    events = spark.sql("SELECT 1 k, TIMESTAMP_NTZ'2020-03-05' ts UNION ALL SELECT 1, TIMESTAMP_NTZ'2020-05-01'")
    times = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2020-01-01', TIMESTAMP_NTZ'2020-07-01')) ts")
    versions = spark.sql("SELECT 1 k, TIMESTAMP_NTZ'2020-03-01' valid_from, TIMESTAMP_NTZ'2020-04-09' valid_to, 'a' v "
                         "UNION ALL SELECT 1, TIMESTAMP_NTZ'2020-04-09', NULL, 'b'")
    found = [sorted((str(r.ts), r.v) for r in join_version_in_force(events, versions, "k", "ts", times=t).collect()) for t in (None, times)]
    assert found[0] == found[1] and [v for _, v in found[0]] == ["a", "b"]


def test_unknown_keys_count_each_fact_row_once(spark):
    fact = spark.createDataFrame([(1,), (1,), (7,), (7,), (7,), (None,)], "k bigint")
    dim = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    assert {(r["k"], r["rows"]) for r in unknown_keys(fact, "k", dim).collect()} == {(7, 3), (None, 1)}


def test_repeated_rows_are_compared_after_they_moved(spark):
    rows = spark.range(100).select((F.col("id") % 60).alias("id"), F.lit("x").alias("v"))
    unique = one_per_key(rows, "id")
    assert unique.count() == 60
    plan = _plan(unique)
    assert "Exchange" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def test_rows_stay_in_place_when_their_dimension_is_large(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "b"), (7, "c"), (None, "d"), (2, "e")], "k bigint, v string")
    dim = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "id bigint")
    for limit in (1, 2_000_000):
        kept = joins.keep_existing(fact, "k", dim, "id", limit)
        assert sorted(r["v"] for r in kept.collect()) == ["a", "b", "e"]
        assert "Exchange hashpartitioning(k" not in _plan(kept)


def test_unknown_keys_may_be_many(spark):
    fact, dim = spark.range(100).withColumnRenamed("id", "k"), spark.range(90, 120)
    assert joins.keep_existing(fact, "k", dim, "id", 5).count() == 10


def test_orphans_are_found_and_removed_where_they_lie(spark):
    fact = spark.createDataFrame([(1, "a"), (7, "b"), (7, "c"), (None, "d"), (2, "e")], "k bigint, v string")
    dim = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id bigint")
    for found, expected in ((joins.drop_existing(fact, "k", dim, "id", max_broadcast_rows=1), "bc"),
                            (joins.drop_existing(fact, "k", dim, "id"), "bc"),
                            (keep_known_or_missing(fact, "k", dim, "id"), "ade")):
        assert "".join(sorted(r["v"] for r in found.collect())) == expected
        assert "Exchange hashpartitioning(k" not in _plan(found)


def test_products_are_paired_in_partitions_that_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    baskets = spark.range(900).selectExpr("id div 3 AS source_sale_id", "id % 3 AS product_id")
    pairs = pair_counts(baskets)
    assert {tuple(r) for r in pairs.collect()} == {(0, 1, 300), (0, 2, 300), (1, 2, 300)}
    assert ", 90), REPARTITION_BY_NUM" in _plan(pairs)
