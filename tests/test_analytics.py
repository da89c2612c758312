"""Clusters, profiles, ranks and plan shapes, checked against brute force or exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from starwright.operators.graph import connected_components
from starwright.plans import analysis, catalog, checks, hygiene
from starwright.plans.warehouse import warehouse_for
from starwright.operators.catalog import column_profile
from starwright.plans.model import MODEL_TABLES


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for cid, email, phone in rows:
        for v in (("e", email), ("p", phone)):
            if v[1] not in (None, ""):
                by_value.setdefault(v, []).append(cid)
    for ids in by_value.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)
    members = {}
    for ids in by_value.values():
        for i in ids:
            members.setdefault(find(i), set()).add(i)
    out = {}
    for root, ids in members.items():
        if len(ids) >= 2:
            for i in ids:
                out[i] = (min(ids), len(ids))
    return out


def test_clusters_match_union_find(spark, sf001):
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in hygiene.customer_duplicate_clusters(spark, sf001).collect()}
    dim = warehouse_for(spark, sf001).table("dim_customer").select("customer_id", "email", "phone").collect()
    assert got == union_find_clusters([tuple(r) for r in dim])


def test_components_follow_chains(spark):
    # Made-up links: 1-2 share a value, 2-3 share another, 4 and 5 share nothing.
    edges = spark.createDataFrame([(1, "e:a"), (2, "e:a"), (2, "p:9"), (3, "p:9"), (4, "e:b"), (5, "e:c")],
                                  "entity bigint, value string")
    comp = {r["entity"]: r["component"] for r in connected_components(edges).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_long_chain_is_one_component(spark):
    # Made-up customers, each sharing a value with the next one.
    edges = spark.range(1000).selectExpr("id AS entity", "explode(array(concat('v', id), concat('v', id + 1))) AS value")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_value_checks_join_no_dimension(spark, sf001):
    for job in (checks.check_ranges, checks.check_completeness, checks.check_date_order):
        assert "Join" not in _plan(job(spark, sf001))


def test_other_spellings_keep_location_ids(spark):
    from datetime import datetime

    from starwright.operators.dimensions import locations

    def ids(cities):
        details = spark.createDataFrame([(c, "1") for c in cities], "city string, postal_code string")
        routes = spark.createDataFrame([], "origin string, destination string")
        rows = locations(details, routes, [], "Otra", "Colombia", datetime(2023, 1, 1)).collect()
        return {r["location_id"] for r in rows}
    assert ids(["Cali"]) == ids(["CALI", "Cali "]) and ids(["Bogotá"]) == ids(["Bogota\u0301", "BOGOTÁ"])
    assert ids(["Cali"]) < ids(["Cali", "Pasto"])


def test_approx_profile_within_five_percent(spark, sf001):
    exact = {(r["table_name"], r["column_name"]): r for r in catalog.column_profile(spark, sf001).collect()}
    approx = catalog.column_profile_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["table_name"], r["column_name"])]
        assert r["row_count"] == e["row_count"] and r["null_pct"] == e["null_pct"]
        assert abs(r["approx_distinct"] - e["distinct_count"]) <= 0.05 * e["distinct_count"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plans_have_no_cartesian_product_or_python(spark, sf001):
    wh = warehouse_for(spark, sf001)
    for build in (wh._build_fact_sales, wh._build_fact_inventory, wh._build_fact_shipments):
        fact = build()
        fact = fact[0] if isinstance(fact, tuple) else fact
        plan = _plan(fact)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_calendar_window_reaches_the_scan(spark, sf001):
    wh = warehouse_for(spark, sf001)
    heads = wh.src("invoices").filter(wh.calendar.contains(F.col("sold_at")))
    plan = _plan(heads)
    assert "GreaterThanOrEqual(sold_at" in plan and "LessThan(sold_at" in plan


def test_stock_value_carries_readings_forward(spark, sf0001):
    wh = warehouse_for(spark, sf0001)
    prices = {r["product_id"]: (r["category"], r["price"]) for r in wh.table("dim_product").collect()}
    readings = {(r["date_key"], r["product_id"]): r["closing_quantity"]
                for r in analysis.inventory_daily_snapshot(spark, sf0001).collect()}
    days = [r[0] for r in wh.table("dim_date").select("date_key").orderBy("date_key").collect()]
    stock, expected = {}, {}
    for day in [d for d in days if d <= max(d for d, _ in readings)]:
        stock |= {p: q for (d, p), q in readings.items() if d == day}
        for p, q in stock.items():
            category, price = prices[p]
            n, units, value = expected.get((day, category), (0, 0, 0))
            expected[day, category] = n + 1, units + q, value + q * price
    found = analysis.inventory_stock_value(spark, sf0001).collect()
    assert {(r["date_key"], r["category"]): (r["products"], r["units"], r["stock_value"]) for r in found} == expected


def test_null_share_is_rounded_once(spark):
    rows = spark.range(20_001).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), F.when(F.col("id") > 1, 1).alias("b"))
    found = {r["column_name"]: str(r["null_pct"]) for r in column_profile({"t": rows}).collect()}
    assert found == {"a": "0.00", "b": "0.01"}
    assert {r["null_pct"] for r in column_profile({"t": rows.limit(0)}).collect()} == {None}


def test_catalogs_tell_keys_references_and_rows(spark, sf0001):
    wh = warehouse_for(spark, sf0001)
    tables = {r["table_name"]: r for r in catalog.catalog_tables(spark, sf0001).collect()}
    assert tables.keys() == set(MODEL_TABLES)
    assert all(r["row_count"] == wh.table(t).count() and r["size_kb"] > 0 for t, r in tables.items())
    columns = {(r["table_name"], r["column_name"]): r for r in catalog.catalog_columns(spark, sf0001).collect()}
    assert columns.keys() == {(t, c) for t in MODEL_TABLES for c in wh.table(t).columns}
    key, reference = columns["fact_sales", "sales_fact_id"], columns["fact_sales", "product_id"]
    assert (key["is_pk"], key["is_fk"], key["distinct_count"]) == (True, False, wh.table("fact_sales").count())
    assert (reference["is_pk"], reference["ref_table"], reference["ref_column"]) == (False, "dim_product", "product_id")
    report = catalog.catalog_report(spark, sf0001).collect()
    first = sorted(k for k in columns if k[0].startswith("fact_"))[:10]
    assert [(r["table_name"], r["column_name"]) for r in report] == first
