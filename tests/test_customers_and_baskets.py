"""Merged customers, retention, product pairs and product versions against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from starwright.plans import baskets, customers, hygiene
from starwright.plans.warehouse import warehouse_for


@pytest.mark.parametrize("block", [200, 2])
def test_pairs_equal_plain_counting(spark, sf0001, block):
    sales = warehouse_for(spark, sf0001).table("fact_sales").select("source_sale_id", "product_id").distinct()
    held = defaultdict(set)
    for r in sales.collect():
        held[r["source_sale_id"]].add(r["product_id"])
    expected = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    found = {(r["product_a"], r["product_b"]): r["invoices"] for r in baskets.pair_counts(sales, block).collect()}
    assert found == expected
    if block == 200:
        alone = Counter(p for products in held.values() for p in products)
        for r in baskets.products_bought_together(spark, sf0001).collect():
            a, b, n = alone[r["product_a"]], alone[r["product_b"]], expected[r["product_a"], r["product_b"]]
            assert (r["support"], r["confidence_ab"], r["confidence_ba"]) == pytest.approx((n / len(held), n / a, n / b))
            assert r["lift"] == pytest.approx(n * len(held) / (a * b))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_merged_customers_lose_no_sale(spark, folder, request):
    path = request.getfixturevalue(folder)
    found = {r["customer_id"]: r for r in customers.merge_duplicate_customers(spark, path).collect()}
    wh = warehouse_for(spark, path)
    person = {r["customer_id"]: r["cluster_id"] for r in hygiene.customer_duplicate_clusters(spark, path).collect()}
    members, sales = defaultdict(list), defaultdict(list)
    for r in wh.table("dim_customer").orderBy("customer_id").collect():
        members[person.get(r["customer_id"], r["customer_id"])].append(r)
    for r in wh.table("fact_sales").collect():
        sales[person.get(r["customer_id"], r["customer_id"])].append(r["total"])
    assert found.keys() == members.keys() and any(len(m) > 1 for m in members.values())
    for key, own in members.items():
        expected = [next((m[c] for m in own if (m[c] or "").strip(" ")), own[0][c]) for c in customers.PERSONAL]
        assert [found[key][c] for c in customers.PERSONAL] == expected
        assert (found[key]["members"], found[key]["lines"], found[key]["spend"]) == (len(own), len(sales[key]), sum(sales[key]))
    shipped = wh.stored("merged/fact_shipments_unique")
    assert shipped.count() == wh.table("fact_shipments_unique").count()
    assert {r[0] for r in shipped.select("customer_id").distinct().collect()} <= found.keys()


def test_retention_follows_every_customer(spark, sf0001):
    rows = warehouse_for(spark, sf0001).table("fact_sales").collect()
    first, months, revenue = {}, defaultdict(set), defaultdict(Decimal)
    for r in rows:
        month = r["date_key"] // 10000 * 12 + r["date_key"] // 100 % 100 - 1
        first[r["customer_id"]] = min(month, first.get(r["customer_id"], month))
    for r in rows:
        start = first[r["customer_id"]]
        key = start // 12, start % 12 + 1, r["date_key"] // 10000 * 12 + r["date_key"] // 100 % 100 - 1 - start
        months[key].add(r["customer_id"])
        revenue[key] += r["total"]
    found = customers.customer_retention(spark, sf0001).collect()
    assert {tuple(r)[:3]: (r["customers"], r["revenue"]) for r in found} == {k: (len(months[k]), revenue[k]) for k in months}
    sizes = Counter((m // 12, m % 12 + 1) for m in first.values())
    assert all(r["cohort_size"] == sizes[tuple(r)[:2]] and r["retention"] == r["customers"] / r["cohort_size"] for r in found)
