"""The demand forecast on held-back days, and running totals against plain addition."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F

from starwright.operators.running import running_totals
from starwright.plans import demand
from starwright.plans.warehouse import warehouse_for


def units_by_period(spark, path):
    rows = [(r["product_id"], datetime.strptime(str(r["date_key"]), "%Y%m%d"), r["quantity"])
            for r in warehouse_for(spark, path).table("fact_sales").collect()]
    last = max(day for _, day, _ in rows)
    units = defaultdict(lambda: defaultdict(int))
    for product, day, quantity in rows:
        units[product][(last - day).days // 28] += quantity
    return units


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_forecast_beats_simple_ones(spark, folder, request):
    path = request.getfixturevalue(folder)
    units = units_by_period(spark, path)
    found = {r["product_id"]: r for r in demand.forecast_product_demand(spark, path).collect()}
    assert found.keys() == {p for p, own in units.items() if max(own) > 0}
    off = last_period_again = nothing = 0
    for product, r in found.items():
        own = units[product]
        assert r["actual"] == own[0]
        known = max(own)
        for start, name in ((0, "forecast"), (1, "backtest")):
            periods = min(13, max(3, known + 1 - start))
            assert r[name] == max(0, median(own[start + i] for i in range(periods)))
        off += abs(r["backtest"] - own[0])
        last_period_again += abs(own[1] - own[0])
        nothing += abs(own[0])
    assert off < min(last_period_again, nothing)


def test_running_totals(spark):
    rows = [(i % 3 and 7, i, i * i % 11 - 3) for i in range(2000)]  # two thirds have one key
    df = spark.createDataFrame(rows, "key long, id long, n long").repartition(5)
    found = running_totals(df, ["key", "id"], {"total": F.col("n"), "count": F.lit(1)}).orderBy("key", "id").collect()
    assert [r["total"] for r in found] == list(accumulate(n for _, _, n in sorted(rows)))
    assert [r["count"] for r in found] == list(range(1, 2001))
    assert running_totals(df.limit(0), ["key", "id"], {"total": F.col("n")}).count() == 0
