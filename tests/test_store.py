"""Versioned tables: readers keep what they began with, and a stopped load changes nothing."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from starwright.plans import analysis
from starwright.plans.warehouse import Warehouse, warehouse_for
from starwright.sources.store import TableStore


def test_tables_appear_together_or_not_at_all(spark, tmp_path):
    def rows(n):
        return spark.range(n)

    wh = Warehouse(spark, str(tmp_path), root=str(tmp_path / "wh"))
    with wh.together():
        wh.store("a", rows(1))
        wh.store("b", rows(1))
    reader = Warehouse(spark, str(tmp_path), root=str(tmp_path / "wh"))
    assert reader.stored("a").count() == 1
    with pytest.raises(RuntimeError, match="stopped"), wh.together():
        wh.store("a", rows(2))
        raise RuntimeError("stopped")
    assert wh.stored("a").count() == 1 and wh.tables.table("a").count() == 1
    with wh.together():
        wh.store("a", rows(3))
        assert wh.tables.table("a").count() == 1
        wh.store("b", rows(3))
    assert (reader.stored("a").count(), reader.stored("b").count()) == (1, 1)
    assert (wh.tables.table("a").count(), wh.tables.table("b").count()) == (3, 3)


def test_publications_of_two_writers_are_all_kept(spark, tmp_path):
    one, other = TableStore(spark, str(tmp_path)), TableStore(spark, str(tmp_path))
    one.publish({"a": one.write("a", spark.range(2))})
    other.publish({"b": other.write("b", spark.range(3))})
    grown = one.write("a", spark.range(5), grows=one.current()["a"])
    one.publish({"a": grown})
    assert grown["rows"] == 7 and other.table("a").count() == 7 and one.table("b").count() == 3


def test_results_follow_a_reload(spark, sf0001, tmp_path):
    wh = Warehouse(spark, sf0001, root=str(tmp_path))
    made = []
    for _ in range(2):
        wh.derived("n", ["dim_carrier"], lambda w: made.append(1) or w.table("dim_carrier").groupBy().count())
    wh.store("dim_carrier", wh.table("dim_carrier").limit(3))
    found = wh.derived("n", ["dim_carrier"], lambda w: made.append(1) or w.table("dim_carrier").groupBy().count())
    assert len(made) == 2 and found.first()[0] == 3


def test_second_process_opens_stored_tables(spark, sf0001, tmp_path):
    script = """
import sys
from pyspark.sql import SparkSession
from starwright.plans import analysis
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.warehouse.dir", sys.argv[2] + "/own")
         .config("spark.starwright.warehouse.dir", sys.argv[2]).getOrCreate())
print("ROWS", analysis.carrier_monthly_cost(spark, sys.argv[1]).count())
"""
    env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    counts = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", script, sf0001, str(tmp_path)], env=env, capture_output=True,
                              text=True, timeout=300, check=True)
        counts.append(done.stdout.split("ROWS")[1].strip())
    assert counts[0] == counts[1] == str(analysis.carrier_monthly_cost(spark, sf0001).count())
    published = next(tmp_path.glob("starwright/*/asof=*/_published"))
    assert len(list(published.glob("[0-9]*"))) > 0
