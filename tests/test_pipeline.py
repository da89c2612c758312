"""Whole-warehouse jobs: ingestion, default filling, cleansing and rebuilds."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starwright.operators.joins import drop_existing
from starwright.plans import hygiene
from starwright.plans.warehouse import Warehouse, warehouse_for
from starwright.sources.reader import SchemaMismatch, Sources
from starwright.sources.schemas import RAW_TABLES


def test_reader_fails_on_changed_types(spark, sf0001, tmp_path):
    for t in RAW_TABLES:
        src = pq.read_table(f"{sf0001}/{t}.parquet")
        if t == "routes":
            # Deliberately wrong type for the test: estimated hours stored as text.
            src = src.set_column(src.column_names.index("est_hours"), "est_hours",
                                 pa.array([str(v) for v in src.column("est_hours").to_pylist()]))
        pq.write_table(src, tmp_path / f"{t}.parquet")
    sources = Sources(spark, str(tmp_path))
    assert sources["products"].count() > 0
    with pytest.raises(SchemaMismatch):
        sources["routes"]


def test_shipments_with_unknown_keys_are_reported_and_removed(spark, sf0001):
    found = hygiene.purge_orphan_shipments(spark, sf0001)
    wh = warehouse_for(spark, sf0001)
    loaded, kept = (wh.stored(f"purged/{t}") for t in ("fact_shipments_loaded", "fact_shipments"))
    row = ["source_shipment_id", "source_line_id", "source_detail_id"]
    known = {k: {r[0] for r in wh.table(t).select(k).collect()}
             for k, t in (("product_id", "dim_product"), ("customer_id", "dim_customer"))}
    expected, spared = set(), set()
    for r in loaded.collect():
        bad = {k for k in known if r[k] is not None and r[k] not in known[k]}
        expected |= {(*(r[c] for c in row), k, r[k]) for k in bad}
        spared |= set() if bad else {tuple(r[c] for c in row)}
    assert expected and {tuple(r) for r in found.select(*row, "column_name", "value").collect()} == expected
    assert {tuple(r) for r in kept.select(*row).collect()} == spared


def test_rebuild_gives_the_same_tables(spark, sf0001, tmp_path):
    counts = []
    for run in ("a", "b"):
        wh = Warehouse(spark, sf0001, root=str(tmp_path / run))
        wh.load(["dim_product", "dim_customer", "fact_sales"])
        counts.append(sorted(tuple(r) for r in wh.table("fact_sales").drop("loaded_at").collect()))
    assert counts[0] == counts[1]
