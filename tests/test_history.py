"""Product history, incremental loads and streams, checked against brute force and full loads."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
from starwright.plans.warehouse import Warehouse, warehouse_for
from starwright.sources.schemas import RAW_SCHEMAS
from starwright.streaming import loads as streams

T0 = datetime(2023, 3, 1)
AS_OF = datetime(2023, 1, 1)


def t(days):
    return T0 + timedelta(days=days)


# Made-up products and changes covering the history rules.
PRODUCTS = [
    (1, "A", "d", "Muebles", Decimal("100.00"), t(0)),
    (2, "B", None, "Ropa", Decimal("200.00"), t(0)),
    (3, None, "q", "Ropa", Decimal("5.00"), t(0)),
]
CHANGES = [
    (10, 1, t(1), "A", "d", "Muebles", Decimal("110.00")),
    (11, 1, t(1), "A2", "d", "Muebles", Decimal("110.00")),
    (12, 1, t(3), "A2", "d", "Muebles", Decimal("110.00")),
    (13, 1, t(2), "A3", "d", "Muebles", Decimal("110.00")),
    (14, 2, t(-1), "B0", None, "Ropa", Decimal("1.00")),
    (15, 3, t(5), "C", "q", "Ropa", Decimal("5.00")),
    (16, 4, t(6), "D", None, "Juguetes", Decimal("7.00")),
    (16, 4, t(6), "D", None, "Juguetes", Decimal("7.00")),
    (17, 2, t(7), "B", None, None, Decimal("9.00")),
    (18, 1, t(8), "A2", None, "Muebles", Decimal("110.00")),
    (19, 2, t(9), "b ", None, "Ropa", Decimal("200.00")),
]


def brute_history(products, changes):
    versions = {}
    for pid, name, desc, cat, price, ts in products:
        if name is not None and cat is not None and price is not None:
            versions[pid] = [[ts, None, (name, desc, cat, price)]]
    first = {pid: v[0][0] for pid, v in versions.items()}
    best = {}
    for c in set(changes):
        cid, pid, ts = c[0], c[1], c[2]
        if (pid, ts) not in best or cid > best[(pid, ts)][0]:
            best[(pid, ts)] = c
    for cid, pid, ts, name, desc, cat, price in sorted(best.values(), key=lambda c: c[2]):
        if name is None or cat is None or price is None:
            continue
        if pid in first and ts <= first[pid]:
            continue
        vals = (name, desc, cat, price)
        hist = versions.setdefault(pid, [])
        if hist and hist[-1][2] == vals:
            continue
        if hist:
            hist[-1][1] = ts
        hist.append([ts, None, vals])
    return sorted(((pid, v[2][0], v[2][1], v[2][2], v[2][3], v[0], v[1], v[1] is None)
                   for pid, hs in versions.items() for v in hs), key=repr)


def history_rows(df):
    return sorted((tuple(r) for r in df.select(
        "product_id", "product_name", "description", "category", "price", "valid_from", "valid_to",
        "is_current").collect()), key=repr)


def _fact_rows(df, key):
    return sorted((tuple(r) for r in df.drop(key).collect()), key=repr)


def _split_to_landing(src_path, table, parts, landing):
    tab = pq.read_table(src_path)
    ids = tab.column(tab.column_names[0])
    lo = pc.min(ids).as_py()
    hi = pc.max(ids).as_py()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(ids, lo + i * step), pc.less(ids, lo + (i + 1) * step))
        pq.write_table(tab.filter(mask), f"{landing}/{table}-{i}.parquet")
    return tab


def test_sales_stream_equals_batch_after_restart(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    tab = _split_to_landing(f"{sf0001}/invoice_lines.parquet", "invoice_lines", 2, landing)
    wh = Warehouse(spark, sf0001, root=str(tmp_path / "wh"))
    state = str(tmp_path / "state")
    first = streams.run_sales_stream(wh, str(landing), state, max_files=1)
    # A redelivered copy of some lines arrives after a restart.
    pq.write_table(tab.slice(0, 200), f"{landing}/invoice_lines-redelivered.parquet")
    streams.run_sales_stream(wh, str(landing), state, max_files=1)
    got = first.table("fact_sales")
    assert got.count() == got.select("source_line_id").distinct().count()
    assert _fact_rows(got, "sales_fact_id") == _fact_rows(wh.table("fact_sales"), "sales_fact_id")


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    folder = tmp_path / "landing" / "invoice_lines.parquet"
    folder.mkdir(parents=True)
    _split_to_landing(f"{sf0001}/invoice_lines.parquet", "part", 3, folder)
    wh = warehouse_for(spark, sf0001)
    sink = streams.run_sales_stream(wh, str(tmp_path / "landing"), str(tmp_path / "state"))
    assert sink.table("fact_sales").count() == wh.table("fact_sales").count()


def _write_changes(spark, rows, path):
    import pyarrow as pa
    frame = spark.createDataFrame(rows, RAW_SCHEMAS["product_changes"]).toPandas()
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), path, coerce_timestamps="us")
