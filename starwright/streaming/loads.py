"""Streaming loads of the warehouse facts and of the product history.

Source files are read as a file stream with the table's declared schema. Each micro-batch adds its
rows to a table in a :class:`TableStore` under the stream's state folder, in one publication. The
checkpoint records which files were processed, so a restarted stream resumes where it stopped, and
a row that the table already has isn't added again.

A sale line or reading can arrive before its invoice, product or customer. Such rows wait in the
store and are tried again with every batch and at every start.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.config import DEFAULT_AS_OF
from starwright.operators.incremental import not_yet_loaded
from starwright.plans import outcomes, retail
from starwright.plans.history import HISTORY_COLUMNS, product_history
from starwright.plans.warehouse import Warehouse, warehouse_for
from starwright.sources.schemas import RAW_SCHEMAS
from starwright.sources.store import TableStore


def file_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """What arrives in ``folder`` as ``<table>*.parquet``, files or folders of files, with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _add_resolved(store: TableStore, batch: DataFrame, fact: str, key: str,
                  judge: Callable[[DataFrame], DataFrame], rows: Callable[[DataFrame], DataFrame]) -> None:
    """Add to ``fact`` what ``judge`` finds loadable of the batch and of the rows that wait; keep the rest waiting."""
    tables = store.current()
    columns = batch.columns
    arrived = batch if "waiting" not in tables else batch.unionByName(store.open(tables["waiting"]).select(*columns))
    arrived = arrived.dropDuplicates(["id"])
    if fact in tables:
        arrived = not_yet_loaded(arrived, store.open(tables[fact]).select(F.col(key).alias("id")), "id")
    judged = store.open(store.write("judged", judge(arrived)))
    grown = store.write(fact, rows(judged.filter(F.col("outcome") == outcomes.LOADED)), grows=tables.get(fact))
    waiting = store.write("waiting", outcomes.may_still_load(judged).select(*columns))
    store.publish({fact: store.compacted(fact, grown), "waiting": waiting})


def run_sales_stream(wh: Warehouse, landing: str, state: str, max_files: int | None = None,
                     available_now: bool = True) -> TableStore:
    """Load every line file in ``landing`` into ``fact_sales`` of the store at ``state``."""
    store = TableStore(wh.spark, state)

    def load(batch: DataFrame, _: int) -> None:
        now = wh.renewed()
        _add_resolved(store, batch, "fact_sales", "source_line_id", lambda rows: outcomes.sale_outcomes(rows, now),
                      lambda rows: retail.sale_rows(rows, wh.as_of))

    load(wh.spark.createDataFrame([], RAW_SCHEMAS["invoice_lines"]), -1)
    _run(file_stream(wh.spark, landing, "invoice_lines", max_files), load, f"{state}/checkpoint", available_now)
    return store


def run_inventory_stream(wh: Warehouse, landing: str, state: str, max_files: int | None = None,
                         available_now: bool = True) -> TableStore:
    """Load every reading file in ``landing`` into ``fact_inventory`` of the store at ``state``, late ones too."""
    store = TableStore(wh.spark, state)

    def load(batch: DataFrame, _: int) -> None:
        now = wh.renewed()
        _add_resolved(store, batch, "fact_inventory", "source_inventory_id",
                      lambda rows: outcomes.reading_outcomes(rows, now),
                      lambda rows: retail.reading_rows(rows, wh.as_of))

    load(wh.spark.createDataFrame([], RAW_SCHEMAS["stock_readings"]), -1)
    _run(file_stream(wh.spark, landing, "stock_readings", max_files), load, f"{state}/checkpoint", available_now)
    return store


def run_history_stream(wh: Warehouse, landing: str, state: str, products: DataFrame,
                       max_files: int | None = None, available_now: bool = True) -> TableStore:
    """Keep type 2 product history in the store at ``state`` from change files in ``landing``.

    Every batch adds its changes to a log and rebuilds the history of just the products it touches from
    the master and their logged changes, so a change that arrives after a later-dated one still lands in
    its place. Only those products' versions are written, with the batch's number; readers take each
    product's newest batch (:func:`current_history`).
    """
    spark, store = wh.spark, TableStore(wh.spark, state)
    if "history" not in store.current():
        nothing = spark.createDataFrame([], RAW_SCHEMAS["product_changes"])
        first = product_history(products, nothing, wh.as_of).withColumn("batch", F.lit(-1).cast("bigint"))
        store.publish({"history": store.write("history", first.select(*HISTORY_COLUMNS, "batch")),
                       "changes": store.write("changes", nothing)})

    def load(batch: DataFrame, batch_id: int) -> None:
        tables = store.current()
        fresh = not_yet_loaded(batch.dropDuplicates(["change_id"]), store.open(tables["changes"]), "change_id")
        log = store.write("changes", fresh, grows=tables["changes"])
        # A repeated batch finds its changes in the log, so its products are those of the batch itself.
        ids = store.open(store.write("touched", batch.select("product_id").distinct()))
        redo = product_history(products.join(ids.withColumnRenamed("product_id", "id"), "id", "left_semi"),
                               store.open(log).join(ids, "product_id", "left_semi"), wh.as_of)
        grown = store.write("history", redo.select(*HISTORY_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch")),
                            grows=tables["history"])
        store.publish({"changes": store.compacted("changes", log), "history": store.compacted("history", grown)})

    _run(file_stream(spark, landing, "product_changes", max_files), load, f"{state}/checkpoint", available_now)
    return store


def current_history(store: TableStore) -> DataFrame:
    """Every product's versions as its newest batch wrote them."""
    history = store.table("history")
    newest = history.groupBy("product_id").agg(F.max("batch").alias("batch"))
    return history.join(newest, ["product_id", "batch"], "left_semi").select(*HISTORY_COLUMNS).distinct()


def stream_sales_load(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The sales fact as loaded by the line stream over the source folder."""
    wh = warehouse_for(spark, sources_dir, as_of)
    return run_sales_stream(wh, sources_dir, f"{wh.root}/streams/sales").table("fact_sales")


def stream_inventory_load(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The inventory fact as loaded by the reading stream over the source folder."""
    wh = warehouse_for(spark, sources_dir, as_of)
    return run_inventory_stream(wh, sources_dir, f"{wh.root}/streams/inventory").table("fact_inventory")


def stream_product_history(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product history maintained by the change stream over the source folder."""
    wh = warehouse_for(spark, sources_dir, as_of)
    return current_history(run_history_stream(wh, sources_dir, f"{wh.root}/streams/product_history", wh.src("products")))
