"""The warehouse: loads each table from the operational sources once and stores it.

A :class:`Warehouse` names a source root, a storage root and a load time. ``table(name)`` builds
the named table with its load job when none is stored yet, writes it (and its quarantined
rows) as Parquet under the storage root, and returns the stored table. Later jobs read the stored
tables, so a report never recomputes the load, and a lost executor only recomputes from Parquet.
Loading a table again adds a version; see :mod:`starwright.sources.store`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from starwright.config import DEFAULT_AS_OF, ensure_checkpoint_dir, warehouse_root
from starwright.operators.schema import conform_schema
from starwright.plans import retail
from starwright.plans.model import SPECS
from starwright.sources.reader import Sources
from starwright.sources.store import Entry, TableStore

# Rows of the large facts are sorted by these columns inside each file, so that scans filtered
# on them skip row groups by their min/max statistics. Shipments come sorted from their builder,
# which sorts them before they fan out.
SORT_KEYS = {"fact_sales": ["date_key"], "fact_inventory": ["date_key"]}


class Warehouse:
    """One reader's or load's view of the warehouse: it keeps the table versions that it began with."""

    def __init__(self, spark: SparkSession, sources_dir: str, root: str | None = None,
                 as_of: datetime = DEFAULT_AS_OF, sources: Sources | dict[str, DataFrame] | None = None):
        self.spark = spark
        self.sources_dir = sources_dir
        self.sources = sources or Sources(spark, sources_dir)
        self.as_of = as_of
        self.calendar = retail.Calendar.around(as_of)
        base = root or warehouse_root(spark, sources_dir)
        self.root = f"{base.rstrip('/')}/asof={as_of:%Y%m%dT%H%M%S}"
        self.tables = TableStore(spark, self.root)
        self._held: dict[str, Entry] | None = None
        self._pending: dict[str, Entry] | None = None
        self._open: dict[str, DataFrame] = {}
        self._lock = RLock()

    # -- storage -------------------------------------------------------------------------------
    def checkpoint_dir(self) -> str:
        return ensure_checkpoint_dir(self.spark, f"{self.root}/_checkpoints")

    def entries(self) -> dict[str, Entry]:
        """The publication this view holds."""
        with self._lock:
            if self._held is None:
                self._held = self.tables.current()
            return self._held

    def adopt(self, changes: dict[str, Entry]) -> None:
        """Publish ``changes`` (at the end of :meth:`together`, if inside) and hold them."""
        with self._lock:
            self.entries().update(changes)
            for name in changes:
                self._open.pop(name, None)
            if self._pending is not None:
                self._pending.update(changes)
                return
        self.tables.publish(changes)

    @contextmanager
    def together(self):
        """Tables stored inside appear to other readers all at once at the end, or not at all."""
        with self._lock:
            before, self._pending = dict(self.entries()), {}
        try:
            yield self
            self.tables.publish(self._pending)
        except BaseException:
            self._held = before
            self._open.clear()
            raise
        finally:
            self._pending = None

    def store(self, name: str, df: DataFrame, quarantine: DataFrame | None = None,
              made_of: dict | None = None) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return it."""
        spec = SPECS.get(name)
        if spec is not None:
            df = conform_schema(df, spec.schema)
        changes = {name: self.tables.write(name, df, SORT_KEYS.get(name))}
        if made_of is not None:
            changes[name]["made_of"] = made_of
        if quarantine is not None:
            changes[f"quarantine/{name}"] = self.tables.write(f"quarantine/{name}", quarantine)
        self.adopt(changes)
        return self.stored(name)

    def stored(self, name: str) -> DataFrame:
        """The table as stored; a ``KeyError`` when there is none."""
        with self._lock:
            if name not in self._open:
                self._open[name] = self.tables.open(self.entries()[name])
            return self._open[name]

    def renewed(self) -> "Warehouse":
        """A view of the tables in force now and of the source files as they are now."""
        sources = Sources(self.spark, self.sources_dir) if isinstance(self.sources, Sources) else self.sources
        view = Warehouse(self.spark, self.sources_dir, as_of=self.as_of, sources=sources)
        view.root, view.tables = self.root, self.tables
        return view

    def load(self, names, threads: int = 4) -> dict[str, DataFrame]:
        """Build the named tables, independent ones concurrently (Spark runs their jobs side by side)."""
        with ThreadPoolExecutor(max_workers=threads) as pool:
            return dict(zip(names, pool.map(self.table, names)))

    def rebuild(self, names) -> None:
        """Build the named tables from the sources, dimensions before facts."""
        for group in ([n for n in names if n.startswith("dim_")], [n for n in names if not n.startswith("dim_")]):
            with ThreadPoolExecutor(max_workers=4) as pool:
                list(pool.map(lambda name: self.table(name, fresh=True), group))

    def publish_load(self, names) -> None:
        """Build the named tables anew and show them to readers all at once; a stop leaves the earlier ones in force."""
        with self.together():
            self.rebuild(names)

    def quarantine(self, name: str) -> DataFrame:
        self.table(name)
        return self.stored(f"quarantine/{name}")

    def table(self, name: str, fresh: bool = False) -> DataFrame:
        """The stored table; it is built when there is none yet, or always with ``fresh``."""
        if not fresh and name in self.entries():
            return self.stored(name)
        with _build_lock(self.root, name):
            if not fresh and self._pending is None:  # another reader may have built it meanwhile
                newest = self.tables.current()
                if name in newest:
                    with self._lock:
                        self.entries().update({k: newest[k] for k in (name, f"quarantine/{name}") if k in newest})
            if not fresh and name in self.entries():
                return self.stored(name)
            built = getattr(self, f"_build_{name}")()
            return self.store(name, *(built if isinstance(built, tuple) else (built,)))

    def derived(self, name: str, inputs, build) -> DataFrame:
        """Table ``name`` as ``build`` makes it from the tables ``inputs``; made anew when one of them changed."""
        self.load(inputs)
        made_of = {t: self.entries()[t]["folders"] for t in inputs}
        if self.entries().get(name, {}).get("made_of") != made_of:
            self.store(name, build(self), made_of=made_of)
        return self.stored(name)

    def src(self, name: str) -> DataFrame:
        return self.sources[name]

    # -- load jobs ----------------------------------------------------------------------------
    def _build_dim_date(self):
        return retail.dim_date(self.spark, self.calendar)

    def _build_dim_ship_status(self):
        return retail.dim_ship_status(self.spark, self.as_of)

    def _build_dim_product(self):
        return retail.dim_product(self.src("products"), self.as_of)

    def _build_dim_customer(self):
        return retail.dim_customer(self.src("customers"), self.as_of)

    def _build_dim_employee(self):
        return retail.dim_employee(self.src("employees"), self.as_of)

    def _build_dim_supplier(self):
        return retail.dim_supplier(self.src("suppliers"), self.as_of)

    def _build_dim_carrier(self):
        return retail.dim_carrier(self.src("carriers"), self.as_of)

    def _build_dim_location(self):
        return retail.dim_location(self.src("shipment_details"), self.src("routes"), self.as_of)

    def _build_fact_sales(self):
        return retail.fact_sales(self.src("invoice_lines"), self.src("invoices"), self.calendar,
                                 self.table("dim_product"), self.table("dim_customer"),
                                 self.table("dim_employee"), self.as_of)

    def _build_fact_inventory(self):
        return retail.fact_inventory(self.src("stock_readings"), self.calendar,
                                     self.table("dim_product"), self.as_of)

    def shipments(self, unique: bool, require_known: bool = True, orders: DataFrame | None = None) -> DataFrame:
        """The shipment fact, not stored, of all or of the given orders; see :func:`retail.fact_shipments`."""
        return retail.fact_shipments(
            self.src("shipment_orders") if orders is None else orders, self.src("shipment_details"), self.src("invoices"),
            self.src("invoice_lines"), self.src("routes"), self.calendar,
            self.table("dim_product"), self.table("dim_customer"), self.table("dim_carrier"),
            self.table("dim_location"), self.as_of, unique=unique, require_known=require_known)

    def _build_fact_shipments(self):
        return self.shipments(unique=False)

    def _build_fact_shipments_unique(self):
        return self.shipments(unique=True)


_BUILD_LOCKS: dict[tuple[str, str], RLock] = {}
_SOURCES: dict[tuple[str, str], Sources] = {}
_REGISTRY_LOCK = RLock()


def _build_lock(root: str, name: str) -> RLock:
    """One lock per stored table, so concurrent jobs of an application build it once."""
    with _REGISTRY_LOCK:
        return _BUILD_LOCKS.setdefault((root, name), RLock())


def warehouse_for(spark: SparkSession, sources_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  fresh_sources: bool = False) -> Warehouse:
    """A view of the warehouse over ``sources_dir`` that holds the tables in force now.

    The application's views share one listing of the source files, renewed with ``fresh_sources``.
    """
    key = (spark.sparkContext.applicationId, sources_dir.rstrip("/"))
    with _REGISTRY_LOCK:
        if fresh_sources or key not in _SOURCES:
            _SOURCES[key] = Sources(spark, sources_dir)
        return Warehouse(spark, sources_dir, as_of=as_of, sources=_SOURCES[key])
