"""Stored tables that change without disturbing their readers.

Every write goes to a new folder. A publication is one small file that names the folders of all
tables; the newest one is in force. Readers hold the publication they began with, so a report
finishes on the tables it started from, and a load that stops half-way leaves the last complete
publication in force. Folders are never overwritten.
"""

from __future__ import annotations

import json
import uuid
from threading import RLock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.operators.joins import with_row_count
from starwright.sources.writer import write_table

# What a publication says of a table: its folders, rows, schema and, if derived, what it was made of.
Entry = dict
_LOCK = RLock()


class TableStore:
    """The tables under one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _files(self):
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_published")
        return jvm, folder.getFileSystem(conf), folder

    def _newest(self) -> tuple[int, dict[str, Entry]]:
        jvm, fs, folder = self._files()
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n) for n in names if n.isdigit()]
        if not numbers:
            return 0, {}
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{max(numbers):012d}"))
        try:
            return max(numbers), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def current(self) -> dict[str, Entry]:
        """The tables in force now, by name."""
        return self._newest()[1]

    def version(self) -> int:
        """The number of publications so far."""
        return self._newest()[0]

    def publish(self, changes: dict[str, Entry]) -> int:
        """Put all of ``changes`` in force at once, beside the tables they don't name; returns the number."""
        jvm, fs, folder = self._files()
        fs.mkdirs(folder)
        draft = jvm.org.apache.hadoop.fs.Path(folder, f"draft-{uuid.uuid4().hex}")
        while True:
            with _LOCK:
                number, tables = self._newest()
                out = fs.create(draft, True)
                out.write(bytearray(json.dumps(tables | changes).encode("utf-8")))
                out.close()
                target = jvm.org.apache.hadoop.fs.Path(folder, f"{number + 1:012d}")
                # Another application may have published meanwhile: then start from its tables.
                if not fs.exists(target) and fs.rename(draft, target):
                    return number + 1

    def write(self, name: str, df: DataFrame, sort_by: list[str] | None = None,
              grows: Entry | None = None) -> Entry:
        """Write ``df`` to a new folder; with ``grows``, as more rows of that table. Readers don't see it
        before it is published. The rows are counted during the write."""
        seen = Observation(f"rows-{uuid.uuid4().hex}")
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        write_table(df.observe(seen, F.count(F.lit(1)).alias("n")), folder, "error", sort_by)
        earlier = grows or {"folders": [], "rows": 0}
        return {"folders": [*earlier["folders"], folder], "rows": earlier["rows"] + seen.get["n"],
                "schema": df.schema.jsonValue()}

    def compacted(self, name: str, entry: Entry, parts: int = 32) -> Entry:
        """``entry`` with its newest folders merged into one once it has more than ``parts``.

        Small additions merge often and large folders seldom, so each row is rewritten a few times only.
        """
        if len(entry["folders"]) <= parts:
            return entry
        kept, newest = entry["folders"][:-parts], entry["folders"][-parts:]
        merged = self.write(name, self.open(entry | {"folders": newest}))
        return entry | {"folders": kept + merged["folders"]}

    def open(self, entry: Entry) -> DataFrame:
        """The table that ``entry`` describes, with its known row count."""
        schema = StructType.fromJson(entry["schema"])
        return with_row_count(self.spark.read.schema(schema).parquet(*entry["folders"]), entry["rows"])

    def table(self, name: str) -> DataFrame | None:
        """The table in force now under ``name``, if there is one."""
        entry = self.current().get(name)
        return self.open(entry) if entry else None
