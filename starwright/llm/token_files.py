"""Token ids in Arrow files of equal-length sequences with masks.

Each file is in Arrow's random-access IPC format. A record batch has two fixed-size-list columns:
``ids`` (unsigned 32-bit, or 16-bit where the vocabulary fits) and ``mask`` (true for real ids).
Sequence ``i`` of a memory-mapped file is a view of the mapped bytes, without a copy. Documents
follow each other through the sequences; only the last sequence of a file is padded. A Parquet
index beside the files locates every document.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.ordering import with_running_totals
from starwright.llm.storage import bound_batches, partitions, python_path
from starwright.llm.tokens import encoder

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
INDEX = "index.parquet"


class SequenceWriter:
    """Writes a stream of ids as fixed-length sequences; only ``close`` may write a short one."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.dtype, self.written = length, np.dtype(dtype), 0
        self._pending: list[np.ndarray] = []
        self._held = 0
        self._schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.dtype), length)),
                                  ("mask", pa.list_(pa.bool_(), length))])
        self._writer = pa.ipc.new_file(sink, self._schema)

    def append(self, ids: np.ndarray) -> None:
        self._pending.append(ids.astype(self.dtype))
        self._held += len(ids)
        self.written += len(ids)
        if self._held >= self.length * SEQUENCES_PER_BATCH:
            held = np.concatenate(self._pending)
            whole = len(held) // self.length * self.length
            self._write(held[:whole], whole)
            self._pending, self._held = [held[whole:].copy()], len(held) - whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        step = self.length * SEQUENCES_PER_BATCH
        for start in range(0, len(ids), step):
            part = ids[start:start + step]
            mask = np.arange(start, start + len(part)) < real
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), type=t.type)
                       for x, t in zip((part, mask), self._schema, strict=True)]
            self._writer.write_batch(pa.record_batch(columns, schema=self._schema))

    def close(self) -> None:
        held = np.concatenate(self._pending) if self._held else np.zeros(0, self.dtype)
        self._write(np.pad(held, (0, -len(held) % self.length)), len(held))
        self._writer.close()


class SequenceReader:
    """Random access to the ids of one file."""

    def __init__(self, source):
        self._file = pa.ipc.open_file(source)
        self._length = self._file.schema.field("ids").type.list_size
        self._batches: list[np.ndarray | None] = [None] * self._file.num_record_batches
        self._ends = np.cumsum([self._file.get_batch(i).num_rows * self._length
                                for i in range(self._file.num_record_batches)], dtype=np.int64)

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``row``."""
        k = int(np.searchsorted(self._ends, row * self._length, side="right"))
        at = row - (int(self._ends[k - 1]) // self._length if k else 0)
        batch = self._file.get_batch(k)
        return (batch.column("ids")[at].values.to_numpy(),
                batch.column("mask")[at].values.to_numpy(zero_copy_only=False))

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start``, across sequences and batches."""
        parts, k = [], int(np.searchsorted(self._ends, start, side="right"))
        while count > 0:
            base = int(self._ends[k - 1]) if k else 0
            part = self._file.get_batch(k).column("ids").flatten().to_numpy()[start - base:start - base + count]
            parts.append(part)
            start, count, k = start + len(part), count - len(part), k + 1
        return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      length: int = SEQUENCE_LENGTH) -> None:
    """Encode ``docs(doc_id, text)`` into token files under ``folder``, in ascending id order.

    Every text is followed by ``end_id``. ``folder`` must be storage that all executors share.
    A repeated task writes a file of another name; the index names only files of tasks that
    succeeded, so lost executors leave no duplicates in it. Null texts count as empty, null ids
    come first, repeated ids stay separate rows, other columns are ignored. Ids take two bytes where the tokenizer's vocabulary and ``end_id`` allow.
    """
    bound_batches(docs.sparkSession)
    target = python_path(folder)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(target)
        name, writer, sink = f"ids-{uuid.uuid4().hex}.arrow", None, None
        own = encoder(tokenizer)
        dtype = np.dtype("<u2" if max(own.vocabulary, end_id + 1) <= 1 << 16 else "<u4")
        for frame in frames:
            if writer is None:
                store.create_dir(base, recursive=True)
                sink = store.open_output_stream(f"{base}/{name}")
                writer = SequenceWriter(sink, length, dtype)
            starts, counts = [], []
            for raw in own.encode(frame["text"]):
                ids = np.append(np.frombuffer(raw, "<u4"), end_id)
                starts.append(writer.written)
                counts.append(len(ids))
                writer.append(ids)
            yield pd.DataFrame({"part": frame["part"], "doc_id": frame["doc_id"], "file": name,
                                "file_start": starts, "n_tokens": counts})
        if writer is not None:
            writer.close()
            sink.close()

    ordered = (docs.select("doc_id", "text")
               .repartitionByRange(partitions(docs.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id")
               .withColumn("part", F.spark_partition_id()))
    (ordered.mapInPandas(write, "part int, doc_id bigint, file string, file_start bigint, n_tokens bigint")
     .write.parquet(f"{folder}/{INDEX}"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with a checksum of its ids as read back from the files.

    Returns ``doc_id, start, n_tokens, ids_crc32``: ``start`` counts the ids of all earlier
    documents; the checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    target = python_path(folder)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(target)
        name, reader = None, None
        for frame in frames:
            sums = []
            for file, start, count in zip(frame["file"], frame["file_start"], frame["n_tokens"], strict=True):
                if file != name:
                    path = f"{base}/{file}"
                    local = isinstance(store, fs.LocalFileSystem)
                    name, reader = file, SequenceReader(pa.memory_map(path) if local else store.open_input_file(path))
                sums.append(zlib.crc32(reader.ids(start, count).astype("<u4").tobytes()))
            yield frame[["doc_id", "start", "n_tokens"]].assign(ids_crc32=np.array(sums, dtype="int64"))

    index = spark.read.parquet(f"{folder}/{INDEX}")
    placed = with_running_totals(index, ["part", "file_start"], {"start": F.col("n_tokens")})
    return placed.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
