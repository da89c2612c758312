"""Shared folders for intermediate tables, visible to the driver and every executor."""

from __future__ import annotations

import re
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.config import ensure_checkpoint_dir


# A Python worker holds one group of whole texts at a time, of about so many bytes.
GROUP_BYTES = 32 << 20

_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let texts reach Python in batches of a few megabytes, unless the session has a size of its own.

    Batches are otherwise counted in rows, and ten thousand whole documents fill a worker's memory.
    """
    if spark.conf.get(_BATCH_SIZE, None) is None:
        spark.conf.set(_BATCH_SIZE, "4m")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's checkpoint folder (shared storage on a cluster)."""
    fallback = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return f"{ensure_checkpoint_dir(spark, fallback).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut."""
    shared_folder(df.sparkSession, "unused")
    return df.checkpoint(eager=True)


def python_path(uri: str) -> str:
    """``uri`` in the form Arrow's file systems accept (``file:/x`` becomes ``/x``)."""
    return re.sub(r"^file:/+", "/", uri)


def partitions(spark: SparkSession) -> int:
    """The session's shuffle width, which grows with the data on a well-configured cluster."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> int:
    """Into how many groups to deal ``docs(text)``: two a shuffle partition, more where they would outgrow ``group_bytes``."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(2 * partitions(docs.sparkSession), ceil(total / group_bytes))
