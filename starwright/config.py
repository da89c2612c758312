"""Session-level settings: the load time, storage locations and join-size bounds."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import SparkSession

# Load time used for audit columns and the calendar window when a job is given none.
DEFAULT_AS_OF = datetime(2023, 1, 1)

# Largest row count of a lookup table that joins may broadcast after counting it.
BROADCAST_MAX_ROWS = 2_000_000

# Rows of a large table that one task joins and sorts; they take some hundred bytes each, wide ones a thousand.
ROWS_PER_TASK = 250_000

# Spark settings read by the library: where warehouse tables go.
WAREHOUSE_DIR_KEY = "spark.starwright.warehouse.dir"


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def warehouse_root(spark: SparkSession, sources_dir: str) -> str:
    """Folder holding the warehouse built from ``sources_dir``.

    Under ``spark.starwright.warehouse.dir`` it outlives the application, so later ones find its
    tables, marks and stream checkpoints. Without that setting each application has a folder of its
    own under ``spark.sql.warehouse.dir``. Both name shared storage on a cluster.
    """
    lasting = spark.conf.get(WAREHOUSE_DIR_KEY, None)
    if lasting:
        return f"{lasting.rstrip('/')}/starwright/{_digest(sources_dir)}"
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/starwright/{_digest(sources_dir)}/{spark.sparkContext.applicationId}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the reliable checkpoint folder, setting ``fallback`` only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or fallback)
    return sc.getCheckpointDir()


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the session's checkpoint folder (shared storage on a cluster)."""
    spark = df.sparkSession
    base = spark.conf.get(WAREHOUSE_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    ensure_checkpoint_dir(spark, f"{base.rstrip('/')}/starwright/_checkpoints")
    return df.checkpoint(eager=True)
