"""Session, table loading and scratch locations shared by every job."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# For listing many small files. The driver lists up to 10,000 folders itself: it
# needs the names of all files anyway, and tasks would send it each one at
# several times its length. Beyond that a few tasks each list many folders,
# by default one task would list one.
LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of lineage cuts are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **LISTING_CONF,
}


def build_session(master: str | None = None, app: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Run the session in UTC: stored wall-clock timestamps are UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Timestamps stored without a time zone are read as UTC instants, so that
    watermarks, windows and comparisons with timestamp literals work on them;
    the session is set to UTC for that. Passing ``columns`` prunes the scan
    to those columns.
    """
    ensure_utc(spark)
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    return with_utc_timestamps(df)


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``timestamp_ntz`` column to ``timestamp`` (read as UTC)."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    This is the cluster's ``spark.checkpoint.dir``. It is read from the
    session; only a local session without one gets a folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        base = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/tessera/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """A database name no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply runtime SQL settings for the duration of a block, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
