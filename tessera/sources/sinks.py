"""Columnar sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_keys: list[str] | None = None,
    compression: str = "snappy",
    mode: str = "overwrite",
) -> None:
    """Write Parquet with the given codec, optionally split into key folders.

    Rows are not shuffled by the keys first: a key holding a large share of
    the rows would then be written by a single task. Spark sorts each task's
    rows by the keys, so a task keeps one file open at a time.
    """
    writer = df.write.mode(mode).option("compression", compression)
    if partition_keys:
        writer = writer.partitionBy(*partition_keys)
    writer.parquet(path)
