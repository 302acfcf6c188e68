"""Streaming memory metrics: per-minute points, the percent-used gauge and its alarm.

Samples arrive in any order, late and with exact repeats. No sample is
dropped for its age, and no streaming state is kept. Each batch stores its
distinct samples, and the points are computed over those of all batches, so
repeats in different batches count once. The gauge is a maximum, which repeats
don't change, so for the alarm each batch stores its points alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import series
from tessera.session import work_dir
from tessera.streaming.sources import BatchLog, run_until_drained, table_stream

MAX_FILES_PER_BATCH = 100
GAUGE_THRESHOLD = 90.0
GAUGE_PERIODS = 3

POINT_PARTIAL = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("samples", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("min_value", T.IntegerType()),
        T.StructField("max_value", T.IntegerType()),
    ]
)


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return table_stream(spark, base, "host_samples", MAX_FILES_PER_BATCH)


SAMPLE = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("total_kib", T.LongType()),
        T.StructField("available_kib", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def _log_batches(stream: DataFrame, work: str, fold) -> BatchLog:
    """Run the stream and store ``fold`` of each batch."""
    log = BatchLog(f"{work}/batches")
    run_until_drained(stream.writeStream.foreachBatch(lambda batch, batch_id: log.write(fold(batch), batch_id)), f"{work}/checkpoint")
    return log


def stream_points(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Per-minute statistics of all distinct samples in the stream."""
    log = _log_batches(stream, work, lambda batch: batch.select(SAMPLE.names).distinct())
    return series.minute_points(log.read(spark, SAMPLE).select(SAMPLE.names).distinct())


def stream_gauge(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Largest percent used per instance and minute."""
    log = _log_batches(stream, work, series.minute_points)
    return log.read(spark, POINT_PARTIAL).groupBy("instance_id", "minute").agg(F.max("max_value").alias("gauge"))


def metric_series(spark: SparkSession, base: str) -> DataFrame:
    """One published memory-usage point per instance and minute."""
    return series.publish_points(stream_points(spark, _samples(spark, base), work_dir(spark, "metric_series")))


METRIC_SERIES_SQL = """
WITH s AS (
  SELECT DISTINCT instance_id, ts, total_kib, available_kib, received_at FROM host_samples),
p AS (
  SELECT instance_id, date_trunc('minute', ts) AS minute,
         CAST(floor(CAST(total_kib - available_kib AS DOUBLE) / NULLIF(total_kib, 0) * 100.0) AS INTEGER) AS v
  FROM s)
SELECT 'Custom/Memory' AS namespace, 'MemUsage' AS metric_name, 'Percent' AS unit, instance_id, minute,
       COUNT(v) AS samples, CAST(SUM(v) AS DOUBLE) / COUNT(v) AS mean_value, MIN(v) AS min_value, MAX(v) AS max_value
FROM p WHERE v IS NOT NULL GROUP BY instance_id, minute
"""


def memory_usage_alarm(spark: SparkSession, base: str) -> DataFrame:
    """Publish the per-minute gauge per instance and return alarms of three minutes above 90.

    The gauge of a minute is its largest percent used. It is written as a
    table; alarms are maximal runs of consecutive gauge minutes above the
    threshold, and a minute without a point ends a run.
    """
    work = work_dir(spark, "memory_alarm")
    gauge = stream_gauge(spark, _samples(spark, base), work)
    gauge.write.mode("overwrite").parquet(f"{work}/gauge")
    alarms = series.runs_above(
        spark.read.parquet(f"{work}/gauge"), "instance_id", "minute", "gauge", GAUGE_THRESHOLD, 60, GAUGE_PERIODS
    )
    return alarms.select(
        "instance_id", F.col("run_start").alias("alarm_start"), F.col("run_end").alias("alarm_end"), "periods"
    )


MEMORY_USAGE_ALARM_SQL = """
WITH p AS (
  SELECT instance_id, date_trunc('minute', ts) AS minute,
         MAX(CAST(floor(CAST(total_kib - available_kib AS DOUBLE) / NULLIF(total_kib, 0) * 100.0) AS INTEGER)) AS g
  FROM host_samples GROUP BY 1, 2),
a AS (SELECT instance_id, minute FROM p WHERE g > 90),
r AS (SELECT instance_id, minute,
             CASE WHEN lag(minute) OVER (PARTITION BY instance_id ORDER BY minute) = minute - INTERVAL 1 MINUTE
                  THEN 0 ELSE 1 END AS new_run
      FROM a),
k AS (SELECT *, SUM(new_run) OVER (PARTITION BY instance_id ORDER BY minute ROWS UNBOUNDED PRECEDING) AS run FROM r)
SELECT instance_id, MIN(minute) AS alarm_start, MAX(minute) AS alarm_end, CAST(COUNT(*) AS INTEGER) AS periods
FROM k GROUP BY instance_id, run HAVING COUNT(*) >= 3
"""
