"""Batch jobs over host memory samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import series
from tessera.session import read_table

ALARM_THRESHOLD = 55.0
ALARM_HOURS = 3


def metric_percent_used(spark: SparkSession, base: str) -> DataFrame:
    """Integer percent of memory in use for every sample, repeats kept."""
    samples = read_table(spark, base, "host_samples")
    return samples.select("instance_id", "ts", series.used_percent().alias("used_percent"))


METRIC_PERCENT_USED_SQL = """
SELECT instance_id, ts,
       CAST(floor(CAST(total_kib - available_kib AS DOUBLE) / NULLIF(total_kib, 0) * 100.0) AS INTEGER) AS used_percent
FROM host_samples
"""


def metric_alarm(spark: SparkSession, base: str) -> DataFrame:
    """Hourly mean percent used per instance, flagged after three hours above 55."""
    samples = series.distinct_samples(read_table(spark, base, "host_samples"))
    return series.hourly_alarm(samples, ALARM_THRESHOLD, ALARM_HOURS)


METRIC_ALARM_SQL = """
WITH s AS (SELECT DISTINCT * FROM host_samples),
h AS (
  SELECT instance_id, date_trunc('hour', ts) AS hour,
         CAST(SUM(floor(CAST(total_kib - available_kib AS DOUBLE) / NULLIF(total_kib, 0) * 100.0)) AS DOUBLE)
           / COUNT(floor(CAST(total_kib - available_kib AS DOUBLE) / NULLIF(total_kib, 0) * 100.0)) AS mean_used
  FROM s GROUP BY 1, 2),
w AS (
  SELECT *, lag(hour, 1) OVER (PARTITION BY instance_id ORDER BY hour) AS h1,
            lag(mean_used, 1) OVER (PARTITION BY instance_id ORDER BY hour) AS m1,
            lag(hour, 2) OVER (PARTITION BY instance_id ORDER BY hour) AS h2,
            lag(mean_used, 2) OVER (PARTITION BY instance_id ORDER BY hour) AS m2
  FROM h)
SELECT instance_id, hour, mean_used,
       COALESCE(mean_used > 55, false)
       AND COALESCE(h1 = hour - INTERVAL 1 HOUR AND m1 > 55, false)
       AND COALESCE(h2 = hour - INTERVAL 2 HOUR AND m2 > 55, false) AS alarm
FROM w
"""


def host_sample_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of minutes without any sample inside each instance's series."""
    return series.gaps(read_table(spark, base, "host_samples"))


HOST_SAMPLE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT instance_id, date_trunc('minute', ts) AS minute FROM host_samples),
n AS (SELECT instance_id, minute, lead(minute) OVER (PARTITION BY instance_id ORDER BY minute) AS nxt FROM m)
SELECT instance_id, minute + INTERVAL 1 MINUTE AS gap_start,
       CAST(date_diff('minute', minute, nxt) - 1 AS BIGINT) AS missing_minutes
FROM n WHERE nxt IS NOT NULL AND date_diff('minute', minute, nxt) > 1
"""


def metric_hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hourly roll-up of the per-minute memory points, weighting each minute by its samples.

    Exact repeats count once. The roll-up folds the per-minute statistics
    (count, total, min, max) again, so the hourly mean equals the mean over
    the hour's samples rather than the mean of minute means.
    """
    from pyspark.sql import functions as F

    points = series.minute_points(series.distinct_samples(read_table(spark, base, "host_samples")))
    hourly = points.groupBy("instance_id", F.date_trunc("hour", "minute").alias("hour")).agg(
        F.sum("samples").alias("samples"),
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.count(F.lit(1)).alias("minutes"),
    )
    return hourly.select(
        "instance_id",
        "hour",
        F.col("minutes").cast("bigint").alias("minutes"),
        F.col("samples").cast("bigint").alias("samples"),
        (F.col("total").cast("double") / F.col("samples")).alias("mean_value"),
        F.col("min_value").cast("int").alias("min_value"),
        F.col("max_value").cast("int").alias("max_value"),
    )


METRIC_HOURLY_ROLLUP_SQL = """
WITH s AS (SELECT DISTINCT * FROM host_samples),
p AS (
  SELECT instance_id, date_trunc('minute', ts) AS minute,
         CAST(floor(CAST(total_kib - available_kib AS DOUBLE) / NULLIF(total_kib, 0) * 100.0) AS INTEGER) AS v
  FROM s)
SELECT instance_id, date_trunc('hour', minute) AS hour, COUNT(DISTINCT minute) AS minutes, COUNT(v) AS samples,
       CAST(SUM(v) AS DOUBLE) / COUNT(v) AS mean_value, MIN(v) AS min_value, MAX(v) AS max_value
FROM p WHERE v IS NOT NULL GROUP BY 1, 2
"""
