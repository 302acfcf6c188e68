"""Per-instance memory metrics: percent used, per-period points, gaps and alarms.

Per-instance series are never windowed whole: runs and gaps use row
numbers computed without sending an instance to one task, then group or
join on (instance, number), and the hourly alarm joins each hour to the
hours before it on (instance, hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMESPACE = "Custom/Memory"
METRIC_NAME = "MemUsage"
UNIT = "Percent"


def used_percent(total: str = "total_kib", available: str = "available_kib") -> Column:
    """floor((total − available) / total × 100) in double; null on zero or null input."""
    ratio = F.try_divide(
        (F.col(total) - F.col(available)).cast("double"),
        F.when(F.col(total) != 0, F.col(total).cast("double")),
    )
    return F.floor(ratio * F.lit(100.0)).cast("int")


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Samples with exact repeats removed."""
    return samples.dropDuplicates()


def minute_points(samples: DataFrame) -> DataFrame:
    """Per instance and minute: count, mean, min and max of non-null percent used."""
    return (
        samples.select("instance_id", F.date_trunc("minute", "ts").alias("minute"), used_percent().alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("instance_id", "minute")
        .agg(
            F.count("p").alias("samples"),
            F.sum("p").alias("total"),
            F.min("p").alias("min_value"),
            F.max("p").alias("max_value"),
        )
    )


def publish_points(points: DataFrame) -> DataFrame:
    """Metric points in published shape from (count, total, min, max) per minute."""
    return points.select(
        F.lit(NAMESPACE).alias("namespace"),
        F.lit(METRIC_NAME).alias("metric_name"),
        F.lit(UNIT).alias("unit"),
        "instance_id",
        "minute",
        F.col("samples").cast("bigint").alias("samples"),
        (F.col("total").cast("double") / F.col("samples")).alias("mean_value"),
        F.col("min_value").cast("int").alias("min_value"),
        F.col("max_value").cast("int").alias("max_value"),
    )


def runs_above(series: DataFrame, key: str, time_col: str, value_col: str, threshold: float,
               step_seconds: int, min_periods: int, checkpoint=None) -> DataFrame:
    """Maximal runs of consecutive periods with ``value_col`` above ``threshold``.

    Gaps and islands without a window over a whole series: periods above the
    threshold are numbered within their key (skew-safe numbering), and the
    period index minus that number is constant along a run of consecutive
    periods, so each run is one group of a partial aggregate. Returns key,
    run_start, run_end and periods for runs at least ``min_periods`` long.
    """
    from tessera.operators.ordering import number_rows
    from tessera.session import checkpointed

    above = series.where(F.col(value_col) > threshold).select(key, time_col)
    numbered = number_rows(above, [key], [time_col], checkpoint or checkpointed, name="_n")
    period = F.floor(F.unix_timestamp(time_col) / F.lit(step_seconds)).cast("bigint")
    return (
        numbered.withColumn("_run", period - F.col("_n"))
        .groupBy(key, "_run")
        .agg(F.min(time_col).alias("run_start"), F.max(time_col).alias("run_end"), F.count(F.lit(1)).alias("periods"))
        .where(F.col("periods") >= min_periods)
        .select(key, "run_start", "run_end", F.col("periods").cast("int"))
    )


def gaps(samples: DataFrame, checkpoint=None) -> DataFrame:
    """Runs of missing minutes between present minutes, per instance.

    Present minutes are numbered within their instance (skew-safe), and each
    minute is joined to the next one on (instance, number): the join key
    spreads even the busiest instance over every task.
    """
    from tessera.operators.ordering import number_rows
    from tessera.session import checkpointed

    minutes = samples.select("instance_id", F.date_trunc("minute", "ts").alias("minute")).distinct()
    numbered = number_rows(minutes, ["instance_id"], ["minute"], checkpoint or checkpointed, name="_n")
    following = numbered.select("instance_id", (F.col("_n") - 1).alias("_n"), F.col("minute").alias("_next"))
    steps = numbered.join(following, ["instance_id", "_n"])
    missing = ((F.unix_timestamp("_next") - F.unix_timestamp("minute")) / 60 - 1).cast("bigint")
    return steps.where(missing > 0).select(
        "instance_id",
        (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("gap_start"),
        missing.alias("missing_minutes"),
    )


def hourly_alarm(samples: DataFrame, threshold: float, hours: int) -> DataFrame:
    """Hourly mean percent used per instance, and whether this hour closes a run.

    ``alarm`` is true when this hour and the ``hours - 1`` before it all have
    samples and a mean above ``threshold``. The earlier hours are found by
    equi-joins on (instance, hour), which spread every instance evenly, not
    by a window over an instance's whole series.
    """
    hourly = (
        samples.select("instance_id", F.date_trunc("hour", "ts").alias("hour"), used_percent().alias("p"))
        .groupBy("instance_id", "hour")
        .agg((F.sum("p").cast("double") / F.count("p")).alias("mean_used"))
    )
    above = hourly.where(F.col("mean_used") > threshold).select("instance_id", "hour")
    result = hourly.withColumn("_ok", F.coalesce(F.col("mean_used") > threshold, F.lit(False)))
    for back in range(1, hours):
        earlier = above.select(
            "instance_id",
            (F.col("hour") + F.expr(f"INTERVAL {back} HOURS")).alias("hour"),
            F.lit(True).alias(f"_above_{back}"),
        )
        result = result.join(earlier, ["instance_id", "hour"], "left").withColumn(
            "_ok", F.col("_ok") & F.coalesce(F.col(f"_above_{back}"), F.lit(False))
        )
    return result.select("instance_id", "hour", "mean_used", F.col("_ok").alias("alarm"))
