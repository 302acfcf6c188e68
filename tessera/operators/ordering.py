"""Numbering rows in order within groups, without one task per group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str], checkpoint, name: str = "n") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, in ``order_cols`` order.

    A window partitioned by the group would send every row of a hot group to
    one task. Instead rows are range-partitioned on (group, order) so a large
    group spans several tasks, each task numbers its rows locally, the
    per-(task, group) counts give each slice's offset, and the offsets are
    joined back. Only the small table of counts is windowed by group.
    ``checkpoint`` materialises the partitioned rows so that the count and
    the join see the same layout. With no group columns the numbering is
    global.
    """
    keys = group_cols + order_cols
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = checkpoint(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id keeps the partition index above bit 33 and
    # counts rows from zero below it.
    def position(prefix: str = ""):
        return F.col(f"{prefix}_mono") - F.shiftleft(F.col(f"{prefix}_part").cast("bigint"), 33)

    slices = tagged.groupBy("_part", *group_cols).agg(
        F.min(position()).alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    s = slices.alias("s")
    t = tagged.alias("t")
    cond = reduce(
        lambda a, b: a & b,
        [F.col("t._part") == F.col("s._part")] + [F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in group_cols],
    )
    joined = t.join(s, cond)
    number = F.col("s._before") + (position("t.") - F.col("s._first")) + 1
    return joined.select(*[F.col(f"t.{c}") for c in df.columns], number.cast("bigint").alias(name))
