"""Constraint checks that report violations instead of rejecting a load.

Parquet tables accept ``NOT NULL`` without enforcing it and reject primary
and foreign keys, so each constraint is a query that returns its violations.
All checks are aggregations or joins on the checked keys; none collects rows
to the driver.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per required column with the number of nulls, zeros included.

    A single aggregation pass counts every column, then ``stack`` turns the
    one wide row into one row per column.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def key_text(columns: list[str]) -> Column:
    """Key columns as text joined by '|', null written as NULL."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


def key_violations(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Key values that repeat or contain a null, with their number of rows.

    Counting per key is a partial aggregate, so even a key that fills a third
    of the table is counted on every executor before the shuffle.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) | any_null)
        .select(F.lit(table_name).alias("table_name"), key_text(key).alias("key_value"), "occurrences")
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, reference: str) -> DataFrame:
    """Non-null child values with no parent row, and how many child rows carry each.

    Child values are counted first, so the anti join sees each distinct value
    once no matter how many rows carry it.
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return values.join(parents, "_v", "left_anti").select(
        F.lit(reference).alias("reference"), F.col("_v").cast("string").alias("missing_value"), "child_rows"
    )


def bound_violations(
    df: DataFrame,
    table_name: str,
    key: str,
    max_lengths: dict[str, int],
    type_bounds: dict[str, str],
) -> DataFrame:
    """Cells longer than their declared length or outside their declared type.

    Length counts characters, blanks included. A value violates a type bound
    when it is not null and ``try_cast`` to the type gives null. Every cell of
    a row is checked in one projection and exploded only where it fails.
    """
    checks = []
    for c, n in max_lengths.items():
        checks.append(F.when(F.char_length(F.col(c)) > n, F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))))
    for c, t in type_bounds.items():
        bad = F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()
        checks.append(F.when(bad, F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))))
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        df.select(F.col(key).cast("string").alias("key"), F.inline(failed))
        .select(F.lit(table_name).alias("table_name"), "key", F.col("c").alias("column_name"), F.col("v").alias("value"))
    )



def checked_append(
    spark,
    table_path: str,
    new_rows: DataFrame,
    key: str,
    required: list[str],
    references: list[tuple[str, DataFrame, str]],
) -> DataFrame:
    """Append only the rows of a batch that keep the table's constraints.

    Each new row is checked, in order, for nulls in required columns, a key
    repeated inside the batch, a key already in the table, and references
    (column, parent frame, parent column) with no parent. Rows that pass are
    appended to the Parquet table at ``table_path``; every new row is
    returned with ``outcome`` = 'appended' or the first rule it breaks.
    Key and reference checks are joins on the key values, which adaptive
    execution splits when one value is very frequent.
    """
    batch_keys = new_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = batch_keys.where(F.col("_copies") > 1).select(key, F.lit(True).alias("_repeated"))
    existing = spark.read.parquet(table_path).select(key).distinct().withColumn("_existing", F.lit(True))
    checked = new_rows.join(repeated, key, "left").join(existing, key, "left")
    rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in required]
    rules += [
        F.when(F.col("_repeated"), F.lit("repeated_key")),
        F.when(F.col("_existing"), F.lit("existing_key")),
    ]
    for i, (col, parent, parent_col) in enumerate(references):
        flag = f"_known_{i}"
        known = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))
        checked = checked.join(known, col, "left")
        rules.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(), F.lit(f"unknown:{col}")))
    outcome = F.coalesce(*rules, F.lit("appended"))
    result = checked.withColumn("outcome", outcome).select(*new_rows.columns, "outcome")
    staging = f"{table_path.rstrip('/')}_batch_{uuid.uuid4().hex[:12]}"
    result.write.mode("errorifexists").parquet(staging)
    outcomes = spark.read.parquet(staging)
    outcomes.where(F.col("outcome") == "appended").drop("outcome").write.mode("append").parquet(table_path)
    return outcomes
