"""Reporting lines of the staff table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpointed, read_table


def staff_reporting_chain(spark: SparkSession, base: str) -> DataFrame:
    """For every employee: depth, top manager, chain of ids up to the top, and whether it broke.

    Each employee starts with a chain of one. In every pass a chain is
    extended by that of the manager it leads to, so its length doubles and a
    deep hierarchy takes few joins. A chain ends at an employee with no
    manager, or is broken where a manager doesn't exist or would repeat.
    """
    staff = read_table(spark, base, "staff", ["employee_id", "reports_to"])
    known = staff.select(F.col("employee_id").alias("next")).distinct()
    named = staff.withColumn("next", F.col("reports_to")).join(known.withColumn("exists", F.lit(True)), "next", "left")
    chains = checkpointed(
        named.select(
            "employee_id", F.array("employee_id").alias("chain"), F.when(F.col("exists"), F.col("next")).alias("next"),
            (F.col("reports_to").isNotNull() & F.col("exists").isNull()).alias("broken"),
        )
    )
    while not chains.where("next IS NOT NULL").isEmpty():
        onward = chains.select(F.col("employee_id").alias("next"), F.struct("chain", "next", "broken").alias("more"))
        joined = chains.join(onward, "next", "left").withColumn("both", F.concat("chain", F.coalesce("more.chain", F.array().cast("array<int>"))))
        # Once an id repeats, all that follow have been visited too.
        repeats = F.size(F.array_distinct("both")) < F.size("both")
        chains = checkpointed(
            joined.select(
                "employee_id", F.array_distinct("both").alias("chain"), F.when(~repeats, F.col("more.next")).alias("next"),
                (repeats | F.coalesce("more.broken", "broken")).alias("broken"),
            )
        )
    return chains.select("employee_id", (F.size("chain") - 1).alias("depth"), F.element_at("chain", -1).alias("top_id"), "chain", "broken")


STAFF_REPORTING_CHAIN_SQL = """
WITH RECURSIVE walk (employee_id, cur, depth, chain) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM staff
  UNION ALL
  SELECT w.employee_id, m.employee_id, w.depth + 1, list_append(w.chain, m.employee_id)
  FROM walk w JOIN staff s ON s.employee_id = w.cur JOIN staff m ON m.employee_id = s.reports_to
  WHERE NOT list_contains(w.chain, m.employee_id)
),
last AS (SELECT employee_id, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(chain, depth) AS chain
         FROM walk GROUP BY employee_id)
SELECT l.employee_id, CAST(l.depth AS INTEGER) AS depth, l.cur AS top_id, l.chain, s.reports_to IS NOT NULL AS broken
FROM last l JOIN staff s ON s.employee_id = l.cur
"""
