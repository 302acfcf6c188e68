"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import read_table


def products_bought_together(spark: SparkSession, base: str, partners: int = 10) -> DataFrame:
    """For each product, the ``partners`` other products that share most orders with it.

    Each order is folded to its set of catalogue products, and each pair in it
    is counted once for both directions. Only the best pairs of a product in
    each task reach the shuffle that ranks them, so a product sold with all
    others is never ranked in one place. ``share`` is the part of the
    product's orders that hold the partner too; ties go to the smaller id.
    """
    known = read_table(spark, base, "products", ["product_id"])
    lines = read_table(spark, base, "order_lines", ["order_id", "product_id"]).join(known, "product_id", "left_semi")
    orders = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("held"))
    # A product also pairs with itself, which counts its own orders on the way.
    onward = F.slice("held", F.col("at") + 1, F.size("held"))
    pairs = orders.select("held", F.posexplode("held").alias("at", "a")).select("a", F.explode(onward).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    one = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id")))
    other = F.array(F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id")))
    itself = F.col("product_id") == F.col("partner_id")
    best = Window.partitionBy("product_id").orderBy(itself.desc(), F.desc("orders_together"), "partner_id")
    best = best.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counted.select(F.inline(F.when(F.col("a") == F.col("b"), one).otherwise(F.concat(one, other))), "orders_together")
        .withColumns({"row": F.row_number().over(best), "orders": F.max("orders_together").over(best)})
        .where(F.col("row") <= partners + 1)
    )
    return ranked.where(~itself).select(
        "product_id", (F.col("row") - 1).alias("position"), "partner_id", "orders_together", (F.col("orders_together") / F.col("orders")).alias("share")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IN (SELECT product_id FROM products)),
sold AS (SELECT product_id, COUNT(*) AS orders FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS partner_id, COUNT(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id) AS position FROM pairs)
SELECT product_id, CAST(position AS INTEGER) AS position, partner_id, orders_together, orders_together / orders AS share
FROM ranked JOIN sold USING (product_id) WHERE position <= 10
"""
