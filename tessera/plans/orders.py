"""Jobs on orders and the accounts that place them."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import read_table, work_dir
from tessera.streaming.records import DECODED_EVENTS_SQL, decode


def account_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of the accounts with a first order in one month that order in each later month.

    Orders fold to one row per account and month before anything is joined.
    """
    known = read_table(spark, base, "accounts", ["customer_code"]).distinct()
    orders = read_table(spark, base, "order_headers", ["customer_code", "order_date"]).where("order_date IS NOT NULL")
    months = orders.select("customer_code", F.trunc("order_date", "month").alias("month")).distinct().join(known, "customer_code", "left_semi")
    cohorts = months.groupBy("customer_code").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = months.join(cohorts, "customer_code").groupBy("cohort", since).agg(F.count(F.lit(1)).alias("active_accounts"))
    # All accounts of a cohort are active in its first month. There is one row per pair of months here.
    size = F.max("active_accounts").over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_since", size.alias("cohort_accounts"), "active_accounts", (F.col("active_accounts") / size).alias("share"))


ACCOUNT_RETENTION_SQL = """
WITH o AS (SELECT customer_code, date_trunc('month', order_date) AS month FROM order_headers
           WHERE customer_code IN (SELECT customer_code FROM accounts)),
f AS (SELECT customer_code, min(month) AS cohort FROM o GROUP BY customer_code),
n AS (SELECT cohort, count(*) AS accounts FROM f GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       any_value(accounts) AS cohort_accounts, count(DISTINCT customer_code) AS active_accounts,
       count(DISTINCT customer_code) / any_value(accounts) AS share
FROM o JOIN f USING (customer_code) JOIN n USING (cohort) GROUP BY cohort, month
"""


def allocate_stock(spark: SparkSession, base: str) -> DataFrame:
    """Units of stock that each order waiting for shipment gets, oldest orders first.

    What earlier days take is summed up per product and day, and what earlier
    orders take within each day, so no task holds all orders of a product.
    """
    products = read_table(spark, base, "products", ["product_id", "units_in_stock"])
    stock = products.select("product_id", F.greatest(F.coalesce("units_in_stock", F.lit(0)), F.lit(0)).cast("bigint").alias("stock"))
    waiting = read_table(spark, base, "order_headers", ["order_id", "order_date", "shipped_date"]).where("shipped_date IS NULL").drop("shipped_date")
    lines = read_table(spark, base, "order_lines").where("quantity > 0").join(waiting.select("order_id"), "order_id", "left_semi").distinct()
    wanted = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("wanted")).join(waiting, "order_id").join(stock, "product_id")
    before = (Window.unboundedPreceding, -1)
    days = wanted.groupBy("product_id", "order_date").agg(F.sum("wanted").alias("day"))
    days = days.withColumn("earlier", F.sum("day").over(Window.partitionBy("product_id").orderBy("order_date").rowsBetween(*before))).drop("day")
    same_day = F.sum("wanted").over(Window.partitionBy("product_id", "order_date").orderBy("order_id").rowsBetween(*before))
    left = F.col("stock") - F.coalesce("earlier", F.lit(0)) - F.coalesce("same_day", F.lit(0))
    shared = wanted.withColumn("same_day", same_day).join(days, ["product_id", "order_date"])
    return shared.select("order_id", "product_id", "order_date", "wanted", F.greatest(F.least("wanted", left), F.lit(0)).cast("bigint").alias("allocated"))


ALLOCATE_STOCK_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE quantity > 0),
w AS (SELECT order_id, product_id, order_date, greatest(any_value(units_in_stock), 0) AS stock, CAST(sum(quantity) AS BIGINT) AS wanted
      FROM l JOIN order_headers USING (order_id) JOIN products USING (product_id)
      WHERE shipped_date IS NULL GROUP BY ALL),
r AS (SELECT *, sum(wanted) OVER (PARTITION BY product_id ORDER BY order_date, order_id) - wanted AS earlier FROM w)
SELECT order_id, product_id, order_date, wanted, CAST(greatest(least(wanted, stock - earlier), 0) AS BIGINT) AS allocated FROM r
"""


def pseudonymous_tables(accounts: DataFrame, orders: DataFrame, secret: bytes) -> tuple[DataFrame, DataFrame]:
    """Accounts and orders with a keyed hash (HMAC-SHA-256) in place of the customer code.

    The hash is made in Python workers, so that the secret is in no query plan
    and no event log.
    """

    @F.pandas_udf("string")
    def token(codes: pd.Series) -> pd.Series:
        return codes.map(lambda code: hmac.new(secret, code.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    named = accounts.select(token("customer_code").alias("account_token"), "contact_title", "city", "region", "country")
    countries = accounts.select("customer_code", F.col("country").alias("account_country"))
    placed = orders.join(countries, "customer_code", "left")
    return named, placed.select("order_id", token("customer_code").alias("account_token"), "account_country", "order_date", "subtotal")


def publish_pseudonymous_orders(spark: SparkSession, base: str, secret: bytes | None = None) -> DataFrame:
    """Write accounts and orders for analysts, joined by pseudonyms, and return the orders.

    The same ``secret`` gives the same pseudonyms in every run. Without one, a
    random secret is used that nobody keeps.
    """
    accounts = read_table(spark, base, "accounts", ["customer_code", "contact_title", "city", "region", "country"])
    orders = read_table(spark, base, "order_headers", ["order_id", "customer_code", "order_date", "subtotal"])
    named, placed = pseudonymous_tables(accounts, orders, secret or secrets.token_bytes(32))
    work = work_dir(spark, "pseudonymous_orders")
    named.write.parquet(f"{work}/accounts")
    placed.write.parquet(f"{work}/orders")
    return spark.read.schema(placed.schema).parquet(f"{work}/orders")


def reconcile_order_events(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose latest event and warehouse row disagree about how far they are, or that have no row."""
    events = decode(read_table(spark, base, "stream_records")).where("valid AND order_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL")
    latest = events.groupBy("order_id").agg(F.max(F.struct("event_time", "sequence_number", "status")).alias("e"))
    headers = read_table(spark, base, "order_headers", ["order_id", "shipped_date", "delivered_date"])
    reached = F.when(F.col("delivered_date").isNotNull(), "delivered").when(F.col("shipped_date").isNotNull(), "shipped").otherwise("open")
    status = F.col("e.status")
    stage = F.when(status.isin("created", "paid", "packed"), "open").when(status.isin("shipped", "delivered"), status)
    both = latest.join(headers.select("order_id", reached.alias("warehouse_stage")), "order_id", "left")
    found = both.select("order_id", "e.status", "e.event_time", stage.alias("event_stage"), "warehouse_stage")
    return found.where("warehouse_stage IS NULL OR event_stage <> warehouse_stage")


RECONCILE_ORDER_EVENTS_SQL = DECODED_EVENTS_SQL + """
, latest AS (SELECT order_id, arg_max(status, (event_time, sequence_number)) AS status, max(event_time) AS event_time
        FROM v WHERE order_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL GROUP BY order_id),
stages AS (SELECT latest.*, CASE WHEN status IN ('created', 'paid', 'packed') THEN 'open' WHEN status IN ('shipped', 'delivered') THEN status END AS event_stage,
             CASE WHEN h.order_id IS NULL THEN NULL WHEN delivered_date IS NOT NULL THEN 'delivered'
                  WHEN shipped_date IS NOT NULL THEN 'shipped' ELSE 'open' END AS warehouse_stage
      FROM latest LEFT JOIN order_headers h USING (order_id))
SELECT * FROM stages WHERE warehouse_stage IS NULL OR event_stage <> warehouse_stage
"""
