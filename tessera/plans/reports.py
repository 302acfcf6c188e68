"""Business reports over orders, lines, products, flights and reviews.

The large inputs are order lines and flights. Each report folds lines per
order or per product before any join, so the join and the final grouping see
one row per order or product rather than one per line, and hot keys (one
product is on a tenth of all lines, one airport holds a fifth of departures)
are combined map-side by the partial aggregate instead of landing in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.relational import exact_mean
from tessera.session import read_table


def line_revenue():
    """Net revenue of one line in double: unit_price × quantity × (1 − discount).

    Null when any factor is null.
    """
    return (
        F.col("unit_price").cast("double")
        * F.col("quantity").cast("double")
        * (F.lit(1.0) - F.col("discount").cast("double"))
    )


LINE_REVENUE_SQL_EXPR = (
    "CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE) * (1.0 - CAST(discount AS DOUBLE))"
)


def lines_per_order(lines: DataFrame) -> DataFrame:
    """Fold order lines to one row per order: lines, units and revenue."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
    )


def line_revenue_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and net revenue per month of the order date.

    Lines are folded per order first; the folded side comes out hash
    partitioned by order_id, so the join to the headers needs no second
    shuffle of it.
    """
    per_order = lines_per_order(read_table(spark, base, "order_lines"))
    headers = read_table(spark, base, "order_headers").select("order_id", "order_date")
    return (
        per_order.join(headers, "order_id")
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


LINE_REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month,
       COUNT(*) AS lines,
       CAST(SUM(l.quantity) AS BIGINT) AS units,
       SUM({LINE_REVENUE_SQL_EXPR}) AS revenue
FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id
GROUP BY 1
"""


def category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Units and revenue per product category plus a grand-total row.

    ``rollup`` adds the total in the same aggregation; ``grouping`` tells the
    total apart from the group of products without a category.
    """
    per_product = (
        read_table(spark, base, "order_lines")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    )
    products = read_table(spark, base, "products").select("product_id", "category")
    return (
        per_product.join(products, "product_id")
        .rollup("category")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
            (F.grouping("category") == 1).alias("is_total"),
        )
        .select("category", "is_total", "units", "revenue")
    )


CATEGORY_SALES_SQL = f"""
WITH j AS (
  SELECT p.category, l.quantity, {LINE_REVENUE_SQL_EXPR} AS rev
  FROM order_lines l JOIN products p ON l.product_id = p.product_id)
SELECT category, false AS is_total, CAST(SUM(quantity) AS BIGINT) AS units, SUM(rev) AS revenue
FROM j GROUP BY category
UNION ALL
SELECT NULL, true, CAST(SUM(quantity) AS BIGINT), SUM(rev) FROM j
"""


def account_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per account: orders, lines, units, revenue, first and last order date.

    Lines are folded per order, attached to the headers, folded again per
    account, and finally attached to every account. Each join sees at most
    one row per order or per account.
    """
    per_order = lines_per_order(read_table(spark, base, "order_lines"))
    headers = read_table(spark, base, "order_headers").select("order_id", "customer_code", "order_date")
    per_account = (
        headers.where(F.col("customer_code").isNotNull())
        .join(per_order, "order_id", "left")
        .groupBy("customer_code")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    accounts = read_table(spark, base, "accounts").select("customer_code", "company_name")
    return accounts.join(per_account, "customer_code", "left").select(
        "customer_code",
        "company_name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "first_order",
        "last_order",
    )


ACCOUNT_ORDER_SUMMARY_SQL = f"""
WITH po AS (
  SELECT order_id, COUNT(*) AS lines, SUM(quantity) AS units, SUM({LINE_REVENUE_SQL_EXPR}) AS revenue
  FROM order_lines GROUP BY order_id),
pa AS (
  SELECT h.customer_code, COUNT(*) AS orders, SUM(po.lines) AS lines, SUM(po.units) AS units,
         SUM(po.revenue) AS revenue, MIN(h.order_date) AS first_order, MAX(h.order_date) AS last_order
  FROM order_headers h LEFT JOIN po ON h.order_id = po.order_id
  WHERE h.customer_code IS NOT NULL GROUP BY h.customer_code)
SELECT a.customer_code, a.company_name,
       CAST(COALESCE(pa.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(pa.lines, 0) AS BIGINT) AS lines,
       CAST(COALESCE(pa.units, 0) AS BIGINT) AS units,
       COALESCE(pa.revenue, 0.0) AS revenue,
       pa.first_order, pa.last_order
FROM accounts a LEFT JOIN pa ON a.customer_code = pa.customer_code
"""


def shipping_performance(spark: SparkSession, base: str) -> DataFrame:
    """Per shipper and order year: shipped orders, late ones and the mean wait."""
    wait = F.datediff("shipped_date", "order_date")
    return (
        read_table(spark, base, "order_headers")
        .where(F.col("shipped_date").isNotNull())
        .select(
            "ship_via",
            F.year("order_date").alias("year"),
            (F.col("shipped_date") > F.col("required_date")).alias("is_late"),
            wait.alias("wait"),
        )
        .groupBy("ship_via", "year")
        .agg(
            F.count(F.lit(1)).alias("shipped"),
            F.count_if("is_late").alias("late"),
            exact_mean("wait").alias("avg_wait_days"),
        )
    )


SHIPPING_PERFORMANCE_SQL = """
SELECT ship_via, CAST(year(order_date) AS INTEGER) AS year, COUNT(*) AS shipped,
       COUNT(*) FILTER (WHERE shipped_date > required_date) AS late,
       CAST(SUM(shipped_date - order_date) AS DOUBLE) / COUNT(*) AS avg_wait_days
FROM order_headers WHERE shipped_date IS NOT NULL GROUP BY 1, 2
"""


def late_file_report(spark: SparkSession, base: str, max_days: int = 30) -> DataFrame:
    """Delivery files that arrived more than ``max_days`` after their newest order date."""
    lines = read_table(spark, base, "order_lines").select("source_file", "order_id", "delivered_at")
    headers = read_table(spark, base, "order_headers").select("order_id", "order_date")
    per_file = (
        lines.join(headers, "order_id", "left")
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("order_date").alias("newest_order_date"),
            F.min("delivered_at").alias("delivered_at"),
        )
        .withColumn("days_late", F.datediff(F.to_date("delivered_at"), F.col("newest_order_date")))
    )
    return per_file.where(F.col("days_late") > max_days).select(
        "source_file", "rows", "newest_order_date", "delivered_at", F.col("days_late").cast("int")
    )


LATE_FILE_REPORT_SQL = """
SELECT source_file, rows, newest_order_date, delivered_at, CAST(days_late AS INTEGER) AS days_late FROM (
  SELECT l.source_file, COUNT(*) AS rows, MAX(h.order_date) AS newest_order_date,
         MIN(l.delivered_at) AS delivered_at,
         CAST(MIN(l.delivered_at) AS DATE) - MAX(h.order_date) AS days_late
  FROM order_lines l LEFT JOIN order_headers h ON l.order_id = h.order_id
  GROUP BY l.source_file)
WHERE days_late > 30
"""


def reorder_report(spark: SparkSession, base: str) -> DataFrame:
    """Products still sold whose stock plus open orders is at or below the reorder level."""
    stock = F.col("units_in_stock").cast("int") + F.col("units_on_order").cast("int")
    level = F.col("reorder_level").cast("int")
    return (
        read_table(spark, base, "products")
        .where((F.col("discontinued") == 0) & (stock <= level))
        .select("product_id", "product_name", "supplier_id", (level - stock).alias("shortfall"))
    )


REORDER_REPORT_SQL = """
SELECT product_id, product_name, supplier_id,
       CAST(reorder_level AS INTEGER) - CAST(units_in_stock AS INTEGER) - CAST(units_on_order AS INTEGER) AS shortfall
FROM products
WHERE discontinued = 0
  AND CAST(units_in_stock AS INTEGER) + CAST(units_on_order AS INTEGER) <= CAST(reorder_level AS INTEGER)
"""


def route_delay_report(spark: SparkSession, base: str) -> DataFrame:
    """Per directed route and year: flights, cancellations, rate and mean arrival delay."""
    return (
        read_table(spark, base, "flights")
        .groupBy("origin", "dest", "year")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
            exact_mean("arrdelay").alias("avg_arrdelay"),
        )
        .select(
            "origin", "dest", "year", "flights", "cancelled",
            (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
            "avg_arrdelay",
        )
    )


ROUTE_DELAY_REPORT_SQL = """
SELECT origin, dest, year, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled,
       CAST(COUNT(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / COUNT(*) AS cancel_rate,
       CAST(SUM(arrdelay) AS DOUBLE) / COUNT(arrdelay) AS avg_arrdelay
FROM flights GROUP BY origin, dest, year
"""


def order_date_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose shipping or delivery dates contradict the order date."""
    h = read_table(spark, base, "order_headers")
    flags = h.select(
        "order_id",
        F.coalesce(F.col("shipped_date") < F.col("order_date"), F.lit(False)).alias("shipped_before_order"),
        F.coalesce(F.col("delivered_date") < F.col("shipped_date"), F.lit(False)).alias("delivered_before_shipped"),
        (F.col("delivered_date").isNotNull() & F.col("shipped_date").isNull()).alias("delivered_unshipped"),
    )
    return flags.where(
        F.col("shipped_before_order") | F.col("delivered_before_shipped") | F.col("delivered_unshipped")
    )


ORDER_DATE_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT order_id,
         COALESCE(shipped_date < order_date, false) AS shipped_before_order,
         COALESCE(delivered_date < shipped_date, false) AS delivered_before_shipped,
         (delivered_date IS NOT NULL AND shipped_date IS NULL) AS delivered_unshipped
  FROM order_headers)
WHERE shipped_before_order OR delivered_before_shipped OR delivered_unshipped
"""


def temp_view_sql(spark: SparkSession, base: str) -> DataFrame:
    """Orders and ordering accounts per account country, through SQL over session views.

    The view names carry a per-call suffix so that concurrent jobs in one
    session do not replace each other's views.
    """
    import uuid

    suffix = uuid.uuid4().hex[:8]
    read_table(spark, base, "order_headers").createOrReplaceTempView(f"order_headers_{suffix}")
    read_table(spark, base, "accounts").createOrReplaceTempView(f"accounts_{suffix}")
    return spark.sql(
        f"""
        SELECT a.country, COUNT(*) AS orders, COUNT(DISTINCT a.customer_code) AS accounts
        FROM order_headers_{suffix} o JOIN accounts_{suffix} a ON o.customer_code = a.customer_code
        GROUP BY a.country
        """
    )


TEMP_VIEW_SQL_SQL = """
SELECT a.country, COUNT(*) AS orders, COUNT(DISTINCT a.customer_code) AS accounts
FROM order_headers o JOIN accounts a ON o.customer_code = a.customer_code
GROUP BY a.country
"""


def approx_distinct_accounts_per_product(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying accounts per product (HyperLogLog++).

    The sketch is a partial aggregate, so the busiest product is merged
    map-side; ``rsd`` 0.01 keeps almost every estimate within a few percent.
    """
    lines = read_table(spark, base, "order_lines").select("order_id", "product_id")
    headers = read_table(spark, base, "order_headers").select("order_id", "customer_code")
    return (
        lines.join(headers, "order_id")
        .groupBy("product_id")
        .agg(F.approx_count_distinct("customer_code", rsd).alias("accounts_estimate"))
    )


def approx_delay_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per origin.

    ``percentile_approx`` keeps a mergeable sketch per origin, so the busiest
    airport is summarised on every executor before the shuffle.
    """
    return (
        read_table(spark, base, "flights")
        .where(F.col("depdelay").isNotNull())
        .groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.percentile_approx("depdelay", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("origin", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def review_product_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per product: reviews, mean stars, verified share and negative share.

    Copies of a review are removed by grouping on (product, review) first, a
    shuffle spread over every review; the per-product fold that follows is
    partially aggregated, so a very popular product is combined map-side.
    """
    reviews = read_table(spark, base, "product_reviews")
    once = reviews.groupBy("product_id", "review_id").agg(
        F.max("product_title").alias("product_title"),
        F.max("star_rating").alias("star_rating"),
        F.max(F.col("verified_purchase").startswith("1").cast("int")).alias("verified"),
        F.max((F.col("sentiment") == "negaitve").cast("int")).alias("negative"),
    )
    return once.groupBy("product_id").agg(
        F.max("product_title").alias("product_title"),
        F.count(F.lit(1)).alias("reviews"),
        exact_mean("star_rating").alias("avg_stars"),
        (F.sum("verified") / F.count(F.lit(1))).alias("verified_share"),
        (F.sum("negative") / F.count(F.lit(1))).alias("negative_share"),
    )


REVIEW_PRODUCT_SUMMARY_SQL = """
WITH once AS (
  SELECT product_id, review_id, MAX(product_title) AS product_title, MAX(star_rating) AS star_rating,
         MAX(CAST(starts_with(verified_purchase, '1') AS INTEGER)) AS verified,
         MAX(CAST(sentiment = 'negaitve' AS INTEGER)) AS negative
  FROM product_reviews GROUP BY product_id, review_id)
SELECT product_id, MAX(product_title) AS product_title, COUNT(*) AS reviews,
       CAST(SUM(star_rating) AS DOUBLE) / COUNT(star_rating) AS avg_stars,
       CAST(SUM(verified) AS DOUBLE) / COUNT(*) AS verified_share,
       CAST(SUM(negative) AS DOUBLE) / COUNT(*) AS negative_share
FROM once GROUP BY product_id
"""


def supplier_sales(spark: SparkSession, base: str) -> DataFrame:
    """Units, revenue and products sold per supplier.

    Lines are folded per product first, so the join to the catalogue and the
    fold per supplier see one row per product.
    """
    per_product = (
        read_table(spark, base, "order_lines")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    )
    products = read_table(spark, base, "products").select("product_id", "supplier_id")
    return (
        per_product.join(products, "product_id")
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("products_sold"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


SUPPLIER_SALES_SQL = f"""
SELECT p.supplier_id, COUNT(DISTINCT l.product_id) AS products_sold, CAST(SUM(l.quantity) AS BIGINT) AS units,
       SUM({LINE_REVENUE_SQL_EXPR}) AS revenue
FROM order_lines l JOIN products p ON l.product_id = p.product_id
GROUP BY p.supplier_id
"""


def carrier_monthly_delays(spark: SparkSession, base: str, on_time_minutes: int = 15) -> DataFrame:
    """Per carrier and month: flights, cancellations, mean departure delay and on-time share.

    A flight is on time when it was not cancelled and arrived at most
    ``on_time_minutes`` late; flights without an arrival delay count as not
    on time.
    """
    flights = read_table(spark, base, "flights")
    on_time = (F.col("cancelled") == 0) & (F.col("arrdelay") <= on_time_minutes)
    return (
        flights.groupBy("carrier", F.col("yr").alias("year"), "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
            exact_mean("depdelay").alias("avg_depdelay"),
            F.count_if(F.coalesce(on_time, F.lit(False))).alias("_on_time"),
        )
        .select(
            "carrier", "year", "month", "flights", "cancelled", "avg_depdelay",
            (F.col("_on_time") / F.col("flights")).alias("on_time_share"),
        )
    )


CARRIER_MONTHLY_DELAYS_SQL = """
SELECT carrier, yr AS year, month, COUNT(*) AS flights, COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled,
       CAST(SUM(depdelay) AS DOUBLE) / COUNT(depdelay) AS avg_depdelay,
       CAST(COUNT(*) FILTER (WHERE cancelled = 0 AND arrdelay <= 15) AS DOUBLE) / COUNT(*) AS on_time_share
FROM flights GROUP BY carrier, yr, month
"""


def employee_sales(spark: SparkSession, base: str) -> DataFrame:
    """Per employee who took orders: name, orders, lines, units and net revenue.

    Lines are folded per order, attached to the headers and folded per
    employee; the staff table (which does not grow) supplies the names.
    Orders without an employee are left out.
    """
    per_order = lines_per_order(read_table(spark, base, "order_lines"))
    headers = read_table(spark, base, "order_headers").select("order_id", "employee_id").where(
        F.col("employee_id").isNotNull()
    )
    per_employee = (
        headers.join(per_order, "order_id", "left")
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )
    staff = read_table(spark, base, "staff").select("employee_id", "first_name", "last_name")
    return per_employee.join(staff, "employee_id", "left").select(
        "employee_id", "first_name", "last_name", "orders", "lines", "units", "revenue"
    )


EMPLOYEE_SALES_SQL = f"""
WITH po AS (
  SELECT order_id, COUNT(*) AS lines, SUM(quantity) AS units, SUM({LINE_REVENUE_SQL_EXPR}) AS revenue
  FROM order_lines GROUP BY order_id),
pe AS (
  SELECT h.employee_id, COUNT(*) AS orders, CAST(COALESCE(SUM(po.lines), 0) AS BIGINT) AS lines,
         CAST(COALESCE(SUM(po.units), 0) AS BIGINT) AS units, COALESCE(SUM(po.revenue), 0.0) AS revenue
  FROM order_headers h LEFT JOIN po ON h.order_id = po.order_id
  WHERE h.employee_id IS NOT NULL GROUP BY h.employee_id)
SELECT pe.employee_id, s.first_name, s.last_name, pe.orders, pe.lines, pe.units, pe.revenue
FROM pe LEFT JOIN staff s ON pe.employee_id = s.employee_id
"""
