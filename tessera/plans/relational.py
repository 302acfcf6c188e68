"""Projections, filters, joins, aggregates and sorts over the trading tables.

Each job takes the folder that holds the tables and returns a lazy DataFrame.
Every job keeps its plan declarative so that Catalyst prunes columns and
pushes the filters into the Parquet scan. The SQL constant next to each job
states the same result for DuckDB over the tables registered under their own
names; tests compare the two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

ACCOUNT_COLUMNS = ["customer_code", "company_name", "city", "region", "country"]
PRODUCT_COLUMNS = ["product_id", "product_name", "list_price", "category", "sizes"]


def _accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "accounts")


def _products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products")


def _headers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_headers")


# --- projections -----------------------------------------------------------

def select_columns(spark: SparkSession, base: str) -> DataFrame:
    """City and country of every account; repeated pairs are kept."""
    return _accounts(spark, base).select("city", "country")


SELECT_COLUMNS_SQL = "SELECT city, country FROM accounts"


def select_star(spark: SparkSession, base: str) -> DataFrame:
    """Every staff row and column, unchanged."""
    return read_table(spark, base, "staff").select("*")


SELECT_STAR_SQL = "SELECT * FROM staff"


def select_alias(spark: SparkSession, base: str) -> DataFrame:
    """Products with their category shown under the name ``department``."""
    return _products(spark, base).select("product_id", "product_name", F.col("category").alias("department"))


SELECT_ALIAS_SQL = "SELECT product_id, product_name, category AS department FROM products"


# --- filters ---------------------------------------------------------------

def filter_equals(spark: SparkSession, base: str) -> DataFrame:
    """Accounts of one country, compared exactly."""
    return _accounts(spark, base).where(F.col("country") == "Belmora").select(*ACCOUNT_COLUMNS)


FILTER_EQUALS_SQL = "SELECT customer_code, company_name, city, region, country FROM accounts WHERE country = 'Belmora'"


def filter_and(spark: SparkSession, base: str) -> DataFrame:
    """Accounts matching a country and a city at once."""
    cond = (F.col("country") == "Belmora") & (F.col("city") == "Millbrook")
    return _accounts(spark, base).where(cond).select(*ACCOUNT_COLUMNS)


FILTER_AND_SQL = (
    "SELECT customer_code, company_name, city, region, country FROM accounts "
    "WHERE country = 'Belmora' AND city = 'Millbrook'"
)


def filter_or(spark: SparkSession, base: str) -> DataFrame:
    """Accounts in either of two countries."""
    cond = (F.col("country") == "Belmora") | (F.col("country") == "Cestria")
    return _accounts(spark, base).where(cond).select(*ACCOUNT_COLUMNS)


FILTER_OR_SQL = (
    "SELECT customer_code, company_name, city, region, country FROM accounts "
    "WHERE country = 'Belmora' OR country = 'Cestria'"
)


def filter_not(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose region is known and not 'NW' (three-valued logic drops nulls)."""
    return _accounts(spark, base).where(~(F.col("region") == "NW")).select(*ACCOUNT_COLUMNS)


FILTER_NOT_SQL = "SELECT customer_code, company_name, city, region, country FROM accounts WHERE NOT region = 'NW'"


def filter_nested(spark: SparkSession, base: str) -> DataFrame:
    """Accounts of one country in one of two cities."""
    cond = (F.col("country") == "Belmora") & ((F.col("city") == "Millbrook") | (F.col("city") == "Redwater"))
    return _accounts(spark, base).where(cond).select(*ACCOUNT_COLUMNS)


FILTER_NESTED_SQL = (
    "SELECT customer_code, company_name, city, region, country FROM accounts "
    "WHERE country = 'Belmora' AND (city = 'Millbrook' OR city = 'Redwater')"
)


def filter_greater(spark: SparkSession, base: str) -> DataFrame:
    """Products priced strictly above 100.00."""
    return _products(spark, base).where(F.col("list_price") > F.lit(Decimal("100.00"))).select(*PRODUCT_COLUMNS)


FILTER_GREATER_SQL = (
    "SELECT product_id, product_name, list_price, category, sizes FROM products WHERE list_price > 100.00"
)


def filter_between(spark: SparkSession, base: str) -> DataFrame:
    """Products with ids 200 to 250, both ends included."""
    return _products(spark, base).where(F.col("product_id").between(200, 250)).select(*PRODUCT_COLUMNS)


FILTER_BETWEEN_SQL = (
    "SELECT product_id, product_name, list_price, category, sizes FROM products WHERE product_id BETWEEN 200 AND 250"
)


def filter_between_dates(spark: SparkSession, base: str) -> DataFrame:
    """Orders placed in February 2020, both end days included."""
    cond = F.col("order_date").between(F.lit("2020-02-01").cast("date"), F.lit("2020-02-29").cast("date"))
    return _headers(spark, base).where(cond).select("order_id", "customer_code", "order_date", "subtotal")


FILTER_BETWEEN_DATES_SQL = (
    "SELECT order_id, customer_code, order_date, subtotal FROM order_headers "
    "WHERE order_date BETWEEN DATE '2020-02-01' AND DATE '2020-02-29'"
)


def filter_like(spark: SparkSession, base: str) -> DataFrame:
    """Products whose name starts with 'Ka' (case-sensitive)."""
    return _products(spark, base).where(F.col("product_name").like("Ka%")).select(*PRODUCT_COLUMNS)


FILTER_LIKE_SQL = "SELECT product_id, product_name, list_price, category, sizes FROM products WHERE product_name LIKE 'Ka%'"


def filter_in(spark: SparkSession, base: str) -> DataFrame:
    """Products whose category is one of a list; one member never occurs."""
    return _products(spark, base).where(F.col("category").isin("Mens", "Womens", "Toys")).select(*PRODUCT_COLUMNS)


FILTER_IN_SQL = (
    "SELECT product_id, product_name, list_price, category, sizes FROM products "
    "WHERE category IN ('Mens', 'Womens', 'Toys')"
)


def filter_is_null(spark: SparkSession, base: str) -> DataFrame:
    """Products without sizes."""
    return _products(spark, base).where(F.col("sizes").isNull()).select(*PRODUCT_COLUMNS)


FILTER_IS_NULL_SQL = "SELECT product_id, product_name, list_price, category, sizes FROM products WHERE sizes IS NULL"


def filter_is_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Products with sizes."""
    return _products(spark, base).where(F.col("sizes").isNotNull()).select(*PRODUCT_COLUMNS)


FILTER_IS_NOT_NULL_SQL = (
    "SELECT product_id, product_name, list_price, category, sizes FROM products WHERE sizes IS NOT NULL"
)


# --- joins -------------------------------------------------------------------
# None of the joins carries a hint: both sides grow with the data, so the
# planner picks broadcast or sort-merge from statistics, and adaptive
# execution splits the partition of the busiest account at run time.

def join_inner(spark: SparkSession, base: str) -> DataFrame:
    """Each account paired with each of its orders."""
    accounts = _accounts(spark, base).select("customer_code", "company_name")
    orders = _headers(spark, base).select("customer_code", "order_id", "order_date")
    return accounts.join(orders, "customer_code", "inner").select(
        "customer_code", "company_name", "order_id", "order_date"
    )


JOIN_INNER_SQL = (
    "SELECT a.customer_code, a.company_name, o.order_id, o.order_date "
    "FROM accounts a JOIN order_headers o ON a.customer_code = o.customer_code"
)


def join_left(spark: SparkSession, base: str) -> DataFrame:
    """Every account with its orders of March 2022, or one row of nulls."""
    accounts = _accounts(spark, base).select("customer_code", "company_name")
    march = _headers(spark, base).where(
        F.col("order_date").between(F.lit("2022-03-01").cast("date"), F.lit("2022-03-31").cast("date"))
    ).select("customer_code", "order_id", "order_date")
    return accounts.join(march, "customer_code", "left").select(
        "customer_code", "company_name", "order_id", "order_date"
    )


JOIN_LEFT_SQL = (
    "SELECT a.customer_code, a.company_name, o.order_id, o.order_date FROM accounts a "
    "LEFT JOIN (SELECT * FROM order_headers WHERE order_date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31') o "
    "ON a.customer_code = o.customer_code"
)


def join_right(spark: SparkSession, base: str) -> DataFrame:
    """Every order, with its account when that account is in Belmora."""
    belmora = (
        _accounts(spark, base)
        .where(F.col("country") == "Belmora")
        .select(F.col("customer_code").alias("account_code"), "company_name", "country")
    )
    orders = _headers(spark, base).select("order_id", "customer_code")
    return belmora.join(orders, belmora.account_code == orders.customer_code, "right").select(
        "order_id", "customer_code", "company_name", "country"
    )


JOIN_RIGHT_SQL = (
    "SELECT o.order_id, o.customer_code, a.company_name, a.country "
    "FROM (SELECT * FROM accounts WHERE country = 'Belmora') a "
    "RIGHT JOIN order_headers o ON a.customer_code = o.customer_code"
)


# --- aggregates ------------------------------------------------------------

def distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (city, country) pairs of accounts; null is a value of its own."""
    return _accounts(spark, base).select("city", "country").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT city, country FROM accounts"


def exact_mean(col: str):
    """Mean as exact sum over count, shown as a double.

    Summing first keeps decimals exact; the single division at the end gives
    the same double in every engine.
    """
    return F.sum(col).cast("double") / F.count(col)


def agg_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean list price of the Beverages category."""
    return (
        _products(spark, base)
        .where(F.col("category") == "Beverages")
        .agg(exact_mean("list_price").alias("avg_price"))
    )


AGG_AVG_SQL = (
    "SELECT CAST(SUM(list_price) AS DOUBLE) / COUNT(list_price) AS avg_price "
    "FROM products WHERE category = 'Beverages'"
)


def agg_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of priced products in the Beverages category."""
    return (
        _products(spark, base)
        .where(F.col("category") == "Beverages")
        .agg(F.count("list_price").alias("priced_products"))
    )


AGG_COUNT_SQL = "SELECT COUNT(list_price) AS priced_products FROM products WHERE category = 'Beverages'"


def agg_sum(spark: SparkSession, base: str) -> DataFrame:
    """Exact total of order subtotals in February 2020."""
    cond = F.col("order_date").between(F.lit("2020-02-01").cast("date"), F.lit("2020-02-29").cast("date"))
    return _headers(spark, base).where(cond).agg(
        F.sum("subtotal").cast("decimal(29,2)").alias("total_subtotal")
    )


AGG_SUM_SQL = (
    "SELECT CAST(SUM(subtotal) AS DECIMAL(29,2)) AS total_subtotal FROM order_headers "
    "WHERE order_date BETWEEN DATE '2020-02-01' AND DATE '2020-02-29'"
)


def agg_avg_max_min(spark: SparkSession, base: str) -> DataFrame:
    """Mean, longest and shortest wait in days from order to shipment."""
    wait = F.datediff("shipped_date", "order_date")
    return (
        _headers(spark, base)
        .where(F.col("shipped_date").isNotNull())
        .select(wait.alias("wait"))
        .agg(
            exact_mean("wait").alias("avg_wait"),
            F.max("wait").cast("int").alias("max_wait"),
            F.min("wait").cast("int").alias("min_wait"),
        )
    )


AGG_AVG_MAX_MIN_SQL = (
    "SELECT CAST(SUM(w) AS DOUBLE) / COUNT(w) AS avg_wait, CAST(MAX(w) AS INTEGER) AS max_wait, "
    "CAST(MIN(w) AS INTEGER) AS min_wait FROM (SELECT shipped_date - order_date AS w "
    "FROM order_headers WHERE shipped_date IS NOT NULL)"
)


def group_count(spark: SparkSession, base: str) -> DataFrame:
    """Priced products per category; null is a category of its own."""
    return _products(spark, base).groupBy("category").agg(F.count("list_price").alias("products"))


GROUP_COUNT_SQL = "SELECT category, COUNT(list_price) AS products FROM products GROUP BY category"


def group_count_star(spark: SparkSession, base: str) -> DataFrame:
    """Order lines per product, counting every row.

    The partial aggregate before the shuffle folds the busiest product into
    one row per input split, so its share of the lines never reaches a
    single task.
    """
    return read_table(spark, base, "order_lines").groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))


GROUP_COUNT_STAR_SQL = "SELECT product_id, COUNT(*) AS line_count FROM order_lines GROUP BY product_id"


def group_sum_multi_key(spark: SparkSession, base: str) -> DataFrame:
    """Units sold per product and name.

    Lines are summed per product before the join, so the join sees one row
    per product instead of every line, and the busiest product is combined
    map-side rather than shuffled line by line.
    """
    per_product = (
        read_table(spark, base, "order_lines")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    products = _products(spark, base).select("product_id", "product_name")
    return per_product.join(products, "product_id").select(
        "product_id", "product_name", F.col("units").cast("bigint").alias("units")
    )


GROUP_SUM_MULTI_KEY_SQL = (
    "SELECT l.product_id, p.product_name, CAST(SUM(l.quantity) AS BIGINT) AS units "
    "FROM order_lines l JOIN products p ON l.product_id = p.product_id GROUP BY l.product_id, p.product_name"
)


# --- sorts and top-k ---------------------------------------------------------

def sort_ascending(spark: SparkSession, base: str) -> DataFrame:
    """Products per category, ordered by category name with null last."""
    return (
        _products(spark, base)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("products"))
        .orderBy(F.col("category").asc_nulls_last())
    )


SORT_ASCENDING_SQL = (
    "SELECT category, COUNT(*) AS products FROM products GROUP BY category ORDER BY category ASC NULLS LAST"
)


def sort_descending(spark: SparkSession, base: str) -> DataFrame:
    """Orders of the busiest account, most recent first."""
    return (
        _headers(spark, base)
        .where(F.col("customer_code") == "KHOT0000")
        .select("order_id", "order_date", "subtotal")
        .orderBy(F.col("order_date").desc(), F.col("order_id").asc())
    )


SORT_DESCENDING_SQL = (
    "SELECT order_id, order_date, subtotal FROM order_headers WHERE customer_code = 'KHOT0000' "
    "ORDER BY order_date DESC, order_id ASC"
)


def top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k accounts with the most orders; ties go to the smaller code.

    ``orderBy`` directly followed by ``limit`` plans as a top-k that keeps k
    rows per task instead of sorting every group.
    """
    return (
        _headers(spark, base)
        .where(F.col("customer_code").isNotNull())
        .groupBy("customer_code")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_count").desc(), F.col("customer_code").asc())
        .limit(k)
    )


TOP_K_SQL = (
    "SELECT customer_code, COUNT(*) AS order_count FROM order_headers WHERE customer_code IS NOT NULL "
    "GROUP BY customer_code ORDER BY order_count DESC, customer_code ASC LIMIT 10"
)


# --- scalar functions --------------------------------------------------------

def fn_concat(spark: SparkSession, base: str) -> DataFrame:
    """Contact name and title joined by one space; null if either is null."""
    return _accounts(spark, base).select(
        "customer_code", F.concat("contact_name", F.lit(" "), "contact_title").alias("display")
    )


FN_CONCAT_SQL = "SELECT customer_code, contact_name || ' ' || contact_title AS display FROM accounts"


def fn_datediff(spark: SparkSession, base: str) -> DataFrame:
    """Whole days from order to shipment; negative when shipped earlier."""
    return _headers(spark, base).select("order_id", F.datediff("shipped_date", "order_date").alias("wait_days"))


FN_DATEDIFF_SQL = "SELECT order_id, CAST(shipped_date - order_date AS INTEGER) AS wait_days FROM order_headers"


def discounted(price_col: str, factor: str):
    """``price × factor`` in exact decimal arithmetic, rounded half away from zero to cents."""
    return F.round(F.col(price_col) * F.lit(Decimal(factor)), 2).cast("decimal(12,2)")


def fn_multiply_round(spark: SparkSession, base: str) -> DataFrame:
    """Every product's price at 70 percent, rounded to cents."""
    return _products(spark, base).select("product_id", discounted("list_price", "0.70").alias("sale_price"))


FN_MULTIPLY_ROUND_SQL = (
    "SELECT product_id, CAST(ROUND(list_price * 0.70, 2) AS DECIMAL(12,2)) AS sale_price FROM products"
)
