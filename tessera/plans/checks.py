"""Load validation: null, key, reference and bound checks, quarantine and date anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import quality as q
from tessera.session import read_table, work_dir

REQUIRED = {
    "products": ["product_id", "product_name", "list_price", "discontinued"],
    "accounts": ["customer_code", "company_name", "phone"],
    "order_headers": ["order_id", "customer_code", "employee_id", "order_date"],
    "order_lines": ["order_id", "product_id", "unit_price", "quantity", "discount"],
}

PRIMARY_KEYS = {
    "order_headers": ["order_id"],
    "accounts": ["customer_code"],
    "order_lines": ["order_id", "product_id"],
}

# (child table, child column, parent table, parent column)
REFERENCES = [
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_headers", "customer_code", "accounts", "customer_code"),
    ("order_headers", "employee_id", "staff", "employee_id"),
    ("staff", "reports_to", "staff", "employee_id"),
]

# Declared warehouse lengths and numeric ranges of the catalogue and account tables.
MAX_LENGTHS = {
    "products": {"product_name": 40, "quantity_per_unit": 20},
    "accounts": {
        "company_name": 40,
        "contact_name": 30,
        "city": 15,
        "region": 15,
        "postal_code": 10,
        "country": 15,
        "phone": 24,
        "fax": 24,
    },
}
TYPE_BOUNDS = {"products": {"product_id": "smallint", "supplier_id": "smallint"}, "accounts": {}}
ROW_KEYS = {"products": "product_id", "accounts": "customer_code"}


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Nulls per required column of each table."""
    return q.union_all(
        [q.null_counts(read_table(spark, base, t), t, cols) for t, cols in REQUIRED.items()]
    )


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t, cols in REQUIRED.items()
    for c in cols
)


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    """Key values that repeat or hold a null."""
    return q.union_all(
        [q.key_violations(read_table(spark, base, t), t, key) for t, key in PRIMARY_KEYS.items()]
    )


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, "
    + " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), 'NULL')" for c in key)
    + f" AS key_value, COUNT(*) AS occurrences FROM {t} GROUP BY {', '.join(key)} "
    + "HAVING COUNT(*) > 1 OR "
    + " OR ".join(f"{c} IS NULL" for c in key)
    for t, key in PRIMARY_KEYS.items()
)


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    """Non-null references with no parent row."""
    frames = []
    for child, col, parent, pcol in REFERENCES:
        frames.append(
            q.orphans(
                read_table(spark, base, child), col, read_table(spark, base, parent), pcol, f"{child}.{col}"
            )
        )
    return q.union_all(frames)


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{cc}' AS reference, CAST({cc} AS VARCHAR) AS missing_value, COUNT(*) AS child_rows "
    f"FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pc in REFERENCES
)


def check_type_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Cells that exceed their declared length or numeric range."""
    return q.union_all(
        [
            q.bound_violations(read_table(spark, base, t), t, ROW_KEYS[t], MAX_LENGTHS[t], TYPE_BOUNDS[t])
            for t in ("products", "accounts")
        ]
    )


CHECK_TYPE_BOUNDS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, CAST({ROW_KEYS[t]} AS VARCHAR) AS key, '{c}' AS column_name, "
        f"CAST({c} AS VARCHAR) AS value FROM {t} WHERE length({c}) > {n}"
        for t, cols in MAX_LENGTHS.items()
        for c, n in cols.items()
    ]
    + [
        f"SELECT '{t}' AS table_name, CAST({ROW_KEYS[t]} AS VARCHAR) AS key, '{c}' AS column_name, "
        f"CAST({c} AS VARCHAR) AS value FROM {t} WHERE {c} IS NOT NULL AND TRY_CAST({c} AS {ty}) IS NULL"
        for t, cols in TYPE_BOUNDS.items()
        for c, ty in cols.items()
    ]
)


LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount", "source_file", "delivered_at"]


# Copies of one row are re-created in chunks of this size, each chunk in its own task.
COPY_CHUNK = 100_000


def classify_order_lines(
    lines: DataFrame, headers: DataFrame, products: DataFrame, copy_chunk: int = COPY_CHUNK
) -> DataFrame:
    """Every order line with the first quality rule it breaks, or null when clean.

    Rules in order: null quantity, quantity not above zero, discount null or
    outside 0..1, unknown order, unknown product, repeat of an identical
    earlier row (the first copy stays clean).

    Identical rows are folded to one row with their number of copies (a
    partial aggregate, so copies fold map-side), each distinct row is
    checked once, and the copies are re-created at the end: the first copy
    keeps the row's own outcome and the others are repeats. Rows with many
    copies are re-created in chunks spread over tasks, so a group of copies
    holding a large share of the table never lands in one task.
    """
    groups = lines.select(*LINE_COLUMNS).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    known_orders = headers.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_product_known", F.lit(True))
    own = (
        F.when(F.col("quantity").isNull(), F.lit("null_quantity"))
        .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
        .when(F.col("discount").isNull() | (F.col("discount") < 0) | (F.col("discount") > 1), F.lit("bad_discount"))
        .when(F.col("_order_known").isNull(), F.lit("unknown_order"))
        .when(F.col("_product_known").isNull(), F.lit("unknown_product"))
    )
    checked = (
        groups.join(known_orders, "order_id", "left")
        .join(known_products, "product_id", "left")
        .select(*LINE_COLUMNS, "_copies", own.alias("_own"))
    )
    small = checked.where(F.col("_copies") <= copy_chunk).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    )
    chunks = (
        checked.where(F.col("_copies") > copy_chunk)
        .withColumn(
            "_chunk",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / copy_chunk).cast("bigint"))),
        )
        .repartition(*LINE_COLUMNS, "_chunk")
    )
    first = F.col("_chunk") * copy_chunk + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * copy_chunk)
    large = chunks.withColumn("_copy", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint")))).drop("_chunk")
    copies = small.unionByName(large)
    reason = F.coalesce(F.col("_own"), F.when(F.col("_copy") > 1, F.lit("duplicate")))
    return copies.select(*LINE_COLUMNS, reason.alias("reason"))


def quarantine_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Classify order lines, write the clean and quarantined tables, return both.

    The classification is computed once and written split by outcome; the
    two folders are the clean table and the quarantine table.
    """
    out = work_dir(spark, "quarantine")
    classified = classify_order_lines(
        read_table(spark, base, "order_lines"),
        read_table(spark, base, "order_headers"),
        read_table(spark, base, "products"),
    )
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    classified.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    return spark.read.parquet(out).select(*LINE_COLUMNS, "reason")


QUARANTINE_ORDER_LINES_SQL = """
WITH r AS (
  SELECT l.*, row_number() OVER (PARTITION BY order_id, product_id, unit_price, quantity, discount,
                                              source_file, delivered_at) AS copy_no
  FROM order_lines l)
SELECT order_id, product_id, unit_price, quantity, discount, source_file, delivered_at,
  CASE WHEN quantity IS NULL THEN 'null_quantity'
       WHEN quantity <= 0 THEN 'bad_quantity'
       WHEN discount IS NULL OR discount < 0 OR discount > 1 THEN 'bad_discount'
       WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
       WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
       WHEN copy_no > 1 THEN 'duplicate' END AS reason
FROM r
"""


APPEND_CUTOFF = "2024-01-01"


def append_orders_checked(spark: SparkSession, base: str, cutoff: str = APPEND_CUTOFF) -> DataFrame:
    """Append the orders placed from ``cutoff`` on to a table of the earlier orders, keeping its constraints.

    The earlier orders form the stored table; the later ones arrive as a new
    batch and are appended only when they have an id, an account and an
    employee, a key not yet used, and known account and employee
    references. Every new order is returned with its outcome.
    """
    from pyspark.sql import functions as F

    table = f"{work_dir(spark, 'orders_table')}/orders"
    headers = read_table(spark, base, "order_headers")
    since = F.col("order_date") >= F.lit(cutoff).cast("date")
    headers.where(~since).write.parquet(table)
    outcomes = q.checked_append(
        spark,
        table,
        headers.where(since),
        "order_id",
        ["order_id", "customer_code", "employee_id"],
        [
            ("customer_code", read_table(spark, base, "accounts"), "customer_code"),
            ("employee_id", read_table(spark, base, "staff"), "employee_id"),
        ],
    )
    return outcomes.select("order_id", "customer_code", "employee_id", "order_date", "outcome")


APPEND_ORDERS_CHECKED_SQL = """
WITH n AS (SELECT * FROM order_headers WHERE order_date >= DATE '2024-01-01'),
r AS (SELECT order_id FROM n GROUP BY order_id HAVING COUNT(*) > 1),
e AS (SELECT DISTINCT order_id FROM order_headers WHERE order_date < DATE '2024-01-01')
SELECT n.order_id, n.customer_code, n.employee_id, n.order_date,
  CASE WHEN n.order_id IS NULL THEN 'null:order_id'
       WHEN n.customer_code IS NULL THEN 'null:customer_code'
       WHEN n.employee_id IS NULL THEN 'null:employee_id'
       WHEN n.order_id IN (SELECT order_id FROM r) THEN 'repeated_key'
       WHEN n.order_id IN (SELECT order_id FROM e) THEN 'existing_key'
       WHEN n.customer_code NOT IN (SELECT customer_code FROM accounts) THEN 'unknown:customer_code'
       WHEN n.employee_id NOT IN (SELECT employee_id FROM staff) THEN 'unknown:employee_id'
       ELSE 'appended' END AS outcome
FROM n
"""
