"""Jobs over the keyed item store ``storefront``, rebuilt from its put log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timestamps import parse_unpadded
from tessera.operators import items as it
from tessera.session import checkpointed, read_table, work_dir

HOT_CLIENT = "pat.vendel@shop.example"
PAGE_SIZE = 100
UPSERT_CUTOFF = "2020-11-01 00:00:00"


def _items(spark: SparkSession, base: str) -> DataFrame:
    return it.item_table(read_table(spark, base, "item_puts"))


@dataclass
class StoreLoad:
    """Where a store load wrote its item table and rejects, and how many puts it rejected."""

    items_path: str
    rejects_path: str
    rejected: int


def write_store(spark: SparkSession, puts: DataFrame, out: str) -> StoreLoad:
    """Apply puts and write the item table clustered by key, plus the rejected puts.

    The table is range-partitioned and sorted by (clientid, created), so each
    file covers a narrow key range and a lookup by client reads few files.
    """
    items = it.item_table(puts)
    items.repartitionByRange(*it.KEYS).sortWithinPartitions(*it.KEYS).write.mode("overwrite").parquet(
        f"{out}/items"
    )
    it.rejected_puts(puts).write.mode("overwrite").parquet(f"{out}/rejects")
    rejected = spark.read.parquet(f"{out}/rejects").count()
    return StoreLoad(f"{out}/items", f"{out}/rejects", rejected)


def load_store_items(spark: SparkSession, base: str) -> DataFrame:
    """Apply every put request and return the stored item table."""
    load = write_store(spark, read_table(spark, base, "item_puts"), work_dir(spark, "store"))
    return spark.read.parquet(load.items_path)


def kv_batch_upsert(spark: SparkSession, base: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Apply the puts submitted from ``cutoff`` on to the table built from earlier puts."""
    puts = read_table(spark, base, "item_puts")
    early = F.col("submitted_at") < F.lit(cutoff).cast("timestamp")
    base_items = it.item_table(puts.where(early))
    updates = it.item_table(puts.where(~early))
    return it.upsert(base_items, updates)


def kv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every item flattened to one row per attribute."""
    return it.scan_flat(_items(spark, base))


def kv_scan_pages(spark: SparkSession, base: str) -> DataFrame:
    """Full scan cut into pages of 100 items in key order."""
    return it.page_items(_items(spark, base), PAGE_SIZE, checkpointed)


def kv_scan_limit(spark: SparkSession, base: str) -> DataFrame:
    """The first 25 items in key order."""
    return it.scan_limit(_items(spark, base), 25)


def kv_project(spark: SparkSession, base: str) -> DataFrame:
    """The colour of every item, null where it has none."""
    return it.project(_items(spark, base), "colour")


def kv_filter_string(spark: SparkSession, base: str) -> DataFrame:
    """Items of the busiest client."""
    return it.filter_key(_items(spark, base), HOT_CLIENT)


def kv_filter_number_eq(spark: SparkSession, base: str) -> DataFrame:
    """Items whose size is the number 12."""
    return it.filter_number(_items(spark, base), "size", "=", 12)


def kv_filter_number_gt(spark: SparkSession, base: str) -> DataFrame:
    """Items whose size is a number above 12."""
    return it.filter_number(_items(spark, base), "size", ">", 12)


def kv_query_key(spark: SparkSession, base: str) -> DataFrame:
    """The busiest client's items in creation-key order."""
    return it.query_key(_items(spark, base), HOT_CLIENT)


def item_category_totals(spark: SparkSession, base: str) -> DataFrame:
    """Current items per category with total quantity and value."""
    return it.category_totals(_items(spark, base))


def parse_item_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Creation keys of every parseable put as real UTC instants."""
    parsed = it.parse_puts(read_table(spark, base, "item_puts"))
    return parsed.where("parsed").select("put_id", "created", parse_unpadded(F.col("created")).alias("created_ts"))


# DuckDB statements of the same results, over the put log registered as ``item_puts``.
CURRENT_ITEMS_SQL = """
WITH p AS (
  SELECT put_id, request,
         json_extract_string(request, '$.PutRequest.Item.clientid.S') AS clientid,
         json_extract_string(request, '$.PutRequest.Item.created.S') AS created
  FROM item_puts WHERE json_valid(request)),
cur AS (
  SELECT clientid, created, arg_max(request, put_id) AS request, max(put_id) AS last_put_id
  FROM p WHERE clientid IS NOT NULL AND created IS NOT NULL GROUP BY clientid, created)
"""

KV_PROJECT_SQL = CURRENT_ITEMS_SQL + """
SELECT clientid, created, json_extract_string(request, '$.PutRequest.Item.colour.S') AS colour FROM cur
"""

KV_FILTER_NUMBER_EQ_SQL = CURRENT_ITEMS_SQL + """
SELECT clientid, created, json_extract_string(request, '$.PutRequest.Item.size.N') AS size_n FROM cur
WHERE TRY_CAST(json_extract_string(request, '$.PutRequest.Item.size.N') AS DECIMAL(38,9)) = 12
"""

KV_FILTER_NUMBER_GT_SQL = CURRENT_ITEMS_SQL + """
SELECT clientid, created, json_extract_string(request, '$.PutRequest.Item.size.N') AS size_n FROM cur
WHERE TRY_CAST(json_extract_string(request, '$.PutRequest.Item.size.N') AS DECIMAL(38,9)) > 12
"""

KV_SCAN_PAGES_SQL = CURRENT_ITEMS_SQL + """
SELECT clientid, created, CAST((rn - 1) // 100 + 1 AS INTEGER) AS page,
       CAST((rn - 1) % 100 + 1 AS INTEGER) AS position
FROM (SELECT clientid, created, row_number() OVER (ORDER BY clientid, created) AS rn FROM cur)
"""

KV_SCAN_SQL = CURRENT_ITEMS_SQL + """
SELECT clientid, created, j.key AS attribute, json_extract_string(j.value, '$.S') AS s,
       json_extract_string(j.value, '$.N') AS n
FROM cur, json_each(json_extract(cur.request, '$.PutRequest.Item')) AS j
"""

ITEM_CATEGORY_TOTALS_SQL = CURRENT_ITEMS_SQL + """
, v AS (
  SELECT json_extract_string(request, '$.PutRequest.Item.category.S') AS category,
         TRY_CAST(json_extract_string(request, '$.PutRequest.Item.qty.N') AS DECIMAL(20,9)) AS q,
         TRY_CAST(json_extract_string(request, '$.PutRequest.Item.price.N') AS DECIMAL(20,9)) AS pr
  FROM cur)
SELECT category, COUNT(*) AS items,
       CAST(SUM(CASE WHEN q IS NOT NULL AND pr IS NOT NULL THEN q END) AS DECIMAL(38,9)) AS qty_total,
       CAST(SUM(CASE WHEN q IS NOT NULL AND pr IS NOT NULL THEN q * pr END) AS DECIMAL(38,9)) AS value_total
FROM v GROUP BY category
"""

PARSE_ITEM_TIMESTAMPS_SQL = """
SELECT put_id, json_extract_string(request, '$.PutRequest.Item.created.S') AS created,
       try_strptime(json_extract_string(request, '$.PutRequest.Item.created.S'), '%Y-%m-%dT%H:%MZ') AS created_ts
FROM item_puts
WHERE json_valid(request) AND json_extract(request, '$.PutRequest.Item') IS NOT NULL
"""


def item_store_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every item with the put that wrote it and the put that replaced it."""
    return it.history(it.parse_puts(read_table(spark, base, "item_puts")), checkpointed).drop("attrs")


ITEM_STORE_HISTORY_SQL = """
WITH p AS (
  SELECT put_id,
         json_extract_string(request, '$.PutRequest.Item.clientid.S') AS clientid,
         json_extract_string(request, '$.PutRequest.Item.created.S') AS created
  FROM item_puts WHERE json_valid(request)),
v AS (
  SELECT clientid, created, put_id,
         row_number() OVER (PARTITION BY clientid, created ORDER BY put_id) AS version,
         lead(put_id) OVER (PARTITION BY clientid, created ORDER BY put_id) AS replaced_by
  FROM p WHERE clientid IS NOT NULL AND created IS NOT NULL)
SELECT clientid, created, version, put_id, replaced_by, replaced_by IS NULL AS current FROM v
"""


# The current items with their attribute maps, in DuckDB. Maps compare by
# content in the tests; engines may hash them differently.
def _item_maps_sql(where: str = "TRUE") -> str:
    return f"""
WITH p AS (
  SELECT put_id, request,
         json_extract_string(request, '$.PutRequest.Item.clientid.S') AS clientid,
         json_extract_string(request, '$.PutRequest.Item.created.S') AS created
  FROM item_puts WHERE json_valid(request) AND {where}),
cur AS (
  SELECT clientid, created, arg_max(request, put_id) AS request, max(put_id) AS last_put_id
  FROM p WHERE clientid IS NOT NULL AND created IS NOT NULL GROUP BY clientid, created),
items AS (
  SELECT clientid, created, last_put_id,
         map_from_entries(list_transform(
           list_filter(json_keys(j), lambda k: k NOT IN ('clientid', 'created')),
           lambda k: {{'key': k, 'value': {{'S': json_extract_string(j, '$."' || k || '".S'),
                                         'N': json_extract_string(j, '$."' || k || '".N')}}}})) AS attrs
  FROM (SELECT *, json_extract(request, '$.PutRequest.Item') AS j FROM cur))
"""


LOAD_STORE_ITEMS_SQL = _item_maps_sql() + "SELECT clientid, created, attrs, last_put_id FROM items"

KV_FILTER_STRING_SQL = _item_maps_sql() + (
    f"SELECT clientid, created, attrs FROM items WHERE clientid = '{HOT_CLIENT}'"
)

KV_QUERY_KEY_SQL = KV_FILTER_STRING_SQL + " ORDER BY created"

KV_SCAN_LIMIT_SQL = _item_maps_sql() + "SELECT clientid, created, attrs FROM items ORDER BY clientid, created LIMIT 25"

KV_BATCH_UPSERT_SQL = """
WITH b AS ({base}), u AS ({updates})
SELECT COALESCE(u.clientid, b.clientid) AS clientid, COALESCE(u.created, b.created) AS created,
       CASE WHEN u.last_put_id IS NOT NULL THEN u.attrs ELSE b.attrs END AS attrs,
       COALESCE(u.last_put_id, b.last_put_id) AS last_put_id,
       CASE WHEN u.last_put_id IS NULL THEN 'unchanged' WHEN b.last_put_id IS NULL THEN 'inserted'
            ELSE 'replaced' END AS change
FROM b FULL OUTER JOIN u ON b.clientid = u.clientid AND b.created = u.created
""".format(
    base=_item_maps_sql("submitted_at < TIMESTAMP '2020-11-01 00:00:00'") + "SELECT * FROM items",
    updates=_item_maps_sql("submitted_at >= TIMESTAMP '2020-11-01 00:00:00'") + "SELECT * FROM items",
)
