"""Each query with a SQL statement of its result matches DuckDB over the same tables.

Run on the smallest table set and on the odd set, which carries nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from sql_compare import assert_same_rows
from tessera.plans import  metrics, relational, store

ORDERED = {
    "sort_ascending": (relational.sort_ascending, relational.SORT_ASCENDING_SQL),
    "sort_descending": (relational.sort_descending, relational.SORT_DESCENDING_SQL),
    "top_k": (relational.top_k, relational.TOP_K_SQL),
    "kv_query_key": (store.kv_query_key, store.KV_QUERY_KEY_SQL),
    "kv_scan_limit": (store.kv_scan_limit, store.KV_SCAN_LIMIT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_order_matches_sql(spark, name, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    fn, sql = ORDERED[name]
    assert_same_rows(fn(spark, base), sql, base, ordered=True)
