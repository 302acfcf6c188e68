"""Queries without a SQL statement, checked against plain Python over the same rows."""

import base64
import binascii
import json
import os
from collections import defaultdict

import pytest
from tessera.plans import reports, store


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _rows(spark, base, name):
    return spark.read.parquet(os.path.join(base, f"{name}.parquet")).collect()


def test_approx_distinct_accounts_within_bounds(spark, base):
    headers = {r.order_id: r.customer_code for r in _rows(spark, base, "order_headers")}
    exact = defaultdict(set)
    present = set()
    for line in _rows(spark, base, "order_lines"):
        if line.order_id in headers:
            present.add(line.product_id)
            if headers[line.order_id] is not None:
                exact[line.product_id].add(headers[line.order_id])
    got = {r.product_id: r.accounts_estimate for r in reports.approx_distinct_accounts_per_product(spark, base).collect()}
    assert set(got) == present
    errors = [abs(got[p] - len(exact[p])) / max(len(exact[p]), 1) for p in present]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_within_one_percent(spark, base):
    delays = defaultdict(list)
    for f in _rows(spark, base, "flights"):
        if f.depdelay is not None:
            delays[f.origin].append(f.depdelay)
    for r in reports.approx_delay_quantiles(spark, base).collect():
        values = sorted(delays[r.origin])
        n = len(values)
        assert r.flights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _items_by_python(puts):
    items = {}
    for p in sorted(puts, key=lambda p: p.put_id):
        try:
            item = json.loads(p.request)["PutRequest"]["Item"]
            key = (item["clientid"]["S"], item["created"]["S"])
        except (ValueError, KeyError, TypeError):
            continue
        if key[0] is None or key[1] is None:
            continue
        items[key] = (p.put_id, {k: (v.get("S"), v.get("N")) for k, v in item.items() if k not in ("clientid", "created")})
    return items


def _attrs(m):
    return {k: (v["S"], v["N"]) for k, v in m.items()}


def test_store_reads_match_python(spark, base):
    puts = _rows(spark, base, "item_puts")
    items = _items_by_python(puts)
    loaded = {(r.clientid, r.created): (r.last_put_id, _attrs(r.attrs)) for r in store.load_store_items(spark, base).collect()}
    assert loaded == items
    hot = sorted(k for k in items if k[0] == store.HOT_CLIENT)
    by_key = [(r.clientid, r.created) for r in store.kv_query_key(spark, base).collect()]
    assert by_key == hot
    assert sorted((r.clientid, r.created) for r in store.kv_filter_string(spark, base).collect()) == hot
    first = [(r.clientid, r.created) for r in store.kv_scan_limit(spark, base).collect()]
    assert first == sorted(items)[:25]


def test_upsert_matches_python(spark, base):
    import datetime as dt

    puts = _rows(spark, base, "item_puts")
    cutoff = dt.datetime(2020, 11, 1)
    early = _items_by_python([p for p in puts if p.submitted_at < cutoff])
    late = _items_by_python([p for p in puts if p.submitted_at >= cutoff])
    got = {(r.clientid, r.created): (r.last_put_id, _attrs(r.attrs), r.change) for r in store.kv_batch_upsert(spark, base).collect()}
    expected = {}
    for key in set(early) | set(late):
        if key in late:
            expected[key] = late[key] + ("replaced" if key in early else "inserted",)
        else:
            expected[key] = early[key] + ("unchanged",)
    assert got == expected


def _decode(data):
    try:
        raw = base64.b64decode(data + "=" * (-len(data) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None
    return raw.decode("utf-8", errors="replace")
