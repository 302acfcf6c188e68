"""Keyed item store: put application, upsert, typed comparisons and pages."""

import json

from pyspark.sql import functions as F

from tessera.operators import items as it
from tessera.operators.ordering import number_rows
from tessera.session import checkpointed


def _put(item: dict) -> str:
    return json.dumps({"PutRequest": {"Item": item}})


def _s(v):
    return {"S": v}


def _n(v):
    return {"N": v}


# Made-up store items for the test.
PUTS = [
    (1, 1, _put({"clientid": _s("a@x"), "created": _s("2020-3-9T8:12Z"), "category": _s("Hat"), "qty": _n("2"), "price": _n("10.5"), "size": _n("12")})),
    (2, 1, _put({"clientid": _s("a@x"), "created": _s("2020-03-09T08:12Z"), "category": _s("Hat"), "qty": _n("1"), "price": _n("3"), "size": _s("12")})),
    (3, 1, '{"PutRequest":{"Item":{"clientid":{"S":"b@x"},"created":{"S":"2020-1'),
    (4, 2, _put({"clientid": _s("b@x"), "created": _s("2020-1-1T0:00Z"), "category": _s("Bag"), "qty": _n("x"), "price": _n("5"), "size": _n("8"), "colour": _s("Red")})),
    (5, 2, _put({"clientid": _s("a@x"), "created": _s("2020-3-9T8:12Z"), "category": _s("Hat"), "qty": _n("4"), "price": _n("2.25"), "size": _n("12.0")})),
    (6, 2, _put({"created": _s("2020-1-1T0:00Z"), "category": _s("Bag")})),
    (7, 3, _put({"clientid": _s("c@x"), "created": _s("2021-1-1T0:00Z"), "category": _s("Bag"), "qty": _n("1"), "price": _n("1"), "size": _n("14")})),
]


def _puts(spark, rows=PUTS):
    return spark.createDataFrame(rows, "put_id bigint, batch_id bigint, request string")


def test_last_put_replaces_whole_and_bad_requests_are_rejected(spark):
    puts = _puts(spark)
    items = {(r.clientid, r.created): r for r in it.item_table(puts).collect()}
    assert set(items) == {("a@x", "2020-3-9T8:12Z"), ("a@x", "2020-03-09T08:12Z"), ("b@x", "2020-1-1T0:00Z"), ("c@x", "2021-1-1T0:00Z")}
    latest = items[("a@x", "2020-3-9T8:12Z")]
    assert latest.last_put_id == 5 and latest.attrs["qty"]["N"] == "4" and "colour" not in latest.attrs
    reasons = sorted((r.put_id, r.reason) for r in it.rejected_puts(puts).collect())
    assert reasons == [(3, "unparseable"), (6, "missing_key")]


def test_batch_by_batch_equals_all_at_once(spark):
    puts = _puts(spark)
    whole = it.item_table(puts)
    state = it.item_table(puts.where("batch_id = 1"))
    for b in (2, 3):
        state = it.upsert(state, it.item_table(puts.where(F.col("batch_id") == b))).drop("change")
    key = lambda df: sorted((r.clientid, r.created, r.last_put_id, json.dumps(r.attrs, sort_keys=True, default=str)) for r in df.collect())
    assert key(whole) == key(state)


def test_upsert_labels_and_is_idempotent(spark):
    puts = _puts(spark)
    base = it.item_table(puts.where("batch_id = 1"))
    updates = it.item_table(puts.where("batch_id > 1"))
    once = it.upsert(base, updates)
    changes = {(r.clientid, r.created): r.change for r in once.collect()}
    assert changes[("a@x", "2020-3-9T8:12Z")] == "replaced"
    assert changes[("a@x", "2020-03-09T08:12Z")] == "unchanged"
    assert changes[("c@x", "2021-1-1T0:00Z")] == "inserted"
    twice = it.upsert(once.drop("change"), updates)
    attrs = lambda df: sorted((r.clientid, r.created, r.last_put_id) for r in df.collect())
    assert attrs(once) == attrs(twice)


def test_numbers_compare_as_numbers_and_text_never_matches(spark):
    items = it.item_table(_puts(spark))
    eq = sorted(r.clientid + r.created for r in it.filter_number(items, "size", "=", 12).collect())
    gt = sorted(r.size_n for r in it.filter_number(items, "size", ">", 12).collect())
    assert eq == ["a@x2020-3-9T8:12Z"]
    assert gt == ["14"]
    totals = {r.category: r for r in it.category_totals(items).collect()}
    assert totals["Bag"].items == 2 and float(totals["Bag"].qty_total) == 1.0
    assert float(totals["Hat"].value_total) == 4 * 2.25 + 1 * 3


def test_only_numbers_count_as_numbers(spark):
    # Made-up sizes: all but the first four are text that a cast alone would take for a number.
    sizes = ["12", "12.0", "+1.2e1", "1e400", "12d", "12f", "NaN", "Infinity", "twelve", ""]
    rows = [(size, "t", {"size": (None, size)}) for size in sizes]
    items = spark.createDataFrame(rows, f"clientid string, created string, attrs {it.ATTRS.simpleString()}")
    assert {r.size_n for r in it.filter_number(items, "size", "=", 12).collect()} == {"12", "12.0", "+1.2e1"}
    assert {r.size_n for r in it.filter_number(items, "size", ">", 12).collect()} == {"1e400"}


def test_scan_flat_and_project(spark):
    items = it.item_table(_puts(spark))
    flat = it.scan_flat(items).where("clientid = 'b@x'").collect()
    assert {(r.attribute, r.s, r.n) for r in flat} >= {("clientid", "b@x", None), ("colour", "Red", None), ("qty", None, "x")}
    colours = {r.clientid: r.colour for r in it.project(items, "colour").collect()}
    assert colours["b@x"] == "Red" and colours["c@x"] is None


def test_pages_cover_the_scan_in_key_order(spark):
    rows = [(f"c{i % 7}", f"t{i:04d}") for i in range(523)]
    items = spark.createDataFrame(rows, "clientid string, created string").withColumn("attrs", F.lit(None).cast(it.ATTRS))
    pages = it.page_items(items, 100, checkpointed).collect()
    ordered = sorted(rows)
    got = sorted(((r.page - 1) * 100 + r.position, (r.clientid, r.created)) for r in pages)
    assert [k for _, k in got] == ordered
    assert [n for n, _ in got] == list(range(1, 524))


def test_number_rows_with_a_hot_group(spark):
    # One group holds most rows; numbering must still follow the order exactly.
    rows = [("hot" if i % 4 else f"k{i % 13}", i * 7 % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, s int").repartition(6)
    got = {r.s: r.n for r in number_rows(df, ["g"], ["t", "s"], checkpointed).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), start=1):
            expected[r[2]] = pos
    assert got == expected


def test_history_links_each_version_to_its_successor(spark):
    hist = {(r.clientid, r.created, r.version): r for r in it.history(it.parse_puts(_puts(spark)), checkpointed).collect()}
    a = [hist[("a@x", "2020-3-9T8:12Z", v)] for v in (1, 2)]
    assert (a[0].put_id, a[0].replaced_by, a[0].current) == (1, 5, False)
    assert (a[1].put_id, a[1].replaced_by, a[1].current) == (5, None, True)
    assert sum(r.current for r in hist.values()) == 4


def test_number_rows_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows_strategy = st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-5, 5)), min_size=0, max_size=60
    )

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows_strategy, st.integers(1, 7))
    def check(rows, parts):
        data = [(g, t, i) for i, (g, t) in enumerate(rows)]
        df = spark.createDataFrame(data, "g string, t int, i int").repartition(parts)
        got = {r.i: r.n for r in number_rows(df, ["g"], ["t", "i"], checkpointed).collect()}
        expected = {}
        for g in {d[0] for d in data}:
            members = sorted((d for d in data if d[0] == g), key=lambda d: (d[1], d[2]))
            expected.update({d[2]: pos for pos, d in enumerate(members, start=1)})
        assert got == expected

    check()


def test_hot_key_is_spread_over_tasks(spark):
    # A key holding most rows must not be numbered inside a single task.
    rows = [("hot" if i % 10 else f"k{i}", i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, t int").repartition(8)
    spread = {}
    original = checkpointed

    def capture(frame):
        out = original(frame)
        for r in out.groupBy("_part").agg(F.count_if(F.col("g") == "hot").alias("hot")).collect():
            spread[r["_part"]] = r["hot"]
        return out

    from tessera.session import session_conf

    # Small test data would otherwise be merged into one partition by
    # adaptive execution, which only merges partitions below its target size.
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = number_rows(df, ["g"], ["t"], capture)
        assert numbered.where("g = 'hot'").agg(F.max("n")).first()[0] == 3600
    assert sum(1 for v in spread.values() if v > 0) >= 4
    assert max(spread.values()) <= 3600 / 2


def test_unpadded_and_padded_keys_parse_to_the_same_instant(spark):
    import datetime as dt

    from tessera.functions.timestamps import parse_unpadded

    df = spark.createDataFrame([("2020-3-9T8:12Z",), ("2020-03-09T08:12Z",), ("2020-13-9T8:12Z",), ("2020-3-9",), (None,)], "c string")
    got = [r.t for r in df.select(parse_unpadded(F.col("c")).alias("t")).collect()]
    assert got == [dt.datetime(2020, 3, 9, 8, 12), dt.datetime(2020, 3, 9, 8, 12), None, None, None]
    assert sorted(["2020-3-9T8:12Z", "2020-03-10T01:00Z"]) == ["2020-03-10T01:00Z", "2020-3-9T8:12Z"]
