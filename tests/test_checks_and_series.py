"""Constraint checks, quarantine, metrics and the reporting chain on hand-built rows."""

import datetime as dt
from tessera.operators import quality as q
from tessera.operators import series
from tessera.plans.checks import classify_order_lines


def test_key_violations_count_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (2, None)], "a int, b int")
    got = sorted((r.key_value, r.occurrences) for r in q.key_violations(df, "t", ["a", "b"]).collect())
    assert got == [("1|1", 2), ("2|NULL", 1), ("NULL|3", 1)]


def test_orphans_skip_null_references(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "p int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    got = [(r.missing_value, r.child_rows) for r in q.orphans(child, "p", parent, "id", "c.p").collect()]
    assert got == [("9", 2)]


def test_null_counts_include_zero(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (3, "")], "a int, b string")
    got = sorted((r.column_name, r.null_count) for r in q.null_counts(df, "t", ["a", "b"]).collect())
    assert got == [("a", 1), ("b", 1)]


def test_bounds_count_characters(spark):
    df = spark.createDataFrame([(1, "Çàé", 5), (2, "abcd ", 70000)], "k int, s string, n int")
    got = sorted((r.key, r.column_name) for r in q.bound_violations(df, "t", "k", {"s": 4}, {"n": "smallint"}).collect())
    assert got == [("2", "n"), ("2", "s")]


def test_quarantine_first_rule_and_first_copy_clean(spark):
    ts = dt.datetime(2024, 1, 1)
    # Made-up order lines covering each rule, with exact repeats.
    lines = spark.createDataFrame(
        [
            (1, 1, 1.0, 2, 0.1, "f", ts),
            (1, 1, 1.0, 2, 0.1, "f", ts),
            (1, 1, 1.0, 2, 0.1, "f", ts),
            (1, 1, 1.0, None, 0.1, "f", ts),
            (1, 1, 1.0, 0, 0.1, "f", ts),
            (1, 1, 1.0, 3, None, "f", ts),
            (1, 1, 1.0, 3, 1.5, "f", ts),
            (9, 1, 1.0, 3, 0.0, "f", ts),
            (1, 9, 1.0, 3, 0.0, "f", ts),
            (9, 9, 1.0, -1, 0.0, "f", ts),
            (9, 9, 1.0, -1, 0.0, "f", ts),
        ],
        "order_id bigint, product_id bigint, unit_price float, quantity int, discount float, source_file string, delivered_at timestamp",
    )
    headers = spark.createDataFrame([(1,)], "order_id bigint")
    products = spark.createDataFrame([(1,)], "product_id bigint")
    reasons = sorted((r.reason or "") for r in classify_order_lines(lines, headers, products).collect())
    assert reasons == sorted(
        ["", "duplicate", "duplicate", "null_quantity", "bad_quantity", "bad_discount", "bad_discount",
         "unknown_order", "unknown_product", "bad_quantity", "bad_quantity"]
    )


def _samples(spark, rows):
    return spark.createDataFrame(rows, "instance_id string, ts timestamp, total_kib bigint, available_kib bigint")


def test_used_percent_follows_floating_point_order(spark):
    t = dt.datetime(2024, 3, 1)
    df = _samples(spark, [("i", t, 100, 71), ("i", t, 0, 5), ("i", t, 100, None), ("i", t, 100, 150)])
    got = [r.p for r in df.select(series.used_percent().alias("p")).collect()]
    assert got == [28, None, None, -50]


def test_runs_gaps_and_hourly_alarm(spark):
    base = dt.datetime(2024, 3, 1, 10, 0)
    minute = lambda m: base + dt.timedelta(minutes=m)
    gauge = spark.createDataFrame(
        [("i", minute(m), v) for m, v in [(0, 95), (1, 96), (2, 99), (3, 50), (4, 95), (5, 95), (7, 95), (8, 95), (9, 95), (10, 91)]],
        "instance_id string, minute timestamp, gauge int",
    )
    runs = sorted((r.run_start, r.periods) for r in series.runs_above(gauge, "instance_id", "minute", "gauge", 90, 60, 3).collect())
    assert runs == [(minute(0), 3), (minute(7), 4)]
    samples = _samples(spark, [("i", minute(m) + dt.timedelta(seconds=5), 100, 10) for m in (0, 1, 4, 9)])
    gaps = sorted((r.gap_start, r.missing_minutes) for r in series.gaps(samples).collect())
    assert gaps == [(minute(2), 2), (minute(5), 4)]
    hours = [base + dt.timedelta(hours=h) for h in (0, 1, 2, 3, 5, 6, 7)]
    hourly = _samples(spark, [("i", h, 100, 40) for h in hours] + [("i", hours[3], 100, 90)])
    alarms = {r.hour: r.alarm for r in series.hourly_alarm(hourly, 55, 3).collect()}
    assert [alarms[h] for h in hours] == [False, False, True, False, False, False, True]


def test_quarantine_spreads_many_copies_in_chunks(spark):
    ts = dt.datetime(2024, 1, 1)
    row = (1, 1, 1.0, 2, 0.1, "f", ts)
    # Made-up order lines: one row copied 23 times and one bad row copied 5 times.
    lines = spark.createDataFrame(
        [row] * 23 + [(1, 1, 1.0, 0, 0.1, "g", ts)] * 5,
        "order_id bigint, product_id bigint, unit_price float, quantity int, discount float, source_file string, delivered_at timestamp",
    )
    headers = spark.createDataFrame([(1,)], "order_id bigint")
    products = spark.createDataFrame([(1,)], "product_id bigint")
    got = [r.reason for r in classify_order_lines(lines, headers, products, copy_chunk=4).collect()]
    assert len(got) == 28
    assert got.count(None) == 1 and got.count("duplicate") == 22 and got.count("bad_quantity") == 5
