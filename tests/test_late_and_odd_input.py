"""Late files, parts with other headers, text behind JSON, and long reporting chains. All rows are made up."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tessera.functions.strict_json import only_json
from tessera.operators import items, series
from tessera.plans.hierarchy import staff_reporting_chain
from tessera.plans.loads import load_order_lines_typed
from tessera.streaming.metrics import SAMPLE, stream_gauge, stream_points


def test_samples_in_random_receipt_order_all_count(spark, scratch):
    start = dt.datetime(2024, 3, 1)
    rows = [("i1", start + dt.timedelta(minutes=m), 100, 5, start + dt.timedelta(minutes=m)) for m in range(240)]
    random.Random(1).shuffle(rows)
    for i in range(6):
        spark.createDataFrame(rows[i * 40 : i * 40 + 40] + rows[:1], SAMPLE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema(SAMPLE).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
    points = stream_points(spark, stream, f"{scratch}/a").collect()
    assert len(points) == 240 and {p["samples"] for p in points} == {1}
    gauge = stream_gauge(spark, stream, f"{scratch}/b")
    runs = series.runs_above(gauge, "instance_id", "minute", "gauge", 90.0, 60, 3).collect()
    assert [r["periods"] for r in runs] == [240]


def test_parts_with_other_column_order_match_by_name(spark, scratch):
    for name, text in (("a", "order_id,product_id,unit_price,quantity,discount,delivered_at\n1,7,2.5,3,0,2024-01-01 00:00:00.000000\n"), ("b", "product_id,order_id,unit_price,quantity,discount,delivered_at\n99,2,1.5,1,0,soon\n")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    rows = load_order_lines_typed(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"], f"{scratch}/out").collect()
    assert sorted((r["order_id"], r["product_id"], r["delivered_at"] is None) for r in rows) == [(1, 7, False), (2, 99, True)]


def test_text_behind_a_json_value_is_refused(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} ', "[1]"]
    bad = ['{"a":1} x', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1},0]', '{"a":', "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(only_json("t")).collect()] == good + [None] * len(bad)


def test_item_numbers_compare_and_multiply_exactly(spark):
    texts = ["12", "12.0", "12.0000000001", "1E40", "x", "12.00000000000000001"]
    value = "struct<S:string,N:string>"
    df = spark.createDataFrame([(str(i), "c", {"weight": (None, t)}) for i, t in enumerate(texts)], f"clientid string, created string, attrs map<string,{value}>")
    assert [r[0] for r in items.filter_number(df, "weight", "=", 12).collect()] == ["0", "1"]
    assert [r[0] for r in items.filter_number(df, "weight", ">", 12).collect()] == ["2", "3", "5"]
    sale = spark.createDataFrame([("a", "b", {"qty": (None, "1.11"), "price": (None, "1.234567892")})], df.schema)
    assert str(items.category_totals(sale).first()["value_total"]) == "1.370370360"


def test_chain_of_120_employees(spark, scratch):
    chain = spark.range(1, 121).select(F.col("id").cast("int").alias("employee_id"), F.when(F.col("id") > 1, F.col("id") - 1).cast("int").alias("reports_to"))
    chain.write.parquet(f"{scratch}/staff.parquet")
    assert staff_reporting_chain(spark, scratch).agg(F.max("depth")).first()[0] == 119
