"""Stream jobs resume from their checkpoint without losing or repeating records."""

import base64
import datetime as dt
import json
import os

SCHEMA = "stream_name string, partition_key string, sequence_number bigint, arrival_ts timestamp, data string"


def _record(seq, key, payload, arrival):
    return ("order-events", key, seq, arrival, payload)


def _b64(obj) -> str:
    text = obj if isinstance(obj, str) else json.dumps(obj)
    return base64.b64encode(text.encode()).decode()


def _delivery(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


SAMPLE_SCHEMA = "instance_id string, ts timestamp, total_kib bigint, available_kib bigint, received_at timestamp"


def test_metric_points_stream_equals_batch_with_repeats_and_late_rows(spark, scratch):
    from tessera.operators import series
    from tessera.streaming.metrics import stream_points

    t0 = dt.datetime(2024, 3, 1, 10, 0, 5)
    minute = lambda m, s=0: t0 + dt.timedelta(minutes=m, seconds=s)
    first = [("i-1", minute(0), 100, 40, minute(0, 2)), ("i-1", minute(1), 100, 30, minute(1, 2)), ("i-2", minute(0), 0, 0, minute(0, 3))]
    # The second delivery repeats a row exactly and brings a sample taken 90 minutes earlier.
    second = [("i-1", minute(1), 100, 30, minute(1, 2)), ("i-1", minute(-90), 100, 10, minute(2, 0)), ("i-1", minute(1, 20), 100, None, minute(2, 1))]
    src, work = os.path.join(scratch, "samples"), os.path.join(scratch, "work")
    for rows in (first, second):
        spark.createDataFrame(rows, SAMPLE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        points = stream_points(spark, spark.readStream.schema(SAMPLE_SCHEMA).parquet(src), work)
    streamed = series.publish_points(points).collect()
    batch = series.publish_points(series.minute_points(series.distinct_samples(spark.createDataFrame(first + second, SAMPLE_SCHEMA)))).collect()
    key = lambda rows: sorted(tuple(r) for r in rows)
    assert key(streamed) == key(batch)
    assert {(r.minute, r.samples) for r in streamed if r.instance_id == "i-1"} == {
        (dt.datetime(2024, 3, 1, 10, 0), 1), (dt.datetime(2024, 3, 1, 10, 1), 1), (dt.datetime(2024, 3, 1, 8, 30), 1)
    }
