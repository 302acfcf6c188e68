"""Batch put-request documents: ``{table: [{"PutRequest": {"Item": {...}}}, ...]}``.

Each file is one JSON document listing many typed items for one store
table. Files are read whole (one row per file, so files are spread over
tasks), parsed with ``from_json`` and exploded to one row per item with its
place in the list. A file that does not parse yields no items and is
reported instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.strict_json import only_json
from tessera.operators.items import ATTRS, KEYS
from tessera.session import LISTING_CONF, session_conf

DOCUMENT = T.MapType(
    T.StringType(),
    T.ArrayType(T.StructType([T.StructField("PutRequest", T.StructType([T.StructField("Item", ATTRS)]))])),
)
# The batch a file belongs to, taken from its path.
BATCH_IN_PATH = r"batch_id=(\d+)"


def read_put_documents(
    spark: SparkSession, paths: str | list[str], batch_pattern: str = BATCH_IN_PATH
) -> tuple[DataFrame, DataFrame]:
    """One row per item of every parseable document, and the files that failed to parse.

    Items: batch_id, table_name, position (0-based place in the list),
    clientid, created (their S text) and attrs (the other attributes).
    Failures: file path and batch_id.
    """
    if isinstance(paths, str):
        paths = [paths]
    with session_conf(spark, LISTING_CONF):
        texts = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(paths)
    files = texts.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.from_json(only_json("value"), DOCUMENT).alias("doc"),
    ).withColumn("batch_id", F.regexp_extract("file_path", batch_pattern, 1).try_cast("bigint"))
    failed = files.where(F.col("doc").isNull()).select("file_path", "batch_id")
    tables = files.where(F.col("doc").isNotNull()).select("batch_id", F.explode("doc").alias("table_name", "requests"))
    items = tables.select("batch_id", "table_name", F.posexplode("requests").alias("position", "request"))
    item = F.col("request.PutRequest.Item")
    return (
        items.select(
            "batch_id",
            "table_name",
            F.col("position").cast("int").alias("position"),
            item["clientid"]["S"].alias("clientid"),
            item["created"]["S"].alias("created"),
            F.map_filter(item, lambda k, v: ~k.isin(*KEYS)).alias("attrs"),
        ),
        failed,
    )
