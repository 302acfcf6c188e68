"""Loading CSV exports into typed warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import reviews as rv
from tessera.sources.csv import read_csv_text, read_manifest
from tessera.sources.typed import LOADED, REJECTED, read_outcome, type_by_name, write_outcomes

ORDER_LINE_TARGET = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", T.FloatType()),
        T.StructField("quantity", T.ShortType()),
        T.StructField("discount", T.FloatType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)
ORDER_LINE_REQUIRED = ["order_id", "product_id", "unit_price", "quantity", "discount"]
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def load_order_lines_typed(spark: SparkSession, parts: str | list[str], out: str) -> DataFrame:
    """Load order-line CSV parts into the typed table; failures go to rejects with a reason.

    Parts are matched to the target by header name, ignoring case and
    underscores. The typed table and the rejects are written in one pass;
    the typed table is returned.
    """
    text = read_csv_text(spark, parts)
    typed, _ = type_by_name(text, ORDER_LINE_TARGET, ORDER_LINE_REQUIRED, timestamp_format=CSV_TIMESTAMP_FORMAT, reject_bad_optional=False)
    write_outcomes(typed, out)
    return read_outcome(spark, out, LOADED)


@dataclass
class TableLoad:
    name: str
    source: str | list[str]
    target: T.StructType
    required: list[str]


def load_warehouse_tables(spark: SparkSession, loads: list[TableLoad], out: str) -> DataFrame:
    """Load each export into its typed table and report what was read, loaded and rejected.

    Columns match by name; extra source columns are dropped and missing
    target columns load as null, and both are reported. Each table is
    written once (loaded and rejected rows split by folder), and the counts
    are read back from what was written.
    """
    reports = []
    for load in loads:
        text = read_csv_text(spark, load.source)
        typed, binding = type_by_name(text, load.target, load.required, timestamp_format=CSV_TIMESTAMP_FORMAT)
        path = f"{out}/{load.name}"
        write_outcomes(typed, path)
        counts = (
            spark.read.parquet(path)
            .groupBy()
            .agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col("status") == LOADED).alias("rows_loaded"),
                F.count_if(F.col("status") == REJECTED).alias("rows_rejected"),
            )
        )
        reports.append(
            counts.select(
                F.lit(load.name).alias("table_name"),
                "rows_read",
                "rows_loaded",
                "rows_rejected",
                F.array(*[F.lit(c) for c in binding.extra]).cast("array<string>").alias("extra_columns"),
                F.array(*[F.lit(c) for c in binding.missing]).cast("array<string>").alias("missing_columns"),
            )
        )
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


REVIEW_TARGET = T.StructType(
    [
        T.StructField("num", T.IntegerType()),
        T.StructField("market_place", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.LongType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("vine", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)


def normalize_review_columns(typed: DataFrame) -> DataFrame:
    """Flags to booleans, short dates to dates, the label fixed, markup removed from text."""
    return typed.select(
        *[
            rv.flag(c).alias(c) if c in ("vine", "verified_purchase")
            else rv.short_date(c).alias(c) if c == "review_date"
            else rv.sentiment(c).alias(c) if c == "sentiment"
            else rv.strip_markup(c).alias(c) if c in ("review_headline", "review_body")
            else F.col(c)
            for c in typed.columns
        ]
    )


def load_reviews_manifest(spark: SparkSession, manifest_path: str, out: str) -> DataFrame:
    """Read every review file a manifest lists and write the typed, normalized review table."""
    text = read_manifest(spark, manifest_path)
    typed, _ = type_by_name(text, REVIEW_TARGET, [])
    normalize_review_columns(typed.drop("reason")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
