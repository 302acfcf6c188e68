"""End-to-end jobs: exports in, published results out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.csv import read_csv_text, write_csv


def top_products(
    spark: SparkSession,
    products_path: str,
    lines_paths: str | list[str],
    output_uri: str,
    k: int = 10,
) -> DataFrame:
    """The k products with the most units sold, from header CSV exports.

    Both exports are read as text. Line quantities are summed per product id
    before the join (the busiest product is folded map-side), the sums are
    joined to the catalogue, and ``orderBy`` + ``limit`` keeps the top k
    without a global sort. The result replaces ``output_uri`` as header CSV
    and is returned as read back from there, typed.
    """
    lines = read_csv_text(spark, lines_paths).select(
        F.col("product_id").try_cast("bigint").alias("product_id"),
        F.col("quantity").try_cast("bigint").alias("quantity"),
    )
    per_product = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("total_units_sold")
    )
    products = read_csv_text(spark, products_path).select(
        F.col("product_id").try_cast("bigint").alias("product_id"), "product_name"
    )
    ranked = (
        per_product.join(products, "product_id")
        .select("product_id", "product_name", "total_units_sold")
        .orderBy(F.col("total_units_sold").desc_nulls_last(), F.col("product_id").asc())
        .limit(k)
    )
    write_csv(ranked.coalesce(1), output_uri, mode="overwrite")
    return (
        read_csv_text(spark, output_uri)
        .select(
            F.col("product_id").cast("bigint").alias("product_id"),
            "product_name",
            F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        )
        .orderBy(F.col("total_units_sold").desc_nulls_last(), F.col("product_id").asc())
    )


def redact_to_parquet(
    spark: SparkSession,
    source_roots: str | list[str],
    output_uri: str,
    *,
    sep: str = ",",
    quote: str = '"',
    detections: str = "detected_entities",
    partition_keys: list[str] | None = None,
) -> DataFrame:
    """Publish a CSV export as Snappy Parquet with every phone number masked.

    Files are found at any depth under ``source_roots`` and read as text.
    Every text column is masked, and ``detections`` records per row which
    columns held numbers and how many. The output folder is replaced. The
    published table is returned as read back from the output.
    """
    from tessera.operators.privacy import redact
    from tessera.sources.sinks import write_parquet

    source = read_csv_text(spark, source_roots, sep=sep, quote=quote, recursive=True)
    write_parquet(redact(source, detections=detections), output_uri, partition_keys=partition_keys)
    return spark.read.parquet(output_uri)
