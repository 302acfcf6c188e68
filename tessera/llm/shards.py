"""Divide a corpus into contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.session import read_table


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Shard and place of each document: doc_id, size, text_crc32, shard, slot.

    Documents are in doc_id order (null first), and a shard is a stretch of
    that order. ``size`` is the text's UTF-8 bytes plus ``overhead``; a null
    text has none of its own. The running sum of sizes is the sum of all
    earlier partitions and of the rows before it in its own, so no task sees
    more than its partition. A document goes to the shard in whose equal share
    of the total its middle lies. ``slot`` counts from 0 within the shard.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    # Saved, because ranges are drawn from samples: the sums must see the partitions that the rows are in.
    rows = scratch.save(rows.repartitionByRange("doc_id", "text_crc32").withColumn("part", F.spark_partition_id()))
    parts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    total = rows.agg(F.sum("size").alias("total"))
    own = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition and one row in all: bounded by the layout, not by the data.
    summed = rows.withColumns({"bytes_own": F.sum("size").over(own), "rows_own": F.count(F.lit(1)).over(own)})
    summed = summed.join(F.broadcast(sums), "part").join(F.broadcast(total))
    middle = 2 * (F.col("bytes_before") + F.col("bytes_own")) - F.col("size")
    shard = F.least(F.floor(middle / (2 * F.col("total")) * shards), F.lit(shards - 1)).cast("int")
    placed = scratch.save(summed.select("doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("rows_before") + F.col("rows_own")).alias("number")))
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Forty shards of a tables folder's documents, with the law they follow: sizes nearly equal."""
    placed = assign_shards(read_table(spark, base, "documents", ["doc_id", "text"]))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
