"""Prepare a text corpus for training: grade, clean, deduplicate, decontaminate and pack.

Each stage is a function of (session, documents, tables folder). Its result is
written as Parquet and read again as the next one's documents. All but the
last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontaminate import without_benchmark_copies
from tessera.llm.lines import without_repeated_lines
from tessera.llm.near_copies import without_near_copies
from tessera.llm.packing import pack_documents
from tessera.llm.quality import fit_grades, keep_high_grades, ratings_from_labels
from tessera.llm.scratch import Scratch
from tessera.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are unlikely to reach the top grade."""
    return keep_high_grades(docs, fit_grades(docs, ratings_from_labels(read_table(spark, base, "labels"))))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that loses all its text goes."""
    return without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_copies(docs, read_table(spark, base, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place what is left in training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("repeated lines", cut_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, base))
    return docs
