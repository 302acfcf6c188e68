"""CSV round trips, manifests and typing by column name."""

import os

import pytest
from pyspark.sql import types as T

from tessera.session import fresh_database
from tessera.sources.items_json import read_put_documents
from tessera.sources.lake import create_database, declare_table

# Made-up company rows with awkward text for the test.
ROWS = [
    ("1", "Alfa, Ltd", '  say "hi"  ', None, "00123"),
    ("2", "", "Çà et là", "x", "0"),
    ("3", "trailing  ", "multi\nline", "", None),
    ("4", "literal \\n and \\x", "C:\\path", "a,b", '""'),
]
SCHEMA = "id string, name string, note string, extra string, code string"


@pytest.fixture()
def many_folders(spark, scratch):
    """Forty folders with a file each."""
    spark.range(40).selectExpr("id AS batch_id", "'{}' AS value").repartition(4).write.partitionBy("batch_id").text(f"{scratch}/many")
    return f"{scratch}/many"


def _jobs_started(spark, name, run):
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_a_table_is_declared_without_tasks(spark, many_folders):
    database = fresh_database(spark, "listing")
    create_database(spark, database)
    schema = T.StructType([T.StructField("value", T.StringType())])
    declare = lambda: declare_table(spark, f"{database}.many", schema, many_folders, fmt="text", options={"recursiveFileLookup": "true"})
    assert _jobs_started(spark, database, declare) == 0
    assert spark.table(f"{database}.many").count() == 40


def test_put_documents_are_listed_without_tasks(spark, scratch, many_folders):
    found = []
    assert _jobs_started(spark, f"{scratch}-puts", lambda: found.extend(read_put_documents(spark, many_folders))) == 0
    assert found[0].count() == 0
