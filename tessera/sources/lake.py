"""Lake tables declared over existing files, and their partitions.

A table is declared over a location that already holds data; declaring it
again is a no-op. Partition folders become visible only when registered,
either all at once by discovery or one by one at explicit locations. Queries
against such a table prune partitions by the partition column before any
file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import LISTING_CONF, session_conf


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}{where}")


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a database and its tables; files of external tables stay."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote_ident(name)} CASCADE")


def declare_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str,
    *,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Declare an external table over ``location`` if it does not exist yet.

    ``schema`` lists the table's columns, partition columns included. For
    delimited text it may name only the leading fields of each line; the
    remaining fields are ignored.
    """
    parts = f" PARTITIONED BY ({', '.join(quote_ident(p) for p in partition_by)})" if partition_by else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    with session_conf(spark, LISTING_CONF):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl(schema)}) USING {fmt}{opts}{parts} LOCATION '{location}'"
        )


def discover_partitions(spark: SparkSession, table: str) -> None:
    """Register every partition folder found under the table's location."""
    spark.sql(f"MSCK REPAIR TABLE {table}")


def register_partition(spark: SparkSession, table: str, spec: dict[str, object], location: str) -> None:
    """Register one partition at an explicit folder; registering it again changes nothing."""
    values = ", ".join(
        f"{quote_ident(k)}={v!r}" if isinstance(v, str) else f"{quote_ident(k)}={v}" for k, v in spec.items()
    )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({values}) LOCATION '{location}'")


def partition_count(spark: SparkSession, table: str) -> int:
    return spark.sql(f"SHOW PARTITIONS {table}").count()


def table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
