"""Accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.linking import linked_groups
from tessera.session import read_table


def group_duplicate_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Every account with the leading code and size of its customer's group.

    Accounts of one country belong to one customer if they share a company
    name or a contact name, directly or through other accounts. Names are
    compared in lower case without outer spaces; an empty one links nothing.
    The smallest code leads the group.
    """
    accounts = read_table(spark, base, "accounts", ["customer_code", "country", "company_name", "contact_name"])
    names = F.array(*[F.struct(F.lit(c).alias("kind"), F.lower(F.trim(c)).alias("name")) for c in ("company_name", "contact_name")])
    keys = accounts.select("customer_code", "country", F.inline(names)).withColumn("name", F.nullif("name", F.lit("")))
    leaders = linked_groups(keys, "customer_code", ["country", "kind", "name"])
    sizes = leaders.groupBy("leader").agg(F.count(F.lit(1)).alias("accounts"))
    return leaders.join(sizes, "leader").select("customer_code", F.col("leader").alias("leading_code"), "accounts")
