"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed


def linked_groups(keys: DataFrame, record: str, key_cols: list[str]) -> DataFrame:
    """One row per record with ``leader``, the smallest record it is linked with, itself included.

    ``keys`` has one row for each record and key it holds; records that share
    a key are linked. A key with a null links nothing. Records are merged under leaders: in each pass the
    leaders found under one key follow the smallest of them, and chains of
    leaders are halved until each points at its end. The number of passes
    grows with the logarithm of the longest chain of links, and no pass
    gathers the records of one key or group in one task.
    """
    leaders = keys.select(record, F.col(record).alias("leader")).distinct()
    # Under each key only the distinct leaders count, so a key shared by many records soon has few rows.
    held = checkpointed(keys.dropna(subset=key_cols).select(F.col(record).alias("leader"), *key_cols).distinct())
    while True:
        least = held.groupBy(*key_cols).agg(F.min("leader").alias("least"), F.max("leader").alias("most")).where("least < most").drop("most")
        moves = held.join(least, key_cols).where("least < leader").groupBy("leader").agg(F.min("least").alias("next"))
        moves = checkpointed(moves)
        if moves.isEmpty():
            return leaders
        moves = _to_the_end(moves)
        held = checkpointed(_follow(held, moves).distinct())
        leaders = checkpointed(_follow(leaders, moves))


def _follow(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """``rows`` with each leader replaced by the one it follows."""
    columns = [F.coalesce("next", "leader").alias("leader") if c == "leader" else F.col(c) for c in rows.columns]
    return rows.join(moves, "leader", "left").select(*columns)


def _to_the_end(moves: DataFrame) -> DataFrame:
    """Moves (leader, next) that lead to the end of their chain at once."""
    while True:
        onward = moves.select(F.col("leader").alias("next"), F.col("next").alias("after"))
        further = moves.join(onward, "next", "left").select("leader", F.coalesce("after", "next").alias("next"), F.col("after").isNotNull().alias("moved"))
        further = checkpointed(further)
        moves = further.drop("moved")
        if further.where("moved").isEmpty():
            return moves
