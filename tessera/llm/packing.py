"""Pack tokenised documents into training sequences with as little padding as can be.

Linear grouping: lengths above an eighth of a sequence are sorted and cut
into groups of equal size, and each group counts as its longest member. Few
sizes are left, so the fullest combinations of them can be searched. Then
actual documents take the places of their groups, and the short ones fill
what is free, each where the least room stays.

All documents of one length are alike to the planner. It works on the number
of pieces of each length, at most as many figures as a sequence has tokens,
and its plan is a table of runs: "pieces m to n of this length go to
sequences s and following, at this offset". Spark numbers the pieces of each
length and joins them with the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.llm.text_arrays import portions
from tessera.llm.tokens import share_tokenizer, word_encoder
from tessera.session import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _fullest(sizes: list[int], left: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of sizes with the largest sum within ``capacity`` that holds the largest size left."""
    largest = max(s for s in sizes if left[s])
    bound = capacity - largest
    mask, reach, steps = (1 << (bound + 1)) - 1, 1, []
    for s in sizes:
        most = min(left[s] - (s == largest), bound // s)
        if most > 0:
            steps.append((s, most, reach))
            for _ in range(most):
                reach |= (reach << s) & mask
    chosen, at = defaultdict(int, {largest: 1}), reach.bit_length() - 1
    for s, most, before in reversed(steps):
        used = next(n for n in range(most + 1) if at >= n * s and before >> (at - n * s) & 1)
        at -= used * s
        if used:
            chosen[s] += used
    return chosen


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 512) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first piece, end piece, first sequence, offset) that place ``counts[length]`` pieces of each length."""
    placed: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, number: int, sequence: int, offset: int) -> None:
        runs.append((length, placed[length], placed[length] + number, sequence, offset))
        placed[length] += number

    large = sorted((x for x in counts if x > capacity // 8 and counts[x]), reverse=True)
    each = max(1, -(-sum(counts[x] for x in large) // groups))
    members: dict[int, list[list[int]]] = {}
    room, size = 0, 0
    for length in large:
        number = counts[length]
        while number:
            if not room:
                room, size = each, length
            taken = min(room, number)
            members.setdefault(size, []).append([length, taken])
            room, number = room - taken, number - taken
    left = {size: sum(n for _, n in m) for size, m in members.items()}
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    while any(left.values()):
        sizes = [s for s in left if left[s]]
        chosen = _fullest(sizes, left, capacity)
        times = min(left[s] // n for s, n in chosen.items())
        places = [s for s, n in chosen.items() for _ in range(n)]
        for s, n in chosen.items():
            left[s] -= n * times
        # Documents replace their groups; a stretch of sequences ends where any place changes to another length.
        queues = []
        for s in places:
            queue, need = [], times
            while need:
                length, number = members[s][0]
                taken = min(number, need)
                queue.append([length, taken])
                need -= taken
                members[s][0][1] -= taken
                if not members[s][0][1]:
                    members[s].pop(0)
            queues.append(queue)
        while times:
            stretch, offset = min(q[0][1] for q in queues), 0
            for q in queues:
                put(q[0][0], stretch, sequences, offset)
                offset += q[0][0]
                q[0][1] -= stretch
                if not q[0][1]:
                    q.pop(0)
            free[capacity - offset].append((sequences, stretch))
            sequences, times = sequences + stretch, times - stretch
    for length in sorted((x for x in counts if x <= capacity // 8), reverse=True):
        number = counts[length]
        while number:
            room = min((r for r in free if r >= length and free[r]), default=None)
            if room is None:
                room, opened = capacity, -(-number // (capacity // length))
                free[room].append((sequences, opened))
                sequences += opened
            first, stretch = free[room].pop()
            taken = min(stretch, number)
            put(length, taken, first, capacity - room)
            free[room - length].append((first, taken))
            if stretch > taken:
                free[room].append((first + taken, stretch - taken))
            number -= taken
    return runs


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each document with ``end_id`` behind them, cut into pieces of ``capacity``; the first may be shorter."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in portions(batches):
            ids, offsets = encoder.encode(batch.column("text"))
            rows: list[tuple] = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                own = np.append(ids[a:b], end_id).astype("<u4")
                first = (len(own) - 1) % capacity + 1
                starts = [0, *range(first, len(own), capacity)]
                for piece, (x, y) in enumerate(zip(starts, [*starts[1:], len(own)])):
                    rows.append((doc, piece, x, y - x, zlib.crc32(own[x:y].tobytes())))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. A null text counts as empty and is its end id alone.
    Rows that repeat a doc_id are packed like any other.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    pieces = scratch.save(token_pieces(docs, capacity, end_id, tokenizer).withColumn("part", F.spark_partition_id()))
    slices = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in slices.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows
    runs = spark.createDataFrame(plan_packing(counts, capacity), "length long, first long, end long, sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("own", F.row_number().over(own) - 1).join(before, ["length", "part"])
    numbered = numbered.withColumn("number", F.col("own") + F.col("before"))
    # The plan's size depends on the capacity, not on the number of documents.
    placed = numbered.join(F.broadcast(runs.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def documents_packed(spark: SparkSession, base: str) -> DataFrame:
    """Training sequences of 1024 tokens from every document of a tables folder."""
    return pack_documents(read_table(spark, base, "documents", ["doc_id", "text"]))
