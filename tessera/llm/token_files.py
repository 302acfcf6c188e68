"""Token ids in compressed files that give any document back without decoding the rest.

Documents are sorted by id and cut into blocks. In each block the most
frequent pairs of neighbouring ids are replaced by new symbols, again and
again (Re-Pair grammar compression). A block stores its rules, the number of
ids each rule stands for, and the sequence that is left. Sums over those
numbers lead from a token position to its symbol.

Files are Parquet with one row per block: ``shard``, ``block``, ``doc_ids``,
``sizes`` (ids per document), ``rules`` (pairs of symbols), ``spans`` (ids
per rule) and ``symbols``; the last three are little-endian unsigned 32-bit
integers. Symbol ``FIRST_RULE + i`` stands for rule i.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.llm.text_arrays import portions
from tessera.llm.tokens import share_tokenizer, word_encoder
from tessera.session import read_table

FIRST_RULE = 1 << 20
# Size of the table in which pairs are looked up.
SLOTS = 1 << 16
BLOCK = "shard int, block int, doc_ids array<long>, sizes array<long>, rules binary, spans binary, symbols binary"


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).view(np.int64)


def compress(ids: np.ndarray, passes: int = 5, pairs: int = 4096, least: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules, ids per rule and remaining symbols.

    Each pass replaces the ``pairs`` most frequent pairs that occur at least
    ``least`` times; it ends early when there is none.
    """
    symbols = ids.astype(np.uint64)
    rules, spans = np.zeros((0, 2), dtype=np.uint32), np.zeros(0, dtype=np.uint32)
    for _ in range(passes):
        keys = symbols[:-1] << np.uint64(32) | symbols[1:]
        ordered = np.sort(keys)
        begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
        counts = np.diff(begins, append=len(ordered))
        often = np.flatnonzero(counts >= least)
        top = often[np.argsort(-counts[often], kind="stable")[:pairs]]
        found = ordered[begins[np.sort(top)]]
        if not len(found):
            break
        # A small table tells nearly all pairs apart; where two share a slot, the pair is searched for.
        place = np.full(SLOTS, -1, dtype=np.int32)
        place[_slots(found)] = np.arange(len(found))
        rule = place[_slots(keys)]
        at = np.flatnonzero(rule >= 0)
        rule, keys = rule[at], keys[at]
        shared = np.flatnonzero(found[rule] != keys)
        rule[shared] = np.minimum(np.searchsorted(found, keys[shared]), len(found) - 1)
        hit = found[rule] == keys
        at, rule = at[hit], rule[hit]
        # Of hits that overlap in a row, every second one is replaced.
        begins = np.concatenate([[True], at[1:] != at[:-1] + 1])
        odd = (at - at[begins][np.cumsum(begins) - 1]) % 2 == 1
        at, rule = at[~odd], rule[~odd]
        symbols[at] = np.uint64(FIRST_RULE + len(rules)) + rule.astype(np.uint64)
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        new = np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        spans = np.concatenate([spans, _spans(new, spans).sum(axis=1, dtype=np.uint32)])
        rules = np.concatenate([rules, new])
    return rules, spans, symbols.astype(np.uint32)


def _spans(symbols: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    table = np.append(spans, 1).astype(np.int64)
    return table[np.where(symbols >= FIRST_RULE, symbols.astype(np.int64) - FIRST_RULE, len(spans))]


def expand(rules: np.ndarray, spans: np.ndarray, symbols: np.ndarray, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from position ``start`` to ``end``; only the symbols that cover them are expanded."""
    sums = np.concatenate([[0], np.cumsum(_spans(symbols, spans))])
    end = int(sums[-1]) if end is None else end
    if end <= start:
        return np.zeros(0, dtype=np.uint32)
    first, last = np.searchsorted(sums, start, "right") - 1, np.searchsorted(sums, end, "left")
    part = symbols[first:last]
    if len(part) > len(rules):
        # Each rule is expanded once and copied to its places; after the rules, plain ids stand for themselves.
        plain = part < FIRST_RULE
        source = np.concatenate([_expand_all(rules, np.arange(len(rules), dtype=np.uint32) + np.uint32(FIRST_RULE)), part[plain]])
        begins = np.cumsum(np.append(0, spans), dtype=np.int64)
        at = np.empty(len(part), dtype=np.int64)
        at[plain] = begins[-1] + np.arange(np.count_nonzero(plain))
        at[~plain] = begins[part[~plain] - FIRST_RULE]
        own = sums[first : last + 1] - sums[first]
        ids = source[np.arange(own[-1]) + np.repeat(at - own[:-1], np.diff(own))]
    else:
        ids = _expand_all(rules, part)
    return ids[start - sums[first] : end - sums[first]]


def _expand_all(rules: np.ndarray, part: np.ndarray) -> np.ndarray:
    while (composed := part >= FIRST_RULE).any():
        room = np.concatenate([[0], np.cumsum(1 + composed)])
        wider = np.empty(room[-1], dtype=np.uint32)
        wider[room[:-1]] = part
        two = rules[part[composed] - FIRST_RULE]
        wider[room[:-1][composed]], wider[room[:-1][composed] + 1] = two[:, 0], two[:, 1]
        part = wider
    return part


def write_token_files(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None) -> None:
    """Encode all documents, with ``end_id`` behind each, and write them in ascending doc_id order.

    Null ids come first. Each partition is a shard, and its blocks hold about
    four million characters, or one longer document.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = word_encoder(shared.value), 0
        for batch in portions(batches, most_bytes=4_000_000):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            rules, spans, symbols = compress(ids)
            sizes = (np.diff(offsets) + 1).tolist()
            binary = [pa.array([x.astype("<u4").tobytes()]) for x in (rules, spans, symbols)]
            lists = [pa.array([x], pa.list_(pa.int64())) for x in (batch.column("doc_id").to_pylist(), sizes)]
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *lists, *binary], names=["block", "doc_ids", "sizes", "rules", "spans", "symbols"])
            block += 1

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(encode, BLOCK.removeprefix("shard int, "))
    blocks.select(F.spark_partition_id().alias("shard"), "*").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    files = spark.read.schema(BLOCK).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, spans, symbols = (np.frombuffer(row[c], dtype="<u4") for c in ("rules", "spans", "symbols"))
                ids = expand(rules.reshape(-1, 2), spans, symbols)
                ends = np.cumsum([0, *row["sizes"]])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
                count = len(sums)
                columns = [pa.array([row["shard"]] * count, pa.int32()), pa.array([row["block"]] * count, pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1]), pa.array(row["sizes"], pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "block", "doc_id", "own_start", "n_tokens", "ids_crc32"])

    decoded = files.mapInArrow(decode, "shard int, block int, doc_id long, own_start long, n_tokens long, ids_crc32 long")
    sizes = files.select("shard", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    until = (Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))  # one row per file
    shards = shards.select("shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(*until)), F.lit(0)).alias("earlier"))
    blocks = sizes.select("shard", "block", F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("block").rowsBetween(*until)), F.lit(0)).alias("before"))
    starts = blocks.join(shards, "shard")
    return decoded.join(starts, ["shard", "block"]).select("doc_id", (F.col("earlier") + F.col("before") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32")


def documents_in_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write every document of a tables folder to token files in the shared folder, and list what they hold."""
    path = f"{Scratch(spark, 'token-files').path}/files"
    write_token_files(read_table(spark, base, "documents", ["doc_id", "text"]), path)
    return read_token_files(spark, path)
