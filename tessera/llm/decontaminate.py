"""Find copies of benchmark items in training documents, also edited ones.

Runs of three words from the items are looked up in every document. Only rare
ones serve as seeds: of each four runs in a row, the one that the corpus has
least often, so every stretch of an item keeps a seed however common its
words are, and those that are hardly more frequent. An edited copy may lack the
rarest run, but then has others that are nearly as rare. Around a seed's hit the passage is cut out and aligned with the
item word by word (Smith-Waterman): a match counts 1, a changed, missing or
additional word -1. The best score over the item's number of words is 1 for a
whole copy and falls with each edit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.near_copies import row_key
from tessera.llm.scratch import Scratch
from tessera.llm.text_arrays import ngram_hashes, portions, text_bytes, word_hashes
from tessera.session import read_table

RUN = 3
SPACING = 4
# A run is a seed if it is at most this many times as frequent as the rarest of its stretch.
SIMILAR = 4
# Runs that one pass over the documents looks up; more take more passes.
RUNS_AT_ONCE = 4_000_000


def _runs(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Hashes of all runs of ``RUN`` words inside texts, their word numbers and texts; then words as in word_hashes."""
    words, begins, ends, first = word_hashes(*text_bytes(column))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(max(len(words) - RUN + 1, 0))
    at = at[owner[at] == owner[at + RUN - 1]] if len(at) else at
    return ngram_hashes(words, RUN)[at].view(np.int64), at, owner[at] if len(at) else at, words, first, begins, ends


def _item_runs(items: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hashes, at, owner, words, first, _, _ = _runs(batch.column("text"))
            sizes = np.diff(first)
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owner)), pa.array(sizes[owner]), pa.array(at - first[owner]), pa.array(hashes)], names=["item", "item_words", "place", "run"])

    return items.select("item", "text").mapInArrow(cut, "item long, item_words long, place long, run long")


def _count_in(docs: DataFrame, runs: np.ndarray) -> DataFrame:
    """How often the corpus has each of the sorted ``runs``: run, n. Each task sends one row per run it met."""
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in portions(batches):
            hashes = _runs(batch.column("text"))[0]
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            total += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[met]), pa.array(total[met])], names=["run", "n"])

    return docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _passages(docs: DataFrame, runs: np.ndarray, reach: np.ndarray) -> DataFrame:
    """Passages around the hits of seeds: doc_id, first_word, passage, runs. Those that overlap are one."""
    shared = docs.sparkSession.sparkContext.broadcast((runs, reach))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, far = shared.value
        for batch in portions(batches):
            hashes, at, owner, _, first, begins, ends = _runs(batch.column("text"))
            seed = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            hit = np.flatnonzero(wanted[seed] == hashes) if len(hashes) else np.zeros(0, dtype=np.int64)
            if not len(hit):
                continue
            seed, at, owner = seed[hit], at[hit], owner[hit]
            start = np.maximum(at - far[seed], first[owner])
            end = np.minimum(at + far[seed] + RUN, first[owner + 1])
            order = np.lexsort((start, owner))
            seed, start, end, owner = seed[order], start[order], end[order], owner[order]
            # Texts follow one another, so the furthest end so far also tells where a text's first passage begins.
            new = np.concatenate([[True], (start[1:] >= np.maximum.accumulate(end)[:-1]) | (owner[1:] != owner[:-1])])
            begin = np.flatnonzero(new)
            last = np.maximum.reduceat(end, begin)
            data, _ = text_bytes(batch.column("text"))
            texts = [data[begins[a] : ends[b - 1]].tobytes() for a, b in zip(start[begin], last)]
            lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(seed)).astype(np.int32)), pa.array(wanted[seed]))
            columns = [batch.column("doc_id").take(pa.array(owner[begin])), pa.array(start[begin] - first[owner[begin]]), pa.array(texts, pa.binary()).cast(pa.string()), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first_word", "passage", "runs"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return given.mapInArrow(find, "doc_id long, first_word long, passage string, runs array<long>")


def _codes(column: pa.Array, filler: int) -> np.ndarray:
    """Word hashes as one row per text, filled up with a value that no other text's filler equals."""
    words, _, _, first = word_hashes(*text_bytes(column))
    sizes = np.diff(first)
    table = np.full((len(sizes), max(int(sizes.max(initial=0)), 1)), filler, dtype=np.uint64)
    table[np.arange(table.shape[1]) < sizes[:, None]] = words
    return table


def alignment_scores(passages: pa.Array, items: pa.Array) -> np.ndarray:
    """Best local alignment of each passage with its item, in words."""
    p, q = _codes(passages, 0), _codes(items, 1)
    slope = np.arange(p.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(p), p.shape[1] + 1), dtype=np.int32)
    best = np.zeros(len(p), dtype=np.int32)
    for i in range(q.shape[1]):
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(p == q[:, i : i + 1], 1, -1))
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        best = np.maximum(best, row.max(axis=1))
    return best


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in portions(iter([whole]), "passage", 100_000):
            scores = alignment_scores(batch.column("passage"), batch.column("item_text")) / batch.column("item_words").to_numpy()
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "item_id", "first_word")), pa.array(scores)], names=["doc_id", "item_id", "first_word", "score"])


def benchmark_copies(docs: DataFrame, items: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents that hold a copy of a benchmark item: doc_id, item_id, score, first_word.

    One row is returned for each document and item, with the best score and
    the word number where that passage begins. Null and empty texts, and items
    of fewer than three words, match nothing. Rows that share a doc_id count
    as one document.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "benchmark-copies")
    items = scratch.save(items.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text")))
    runs = scratch.save(_item_runs(items))
    parts = -(-runs.count() // RUNS_AT_ONCE)
    if not parts:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, first_word long")

    def part(df: DataFrame, i: int) -> DataFrame:
        return df.where(F.pmod(F.xxhash64("run"), F.lit(parts)) == i)

    def sorted_runs(i: int) -> np.ndarray:
        return np.sort(part(runs, i).select("run").distinct().toPandas()["run"].to_numpy(dtype=np.int64))

    counts = None
    for i in range(parts):
        found = _count_in(docs, sorted_runs(i))
        counts = found if counts is None else counts.unionAll(found)
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, SPACING - 1)
    stretches = F.struct(F.min("n").over(ahead).alias("least"), F.collect_list(F.struct("n", "run")).over(ahead).alias("runs"))
    rare = F.filter("stretch.runs", lambda r: r["n"] <= SIMILAR * F.col("stretch.least"))
    stretched = runs.join(counts, "run").withColumn("stretch", stretches)
    seeds = scratch.save(stretched.select(F.explode(rare).alias("seed"), "item", "item_words").select("seed.run", "item", "item_words").distinct())
    passages = None
    for i in range(parts):
        own = part(seeds, i).groupBy("run").agg(F.max("item_words").alias("reach")).orderBy("run").toPandas()
        if len(own):
            found = _passages(docs, own["run"].to_numpy(dtype=np.int64), own["reach"].to_numpy(dtype=np.int64))
            passages = found if passages is None else passages.unionAll(found)
    if passages is None:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, first_word long")
    passages = scratch.save(passages.withColumn("passage_id", F.xxhash64("doc_id", "first_word", "passage")))
    meets = passages.select("passage_id", F.explode("runs").alias("run")).distinct().join(seeds, "run").select("passage_id", "item", "item_words").distinct()
    pairs = meets.join(passages.dropDuplicates(["passage_id"]), "passage_id").join(items.select("item", "item_id", F.col("text").alias("item_text")), "item")
    pairs = pairs.select("doc_id", F.col("item_id").cast("long").alias("item_id"), "first_word", "passage", "item_text", "item_words")
    scored = pairs.mapInArrow(_align, "doc_id long, item_id long, first_word long, score double").where(F.col("score") >= least_score)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", (-F.col("first_word")).alias("w"))).alias("b"))
    return best.select("doc_id", "item_id", "b.score", (-F.col("b.w")).alias("first_word"))


def without_benchmark_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no copy of an item, whatever their ids."""
    found = benchmark_copies(docs.select(row_key(docs).alias("doc_id"), "text"), items).select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(found, row_key(docs) == found["copy"], "left_anti")


def document_benchmark_copies(spark: SparkSession, base: str) -> DataFrame:
    """Copies of the benchmark's items in the documents of a tables folder."""
    return benchmark_copies(read_table(spark, base, "documents", ["doc_id", "text"]), read_table(spark, base, "benchmark"))
