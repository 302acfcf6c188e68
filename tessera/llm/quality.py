"""Grade documents by a model fitted on rated ones, and keep those likely to reach the top grade.

The model is an ordinal regression with cumulative logits. All grades share
one weight per text feature; rising thresholds cut the score into grades:

    P(grade > k) = sigmoid(score - threshold[k])

Features are hashed runs of five bytes of the lower-cased text, and the number
of words that repeat the word before. They see word parts, punctuation habits,
inflected words and stuttering alike, in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import LOWER, portions, text_bytes, word_hashes
from tessera.session import read_table

BITS = 18
RUN = 5
REPEATS = 1 << BITS  # the feature after those of the runs


@dataclass
class GradeModel:
    """Weights by feature, and thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _features(data: np.ndarray) -> np.ndarray:
    """Feature number of the run of ``RUN`` bytes from each position on."""
    count = len(data) - RUN + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint32)
    low = LOWER[data].astype(np.uint32)
    h = low[:count].copy()
    for i in range(1, RUN):
        h *= np.uint32(0x01000193)
        h ^= low[i : i + count]
    h *= np.uint32(0x9E3779B1)
    return h >> np.uint32(32 - BITS)


def _repeats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many words of each text equal the word before."""
    words, _, _, first = word_hashes(data, offsets)
    same = np.zeros(len(words) + 1, dtype=np.int64)
    same[1:-1] = np.cumsum(words[1:] == words[:-1])
    same[-1] = same[-2] if len(words) else 0
    return np.maximum(same[np.maximum(first[1:] - 1, first[:-1])] - same[first[:-1]], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def _scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of a text's features, over the root of their number."""
    data, offsets = text_bytes(column)
    sums = np.concatenate([[0.0], np.cumsum(weights[_features(data)], dtype=np.float64)])
    counts = np.maximum(offsets[1:] - offsets[:-1] - RUN + 1, 0)
    first = np.minimum(offsets[:-1], len(sums) - 1)
    total = sums[np.minimum(first + counts, len(sums) - 1)] - sums[first]
    return (total + weights[REPEATS] * _repeats(data, offsets)) / np.sqrt(np.maximum(counts, 1))


def _fit(data: np.ndarray, offsets: np.ndarray, grades: np.ndarray, top: int, epochs: int, rate: float, decay: float) -> GradeModel:
    """Maximum likelihood by small steps over shuffled rows, with a step size per weight.

    Features are worked out anew in each step, as they take many times the
    memory of the texts.
    """
    texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    repeats = np.array([_repeats(text, np.array([0, len(text)]))[0] for text in texts])
    scale = 1 / np.sqrt(np.maximum(np.diff(offsets) - RUN + 1, 1))
    weights, seen = np.zeros(REPEATS + 1), np.full(REPEATS + 1, 1e-6)
    share = np.array([(np.sum(grades > k) + 1) / (len(grades) + 2) for k in range(top)])
    thresholds = np.sort(-np.log(share / (1 - share)))
    thresholds += np.arange(top) * 1e-3
    order = np.random.default_rng(7)
    for epoch in range(epochs):
        for part in np.array_split(order.permutation(len(texts)), max(1, len(texts) // 32)):
            runs = [_features(texts[i]) for i in part]
            ids = np.concatenate([*runs, np.full(len(part), REPEATS)]).astype(np.int64)
            owner = np.concatenate([np.repeat(np.arange(len(part)), [len(r) for r in runs]), np.arange(len(part))])
            values = scale[part][owner]
            values[-len(part) :] *= repeats[part]
            score = np.bincount(owner, weights[ids] * values, len(part))
            y = grades[part]
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            below, upto = _sigmoid(edges[y] - score), _sigmoid(edges[y + 1] - score)
            slope = below + upto - 1
            chance = np.maximum(upto - below, 1e-9)
            used = np.flatnonzero(np.bincount(ids))
            step = np.bincount(ids, slope[owner] * values)[used] / len(part) - decay * weights[used]
            seen[used] += step**2
            weights[used] += rate * step / np.sqrt(seen[used])
            up, down = upto * (1 - upto) / chance, below * (1 - below) / chance
            move = np.array([up[y == k].sum() - down[y == k + 1].sum() for k in range(top)]) / len(part)
            thresholds = np.maximum.accumulate(thresholds + 0.1 / (1 + epoch) * np.clip(move, -1, 1))
    return GradeModel(weights.astype(np.float32), thresholds)


def fit_grades(
    docs: DataFrame, ratings: DataFrame, top: int = 2, rows: int = 12_000, longest: int = 50_000, epochs: int = 6, rate: float = 1.0, decay: float = 1e-5
) -> GradeModel | None:
    """Fit a model on rated documents; None if no rated document is found.

    ``docs`` has doc_id and text, ``ratings`` has doc_id and grade (0 to
    ``top``). At most ``rows`` ratings are used, those whose id has the
    smallest hash, so the choice is the same in each run. Ratings without an
    id or grade are left out, and so are texts of more than ``longest`` bytes.
    Fitting takes place in one task on that bounded sample.
    """
    chosen = (
        ratings.select("doc_id", F.col("grade").cast("int").alias("grade"))
        .where(F.col("doc_id").isNotNull() & F.col("grade").between(0, top))
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    # At most ``rows`` pairs of numbers, so the broadcast is bounded.
    short = docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest)
    sample = short.join(F.broadcast(chosen), "doc_id").select("text", "grade")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("grade", pa.int32())]))
        if len(rows):
            model = _fit(*text_bytes(rows.column("text")), rows.column("grade").to_numpy(), top, epochs, rate, decay)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.thresholds.tolist()])], names=["weights", "thresholds"])

    # Sorted, so that the model doesn't depend on how the documents are partitioned.
    found = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "grade").mapInArrow(fit, "weights binary, thresholds array<double>").collect()
    if not found:
        return None
    return GradeModel(np.frombuffer(found[0]["weights"], dtype=np.float32), np.array(found[0]["thresholds"]))


def grade_documents(docs: DataFrame, model: GradeModel | None) -> DataFrame:
    """Expected grade and chance of the top grade for each row: doc_id, expected_grade, top_chance.

    Whole texts are read. A null or empty text has no features, so it gets
    what the thresholds alone say. Without a model both figures are null.
    """
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("top_chance"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in portions(batches):
            tails = _sigmoid(_scores(batch.column("text"), m.weights)[:, None] - m.thresholds[None, :])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], names=["doc_id", "expected_grade", "top_chance"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, expected_grade double, top_chance double")


def keep_high_grades(docs: DataFrame, model: GradeModel | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose chance of the top grade is at least ``least``.

    Without a model every row stays.
    """
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in portions(batches):
            chance = _sigmoid(_scores(batch.column("text"), m.weights) - m.thresholds[-1])
            yield batch.filter(pa.array(chance >= least))

    return docs.mapInArrow(choose, docs.schema)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades 0 to 2: one point for good writing and one for the absence of abuse; a null label counts as no point lost."""
    good, abusive = F.coalesce(F.col("quality"), F.lit(1)), F.coalesce(F.col("toxic"), F.lit(0))
    known = F.col("quality").isNotNull() | F.col("toxic").isNotNull()
    return labels.where(known).select("doc_id", (good + 1 - abusive).alias("grade"))


def document_grades(spark: SparkSession, base: str) -> DataFrame:
    """Grade every document of a tables folder: doc_id, expected_grade, top_chance, kept.

    ``kept`` is true where the top grade is at least as likely as not, or
    where no document is rated.
    """
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    model = fit_grades(docs, ratings_from_labels(read_table(spark, base, "labels")))
    return grade_documents(docs, model).withColumn("kept", F.coalesce(F.col("top_chance") >= 0.5, F.lit(True)))
