"""Groups of near-equal embedding vectors, by random-hyperplane hashing.

A vector's code in a table has one bit for each of eight random planes: the
side on which it lies. Vectors with one code in any of twenty tables are
compared by exact cosine. For a cosine of 0.93 each bit agrees with
probability 0.88, so a pair misses all tables once in about 7,000 cases, and
less often the nearer it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.scratch import Scratch
from tessera.session import read_table

TABLES = 20
BITS = 8
# Rows of a table entry that are compared as one block.
BLOCK = 512


def _matrix(column: pa.Array, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        rows, codes = [], []
        for vector in batch.column("embedding").to_pylist():
            v = np.array(vector, dtype=np.float64)
            if len(v) not in planes:
                planes[len(v)] = np.random.default_rng(len(v)).standard_normal((len(v), TABLES * BITS))
            rows.append(v.tobytes())
            codes.append(np.packbits(v @ planes[len(v)] > 0).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), pa.array(rows, pa.binary()), pa.array(codes, pa.binary())], names=["node", "copies", "vector", "codes"])


def _compare(least: float):
    def block(rows: pa.Table) -> pa.RecordBatch | None:
        """Links first met in this entry: for each vector their number, copies counted, and its group's first vector."""
        table = rows.column("table")[0].as_py()
        v = _matrix(rows.column("vector").combine_chunks(), np.float64)
        codes = _matrix(rows.column("codes").combine_chunks(), np.uint8)
        node, copies, piece = (rows.column(c).to_numpy() for c in ("node", "copies", "piece"))
        norm = np.sqrt((v * v).sum(axis=1))
        linked = (v @ v.T) / (norm[:, None] * norm[None, :]) >= least
        np.fill_diagonal(linked, False)
        if rows.column("p")[0].as_py() != rows.column("q")[0].as_py():
            linked &= piece[:, None] != piece[None, :]
        for earlier in range(table):
            linked &= codes[:, None, earlier] != codes[None, :, earlier]
        if not linked.any():
            return None
        group = np.arange(len(v))
        while True:
            new = np.minimum(group, np.where(linked, group[None, :], len(v)).min(axis=1))
            if (new == group).all():
                break
            group = new
        hit = linked.any(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(node[hit]), pa.array((linked @ copies)[hit]), pa.array(node[group[hit]])], names=["a", "links", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            entry = batch.column("entry").to_numpy()
            starts = [0, *(np.flatnonzero(entry[1:] != entry[:-1]) + 1).tolist(), len(entry)]
            for a, b in zip(starts[:-1], starts[1:]):
                if held and entry[a] != last:
                    if sum(h.num_rows for h in held) > 1 and (found := block(pa.Table.from_batches(held))) is not None:
                        yield found
                    held = []
                held.append(batch.slice(a, b - a))
                last = entry[a]
        if sum(h.num_rows for h in held) > 1 and (found := block(pa.Table.from_batches(held))) is not None:
            yield found

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label with a cosine of at least ``least``: vec_id, n_links, component_id, kept.

    One row per row of ``vectors`` (vec_id, embedding, label). ``n_links``
    counts other rows linked directly, ``component_id`` is the smallest vec_id
    that links reach. Rows with a null label or vector, a vector of zeros, or
    null or non-finite components link with nothing. Equal vectors are one
    node with a number of copies. A crowded table entry is cut into pieces,
    and every pair of pieces is a block of its own.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    node = F.when(F.col("label").isNotNull() & F.coalesce(fit, F.lit(False)), F.xxhash64("label", "embedding"))
    rows = scratch.save(given.withColumn("node", node))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("embedding").alias("embedding"), F.first("label").alias("label"), F.count(F.lit(1)).alias("copies"))
    coded = nodes.select("node", "copies", "embedding").mapInArrow(_encode, "node long, copies long, vector binary, codes binary")
    coded = scratch.save(coded.join(nodes.select("node", "label", F.size("embedding").alias("size")), "node"))
    code = F.substring("codes", F.col("table") + 1, F.lit(1))
    entries = coded.withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1)))).withColumn("bucket", F.xxhash64("label", "size", "table", code))
    crowds = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("pieces"))
    placed = entries.join(crowds, "bucket").withColumn("piece", F.pmod(F.xxhash64("node", F.lit(1)), "pieces").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    placed = placed.withColumns({"p": F.least("piece", "other"), "q": F.greatest("piece", "other")}).withColumn("entry", F.xxhash64("bucket", "p", "q"))
    blocks = placed.select("entry", "table", "p", "q", "piece", "node", "copies", "vector", "codes").repartition("entry").sortWithinPartitions("entry")
    found = scratch.save(blocks.mapInArrow(_compare(least), "a long, links long, b long"))
    groups = connected_components(found.select("a", "b"), scratch)
    degrees = found.groupBy("a").agg(F.sum("links").alias("links"))
    nodes = nodes.select("node", "copies").join(degrees, F.col("node") == F.col("a"), "left").join(groups.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
    nodes = nodes.select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("root"))
    linked = rows.select("vec_id", "node").join(nodes, "node", "left")
    names = linked.where("root IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("least_id"))
    named = linked.join(names, "root", "left")
    component = F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("least_id"))
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy groups of every vector in a tables folder."""
    return near_vectors(read_table(spark, base, "embeddings"))
