"""Groups of near copies among documents, by MinHash with combined tables.

Two documents are linked when their sets of five-word shingles overlap by at
least 75 percent (shared shingles over all shingles of both). Candidates come
from hash tables. Each document has two small collections of partial keys,
and every pair of one key from either collection is the key of one table. So
14 + 14 partial keys of three MinHashes each give 196 tables of six; separate
tables would need 14 times the MinHashes. A pair that overlaps by exactly 75
percent shares no table entry in one of 1,070 cases, a closer one more rarely.
Every candidate link is then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.scratch import Scratch
from tessera.llm.text_arrays import mix, ngram_hashes, portions, text_bytes, word_hashes
from tessera.session import read_table

SHINGLE = 5
HALVES = 14
HASHES = 3
# Members of a table entry that are also compared with the one before.
EARLY = 8

_rng = np.random.default_rng(1997)
_XOR = _rng.integers(0, 2**63, 2 * HALVES * HASHES, dtype=np.uint64)
_ODD = _rng.integers(0, 2**63, 2 * HALVES * HASHES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles.

    A text with fewer than five words has one shingle, the whole sequence; a
    text without words has none.
    """
    words, _, _, first = word_hashes(*text_bytes(column))
    runs = ngram_hashes(words, SHINGLE)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(runs[a : b - SHINGLE + 1]))
        else:
            sets.append(ngram_hashes(words[a:b], b - a) if b > a else runs[:0])
    return sets


def _partial_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, its 2 * HALVES partial keys."""
    every = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.stack([np.minimum.reduceat((every ^ x) * m, starts) for x, m in zip(_XOR, _ODD)], axis=1)
    keys = np.zeros((len(sets), 2 * HALVES), dtype=np.uint64)
    for i in range(HASHES):
        keys = mix(keys + least[:, i::HASHES] + np.arange(2 * HALVES, dtype=np.uint64))
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        filled = [s for s in sets if len(s)]
        owner = np.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets], dtype=np.int64)
        keys = _partial_keys(filled) if filled else np.zeros((0, 2 * HALVES), dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes > 0)]).astype(np.int32) * HALVES
        # Half the bits do for the second collection: they only tell apart texts that agree in the first.
        halves = [pa.ListArray.from_arrays(pa.array(ends), pa.array(part.reshape(-1))) for part in (keys[:, :HALVES].copy(), keys[:, HALVES:].astype(np.int32))]
        columns = [batch.column("doc_id"), batch.column("row"), pa.array(sizes), pa.array(owner), *halves]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "n_shingles", "set_id", "left", "right"])


def _sets_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())], names=["set_id", "shingles"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links within table entries: each member with the entry's first, early ones also with the one before.

    Rows come sorted by their partial key ``half`` of the first collection.
    The table keys are made here, so one row is shuffled for ``HALVES`` tables. Only
    the first and last ``half`` of a batch can go on in another one; the first
    members of their entries are also given, with their key instead of a partner.
    Links are ``partial`` where not all members of the entry have been paired.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        half, node = (batch.column(c).to_numpy() for c in ("half", "set_id"))
        other = batch.column("right").flatten().to_numpy().reshape(-1, HALVES)
        key = mix(half.view(np.uint64)[:, None] + mix(other.astype(np.uint64) + np.arange(HALVES, dtype=np.uint64))).reshape(-1).view(np.int64)
        node, edge = np.repeat(node, HALVES), np.repeat((half == half[0]) | (half == half[-1]), HALVES)
        order = np.lexsort((node, key))
        key, node, edge = key[order], node[order], edge[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        begins = np.flatnonzero(new)
        start = begins[np.cumsum(new) - 1]
        inside = np.flatnonzero(~new)
        head = node[start[inside]]
        early = (inside - start[inside] < EARLY) & (node[inside - 1] != head)
        before, ends = inside[early], begins[edge[begins]]
        a = np.concatenate([head, node[before - 1], node[ends]])
        at = np.concatenate([inside, before, ends])
        single = np.arange(len(at)) >= len(at) - len(ends)
        sizes = np.diff(begins, append=len(key))
        # Up to three members have all been paired.
        partial = edge | np.repeat(sizes > 3, sizes)
        columns = [pa.array(key[at], mask=~single), pa.array(a, mask=single), pa.array(node[at]), pa.array(partial[at])]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "a", "b", "partial"])


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set, with the size of the set."""
    for batch in batches:
        for node, group, held in zip(batch.column("set_id"), batch.column("c"), batch.column("shingles")):
            own = np.frombuffer(held.as_buffer(), np.int64)
            same = [pa.array(np.full(len(own), x, dtype=np.int64)) for x in (node.as_py(), group.as_py(), len(own))]
            yield pa.RecordBatch.from_arrays([*same, pa.array(own)], names=["set_id", "c", "n", "shingle"])


def _pairs_between_groups(members: DataFrame, least_percent: int) -> DataFrame:
    """Every pair of sets (set_id, c, shingles) of different groups ``c`` that can reach ``least_percent``: a, b.

    The shingles of each set are ranked, rare ones first. The first shingle
    that two similar sets share stands early in both, and what follows it
    must be long enough for the rest of the overlap. That depends on sizes and
    ranks alone, so these are tested first, then groups, then sets: texts made
    from one template cost no more than their number while none is similar.
    """
    shingles = members.mapInArrow(_single_shingles, "set_id long, c long, n long, shingle long")
    often = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy(F.coalesce("times", F.lit(1)), "shingle"))
    ranked = shingles.join(often, "shingle", "left").withColumn("rank", rank)
    early = ranked.where(F.col("times").isNotNull() & (100 * (F.col("rank") - 1) <= (100 - least_percent) * F.col("n")))
    early = early.select("shingle", "c", "n", "rank", "set_id")
    spots = early.select("shingle", "n", "rank").distinct()
    most = F.least(F.col("na") - F.col("ra"), F.col("nb") - F.col("rb")) + 1
    near = spots.toDF("shingle", "na", "ra").join(spots.toDF("shingle", "nb", "rb"), "shingle")
    near = near.where((100 + least_percent) * most >= least_percent * (F.col("na") + F.col("nb")))
    groups = early.drop("set_id").distinct()
    near = near.join(groups.toDF("shingle", "ca", "na", "ra"), ["shingle", "na", "ra"])
    near = near.join(groups.toDF("shingle", "cb", "nb", "rb"), ["shingle", "nb", "rb"]).where("ca < cb")
    pairs = near.join(early.toDF("shingle", "ca", "na", "ra", "a"), ["shingle", "ca", "na", "ra"])
    pairs = pairs.join(early.toDF("shingle", "cb", "nb", "rb", "b"), ["shingle", "cb", "nb", "rb"])
    return pairs.select("a", "b").distinct()


def _unsettled(met: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets of all groups that met another group in a table entry, with their group: set_id, c.

    The links ``met`` (a, b) connect all members of an entry. So if it holds
    several groups, each of them has a link to another one, and the members of
    the entry need not be listed.
    """
    placed = sets.join(groups, sets.set_id == groups.node, "left").select("set_id", F.coalesce("component", "set_id").alias("c"))
    sides = met.join(placed.toDF("a", "ca"), "a").join(placed.toDF("b", "cb"), "b").where("ca <> cb")
    return placed.join(sides.select(F.explode(F.array("ca", "cb")).alias("c")).distinct(), "c", "left_semi")


def _confirm(least_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                small, large = (p, q) if len(p) < len(q) else (q, p)
                shared = 0
                if 100 * len(small) >= least_percent * len(large):
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    shared = int((large[at] == small).sum())
                keep.append(100 * shared >= least_percent * (len(p) + len(q) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart by id and text together, as ids may repeat or be null."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"])


def near_copies(docs: DataFrame, least_percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets overlap by ``least_percent``: doc_id, n_shingles, component_id, kept.

    One row is returned for each row of ``docs``. ``component_id`` is the
    smallest doc_id that links reach. Texts with equal sets are one node of
    the graph, however many there are. Null and empty texts link with nothing.
    ``kept`` is true for exactly one row of each group, one whose id names the
    group; a row with a null id is kept only if no row of its group has an id.

    In a table entry shared by many texts, each text is first compared with
    one or two others. Where an entry then still holds several groups, all
    pairs between them that can be similar are compared, so none is missed.
    """
    return _grouped(docs, least_percent).drop("row")


def _grouped(docs: DataFrame, least_percent: int = 75) -> DataFrame:
    """The result of ``near_copies`` with each row's ``row_key`` as ``row``."""
    scratch = Scratch(docs.sparkSession, "near-copies")
    arrays = "doc_id long, row long, n_shingles long, set_id long, left array<long>, right array<int>"
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key(docs).alias("row"))
    # Rows may repeat in full, so each also gets a number of its own.
    signed = scratch.save(given.mapInArrow(_signatures, arrays).withColumn("number", F.monotonically_increasing_id()))
    nodes = signed.where("n_shingles > 0").groupBy("set_id").agg(F.first("left").alias("left"), F.first("right").alias("right"))
    table = nodes.select(F.explode("left").alias("half"), "set_id", "right")
    entries = table.repartitionByRange("half", "set_id").sortWithinPartitions("half")
    # Similar texts meet in many tables, so each pair is kept once instead of once per entry.
    found = scratch.save(entries.mapInArrow(_neighbours, "key long, a long, b long, partial boolean").distinct())
    ends = found.where("a IS NULL").select("key", "b")
    across = ends.join(ends.groupBy("key").agg(F.min("b").alias("a")), "key").where("a <> b").select("a", "b", F.lit(True).alias("partial"))
    met = found.where("a IS NOT NULL").select("a", "b", "partial").unionAll(across)
    met = scratch.save(met.groupBy("a", "b").agg(F.max("partial").alias("partial")))
    paired = met.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    owners = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("row").alias("row")).join(paired, "set_id")
    # Rows repeated in full meet in the join's partitions, so they are dropped without another shuffle.
    same = given.select("row", "text").join(owners, "row").dropDuplicates(["row"]).select("set_id", "text")
    texts = scratch.save(same.mapInArrow(_sets_by_id, "set_id long, shingles binary"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(texts.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
        sides = sides.join(texts.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
        return scratch.save(sides.select("a", "b", "x", "y").mapInArrow(_confirm(least_percent), "a long, b long"))

    links = confirmed(met.select("a", "b"))
    groups = connected_components(links, scratch)
    unsettled = scratch.save(_unsettled(met.where("partial"), texts.select("set_id"), groups).join(texts, "set_id"))
    more = confirmed(_pairs_between_groups(unsettled, least_percent))
    groups = connected_components(links.unionByName(more), scratch)

    grouped = signed.join(groups, signed.set_id == groups.node, "left").withColumn("node", F.coalesce("component", "set_id"))
    # Rows without words stay alone; so do sets that met no other one.
    rows = grouped.select("doc_id", "row", "number", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("node", "set_id")).alias("node"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "number")).alias("first")
    named = rows.join(rows.where("node IS NOT NULL").groupBy("node").agg(first), "node", "left")
    alone = F.col("node").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return named.select("row", "doc_id", "n_shingles", component.alias("component_id"), (alone | (F.col("number") == F.col("first.number"))).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, with all columns; rows without words all stay."""
    rows = _grouped(docs).groupBy("row").agg(F.max("kept").alias("stays"), F.min("kept").alias("whole"))
    # Of rows equal in id and text, one at most is kept, and it doesn't matter which.
    partly = Scratch(docs.sparkSession, "rows-to-drop").save(rows.where("NOT whole").select("row", "stays"))
    keyed = docs.select(row_key(docs).alias("row"), F.struct("*").alias("all"))
    single = keyed.join(partly.where("stays"), "row", "left_semi").dropDuplicates(["row"])
    return keyed.join(partly, "row", "left_anti").unionAll(single).select("all.*")


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy group of every document of a tables folder."""
    return near_copies(read_table(spark, base, "documents", ["doc_id", "text"]))
