"""Which tokens of two tokenizers cover the same text, and how often they do so in the corpus.

Each text is encoded by a byte-level BPE (A) and a sentence-piece model (B).
Where tokens of both end at the same byte, the text falls into groups, the
smallest stretches that both write in whole tokens. An A and a B token are
linked wherever their bytes overlap.

The work is done on Arrow columns. Neither tokenizer joins a word with the one
behind the next space, so each distinct word is encoded once and then
remembered. Flattened id lists with their parent indices and running sums of token
lengths give the byte at which each token ends. A full outer join of both
sides' ends then has one row for each stretch between two ends, and as two
tokens share at most one stretch, its rows are the links.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.llm.text_arrays import portions
from tessera.llm.tokens import default_tokenizer, share_tokenizer
from tessera.session import read_table

PORTION = 4_000_000
ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string, rare array<struct<pair:long,links:long>>"
)


def default_piece_model() -> str:
    """The sentence-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible Latin-1 characters are themselves, the rest follow from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TwoTokenizers:
    """Both tokenizers with the bytes of their tokens. Special tokens written out in a text are plain text."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        letters = _byte_of_letter()
        names = {i: name for name, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = pa.array([bytes(letters[c] for c in names.get(i, "")) for i in range(max(names) + 1)], pa.large_binary())
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        self.b_bytes = pa.array([bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces], pa.large_binary())

    def encode(self, words: list[str]) -> tuple[pa.Array, pa.Array]:
        """A's and B's ids of each word with a space before it."""
        kind = pa.large_list(pa.int64())
        return pa.array([x.ids for x in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)], kind), pa.array(self.b.encode(words, num_threads=1), kind)


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    """Values in a row as lists of these sizes."""
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64()), values)


def _joined(sizes: np.ndarray, values: pa.Array, between: str) -> pa.Array:
    """Texts in a row, joined in groups of these sizes."""
    return pc.binary_join(_lists(sizes, values), pa.scalar(between, pa.large_string()))


def _tokens(ids: pa.Array, token_bytes: pa.Array, written: pa.Array) -> tuple[pa.Table, np.ndarray]:
    """One row for each token (word, end, id), and whether each word's tokens have the bytes of ``written``."""
    flat, word = pc.list_flatten(ids), pc.list_parent_indices(ids)
    parts = pc.take(token_bytes, flat)
    total = np.concatenate([[0], np.cumsum(pc.binary_length(parts).to_numpy())])
    starts = total[ids.offsets.to_numpy()]
    joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.array(starts).buffers()[1], parts.buffers()[2]])
    ends = pa.array(total[1:] - starts[word.to_numpy()])
    return pa.table({"word": word, "end": ends, "id": flat}), pc.equal(joined, written).to_numpy(zero_copy_only=False)


class AlignedWords(NamedTuple):
    """What both tokenizers make of some words, one entry for each word but for ``pair``, which has one for each link."""

    even: np.ndarray  # whether both write the word byte by byte
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    links: np.ndarray
    pair: np.ndarray  # A's id in the upper half, B's in the lower
    groups: pa.Array

    def take(self, at: np.ndarray) -> AlignedWords:
        begin = np.concatenate([[0], np.cumsum(self.links)])[at]
        sizes = self.links[at]
        until = np.concatenate([[0], np.cumsum(sizes)])
        pair = self.pair[np.arange(until[-1]) + np.repeat(begin - until[:-1], sizes)]
        return AlignedWords(self.even[at], self.n_a[at], self.n_b[at], self.n_groups[at], sizes, pair, self.groups.take(pa.array(at)))

    def extended(self, more: AlignedWords) -> AlignedWords:
        return AlignedWords(*(np.concatenate(x) for x in zip(self[:-1], more[:-1])), pa.concat_arrays([self.groups, more.groups]))


def align_words(words: list[str], both: TwoTokenizers) -> AlignedWords:
    n = len(words)
    written = pa.array([b" " + w.encode() for w in words], pa.large_binary())
    ids_a, ids_b = both.encode(words)
    (a, even_a), (b, even_b) = _tokens(ids_a, both.a_bytes, written), _tokens(ids_b, both.b_bytes, written)
    even = even_a & even_b
    a, b = (t.filter(pa.array(even[t["word"].to_numpy()])) for t in (a, b))
    ends = a.join(b, ["word", "end"], join_type="full outer", right_suffix="_b", use_threads=False).sort_by([("word", "ascending"), ("end", "ascending")]).combine_chunks()
    in_a, in_b = (ends[c].is_valid().to_numpy() for c in ("id", "id_b"))
    of = ends["word"].to_numpy()
    # A stretch that ends inside a token belongs to the token that ends next.
    first, second = (pc.fill_null_backward(ends[c]).to_numpy() for c in ("id", "id_b"))
    n_a, n_b, n_groups, links = (np.bincount(of[x], minlength=n).astype(np.int32) for x in (in_a, in_b, in_a & in_b, slice(None)))
    sides = []
    for ids, inside, other in ((a["id"], in_a, in_b), (b["id"], in_b, in_a)):
        closed = np.flatnonzero(other[inside]) + 1
        sides.append(_joined(np.diff(closed, prepend=0), ids.combine_chunks().cast(pa.large_string()), ","))
    groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
    return AlignedWords(even, n_a, n_b, n_groups, links, first << 32 | second, _joined(n_groups, groups, ";"))


class WordMemory:
    """Aligns words and remembers them for the texts that follow, up to ``most_chars`` characters in all."""

    def __init__(self, both: TwoTokenizers, most_chars: int = 7_000_000):
        self.both, self.most_chars = both, most_chars
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.chars, self.known = 0, align_words([], self.both)

    def look_up(self, words: list[str]) -> AlignedWords:
        if self.chars > self.most_chars:
            self._forget()
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.chars += sum(map(len, new))
            self.known = self.known.extended(align_words(new, self.both))
        return self.known.take(np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words)))


@lru_cache(maxsize=1)
def word_memory(definition: str, model: bytes) -> WordMemory:
    """The process's memory: tasks that follow one another in a Python worker share the words it knows."""
    return WordMemory(TwoTokenizers(definition, model))


class Alignment:
    """The words of some texts, with the links and groups of each distinct word."""

    def __init__(self, texts: pa.Array, memory: WordMemory):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.split_pattern(texts, " ")
        coded = pc.list_flatten(split).dictionary_encode()
        words, word, text = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), pc.list_parent_indices(split).to_numpy()
        # White space beside a space may share a token with it; such a text counts as one long word.
        uneven = np.array([not w or w != w.strip() for w in words], dtype=bool)
        whole = np.unique(text[uneven[word]])
        kept = ~np.isin(text, whole)
        whole = whole[pc.binary_length(texts).to_numpy()[whole] > 0]
        word = np.concatenate([word[kept], len(words) + np.arange(len(whole))])
        text = np.concatenate([text[kept], whole])
        words += texts.take(pa.array(whole)).to_pylist()
        used, word = np.unique(word, return_inverse=True)
        found = memory.look_up([words[i] for i in used.tolist()])
        _, self.n_a, self.n_b, self.n_groups, self.links, self.pair, self.groups = found
        order = np.argsort(text, kind="stable")
        word, text = word[order], text[order]
        kept = ~np.isin(text, text[~found.even[word]])
        self.word, self.text, self.count = word[kept], text[kept], len(texts)

    def per_text(self, of_word: np.ndarray) -> np.ndarray:
        """Sums of a figure of words over each text's words."""
        return np.bincount(self.text, weights=of_word[self.word], minlength=self.count).astype(np.int64)

    def digests(self) -> list[str]:
        """Digest of each text's groups, empty where it has none."""
        rows = _joined(np.bincount(self.text, minlength=self.count), self.groups.take(pa.array(self.word)), ";")
        return [hashlib.sha256(x.as_buffer()).hexdigest() if len(x.as_buffer()) else "" for x in rows.cast(pa.large_binary())]

    def links_of_texts(self, which: np.ndarray) -> pa.Table:
        """text, pair and links, for the chosen links of words; one row for each pair in each text."""
        begin = np.concatenate([[0], np.cumsum(self.links)])
        chosen = np.concatenate([[0], np.cumsum(which)])
        sizes, pairs = chosen[begin[1:]] - chosen[begin[:-1]], self.pair[which]
        # A word that a text has many times is looked at once.
        seen, times = np.unique(self.text * np.int64(len(self.links)) + self.word, return_counts=True) if len(self.links) else (self.word, self.word)
        text, word = np.divmod(seen, max(len(self.links), 1))
        text, word, times = (x[sizes[word] > 0] for x in (text, word, times))
        own = sizes[word]
        until = np.concatenate([[0], np.cumsum(own)])
        at = np.arange(until[-1]) + np.repeat(chosen[begin[word]] - until[:-1], own)
        table = pa.table({"text": np.repeat(text, own), "pair": pairs[at], "links": np.repeat(times, own)})
        return table.group_by(["text", "pair"], use_threads=False).aggregate([("links", "sum")])


def align_tokenizers(docs: DataFrame, a: str | None = None, b: str | None = None, common_pairs: int = 500_000) -> DataFrame:
    """Groups and links of each text of ``docs`` (doc_id, text), with the corpus-wide counts of the linked ids.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    whose count is the highest of their A id), count_sum (over all links) and
    groups_sha256. The count of a pair of ids is the number of documents that
    link it. Texts that are null or empty, or that B can't write back byte by
    byte, have zeros and an empty digest. Other columns are left out; rows
    that repeat each count as a document.

    The ``common_pairs`` most frequent pairs are sent to all tasks; links of
    all others are joined with their counts, so no pair there is frequent.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "alignment")
    definition = share_tokenizer(spark, a or default_tokenizer())
    with open(b or default_piece_model(), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, most_bytes=PORTION):
            aligned = Alignment(batch.column("text"), word_memory(definition.value, model.value))
            pairs = aligned.links_of_texts(np.ones(len(aligned.pair), dtype=bool))
            yield from pairs.group_by("pair", use_threads=False).aggregate([("text", "count")]).rename_columns(["pair", "n"]).to_batches()

    counts = scratch.save(docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    counts = scratch.save(counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    common = spark.sparkContext.broadcast(counts.orderBy(F.desc("n"), "pair").limit(common_pairs).toArrow().combine_chunks())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        counted, best = (np.append(known[c].to_numpy(), 0).astype(np.int64) for c in ("n", "best"))
        for batch in portions(batches, most_bytes=PORTION):
            aligned = Alignment(batch.column("text"), word_memory(definition.value, model.value))
            at = pc.fill_null(pc.index_in(pa.array(aligned.pair), known["pair"]), len(known)).to_numpy()
            word = np.repeat(np.arange(len(aligned.links)), aligned.links)
            sums = [np.bincount(word, weights=x[at], minlength=len(aligned.links)) for x in (best, counted)]
            figures = [aligned.per_text(x) for x in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.links, *sums)]
            rest = aligned.links_of_texts(at == len(known)).sort_by("text").combine_chunks()
            pairs = pa.StructArray.from_arrays([rest["pair"].combine_chunks(), rest["links_sum"].combine_chunks()], names=["pair", "links"])
            rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(rest["text"].to_numpy(), np.arange(len(batch) + 1)), pa.int32()), pairs)
            columns = [batch.column("row"), batch.column("doc_id"), *map(pa.array, figures), pa.array(aligned.digests(), pa.string()), rare]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in ALIGNED.split(", ")])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = scratch.save(rows.mapInArrow(measure, ALIGNED))
    rare = measured.select("row", F.inline("rare")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("links")).alias("more_count")
    )
    both = measured.drop("rare").join(rare, "row", "left")
    return both.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def documents_aligned(spark: SparkSession, base: str) -> DataFrame:
    """Align the tokens of both tokenizers in every document of a tables folder."""
    return align_tokenizers(read_table(spark, base, "documents", ["doc_id", "text"]))
