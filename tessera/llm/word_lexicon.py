"""BPE encoding with a lexicon of frequent words in a memory-mapped automaton.

Word-based BPE encodes each word by itself, so the ids of frequent words can be
kept. The words form a minimal acyclic transducer: words that end alike share
states, and each step adds an output, so that the outputs along a word's path
sum up to its number, under which its ids stand. The automaton is one file of
32-bit integers that all Python workers of an executor map into memory.
Words it lacks are merged exactly, by the rules in the tokenizer file.

The lexicon only saves time; ids don't depend on what it holds.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.llm.text_arrays import portions
from tessera.llm.tokens import share_tokenizer
from tessera.session import read_table

WORD_END = "</w>"
# Characters from here on, and the scripts between the two bounds, may join with their neighbours.
LIMIT, JOINING = 0x2100, range(0x0900, 0x2000)
SPACE, LETTER, DIGIT, OTHER = 2, 1, 4, 3
APOSTROPHE = ord("'")
SHORT_FORMS = ("s", "t", "m", "d", "re", "ve", "ll")
WORD = re.compile(rf"'(?:{'|'.join(SHORT_FORMS)})|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def default_word_tokenizer() -> str:
    """The word-based BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def frequent_words(docs: DataFrame, least_share: float) -> list[str]:
    """Words that make up at least this share of all words, so at most ``1 / least_share`` of them. Tasks count first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in portions(batches):
            for text in batch.column("text").to_pylist():
                seen.update(WORD.findall((text or "").lower()))
            # A task holds few words at a time; Spark adds up what it hands on.
            if len(seen) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(list(seen)), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
                seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = Scratch(docs.sparkSession, "words").save(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r["word"] for r in counts.where((F.col("n") >= total * least_share) & (F.length("word") <= 64)).select("word").collect()]


def build_automaton(words: list[tuple[int, ...]]) -> tuple[np.ndarray, ...]:
    """Minimal transducer of sorted distinct words of positive symbols: base, final, following, owner, output.

    The step from state s by symbol c stands at ``base[s] + c``, if ``owner``
    there is s. A word's number is its place in ``words``.
    """
    known: dict[tuple, int] = {}
    steps: list[tuple[tuple[int, int], ...]] = []
    final: list[bool] = []
    below: list[int] = []

    def close(ends: bool, out: list[tuple[int, int]]) -> int:
        """The number of the state with these steps; equal ones are shared."""
        key = (ends, *out)
        if key not in known:
            known[key] = len(steps)
            steps.append(tuple(out))
            final.append(ends)
            below.append(ends + sum(below[to] for _, to in out))
        return known[key]

    path: list[list] = [[False, []]]
    before: tuple[int, ...] = ()

    def fold(depth: int) -> None:
        while len(path) > depth + 1:
            state = close(*path.pop())
            path[-1][1].append((before[len(path) - 1], state))

    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        fold(same)
        path.extend([False, []] for _ in word[same:])
        path[-1][0] = True
        before = word
    fold(0)
    root = close(*path.pop())

    widest = 1 + max((c for out in steps for c, _ in out), default=0)
    taken = bytearray(sum(map(len, steps)) * 2 + 4 * widest)
    base = np.zeros(len(steps), dtype=np.int32)
    free: dict[int, int] = {}
    # States with many steps find room first; those with one step fill the gaps.
    for state in sorted(range(len(steps)), key=lambda s: -len(steps[s])):
        symbols = [c for c, _ in steps[state]]
        if not symbols:
            continue
        at = free.get(len(symbols), widest)
        while True:
            at = taken.find(0, at)
            if at < 0 or at + widest >= len(taken):
                at = len(taken) - widest if at < 0 else at
                taken.extend(bytes(len(taken) + widest))
            if not any(taken[at - symbols[0] + c] for c in symbols):
                break
            at += 1
        free[len(symbols)] = at
        base[state] = at - symbols[0]
        for c in symbols:
            taken[at - symbols[0] + c] = 1
    size = int(base.max(initial=0)) + widest + 1
    following, owner, output = np.zeros(size, dtype=np.int32), np.full(size, -1, dtype=np.int32), np.zeros(size, dtype=np.int32)
    for state, out in enumerate(steps):
        number = int(final[state])
        for c, to in out:
            following[base[state] + c], owner[base[state] + c], output[base[state] + c] = to, state, number
            number += below[to]
    return np.array([root], dtype=np.int32), base, np.array(final, dtype=np.int32), following, owner, output


def token_names(definition: str) -> np.ndarray:
    """What each id of a tokenizer file stands for, added tokens included."""
    parts = json.loads(definition)
    names = parts["model"]["vocab"] | {token["content"]: token["id"] for token in parts["added_tokens"]}
    table = np.full(max(names.values()) + 1, "", dtype=object)
    table[list(names.values())] = list(names)
    return table


class WordTokenizer:
    """What a tokenizer file says about single characters and about its tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        plain = json.loads(definition) | {"truncation": None, "padding": None}
        self.whole = Tokenizer.from_str(json.dumps(plain))
        self.for_words = Tokenizer.from_str(json.dumps(plain | {"added_tokens": []}))
        self.added = [token.content for token in self.whole.get_added_tokens_decoder().values()]
        self.closes = np.array([name.endswith(WORD_END) for name in token_names(definition)])
        # The tokenizer itself tells how it writes a character and whether that joins with another one.
        self.kind, self.lower = np.zeros(LIMIT, dtype=np.uint8), np.zeros(LIMIT, dtype=np.int32)
        for c in range(LIMIT):
            if c not in JOINING and not unicodedata.combining(chr(c)):
                written = self.for_words.normalizer.normalize_str(f"x{chr(c)}x")[1:-1]
                if len(written) == 1 and ord(written) < LIMIT:
                    self.lower[c] = ord(written)
                    self.kind[c] = len(self.for_words.pre_tokenizer.pre_tokenize_str(f"x{written * 2}x"))
        self.unusual = re.compile("[^" + "".join(re.escape(chr(c)) for c in np.flatnonzero(self.kind)) + "]")

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words in a row, and where each word begins and ends."""
        rows = self.for_words.encode_batch_fast([" ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, dtype=np.int32), *[np.array(r.ids, dtype=np.int32) for r in rows]])
        return ids, np.concatenate([[0], np.flatnonzero(self.closes[ids]) + 1])

    def word_bounds(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First characters and ends of all words of texts in a row."""
        kind = self.kind[codes]
        starts = np.ones(len(codes) + 1, dtype=bool)
        starts[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        starts[ends] = True
        lower, last = self.lower[codes], ends[1:]
        marks = np.flatnonzero((codes == APOSTROPHE) & starts[:-1])
        left = last[np.searchsorted(last, marks, "right")] - marks - 1
        for form in SHORT_FORMS:
            fits = left >= len(form)
            for i, letter in enumerate(form):
                fits[fits] = lower[marks[fits] + 1 + i] == ord(letter)
            starts[marks[fits] + 1] = False
            starts[marks[fits] + 1 + len(form)] = True
        bounds = np.flatnonzero(starts)
        words = kind[bounds[:-1]] != SPACE
        return bounds[:-1][words], bounds[1:][words]


PARTS = ("symbols", "root", "base", "final", "following", "owner", "output", "starts", "ids")


def compile_lexicon(words: list[str], tokenizer: WordTokenizer) -> np.ndarray:
    """The automaton and the ids of ``words`` as one array, headed by the sizes of its parts."""
    known = sorted({w for w in words if w and not tokenizer.unusual.search(w)})
    codes = np.frombuffer("".join(known).encode("utf-32-le"), dtype="<i4")
    ends = np.cumsum([0, *map(len, known)])
    first, end = tokenizer.word_bounds(codes, ends)
    written = np.append(tokenizer.lower[codes] != codes, False)
    single = np.isin(ends[:-1], first) & np.isin(ends[1:], end) & (np.diff(np.searchsorted(first, ends)) == 1)
    kept = [known[i] for i in np.flatnonzero(single & ~np.logical_or.reduceat(written, ends[:-1]))]
    symbols = np.zeros(LIMIT, dtype=np.int32)
    used = sorted({ord(c) for w in kept for c in w})
    symbols[used] = np.arange(1, len(used) + 1)
    ids, starts = tokenizer.merge(kept)
    table = symbols.tolist()
    parts = [symbols, *build_automaton([tuple(table[ord(c)] for c in w) for w in kept]), starts, ids]
    return np.concatenate([[len(p) for p in parts], *parts]).astype("<i4")


class Lexicon:
    """Looks words up in a compiled lexicon."""

    def __init__(self, data: np.ndarray):
        ends = len(PARTS) + np.cumsum([0, *data[: len(PARTS)]])
        for name, a, b in zip(PARTS, ends[:-1], ends[1:]):
            setattr(self, name, data[a:b])

    def numbers(self, lower: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each word, -1 where the lexicon lacks it; all words take a step at a time."""
        symbols = self.symbols[lower]
        found = np.full(len(first), -1, dtype=np.int64)
        word, at, end = np.arange(len(first)), first.copy(), end
        state, number = np.full(len(first), self.root[0], dtype=np.int32), np.zeros(len(first), dtype=np.int64)
        while len(word):
            slot = self.base[state] + symbols[at]
            go = np.flatnonzero(self.owner[slot] == state)
            slot, word, at, end = slot[go], word[go], at[go] + 1, end[go]
            state, number = self.following[slot], number[go] + self.output[slot]
            done = at == end
            complete = done & (self.final[state] > 0)
            found[word[complete]] = number[complete]
            go = np.flatnonzero(~done)
            word, at, end, state, number = word[go], at[go], end[go], state[go], number[go]
        return found


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


@lru_cache(maxsize=1)
def shared_names(definition: str) -> np.ndarray:
    return token_names(definition)


@lru_cache(maxsize=1)
def mapped_lexicon(path: str) -> Lexicon:
    return Lexicon(np.memmap(path, dtype="<i4", mode="r"))


def encode_portion(texts: list[str], tokenizer: WordTokenizer, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text begins and ends."""
    # Characters that join with their neighbours, and tokens written out in a text, need the whole text.
    odd = [i for i, t in enumerate(texts) if tokenizer.unusual.search(t) or any(a in t for a in tokenizer.added)]
    plain = texts.copy()
    for i in odd:
        plain[i] = ""
    joined = "".join(plain)
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<i4")
    ends = np.cumsum([0, *map(len, plain)])
    first, end = tokenizer.word_bounds(codes, ends)
    number = lexicon.numbers(tokenizer.lower[codes], first, end)
    unknown = np.flatnonzero(number < 0)
    spelled = [joined[a:b] for a, b in zip(first[unknown].tolist(), end[unknown].tolist())]
    new = {w: i for i, w in enumerate(dict.fromkeys(spelled), len(lexicon.starts) - 1)}
    number[unknown] = [new[w] for w in spelled]
    ids, starts = tokenizer.merge(list(new))
    known, starts = np.concatenate([lexicon.ids, ids]), np.concatenate([lexicon.starts, starts[1:] + len(lexicon.ids)])
    sizes = (starts[1:] - starts[:-1])[number]
    until = np.concatenate([[0], np.cumsum(sizes)])
    ids = known[np.arange(until[-1]) + np.repeat(starts[number] - until[:-1], sizes)]
    offsets = until[np.searchsorted(first, ends)]
    if odd:
        parts = np.split(ids, offsets[1:-1])
        for i, row in zip(odd, tokenizer.whole.encode_batch_fast([texts[i] for i in odd], add_special_tokens=False)):
            parts[i] = np.array(row.ids, dtype=np.int32)
        ids, offsets = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
    return ids, offsets


def encode_texts(docs: DataFrame, path: str | None = None, least_share: float = 1e-6) -> DataFrame:
    """Token ids of each text of ``docs`` (doc_id, text): doc_id, ids.

    A null text counts as empty and has no ids. Rows that repeat stay, other
    columns are left out. The lexicon, which passes through the driver, holds
    the words that make up at least ``least_share`` of the corpus.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, path or default_word_tokenizer())
    lexicon = compile_lexicon(frequent_words(docs, least_share), word_tokenizer(shared.value))
    name = f"lexicon-{uuid.uuid4().hex}"
    Scratch(spark, "lexicon").add_file(name, lexicon.tobytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, lexicon = word_tokenizer(shared.value), mapped_lexicon(SparkFiles.get(name))
        for batch in portions(batches):
            ids, offsets = encode_portion([t or "" for t in batch.column("text").to_pylist()], tokenizer, lexicon)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def id_portions(batch: pa.RecordBatch, most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each part holds at most ``most`` ids, or one row."""
    ends = batch.column("ids").offsets.to_numpy()
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The text of each row's ``ids``: doc_id, ids, decoded. The file has no decoder, so tokens are joined by a space."""
    shared = share_tokenizer(encoded.sparkSession, path or default_word_tokenizer())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Names are all it takes; a tokenizer would need many times their memory.
        names = shared_names(shared.value)
        for batch in (part for whole in batches for part in id_portions(whole)):
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            tokens = names[lists.flatten().to_numpy()]
            texts = pa.array([" ".join(tokens[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, texts], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def documents_encoded(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document of a tables folder: its number of tokens, and digests of ids and decoded text."""
    decoded = decode_ids(encode_texts(read_table(spark, base, "documents", ["doc_id", "text"])))
    digits = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
