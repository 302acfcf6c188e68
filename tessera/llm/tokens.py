"""Token ids of whole text columns, with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tessera.llm.text_arrays import IS_SPACE, text_bytes

# Kinds of bytes. U+00C0 to U+027F, which begin with the bytes of LATIN, are letters but for two signs.
LETTER, SIGN, SPACE, LATIN = 1, 2, 4, 8
_values = np.arange(256)
_letter = np.isin(_values | 32, np.arange(97, 123)) & (_values < 128)
_sign = (_values > 32) & (_values < 127) & ~_letter
_latin = (_values >= 0xC3) & (_values <= 0xC9)
KINDS = (LETTER * _letter + SIGN * _sign + SPACE * IS_SPACE + LATIN * _latin).astype(np.uint8).tobytes()
# White space beyond ASCII, as UTF-8 bytes in a row.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer file's content (a few MB) to the tasks, which may not see the driver's folders."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def cut_texts(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts cut where a byte-level BPE never merges, and each text's first part (one more entry than texts).

    Cuts stand before white space, between a letter and a sign or digit behind
    it, and behind a single line break. A part keeps the space before it. Where
    white space or letters can't be told from a few bytes, there is no cut, so
    parts are longer there.
    """
    data, offsets = text_bytes(column)
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 2:
        kind = np.frombuffer(bytearray(data.tobytes().translate(KINDS)), dtype=np.uint8)
        high = np.flatnonzero(kind[:-1] == LATIN)
        kind[high[(data[high] != 0xC3) | ((data[high + 1] != 0x97) & (data[high + 1] != 0xB7))] + 1] = LETTER
        cut[1:-1] = (kind[:-1] == LETTER) & (kind[1:] == SIGN)
        space = kind == SPACE
        gaps = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        known = kind[gaps - 1] & (LETTER | SIGN) > 0
        other = gaps[~known]
        three = data[other - 3].astype(np.int64) << 16 | data[other - 2].astype(np.int64) << 8 | data[other - 1]
        cut[gaps[known]] = True
        cut[other[(data[other - 1] >= 128) & ~(np.isin(three, _WIDE_SPACES) | np.isin(three & 0xFFFF, _WIDE_SPACES))]] = True
        breaks = np.flatnonzero(data[1:-1] == 10) + 1
        plain = (kind[breaks - 1] & (LETTER | SIGN) > 0) & (kind[breaks + 1] & (LETTER | SIGN) > 0)
        cut[breaks[plain] + 1] = True
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    bounds = np.append(starts, len(data))
    parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
    return parts, np.searchsorted(starts, offsets)


class WordEncoder:
    """Encodes texts part by part and remembers the ids of parts seen before.

    A byte-level BPE never merges across the cuts of ``cut_texts``, so the ids
    of a text are those of its parts in a row. This doesn't hold for texts that
    contain an added token such as ``<|endoftext|>``; these are encoded as a
    whole. Beyond ``remembered`` parts, those met in one column only are forgotten.
    """

    def __init__(self, definition: str, remembered: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.for_parts = Tokenizer.from_str(json.dumps(json.loads(definition) | {"added_tokens": []}))
        self.remembered = remembered
        self.number: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint32)
        self.columns = np.zeros(0, dtype=np.int32)  # in how many columns each part was met

    def _forget(self) -> None:
        """Keep parts met in several columns, or none if these are most of them."""
        kept = np.flatnonzero(self.columns > 1)
        if len(kept) > self.remembered // 2:
            kept = kept[:0]
        parts = list(self.number)
        self.number = {parts[i]: n for n, i in enumerate(kept.tolist())}
        begins, sizes = self.starts[kept], self.starts[kept + 1] - self.starts[kept]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = self.ids[np.arange(self.starts[-1]) + np.repeat(begins - self.starts[:-1], sizes)]
        self.columns = np.ones(len(kept), dtype=np.int32)

    def _learn(self, parts: list[str]) -> None:
        """Add the ids of new parts."""
        words, others = [], []
        for part in parts:
            (words if part.isascii() and part.removeprefix(" ").isalpha() else others).append(part)
        # A single word has no borders to search for, so it goes straight to the merges. Only its space is written otherwise.
        merge = self.for_parts.model.tokenize
        rows = [[token.id for token in merge(word.replace(" ", "\u0120"))] for word in words]
        rows += [x.ids for x in self.for_parts.encode_batch_fast(others, add_special_tokens=False)]
        self.number.update(zip(words + others, range(len(self.number), len(self.number) + len(parts))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in rows])])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(rows), dtype=np.uint32)])
        self.columns = np.concatenate([self.columns, np.zeros(len(parts), dtype=np.int32)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins and ends; null counts as empty."""
        if len(self.number) > self.remembered:
            self._forget()
        parts, first = cut_texts(column)
        coded = parts.dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.number.get, names, repeat(-1)), dtype=np.int64, count=len(names))
        new = np.flatnonzero(at < 0).tolist()
        if new:
            self._learn([names[i] for i in new])
            at[new] = [self.number[names[i]] for i in new]
        self.columns[at] += 1
        at = at[coded.indices.to_numpy()]
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)]
        offsets = ends[first]
        marked = np.zeros(len(column), dtype=bool)
        for token in self.added:
            marked |= pc.fill_null(pc.match_substring(column, token), False).to_numpy(zero_copy_only=False)
        odd = np.flatnonzero(marked)
        if len(odd):
            rows = np.split(ids, offsets[1:-1])
            for i, new in zip(odd, self.tokenizer.encode_batch_fast(column.take(pa.array(odd)).to_pylist(), add_special_tokens=False)):
                rows[i] = np.array(new.ids, dtype=np.uint32)
            ids, offsets = np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        return ids, offsets


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The process's encoder: tasks that follow one another in a Python worker share the parts it knows."""
    return WordEncoder(definition)
