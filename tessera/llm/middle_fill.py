"""Fill-in-the-middle training texts from documents kept in seekable compressed frames.

A document is stored as independent zstandard frames of about 64 KB, each with
the number of units, characters and bytes up to its end. A unit is a run of
the letters A to Z in either case, or any other single character. Those sums
lead to the frame that holds a cut, so finding a cut decompresses one frame,
and the rearranged text is put together from frames read in order.

A document is cut after two units into prefix, middle and suffix. The model
sees prefix and suffix first and learns to write the middle:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.llm.text_arrays import portions, text_bytes
from tessera.session import read_table

FRAMES = "doc_id long, marked boolean, frames array<struct<units:long,chars:long,bytes:long,data:binary>>"
FILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
MARKERS = "<[PSM]>"

IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _char_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text begin a character."""
    return (data & 0xC0) != 0x80


def _unit_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text begin a unit, if the first byte begins one."""
    starts = _char_starts(data)
    letter = IS_LETTER[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def to_frames(docs: DataFrame, frame_bytes: int = 1 << 16) -> DataFrame:
    """Compress each text of ``docs`` (doc_id, text) into frames: doc_id, marked, frames.

    A frame ends where a unit ends, so one longer run of letters makes a
    longer frame. ``marked`` tells whether the text holds a marker itself. A
    null or empty text has no frames. Other columns are left out, and rows
    that repeat stay.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=1)
        for batch in portions(batches):
            data, ends = text_bytes(batch.column("text"))
            first = ends[:-1][np.diff(ends) > 0]
            starts = _unit_starts(data)
            starts[first] = True
            begin = [first]
            for i in np.flatnonzero(np.diff(ends) > frame_bytes):
                units = np.flatnonzero(starts[ends[i] : ends[i + 1]])
                at = np.searchsorted(units, np.arange(frame_bytes, ends[i + 1] - ends[i], frame_bytes))
                begin.append(ends[i] + units[at[at < len(units)]])
            begin = np.unique(np.concatenate(begin))
            of = np.searchsorted(begin, ends)
            sums = []
            for counted in (starts, _char_starts(data), np.ones(len(data), dtype=bool)):
                total = np.concatenate([[0], np.cumsum(np.add.reduceat(counted, begin, dtype=np.int64))]) if len(begin) else np.zeros(1, dtype=np.int64)
                sums.append(pa.array(total[1:] - np.repeat(total[of[:-1]], np.diff(of))))
            stored = pa.array([writer.compress(data[a:b]) for a, b in zip(begin, [*begin[1:], len(data)])], pa.binary())
            frames = pa.StructArray.from_arrays([*sums, stored], names=["units", "chars", "bytes", "data"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("marked"), pa.ListArray.from_arrays(pa.array(of, pa.int32()), frames)], names=["doc_id", "marked", "frames"])

    marked = F.coalesce(F.col("text").rlike(MARKERS), F.lit(False)).alias("marked")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", marked).mapInArrow(compress, FRAMES)


class FramedText:
    """One document's frames, of which a single one is decompressed at a time."""

    def __init__(self, frames: list[dict]):
        self.units, self.chars, self.bytes = ([f[name] for f in frames] for name in ("units", "chars", "bytes"))
        self.data = [f["data"] for f in frames]
        self.reader = zstandard.ZstdDecompressor()
        self.held: tuple[int, bytes] = (-1, b"")

    def frame(self, number: int) -> bytes:
        if self.held[0] != number:
            self.held = number, self.reader.decompress(self.data[number])
        return self.held[1]

    def cut(self, unit: int) -> tuple[int, int]:
        """Bytes and characters before the unit of this number."""
        number = bisect_right(self.units, unit)
        if number == len(self.data):
            return (self.bytes[-1], self.chars[-1]) if self.data else (0, 0)
        units, chars, size = (x[number - 1] if number else 0 for x in (self.units, self.chars, self.bytes))
        data = np.frombuffer(self.frame(number), dtype=np.uint8)
        at = int(np.flatnonzero(_unit_starts(data))[unit - units])
        return size + at, chars + int(np.count_nonzero(_char_starts(data[:at])))

    def stream(self, start: int, end: int) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``, frame by frame."""
        if start >= end:
            return
        for number in range(bisect_right(self.bytes, start), len(self.data)):
            before = self.bytes[number - 1] if number else 0
            if before >= end:
                return
            yield self.frame(number)[max(start - before, 0) : end - before]


def fill_in_middle(framed: DataFrame, seed: int = 1, changed_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Rearrange stored documents: doc_id, n (units), form, prefix_chars, middle_chars, output, output_sha256.

    Cuts and form follow from ``seed`` and doc_id alone, through the first
    four 32-bit numbers of the SHA-256 of ``seed:doc_id`` (null counts as
    empty). Texts that are empty or hold a marker stay plain; of the others
    ``changed_percent`` are rearranged, ``spm_percent`` of these as ``spm``.
    Plain rows have null for prefix_chars and middle_chars.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
        rows: list[tuple] = []
        held = 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for i in range(len(batch)):
                doc, marked, frames = (batch.column(c)[i].as_py() for c in range(3))
                text = FramedText(frames)
                n, size = (text.units[-1], text.bytes[-1]) if frames else (0, 0)
                digits = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
                h1, h2, h3, h4 = (int(digits[x : x + 8], 16) for x in (0, 8, 16, 24))
                if not n or marked or h3 % 100 >= changed_percent:
                    form, chars, order = "plain", (None, None), [text.stream(0, size)]
                else:
                    (a, before), (b, until) = (text.cut(u) for u in sorted((h1 % (n + 1), h2 % (n + 1))))
                    form, chars = "spm" if h4 % 100 < spm_percent else "psm", (before, until - before)
                    prefix, suffix = [[b"<P>"], text.stream(0, a)], [[b"<S>"], text.stream(b, size)]
                    order = [*(suffix + prefix if form == "spm" else prefix + suffix), [b"<M>"], text.stream(a, b)]
                digest, parts = hashlib.sha256(), []
                for piece in (piece for part in order for piece in part):
                    digest.update(piece)
                    parts.append(piece)
                rows.append((doc, n, form, *chars, b"".join(parts).decode(), digest.hexdigest()))
                held += size
                if held > 2_000_000:
                    yield packed()
                    rows, held = [], 0
        if rows:
            yield packed()

    return framed.select("doc_id", "marked", "frames").mapInArrow(fill, FILLED)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    psm = F.regexp_replace(output, r"(?s)\A<P>(.*)<S>(.*)<M>(.*)\z", "$1$3$2")
    spm = F.regexp_replace(output, r"(?s)\A<S>(.*)<P>(.*)<M>(.*)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def documents_filled_in(spark: SparkSession, base: str) -> DataFrame:
    """Store every document of a tables folder in frames and rearrange it, with digests of the result and of the text restored from it."""
    framed = Scratch(spark, "frames").save(to_frames(read_table(spark, base, "documents", ["doc_id", "text"])))
    restored = F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return fill_in_middle(framed).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", restored)
