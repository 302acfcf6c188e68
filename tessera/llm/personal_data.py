"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find the well-formed ones. A semi-Markov conditional random
field finds variants, such as phone numbers without a country code. It divides a
stretch of tokens with digits or an at sign into segments. A segment is one
ordinary token, or an entity of up to ``LONGEST`` tokens, and is scored as a whole:
number of digits, check sum, separators. Dynamic programming finds the best
division, so borders and types are chosen together. The field learns from what
the patterns find in a bounded sample of stretches.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import Span, digest, joined
from tessera.llm.text_arrays import portions
from tessera.session import read_table

KINDS = ("email", "ip", "card", "phone")
LIKELY = tuple(f"likely_{kind}" for kind in KINDS)
LONGEST = 6

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Begins only behind white space, so long unbroken text is read once.
STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*(?:\x20[^\s0-9@]{0,3}[0-9@]\S*)*")
EDGES = "\"'.,;:!?<>[]{}"


def digits_of(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 if d > "4" else 2 * int(d)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Well-formed entities, leftmost first and without overlap within a kind."""
    found: list[Span] = []
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        # Runs of local characters are read backwards, so a long word costs no more than its length.
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            found.append((start, m.end(), "email"))
            done = at = m.end()
        else:
            at += 1
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 14 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    return found + [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]


def _covered(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of what the spans cover together."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end, _ in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _tokens(stretch: str) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(r"[^\x20]+", stretch)]


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation at its edges."""
    start += len(text[start:end]) - len(text[start:end].lstrip(EDGES))
    return start, start + len(text[start:end].rstrip(EDGES))


def _features(value: str, tokens: int) -> np.ndarray:
    """What a whole segment looks like."""
    digits = digits_of(value)
    n = len(digits)
    parts = value.split(".")
    letters = any(c.isalpha() for c in value)
    return np.array(
        [
            1,
            value.count("@") == 1 and "." in value.partition("@")[2],
            "@" in value,
            letters,
            n < 7,
            7 <= n < 10,
            10 <= n <= 13,
            14 <= n <= 19,
            n > 19,
            14 <= n <= 19 and luhn(digits),
            len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts),
            value[:1] in "+(" and not letters,
            not letters and n > 0 and len(re.findall("[^0-9]+", value)) >= 2,
            not letters and n > 0 and value.isdecimal(),
            tokens > 1,
            tokens > 3,
        ],
        dtype=float,
    )


def _possible(value: str) -> list[int]:
    """Types that a segment can have at all: 0 is ordinary, the others follow ``KINDS``."""
    digits, letters = len(digits_of(value)), any(c.isalpha() for c in value)
    return [0, *(i + 1 for i, fits in enumerate(("@" in value, value.count(".") > 2 and digits > 3, digits > 11 and not letters, 6 < digits < 16 and not letters)) if fits)]


def _segments(stretch: str) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]], np.ndarray]:
    """Tokens, possible segments (first token, end token, type; 0 is ordinary) and their features by type."""
    tokens = _tokens(stretch)
    segments, rows = [], []
    for a in range(len(tokens)):
        for b in range(a + 1, min(a + LONGEST, len(tokens)) + 1):
            start, end = _trimmed(stretch, tokens[a][0], tokens[b - 1][1])
            row = _features(stretch[start:end], b - a)
            for kind in _possible(stretch[start:end]):
                if kind or b == a + 1:
                    segments.append((a, b, kind))
                    rows.append(row)
    return tokens, segments, np.array(rows)


def _divisions(count: int, segments: list[tuple[int, int, int]], scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log sums over all divisions of the tokens before and behind each border."""
    ahead, behind = np.full(count + 1, -np.inf), np.full(count + 1, -np.inf)
    ahead[0] = behind[count] = 0
    for (a, b, _), s in zip(segments, scores):  # segments come by first token
        ahead[b] = np.logaddexp(ahead[b], ahead[a] + s)
    for (a, b, _), s in zip(reversed(segments), scores[::-1]):
        behind[a] = np.logaddexp(behind[a], behind[b] + s)
    return ahead, behind


def fit_field(stretches: list[str], epochs: int = 12, rate: float = 0.3) -> np.ndarray:
    """Weights by type and feature that make the divisions by exact patterns most likely."""
    examples = []
    for stretch in stretches:
        tokens, segments, rows = _segments(stretch)
        exact = {(a, b): KINDS.index(kind) + 1 for a, b, kind in exact_spans(stretch)}
        right, at = np.zeros(len(segments)), 0
        while at < len(tokens):
            for b in range(min(at + LONGEST, len(tokens)), at, -1):
                if kind := exact.get(_trimmed(stretch, tokens[at][0], tokens[b - 1][1]), 0):
                    break
            else:
                b, kind = at + 1, 0
            kind = kind if (at, b, kind) in segments else 0
            b = b if kind else at + 1
            right[segments.index((at, b, kind))] = 1
            at = b
        examples.append((len(tokens), segments, rows, np.array([s[2] for s in segments]), right))
    weights = np.zeros((len(KINDS) + 1, len(_features("", 1))))
    for epoch in range(epochs):
        for count, segments, rows, kinds, right in examples:
            scores = (rows * weights[kinds]).sum(axis=1)
            ahead, behind = _divisions(count, segments, scores)
            chance = np.exp([ahead[a] + s + behind[b] - ahead[count] for (a, b, _), s in zip(segments, scores)])
            np.add.at(weights, kinds, rate / (1 + epoch) * (right - chance)[:, None] * rows)
        weights *= 0.999
    return weights


def likely_spans(stretch: str, weights: np.ndarray) -> list[Span]:
    """Entities of the best division of a stretch."""
    tokens, segments, rows = _segments(stretch)
    scores = (rows * weights[[s[2] for s in segments]]).sum(axis=1)
    best: list[tuple[float, int]] = [(0.0, -1)] + [(-np.inf, -1)] * len(tokens)
    for i, ((a, b, _), s) in enumerate(zip(segments, scores)):
        if best[a][0] + s > best[b][0]:
            best[b] = (best[a][0] + s, i)
    found, at = [], len(tokens)
    while at:
        a, b, kind = segments[best[at][1]]
        if kind:
            found.append((*_trimmed(stretch, tokens[a][0], tokens[b - 1][1]), LIKELY[kind - 1]))
        at = a
    return found


def sample_stretches(docs: DataFrame, rows: int = 600, longest: int = 200) -> list[str]:
    """At most ``rows`` distinct stretches of up to ``longest`` characters, those with the smallest hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = {m[0] for text in batch.column("text").to_pylist() for m in STRETCH.finditer(text or "") if len(m[0]) <= longest}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], names=["stretch"])

    found = docs.select("text").mapInArrow(cut, "stretch string").distinct()
    return [r["stretch"] for r in found.orderBy(F.xxhash64("stretch"), "stretch").limit(rows).collect()]


def scan_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Personal data in each whole text: doc_id, n_email, n_ip, n_card, n_phone, n_likely, base_sha256, spans.

    One row per row of ``docs``; null texts count as empty. Positions count
    characters, and ends are exclusive. ``base_sha256`` covers what the exact
    patterns find. ``spans`` also lists the field's entities where they
    overlap none of those.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                exact, likely = exact_spans(text or ""), []
                starts, ends = _covered(exact)
                for m in STRETCH.finditer(text or ""):
                    for a, b, kind in likely_spans(m[0], shared.value):
                        a, b = a + m.start(), b + m.start()
                        after = bisect_right(ends, a)
                        if a < b and (after == len(ends) or starts[after] >= b):
                            likely.append((a, b, kind))
                counts = [sum(s[2] == kind for s in exact) for kind in KINDS]
                rows.append((*counts, len(likely), digest(joined(exact, KINDS)), joined(exact + likely, KINDS + LIKELY)))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "n_likely", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]], names=names)

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return given.mapInArrow(scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, n_likely long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document of a tables folder."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return scan_personal_data(docs, fit_field(sample_stretches(docs)))
