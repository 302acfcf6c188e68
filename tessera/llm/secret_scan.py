"""Find credentials in texts, also those whose parts prove nothing alone.

Strong forms are reported wherever they stand: a value assigned to a name such
as ``password``, access keys with a known prefix, and long hexadecimal
strings. Weak forms are a login name, a random-looking string and an endpoint.
Each is common in clean text, so it is reported only if a complementary part
lies in the same scope: an identifier or endpoint for a secret, a secret for an
identifier or endpoint. A part's scope is the text up to ``SCOPE`` characters
before and behind it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import Span, digest, joined
from tessera.llm.text_arrays import portions
from tessera.session import read_table

BASE = ("assign", "access", "hex")
WEAK = ("login", "random", "endpoint")
SCOPE = 200

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
LOGIN = re.compile(r"""(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.IGNORECASE | re.ASCII)
LOGIN_HINTS = ("user", "login", "client", "account")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"""(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""")


def strong_spans(text: str) -> list[Span]:
    """Spans that need no second part."""
    found: list[Span] = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def _looks_random(value: str) -> bool:
    """Digits, capitals and small letters, mixed and without many repeats."""
    return bool(re.search("[0-9]", value) and re.search("[A-Z]", value) and re.search("[a-z]", value)) and len(set(value)) >= len(value) // 3


def weak_parts(text: str) -> list[Span]:
    """Spans that may be part of a credential."""
    low = text.lower()
    found = [(*m.span(), "random") for m in RANDOM.finditer(text) if _looks_random(m[0])]
    if any(hint in low for hint in LOGIN_HINTS):
        found += [(*m.span(), "login") for m in LOGIN.finditer(text)]
    if "://" in text:
        found += [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)]
    return found


def linked_parts(strong: list[Span], weak: list[Span], scope: int = SCOPE) -> list[Span]:
    """The weak spans with a complementary span within ``scope`` characters, and outside all strong ones."""

    def borders(kinds: tuple[str, ...]) -> tuple[list[int], list[int]]:
        """Sorted starts of the spans of these kinds, and the furthest end up to each."""
        spans = sorted(s for s in strong + weak if s[2] in kinds)
        return [s[0] for s in spans], list(accumulate((s[1] for s in spans), max))

    def meets(part: Span, others: tuple[list[int], list[int]], reach: int) -> bool:
        starts, furthest = others
        at = bisect_left(starts, part[1] + reach)
        return at > 0 and furthest[at - 1] > part[0] - reach

    secrets, names, taken = borders(("assign", "hex", "random")), borders(("access", "login", "endpoint")), borders(BASE)
    return [p for p in weak if not meets(p, taken, 0) and meets(p, names if p[2] == "random" else secrets, scope)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in each whole text: doc_id, n_assign, n_access, n_hex, n_linked, base_sha256, spans.

    One row per row of ``docs``; null texts count as empty. Positions count
    characters, and ends are exclusive. ``base_sha256`` covers the strong spans
    and ``spans`` lists all. A document's parts are joined in its own task, as
    no scope leaves the text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                strong = strong_spans(text or "")
                linked = linked_parts(strong, weak_parts(text or ""))
                counts = [sum(s[2] == kind for s in strong) for kind in BASE]
                rows.append((*counts, len(linked), digest(joined(strong, BASE)), joined(strong + linked, BASE + WEAK)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            names = ["doc_id", "n_assign", "n_access", "n_hex", "n_linked", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]], names=names)

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return given.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, n_linked long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document of a tables folder."""
    return scan_secrets(read_table(spark, base, "documents", ["doc_id", "text"]))
