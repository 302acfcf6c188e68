"""Lists of found text spans as strings, and their digests."""

from __future__ import annotations

import hashlib

Span = tuple[int, int, str]


def joined(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start, then in the order of ``kinds``, joined by commas."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], rank[s[2]], s[1])))


def digest(text: str) -> str:
    """Lowercase hexadecimal SHA-256."""
    return hashlib.sha256(text.encode()).hexdigest()
