"""Whole-text JSON checks.

Spark's JSON functions read the first value of a text and ignore what follows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def only_json(text: Column | str) -> Column:
    """The text if it is one JSON value and nothing else, otherwise null.

    The text is read as the first element of a list whose second element is
    the text's own hash. The hash is found there only if the value ends where
    the text ends; no text can hold its own hash to pretend that.
    """
    c = F.col(text) if isinstance(text, str) else text
    mark = F.md5(c)
    parts = F.from_json(F.concat(F.lit("["), c, F.lit(',"'), mark, F.lit('"]')), "array<string>")
    return F.when((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), c)
