"""Repairing text whose UTF-8 bytes were decoded as Windows-1252 (``CafÃ©`` for ``Café``).

Spark's built-in functions cannot re-encode a matched run through another
character set, so the repair is an Arrow-batched pandas UDF around a small
per-value helper. Runs of characters that can stand for UTF-8 lead and
continuation bytes are re-encoded as Windows-1252 and decoded as UTF-8; a
run that does not decode cleanly is left exactly as it was, so correct
non-ASCII text is never altered.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Windows-1252 renderings of bytes 0x80-0xBF (UTF-8 continuation bytes) and
# the Latin-1 range, which covers rendered lead bytes 0xC2-0xF4.
_CP1252_HIGH = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ\u0081\u008d\u008f\u0090\u009d"
_RUN = re.compile("[ -ÿ" + re.escape(_CP1252_HIGH) + "]{2,}")
# A cheap JVM-side test for rows that may need the Python helper.
MOJIBAKE_HINT = "[Â-ô][\u0080-¿€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]"


def _fix_run(match: re.Match) -> str:
    run = match.group(0)
    try:
        raw = bytearray()
        for ch in run:
            code = ord(ch)
            raw += bytes([code]) if code in (0x81, 0x8D, 0x8F, 0x90, 0x9D) else ch.encode("cp1252")
        fixed = raw.decode("utf-8")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return run
    return fixed


def repair_value(text: str | None) -> str | None:
    """One value with every mis-decoded run restored."""
    if text is None:
        return None
    return _RUN.sub(_fix_run, text)


# Executors need not have this package installed: the helper travels with
# the task, serialised by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(T.StringType())
def _repair(texts: pd.Series) -> pd.Series:
    return texts.map(repair_value, na_action="ignore")


def repair_value_column(col: Column | str) -> Column:
    """The Python helper applied to every row of the column; use on rows that need it."""
    c = F.col(col) if isinstance(col, str) else col
    return _repair(c)


def repair_text(col: Column | str) -> Column:
    """The column with UTF-8 text that was read as Windows-1252 restored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(MOJIBAKE_HINT), _repair(c)).otherwise(c)
