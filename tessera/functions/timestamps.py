"""Parsing timestamps written without zero padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Creation keys of store items: year-month-dayThour:minute and a zone
# designator, where month, day and hour may lack a leading zero.
ITEM_CREATED_FORMAT = "yyyy-M-d'T'H:mmX"


def parse_unpadded(text: Column, fmt: str = ITEM_CREATED_FORMAT) -> Column:
    """The instant written in ``text``; null when the text does not fit ``fmt``."""
    return F.try_to_timestamp(text, F.lit(fmt))
