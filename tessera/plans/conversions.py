"""Reading text exports back into their types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_HEADER_TYPES = {
    "order_id": "bigint",
    "order_date": "date",
    "shipped_date": "date",
    "subtotal": "decimal(19,2)",
    "freight": "float",
}


def coerce_columns(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to ``types``; text that does not convert becomes null."""
    return text.select(*[F.col(c).try_cast(t).alias(c) for c, t in types.items()])


def coerce_order_headers(text: DataFrame) -> DataFrame:
    """Order headers exported as text, cast back to their types."""
    return coerce_columns(text, ORDER_HEADER_TYPES)
