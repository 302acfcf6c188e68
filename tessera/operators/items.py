"""A keyed item store built from put requests, and the reads it serves.

An item is a sparse map of attributes, each typed ``{"S": text}`` or
``{"N": number-as-text}``. Items are keyed by ``clientid`` and ``created``
(their S text, exactly as given). A put replaces the item with its key whole.

The current table is one aggregation: ``max_by(item, put_id)`` per key. It is
a partial aggregate, so a key's puts are folded on every executor before the
shuffle, and a client with a large share of the puts spreads over its many
``created`` keys. Keys stay plain columns next to the attribute map so that
filters on them reach the Parquet scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.strict_json import only_json

KEYS = ["clientid", "created"]

VALUE = T.StructType([T.StructField("S", T.StringType()), T.StructField("N", T.StringType())])
ATTRS = T.MapType(T.StringType(), VALUE)
PUT_REQUEST = T.StructType(
    [T.StructField("PutRequest", T.StructType([T.StructField("Item", ATTRS)]))]
)
# Numbers travel as text; they are compared as decimals of this type.
NUMBER = "decimal(38,9)"
FINE_NUMBER = "decimal(38,20)"
# Products of two such values keep all decimal places.
FACTOR = "decimal(18,9)"


def parse_puts(puts: DataFrame, request_col: str = "request") -> DataFrame:
    """Parse put-request JSON into ``clientid``, ``created``, ``attrs``, ``parsed`` and ``valid``.

    ``attrs`` holds the attributes other than the two keys. ``parsed`` is
    false for text that is not a put request; ``valid`` is also false when
    either key's S text is missing.
    """
    item = F.from_json(only_json(request_col), PUT_REQUEST, {"mode": "PERMISSIVE"})["PutRequest"]["Item"]
    parsed = puts.withColumn("_item", item)
    clientid = F.col("_item")["clientid"]["S"]
    created = F.col("_item")["created"]["S"]
    attrs = F.map_filter("_item", lambda k, v: ~k.isin(*KEYS))
    return parsed.select(
        *[c for c in puts.columns if c != request_col],
        clientid.alias("clientid"),
        created.alias("created"),
        attrs.alias("attrs"),
        F.col("_item").isNotNull().alias("parsed"),
        (clientid.isNotNull() & created.isNotNull()).alias("valid"),
    )


def current_items(parsed: DataFrame, order_col: str = "put_id") -> DataFrame:
    """Apply valid puts in ``order_col`` order: the last put per key wins, whole."""
    latest = F.max_by(F.struct(F.col("attrs").alias("attrs"), F.col(order_col).alias("last_put_id")), F.col(order_col))
    return (
        parsed.where("valid")
        .groupBy(*KEYS)
        .agg(latest.alias("_latest"))
        .select(*KEYS, "_latest.attrs", F.col("_latest.last_put_id").cast("bigint").alias("last_put_id"))
    )


def item_table(puts: DataFrame) -> DataFrame:
    """The current item table of a put log: clientid, created, attrs, last_put_id."""
    return current_items(parse_puts(puts))


def rejected_puts(puts: DataFrame) -> DataFrame:
    """Puts that were not applied, with the reason."""
    parsed = parse_puts(puts)
    return parsed.where(~F.col("valid")).select(
        *[c for c in puts.columns if c != "request"],
        F.when(~F.col("parsed"), F.lit("unparseable")).otherwise(F.lit("missing_key")).alias("reason"),
    )


def upsert(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply an already folded batch of updates to an item table.

    Both sides hold one row per key. New keys are inserted, keys present in
    both are replaced whole by the update, others stay. ``change`` tells
    which. Applying the same updates again yields the same items.
    """
    b = base.select(*KEYS, F.col("attrs").alias("b_attrs"), F.col("last_put_id").alias("b_put"))
    u = updates.select(*KEYS, F.col("attrs").alias("u_attrs"), F.col("last_put_id").alias("u_put"))
    joined = b.join(u, KEYS, "full_outer")
    updated = F.col("u_put").isNotNull()
    return joined.select(
        *KEYS,
        F.when(updated, F.col("u_attrs")).otherwise(F.col("b_attrs")).alias("attrs"),
        F.when(updated, F.col("u_put")).otherwise(F.col("b_put")).alias("last_put_id"),
        F.when(~updated, F.lit("unchanged"))
        .when(F.col("b_put").isNull(), F.lit("inserted"))
        .otherwise(F.lit("replaced"))
        .alias("change"),
    )


def scan_flat(items: DataFrame) -> DataFrame:
    """Every item and attribute, keys included, one row each: S and N text as given."""
    keys_as_attrs = F.map_from_arrays(
        F.array(*[F.lit(k) for k in KEYS]),
        F.array(*[F.struct(F.col(k).alias("S"), F.lit(None).cast("string").alias("N")) for k in KEYS]),
    )
    full = F.map_concat(keys_as_attrs, F.coalesce(F.col("attrs"), F.create_map().cast(ATTRS)))
    return items.select(*KEYS, F.explode(full).alias("attribute", "value")).select(
        *KEYS, "attribute", F.col("value.S").alias("s"), F.col("value.N").alias("n")
    )


def scan_limit(items: DataFrame, n: int) -> DataFrame:
    """The first n items in key order (byte order of clientid, then created)."""
    return items.select(*KEYS, "attrs").orderBy(*KEYS).limit(n)


def project(items: DataFrame, attribute: str, alias: str | None = None) -> DataFrame:
    """One attribute's S text per item; items without it stay, with null."""
    return items.select(*KEYS, F.col("attrs")[attribute]["S"].alias(alias or attribute))


def number_of(attribute: str) -> Column:
    """An attribute's N value as a number; null for S values, absent attributes or bad numbers."""
    return F.col("attrs")[attribute]["N"].try_cast(NUMBER)


def filter_key(items: DataFrame, clientid: str) -> DataFrame:
    """Items of one client (exact text)."""
    return items.where(F.col("clientid") == clientid).select(*KEYS, "attrs")


def query_key(items: DataFrame, clientid: str) -> DataFrame:
    """Items of one client ordered by their creation key as text."""
    return filter_key(items, clientid).orderBy("created")


# Digits with an optional sign, fraction and exponent. Casts alone also take words such as NaN and suffixes such as 12d.
NUMBER_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def filter_number(items: DataFrame, attribute: str, op: str, value) -> DataFrame:
    """Items whose ``attribute`` has an N value comparing ``op`` to ``value`` numerically."""
    written = F.col("attrs")[attribute]["N"]
    text = F.when(written.rlike(NUMBER_TEXT), written)
    near, exact = text.try_cast("double"), text.try_cast(FINE_NUMBER)
    near_value, exact_value = F.lit(float(value)), F.lit(str(Decimal(str(value)))).try_cast(FINE_NUMBER)
    # Doubles cover every size of number; decimals settle what doubles call equal.
    order = F.when(near != near_value, F.signum(near - near_value)).otherwise(F.coalesce(F.signum(exact - exact_value), F.lit(0.0)))
    order = F.when(near.isNotNull(), order)
    cond = {"=": order == 0, ">": order > 0, ">=": order >= 0, "<": order < 0, "<=": order <= 0}[op]
    return items.where(cond).select(*KEYS, written.alias(f"{attribute}_n"))


def category_totals(items: DataFrame) -> DataFrame:
    """Items per category with total quantity and value (qty × price) as decimals.

    Items whose qty or price is not a number are counted but left out of
    both totals.
    """
    qty, price = number_of("qty"), number_of("price")
    both = qty.isNotNull() & price.isNotNull()
    fine = F.col("attrs")["qty"]["N"].try_cast(FACTOR) * F.col("attrs")["price"]["N"].try_cast(FACTOR)
    return (
        items.select(
            F.col("attrs")["category"]["S"].alias("category"),
            F.when(both, qty).alias("qty"),
            F.when(both, F.coalesce(fine.cast(NUMBER), (qty * price).cast(NUMBER))).alias("value"),
        )
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("qty").cast(NUMBER).alias("qty_total"),
            F.sum("value").cast(NUMBER).alias("value_total"),
        )
    )


def page_items(items: DataFrame, page_size: int, checkpoint) -> DataFrame:
    """Number items in key order and cut them into pages of ``page_size``.

    Positions come from :func:`tessera.operators.ordering.number_rows`, which
    numbers rows globally without moving them all to one task.
    """
    from tessera.operators.ordering import number_rows

    numbered = number_rows(items.select(*KEYS), [], KEYS, checkpoint, name="_n")
    zero_based = F.col("_n") - 1
    return numbered.select(
        *KEYS,
        (F.floor(zero_based / page_size) + 1).cast("int").alias("page"),
        (zero_based % page_size + 1).cast("int").alias("position"),
    )


def history(parsed: DataFrame, checkpoint, order_col: str = "put_id") -> DataFrame:
    """Every version of every item: the put that wrote it and the put that replaced it.

    Puts are numbered within their key in ``order_col`` order without
    sending a busy key to one task, then each version is joined to the next
    version of its key on (key, number). The join key includes the version
    number, so even a key with a large share of the puts spreads over tasks.
    """
    from tessera.operators.ordering import number_rows

    valid = parsed.where("valid").select(*KEYS, F.col(order_col).alias("put_id"), "attrs")
    numbered = number_rows(valid, KEYS, ["put_id"], checkpoint, name="version")
    following = numbered.select(
        *KEYS,
        (F.col("version") - 1).alias("version"),
        F.col("put_id").alias("replaced_by"),
    )
    return numbered.join(following, [*KEYS, "version"], "left").select(
        *KEYS, "version", "put_id", "replaced_by", "attrs", F.col("replaced_by").isNull().alias("current")
    )
