"""Column types of CSV exports whose layout nobody wrote down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.csv import TEXT_OPTIONS, read_csv_text
from tessera.sources.lake import declare_table, quote_ident

CATALOGUE = "table_name string, column_name string, position int, type string, nullable boolean, max_length int"

# A leading zero marks a code, not a number, unless it stands alone before the point.
WHOLE = r"\A-?(0|[1-9][0-9]*)\z"
DECIMAL = r"\A(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"
DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _fits(value: Column) -> dict[str, Column]:
    """Whether a text is written as a value of each type, narrowest type first."""
    return {
        "bigint": value.rlike(WHOLE) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(DECIMAL),
        "date": value.rlike(DAY) & value.try_cast("date").isNotNull(),
    }


def column_types(export: DataFrame) -> list[tuple[str, int, str, bool, int | None]]:
    """Name, position, type, whether values are missing, and longest text of each column of a text table.

    The type is the first of bigint, double and date that every present value
    fits as it is written, or else string; only a string column has a longest
    text. Null and empty values are missing. All columns are examined in one
    scan, and tasks send back one row each.
    """
    def facts(name: str) -> Column:
        value = F.col(quote_ident(name))
        present = value != ""
        others = [(~F.bool_or(present & ~fits)).alias(kind) for kind, fits in _fits(value).items()]
        return F.struct(F.count_if(present).alias("present"), F.count(F.lit(1)).alias("rows"), F.max(F.char_length(value)).alias("longest"), *others)

    found = export.agg(*[facts(name).alias(str(i)) for i, name in enumerate(export.columns)]).first()
    columns = []
    for i, name in enumerate(export.columns):
        fact = found[i]
        kind = next((k for k in ("bigint", "double", "date") if fact["present"] and fact[k]), "string")
        columns.append((name, i + 1, kind, fact["present"] < fact["rows"], (fact["longest"] or 0) if kind == "string" else None))
    return columns


def declare_exports(spark: SparkSession, database: str, exports: dict[str, str], *, multiline: bool = True) -> DataFrame:
    """Declare a table in ``database`` over each CSV export (name and path) with the column types found in it.

    Returns the catalogue: table_name, column_name, position, type, nullable,
    max_length. Quoted fields may hold line breaks unless ``multiline`` is
    off, which lets several tasks read one file.
    """
    catalogue = []
    for table, path in exports.items():
        columns = column_types(read_csv_text(spark, path, multiline=multiline))
        schema = T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, _, kind, _, _ in columns])
        options = {key: TEXT_OPTIONS[key] for key in ("header", "sep", "quote", "escape")} | {"multiLine": str(multiline).lower()}
        declare_table(spark, f"{quote_ident(database)}.{quote_ident(table)}", schema, path, fmt="csv", options=options)
        catalogue += [(table, *column) for column in columns]
    return spark.createDataFrame(catalogue, CATALOGUE)
