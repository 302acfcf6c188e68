"""Demand forecasts from past orders.

A product's forecast is a mean of its monthly units in which each month
weighs less than the one after it. How fast the weights fall is not fixed: of
several rates, the one that would have forecast the earlier months best, over
all products, is taken. A rate of one is the mean of all months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpointed, read_table

RATES = (0.5, 0.7, 0.8, 0.9, 0.95, 0.98, 1.0)
AHEAD = 3


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def monthly_units(products: DataFrame, headers: DataFrame, lines: DataFrame) -> tuple[DataFrame, int]:
    """Units of every product in each month as an array (product_id, units), and the number of the last month.

    The array runs from the first to the last month with any order and holds
    0 where nothing was sold. Its length depends on the calendar alone.
    """
    headers = headers.select("order_id", _month_number(F.col("order_date")).alias("month"))
    first, last = headers.agg(F.min("month"), F.max("month")).first()
    sold = lines.join(headers, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))
    months = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))
    units = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0)))
    return checkpointed(products.join(months, "product_id", "left").select("product_id", units.alias("units"))), last


def _smoothed(units: Column, rate: float) -> Column:
    """A struct with ``level``, the weighted mean of all months, and ``error``.

    ``error`` sums up the squared errors of forecasting each month from the
    levels one to three months before it.
    """
    zero = F.lit(0.0)
    start = F.struct(zero.alias("total"), zero.alias("weight"), F.array().cast("array<double>").alias("levels"), zero.alias("error"))

    def step(state: Column, sold: Column) -> Column:
        missed = F.aggregate(state["levels"], zero, lambda sum_, level: sum_ + (level - sold) * (level - sold))
        total, weight = state["total"] * rate + sold, state["weight"] * rate + 1
        levels = F.slice(F.concat(F.array(total / weight), state["levels"]), 1, AHEAD)
        return F.struct(total.alias("total"), weight.alias("weight"), levels.alias("levels"), (state["error"] + missed).alias("error"))

    return F.aggregate(units, start, step, lambda s: F.struct(F.coalesce(F.get(s["levels"], F.lit(0)), zero).alias("level"), s["error"].alias("error")))


def forecast_levels(series: DataFrame) -> DataFrame:
    """``series`` (product_id, units) with ``level``, the units expected in each coming month."""
    tried = series.select("*", *[_smoothed(F.col("units"), rate).alias(f"rate_{i}") for i, rate in enumerate(RATES)])
    errors = tried.agg(*[F.sum(f"rate_{i}.error") for i in range(len(RATES))]).first()
    best = min(range(len(RATES)), key=lambda i: errors[i] or 0.0)
    return series.select("*", _smoothed(F.col("units"), RATES[best])["level"].alias("level"))


def product_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Units of every product expected in the last three known months and the three after them.

    Forecasts of known months use only the months before all three, so their
    difference from ``actual`` shows what the forecasts are worth.
    """
    series, last = monthly_units(*(read_table(spark, base, name) for name in ("products", "order_headers", "order_lines")))
    known = F.greatest(F.size("units") - AHEAD, F.lit(0))
    past = forecast_levels(series.select("product_id", F.slice("units", 1, known).alias("units"), F.slice("units", known + 1, AHEAD).alias("actual")))
    coming = forecast_levels(series).withColumn("actual", F.array().cast("array<bigint>"))

    def months(levels: DataFrame, first: int) -> DataFrame:
        each = levels.select("product_id", "level", "actual", F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))).alias("i"))
        number = F.col("i") + first
        month = F.make_date((number / 12).cast("int"), number % 12 + 1, F.lit(1))
        return each.select("product_id", month.alias("month"), F.col("level").alias("forecast"), F.get("actual", F.col("i")).alias("actual"))

    return months(past, last - AHEAD + 1).unionByName(months(coming, last + 1))
