"""Demand forecasts on the smallest tables and on made-up series."""

import math
import os

import pytest

from tessera.plans.demand import RATES, forecast_levels, monthly_units, product_demand_forecast
from tessera.session import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_month(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = product_demand_forecast(spark, base).collect()
    units = {r.product_id: r.units for r in monthly_units(*(read_table(spark, base, name) for name in ("products", "order_headers", "order_lines")))[0].collect()}
    assert len(rows) == 6 * read_table(spark, base, "products").count() and len({r.month for r in rows}) == 6
    known = [r for r in rows if r.actual is not None]
    assert len(known) == len(rows) / 2 and all(math.isfinite(r.forecast) for r in rows)
    ours = sum((r.forecast - r.actual) ** 2 for r in known)
    assert ours < sum((units[r.product_id][-4] - r.actual) ** 2 for r in known)


def plain_level(series, rate):
    """The weighted mean of a series and the squared errors of its forecasts, straight from their definition."""
    def level(known):
        weights = [rate ** (len(known) - 1 - i) for i in range(len(known))]
        return sum(w * u for w, u in zip(weights, known)) / sum(weights)

    errors = [(level(series[: i - back + 1]) - sold) ** 2 for i, sold in enumerate(series) for back in (1, 2, 3) if i - back + 1 > 0]
    return level(series), sum(errors)


def test_the_rate_with_the_least_error_is_taken(spark):
    steady, rising, unsold = [5, 9, 4, 8, 6, 7, 3, 9] * 3, [10 * i for i in range(24)], [0] * 24
    for group in ([steady, unsold], [rising, steady]):
        frame = spark.createDataFrame(list(enumerate(group)), "product_id long, units array<long>")
        got = {r.product_id: r.level for r in forecast_levels(frame).collect()}
        best = min(RATES, key=lambda rate: sum(plain_level(series, rate)[1] for series in group))
        assert got == {i: pytest.approx(plain_level(series, best)[0]) for i, series in enumerate(group)}


def test_known_months_are_forecast_without_looking_at_them(spark, scratch):
    # Made-up orders: product 1 sells 10 units a month for a year, then 1,000 in each of the last three months.
    orders = [(i, f"2023-{i + 1:02d}-15", 1, 10 if i < 9 else 1000) for i in range(12)]
    frame = spark.createDataFrame(orders, "order_id long, day string, product_id long, quantity int")
    frame.selectExpr("order_id", "CAST(day AS DATE) AS order_date").write.parquet(os.path.join(scratch, "order_headers.parquet"))
    frame.select("order_id", "product_id", "quantity").write.parquet(os.path.join(scratch, "order_lines.parquet"))
    spark.createDataFrame([(1,), (2,)], "product_id long").write.parquet(os.path.join(scratch, "products.parquet"))
    rows = {(r.product_id, str(r.month)): r for r in product_demand_forecast(spark, scratch).collect()}
    assert [(rows[1, m].forecast, rows[1, m].actual) for m in ("2023-10-01", "2023-12-01")] == [(pytest.approx(10), 1000)] * 2
    assert rows[1, "2024-03-01"].forecast > 100 and rows[1, "2024-03-01"].actual is None
    assert rows[2, "2023-11-01"].forecast == 0 and rows[2, "2023-11-01"].actual == 0
