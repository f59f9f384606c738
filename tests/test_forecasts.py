"""Price forecasts against a plain calculation, and what they may know."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import mean

import pytest

from price_warehouse import catalog
from price_warehouse.operators import forecasts

START = date(2024, 1, 1)
QUOTES = "quote_id long, product_id long, market_id long, quote_date date, modal_price decimal(12,2)"


def _forecasts(spark, prices):
    """``prices``: (market, day number, price)."""
    rows = [(i, 1, m, START + timedelta(d), p) for i, (m, d, p) in enumerate(prices)]
    daily = forecasts.daily_prices(spark.createDataFrame(rows, "quote_id long, product_id long, market_id long, quote_date date, modal_price double"))
    last = forecasts.latest_day(daily)
    found = forecasts.forecasts(forecasts.with_next_week(daily, last)).collect()
    return {(r.market_id, (r.quote_date - START).days): r for r in found}


def test_forecasts_equal_a_plain_calculation(spark):
    series = {d: 100.0 + (d * 37) % 23 for d in range(0, 60) if d % 6}
    found = _forecasts(spark, [(5, d, p) for d, p in series.items()] + [(5, 1, series[1]), (5, 2, None), (6, 59, 10.0)])
    expected = {}
    for day in [*series, *range(60, 67)]:
        if known := [d for d in series if d <= day - 7]:
            week = [series[d] for d in known if d > day - 14]
            latest = series[max(known)]
            expected[day] = (latest + (mean(week) if week else latest)) / 2
    for day in [*series, *range(60, 67)]:
        row = found[5, day]
        if day not in expected:
            assert row.forecast is row.low is row.high is None
            continue
        errors = [abs(series[d] - expected[d]) / expected[d] for d in expected if d in series and d <= day - 7]
        spread = 1.6 * (mean(errors) if errors else 0.05) * expected[day]
        assert (row.forecast, row.low, row.high) == pytest.approx((expected[day], expected[day] - spread, expected[day] + spread))
    assert found[6, 59].forecast is None and found[6, 66].forecast == 10


def test_a_price_changes_nothing_less_than_a_week_after_it(spark):
    prices = [(1, d, 50.0 + d % 9) for d in range(40)]
    before, after = _forecasts(spark, prices), _forecasts(spark, [(m, d, 500.0 if d == 20 else p) for m, d, p in prices])
    changed = {d for _, d in before if before[1, d].forecast != after[1, d].forecast or before[1, d].high != after[1, d].high}
    assert min(changed) == 27


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecasts_beat_the_latest_price_and_their_ranges_hold(spark, data_root, size):
    found = catalog.price_forecast(spark, f"{data_root}/{size}").toPandas()
    quotes = spark.read.parquet(f"{data_root}/{size}/daily_quotes.parquet")
    known = {(r.product_id, r.market_id, r.quote_date): r.actual for r in forecasts.daily_prices(quotes).collect()}

    def latest(row):
        day = row.quote_date - timedelta(7)
        while (row.product_id, row.market_id, day) not in known:
            day -= timedelta(1)
        return known[row.product_id, row.market_id, day]

    naive = mean(abs(r.actual - latest(r)) for r in found.itertuples())
    assert (found.actual - found.forecast).abs().mean() <= naive
    assert 0.7 <= found.actual.between(found.low, found.high).mean() <= 0.9


def test_no_quotes_give_no_forecasts(spark, tmp_path):
    spark.createDataFrame([], QUOTES).write.parquet(str(tmp_path / "daily_quotes.parquet"))
    assert catalog.price_forecast(spark, str(tmp_path)).count() == 0
