"""Price forecasts a week ahead, each made only from what was known a week before.

A forecast lies halfway between the latest known price of the market and the mean of its
latest known week: the first follows a change of level, the second evens out single days. Its
range is as wide as the forecasts of the half year before it were wrong.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AHEAD = 7
TEST_DAYS = 84
#: Days over which the errors of earlier forecasts are averaged.
ERROR_DAYS = 180
#: 80 % of normally distributed errors are smaller than this many times their mean size.
RANGE = 1.6
#: Mean relative error that is assumed until a series has forecasts to learn from.
FIRST_ERROR = 0.05

_SERIES = ["product_id", "market_id"]


def daily_prices(quotes: DataFrame) -> DataFrame:
    """Mean price of each product, market and day; quotes without a price or day are left out."""
    return (quotes.filter("modal_price IS NOT NULL AND quote_date IS NOT NULL").groupBy(*_SERIES, "quote_date")
            .agg((F.sum("modal_price").cast("double") / F.count("*")).alias("actual")))


def forecasts(daily: DataFrame) -> DataFrame:
    """Add ``forecast``, ``low`` and ``high`` to each day, whether it has a price or not.

    They are null where the series has no price from ``AHEAD`` or more days before. A series has
    at most one row a day, so its window stays small however many quotes there are.
    """
    days = Window.partitionBy(*_SERIES).orderBy("_day")
    known = days.rangeBetween(Window.unboundedPreceding, -AHEAD)
    week = days.rangeBetween(-2 * AHEAD + 1, -AHEAD)
    past = days.rangeBetween(-AHEAD - ERROR_DAYS, -AHEAD)
    latest = F.last("actual", ignorenulls=True).over(known)
    expected = daily.withColumn("_day", F.unix_date("quote_date")).withColumn(
        "forecast", (latest + F.coalesce(F.avg("actual").over(week), latest)) / 2)
    wrong = expected.withColumn("_error", F.expr("abs(actual - forecast) / nullif(abs(forecast), 0)"))
    spread = RANGE * F.coalesce(F.avg("_error").over(past), F.lit(FIRST_ERROR)) * F.abs("forecast")
    return (wrong.withColumn("_spread", spread).withColumn("low", F.col("forecast") - F.col("_spread"))
            .withColumn("high", F.col("forecast") + F.col("_spread")).drop("_day", "_error", "_spread"))


def latest_day(daily: DataFrame) -> date | None:
    """The last day with a price; None without any."""
    return daily.agg(F.max("quote_date")).first()[0]


def with_next_week(daily: DataFrame, last: date | None) -> DataFrame:
    """The daily prices, and for each series a row without a price for each of the seven days after ``last``."""
    days = F.array(*[F.lit(last).cast("date") + F.lit(n + 1) for n in range(AHEAD)])
    coming = daily.select(*_SERIES).distinct().select(*_SERIES, F.explode(days).alias("quote_date"), F.lit(None).cast("double").alias("actual"))
    return daily.unionByName(coming)


def tested(predicted: DataFrame, last: date | None) -> DataFrame:
    """Forecasts for the days with a price among the ``TEST_DAYS`` that end with ``last``."""
    recent = F.col("quote_date") > F.date_sub(F.lit(last).cast("date"), TEST_DAYS)
    return (predicted.filter(recent & F.col("actual").isNotNull() & F.col("forecast").isNotNull())
            .select(*_SERIES, "quote_date", "actual", "forecast", "low", "high"))
