"""Analytics over the current-price (bronze) table and the star schema.

All of them are aggregations with a map-side partial step (counts, min/max,
sketches), so a market holding a large share of the rows is combined before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from price_warehouse.plans.tables import ensure_checkpoint_dir
from price_warehouse.schemas import PRICE_KEY

MARKET = ["state", "district", "market"]


def exact_mean(col: str) -> Column:
    """Mean of a decimal column as double: the exact decimal sum divided once by the count.

    Summing doubles would make the last digit depend on the order rows are added in.
    """
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
SERIES = ["state", "district", "market", "commodity_code", "variety"]


def latest_prices(bronze: DataFrame) -> DataFrame:
    """Latest reported row of each market, commodity code and variety (largest arrival day)."""
    others = [c for c in bronze.columns if c not in SERIES]
    latest = bronze.groupBy(*SERIES).agg(F.max_by(F.struct(*others), F.col("arrival_date")).alias("_r"))
    return latest.select(*SERIES, "_r.*").select(*bronze.columns)


def daily_commodity_stats(bronze: DataFrame) -> DataFrame:
    """Per commodity code and day: rows, reporting markets and the spread of modal prices."""
    return (bronze.where(F.col("modal_price").isNotNull())
            .groupBy("commodity_code", "arrival_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(*MARKET).alias("n_markets"),
                 F.min("modal_price").alias("min_modal_price"),
                 F.max("modal_price").alias("max_modal_price"),
                 exact_mean("modal_price").alias("avg_modal_price")))


def reporting_gaps(bronze: DataFrame) -> DataFrame:
    """Per market: first and last day, days with data and days inside the span without any price."""
    g = bronze.groupBy(*MARKET).agg(
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"),
        F.count_distinct("arrival_date").alias("days_with_data"))
    span = F.datediff(F.col("last_date"), F.col("first_date")) + 1
    return g.withColumn("missing_days", (span - F.col("days_with_data")).cast("long"))


def market_commodities(bronze: DataFrame) -> DataFrame:
    """Per market and commodity code: trading days, varieties and the traded span."""
    return bronze.groupBy(*MARKET, "commodity_code").agg(
        F.count_distinct("arrival_date").alias("n_days"),
        F.count_distinct("variety").alias("n_varieties"),
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"))


def modal_price_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of modal prices per commodity code.

    ``percentile_approx`` merges fixed-size sketches, so its memory per group does
    not grow with the group; the rank error is at most 1/accuracy of the count.
    """
    return (bronze.where(F.col("modal_price").isNotNull())
            .groupBy("commodity_code")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("modal_price", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("modal_price", 0.9, accuracy).alias("p90")))


def distinct_keys_per_state(valid_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct price keys per state with HyperLogLog++ (relative error ``rsd``)."""
    return valid_rows.groupBy("state").agg(
        F.approx_count_distinct(F.struct(*PRICE_KEY), rsd).alias("approx_keys"))


def monthly_prices(fact: DataFrame, dim_date: DataFrame, dim_commodity: DataFrame) -> DataFrame:
    """Monthly modal-price statistics per commodity over the star schema (calendar year and month)."""
    star = (fact.join(dim_date.select("date_id", "year", "month"), "date_id", "inner")
            .join(dim_commodity.select(F.col("commodity_sk").alias("commodity_id"),
                                       "commodity_code", "commodity_name"), "commodity_id", "inner"))
    return star.groupBy("commodity_code", "commodity_name", "year", "month").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct("market_id").alias("n_markets"),
        F.min("modal_price").alias("min_modal_price"),
        F.max("modal_price").alias("max_modal_price"),
        exact_mean("modal_price").alias("avg_modal_price"),
    ).select("commodity_code", "commodity_name", "year", "month", "n_facts", "n_markets",
             "min_modal_price", "max_modal_price", "avg_modal_price")


# Robust z-score above which a price is flagged (the usual 3.5 cut for median/MAD scores).
ANOMALY_THRESHOLD = 3.5
# Scale making the median absolute deviation comparable to a standard deviation.
MAD_SCALE = 1.4826


def anomaly_scores(bronze: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each current modal price against its commodity-and-market history.

    The score is a robust z-score: distance to the group median in units of the
    scaled median absolute deviation, both taken with ``percentile_approx`` sketches
    so a very large market does not need its history in one task. Groups whose
    prices do not vary get a score of 0 for prices at the median.
    """
    group = MARKET + ["commodity_code"]
    priced = bronze.where(F.col("modal_price").isNotNull()).withColumn("_x", F.col("modal_price").cast("double"))
    medians = priced.groupBy(*group).agg(F.percentile_approx("_x", 0.5, 10_000).alias("median_price"))
    dev = priced.join(medians, group, "inner").withColumn("_d", F.abs(F.col("_x") - F.col("median_price")))
    mads = dev.groupBy(*group).agg(F.percentile_approx("_d", 0.5, 10_000).alias("_mad"),
                                   F.count(F.lit(1)).alias("n_history"))
    scored = dev.join(mads, group, "inner")
    scale = F.col("_mad") * F.lit(MAD_SCALE)
    score = (F.when(scale > 0, F.col("_d") / scale)
             .when(F.col("_d") == 0, F.lit(0.0))
             .otherwise(F.lit(float("inf"))))
    return scored.select(
        *PRICE_KEY, "modal_price", "median_price", (F.col("_mad") * MAD_SCALE).alias("scaled_mad"),
        "n_history", score.alias("anomaly_score"), (score > threshold).alias("is_anomaly"))


# Approximate 5% critical value of the Engle-Granger test with two series and a constant.
ENGLE_GRANGER_CRITICAL_5PCT = -3.34
MIN_COMMON_DAYS = 30


def _daily_series(priced: DataFrame) -> DataFrame:
    """One row for each market and commodity: ``id``, and ``days`` with the mean price of each day, in day order.

    A series has at most one entry a day, so it stays small, and later joins move numbers
    instead of the names of both markets for every day.
    """
    market = ["commodity_code", *MARKET]
    daily = priced.repartition(*market).groupBy(*market, "arrival_date").agg(exact_mean("modal_price").alias("y"))
    days = F.map_from_entries(F.array_sort(F.collect_list(F.struct("arrival_date", "y"))))
    return daily.groupBy(*market).agg(days.alias("days")).withColumn("id", F.monotonically_increasing_id()).checkpoint()


def _next_with_common_days(series: DataFrame, min_days: int) -> DataFrame:
    """For each series, ``_shared``: the first one behind it in its state with ``min_days`` of the same days.

    Each turn looks twice as far ahead as the one before, for the series that found none yet,
    so their number of turns grows with the logarithm of the markets of a state.
    """
    state = Window.partitionBy("commodity_code", "state")
    dates = series.select("id", F.map_keys("days").alias("_dates")).where(F.size("_dates") >= min_days)
    placed = (series.where(F.size("days") >= min_days)
              .select("id", "commodity_code", "state", F.row_number().over(state.orderBy("district", "market")).alias("_place"), F.count("*").over(state).cast("int").alias("_last"))).checkpoint()
    others = placed.select("commodity_code", "state", F.col("id").alias("_other"), F.col("_place").alias("_behind"))
    left = placed.where("_place < _last")
    found, ahead = left.select("id", F.col("id").alias("_shared")).limit(0), 1
    while not left.isEmpty():
        behind = F.sequence(F.col("_place") + ahead, F.least(F.col("_place") + 2 * ahead - 1, F.col("_last")))
        near = left.select("id", "commodity_code", "state", F.explode(behind).alias("_behind")).join(others, ["commodity_code", "state", "_behind"])
        shared = (near.select("id", "_other", "_behind").join(dates, "id")
                  .join(dates.withColumnsRenamed({"id": "_other", "_dates": "_other_dates"}), "_other")
                  .where(F.size(F.array_intersect("_dates", "_other_dates")) >= min_days)
                  .groupBy("id").agg(F.min_by("_other", "_behind").alias("_shared")))
        ahead *= 2
        looked = left.join(shared, "id", "left").checkpoint()
        found = found.union(looked.where("_shared IS NOT NULL").select("id", "_shared"))
        left = looked.where(F.col("_shared").isNull() & (F.col("_place") + ahead <= F.col("_last"))).drop("_shared")
    return found


def cointegrated_neighbours(bronze: DataFrame, min_days: int = MIN_COMMON_DAYS) -> DataFrame:
    """Engle-Granger test of each market against the next one of its state that trades the same commodity.

    Markets stand in the order of district and name, and the next one is the first behind a
    market that has prices on at least ``min_days`` of the same days. Cointegration carries
    over from pair to pair, so such neighbours show which markets move together without
    testing all pairs. Step 1 regresses the market's daily mean price on its neighbour's,
    step 2 runs a Dickey-Fuller regression without lags on the residuals in day order.

    Every market but the last has a row. ``status`` is ``tested``, ``few_days`` (no market behind it
    shares ``min_days`` days; the row names the one right behind it) or ``no_variation`` (the
    regression has no solution); only tested pairs have ``adf_stat``.
    """
    ensure_checkpoint_dir(bronze.sparkSession)
    series = _daily_series(bronze.where(F.col("modal_price").isNotNull()).select(*MARKET, "commodity_code", "arrival_date", "modal_price"))
    chain = Window.partitionBy("commodity_code", "state").orderBy("district", "market")
    follows = series.select("id", F.lead("id").over(chain).alias("_next")).where("_next IS NOT NULL")
    pairs = follows.join(_next_with_common_days(series, min_days), "id", "left").select("id", F.coalesce("_shared", "_next").alias("_next"))
    other = series.select(F.col("id").alias("_next"), F.col("district").alias("other_district"), F.col("market").alias("other_market"), F.col("days").alias("_other_days"))
    pair = ["commodity_code", *MARKET, "other_district", "other_market"]
    both = F.expr("filter(map_values(map_zip_with(days, _other_days, (day, y, x) -> struct(day, y, x))), d -> d.y IS NOT NULL AND d.x IS NOT NULL)")
    common = pairs.join(series, "id").join(other, "_next").select(*pair, F.explode_outer(both).alias("_day"))
    fit = common.groupBy(*pair).agg(F.count("_day").alias("n_days"), F.regr_intercept("_day.y", "_day.x").alias("alpha"),
                                    F.regr_slope("_day.y", "_day.x").alias("beta"), F.array_sort(F.collect_list("_day")).alias("_days"))
    residuals = fit.withColumn("_e", F.expr("transform(_days, d -> d.y - alpha - beta * d.x)")).withColumn("m", F.greatest(F.size("_e") - 1, F.lit(0)))
    steps = residuals.withColumn("_steps", F.expr("zip_with(slice(_e, 1, m), slice(_e, 2, m), (e1, e) -> struct(e1, e - e1 AS de))"))
    sums = steps.withColumns({name: F.expr(f"aggregate(_steps, 0D, (total, s) -> total + {a} * {b})")
                              for name, a, b in (("s_de_e1", "s.de", "s.e1"), ("s_e1", "s.e1", "s.e1"), ("s_de", "s.de", "s.de"))})
    gamma = F.try_divide("s_de_e1", "s_e1")
    error = F.sqrt(F.try_divide(F.try_divide(F.greatest(F.col("s_de") - gamma * F.col("s_de_e1"), F.lit(0.0)), F.col("m") - 1), F.col("s_e1")))
    tested = sums.withColumn("_stat", F.try_divide(gamma, error))
    status = F.when(F.col("n_days") < min_days, "few_days").when(F.col("_stat").isNull(), "no_variation").otherwise("tested")
    return (tested.withColumn("status", status)
            .withColumn("adf_stat", F.when(F.col("status") == "tested", F.col("_stat")))
            .select(*pair, "n_days", "alpha", "beta", "status", "adf_stat",
                    (F.col("adf_stat") < ENGLE_GRANGER_CRITICAL_5PCT).alias("cointegrated")))


def _bronze_sql() -> str:
    # Imported lazily: the statements below read the current-price statement.
    from price_warehouse.plans.bronze import CURRENT_PRICES_SQL
    return CURRENT_PRICES_SQL


_B = _bronze_sql()

# latest_market_prices: the latest day's row per market, code and variety (DuckDB).
LATEST_PRICES_SQL = f"""
SELECT state, district, market, commodity, variety, grade, arrival_date, min_price, max_price, modal_price,
       commodity_code, batch_id
FROM ({_B})
QUALIFY row_number() OVER (PARTITION BY state, district, market, commodity_code, variety ORDER BY arrival_date DESC) = 1
"""

# daily_commodity_summary: per code and day, markets and modal-price spread (DuckDB).
DAILY_COMMODITY_SQL = f"""
SELECT commodity_code, arrival_date, count(*) AS n_rows, count(DISTINCT (state, district, market)) AS n_markets,
       min(modal_price) AS min_modal_price, max(modal_price) AS max_modal_price,
       CAST(sum(modal_price) AS DOUBLE) / count(modal_price) AS avg_modal_price
FROM ({_B}) WHERE modal_price IS NOT NULL GROUP BY commodity_code, arrival_date
"""

# market_reporting_gaps: reporting span and days without data per market (DuckDB).
REPORTING_GAPS_SQL = f"""
SELECT state, district, market, min(arrival_date) AS first_date, max(arrival_date) AS last_date,
       count(DISTINCT arrival_date) AS days_with_data,
       date_diff('day', min(arrival_date), max(arrival_date)) + 1 - count(DISTINCT arrival_date) AS missing_days
FROM ({_B}) GROUP BY state, district, market
"""

# market_commodity_pairs: trading days, varieties and span per market and code (DuckDB).
MARKET_COMMODITIES_SQL = f"""
SELECT state, district, market, commodity_code, count(DISTINCT arrival_date) AS n_days,
       count(DISTINCT variety) AS n_varieties, min(arrival_date) AS first_date, max(arrival_date) AS last_date
FROM ({_B}) GROUP BY state, district, market, commodity_code
"""
