"""Star-schema dimensions: members from bronze, insert-only loads, calendar and lookups.

Dimensions grow with distinct members (72 commodity codes, markets with the
square root of the data, a bounded day span), not with rows, so their ranking
windows stay small. Lookups are plain equi-joins; Spark broadcasts a dimension
only when its measured size is under the broadcast threshold and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.operators.merge import assign_surrogate_keys, insert_if_absent
from price_warehouse.schemas import DIM_DATE, PRICE_KEY

DIMENSION_ATTRIBUTES = ["commodity", "commodity_code", "state", "district", "market", "variety", "arrival_date"]


def complete_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows carrying every attribute the dimensions need (empty strings count as values)."""
    cond = F.lit(True)
    for c in DIMENSION_ATTRIBUTES:
        cond = cond & F.col(c).isNotNull()
    return bronze.where(cond)


def code_name_pairs(bronze: DataFrame) -> DataFrame:
    """Distinct (commodity_code, commodity) pairs with a name."""
    return bronze.where(F.col("commodity").isNotNull()).select("commodity_code", "commodity").distinct()


def arrival_bounds(bronze: DataFrame) -> DataFrame:
    """Exactly one row: first and last arrival day (both NULL on an empty table)."""
    return bronze.agg(F.min("arrival_date").alias("start_date"), F.max("arrival_date").alias("end_date"))


def day_spine(bounds: DataFrame) -> DataFrame:
    """Every day from start_date to end_date inclusive; no rows when the bounds are NULL."""
    days = F.sequence(F.col("start_date"), F.col("end_date"), F.expr("INTERVAL 1 DAY"))
    return bounds.select(F.explode(days).alias("full_date"))


def calendar(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each day: ISO weekday (Monday 1) and ISO week beside the calendar year."""
    d = F.col("full_date")
    iso_dow = F.weekday(d) + 1
    return spine.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        iso_dow.cast("smallint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (iso_dow >= 6).alias("is_weekend"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
    ).select(*DIM_DATE.fieldNames())


def commodity_members(bronze: DataFrame) -> DataFrame:
    """One row per code with a name: the smallest name seen (binary order)."""
    return (bronze.where(F.col("commodity").isNotNull()).groupBy("commodity_code")
            .agg(F.min("commodity").alias("commodity_name")))


def market_members(bronze: DataFrame) -> DataFrame:
    """Distinct (market_name, district, state) with all three present, compared exactly."""
    return (bronze.where(F.col("market").isNotNull() & F.col("district").isNotNull() & F.col("state").isNotNull())
            .select(F.col("market").alias("market_name"), "district", "state").distinct())


def variety_members(bronze: DataFrame, dim_commodity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (variety_name, commodity_sk) of rows whose code resolves, and the rows that do not."""
    codes = first_ids(dim_commodity, ["commodity_code"], "commodity_sk")
    resolved = bronze.join(codes, "commodity_code", "inner")
    members = resolved.select(F.col("variety").alias("variety_name"), "commodity_sk").distinct()
    rejects = bronze.join(codes, "commodity_code", "left_anti")
    return members, rejects


@dataclass
class DimensionLoad:
    """A dimension after a load and the rows this load inserted."""

    table: DataFrame
    inserted: DataFrame


def load_dimension(stored: DataFrame, members: DataFrame, key: list[str], sk_col: str,
                   order_cols: list[str]) -> DimensionLoad:
    """Insert members whose key is not stored, numbered after the stored maximum id.

    Stored rows never change, so ids are stable across loads; reloading the same
    members inserts nothing.
    """
    new = insert_if_absent(stored, members, key)
    keyed = assign_surrogate_keys(stored, new, sk_col, order_cols).select(*stored.columns)
    return DimensionLoad(stored.unionByName(keyed), keyed)


def load_dim_commodity(stored: DataFrame, bronze: DataFrame) -> DimensionLoad:
    return load_dimension(stored, commodity_members(bronze), ["commodity_code"], "commodity_sk", ["commodity_code"])


def load_dim_market(stored: DataFrame, bronze: DataFrame) -> DimensionLoad:
    order = ["market_name", "district", "state"]
    return load_dimension(stored, market_members(bronze), order, "market_sk", order)


def load_dim_variety(stored: DataFrame, bronze: DataFrame, dim_commodity: DataFrame) -> tuple[DimensionLoad, DataFrame]:
    members, rejects = variety_members(bronze, dim_commodity)
    order = ["variety_name", "commodity_sk"]
    return load_dimension(stored, members, order, "variety_sk", order), rejects


def load_dim_date(stored: DataFrame, bronze: DataFrame) -> DimensionLoad:
    """Add the spine days not yet stored; the spine spans the stored days and the new rows' days."""
    known = bronze.select("arrival_date").unionByName(stored.select(F.col("full_date").alias("arrival_date")))
    days = calendar(day_spine(arrival_bounds(known)))
    new = insert_if_absent(stored, days, ["date_id"]).select(*stored.columns)
    return DimensionLoad(stored.unionByName(new), new)


def first_ids(dim: DataFrame, key: list[str], sk_col: str) -> DataFrame:
    """One id per natural key: the smallest, i.e. first inserted.

    Stored dimensions are never changed, and a stored table may hold the same
    natural key twice under two ids; a lookup must still find exactly one.
    """
    return dim.groupBy(*key).agg(F.min(sk_col).alias(sk_col))


def with_commodity_sk(bronze: DataFrame, dim_commodity: DataFrame) -> DataFrame:
    codes = first_ids(dim_commodity, ["commodity_code"], "commodity_sk")
    return bronze.join(codes, "commodity_code", "left")


def with_date_id(bronze: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates = dim_date.select(F.col("full_date").alias("arrival_date"), "date_id")
    return bronze.join(dates, "arrival_date", "left")


def with_market_sk(bronze: DataFrame, dim_market: DataFrame) -> DataFrame:
    markets = first_ids(dim_market, ["market_name", "district", "state"], "market_sk").withColumnRenamed(
        "market_name", "market")
    return bronze.join(markets, ["market", "district", "state"], "left")


def with_variety_sk(bronze_with_commodity: DataFrame, dim_variety: DataFrame) -> DataFrame:
    varieties = dim_variety.select(F.col("variety_name").alias("variety"), "commodity_sk", "variety_sk")
    return bronze_with_commodity.join(varieties, ["variety", "commodity_sk"], "left")


def lookup_columns(df: DataFrame, extra: list[str]) -> DataFrame:
    return df.select(*PRICE_KEY, *extra)


def _star_ctes(bronze_sql: str, stored_commodity: bool = False, stored_market: bool = False) -> str:
    """DuckDB CTEs b, dim_c, dim_m, dim_v, dim_d, resolved and fact for a star loaded from ``bronze_sql``."""
    if stored_commodity:
        dim_c = """
  SELECT commodity_sk, commodity_name, commodity_code FROM commodity_dim
  UNION ALL
  SELECT CAST((SELECT coalesce(max(commodity_sk), 0) FROM commodity_dim)
              + row_number() OVER (ORDER BY commodity_code) AS INTEGER), commodity_name, commodity_code
  FROM (SELECT commodity_code, min(commodity) AS commodity_name FROM b WHERE commodity IS NOT NULL
        GROUP BY commodity_code) WHERE commodity_code NOT IN (SELECT commodity_code FROM commodity_dim)"""
    else:
        dim_c = """
  SELECT CAST(row_number() OVER (ORDER BY commodity_code) AS INTEGER) AS commodity_sk, commodity_name, commodity_code
  FROM (SELECT commodity_code, min(commodity) AS commodity_name FROM b WHERE commodity IS NOT NULL
        GROUP BY commodity_code)"""
    members = """(SELECT DISTINCT market AS market_name, district, state FROM b
        WHERE market IS NOT NULL AND district IS NOT NULL AND state IS NOT NULL)"""
    if stored_market:
        dim_m = f"""
  SELECT market_sk, market_name, district, state FROM market_dim
  UNION ALL
  SELECT CAST((SELECT coalesce(max(market_sk), 0) FROM market_dim)
              + row_number() OVER (ORDER BY market_name, district, state) AS INTEGER), market_name, district, state
  FROM {members} m
  WHERE NOT EXISTS (SELECT 1 FROM market_dim s WHERE s.market_name = m.market_name
                    AND s.district = m.district AND s.state = m.state)"""
    else:
        dim_m = f"""
  SELECT CAST(row_number() OVER (ORDER BY market_name, district, state) AS INTEGER) AS market_sk,
         market_name, district, state
  FROM {members}"""
    return f"""
b AS ({bronze_sql}),
dim_c AS ({dim_c}),
dim_m AS ({dim_m}),
dim_v AS (
  SELECT CAST(row_number() OVER (ORDER BY variety_name, commodity_sk) AS INTEGER) AS variety_sk,
         variety_name, commodity_sk
  FROM (SELECT DISTINCT b.variety AS variety_name, c.commodity_sk FROM b
        JOIN (SELECT commodity_code, min(commodity_sk) AS commodity_sk FROM dim_c GROUP BY ALL) c USING (commodity_code))
),
spine AS (
  SELECT CAST(unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY)) AS DATE) AS full_date
  FROM b
),
dim_d AS (
  SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
         CAST(day(full_date) AS SMALLINT) AS day, CAST(month(full_date) AS SMALLINT) AS month,
         monthname(full_date) AS month_name, CAST(quarter(full_date) AS SMALLINT) AS quarter,
         CAST(year(full_date) AS SMALLINT) AS year, CAST(isodow(full_date) AS SMALLINT) AS day_of_week,
         dayname(full_date) AS day_name, isodow(full_date) >= 6 AS is_weekend,
         CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year
  FROM spine
),
resolved AS (
  SELECT b.*, c.commodity_sk, m.market_sk, v.variety_sk, d.date_id
  FROM b
  LEFT JOIN (SELECT commodity_code, min(commodity_sk) AS commodity_sk FROM dim_c GROUP BY ALL) c
    ON c.commodity_code = b.commodity_code
  LEFT JOIN (SELECT market_name, district, state, min(market_sk) AS market_sk FROM dim_m GROUP BY ALL) m
    ON m.market_name = b.market AND m.district = b.district AND m.state = b.state
  LEFT JOIN dim_v v ON v.variety_name = b.variety AND v.commodity_sk = c.commodity_sk
  LEFT JOIN dim_d d ON d.full_date = b.arrival_date
),
fact AS (
  SELECT row_number() OVER (ORDER BY date_id, market_sk, commodity_sk, variety_sk) AS arrival_id,
         date_id, market_sk AS market_id, commodity_sk AS commodity_id, variety_sk AS variety_id,
         min_price, max_price, modal_price, batch_id AS source_batch_id,
         TIMESTAMP '2025-04-01 00:00:00' AS loaded_at
  FROM resolved
  WHERE commodity_sk IS NOT NULL AND market_sk IS NOT NULL AND variety_sk IS NOT NULL AND date_id IS NOT NULL
)"""


def _bronze_sql() -> tuple[str, str, str]:
    # Imported lazily: dimension statements read the bronze statements.
    from price_warehouse.plans.bronze import CURRENT_PRICES_SQL, EARLIER_PRICES_SQL, STRICT_BRONZE_SQL
    return CURRENT_PRICES_SQL, STRICT_BRONZE_SQL, EARLIER_PRICES_SQL


_CURRENT, _STRICT, _EARLIER = _bronze_sql()
_STAR = _star_ctes(_CURRENT)
_KEYS = "b.state, b.district, b.market, b.commodity_code, b.variety, b.arrival_date"

# not_null_filter: bronze rows with every dimension attribute present (DuckDB).
COMPLETE_ROWS_SQL = f"""
SELECT * FROM ({_CURRENT}) WHERE commodity IS NOT NULL AND commodity_code IS NOT NULL AND state IS NOT NULL
  AND district IS NOT NULL AND market IS NOT NULL AND variety IS NOT NULL AND arrival_date IS NOT NULL
"""
# distinct_members: distinct code and name pairs (DuckDB).
CODE_NAME_PAIRS_SQL = f"SELECT DISTINCT commodity_code, commodity FROM ({_CURRENT}) WHERE commodity IS NOT NULL"
# date_bounds: first and last arrival day (DuckDB).
ARRIVAL_BOUNDS_SQL = f"SELECT min(arrival_date) AS start_date, max(arrival_date) AS end_date FROM ({_CURRENT})"
# date_spine: every day between the bounds (DuckDB).
DAY_SPINE_SQL = f"WITH {_STAR} SELECT full_date FROM spine"
# dim_date: calendar attributes of every spine day (DuckDB).
CALENDAR_SQL = f"WITH {_STAR} SELECT * FROM dim_d"
# dim_commodity, dim_market, dim_variety over an empty target (DuckDB).
DIM_COMMODITY_SQL = f"WITH {_STAR} SELECT * FROM dim_c"
DIM_MARKET_SQL = f"WITH {_STAR} SELECT * FROM dim_m"
DIM_VARIETY_SQL = f"WITH {_STAR} SELECT * FROM dim_v"
# insert_if_absent: stored commodity dimension plus new codes (DuckDB).
COMMODITY_WITH_STORED_SQL = f"WITH {_star_ctes(_CURRENT, stored_commodity=True)} SELECT * FROM dim_c"
# surrogate_keys: stored market dimension plus new markets (DuckDB).
MARKET_WITH_STORED_SQL = f"WITH {_star_ctes(_CURRENT, stored_market=True)} SELECT * FROM dim_m"
# lookup_*: each bronze row's surrogate key, unmatched rows kept (DuckDB).
LOOKUP_COMMODITY_SQL = f"WITH {_STAR} SELECT {_KEYS.replace('b.', '')}, commodity_sk FROM resolved"
LOOKUP_DATE_SQL = f"WITH {_STAR} SELECT {_KEYS.replace('b.', '')}, date_id FROM resolved"
LOOKUP_MARKET_SQL = f"WITH {_STAR} SELECT {_KEYS.replace('b.', '')}, market_sk FROM resolved"
LOOKUP_VARIETY_SQL = f"WITH {_STAR} SELECT {_KEYS.replace('b.', '')}, commodity_sk, variety_sk FROM resolved"
# fact_prices over an empty star (DuckDB).
FACT_PRICES_SQL = f"WITH {_STAR} SELECT * FROM fact"
# fact_rejects: bronze rows the fact cannot place and the first failed lookup (DuckDB).
FACT_REJECTS_SQL = f"""
WITH {_STAR}
SELECT state, district, market, commodity_code, variety, arrival_date,
       CASE WHEN commodity_sk IS NULL THEN 'commodity' WHEN market_sk IS NULL THEN 'market'
            WHEN variety_sk IS NULL THEN 'variety' ELSE 'date' END AS reason
FROM resolved
WHERE commodity_sk IS NULL OR market_sk IS NULL OR variety_sk IS NULL OR date_id IS NULL
"""
# monthly_commodity_prices: monthly modal-price statistics per commodity over the star (DuckDB).
MONTHLY_PRICES_SQL = f"""
WITH {_STAR}
SELECT c.commodity_code, c.commodity_name, d.year, d.month, count(*) AS n_facts,
       count(DISTINCT f.market_id) AS n_markets, min(f.modal_price) AS min_modal_price,
       max(f.modal_price) AS max_modal_price,
       CASE WHEN count(f.modal_price) > 0 THEN CAST(sum(f.modal_price) AS DOUBLE) / count(f.modal_price) END
         AS avg_modal_price
FROM fact f JOIN dim_d d USING (date_id) JOIN dim_c c ON c.commodity_sk = f.commodity_id
GROUP BY c.commodity_code, c.commodity_name, d.year, d.month
"""


def _star_rows_sql(ctes: str) -> str:
    return f"""
WITH {ctes}
SELECT f.arrival_id, f.date_id, d.full_date, f.market_id, m.market_name, m.district, m.state,
       f.commodity_id, c.commodity_code, c.commodity_name, f.variety_id, v.variety_name,
       f.min_price, f.max_price, f.modal_price, f.source_batch_id, f.loaded_at
FROM fact f JOIN dim_d d USING (date_id) JOIN dim_m m ON m.market_sk = f.market_id
JOIN dim_c c ON c.commodity_sk = f.commodity_id JOIN dim_v v ON v.variety_sk = f.variety_id
"""


# silver_load: fact rows of a star loaded from the strict bronze, joined to their dimensions (DuckDB).
STAR_ROWS_SQL = _star_rows_sql(_star_ctes(_STRICT))
# silver_load_incremental: the same on top of the stored commodity and market dimensions (DuckDB).
STAR_ROWS_ON_STORED_SQL = _star_rows_sql(_star_ctes(_STRICT, stored_commodity=True, stored_market=True))

# silver_refresh: the fact of a star loaded from the pages before the saved cursor, then again from all pages (DuckDB).
REFRESHED_FACT_SQL = f"""
WITH {_star_ctes(_EARLIER)},
b2 AS ({_CURRENT}),
all_c AS (
  SELECT commodity_sk, commodity_code FROM dim_c
  UNION ALL
  SELECT (SELECT coalesce(max(commodity_sk), 0) FROM dim_c) + row_number() OVER (ORDER BY commodity_code), commodity_code
  FROM (SELECT commodity_code FROM b2 WHERE commodity IS NOT NULL EXCEPT SELECT commodity_code FROM dim_c)
),
all_m AS (
  SELECT market_sk, market_name, district, state FROM dim_m
  UNION ALL
  SELECT (SELECT coalesce(max(market_sk), 0) FROM dim_m) + row_number() OVER (ORDER BY market_name, district, state),
         market_name, district, state
  FROM (SELECT market AS market_name, district, state FROM b2 EXCEPT SELECT market_name, district, state FROM dim_m)
),
all_v AS (
  SELECT variety_sk, variety_name, commodity_sk FROM dim_v
  UNION ALL
  SELECT (SELECT coalesce(max(variety_sk), 0) FROM dim_v) + row_number() OVER (ORDER BY variety_name, commodity_sk),
         variety_name, commodity_sk
  FROM (SELECT b2.variety AS variety_name, commodity_sk FROM b2 JOIN all_c USING (commodity_code)
        EXCEPT SELECT variety_name, commodity_sk FROM dim_v)
),
placed AS (
  SELECT CAST(strftime(b2.arrival_date, '%Y%m%d') AS INTEGER) AS date_id, m.market_sk AS market_id,
         c.commodity_sk AS commodity_id, v.variety_sk AS variety_id, b2.*
  FROM b2 JOIN all_c c USING (commodity_code)
  JOIN all_m m ON m.market_name = b2.market AND m.district = b2.district AND m.state = b2.state
  JOIN all_v v ON v.variety_name = b2.variety AND v.commodity_sk = c.commodity_sk
)
SELECT coalesce(f.arrival_id, (SELECT coalesce(max(arrival_id), 0) FROM fact) + row_number() OVER (
         PARTITION BY f.arrival_id IS NULL ORDER BY p.date_id, p.market_id, p.commodity_id, p.variety_id)) AS arrival_id,
       p.date_id, p.market_id, p.commodity_id, p.variety_id, p.min_price, p.max_price, p.modal_price,
       p.batch_id AS source_batch_id,
       CASE WHEN f.source_batch_id = p.batch_id THEN f.loaded_at ELSE TIMESTAMP '2025-04-02 00:00:00' END AS loaded_at
FROM placed p LEFT JOIN fact f USING (date_id, market_id, commodity_id, variety_id)
"""
