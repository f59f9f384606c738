"""Data-quality jobs: each returns the offending rows instead of failing a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_warehouse.operators.ordinals import running_aggregate
from price_warehouse.schemas import PRICE_KEY

# Days an arrival may lag the latest day already reported before it counts as late.
LATE_AFTER_DAYS = 28


def one_per_position(rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per feed position (per ``extra_keys``); a position carries the same record in every fetch.

    The row of the smallest fetch_id is kept, so the choice is deterministic.
    """
    keys = list(extra_keys or []) + ["pos"]
    others = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col("fetch_id")).alias("_r"))
            .select(*keys, "_r.*"))


def distinct_positions(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per feed position for columns that depend only on the position.

    A position carries the same record text in every fetch, so its typed values
    repeat exactly across deliveries and a ``distinct`` (a hash aggregate combined
    map-side) keeps one row per position.
    """
    return rows.select(*columns).distinct()


def repeated_keys(valid_rows: DataFrame, key: list[str] = PRICE_KEY) -> DataFrame:
    """Keys found at two or more distinct feed positions, with their number of positions."""
    return (valid_rows.groupBy(*key).agg(F.count_distinct("pos").alias("n"))
            .where(F.col("n") >= 2))


def invalid_value_counts(rows: DataFrame) -> DataFrame:
    """Invalid values per (pipeline_name, page_offset, field), one count per feed position."""
    per_pos = distinct_positions(rows, ["pipeline_name", "pos", "page_offset", "invalid_fields"])
    return (per_pos.select("pipeline_name", "page_offset", F.explode("invalid_fields").alias("field"))
            .groupBy("pipeline_name", "page_offset", "field")
            .agg(F.count(F.lit(1)).alias("n_records")))


def price_range_rules(bronze: DataFrame) -> DataFrame:
    """Rows whose prices contradict each other or are negative, with the broken rules."""
    mn, mx, md = F.col("min_price"), F.col("max_price"), F.col("modal_price")
    rules = F.array_compact(F.array(
        F.when(mn > mx, F.lit("min_gt_max")),
        F.when((md < mn) | (md > mx), F.lit("modal_outside")),
        F.when((mn < 0) | (mx < 0) | (md < 0), F.lit("negative")),
    ))
    return (bronze.select(*PRICE_KEY, "min_price", "max_price", "modal_price", rules.alias("rules"))
            .where(F.size("rules") > 0))


def first_last_grade_conflicts(kept_rows: DataFrame) -> DataFrame:
    """Keys whose first and last kept records disagree on grade (NULL is a value of its own)."""
    per_key = kept_rows.groupBy(*PRICE_KEY).agg(
        F.min_by("grade", "pos").alias("first_grade"),
        F.max_by("grade", "pos").alias("last_grade"))
    return per_key.where(~F.col("first_grade").eqNullSafe(F.col("last_grade")))


def name_variants(rows: DataFrame) -> DataFrame:
    """Commodity codes that arrive under two or more exact spellings."""
    return (rows.groupBy("commodity_code")
            .agg(F.array_sort(F.collect_set("commodity")).alias("names"),
                 F.count(F.lit(1)).alias("n_records"))
            .where(F.size("names") >= 2))


def market_collisions(bronze: DataFrame) -> DataFrame:
    """Market names used by two or more (district, state) places."""
    return (bronze.groupBy("market")
            .agg(F.count_distinct("district", "state").alias("n_places"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_places") >= 2))


def late_rows(rows: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows whose arrival day lies more than ``after_days`` before the latest day seen earlier in the feed.

    ``rows`` has one row per pos. The latest earlier day is a running max in pos
    order, computed per block of positions so no single task holds the whole feed.
    """
    seen = running_aggregate(rows, "pos", F.col("arrival_date"), "max_seen_date", how="max", inclusive=False)
    late = F.datediff(F.col("max_seen_date"), F.col("arrival_date"))
    return (seen.withColumn("days_late", late.cast("int"))
            .where(F.col("days_late") > after_days)
            .select("pos", "state", "district", "market", "commodity_code", "variety",
                    "arrival_date", "max_seen_date", "days_late"))


def revision_history(kept_rows: DataFrame) -> DataFrame:
    """Every version of each key in feed order with its rank and the key's number of versions.

    The window is partitioned by the full natural key (market, code, variety and
    day), whose size is bounded by how often one day's price is revised.
    """
    w = Window.partitionBy(*PRICE_KEY)
    return kept_rows.select(
        *PRICE_KEY, "pos",
        F.row_number().over(w.orderBy("pos")).alias("version"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_versions"),
        "grade", "min_price", "max_price", "modal_price")


def _sql():
    # Imported lazily: these DuckDB statements compose the typed-record and bronze statements.
    from price_warehouse.operators.records import LANDED_RECORDS_SQL
    from price_warehouse.plans.bronze import CURRENT_PRICES_SQL, MARKED_BATCH_ROWS_SQL
    return LANDED_RECORDS_SQL, CURRENT_PRICES_SQL, MARKED_BATCH_ROWS_SQL


_LANDED, _BRONZE, _MARKED = _sql()
_K = "state, district, market, commodity_code, variety, arrival_date"
_KEPT_POSITIONS = f"""
SELECT * FROM ({_MARKED}) WHERE kept AND len(invalid_fields) = 0
QUALIFY row_number() OVER (PARTITION BY pos ORDER BY fetch_id) = 1
"""

# check_unique: keys at two or more positions of the current pipeline (DuckDB).
REPEATED_KEYS_SQL = f"""
SELECT {_K}, count(DISTINCT pos) AS n FROM ({_LANDED})
WHERE pipeline_name = 'price_feed_bronze' AND len(invalid_fields) = 0
GROUP BY {_K} HAVING count(DISTINCT pos) >= 2
"""

# reject_summary: invalid values per pipeline, page and field (DuckDB).
INVALID_VALUE_COUNTS_SQL = f"""
WITH per_pos AS (
  SELECT * FROM ({_LANDED})
  QUALIFY row_number() OVER (PARTITION BY pipeline_name, pos ORDER BY fetch_id) = 1
)
SELECT pipeline_name, page_offset, field, count(*) AS n_records
FROM (SELECT pipeline_name, page_offset, unnest(invalid_fields) AS field FROM per_pos)
GROUP BY pipeline_name, page_offset, field
"""

# price_range_violations: current prices contradicting each other or negative (DuckDB).
PRICE_RANGE_SQL = f"""
SELECT {_K}, min_price, max_price, modal_price, rules FROM (
  SELECT *, list_filter([
      CASE WHEN min_price > max_price THEN 'min_gt_max' END,
      CASE WHEN modal_price < min_price OR modal_price > max_price THEN 'modal_outside' END,
      CASE WHEN min_price < 0 OR max_price < 0 OR modal_price < 0 THEN 'negative' END
    ], lambda x: x IS NOT NULL) AS rules
  FROM ({_BRONZE})
) WHERE len(rules) > 0
"""

# grade_conflicts: keys whose first and last kept records disagree on grade (DuckDB).
GRADE_CONFLICTS_SQL = f"""
SELECT {_K}, first_grade, last_grade FROM (
  SELECT {_K}, arg_min_null(grade, pos) AS first_grade, arg_max_null(grade, pos) AS last_grade
  FROM ({_KEPT_POSITIONS}) GROUP BY {_K}
) WHERE first_grade IS DISTINCT FROM last_grade
"""

# price_revision_history: every version of each key in feed order (DuckDB).
REVISION_HISTORY_SQL = f"""
SELECT {_K}, pos, CAST(row_number() OVER (PARTITION BY {_K} ORDER BY pos) AS INTEGER) AS version,
       CAST(count(*) OVER (PARTITION BY {_K}) AS INTEGER) AS n_versions,
       grade, min_price, max_price, modal_price
FROM ({_KEPT_POSITIONS})
"""

# commodity_name_variants: codes arriving under two or more spellings (DuckDB).
NAME_VARIANTS_SQL = f"""
WITH per_pos AS (
  SELECT * FROM ({_LANDED}) WHERE len(invalid_fields) = 0 AND commodity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pipeline_name, pos ORDER BY fetch_id) = 1
)
SELECT commodity_code, list_sort(list(DISTINCT commodity)) AS names, count(*) AS n_records
FROM per_pos GROUP BY commodity_code HAVING count(DISTINCT commodity) >= 2
"""

# market_name_collisions: market names used by two or more places (DuckDB).
MARKET_COLLISIONS_SQL = f"""
SELECT market, count(DISTINCT (district, state)) AS n_places, count(*) AS n_rows
FROM ({_BRONZE}) GROUP BY market HAVING count(DISTINCT (district, state)) >= 2
"""

# late_arrivals: rows more than 28 days behind the latest earlier day of the feed (DuckDB).
LATE_ROWS_SQL = f"""
WITH per_pos AS (
  SELECT * FROM ({_LANDED}) WHERE pipeline_name = 'price_feed_bronze' AND arrival_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pos ORDER BY fetch_id) = 1
),
seen AS (
  SELECT *, max(arrival_date) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_date
  FROM per_pos
)
SELECT pos, state, district, market, commodity_code, variety, arrival_date, max_seen_date,
       CAST(date_diff('day', arrival_date, max_seen_date) AS INTEGER) AS days_late
FROM seen WHERE date_diff('day', arrival_date, max_seen_date) > 28
"""
