"""The older lenient pipeline: per-record quarantine, lineage stamps and a name-keyed merge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.functions import redact_url
from price_warehouse.operators.merge import fold_pages
from price_warehouse.operators.quality import one_per_position
from price_warehouse.operators.records import parse_landed
from price_warehouse.schemas import LEGACY_BRONZE, LEGACY_KEY, LEGACY_PIPELINE, PRICE_COLUMNS, RECORD_COLUMNS
from price_warehouse.sources.landed import records_of, successful_fetches


def lenient_rows(pages: DataFrame, records: DataFrame, pipeline: str = LEGACY_PIPELINE) -> DataFrame:
    """Leniently typed records of one pipeline, one per feed position, with accepted and reject_fields.

    Missing or empty prices and missing commodity or grade become NULL; any field
    still invalid quarantines the record (accepted = false) instead of failing its page.
    """
    fetches = successful_fetches(pages, pipeline).select(
        "fetch_id", "page_offset", redact_url("request_url").alias("source_api"))
    typed = parse_landed(records_of(records, fetches), lenient=True, extra=["record"]).join(fetches, "fetch_id", "inner").withColumn(
        "pos", F.col("page_offset") + F.col("rec_index"))
    rows = one_per_position(typed.select("fetch_id", "pos", "page_offset", "source_api", "record",
                                         *RECORD_COLUMNS, "invalid_fields"))
    return rows.withColumn("accepted", F.size("invalid_fields") == 0).withColumnRenamed(
        "invalid_fields", "reject_fields")


def quarantined(rows: DataFrame, pipeline: str = LEGACY_PIPELINE) -> DataFrame:
    """The rejected ones of leniently typed rows, with their raw text and the fields at fault."""
    return rows.where(~F.col("accepted")).select(
        F.lit(pipeline).alias("pipeline_name"), "fetch_id", "pos", "record", F.col("reject_fields").alias("invalid_fields"))


def stamp(accepted: DataFrame, run_ts: datetime) -> DataFrame:
    """Add the run's ingest time (passed in, never read from a clock) and the source label."""
    return accepted.withColumns({
        "_ingested_datetime": F.lit(run_ts).cast("timestamp"),
        "_source_api": F.col("source_api"),
    })


def restamp_merge(stamped: DataFrame) -> DataFrame:
    """Merge pages in order on the name-based key: first record per key in a page, last page wins.

    Prices and ingest time are refreshed on conflict; grade, code and source label
    keep their first-inserted values. Rows with a NULL in the key are left out.
    """
    rows = stamped.where(F.greatest(*[F.col(c).isNull() for c in LEGACY_KEY]) == F.lit(False))
    folded = fold_pages(rows, LEGACY_KEY, ["grade", "commodity_code", "_source_api"],
                        PRICE_COLUMNS + ["_ingested_datetime"], batch_col="page_offset")
    return folded.select(*LEGACY_BRONZE.fieldNames())


def _lenient_sql() -> str:
    from price_warehouse.operators.records import LENIENT_RECORDS_SQL
    return LENIENT_RECORDS_SQL


# lenient_quarantine: legacy records typed leniently, one per position (DuckDB).
LENIENT_ROWS_SQL = f"""
SELECT pos, {", ".join(RECORD_COLUMNS)}, len(invalid_fields) = 0 AS accepted, invalid_fields AS reject_fields
FROM (
  SELECT t.*, p.page_offset + t.rec_index AS pos FROM ({_lenient_sql()}) t JOIN feed_pages p USING (fetch_id)
  WHERE p.pipeline_name = '{LEGACY_PIPELINE}' AND p.http_status = 200 AND p.status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY p.page_offset + t.rec_index ORDER BY t.fetch_id) = 1
)
"""

_STAMPED = f"""
SELECT t.*, p.page_offset, p.page_offset + t.rec_index AS pos,
       TIMESTAMP '2025-04-01 00:00:00' AS _ingested_datetime, split_part(p.request_url, '?', 1) AS _source_api
FROM ({_lenient_sql()}) t JOIN feed_pages p USING (fetch_id)
WHERE p.pipeline_name = '{LEGACY_PIPELINE}' AND p.http_status = 200 AND p.status = 'ok' AND len(t.invalid_fields) = 0
QUALIFY row_number() OVER (PARTITION BY p.page_offset + t.rec_index ORDER BY t.fetch_id) = 1
"""

# stamp_lineage: accepted legacy records with ingest time and source label (DuckDB).
STAMPED_ROWS_SQL = f"SELECT pos, {', '.join(RECORD_COLUMNS)}, _ingested_datetime, _source_api FROM ({_STAMPED})"

_L = "state, district, market, commodity, variety, arrival_date"

# upsert_restamp and legacy_ingest: the name-keyed merge of the stamped rows (DuckDB).
RESTAMP_MERGE_SQL = f"""
WITH rows AS (
  SELECT * FROM ({_STAMPED})
  WHERE state IS NOT NULL AND district IS NOT NULL AND market IS NOT NULL AND commodity IS NOT NULL
    AND variety IS NOT NULL AND arrival_date IS NOT NULL
),
kept AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY page_offset, {_L} ORDER BY pos) = 1),
ranked AS (
  SELECT *, first_value(grade) OVER k AS g0, first_value(commodity_code) OVER k AS c0,
         first_value(_source_api) OVER k AS s0,
         row_number() OVER (PARTITION BY {_L} ORDER BY page_offset DESC) AS rn_last
  FROM kept
  WINDOW k AS (PARTITION BY {_L} ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT state, district, market, commodity, variety, g0 AS grade, arrival_date, min_price, max_price, modal_price,
       c0 AS commodity_code, _ingested_datetime, s0 AS _source_api
FROM ranked WHERE rn_last = 1
"""
