"""Bronze plans: the current-price table, the strict ingest and its audit and cursor.

These functions only build DataFrames; :mod:`price_warehouse.plans.jobs` writes them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from price_warehouse.operators.batches import (
    batch_records,
    batch_summary,
    gate_batches,
    mark_kept,
    number_batches,
    pending_fetches,
    pending_records,
)
from price_warehouse.operators.merge import fold_pages
from price_warehouse.operators.records import TYPED_RECORDS_SQL, parse_landed
from price_warehouse.schemas import AUDIT, BRONZE_COLUMNS, CURRENT_PIPELINE, PRICE_COLUMNS, PRICE_HISTORY, PRICE_KEY


def fold_to_bronze(rows: DataFrame, valid: Column | None = None) -> DataFrame:
    """Fold rows of ordered batches into one bronze row per key (only ``valid`` rows count).

    Commodity and grade keep their first-inserted values; the three prices and
    batch_id come from the first record of the last batch holding the key.
    """
    folded = fold_pages(rows, PRICE_KEY, ["commodity", "grade"], PRICE_COLUMNS + ["batch_id"], valid=valid)
    return folded.select(*BRONZE_COLUMNS)


def current_prices(pages: DataFrame, records: DataFrame, pipeline: str = CURRENT_PIPELINE) -> DataFrame:
    """Current price per key over every batch: invalid records dropped, first wins in a page, last page wins."""
    batches, typed = pipeline_batches(pages, records, pipeline)
    return fold_to_bronze(typed, valid=F.size("invalid_fields") == 0)


def price_history(pages: DataFrame, records: DataFrame, pipeline: str = CURRENT_PIPELINE) -> DataFrame:
    """Bronze rows as every batch left them, each valid from its batch to the next one with its key.

    ``valid_to`` is null for current rows. A key has one row for each batch that holds it,
    found by an aggregation that combines repeats before the shuffle.
    """
    _, typed = pipeline_batches(pages, records, pipeline)
    own = PRICE_COLUMNS + ["commodity", "grade"]
    versions = (typed.where(F.size("invalid_fields") == 0).groupBy(*PRICE_KEY, "batch_id")
                .agg(F.min_by(F.struct(*own), "pos").alias("_own")))
    by_batch = Window.partitionBy(*PRICE_KEY).orderBy("batch_id")
    versions = versions.withColumns({"_first": F.first("_own").over(by_batch), "valid_to": F.lead("batch_id").over(by_batch)})
    columns = {c: F.col(f"_own.{c}") for c in PRICE_COLUMNS} | {c: F.col(f"_first.{c}") for c in ("commodity", "grade")}
    columns |= {"valid_from": F.col("batch_id")}
    return versions.select(*[columns.get(c, F.col(c)).alias(c) for c in PRICE_HISTORY.fieldNames()])


def bronze_as_of(history: DataFrame, batch_id: int) -> DataFrame:
    """Bronze as it stood after a batch, from the history of all batches."""
    stood = (F.col("valid_from") <= batch_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch_id))
    return history.where(stood).withColumnRenamed("valid_from", "batch_id").select(*BRONZE_COLUMNS)


def pipeline_batches(
    pages: DataFrame,
    records: DataFrame,
    pipeline: str = CURRENT_PIPELINE,
    start_offset: int = 0,
    first_batch_id: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Numbered batches of a pipeline from ``start_offset`` and their typed records.

    Records are restricted to the pipeline's pending successful fetches before any
    parsing, so an incremental run types only the pages it may apply.
    """
    fetches = pending_fetches(pages, pipeline, start_offset)
    pending = pending_records(records, fetches)
    batches = number_batches(fetches, pending, first_batch_id)
    return batches, batch_records(parse_landed(pending), batches)


@dataclass
class StrictIngest:
    """DataFrames of one strict ingest run over the pending batches."""

    batches: DataFrame   # all pending batches with valid / applied flags
    marked: DataFrame    # typed records of pending batches with kept flags
    bronze_changes: DataFrame  # folded rows of the applied batches (one per key)
    audit: DataFrame     # one row per applied batch


def strict_ingest(
    pages: DataFrame,
    records: DataFrame,
    run_ts: datetime,
    pipeline: str = CURRENT_PIPELINE,
    start_offset: int = 0,
    first_batch_id: int = 1,
) -> StrictIngest:
    """Type, deduplicate within pages, gate and fold the batches at or after ``start_offset``.

    Validation order: key fields on every record, first-record dedup per key, all
    fields on kept records, then the page gate (the first invalid batch and every
    later one are not applied).
    """
    batches, typed = pipeline_batches(pages, records, pipeline, start_offset, first_batch_id)
    marked = mark_kept(typed)
    gated = gate_batches(batches, batch_summary(marked))
    return apply_gate(gated, marked, run_ts)


def apply_gate(gated: DataFrame, marked: DataFrame, run_ts: datetime) -> StrictIngest:
    """Fold the records of applied batches and audit them, given gated batches and marked records.

    Split from :func:`strict_ingest` so a job can first materialise ``gated`` and
    ``marked`` (cutting their lineage) and build the rest on the stored result.
    """
    applied_ids = gated.where("applied").select("fetch_id")
    applied_rows = marked.join(applied_ids, "fetch_id", "left_semi").where(~F.col("key_invalid"))
    changes = fold_to_bronze(applied_rows)
    audit = batch_audit_rows(gated, run_ts)
    return StrictIngest(gated, marked, changes, audit)


def batch_audit_rows(gated: DataFrame, run_ts: datetime) -> DataFrame:
    """One audit row per applied batch: raw = duplicates + ingested (inserted plus updated)."""
    applied = gated.where("applied")
    return applied.select(
        F.col("batch_id").cast("long"),
        "pipeline_name",
        "source_api",
        F.col("page_offset").alias("offset_start"),
        "limit_used",
        F.col("raw_records").cast("long"),
        F.col("duplicate_records").cast("long"),
        (F.col("raw_records") - F.col("duplicate_records")).cast("long").alias("ingested_records"),
        F.lit(run_ts).cast("timestamp").alias("ingested_at"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in AUDIT.fields])


def _batches_sql(pipeline: str, start: str = "0") -> str:
    return f"""
SELECT row_number() OVER (ORDER BY p.page_offset, p.fetch_id) AS batch_id, p.*,
       split_part(p.request_url, '?', 1) AS source_api,
       CASE WHEN regexp_full_match(regexp_replace(p.total, '^\\s+|\\s+$', '', 'g'), '[+-]?\\d+')
            THEN TRY_CAST(regexp_replace(p.total, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS total_records
FROM feed_pages p
WHERE p.pipeline_name = '{pipeline}' AND p.http_status = 200 AND p.status = 'ok'
  AND p.fetch_id IN (SELECT fetch_id FROM feed_records) AND p.page_offset >= {start}
"""


# Successful fetches of the current pipeline that delivered records, numbered in page order (DuckDB).
CURRENT_BATCHES_SQL = _batches_sql(CURRENT_PIPELINE)

def _current_prices_sql(batches_sql: str) -> str:
    return f"""
WITH batches AS ({batches_sql}),
typed AS ({TYPED_RECORDS_SQL}),
rows AS (
  SELECT b.batch_id, b.page_offset + t.rec_index AS pos, t.*
  FROM typed t JOIN batches b USING (fetch_id)
  WHERE len(t.invalid_fields) = 0
),
kept AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY batch_id, state, district, market, commodity_code, variety, arrival_date ORDER BY pos) = 1
),
ranked AS (
  SELECT *,
    first_value(commodity) OVER k AS first_commodity,
    first_value(grade) OVER k AS first_grade,
    row_number() OVER (PARTITION BY state, district, market, commodity_code, variety, arrival_date ORDER BY batch_id DESC) AS rn_last
  FROM kept
  WINDOW k AS (PARTITION BY state, district, market, commodity_code, variety, arrival_date ORDER BY batch_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT state, district, market, first_commodity AS commodity, variety, first_grade AS grade, arrival_date,
       min_price, max_price, modal_price, commodity_code, batch_id
FROM ranked WHERE rn_last = 1
"""


# Current price per key over all current-pipeline batches (DuckDB).
CURRENT_PRICES_SQL = _current_prices_sql(CURRENT_BATCHES_SQL)
# The same over the pages before the saved cursor only (DuckDB).
EARLIER_PRICES_SQL = _current_prices_sql(f"""{CURRENT_BATCHES_SQL}
  AND p.page_offset < (SELECT coalesce(max(last_offset), 0) FROM ingest_cursors WHERE pipeline_name = '{CURRENT_PIPELINE}')""")

_K = "state, district, market, commodity_code, variety, arrival_date"

# bronze_history: the bronze row of each key as every batch with the key left it (DuckDB).
PRICE_HISTORY_SQL = f"""
WITH kept AS (
  SELECT b.batch_id, t.* FROM ({TYPED_RECORDS_SQL}) t JOIN ({CURRENT_BATCHES_SQL}) b USING (fetch_id)
  WHERE len(t.invalid_fields) = 0
  QUALIFY row_number() OVER (PARTITION BY batch_id, {_K} ORDER BY t.rec_index) = 1
)
SELECT state, district, market, first_value(commodity) OVER k AS commodity, variety, first_value(grade) OVER k AS grade,
       arrival_date, min_price, max_price, modal_price, commodity_code, batch_id AS valid_from,
       lead(batch_id) OVER k AS valid_to
FROM kept WINDOW k AS (PARTITION BY {_K} ORDER BY batch_id)
"""

def _marked_sql(batches_sql: str) -> str:
    return f"""
WITH batches AS ({batches_sql}),
rows AS (
  SELECT b.batch_id, b.page_offset, b.page_offset + t.rec_index AS pos, t.*
  FROM ({TYPED_RECORDS_SQL}) t JOIN batches b USING (fetch_id)
),
marked AS (
  SELECT *, CASE WHEN NOT key_invalid THEN
      min(CASE WHEN NOT key_invalid THEN pos END) OVER (PARTITION BY fetch_id, {_K}) END AS kept_pos
  FROM rows
)
SELECT *, coalesce(pos = kept_pos, false) AS kept FROM marked
"""


def _gated_sql(batches_sql: str) -> str:
    return f"""
WITH validity AS (
  SELECT fetch_id, NOT bool_or(key_invalid OR (kept AND other_invalid)) AS valid
  FROM ({_marked_sql(batches_sql)}) GROUP BY fetch_id
),
b AS (SELECT batches.*, coalesce(v.valid, true) AS valid
      FROM ({batches_sql}) batches LEFT JOIN validity v USING (fetch_id))
SELECT *, batch_id < coalesce(min(CASE WHEN NOT valid THEN batch_id END) OVER (), 9223372036854775807) AS applied
FROM b
"""


# Typed records of current-pipeline batches with kept flags (first pos per key in a batch) (DuckDB).
MARKED_BATCH_ROWS_SQL = _marked_sql(CURRENT_BATCHES_SQL)
_GATED_SQL = _gated_sql(CURRENT_BATCHES_SQL)

# dedup_first_in_page: the first record per key within each batch (DuckDB).
FIRST_IN_PAGE_SQL = f"""
SELECT fetch_id, pos, state, district, market, commodity, variety, grade, arrival_date,
       min_price, max_price, modal_price, commodity_code
FROM ({MARKED_BATCH_ROWS_SQL}) WHERE kept
"""

# duplicate_report: key-valid records repeating an earlier key of their batch (DuckDB).
SKIPPED_DUPLICATES_SQL = f"""
SELECT fetch_id, pos, state, market, commodity_code, arrival_date, kept_pos
FROM ({MARKED_BATCH_ROWS_SQL}) WHERE NOT key_invalid AND NOT kept
"""

# attach_batch_id: kept records tagged with their batch id (DuckDB).
BATCH_TAGS_SQL = f"""
SELECT batch_id, fetch_id, pos, {_K} FROM ({MARKED_BATCH_ROWS_SQL}) WHERE kept
"""



# strict_page_gate: per batch, valid and applied (DuckDB).
PAGE_GATE_SQL = f"SELECT fetch_id, page_offset, valid, applied FROM ({_GATED_SQL})"

# batch_audit: one row per applied batch (DuckDB); run time fixed at 2025-04-01 UTC.
BATCH_AUDIT_SQL = f"""
WITH counts AS (
  SELECT fetch_id, count(*) AS raw_records, count(*) FILTER (WHERE NOT key_invalid AND NOT kept) AS duplicate_records
  FROM ({MARKED_BATCH_ROWS_SQL}) GROUP BY fetch_id
)
SELECT g.batch_id, g.pipeline_name, g.source_api, g.page_offset AS offset_start, g.limit_used,
       c.raw_records, c.duplicate_records, c.raw_records - c.duplicate_records AS ingested_records,
       TIMESTAMP '2025-04-01 00:00:00' AS ingested_at
FROM ({_GATED_SQL}) g JOIN counts c USING (fetch_id) WHERE g.applied
"""

# run_progress: running total of ingested records per pipeline in batch order (DuckDB).
RUN_PROGRESS_SQL = f"""
SELECT pipeline_name, batch_id, ingested_records,
       sum(ingested_records) OVER (PARTITION BY pipeline_name ORDER BY batch_id) AS cumulative_ingested
FROM ({BATCH_AUDIT_SQL})
"""


def _fold_sql(rows: str) -> str:
    return f"""
WITH kept AS ({rows}),
ranked AS (
  SELECT *,
    first_value(commodity) OVER k AS first_commodity,
    first_value(grade) OVER k AS first_grade,
    row_number() OVER (PARTITION BY {_K} ORDER BY batch_id DESC) AS rn_last
  FROM kept
  WINDOW k AS (PARTITION BY {_K} ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT state, district, market, first_commodity AS commodity, variety, first_grade AS grade, arrival_date,
       min_price, max_price, modal_price, commodity_code, batch_id
FROM ranked WHERE rn_last = 1
"""


def _strict_bronze_sql(batches_sql: str) -> str:
    return _fold_sql(f"""
SELECT m.* FROM ({_marked_sql(batches_sql)}) m
WHERE m.kept AND m.fetch_id IN (SELECT fetch_id FROM ({_gated_sql(batches_sql)}) WHERE applied)
""")


# incremental_ingest: strict bronze of a first run over the current pipeline (DuckDB).
STRICT_BRONZE_SQL = _strict_bronze_sql(CURRENT_BATCHES_SQL)
# ingest_restart: strict bronze of a run resumed from the stored cursor into an empty bronze (DuckDB).
RESUMED_BRONZE_SQL = _strict_bronze_sql(_batches_sql(
    CURRENT_PIPELINE,
    f"(SELECT coalesce(max(last_offset), 0) FROM ingest_cursors WHERE pipeline_name = '{CURRENT_PIPELINE}')"))

# advance_offset: cursor table after a first strict run from offset 0 (DuckDB).
ADVANCED_CURSORS_SQL = f"""
WITH applied AS (SELECT * FROM ({_GATED_SQL}) WHERE applied),
ends AS (SELECT fetch_id, max(pos) AS last_pos FROM ({MARKED_BATCH_ROWS_SQL}) GROUP BY fetch_id),
run AS (
  SELECT max(e.last_pos) + 1 AS next_offset, arg_min(a.total_records, a.batch_id) AS total_records
  FROM applied a JOIN ends e USING (fetch_id)
),
stored AS (SELECT max(last_offset) AS last_offset FROM ingest_cursors WHERE pipeline_name = '{CURRENT_PIPELINE}')
SELECT pipeline_name, last_offset, total_records, last_run_at FROM ingest_cursors
WHERE pipeline_name <> '{CURRENT_PIPELINE}'
UNION ALL
SELECT '{CURRENT_PIPELINE}', CAST(coalesce(run.next_offset, stored.last_offset, 0) AS BIGINT),
       CAST(run.total_records AS BIGINT), TIMESTAMP '2025-04-01 00:00:00'
FROM run, stored
"""
