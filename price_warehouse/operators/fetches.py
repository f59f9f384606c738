"""Diagnostics over fetch attempts: outcomes, replays, short pages and redacted URLs.

The page table has one row per fetch attempt; record counts come from a per-fetch
aggregate of the records, so no query here shuffles the records themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from price_warehouse.functions import redact_url, trimmed_bigint
from price_warehouse.operators.ordinals import running_aggregate
from price_warehouse.sources.landed import EXPLODED_PAGES_SQL, fetch_record_counts, is_successful


def redacted_fetches(pages: DataFrame) -> DataFrame:
    """Every fetch with its request URL cut before the query string (which carries the API key)."""
    return pages.select("fetch_id", "pipeline_name", "page_offset", "limit_used",
                        redact_url("request_url").alias("source_api"))


def fetch_outcome(has_records: Column | None = None) -> Column:
    """Outcome of a fetch attempt; without ``has_records`` a successful one counts as 'ok'."""
    found = (F.when(F.col("http_status").isNull(), F.lit("no_response"))
             .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
             .when(F.coalesce(F.col("status"), F.lit("")) != "ok", F.lit("status_error")))
    if has_records is not None:
        found = found.when(~has_records, F.lit("empty"))
    return found.otherwise(F.lit("ok"))


def fetch_outcomes(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Attempts and distinct pages per pipeline and outcome.

    Outcomes: 'no_response' (no HTTP status), 'http_<code>' (any status but 200),
    'status_error' (200 with a body status other than 'ok'), 'empty' (ok, no
    records landed) and 'ok'.
    """
    has_records = records.select("fetch_id").distinct().withColumn("_has", F.lit(True))
    joined = pages.join(has_records, "fetch_id", "left")
    return (joined.withColumn("outcome", fetch_outcome(F.col("_has").isNotNull()))
            .groupBy("pipeline_name", "outcome")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("page_offset").alias("pages")))


def delivery_sizes(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Successful fetches with at least one record and their distinct record count."""
    counts = fetch_record_counts(records)
    return (pages.where(is_successful(pages)).join(counts, "fetch_id", "inner")
            .select("fetch_id", "pipeline_name", "page_offset", "limit_used",
                    F.col("n_records").cast("int").alias("records"),
                    trimmed_bigint("total").alias("total")))


def page_latency(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Per pipeline and page: first attempt, first successful delivery, failed attempts before it, delay.

    A page that was never delivered keeps a NULL delivery time and delay; the
    failed attempts then count every attempt. Sizes retry budgets and pacing.
    """
    has_records = records.select("fetch_id").distinct().withColumn("_has", F.lit(True))
    attempts = pages.join(has_records, "fetch_id", "left").withColumn(
        "_delivered", is_successful(pages) & F.col("_has").isNotNull())
    first = attempts.groupBy("pipeline_name", "page_offset").agg(
        F.min("fetched_at").alias("first_attempt_at"),
        F.min(F.when(F.col("_delivered"), F.col("fetched_at"))).alias("first_delivery_at"))
    counted = attempts.join(first, ["pipeline_name", "page_offset"], "inner").groupBy(
        "pipeline_name", "page_offset", "first_attempt_at", "first_delivery_at").agg(
        F.count_if(~F.col("_delivered") & (F.col("first_delivery_at").isNull()
                                           | (F.col("fetched_at") < F.col("first_delivery_at"))))
        .alias("failed_attempts"))
    delay = F.unix_micros("first_delivery_at") - F.unix_micros("first_attempt_at")
    return counted.withColumn("delay_seconds", (delay / F.lit(1_000_000.0)).cast("double"))


def replayed(deliveries: DataFrame) -> DataFrame:
    """Pages delivered two or more times by one pipeline, with each delivery's size in fetch order."""
    grouped = deliveries.groupBy("pipeline_name", "page_offset").agg(
        F.array_sort(F.collect_list(F.struct("fetch_id", "records"))).alias("_d"))
    return grouped.where(F.size("_d") >= 2).select(
        "pipeline_name", "page_offset",
        F.transform("_d", lambda d: d["fetch_id"]).alias("fetch_ids"),
        F.transform("_d", lambda d: d["records"]).alias("record_counts"))


def short(deliveries: DataFrame) -> DataFrame:
    """Deliveries with fewer records than asked although the reported feed goes on."""
    return deliveries.where(
        (F.col("records") < F.col("limit_used"))
        & (F.col("page_offset") + F.col("records") < F.col("total"))
    ).select("fetch_id", "pipeline_name", "page_offset", "limit_used", "records", "total")


def missing_ranges(pages: DataFrame, records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Every range of feed positions that a pipeline never received, and how much its cursor has passed.

    The feed is as long as the largest total that any page reports, or as the last record
    that came. Records are first reduced to unbroken ranges within their page; a gap lies
    where a range begins behind the end of all ranges before it.
    """
    by_index = Window.partitionBy("fetch_id").orderBy("rec_index")
    inside = (records.select("fetch_id", "rec_index").distinct()
              .withColumn("_run", F.col("rec_index") - F.row_number().over(by_index))
              .groupBy("fetch_id", "_run").agg(F.min("rec_index").alias("_a"), F.max("rec_index").alias("_b")))
    ranges = (inside.join(pages.where(is_successful(pages)).select("fetch_id", "pipeline_name", "page_offset"), "fetch_id")
              .groupBy("pipeline_name", (F.col("page_offset") + F.col("_a")).alias("first"))
              .agg(F.max(F.col("page_offset") + F.col("_b") + 1).alias("end")))
    length = (pages.select(trimmed_bigint("total").alias("n")).unionByName(ranges.select(F.col("end").alias("n")))
              .agg(F.coalesce(F.max("n"), F.lit(0)).alias("_length")).withColumn("_one", F.lit(1)))
    # The end of the feed closes the last gap of every pipeline.
    ends = pages.select("pipeline_name", F.lit(1).alias("_one")).distinct().join(length, "_one").select(
        "pipeline_name", F.col("_length").alias("first"), F.col("_length").alias("end"))
    ranges = ranges.unionByName(ends).groupBy("pipeline_name", "first").agg(F.max("end").alias("end"))
    covered = running_aggregate(ranges, "first", F.col("end"), "_covered", how="max", partition_cols=["pipeline_name"],
                                inclusive=False)
    gaps = (covered.select("pipeline_name", F.coalesce("_covered", F.lit(0)).alias("first_pos"), (F.col("first") - 1).alias("last_pos"))
            .where("first_pos <= last_pos"))
    saved = cursors.groupBy("pipeline_name").agg(F.max("last_offset").alias("_passed"))
    passed = F.least(F.col("last_pos") + 1, F.coalesce("_passed", F.lit(0))) - F.col("first_pos")
    return gaps.join(saved, "pipeline_name", "left").select(
        "pipeline_name", "first_pos", "last_pos", (F.col("last_pos") - F.col("first_pos") + 1).alias("n_missing"),
        F.greatest(passed, F.lit(0)).cast("long").alias("n_passed"))


def unknown_fetch_references(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Fetch ids of landed records whose fetch is missing or did not succeed, with landed row counts."""
    counts = fetch_record_counts(records)
    return (counts.join(pages.select("fetch_id", is_successful(pages).alias("_ok"))
                        .withColumn("_known", F.lit(True)), "fetch_id", "left")
            .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
            .withColumn("reason", F.when(~F.col("_known"), F.lit("missing"))
                        .when(~F.coalesce(F.col("_ok"), F.lit(False)), F.lit("not_ok")))
            .where(F.col("reason").isNotNull())
            .select("fetch_id", "reason", F.col("n_rows").cast("long").alias("n_rows")))


# redact_request_urls: fetches with the query string cut from the request URL (DuckDB).
REDACTED_FETCHES_SQL = """
SELECT fetch_id, pipeline_name, page_offset, limit_used, split_part(request_url, '?', 1) AS source_api
FROM feed_pages
"""

# fetch_health: attempts and distinct pages per pipeline and outcome (DuckDB).
FETCH_OUTCOMES_SQL = """
SELECT pipeline_name, outcome, count(*) AS attempts, count(DISTINCT page_offset) AS pages FROM (
  SELECT p.*, CASE
    WHEN http_status IS NULL THEN 'no_response'
    WHEN http_status <> 200 THEN 'http_' || http_status
    WHEN coalesce(status, '') <> 'ok' THEN 'status_error'
    WHEN fetch_id NOT IN (SELECT fetch_id FROM feed_records) THEN 'empty'
    ELSE 'ok' END AS outcome
  FROM feed_pages p
) GROUP BY pipeline_name, outcome
"""

_DELIVERIES_SQL = """
SELECT p.fetch_id, p.pipeline_name, p.page_offset, p.limit_used, CAST(n.records AS INTEGER) AS records,
  CASE WHEN regexp_full_match(regexp_replace(p.total, '^\\s+|\\s+$', '', 'g'), '[+-]?\\d+')
       THEN TRY_CAST(regexp_replace(p.total, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS total
FROM feed_pages p JOIN (SELECT fetch_id, count(DISTINCT rec_index) AS records FROM feed_records GROUP BY 1) n
  USING (fetch_id)
WHERE p.http_status = 200 AND p.status = 'ok'
"""

# replayed_pages: pages delivered two or more times by one pipeline (DuckDB).
REPLAYED_PAGES_SQL = f"""
SELECT pipeline_name, page_offset, list(fetch_id ORDER BY fetch_id) AS fetch_ids,
       list(records ORDER BY fetch_id) AS record_counts
FROM ({_DELIVERIES_SQL}) GROUP BY pipeline_name, page_offset HAVING count(*) >= 2
"""

# short_pages: deliveries shorter than asked although the feed went on (DuckDB).
SHORT_PAGES_SQL = f"""
SELECT fetch_id, pipeline_name, page_offset, limit_used, records, total FROM ({_DELIVERIES_SQL})
WHERE records < limit_used AND page_offset + records < total
"""

# check_references: landed records whose fetch is unknown or did not succeed (DuckDB).
UNKNOWN_FETCH_REFERENCES_SQL = """
SELECT r.fetch_id,
       CASE WHEN p.fetch_id IS NULL THEN 'missing' ELSE 'not_ok' END AS reason,
       count(*) AS n_rows
FROM feed_records r LEFT JOIN feed_pages p USING (fetch_id)
WHERE p.fetch_id IS NULL OR NOT coalesce(p.http_status = 200 AND p.status = 'ok', false)
GROUP BY r.fetch_id, p.fetch_id
"""

# fetch_latency: per page, first attempt, first delivery, failed attempts before it and delay (DuckDB).
PAGE_LATENCY_SQL = """
WITH attempts AS (
  SELECT p.*, (http_status = 200 AND status = 'ok' AND fetch_id IN (SELECT fetch_id FROM feed_records)) IS TRUE
         AS delivered
  FROM feed_pages p
),
firsts AS (
  SELECT pipeline_name, page_offset, min(fetched_at) AS first_attempt_at,
         min(fetched_at) FILTER (WHERE delivered) AS first_delivery_at
  FROM attempts GROUP BY pipeline_name, page_offset
)
SELECT f.pipeline_name, f.page_offset, f.first_attempt_at, f.first_delivery_at,
       count(*) FILTER (WHERE NOT a.delivered AND (f.first_delivery_at IS NULL OR a.fetched_at < f.first_delivery_at))
         AS failed_attempts,
       (epoch_us(f.first_delivery_at) - epoch_us(f.first_attempt_at)) / 1000000.0 AS delay_seconds
FROM firsts f JOIN attempts a USING (pipeline_name, page_offset)
GROUP BY f.pipeline_name, f.page_offset, f.first_attempt_at, f.first_delivery_at
"""

# feed_gaps: ranges of positions that a pipeline never received, position by position (DuckDB).
MISSING_RANGES_SQL = f"""
WITH got AS (SELECT DISTINCT pipeline_name, pos FROM ({EXPLODED_PAGES_SQL})),
feed AS (
  SELECT greatest(coalesce((SELECT max(TRY_CAST(trim(total) AS BIGINT)) FROM feed_pages), 0),
                  coalesce((SELECT max(pos) + 1 FROM got), 0)) AS length
),
missing AS (
  SELECT pipeline_name, unnest(generate_series(0, length - 1)) AS pos
  FROM (SELECT DISTINCT pipeline_name FROM feed_pages), feed
  EXCEPT SELECT pipeline_name, pos FROM got
),
runs AS (SELECT *, pos - row_number() OVER (PARTITION BY pipeline_name ORDER BY pos) AS run FROM missing)
SELECT pipeline_name, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS n_missing,
       count(*) FILTER (WHERE pos < coalesce(last_offset, 0)) AS n_passed
FROM runs LEFT JOIN ingest_cursors USING (pipeline_name) GROUP BY pipeline_name, run
"""
