"""Jobs that read landed pages and publish tables: strict bronze ingest, legacy ingest, silver load.

Each job publishes all of its tables as one version of a :class:`TableStore`, so
data, audit and cursor always move together, and returns the published tables
read back from storage (which also cuts the lineage of the run).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from price_warehouse import schemas as S
from price_warehouse.operators import dimensions as D
from price_warehouse.operators.batches import batch_summary, gate_batches, mark_kept
from price_warehouse.operators.facts import changed_facts, fact_month, load_fact, resolve_keys, unresolved
from price_warehouse.operators.merge import upsert
from price_warehouse.plans.bronze import StrictIngest, apply_gate, pipeline_batches
from price_warehouse.plans.legacy import lenient_rows, quarantined, restamp_merge, stamp
from price_warehouse.plans.tables import TableStore, rows_frame, saved
from price_warehouse.sources.paged_api import land_pages

log = logging.getLogger(__name__)


BRONZE_PARTITION_NAME = "part"


def bronze_partition() -> Column:
    """Arrival month of a bronze row, the unit in which bronze is rewritten."""
    return F.date_format("arrival_date", "yyyy-MM")


class PageRejected(RuntimeError):
    """A strict run stopped at an invalid page; earlier pages were published."""


@dataclass
class IngestResult:
    """Tables a strict run published (read back from the store) and its first invalid page, if any."""

    bronze: DataFrame
    audit: DataFrame
    cursors: DataFrame
    version: int
    rejected: dict | None = None

    def raise_for_status(self) -> None:
        if self.rejected:
            raise PageRejected(_reason(self.rejected))


def _reason(rejected: dict) -> str:
    return (f"page at offset {rejected['page_offset']} (fetch {rejected['fetch_id']}) has invalid values in "
            f"{', '.join(rejected['fields'])}; it and later pages were not applied")


def stored_offset(cursors: DataFrame, pipeline: str) -> int:
    """Saved resume offset of a pipeline, 0 when it has no cursor row."""
    row = cursors.where(F.col("pipeline_name") == pipeline).select("last_offset").limit(1).collect()
    return int(row[0][0]) if row and row[0][0] is not None else 0


def advanced_cursors(cursors: DataFrame, run: StrictIngest, pipeline: str, run_ts: datetime) -> DataFrame:
    """Cursor table after a run: the run's pipeline moves one past the last applied position.

    The offset advances by records received, never by the page limit, so records
    behind a short page are not skipped. With nothing applied the stored offset stays.
    """
    applied = run.batches.where("applied").select("fetch_id", "batch_id", "total")
    ends = run.marked.groupBy("fetch_id").agg(F.max("pos").alias("_last"))
    # Both sides are global aggregates, so each has exactly one row.
    summary = applied.join(ends, "fetch_id", "inner").agg(
        (F.max("_last") + 1).alias("_next"),
        F.min_by("total", "batch_id").alias("total_records"),
    ).withColumn("pipeline_name", F.lit(pipeline))
    stored = (cursors.where(F.col("pipeline_name") == pipeline)
              .agg(F.max("last_offset").alias("_stored"))
              .withColumn("pipeline_name", F.lit(pipeline)))
    merged = summary.join(stored, "pipeline_name", "inner").select(
        "pipeline_name",
        F.coalesce(F.col("_next"), F.col("_stored"), F.lit(0)).cast("long").alias("last_offset"),
        F.col("total_records").cast("long"),
        F.lit(run_ts).cast("timestamp").alias("last_run_at"),
    )
    others = cursors.where(F.col("pipeline_name") != pipeline)
    return others.select(*S.INGEST_CURSORS.fieldNames()).unionByName(merged)


def run_strict_ingest(
    spark: SparkSession,
    pages: DataFrame,
    records: DataFrame,
    store: TableStore,
    run_ts: datetime,
    pipeline: str = S.CURRENT_PIPELINE,
    start_offset: int | None = None,
    initial_cursors: DataFrame | None = None,
) -> IngestResult:
    """Apply every pending batch of ``pipeline`` to the store's bronze, audit and cursor.

    Resumes from the stored cursor (``start_offset`` overrides it), numbers batches
    after the last audited one, gates at the first invalid page and publishes the
    three tables together. A run that stops at an invalid page is FAILED: its row in
    ``ingest_runs`` names page and reason, and so does the result.
    """
    audit = store.read("audit", S.AUDIT)
    cursors = store.read("ingest_cursors", S.INGEST_CURSORS)
    if store.version() == 0 and initial_cursors is not None:
        cursors = initial_cursors
    start = stored_offset(cursors, pipeline) if start_offset is None else start_offset
    first_batch_id = (audit.agg(F.max("batch_id")).first()[0] or 0) + 1
    batches, typed = pipeline_batches(pages, records, pipeline, start, first_batch_id)
    # The typed pending records and the (small) gated batch table feed the bronze
    # merge, the audit, the cursor and the rejection report.
    marked = saved(mark_kept(typed), "typed_records")
    gated = saved(gate_batches(batches, batch_summary(marked)), "gated_batches")
    run = apply_gate(gated, marked, run_ts)
    new_cursors = advanced_cursors(cursors, run, pipeline, run_ts)
    rejected = first_invalid_page(run)

    # Bronze is stored by arrival month and only the months this run touches are
    # rewritten: their stored rows are merged with the run's changes, and every
    # other month keeps the files an earlier version wrote.
    # The months come from the saved records of applied batches, so the fold
    # itself runs once, in the write below.
    applied_rows = run.marked.where(~F.col("key_invalid")).join(
        run.batches.where("applied").select("fetch_id"), "fetch_id", "left_semi")
    touched = {f"{BRONZE_PARTITION_NAME}={r[0]}" for r in
               applied_rows.select(bronze_partition()).distinct().collect()}
    whole = not store.has("bronze")
    prior = store.read("bronze", S.BRONZE, partitions=touched)
    merged = upsert(prior, run.bronze_changes, S.PRICE_KEY, S.PRICE_COLUMNS + ["batch_id"])
    stage = store.stage()
    stage.write_partitions("bronze", merged, S.BRONZE, bronze_partition(), whole=whole)
    stage.append("audit", run.audit, S.AUDIT)
    stage.write("ingest_cursors", new_cursors, S.INGEST_CURSORS)
    ended = ("FAILED", rejected["page_offset"], _reason(rejected)) if rejected else ("SUCCESS", None, None)
    stage.append("ingest_runs", rows_frame(spark, [(pipeline, run_ts, *ended)], S.INGEST_RUNS), S.INGEST_RUNS)
    version = stage.commit()
    if rejected:
        log.error("strict ingest failed: %s", _reason(rejected))
    return IngestResult(store.read("bronze", S.BRONZE), store.read("audit", S.AUDIT),
                        store.read("ingest_cursors", S.INGEST_CURSORS), version, rejected)


def fetch_and_ingest(
    spark: SparkSession,
    fetch: Callable[[int], DataFrame],
    store: TableStore,
    run_ts: datetime,
    pipeline: str = S.CURRENT_PIPELINE,
) -> IngestResult:
    """Fetch the feed from the stored cursor on, land its pages in the store and apply them.

    ``fetch`` returns the pages from an offset on, as the ``price_pages`` source does when
    given that ``start``. Nothing behind a failed request is landed, and the cursor only
    passes what was applied, so the next run fetches the rest. An invalid page raises
    :class:`PageRejected` once the pages before it are published.
    """
    start = stored_offset(store.read("ingest_cursors", S.INGEST_CURSORS), pipeline)
    last_fetch = store.read("feed_pages", S.FEED_PAGES).agg(F.max("fetch_id")).first()[0] or 0
    pages, records = land_pages(fetch(start), last_fetch + 1)
    stage = store.stage()
    pages = stage.append("feed_pages", pages, S.FEED_PAGES)
    records = stage.append("feed_records", records, S.FEED_RECORDS)
    stage.commit()
    result = run_strict_ingest(spark, pages, records, store, run_ts, pipeline)
    result.raise_for_status()
    return result


def first_invalid_page(run: StrictIngest) -> dict | None:
    """Page, fetch and failing fields of the first invalid batch of a run (one small row)."""
    first = (run.batches.where(~F.col("valid"))
             .agg(F.min_by(F.struct("batch_id", "fetch_id", "page_offset"), F.col("batch_id")).alias("b"))
             .where(F.col("b").isNotNull()).select("b.*").collect())
    if not first:
        return None
    b = first[0]
    bad = (run.marked.where(F.col("fetch_id") == b["fetch_id"])
           .where(F.col("key_invalid") | (F.col("kept") & F.col("other_invalid")))
           .select(F.explode("invalid_fields").alias("f")).distinct().orderBy("f").collect())
    return {"batch_id": b["batch_id"], "fetch_id": b["fetch_id"], "page_offset": b["page_offset"],
            "fields": [r["f"] for r in bad]}


@dataclass
class LegacyResult:
    """Tables a legacy run published, read back from the store."""

    table: DataFrame
    quarantine: DataFrame
    cursors: DataFrame
    version: int


def run_legacy_ingest(
    spark: SparkSession,
    pages: DataFrame,
    records: DataFrame,
    store: TableStore,
    run_ts: datetime,
    pipeline: str = S.LEGACY_PIPELINE,
) -> LegacyResult:
    """Lenient ingest: quarantine bad records, stamp lineage, merge on the name key, save the cursor."""
    table = store.read("legacy_bronze", S.LEGACY_BRONZE)
    cursors = store.read("ingest_cursors", S.INGEST_CURSORS)
    start = stored_offset(cursors, pipeline)
    rows = lenient_rows(pages.where(F.col("page_offset") >= start), records, pipeline)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = quarantined(rows, pipeline)
        changes = restamp_merge(stamp(rows.where("accepted"), run_ts))
        merged = upsert(table, changes, S.LEGACY_KEY, S.PRICE_COLUMNS + ["_ingested_datetime"])
        next_offset = rows.agg(F.max("pos")).first()[0]
        run_row = rows_frame(spark, 
            [(pipeline, (next_offset + 1) if next_offset is not None else start, None, run_ts)], S.INGEST_CURSORS)
        new_cursors = cursors.where(F.col("pipeline_name") != pipeline).unionByName(run_row)
        old_quarantine = store.read("quarantine", S.QUARANTINE)
        version = store.publish({
            "legacy_bronze": (merged, S.LEGACY_BRONZE),
            "quarantine": (old_quarantine.unionByName(quarantine), S.QUARANTINE),
            "ingest_cursors": (new_cursors, S.INGEST_CURSORS),
        })
    finally:
        rows.unpersist()
    return LegacyResult(store.read("legacy_bronze", S.LEGACY_BRONZE), store.read("quarantine", S.QUARANTINE),
                        store.read("ingest_cursors", S.INGEST_CURSORS), version)


def quarantine_legacy(spark: SparkSession, pages: DataFrame, records: DataFrame, store: TableStore) -> DataFrame:
    """Type the legacy pipeline's records into a table, and its rejects into ``quarantine`` beside it."""
    rows = lenient_rows(pages, records)
    stage = store.stage()
    typed = stage.write("typed_records", rows, rows.schema)
    stage.write("quarantine", quarantined(typed), S.QUARANTINE)
    stage.commit()
    return typed


@dataclass
class SilverResult:
    """The star after a silver load (dimensions by name, fact, rejects) and its run log."""

    dims: dict
    fact: DataFrame
    rejects: DataFrame
    run_log: DataFrame
    version: int


def _log_row(run_id, started, finished, status, counts=None, error=None):
    c = counts or {}
    return (run_id, started, finished, status, c.get("dim_commodity"), c.get("dim_market"),
            c.get("dim_variety"), c.get("dim_date"), c.get("fact_prices"), error)



SILVER_PROGRESS = T.StructType([
    T.StructField("max_arrival_id", T.LongType()),
])


def run_silver_load(
    spark: SparkSession,
    bronze: DataFrame,
    store: TableStore,
    run_ts: datetime,
    stored_dims: dict | None = None,
    incremental: bool = False,
) -> SilverResult:
    """Load the star schema from bronze on top of the store's dimensions, fact and run log.

    Appends a RUNNING log row before loading and a SUCCESS or FAILED row after.
    Dimensions are insert-only; the fact is upserted on its key and stored by month,
    and only the months the load touches are rewritten. All tables of a load are
    written into one staged version and committed together; the fact is resolved
    against the dimensions as written, so nothing is computed twice.

    By default every bronze row is (re)loaded. With ``incremental`` only facts that are
    new or come from another batch than the stored one are written, among them rows that
    earlier loads rejected and that now resolve; all others stay untouched, load time
    included, and so do the months without a change. ``stored_dims`` seeds commodity or market
    dimensions for a store that has none. Inserted and upserted row counts are
    observed while the tables are written.
    """
    log_table = store.read("silver_load_log", S.SILVER_RUN_LOG)
    run_id = (log_table.agg(F.max("run_id")).first()[0] or 0) + 1
    started = datetime.now(timezone.utc)
    _append_log(spark, store, _log_row(run_id, started, None, "RUNNING"))
    seeds = stored_dims or {}
    progress = store.read("silver_progress", SILVER_PROGRESS).collect()
    id_base = progress[0]["max_arrival_id"] if progress else None

    def stored(name, schema):
        return seeds[name] if name in seeds and not store.has(name) else store.read(name, schema)

    observed = {n: Observation(n) for n in ["dim_commodity", "dim_market", "dim_variety", "dim_date", "fact_prices"]}

    def counted(name, load):
        inserted = load.inserted.observe(observed[name], F.count(F.lit(1)).alias("n"))
        return stored(name, _SCHEMAS[name]).unionByName(inserted)

    try:
        stage = store.stage()
        commodity = stage.write("dim_commodity", counted(
            "dim_commodity", D.load_dim_commodity(stored("dim_commodity", S.DIM_COMMODITY), bronze)), S.DIM_COMMODITY)
        market = stage.write("dim_market", counted(
            "dim_market", D.load_dim_market(stored("dim_market", S.DIM_MARKET), bronze)), S.DIM_MARKET)
        variety_load, _ = D.load_dim_variety(stored("dim_variety", S.DIM_VARIETY), bronze, commodity)
        variety = stage.write("dim_variety", counted("dim_variety", variety_load), S.DIM_VARIETY)
        date = stage.write("dim_date", counted(
            "dim_date", D.load_dim_date(stored("dim_date", S.DIM_DATE), bronze)), S.DIM_DATE)
        resolved = resolve_keys(bronze, commodity, market, variety, date)
        whole = not incremental or not store.has("fact_prices")
        prior, changes = store.read("fact_prices", S.FACT_PRICES), resolved
        if not whole:
            changes = saved(changed_facts(resolved, prior), "changed_facts")
            months = {f"{BRONZE_PARTITION_NAME}={r[0]}" for r in changes.select(fact_month()).distinct().collect()}
            prior = store.read("fact_prices", S.FACT_PRICES, partitions=months)
        fact = load_fact(prior, changes, run_ts, None if whole else (id_base or 0))
        upserted = fact.upserted.observe(observed["fact_prices"], F.count(F.lit(1)).alias("n"),
                                         F.max("arrival_id").alias("max_id"))
        stage.write_partitions("fact_prices", fact.kept.unionByName(upserted), S.FACT_PRICES, fact_month(),
                               whole=whole)
        stage.write("fact_rejects", unresolved(resolved), S.FACT_REJECTS)
        highest = max(x for x in (observed["fact_prices"].get["max_id"], id_base, 0) if x is not None)
        stage.write("silver_progress", rows_frame(spark, [(highest,)], SILVER_PROGRESS), SILVER_PROGRESS)
        stage.commit()
        counts = {n: o.get["n"] for n, o in observed.items()}
    except Exception as exc:
        # Record the failure in the run log, then let it propagate.
        _append_log(spark, store, _log_row(run_id, started, datetime.now(timezone.utc), "FAILED", {},
                                           str(exc)))
        raise
    version = _append_log(spark, store, _log_row(run_id, started, datetime.now(timezone.utc), "SUCCESS", counts))
    dims = {n: store.read(n, _SCHEMAS[n]) for n in ["dim_commodity", "dim_market", "dim_variety", "dim_date"]}
    return SilverResult(dims, store.read("fact_prices", S.FACT_PRICES), store.read("fact_rejects", S.FACT_REJECTS),
                        store.read("silver_load_log", S.SILVER_RUN_LOG), version)


_SCHEMAS = {"dim_commodity": S.DIM_COMMODITY, "dim_market": S.DIM_MARKET, "dim_variety": S.DIM_VARIETY,
            "dim_date": S.DIM_DATE, "fact_prices": S.FACT_PRICES}


def _append_log(spark: SparkSession, store: TableStore, row: tuple) -> int:
    """Append one run-log row as its own committed version (the log is never rewritten)."""
    return store.publish({}, {"silver_load_log": (rows_frame(spark, [row], S.SILVER_RUN_LOG), S.SILVER_RUN_LOG)})
