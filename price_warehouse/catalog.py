"""Named jobs over a folder of landed tables.

Each function takes ``(spark, data_dir)`` — a folder holding ``feed_pages``,
``feed_records`` and the stored state tables (``ingest_cursors``,
``commodity_dim``, ``market_dim``) as Parquet — and returns a DataFrame. Jobs that
publish tables (ingest, silver load, quarantine) write a fresh versioned store
under the session's warehouse folder (see :func:`plans.tables.warehouse_dir`) and
return what they published, read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_warehouse import schemas as S
from price_warehouse.operators import analytics as A
from price_warehouse.operators import dimensions as D
from price_warehouse.operators import fetches as FE
from price_warehouse.operators import forecasts as FO
from price_warehouse.operators import quality as Q
from price_warehouse.operators import spellings as SP
from price_warehouse.operators.batches import batch_summary, gate_batches, mark_kept
from price_warehouse.operators.dedup import first_in_page, skipped_duplicates
from price_warehouse.operators.facts import load_fact, resolve_keys, unresolved
from price_warehouse.operators.ordinals import running_aggregate
from price_warehouse.operators.records import column_violations, parse_landed
from price_warehouse.plans import bronze as B
from price_warehouse.plans import fetch_runs as R
from price_warehouse.plans import jobs as J
from price_warehouse.plans import monitoring as M
from price_warehouse.plans.legacy import lenient_rows, restamp_merge, stamp
from price_warehouse.plans.tables import (
    TableStore,
    empty_table,
    ensure_checkpoint_dir,
    new_location,
    read_table,
    saved,
    write_table,
)
from price_warehouse.sources import landed as L

# Run time of the catalog jobs, passed in so their output is reproducible.
RUN_TS = datetime(2025, 4, 1, tzinfo=timezone.utc)



def _raw_named() -> list:
    return [F.col(f"raw_{c}").alias(c) for c in S.RECORD_COLUMNS]


def _feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return L.read_feed_pages(spark, data_dir), L.read_feed_records(spark, data_dir)


RAW_FIELDS = [f"raw_{c}" for c in S.RECORD_COLUMNS]


def _landed(pages: DataFrame, records: DataFrame, extra: list[str] | tuple = (), pipeline: str | None = None) -> DataFrame:
    """Parsed records of successful fetches, of one pipeline or all, with pipeline_name, page_offset and pos."""
    fetches = L.successful_fetches(pages, pipeline).select(
        "fetch_id", "pipeline_name", "page_offset", F.col("total_records").alias("total"))
    return (parse_landed(L.records_of(records, fetches), extra=extra).join(fetches, "fetch_id", "inner")
            .withColumn("pos", F.col("page_offset") + F.col("rec_index")))


def _current_batch_rows(pages: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    return B.pipeline_batches(pages, records, S.CURRENT_PIPELINE)


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, records = _feed(spark, data_dir)
    return B.current_prices(pages, records, S.CURRENT_PIPELINE)


def _bronze_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze computed once and checkpointed, for jobs that read it in several branches (dimensions, lookups)."""
    ensure_checkpoint_dir(spark)
    return _bronze(spark, data_dir).checkpoint()


def _empty(spark: SparkSession, schema) -> DataFrame:
    return empty_table(spark, schema)


# ---------------------------------------------------------------- sources and typing

def page_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct record delivered by a successful fetch, with its feed position."""
    pages, records = _feed(spark, data_dir)
    return L.page_explode(pages, records)


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven API fields of each delivered record as snake-case strings, and missing fields."""
    pages, records = _feed(spark, data_dir)
    return _landed(pages, records, RAW_FIELDS + ["missing_fields"]).select(
        "fetch_id", "pos", *_raw_named(), "missing_fields")


def type_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed date, code and prices of each delivered record, naming every field that fails."""
    pages, records = _feed(spark, data_dir)
    return _landed(pages, records).select("fetch_id", "pos", *S.RECORD_COLUMNS, "invalid_fields")


def redact_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch with its request URL cut before the query string that carries the API key."""
    return FE.redacted_fetches(L.read_feed_pages(spark, data_dir))


def resume_from_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records at or beyond each pipeline's saved offset (0 when none is saved)."""
    pages, records = _feed(spark, data_dir)
    cursors = L.read_ingest_cursors(spark, data_dir).select("pipeline_name", "last_offset")
    rows = L.page_explode(pages, records).join(cursors, "pipeline_name", "left").withColumn(
        "start_offset", F.coalesce(F.col("last_offset"), F.lit(0)).cast("long"))
    return (rows.where(F.col("page_offset") >= F.col("start_offset"))
            .select("pipeline_name", "fetch_id", "page_offset", "pos", "start_offset"))


# ---------------------------------------------------------------- fetch diagnostics

def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch attempts per pipeline by outcome, with the number of distinct pages."""
    pages, records = _feed(spark, data_dir)
    return FE.fetch_outcomes(pages, records)


def replayed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages delivered more than once by one pipeline, with each delivery's size."""
    pages, records = _feed(spark, data_dir)
    return FE.replayed(FE.delivery_sizes(pages, records))


def short_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful fetches that returned fewer records than asked although the feed went on."""
    pages, records = _feed(spark, data_dir)
    return FE.short(FE.delivery_sizes(pages, records))


def fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline and page: how long and how many failed attempts it took to get the page delivered."""
    pages, records = _feed(spark, data_dir)
    return FE.page_latency(pages, records)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records whose fetch is unknown or did not succeed."""
    pages, records = _feed(spark, data_dir)
    return FE.unknown_fetch_references(pages, records)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of feed positions that a pipeline never received, and how much of each its cursor has passed."""
    pages, records = L.read_feed_pages(spark, data_dir), L.read_feed_records(spark, data_dir)
    return FE.missing_ranges(pages, records, L.read_ingest_cursors(spark, data_dir))


# ---------------------------------------------------------------- batches, dedup, merge

def dedup_first_in_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first record per natural key within each page of the current pipeline."""
    pages, records = _feed(spark, data_dir)
    _, rows = _current_batch_rows(pages, records)
    return first_in_page(rows)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record skipped as an in-page duplicate, with the key it repeated and the kept position."""
    pages, records = _feed(spark, data_dir)
    _, rows = _current_batch_rows(pages, records)
    return skipped_duplicates(rows)


def attach_batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records of the current pipeline tagged with their page's batch id."""
    pages, records = _feed(spark, data_dir)
    _, rows = _current_batch_rows(pages, records)
    return (mark_kept(rows).where("kept")
            .select("batch_id", "fetch_id", "pos", "state", "district", "market", "commodity_code",
                    "variety", "arrival_date"))


def strict_page_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: whether it is valid and whether a strict run applies it."""
    pages, records = _feed(spark, data_dir)
    batches, rows = _current_batch_rows(pages, records)
    gated = gate_batches(batches, batch_summary(mark_kept(rows)))
    return gated.select("fetch_id", "page_offset", "valid", "applied")


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current price per market, code, variety and day over all current-pipeline pages."""
    return _bronze(spark, data_dir)


def bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each current price with the batches between which it stood, written as a table.

    :func:`plans.bronze.bronze_as_of` reads bronze as it stood after any batch from it.
    """
    pages, records = _feed(spark, data_dir)
    return _publish_one(spark, "bronze_history", B.price_history(pages, records), S.PRICE_HISTORY)


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per applied batch of the current pipeline: raw, duplicate and ingested counts."""
    pages, records = _feed(spark, data_dir)
    return B.strict_ingest(pages, records, RUN_TS).audit


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of ingested records per pipeline in batch order."""
    audit = batch_audit(spark, data_dir)
    return running_aggregate(audit, "batch_id", F.col("ingested_records"), "cumulative_ingested",
                             partition_cols=["pipeline_name"]).select(
        "pipeline_name", "batch_id", "ingested_records", F.col("cumulative_ingested").cast("long"))


# ---------------------------------------------------------------- quality

def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records breaking the bronze column rules (required, length, overflow)."""
    pages, records = _feed(spark, data_dir)
    return column_violations(_landed(pages, records, RAW_FIELDS), ["fetch_id", "pos"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys found at two or more feed positions of the current pipeline."""
    pages, records = _feed(spark, data_dir)
    rows = _landed(pages, records, pipeline=S.CURRENT_PIPELINE).where(F.size("invalid_fields") == 0)
    return Q.repeated_keys(rows)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid values per pipeline, page and field."""
    pages, records = _feed(spark, data_dir)
    return Q.invalid_value_counts(_landed(pages, records))


def price_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices whose min, max and modal contradict each other or are negative."""
    return Q.price_range_rules(_bronze(spark, data_dir))


def _kept_valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, records = _feed(spark, data_dir)
    _, rows = _current_batch_rows(pages, records)
    kept = mark_kept(rows).where(F.col("kept") & (F.size("invalid_fields") == 0))
    return Q.distinct_positions(kept, ["pos", *S.RECORD_COLUMNS])


def grade_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose first and last kept records disagree on grade."""
    return Q.first_last_grade_conflicts(_kept_valid_positions(spark, data_dir)).select(
        *S.PRICE_KEY, "first_grade", "last_grade")


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each key's prices in feed order."""
    return Q.revision_history(_kept_valid_positions(spark, data_dir))


def commodity_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity codes that arrive under more than one spelling."""
    pages, records = _feed(spark, data_dir)
    rows = _landed(pages, records).where((F.size("invalid_fields") == 0) & F.col("commodity").isNotNull())
    return Q.name_variants(Q.distinct_positions(rows, ["pipeline_name", "pos", "commodity_code", "commodity"]))


def market_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market names that stand for two or more places."""
    return Q.market_collisions(_bronze(spark, data_dir))


def market_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets with the spellings that probably mean the same place, and the one that stands for them."""
    return SP.resolved_markets(_bronze(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records arriving more than four weeks behind the latest day already reported."""
    pages, records = _feed(spark, data_dir)
    rows = _landed(pages, records, pipeline=S.CURRENT_PIPELINE).where(F.col("arrival_date").isNotNull())
    per_pos = Q.distinct_positions(rows, ["pos", "state", "district", "market", "commodity_code", "variety",
                                          "arrival_date"])
    return Q.late_rows(per_pos)


# ---------------------------------------------------------------- analytics on bronze

def latest_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported price of each variety of each commodity in each market."""
    return A.latest_prices(_bronze(spark, data_dir))


def daily_commodity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity and day: reporting markets and the spread of modal prices."""
    return A.daily_commodity_stats(_bronze(spark, data_dir))


def market_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: reporting span and days inside it without any price."""
    return A.reporting_gaps(_bronze(spark, data_dir))


def market_commodity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodities each market trades, on how many days and over what span."""
    return A.market_commodities(_bronze(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current modal prices per commodity."""
    return A.modal_price_quantiles(_bronze(spark, data_dir))


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct price keys per state in the current pipeline's feed."""
    pages, records = _feed(spark, data_dir)
    rows = _landed(pages, records, pipeline=S.CURRENT_PIPELINE).where(F.size("invalid_fields") == 0)
    return A.distinct_keys_per_state(rows)


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust anomaly score of each current price within its commodity-and-market history."""
    return A.anomaly_scores(_bronze(spark, data_dir))


def cointegration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engle-Granger test of neighbouring markets' daily prices of the same commodity."""
    return A.cointegrated_neighbours(_bronze(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and variation of each series' modal price over the last 7 and 30 days."""
    return M.volatility(_bronze(spark, data_dir))


def state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, commodity and month: markets that reported, to spot blackouts."""
    return M.coverage(_bronze_once(spark, data_dir))


def commodity_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per commodity that compares each market only with itself."""
    return M.price_index(_bronze(spark, data_dir))


def stored_dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, unused, renamed and missing members of the stored dimensions, before a load."""
    return M.dimension_findings(_bronze_once(spark, data_dir), L.read_commodity_dim(spark, data_dir),
                                L.read_market_dim(spark, data_dir))


# ---------------------------------------------------------------- star schema over bronze

def not_null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows carrying every attribute the dimensions need."""
    return D.complete_rows(_bronze(spark, data_dir))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commodity code and name pairs in bronze."""
    return D.code_name_pairs(_bronze(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last arrival date in bronze."""
    return D.arrival_bounds(_bronze(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day between the first and last arrival date, inclusive."""
    return D.day_spine(D.arrival_bounds(_bronze(spark, data_dir)))


def _publish_one(spark: SparkSession, name: str, df: DataFrame, schema) -> DataFrame:
    store = TableStore(spark, new_location(spark, name))
    store.publish({name: (df, schema)})
    return store.read(name, schema)


def _dims(spark: SparkSession, bronze: DataFrame) -> dict:
    commodity = D.load_dim_commodity(_empty(spark, S.DIM_COMMODITY), bronze).table
    market = D.load_dim_market(_empty(spark, S.DIM_MARKET), bronze).table
    variety, _ = D.load_dim_variety(_empty(spark, S.DIM_VARIETY), bronze, commodity)
    date = D.load_dim_date(_empty(spark, S.DIM_DATE), bronze).table
    return {"commodity": commodity, "market": market, "variety": variety.table, "date": date}


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the arrival-date spine, written as a table."""
    table = D.load_dim_date(_empty(spark, S.DIM_DATE), _bronze(spark, data_dir)).table
    return _publish_one(spark, "dim_date", table, S.DIM_DATE)


def dim_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity dimension from bronze, written as a table."""
    table = D.load_dim_commodity(_empty(spark, S.DIM_COMMODITY), _bronze(spark, data_dir)).table
    return _publish_one(spark, "dim_commodity", table, S.DIM_COMMODITY)


def dim_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market dimension from bronze, written as a table."""
    table = D.load_dim_market(_empty(spark, S.DIM_MARKET), _bronze(spark, data_dir)).table
    return _publish_one(spark, "dim_market", table, S.DIM_MARKET)


def dim_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variety dimension from bronze; rows whose commodity does not resolve go to rejects."""
    bronze = _bronze_once(spark, data_dir)
    commodity = D.load_dim_commodity(_empty(spark, S.DIM_COMMODITY), bronze).table
    load, rejects = D.load_dim_variety(_empty(spark, S.DIM_VARIETY), bronze, commodity)
    store = TableStore(spark, new_location(spark, "dim_variety"))
    store.publish({"dim_variety": (load.table, S.DIM_VARIETY),
                   "variety_rejects": (rejects.select(*S.BRONZE_COLUMNS), S.BRONZE)})
    return store.read("dim_variety", S.DIM_VARIETY)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored commodity dimension plus codes it lacks, numbered after the stored maximum."""
    stored = L.read_commodity_dim(spark, data_dir)
    return D.load_dim_commodity(stored, _bronze(spark, data_dir)).table


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored market dimension plus new markets with ids continuing the stored ones."""
    stored = L.read_market_dim(spark, data_dir)
    return D.load_dim_market(stored, _bronze(spark, data_dir)).table


def lookup_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's commodity surrogate key by its code."""
    bronze = _bronze_once(spark, data_dir)
    dims = _dims(spark, bronze)
    return D.lookup_columns(D.with_commodity_sk(bronze, dims["commodity"]), ["commodity_sk"])


def lookup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's date key by its arrival date."""
    bronze = _bronze_once(spark, data_dir)
    dims = _dims(spark, bronze)
    return D.lookup_columns(D.with_date_id(bronze, dims["date"]), ["date_id"])


def lookup_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's market surrogate key by market name, district and state."""
    bronze = _bronze_once(spark, data_dir)
    dims = _dims(spark, bronze)
    return D.lookup_columns(D.with_market_sk(bronze, dims["market"]), ["market_sk"])


def lookup_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's variety surrogate key by variety name and commodity."""
    bronze = _bronze_once(spark, data_dir)
    dims = _dims(spark, bronze)
    with_sk = D.with_variety_sk(D.with_commodity_sk(bronze, dims["commodity"]), dims["variety"])
    return D.lookup_columns(with_sk, ["commodity_sk", "variety_sk"])


def _silver(spark: SparkSession, bronze: DataFrame, stored_dims: dict | None = None) -> J.SilverResult:
    store = TableStore(spark, new_location(spark, "silver"))
    return J.run_silver_load(spark, bronze, store, RUN_TS, stored_dims)


def _stored_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-price table written once and read back, so later steps scan a table."""
    return _publish_one(spark, "bronze", _bronze(spark, data_dir), S.BRONZE)


def fact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price fact keyed by the four dimension ids, loaded into an empty star."""
    return _silver(spark, _stored_bronze(spark, data_dir)).fact


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows the fact load cannot place, with the lookup that failed."""
    bronze = _bronze_once(spark, data_dir)
    dims = _dims(spark, bronze)
    return unresolved(resolve_keys(bronze, dims["commodity"], dims["market"], dims["variety"], dims["date"]))


def monthly_commodity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly modal-price statistics per commodity over the star schema."""
    bronze = _bronze_once(spark, data_dir)
    dims = _dims(spark, bronze)
    resolved = resolve_keys(bronze, dims["commodity"], dims["market"], dims["variety"], dims["date"])
    fact = load_fact(_empty(spark, S.FACT_PRICES), resolved, RUN_TS).table
    return A.monthly_prices(fact, dims["date"], dims["commodity"])


def _star_rows(result: J.SilverResult) -> DataFrame:
    """Fact rows joined to their dimensions, as loaded by one silver run."""
    d = result.dims
    return (result.fact
            .join(d["dim_date"].select("date_id", "full_date"), "date_id", "inner")
            .join(d["dim_market"].select(F.col("market_sk").alias("market_id"), "market_name", "district", "state"),
                  "market_id", "inner")
            .join(d["dim_commodity"].select(F.col("commodity_sk").alias("commodity_id"), "commodity_code",
                                            "commodity_name"), "commodity_id", "inner")
            .join(d["dim_variety"].select(F.col("variety_sk").alias("variety_id"), "variety_name"),
                  "variety_id", "inner")
            .select("arrival_id", "date_id", "full_date", "market_id", "market_name", "district", "state",
                    "commodity_id", "commodity_code", "commodity_name", "variety_id", "variety_name",
                    *S.PRICE_COLUMNS, "source_batch_id", "loaded_at"))


def _strict_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, records = _feed(spark, data_dir)
    store = TableStore(spark, new_location(spark, "bronze"))
    return J.run_strict_ingest(spark, pages, records, store, RUN_TS, start_offset=0).bronze


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star schema built from the strict bronze, returned as fact rows joined to their dimensions."""
    return _star_rows(_silver(spark, _strict_bronze(spark, data_dir)))


def silver_load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star schema loaded on top of the stored commodity and market dimensions."""
    stored = {"dim_commodity": L.read_commodity_dim(spark, data_dir),
              "dim_market": L.read_market_dim(spark, data_dir)}
    return _star_rows(_silver(spark, _strict_bronze(spark, data_dir), stored))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price fact after a second load: what had arrived before the saved cursor is loaded first, then all pages.

    The second load adds new facts and updates revised ones; all others keep their load time,
    and every id stays as it was.
    """
    pages, records = _feed(spark, data_dir)
    start = J.stored_offset(L.read_ingest_cursors(spark, data_dir), S.CURRENT_PIPELINE)
    earlier = _publish_one(spark, "bronze", B.current_prices(pages.where(F.col("page_offset") < start), records), S.BRONZE)
    store = TableStore(spark, new_location(spark, "silver"))
    J.run_silver_load(spark, earlier, store, RUN_TS)
    return J.run_silver_load(spark, _stored_bronze(spark, data_dir), store, RUN_TS + timedelta(days=1), incremental=True).fact


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, how many of its records were invalid, repeated, superseded, unplaced or loaded into the fact."""
    pages, records = _feed(spark, data_dir)
    batches, typed = _current_batch_rows(pages, records)
    typed = saved(typed, "typed_records")
    bronze = saved(B.fold_to_bronze(typed, valid=F.size("invalid_fields") == 0), "bronze")
    dims = _dims(spark, bronze)
    return M.reconciled(batches, typed, resolve_keys(bronze, dims["commodity"], dims["market"], dims["variety"], dims["date"]))


def silver_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run log of two silver loads over the same bronze: the second inserts no dimension rows."""
    bronze = _stored_bronze(spark, data_dir)
    store = TableStore(spark, new_location(spark, "silver"))
    J.run_silver_load(spark, bronze, store, RUN_TS)
    result = J.run_silver_load(spark, bronze, store, RUN_TS)
    log = result.run_log
    latest = log.groupBy("run_id").agg(
        F.max_by(F.struct(*[c for c in log.columns if c != "run_id"]),
                 F.when(F.col("status") == "RUNNING", 0).otherwise(1)).alias("r"))
    return latest.select("run_id", "r.*")


# ---------------------------------------------------------------- jobs

def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """First strict ingest run of the current pipeline into an empty bronze, audit and cursor."""
    return _strict_bronze(spark, data_dir)


def fetch_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that each pipeline needs to fetch and load its recorded feed from its saved cursor on.

    One row per run, with the pages and records loaded, the seconds waited between tries, and
    what ended it.
    """
    pages, records = _feed(spark, data_dir)
    store = TableStore(spark, new_location(spark, "fetch-runs"))
    store.publish({"ingest_cursors": (L.read_ingest_cursors(spark, data_dir), S.INGEST_CURSORS)})
    for pipeline, rules in R.RULES.items():
        R.replay_runs(spark, pages, records, store, RUN_TS, pipeline, rules)
    return store.read("fetch_runs", R.FETCH_RUNS)


def advance_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cursor table after a first strict run, other pipelines' cursors copied unchanged."""
    pages, records = _feed(spark, data_dir)
    store = TableStore(spark, new_location(spark, "bronze"))
    result = J.run_strict_ingest(spark, pages, records, store, RUN_TS, start_offset=0,
                                 initial_cursors=L.read_ingest_cursors(spark, data_dir))
    return result.cursors


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict ingest resumed from the current pipeline's stored cursor into an empty bronze."""
    pages, records = _feed(spark, data_dir)
    store = TableStore(spark, new_location(spark, "bronze"))
    result = J.run_strict_ingest(spark, pages, records, store, RUN_TS,
                                 initial_cursors=L.read_ingest_cursors(spark, data_dir))
    return result.bronze


def lenient_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy records typed leniently; those that stay invalid also go to a quarantine table with their reasons."""
    pages, records = _feed(spark, data_dir)
    return J.quarantine_legacy(spark, pages, records, TableStore(spark, new_location(spark, "lenient"))).select(
        "pos", *S.RECORD_COLUMNS, "accepted", "reject_fields")


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted legacy records with the run's ingest time and a redacted source label."""
    pages, records = _feed(spark, data_dir)
    return stamp(lenient_rows(pages, records).where("accepted"), RUN_TS).select(
        "pos", *S.RECORD_COLUMNS, "_ingested_datetime", "_source_api")


def upsert_restamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy name-keyed merge refreshing prices and ingest time."""
    pages, records = _feed(spark, data_dir)
    return restamp_merge(stamp(lenient_rows(pages, records).where("accepted"), RUN_TS))


def legacy_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """First lenient run of the legacy pipeline: quarantine, stamp, merge and cursor, published together."""
    pages, records = _feed(spark, data_dir)
    store = TableStore(spark, new_location(spark, "legacy"))
    return J.run_legacy_ingest(spark, pages, records, store, RUN_TS).table


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze written to a new table location and read back with its declared schema."""
    location = new_location(spark, "roundtrip")
    write_table(_bronze(spark, data_dir), f"{location}/bronze", S.BRONZE)
    return read_table(spark, f"{location}/bronze", S.BRONZE)


def legacy_current_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed position fetched by both pipelines: how the legacy and current typing compare."""
    pages, records = _feed(spark, data_dir)
    cur = Q.one_per_position(
        _landed(pages, records, ["record"], S.CURRENT_PIPELINE)
        .select("fetch_id", "pos", "record", *S.RECORD_COLUMNS, "invalid_fields"))
    old = lenient_rows(pages, records)
    c = cur.select("pos", F.col("record").alias("current_record"), F.col("invalid_fields").alias("current_invalid"),
                   F.struct(*S.RECORD_COLUMNS).alias("current_values"))
    o = old.select("pos", F.col("record").alias("legacy_record"), F.col("reject_fields").alias("legacy_rejects"),
                   F.struct(*S.RECORD_COLUMNS).alias("legacy_values"))
    both = c.join(o, "pos", "inner")
    status = (F.when(F.col("current_record") != F.col("legacy_record"), F.lit("text_differs"))
              .when((F.size("current_invalid") == 0) & (F.size("legacy_rejects") == 0),
                    F.when(F.col("current_values").eqNullSafe(F.col("legacy_values")), F.lit("same"))
                    .otherwise(F.lit("values_differ")))
              .when(F.size("current_invalid") == 0, F.lit("legacy_rejects"))
              .when(F.size("legacy_rejects") == 0, F.lit("current_rejects"))
              .otherwise(F.lit("both_reject")))
    return both.select("pos", status.alias("status"), "current_invalid", "legacy_rejects",
                       F.col("current_values.modal_price").alias("current_modal_price"),
                       F.col("legacy_values.modal_price").alias("legacy_modal_price"))


# ---------------------------------------------------------------- streams and sources

def incremental_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict ingest as a stream over the landed pages; returns bronze after all landed rows."""
    from price_warehouse.streaming.ingest_stream import start_ingest_stream

    location = new_location(spark, "ingest-stream")
    store = TableStore(spark, f"{location}/store")
    query = start_ingest_stream(spark, L.table_path(data_dir, "feed_pages"), L.table_path(data_dir, "feed_records"),
                                store, f"{location}/checkpoint", RUN_TS)
    query.awaitTermination()
    return TableStore(spark, f"{location}/store").read("bronze", S.BRONZE)


def quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records of both pipelines, routed by a stream as records land."""
    from price_warehouse.streaming.quarantine import start_quarantine_stream

    location = new_location(spark, "quarantine-stream")
    store = TableStore(spark, f"{location}/store")
    query = start_quarantine_stream(spark, L.table_path(data_dir, "feed_pages"),
                                    L.table_path(data_dir, "feed_records"), store, f"{location}/checkpoint")
    query.awaitTermination()
    return TableStore(spark, f"{location}/store").read("quarantine", S.QUARANTINE)


def feed_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record at or beyond its pipeline's saved cursor, landed once by a stream over feed positions."""
    from price_warehouse.streaming.price_feed import LANDED, recorded_feed, recorded_feeds, start_landing

    pages, records = _feed(spark, data_dir)
    recorded = saved(recorded_feed(pages, records), "recorded_feed")
    feeds = recorded_feeds(pages, recorded, L.read_ingest_cursors(spark, data_dir))
    location = new_location(spark, "feed-landing")
    start_landing(spark, feeds, f"{location}/records", f"{location}/checkpoint", recorded).awaitTermination()
    return spark.read.schema(LANDED).parquet(f"{location}/records")


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the latest twelve weeks beside the prices that came; those of the coming week are stored too."""
    quotes = spark.read.parquet(L.table_path(data_dir, "daily_quotes"))
    daily = saved(FO.daily_prices(quotes), "daily_prices")
    last = FO.latest_day(daily)
    predicted = saved(FO.forecasts(FO.with_next_week(daily, last)), "price_forecasts")
    saved(predicted.filter(F.col("quote_date") > F.lit(last)).drop("actual"), "next_week_forecasts")
    return FO.tested(predicted, last)


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of the current pipeline's recorded feed, as the paged source would fetch them from the API.

    They can be landed and ingested again without touching the API, for example after a change of rules.
    """
    from price_warehouse.sources.paged_api import recorded_pages

    return recorded_pages(L.read_feed_pages(spark, data_dir), L.read_feed_records(spark, data_dir), S.CURRENT_PIPELINE)
