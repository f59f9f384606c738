"""Replay a recorded feed through a pipeline's own paging and retry rules, run by run.

The recorded records stand in for the API, and every recorded failure happens once more, at
the request that begins where it happened. From that follows how many runs a pipeline needs
to get through its feed, how long it waits, and where each run ends. Failures never change
what a page holds, so all requests are planned at once and no step goes page by page.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from price_warehouse import schemas as S
from price_warehouse.functions import redact_url
from price_warehouse.operators.fetches import fetch_outcome
from price_warehouse.operators.ordinals import numbered_in_order, running_aggregate
from price_warehouse.plans.jobs import run_legacy_ingest, run_strict_ingest, stored_offset
from price_warehouse.plans.tables import TableStore, rows_frame, saved
from price_warehouse.sources.landed import is_successful, page_explode

#: Feed positions that one task numbers at a time.
POSITIONS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class FetchRules:
    """Records asked for at a time, and seconds to wait after each try without a response.

    A run gives up at the try after the last wait, and at once when the answer is an error.
    """

    limit: int
    waits: tuple[int, ...]


RULES = {S.CURRENT_PIPELINE: FetchRules(1000, (1, 1, 1, 1)), S.LEGACY_PIPELINE: FetchRules(100, (2, 2, 4, 8))}

FETCH_RUNS = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_no", T.IntegerType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("pages", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("waited_s", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def served_records(pages: DataFrame, records: DataFrame, pipeline: str, rules: FetchRules, start: int) -> DataFrame:
    """Records from ``start`` on, each position as last delivered, with the number of the page that brings it."""
    latest = (page_explode(pages, records, pipeline).where(F.col("pos") >= start)
              .groupBy("pos").agg(F.max_by("record", "fetch_id").alias("record")))
    blocked = latest.withColumn("_blk", F.floor(F.col("pos") / F.lit(POSITIONS_PER_BLOCK)))
    return numbered_in_order(blocked, ["_blk", "pos"], "_n").select(
        F.expr(f"(_n - 1) div {rules.limit}").alias("page"), "pos", "record")


def planned_requests(served: DataFrame, pages: DataFrame, pipeline: str, rules: FetchRules, start: int) -> DataFrame:
    """Each page's request: ``offset``, ``last`` position and ``n`` records, with the runs that fail there.

    ``ended`` lists outcome and wait of every run that ends at the request, ``waited`` is the
    wait of the run that gets the page, and ``failures`` the recorded fetches that it meets.
    """
    sizes = served.groupBy("page").agg(F.max("pos").alias("last"), F.count(F.lit(1)).alias("n"))
    before = sizes.select((F.col("page") + 1).alias("page"), (F.col("last") + 1).alias("offset"))
    requests = sizes.join(before, "page", "left").withColumn("offset", F.coalesce("offset", F.lit(start).cast("long")))
    failed = pages.where((F.col("pipeline_name") == pipeline) & ~F.coalesce(is_successful(pages), F.lit(False)))
    failed = failed.groupBy(F.col("page_offset").alias("offset")).agg(
        F.array_sort(F.collect_set(F.struct("fetch_id", fetch_outcome().alias("outcome")))).alias("failures"))
    waits = ", ".join(f"{w}L" for w in rules.waits)
    tried = F.expr(f"""
        aggregate(failures, named_struct('ended', cast(array() AS array<struct<outcome: string, waited: bigint>>), 'tries', 0, 'waited', 0L),
          (s, f) -> IF(f.outcome != 'no_response' OR s.tries = {len(rules.waits)},
            named_struct('ended', concat(s.ended, array(named_struct('outcome', f.outcome, 'waited', s.waited))), 'tries', 0, 'waited', 0L),
            named_struct('ended', s.ended, 'tries', s.tries + 1, 'waited', s.waited + array({waits})[s.tries])))""")
    return (requests.join(failed, "offset", "left").withColumn("_tried", tried)
            .select("page", "offset", "last", "n", "failures",
                    F.coalesce("_tried.ended", F.expr("cast(array() AS array<struct<outcome: string, waited: bigint>>)")).alias("ended"),
                    F.coalesce("_tried.waited", F.lit(0)).cast("long").alias("waited")))


def run_rows(requests: DataFrame, pipeline: str, invalid_offset: int | None) -> DataFrame:
    """One row per run, given the requests up to the first invalid page, if there is one."""
    counted = running_aggregate(requests, "page", F.size("ended"), "_before", inclusive=False)
    parts = counted.withColumn("_part", F.explode(F.expr("sequence(0, size(ended))")))
    failed, invalid = F.col("_part") < F.size("ended"), F.col("offset").eqNullSafe(F.lit(invalid_offset))
    parts = parts.withColumns({
        "run_no": F.col("_before") + F.col("_part") + 1, "_loaded": ~failed & ~invalid,
        "_waited": F.when(failed, F.expr("get(ended, _part).waited")).otherwise(F.col("waited")),
        "_outcome": F.when(failed, F.expr("get(ended, _part).outcome")).when(invalid, F.lit("bad_page"))})
    runs = parts.groupBy("run_no").agg(
        F.min("offset").alias("start_offset"), F.max(F.when(F.col("_loaded"), F.col("last") + 1).otherwise(F.col("offset"))).alias("next_offset"),
        F.count_if("_loaded").alias("pages"), F.coalesce(F.sum(F.when(F.col("_loaded"), F.col("n"))), F.lit(0)).alias("records"),
        F.sum("_waited").alias("waited_s"), F.coalesce(F.max("_outcome"), F.lit("complete")).alias("outcome"))
    return runs.withColumn("pipeline_name", F.lit(pipeline)).select(*[F.col(f.name).cast(f.dataType) for f in FETCH_RUNS.fields])


def replay_runs(spark: SparkSession, pages: DataFrame, records: DataFrame, store: TableStore, run_ts: datetime,
                pipeline: str, rules: FetchRules) -> DataFrame:
    """Fetch and load a pipeline's recorded feed from the store's cursor on, until nothing is left or a page is invalid.

    The store gets the pipeline's table, its cursor and, for the strict pipeline, its audit rows;
    then every answer as it came, failures included (``feed_pages``, ``feed_records``), and
    the rows of the runs (``fetch_runs``), which are returned.
    """
    start = stored_offset(store.read("ingest_cursors", S.INGEST_CURSORS), pipeline)
    served = saved(served_records(pages, records, pipeline, rules, start), "served_records")
    requests = saved(planned_requests(served, pages, pipeline, rules, start), "requests")
    facts = pages.agg(F.max("fetch_id").alias("id"), F.max(F.when(F.col("pipeline_name") == pipeline, redact_url("request_url"))).alias("url"),
                      F.max(F.expr("try_cast(trim(total) AS bigint)")).alias("total")).first()
    landed_id = store.read("feed_pages", S.FEED_PAGES).agg(F.max("fetch_id")).first()[0]
    fetch_id = F.col("page") + max(facts["id"] or 0, landed_id or 0) + 1
    values = {"fetch_id": fetch_id, "pipeline_name": F.lit(pipeline), "request_url": F.lit(facts["url"]), "page_offset": F.col("offset"),
              "limit_used": F.lit(rules.limit), "fetched_at": F.lit(run_ts), "http_status": F.lit(200), "status": F.lit("ok"),
              "message": F.lit(None), "total": F.lit(facts["total"])}
    new_pages = requests.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in S.FEED_PAGES.fields])
    new_records = served.join(requests.select("page", "offset"), "page").select(
        fetch_id.alias("fetch_id"), (F.col("pos") - F.col("offset")).cast("int").alias("rec_index"), "record")

    invalid = None
    if pipeline == S.LEGACY_PIPELINE:
        run_legacy_ingest(spark, new_pages, new_records, store, run_ts, pipeline)
    else:
        rejected = run_strict_ingest(spark, new_pages, new_records, store, run_ts, pipeline).rejected
        invalid = rejected and rejected["page_offset"]
    if invalid is not None:  # nothing behind the invalid page was ever asked for
        requests, new_pages = requests.where(F.col("offset") <= invalid), new_pages.where(F.col("page_offset") <= invalid)
        new_records = new_records.join(new_pages.select("fetch_id"), "fetch_id", "left_semi")
    met = requests.select(F.explode("failures.fetch_id").alias("fetch_id"))
    failures = pages.join(met, "fetch_id", "left_semi").withColumn("request_url", redact_url("request_url"))
    runs = run_rows(requests, pipeline, invalid)
    if requests.isEmpty():
        runs = rows_frame(spark, [(pipeline, 1, start, start, 0, 0, 0, "complete")], FETCH_RUNS)
    stage = store.stage()
    stage.append("feed_pages", new_pages.unionByName(failures), S.FEED_PAGES)
    stage.append("feed_records", new_records, S.FEED_RECORDS)
    runs = stage.append("fetch_runs", runs, FETCH_RUNS)
    stage.commit()
    return runs
