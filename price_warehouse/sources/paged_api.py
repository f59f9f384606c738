"""Paged price API as a Spark data source, and landing of fetched pages.

``spark.read.format("price_pages")`` fetches the feed in offset/limit pages:

* the driver plans partitions over the offset range (``start`` to ``end``, or to
  the ``total`` the API reports for its first page); each partition is a run of
  pages fetched by one task, so the request rate is capped by the number of
  partitions running at once (``max_partitions``) and a pause after each request;
* a request is retried only on timeouts and connection errors (``retries``
  attempts, ``retry_wait`` seconds apart); an HTTP error or a body whose status is
  not ``ok`` is returned as that page's outcome, never retried;
* a partition stops at the first empty page (the end of the feed, or a gap to fetch again);
* the request URL is stored with its query string (which carries the API key) cut.

:func:`recorded_pages` makes the same rows from landed tables instead of the network,
which re-runs a landing without touching the API.

:func:`land_pages` turns fetched pages into the ``feed_pages`` and ``feed_records``
tables the ingest reads; records keep their JSON text, bare numbers included.
"""

from __future__ import annotations

import json
import socket
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from price_warehouse import schemas as S
from price_warehouse.functions import redact_url
from price_warehouse.sources.landed import page_explode

PAGE = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("limit_used", T.IntegerType()),
    T.StructField("source_api", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("total", T.StringType()),
    T.StructField("records", T.ArrayType(T.StringType())),
])


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _record_text(record: dict) -> str:
    """Serialise a flat record, writing numbers exactly as they arrived."""
    parts = []
    for key, value in record.items():
        text = value if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)
        parts.append(f"{json.dumps(key, ensure_ascii=False)}: {text}")
    return "{" + ", ".join(parts) + "}"


def _parse_body(body: bytes) -> dict:
    return json.loads(body, parse_float=_Number, parse_int=_Number)


@dataclass
class _Range(InputPartition):
    start: int
    end: int


def http_fetch(base_url: str, api_key: str, offset: int, limit: int, timeout: float) -> tuple[int, dict | None, str | None]:
    """One GET of a page: (HTTP status, parsed body or None, error text or None)."""
    query = urllib.parse.urlencode({"api-key": api_key, "format": "json", "offset": offset, "limit": limit})
    try:
        with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as response:
            return response.status, _parse_body(response.read()), None
    except urllib.error.HTTPError as err:
        return err.code, None, f"HTTP {err.code}"


class PricePagesReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.options = options
        self.limit = int(options.get("limit", "1000"))
        self.start = int(options.get("start", "0"))
        self.pages_per_partition = int(options.get("pages_per_partition", "10"))
        self.max_partitions = int(options.get("max_partitions", "64"))
        self.end = int(options["end"]) if "end" in options else None

    def _fetcher(self):
        opts = self.options
        timeout = float(opts.get("timeout", "30"))
        return lambda offset, limit: http_fetch(opts["url"], opts.get("api_key", ""), offset, limit, timeout)

    def _attempt(self, fetch, offset: int, limit: int) -> tuple[int, int | None, dict | None, str | None]:
        """Fetch a page, again after a timeout or lost connection, each time after twice the wait."""
        retries, wait = int(self.options.get("retries", "5")), float(self.options.get("retry_wait", "1"))
        for attempts in range(1, retries + 1):
            try:
                return attempts, *fetch(offset, limit)
            except (TimeoutError, socket.timeout, urllib.error.URLError, ConnectionError) as err:
                error = str(getattr(err, "reason", err))
            if attempts < retries:
                time.sleep(min(30, wait * 2 ** (attempts - 1)))
        return retries, None, None, error

    def partitions(self):
        end = self.end
        if end is None:
            # The feed length comes from the first page, as a sequential reader would learn it.
            _, status, body, error = self._attempt(self._fetcher(), self.start, 1)
            total = (body or {}).get("total")
            if total in (None, ""):
                raise RuntimeError(f"the feed did not report its length: HTTP status {status}, {error or (body or {}).get('message')}")
            end = int(str(total).strip())
        step = self.limit * self.pages_per_partition
        if -(-(end - self.start) // step) > self.max_partitions:
            step = -(-(end - self.start) // self.max_partitions // self.limit) * self.limit
        # With nothing new to fetch, a single empty range.
        return [_Range(s, min(s + step, end)) for s in range(self.start, end, step)] or [_Range(end, end)]

    def read(self, partition: _Range):
        """Pages of a range of positions: each begins after the records that the one before it delivered.

        A page that fails is reported and passed over, and the next one is fetched all the
        same. Only an empty page ends the range early.
        """
        fetch = self._fetcher()
        pause = float(self.options.get("pause", "0.5"))
        pipeline = self.options.get("pipeline", S.CURRENT_PIPELINE)
        source = self.options.get("url", "")
        offset = partition.start
        while offset < partition.end:
            limit = min(self.limit, partition.end - offset)
            attempts, status, body, error = self._attempt(fetch, offset, limit)
            body = body or {}
            records = [_record_text(r) for r in body.get("records", []) or []]
            total = body.get("total")
            yield (pipeline, offset, limit, source, datetime.now(timezone.utc), attempts, status,
                   body.get("status"), body.get("message", error), None if total is None else str(total), records)
            delivered = status == 200 and body.get("status") == "ok"
            if delivered and not records:
                break
            offset += len(records) if delivered else limit
            if pause:
                time.sleep(pause)


class PricePagesDataSource(DataSource):
    """``spark.read.format("price_pages")``: the paged price API."""

    @classmethod
    def name(cls) -> str:
        return "price_pages"

    def schema(self):
        return PAGE

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return PricePagesReader(self.options, schema)


def register(spark) -> None:
    """Make ``format("price_pages")`` available in this session."""
    spark.dataSource.register(PricePagesDataSource)


def recorded_pages(pages: DataFrame, records: DataFrame, pipeline: str = S.CURRENT_PIPELINE, limit: int = 1000) -> DataFrame:
    """The pages that the source would return for a recorded feed, in requests of ``limit`` records.

    Each position has the text of its latest delivery, unchanged. A page ends early before a
    position that no fetch delivered, and the next one begins behind the hole. Time, address and
    reported total are those of the page's latest delivery; ``attempts`` adds the recorded tries
    without a response at the page's first position.
    """
    latest = (page_explode(pages, records, pipeline).groupBy("pos")
              .agg(F.max(F.struct("fetch_id", "record")).alias("last")).withColumn("_request", F.expr(f"pos div {limit}")))
    in_order = F.row_number().over(Window.partitionBy("_request").orderBy("pos"))
    served = (latest.withColumn("_run", F.col("pos") - in_order).groupBy("_request", "_run")
              .agg(F.min("pos").alias("page_offset"), F.max("last.fetch_id").alias("fetch_id"),
                   F.array_sort(F.collect_list(F.struct("pos", "last.record"))).alias("_records")))
    own = pages.filter(F.col("pipeline_name") == pipeline)
    failed = (own.filter("http_status IS NULL").groupBy("page_offset").agg(F.count_distinct("fetch_id").alias("_failed")))
    answers = own.drop("page_offset", "limit_used").withColumn("source_api", redact_url("request_url"))
    found = served.join(answers, "fetch_id").join(failed, "page_offset", "left").withColumns({
        "limit_used": F.lit(limit), "records": F.col("_records.record"), "attempts": F.coalesce("_failed", F.lit(0)) + 1})
    return found.select(*[F.col(f.name).cast(f.dataType) for f in PAGE.fields])


def land_pages(pages: DataFrame, first_fetch_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """Fetched pages as landed ``feed_pages`` and ``feed_records`` rows, fetch ids in page order.

    Nothing after the first page that failed, or was empty before the end of the feed, is
    landed, so a resume offset never moves past a hole; the next run fetches from there.

    Fetch ids are numbered per block of feed positions (see ``operators.ordinals``),
    so no single task orders every page of a large landing.
    """
    from price_warehouse.operators.batches import POSITIONS_PER_BLOCK
    from price_warehouse.operators.ordinals import numbered_in_order
    from price_warehouse.plans.tables import ensure_checkpoint_dir

    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.checkpoint()  # every page is fetched once, however often its rows are read
    # The feed reaches at least as far as its reported total and the last record that came.
    end = pages.agg(F.greatest(F.max(F.expr("try_cast(trim(total) AS bigint)")),
                               F.max(F.expr("CASE WHEN size(records) > 0 THEN page_offset + size(records) END")))).first()[0] or 0
    delivered = F.expr("http_status <=> 200 AND status <=> 'ok'")
    empty = (F.coalesce(F.size("records"), F.lit(0)) <= 0) & (F.col("page_offset") < end)
    gap = pages.filter(~delivered | empty).agg(F.min("page_offset")).first()[0]
    if gap is not None:
        pages = pages.filter(F.col("page_offset") <= gap)
    blocked = pages.withColumn("_blk", F.floor(F.col("page_offset") / F.lit(POSITIONS_PER_BLOCK)))
    numbered = numbered_in_order(blocked, ["_blk", "page_offset", "fetched_at"], "_n").withColumn(
        "fetch_id", F.col("_n") + F.lit(first_fetch_id - 1))
    feed_pages = numbered.select(
        F.col("fetch_id").cast("long"), "pipeline_name", F.col("source_api").alias("request_url"),
        "page_offset", "limit_used", "fetched_at", "http_status", "status", "message", "total")
    feed_records = numbered.select(
        F.col("fetch_id").cast("long"), F.posexplode("records").alias("rec_index", "record"))
    return feed_pages, feed_records.select(F.col("fetch_id"), F.col("rec_index").cast("int"), "record")
