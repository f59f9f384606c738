"""The paged price API as a stream whose offsets are feed positions.

``spark.readStream.format("price_feed")`` follows one or more feeds. Its checkpoint holds the
next position of each, so a query that stopped anywhere goes on there, and no position is
requested again once it has landed. The option ``feeds`` is a JSON object: for each pipeline
the ``start`` position, the most records of one request (``limit``) and, for a feed of known
length, its ``end``.

With ``url`` and ``api_key`` the records are fetched, with the retries and pacing of the batch
source (``retries``, ``retry_wait``, ``pause``, ``timeout``). A page that fails for good fails
the query, and the next start requests it again. Without ``url`` the stream only says which
positions are due, and :func:`answered` looks them up in a recorded feed.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from price_warehouse.sources.landed import page_explode
from price_warehouse.sources.paged_api import PAGE, PricePagesReader, _record_text

LANDED = "pipeline_name string, pos long, record string"


@dataclass
class _Positions(InputPartition):
    pipeline: str
    start: int
    end: int


class PriceFeedReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.feeds: dict[str, dict] = json.loads(options["feeds"])
        self.live = "url" in options
        self.requests_per_task = int(options.get("requests_per_task", "10"))
        self.pause = float(options.get("pause", "0.5"))
        self.pages = PricePagesReader(options, PAGE)

    def _request(self, offset: int, limit: int) -> dict:
        _, status, body, error = self.pages._attempt(self.pages._fetcher(), offset, limit)
        if status != 200 or (body or {}).get("status") != "ok":
            raise RuntimeError(f"no page at position {offset}: HTTP status {status}, {error or (body or {}).get('message')}")
        return body

    def initialOffset(self) -> dict:
        return {name: feed["start"] for name, feed in self.feeds.items()}

    def latestOffset(self) -> dict:
        ends = {}
        for name, feed in self.feeds.items():
            end = feed.get("end")
            if end is None:
                end = int(str(self._request(feed["start"], 1)["total"]).strip())
            ends[name] = max(end, feed["start"])
        return ends

    def partitions(self, start: dict, end: dict) -> list[_Positions]:
        """Ranges of a few requests each; a feed that the checkpoint doesn't know begins at its ``start``."""
        found = []
        for name, stop in end.items():
            feed = self.feeds.get(name)
            if feed is None:
                continue
            step = feed["limit"] * self.requests_per_task
            found += [_Positions(name, first, min(first + step, stop)) for first in range(start.get(name, feed["start"]), stop, step)]
        return found

    def read(self, partition: _Positions):
        offset, limit = partition.start, self.feeds[partition.pipeline]["limit"]
        while offset < partition.end:
            asked = min(limit, partition.end - offset)
            if self.live:
                records = self._request(offset, asked).get("records") or []
                if not records:
                    raise RuntimeError(f"an empty page at position {offset}, before the end of the feed")
                records = [_record_text(r) for r in records[:asked]]
                time.sleep(self.pause)
            else:
                records = [None] * asked
            for place, record in enumerate(records):
                yield partition.pipeline, offset + place, record
            offset += len(records)


class PriceFeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "price_feed"

    def schema(self) -> str:
        return LANDED

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PriceFeedReader(self.options)


def recorded_feed(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Each delivered position of each pipeline once, with the text of its latest fetch."""
    return (page_explode(pages, records).groupBy("pipeline_name", "pos")
            .agg(F.max_by("record", F.struct("fetch_id", "record")).alias("record")))


def recorded_feeds(pages: DataFrame, recorded: DataFrame, cursors: DataFrame) -> dict[str, dict]:
    """``feeds`` for a recorded feed: each pipeline from its saved cursor to its last delivered position."""
    limits = pages.groupBy("pipeline_name").agg(F.max("limit_used").alias("limit"))
    ends = recorded.groupBy("pipeline_name").agg((F.max("pos") + 1).alias("end"))
    rows = (limits.join(ends, "pipeline_name").join(cursors.select("pipeline_name", "last_offset"), "pipeline_name", "left")
            .select("pipeline_name", F.coalesce("last_offset", F.lit(0)).alias("start"), "limit", "end")).collect()
    return {r["pipeline_name"]: {"start": r["start"], "limit": r["limit"], "end": r["end"]} for r in rows}


def answered(due: DataFrame, recorded: DataFrame) -> DataFrame:
    """The positions that are due with their recorded text; those that were never delivered give no row."""
    return due.drop("record").join(recorded, ["pipeline_name", "pos"]).select("pipeline_name", "pos", "record")


def start_landing(spark: SparkSession, feeds: dict[str, dict], table: str, checkpoint: str,
                  recorded: DataFrame | None = None, **options: str) -> StreamingQuery:
    """Append what is new in the feeds to the Parquet table at ``table``, then stop.

    Spark's file log and the checkpoint together let each record land once, however often the
    query is stopped and started again.
    """
    spark.dataSource.register(PriceFeedSource)
    stream = spark.readStream.format("price_feed").options(feeds=json.dumps(feeds), **options).load()
    if recorded is not None:
        stream = answered(stream, recorded)
    return (stream.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
