"""The price feed as a stream: restarts, gaps, and pages that fail."""

from __future__ import annotations

import json

import pytest

from price_warehouse.sources import paged_api
from price_warehouse.streaming import price_feed


def _landed(spark, folder):
    return sorted(tuple(r) for r in spark.read.schema(price_feed.LANDED).parquet(folder).collect())


def test_a_stopped_stream_goes_on_at_its_position(spark, tmp_path):
    delivered = [("a", pos, f"a{pos}") for pos in range(50) if pos != 17] + [("b", pos, f"b{pos}") for pos in range(30)]
    recorded = spark.createDataFrame(delivered, price_feed.LANDED)
    table, checkpoint = str(tmp_path / "landed"), str(tmp_path / "checkpoint")
    for end in (20, 20, 33, 50):
        feeds = {"a": {"start": 4, "limit": 3, "end": end}, "b": {"start": 25, "limit": 10, "end": 30}}
        price_feed.start_landing(spark, feeds, table, checkpoint, recorded, requests_per_task="2").awaitTermination()
        assert _landed(spark, table) == [r for r in delivered if (4 <= r[1] < end if r[0] == "a" else r[1] >= 25)]


def test_the_latest_fetch_of_a_position_counts(spark):
    pages = spark.createDataFrame(
        [(1, "a", 0, 200, "ok", "3"), (2, "a", 1, 200, "ok", "3"), (3, "a", 0, 500, None, None)],
        "fetch_id long, pipeline_name string, page_offset long, http_status int, status string, total string")
    records = spark.createDataFrame([(1, 0, "old 0"), (1, 1, "old 1"), (2, 0, "new 1"), (2, 0, "new 1"), (3, 0, "failed")],
                                    "fetch_id long, rec_index int, record string")
    found = price_feed.recorded_feed(pages, records).collect()
    assert sorted((r.pos, r.record) for r in found) == [(0, "old 0"), (1, "new 1")]


def _reader(monkeypatch, answer):
    monkeypatch.setattr(paged_api, "http_fetch", lambda url, key, offset, limit, timeout: answer(offset, limit))
    feeds = {"a": {"start": 2, "limit": 4}}
    return price_feed.PriceFeedReader({"feeds": json.dumps(feeds), "url": "http://feed", "pause": "0", "retries": "2", "retry_wait": "0"})


def test_live_pages_that_come_short_are_continued(monkeypatch):
    def answer(offset, limit):
        return 200, {"status": "ok", "total": " 11", "records": [{"n": n} for n in range(offset, min(offset + min(limit, 3), 11))]}, None

    reader = _reader(monkeypatch, answer)
    start, end = reader.initialOffset(), reader.latestOffset()
    assert (start, end) == ({"a": 2}, {"a": 11})
    rows = [row for part in reader.partitions(start, end) for row in reader.read(part)]
    assert rows == [("a", n, json.dumps({"n": n})) for n in range(2, 11)]
    assert reader.partitions(end, end) == []


@pytest.mark.parametrize("failure", [(500, None, "HTTP 500"), (200, {"status": "error", "message": "busy"}, None),
                                     (200, {"status": "ok", "records": []}, None)])
def test_a_live_page_that_fails_stops_the_stream(monkeypatch, failure):
    reader = _reader(monkeypatch, lambda offset, limit: failure)
    with pytest.raises(RuntimeError, match="position 2"):
        list(reader.read(reader.partitions({"a": 2}, {"a": 5})[0]))
