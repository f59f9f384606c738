"""The paged source: retry policy, literal JSON numbers, and a landing round trip."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from price_warehouse import catalog as C
from price_warehouse.plans import bronze as B
from price_warehouse.sources.paged_api import PAGE, PricePagesReader, _parse_body, _Range, _record_text, land_pages, recorded_pages
from tests.helpers import landed_feed, record


def _reader(fetch, **options):
    reader = PricePagesReader({"limit": "2", "retry_wait": "0", "pause": "0", "url": "unused", **options}, None)
    reader._fetcher = lambda: fetch
    return reader


def test_timeouts_are_retried_then_the_page_loads():
    calls = []

    def fetch(offset, limit):
        calls.append(offset)
        if len(calls) <= 4:
            raise TimeoutError("read timed out")
        return 200, {"status": "ok", "total": "2", "records": [{"State": "S"}, {"State": "T"}]}, None

    rows = list(_reader(fetch).read(_Range(0, 2)))
    assert len(rows) == 1 and rows[0][5] == 5 and rows[0][6] == 200 and len(rows[0][10]) == 2


def test_http_errors_are_reported_and_later_pages_fetched():
    def fetch(offset, limit):
        return (503, None, "HTTP 503") if offset == 2 else (200, {"status": "ok", "total": "6", "records": [{"State": "S"}] * limit}, None)

    rows = list(_reader(fetch).read(_Range(0, 6)))
    assert [(r[1], r[5], r[6], len(r[10])) for r in rows] == [(0, 1, 200, 2), (2, 1, 503, 0), (4, 1, 200, 2)]


def test_short_pages_lose_no_records():
    def fetch(offset, limit):
        return 200, {"status": "ok", "total": "4", "records": [{"State": str(offset)}]}, None

    rows = list(_reader(fetch).read(_Range(0, 4)))
    assert [r[10] for r in rows] == [[f'{{"State": "{i}"}}'] for i in range(4)]


def test_a_feed_without_a_length_is_an_error():
    with pytest.raises(RuntimeError, match="503"):
        _reader(lambda offset, limit: (503, None, "HTTP 503")).partitions()


def test_landing_stops_at_a_page_that_failed(spark):
    def page(offset, status, records):
        return ("p", offset, 2, "s", datetime.datetime(2025, 1, 1), 1, status, "ok" if status == 200 else None, None, "6", records)

    pages = spark.createDataFrame([page(0, 200, ["{}", "{}"]), page(2, 503, []), page(4, 200, ["{}"])], PAGE)
    landed, records = land_pages(pages)
    assert sorted(r.page_offset for r in landed.collect()) == [0, 2] and records.count() == 2


def test_landing_stops_at_an_empty_page_before_the_end(spark):
    def page(offset, records):
        return ("p", offset, 2, "s", datetime.datetime(2025, 1, 1), 1, 200, "ok", None, "6", records)

    pages = spark.createDataFrame([page(0, ["{}", "{}"]), page(2, []), page(4, ["{}", "{}"]), page(6, [])], PAGE)
    landed, records = land_pages(pages)
    assert sorted(r.page_offset for r in landed.collect()) == [0, 2] and records.count() == 2


def test_recorded_pages_go_on_behind_positions_that_were_never_delivered(spark):
    # Made-up feed without the positions 1 and 4 to 7; position 2 came again later with another text.
    feed = [{"offset": 0, "limit": 2, "records": [record(market="M0")]}, {"offset": 2, "limit": 2, "records": [record(market="M2")] * 2},
            {"offset": 8, "limit": 2, "records": [record(market="M8")]}, {"offset": 2, "limit": 1, "records": [record(market="new")]}]
    pages, records = landed_feed(spark, [{"total": "9", **p} for p in feed])
    rows = recorded_pages(pages, records, limit=2).orderBy("page_offset").collect()
    assert [(r.page_offset, r.records) for r in rows] == [
        (0, [record(market="M0")]), (2, [record(market="new"), record(market="M2")]), (8, [record(market="M8")])]
    assert {(r.limit_used, r.attempts, r.http_status, r.status, r.total) for r in rows} == {(2, 1, 200, "ok", "9")}
    assert recorded_pages(pages.limit(0), records).count() == 0


def test_a_partition_stops_at_the_first_empty_page():
    def fetch(offset, limit):
        records = [{"State": "S"}] * limit if offset < 4 else []
        return 200, {"status": "ok", "total": "4", "records": records}, None

    rows = list(_reader(fetch).read(_Range(0, 10)))
    assert [r[1] for r in rows] == [0, 2, 4]


def test_numbers_keep_their_literal_text():
    # Made-up record text for the test.
    body = b'{"status": "ok", "records": [{"Min_Price": 1.50, "Max_Price": 1e3, "Code": 23, "Name": "x"}]}'
    text = _record_text(_parse_body(body)["records"][0])
    assert text == '{"Min_Price": 1.50, "Max_Price": 1e3, "Code": 23, "Name": "x"}'


def test_replayed_landing_reproduces_current_prices(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pages = C.paged_source(spark, data_dir)
    feed_pages, feed_records = land_pages(pages)
    cols = [c for c in B.current_prices(feed_pages, feed_records).columns if c != "batch_id"]
    relanded = B.current_prices(feed_pages, feed_records).select(*cols)
    original = C.upsert_prices(spark, data_dir).select(*cols)
    assert relanded.exceptAll(original).count() == 0 and original.exceptAll(relanded).count() == 0
    assert pages.where(F.col("source_api").contains("api-key")).count() == 0
