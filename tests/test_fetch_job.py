"""Fetching, landing and applying a feed in one job that resumes from its cursor."""

from __future__ import annotations

import datetime

import pytest

from price_warehouse import schemas as S
from price_warehouse.plans.jobs import PageRejected, fetch_and_ingest, stored_offset
from price_warehouse.plans.tables import TableStore, new_location
from price_warehouse.sources.paged_api import PAGE, register
from tests.helpers import record

RUN_TS = datetime.datetime(2025, 4, 1, tzinfo=datetime.timezone.utc)
# Made-up feed: the last record revises the first one.
FEED = [record(market=f"M{i}") for i in range(5)] + [record(market="M0", modal_price="175")]


def _fetch(spark, feed, failing=()):
    """Stands for the price API: pages of two records, with an HTTP error at the offsets in ``failing``."""
    def fetch(start):
        return spark.createDataFrame(
            [(S.CURRENT_PIPELINE, offset, 2, "https://prices.example.invalid", RUN_TS, 1, *answer, None, str(len(feed)), records)
             for offset in range(start, len(feed), 2)
             for answer, records in [((503, None), []) if offset in failing else ((200, "ok"), feed[offset : offset + 2])]], PAGE)

    return fetch


def _store(spark):
    return TableStore(spark, new_location(spark, "fetch-job"))


def test_runs_with_a_failed_request_between_equal_one_run(spark):
    once, twice = _store(spark), _store(spark)
    whole = fetch_and_ingest(spark, _fetch(spark, FEED), once, RUN_TS)
    first = fetch_and_ingest(spark, _fetch(spark, FEED, failing=[2]), twice, RUN_TS)
    assert first.bronze.count() == 2 and stored_offset(first.cursors, S.CURRENT_PIPELINE) == 2
    fetch_and_ingest(spark, _fetch(spark, FEED), twice, RUN_TS)
    last = fetch_and_ingest(spark, _fetch(spark, FEED), twice, RUN_TS)  # nothing new
    assert sorted(last.bronze.collect()) == sorted(whole.bronze.collect())
    assert sorted(last.audit.collect()) == sorted(whole.audit.collect())
    assert stored_offset(last.cursors, S.CURRENT_PIPELINE) == 6


def test_an_invalid_page_fails_the_run_after_earlier_pages_are_published(spark):
    store = _store(spark)
    with pytest.raises(PageRejected, match="offset 2.*arrival_date"):
        fetch_and_ingest(spark, _fetch(spark, FEED[:2] + [record(date="2024-01-05")] + FEED[3:]), store, RUN_TS)
    assert store.read("bronze", S.BRONZE).count() == 2
    fetch_and_ingest(spark, _fetch(spark, FEED), store, RUN_TS)  # the feed was mended
    prices = {r.market: str(r.modal_price) for r in store.read("bronze", S.BRONZE).collect()}
    assert len(prices) == 5 and prices["M0"] == "175.00"


def test_a_source_with_nothing_new_returns_no_pages(spark):
    register(spark)
    pages = spark.read.format("price_pages").options(url="https://prices.example.invalid", start=6, end=6).load()
    assert pages.schema == PAGE and pages.count() == 0
