"""Runs over a recorded feed, against a request-by-request simulation and a case worked by hand."""

from __future__ import annotations

import os

import duckdb
import pytest

from price_warehouse import catalog as C
from price_warehouse import schemas as S
from price_warehouse.plans.fetch_runs import FetchRules, replay_runs
from price_warehouse.plans.tables import TableStore, new_location
from tests.helpers import landed_feed, record

RULES = {"price_feed_bronze": (1000, [1, 1, 1, 1]), "price_feed_legacy": (100, [2, 2, 4, 8])}


def _outcome(http_status, status):
    return "no_response" if http_status is None else f"http_{http_status}" if http_status != 200 else "ok" if status == "ok" else "status_error"


def _simulated(positions, failures, start, limit, waits, invalid=()):
    """Ask for page after page and try again as a sequential reader would; ``invalid`` positions spoil their page."""
    runs, offset, number = [], start, 0
    failures = {k: list(v) for k, v in failures.items()}
    while True:
        number, first, pages, records, waited, outcome = number + 1, offset, 0, 0, 0, None
        while outcome is None:
            page = [p for p in positions if p >= offset][:limit]
            if not page:
                outcome = "complete"
                break
            for wait in [*waits, None]:
                failure = failures[offset].pop(0) if failures.get(offset) else None
                if failure is None:
                    break
                if failure != "no_response" or wait is None:
                    outcome = failure
                    break
                waited += wait
            if outcome is None and set(page) & set(invalid):
                outcome = "bad_page"
            if outcome is None:
                pages, records, offset = pages + 1, records + len(page), page[-1] + 1
        runs.append((number, first, offset, pages, records, waited, outcome))
        if outcome in ("complete", "bad_page"):
            return runs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_equal_a_request_by_request_simulation(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    found = {}
    for r in C.fetch_and_ingest(spark, data).collect():
        found.setdefault(r.pipeline_name, []).append(tuple(r)[1:])
    for pipeline, (limit, waits) in RULES.items():
        def rows(sql):
            return duckdb.execute(sql.replace("feed_pages", f"'{data}/feed_pages.parquet'").replace("feed_records", f"'{data}/feed_records.parquet'")).fetchall()

        positions = sorted({r[0] for r in rows(
            f"SELECT page_offset + rec_index FROM feed_records JOIN feed_pages USING (fetch_id) WHERE pipeline_name = '{pipeline}' AND http_status = 200 AND status = 'ok'")})
        start = duckdb.execute(f"SELECT coalesce(max(last_offset), 0) FROM '{data}/ingest_cursors.parquet' WHERE pipeline_name = '{pipeline}'").fetchone()[0]
        failures = {}
        for offset, _, http_status, status in sorted(set(rows(f"SELECT page_offset, fetch_id, http_status, status FROM feed_pages WHERE pipeline_name = '{pipeline}'")), key=lambda r: r[:2]):
            if _outcome(http_status, status) != "ok":
                failures.setdefault(offset, []).append(_outcome(http_status, status))
        got = sorted(found[pipeline])
        invalid = [p for p in positions if got[-1][-1] == "bad_page" and p == got[-1][2]]
        assert got == _simulated(positions, failures, start, limit, waits, invalid)


def test_runs_by_hand(spark):
    # Made-up feed of 7 records: two timeouts, then an error at 2; five timeouts at 4; an invalid record at 6.
    texts = [record(market=f"M{i}") for i in range(6)] + [record(market="M6", date="never")]
    failed = [{"offset": 2, "http_status": None, "status": None}] * 2 + [{"offset": 2, "http_status": 503, "status": None}]
    failed += [{"offset": 4, "http_status": None, "status": None}] * 5 + [{"offset": 1, "http_status": 500, "status": None}]
    pages, records = landed_feed(spark, [*failed, {"offset": 0, "records": texts[:4]}, {"offset": 4, "records": texts[4:]}])
    store = TableStore(spark, new_location(spark, "runs"))
    runs = replay_runs(spark, pages, records, store, C.RUN_TS, S.CURRENT_PIPELINE, FetchRules(2, (1, 1, 1, 1)))
    assert sorted(tuple(r)[1:] for r in runs.collect()) == [
        (1, 0, 2, 1, 2, 2, "http_503"), (2, 2, 4, 1, 2, 4, "no_response"), (3, 4, 6, 1, 2, 0, "bad_page")]
    assert store.read("bronze", S.BRONZE).count() == 6 and store.read("audit", S.AUDIT).count() == 3
    assert store.read("ingest_cursors", S.INGEST_CURSORS).first()["last_offset"] == 6
    assert store.read("feed_pages", S.FEED_PAGES).where("http_status IS DISTINCT FROM 200").count() == 8
    ended = store.read("ingest_runs", S.INGEST_RUNS).first()
    assert (ended["status"], ended["page_offset"]) == ("FAILED", 6) and "arrival_date" in ended["error_message"]


def test_an_empty_feed_is_complete_at_once(spark):
    pages, records = landed_feed(spark, [{"offset": 0, "http_status": 500, "status": None}])
    store = TableStore(spark, new_location(spark, "runs"))
    runs = replay_runs(spark, pages, records, store, C.RUN_TS, S.LEGACY_PIPELINE, FetchRules(2, (1,)))
    assert [tuple(r)[1:] for r in runs.collect()] == [(1, 0, 0, 0, 0, 0, "complete")]
