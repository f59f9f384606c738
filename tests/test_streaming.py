"""Streaming jobs: stopping and restarting at any landing gives the result of one batch run."""

from __future__ import annotations

import datetime

from price_warehouse import schemas as S
from price_warehouse.plans.jobs import run_strict_ingest
from price_warehouse.plans.tables import TableStore, new_location
from price_warehouse.streaming.ingest_stream import apply_landed_pages, start_ingest_stream
from price_warehouse.streaming.quarantine import start_quarantine_stream
from tests.helpers import landed_feed, record

RUN_TS = datetime.datetime(2025, 4, 1, tzinfo=datetime.timezone.utc)


def _feed():
    rows = [record(market=f"M{i % 3}", code="23", date=f"{1 + i % 4}/1/2024", modal_price=str(100 + i),
                   grade=["FAQ", "Large"][i % 2]) for i in range(14)]
    pages = [{"offset": o, "limit": 4, "total": "14", "records": rows[o:o + 4]} for o in range(0, 14, 4)]
    # A replay of the first page lands last, and a record with a bad date sits in the last page.
    pages.append(dict(pages[0]))
    pages[3] = dict(pages[3], records=pages[3]["records"] + [record(market="M9", date="31/02/2024")])
    return pages


def test_stream_restarts_equal_one_batch_run(spark, tmp_path):
    pages = _feed()
    pages_df, records_df = landed_feed(spark, pages)
    records_path = str(tmp_path / "feed_records")
    pages_path = str(tmp_path / "feed_pages")
    records_df.write.parquet(records_path)
    rows = sorted(pages_df.collect(), key=lambda r: r.fetch_id)
    # Landing order differs from page order: the replay of page 0 (last fetch id) lands second.
    order = [rows[0], rows[-1]] + rows[1:-1]

    location = new_location(spark, "stream-test")
    store_path, checkpoint = f"{location}/store", f"{location}/checkpoint"
    for i, row in enumerate(order):
        spark.createDataFrame([row], S.FEED_PAGES).coalesce(1).write.mode("append").parquet(pages_path)
        if i in (1, 3, len(order) - 1):
            # Stop and restart from the checkpoint after some landings.
            query = start_ingest_stream(spark, pages_path, records_path, TableStore(spark, store_path), checkpoint,
                                        RUN_TS)
            query.awaitTermination()

    streamed = TableStore(spark, store_path)
    batch = run_strict_ingest(spark, pages_df, records_df, TableStore(spark, new_location(spark, "batch")), RUN_TS)
    cols = S.BRONZE_COLUMNS
    assert sorted(streamed.read("bronze", S.BRONZE).select(*cols).collect()) == sorted(batch.bronze.select(*cols).collect())
    audit_cols = [c for c in S.AUDIT.fieldNames() if c != "ingested_at"]
    assert sorted(streamed.read("audit", S.AUDIT).select(*audit_cols).collect()) == \
        sorted(batch.audit.select(*audit_cols).collect())


def test_quarantine_stream_reports_each_bad_record_once(spark, tmp_path):
    pages = _feed()
    pages_df, records_df = landed_feed(spark, pages)
    pages_path, records_path = str(tmp_path / "feed_pages"), str(tmp_path / "feed_records")
    pages_df.write.parquet(pages_path)
    location = new_location(spark, "quarantine-test")
    store_path, checkpoint = f"{location}/store", f"{location}/checkpoint"
    # Records land in three files, the second repeating rows of the first (a double landing).
    parts = [records_df.where("fetch_id <= 2"), records_df.where("fetch_id = 2"), records_df.where("fetch_id > 2")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(records_path)
        query = start_quarantine_stream(spark, pages_path, records_path, TableStore(spark, store_path), checkpoint)
        query.awaitTermination()
    rejects = TableStore(spark, store_path).read("quarantine", S.QUARANTINE).collect()
    assert [(r.fetch_id, r.pos, r.invalid_fields) for r in rejects] == [(4, 14, ["arrival_date"])]


def test_stream_blocked_at_a_bad_page_equals_one_batch_run(spark, tmp_path):
    rows = [record(market=f"M{i}", date=f"{1 + i}/2/2024", modal_price=str(50 + i)) for i in range(8)]
    pages = [{"offset": 0, "limit": 4, "total": "8", "records": rows[0:4]},
             {"offset": 4, "limit": 4, "total": "8", "records": [record(date="bad")] + rows[5:8]},
             {"offset": 4, "limit": 4, "total": "8", "records": rows[4:8]}]
    pages_df, records_df = landed_feed(spark, pages)
    records_path, pages_path = str(tmp_path / "feed_records"), str(tmp_path / "feed_pages")
    records_df.write.parquet(records_path)
    location = new_location(spark, "blocked-stream")
    for row in sorted(pages_df.collect(), key=lambda r: r.fetch_id):
        spark.createDataFrame([row], S.FEED_PAGES).write.mode("append").parquet(pages_path)
        query = start_ingest_stream(spark, pages_path, records_path, TableStore(spark, f"{location}/store"),
                                    f"{location}/checkpoint", RUN_TS)
        query.awaitTermination()
    streamed = TableStore(spark, f"{location}/store").read("bronze", S.BRONZE)
    batch = run_strict_ingest(spark, pages_df, records_df, TableStore(spark, new_location(spark, "b")), RUN_TS)
    assert sorted(streamed.collect()) == sorted(batch.bronze.collect())
    assert batch.bronze.count() == 4


def test_quarantine_stream_reports_rejects_whose_page_row_lands_last(spark, tmp_path):
    pages_df, records_df = landed_feed(spark, _feed())
    pages_path, records_path = str(tmp_path / "feed_pages"), str(tmp_path / "feed_records")
    location = new_location(spark, "quarantine-late-page")
    store = TableStore(spark, f"{location}/store")
    records_df.write.parquet(records_path)
    for fetch, reported in (("fetch_id != 4", []), ("fetch_id = 4", [(4, 14)])):
        pages_df.where(fetch).coalesce(1).write.mode("append").parquet(pages_path)
        for _ in range(2):  # the second run starts from the checkpoint and finds nothing new
            start_quarantine_stream(spark, pages_path, records_path, store, f"{location}/checkpoint").awaitTermination()
            rejects = TableStore(spark, f"{location}/store").read("quarantine", S.QUARANTINE).collect()
            assert [(r.fetch_id, r.pos) for r in rejects] == reported


def test_late_pages_are_merged_without_reading_earlier_records_again(spark):
    pages = [{"offset": o, "limit": 2, "total": "8", "records": [record(market=f"M{i % 3}", modal_price=str(100 + o), grade=f"G{o}") for i in range(o, o + 2)]}
             for o in range(0, 8, 2)]
    pages_df, records_df = landed_feed(spark, pages)
    store = TableStore(spark, new_location(spark, "late-pages"))
    # Pages land in another order than that of the feed, each with nothing but its own records at hand.
    for epoch, fetch in enumerate((3, 1, 4, 2)):
        own = f"fetch_id = {fetch}"
        assert apply_landed_pages(spark, pages_df.where(own), epoch, records_df.where(own), store, RUN_TS) == epoch + 1
        assert apply_landed_pages(spark, pages_df.where(own), epoch, records_df.where(own), store, RUN_TS) is None
    batch = run_strict_ingest(spark, pages_df, records_df, TableStore(spark, new_location(spark, "b")), RUN_TS)
    assert sorted(store.read("bronze", S.BRONZE).collect()) == sorted(batch.bronze.collect())
    assert sorted(store.read("audit", S.AUDIT).collect()) == sorted(batch.audit.collect())
    assert store.read("ingest_cursors", S.INGEST_CURSORS).collect() == batch.cursors.collect()


def test_a_late_invalid_page_takes_back_what_came_behind_it(spark):
    rows = [record(market=f"M{i}") for i in range(4)]
    pages_df, records_df = landed_feed(spark, [
        {"offset": 0, "records": rows[:2]}, {"offset": 4, "records": rows[2:]}, {"offset": 2, "records": [record(date="never")]}])
    store = TableStore(spark, new_location(spark, "late-invalid"))
    for epoch, (fetch, markets) in enumerate([(1, 2), (2, 4), (3, 2)]):
        apply_landed_pages(spark, pages_df.where(f"fetch_id = {fetch}"), epoch, records_df, store, RUN_TS)
        assert store.read("bronze", S.BRONZE).count() == markets
    assert store.read("audit", S.AUDIT).count() == 1


def test_a_backlog_of_files_is_taken_in_one_micro_batch(spark, tmp_path):
    pages_df, records_df = landed_feed(spark, _feed())
    pages_path, records_path = str(tmp_path / "feed_pages"), str(tmp_path / "feed_records")
    for fetch in range(1, 6):
        pages_df.where(f"fetch_id = {fetch}").coalesce(1).write.mode("append").parquet(pages_path)
        records_df.where(f"fetch_id = {fetch}").coalesce(1).write.mode("append").parquet(records_path)
    location = new_location(spark, "backlog")
    start_ingest_stream(spark, pages_path, records_path, TableStore(spark, f"{location}/bronze"), f"{location}/c1", RUN_TS).awaitTermination()
    ingested = TableStore(spark, f"{location}/bronze")
    batch = run_strict_ingest(spark, pages_df, records_df, TableStore(spark, new_location(spark, "b")), RUN_TS)
    assert sorted(ingested.read("bronze", S.BRONZE).collect()) == sorted(batch.bronze.collect())
    assert ingested.version() == 1


def test_a_backlog_of_files_is_checked_in_one_micro_batch(spark, tmp_path):
    pages_df, records_df = landed_feed(spark, _feed())
    pages_path, records_path = str(tmp_path / "feed_pages"), str(tmp_path / "feed_records")
    for fetch in range(1, 6):
        pages_df.where(f"fetch_id = {fetch}").coalesce(1).write.mode("append").parquet(pages_path)
        records_df.where(f"fetch_id = {fetch}").coalesce(1).write.mode("append").parquet(records_path)
    location = new_location(spark, "quarantine-backlog")
    start_quarantine_stream(spark, pages_path, records_path, TableStore(spark, f"{location}/store"), f"{location}/checkpoint").awaitTermination()
    checked = TableStore(spark, f"{location}/store")
    assert [(r.fetch_id, r.pos) for r in checked.read("quarantine", S.QUARANTINE).collect()] == [(4, 14)]
    assert checked.version() == 1
