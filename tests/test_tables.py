"""The versioned table store: atomic publication, appends and month-partitioned bronze."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from price_warehouse import schemas as S
from price_warehouse.plans.jobs import run_strict_ingest
from price_warehouse.plans.tables import TableStore, new_location, rows_frame
from tests.helpers import landed_feed, record

RUN_TS = datetime.datetime(2025, 4, 1, tzinfo=datetime.timezone.utc)
EPOCH = S.INGEST_CURSORS


def test_uncommitted_version_stays_invisible(spark):
    store = TableStore(spark, new_location(spark, "store-test"))
    store.publish({"ingest_cursors": (rows_frame(spark, [("p", 1, None, None)], EPOCH), EPOCH)})
    staged = store.stage()
    staged.write("ingest_cursors", rows_frame(spark, [("p", 2, None, None)], EPOCH), EPOCH)
    # No commit: as after a crash, readers (and a fresh store object) still see version 1.
    for reader in (store, TableStore(spark, store.root)):
        assert [r.last_offset for r in reader.read("ingest_cursors", EPOCH).collect()] == [1]
    staged.commit()
    assert [r.last_offset for r in TableStore(spark, store.root).read("ingest_cursors", EPOCH).collect()] == [2]


def test_appends_accumulate_after_the_last_full_write(spark):
    store = TableStore(spark, new_location(spark, "store-test"))
    store.publish({}, {"ingest_cursors": (rows_frame(spark, [("a", 1, None, None)], EPOCH), EPOCH)})
    store.publish({}, {"ingest_cursors": (rows_frame(spark, [("b", 2, None, None)], EPOCH), EPOCH)})
    assert sorted(r.pipeline_name for r in store.read("ingest_cursors", EPOCH).collect()) == ["a", "b"]
    store.publish({"ingest_cursors": (rows_frame(spark, [("c", 3, None, None)], EPOCH), EPOCH)})
    assert [r.pipeline_name for r in store.read("ingest_cursors", EPOCH).collect()] == ["c"]


def test_a_run_rewrites_only_the_months_it_touches(spark):
    first = [{"offset": 0, "records": [record(date="05/01/2024"), record(date="05/02/2024"),
                                       record(date="05/03/2024"), record(market="M2", date="06/03/2024")]}]
    later = first + [{"offset": 4, "records": [record(date="05/02/2024", modal_price="999")]}]
    store = TableStore(spark, new_location(spark, "partition-test"))
    pages_df, records_df = landed_feed(spark, first)
    run_strict_ingest(spark, pages_df, records_df, store, RUN_TS)
    assert TableStore(spark, store.root)._commits()[-1]["partitions"] == [
        "bronze/part=2024-01", "bronze/part=2024-02", "bronze/part=2024-03"]
    pages_df, records_df = landed_feed(spark, later)
    result = run_strict_ingest(spark, pages_df, records_df, store, RUN_TS)
    assert TableStore(spark, store.root)._commits()[-1]["partitions"] == ["bronze/part=2024-02"]
    rows = {(r.market, r.arrival_date.month): r.modal_price for r in result.bronze.collect()}
    assert len(rows) == 4 and str(rows[("M1", 2)]) == "999.00"


def test_a_run_that_applies_nothing_leaves_an_empty_bronze(spark):
    pages_df, records_df = landed_feed(spark, [{"offset": 0, "records": [record(date="2024-01-05")]}])
    store = TableStore(spark, new_location(spark, "empty-test"))
    result = run_strict_ingest(spark, pages_df, records_df, store, RUN_TS)
    assert result.rejected is not None and result.bronze.count() == 0 and result.audit.count() == 0
    cursor = result.cursors.where(F.col("pipeline_name") == S.CURRENT_PIPELINE).first()
    assert cursor.last_offset == 0


def _star(result):
    d = result.dims
    return (result.fact
            .join(d["dim_date"].select("date_id", "full_date"), "date_id")
            .join(d["dim_market"].select(F.col("market_sk").alias("market_id"), "market_name", "district", "state"),
                  "market_id")
            .join(d["dim_commodity"].select(F.col("commodity_sk").alias("commodity_id"), "commodity_code"),
                  "commodity_id")
            .join(d["dim_variety"].select(F.col("variety_sk").alias("variety_id"), "variety_name"), "variety_id"))


def test_incremental_silver_loads_equal_one_full_load(spark):
    from price_warehouse.plans.jobs import run_silver_load

    first = [{"offset": 0, "records": [record(market=f"M{i}", date=f"0{1 + i}/01/2024", modal_price=str(10 + i))
                                       for i in range(4)]}]
    later = first + [{"offset": 4, "records": [record(market="M1", date="02/01/2024", modal_price="99"),
                                               record(market="M7", commodity="Potato", code="24",
                                                      date="03/05/2024", modal_price="7")]}]
    bronze_store = TableStore(spark, new_location(spark, "inc-bronze"))
    silver_store = TableStore(spark, new_location(spark, "inc-silver"))
    pages_df, records_df = landed_feed(spark, first)
    b1 = run_strict_ingest(spark, pages_df, records_df, bronze_store, RUN_TS).bronze
    one = run_silver_load(spark, b1, silver_store, RUN_TS, incremental=True)
    ids_before = {tuple(r[:4]): r.arrival_id for r in _star(one).select(
        "full_date", "market_name", "commodity_code", "variety_name", "arrival_id").collect()}
    pages_df, records_df = landed_feed(spark, later)
    b2 = run_strict_ingest(spark, pages_df, records_df, bronze_store, RUN_TS).bronze
    two = run_silver_load(spark, b2, silver_store, RUN_TS, incremental=True)
    assert two.run_log.where("status = 'SUCCESS' AND run_id = 2").first().rows_fact_prices == 2
    full = run_silver_load(spark, b2, TableStore(spark, new_location(spark, "full-silver")), RUN_TS)
    cols = ["full_date", "market_name", "district", "state", "commodity_code", "variety_name",
            "min_price", "max_price", "modal_price", "source_batch_id"]
    assert sorted(_star(two).select(*cols).collect()) == sorted(_star(full).select(*cols).collect())
    ids_after = {tuple(r[:4]): r.arrival_id for r in _star(two).select(
        "full_date", "market_name", "commodity_code", "variety_name", "arrival_id").collect()}
    assert all(ids_after[k] == v for k, v in ids_before.items())
    assert len(set(ids_after.values())) == len(ids_after)


def test_a_repeated_stored_market_resolves_to_its_first_id(spark):
    from price_warehouse.operators.dimensions import with_market_sk

    # Made-up stored dimension holding one market twice (as a stored table may).
    dim = spark.createDataFrame([(7, "M1", "D1", "S1"), (3, "M1", "D1", "S1"), (5, "M2", "D1", "S1")], S.DIM_MARKET)
    bronze = spark.createDataFrame([("S1", "D1", "M1"), ("S1", "D1", "M2"), ("S1", "D1", "M3")],
                                   "state string, district string, market string")
    got = {r.market: r.market_sk for r in with_market_sk(bronze, dim).collect()}
    assert got == {"M1": 3, "M2": 5, "M3": None}
