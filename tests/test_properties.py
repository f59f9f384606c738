"""Properties of the merge: it equals a page-by-page model, and splitting or repartitioning changes nothing."""

from __future__ import annotations

import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from price_warehouse import schemas as S
from price_warehouse.plans import bronze as B
from price_warehouse.plans.jobs import run_strict_ingest
from price_warehouse.plans.tables import TableStore, new_location
from tests.helpers import landed_feed, record

RUN_TS = datetime.datetime(2025, 4, 1, tzinfo=datetime.timezone.utc)
PAGE = 3

prices = st.one_of(st.none(), st.sampled_from(["10", "20.5", "30.125", " 40 ", "NR"]))
records = st.fixed_dictionaries({
    "market": st.sampled_from(["M1", "M1 ", "M2"]),
    "code": st.sampled_from(["23", "023", "24"]),
    "date": st.sampled_from(["1/1/2024", "01/01/2024", "2/1/2024"]),
    "grade": st.sampled_from(["FAQ", "Large", None]),
    "commodity": st.sampled_from(["Onion", "onion", None]),
    "modal_price": prices,
    "min_price": prices,
})
feeds = st.lists(records, min_size=1, max_size=10)


def _pages(feed, replay: int | None = None):
    pages = [{"offset": o, "limit": PAGE, "total": str(len(feed)), "records": [record(**r) for r in feed[o:o + PAGE]]}
             for o in range(0, len(feed), PAGE)]
    if replay is not None and pages:
        pages.append(dict(pages[replay % len(pages)]))
    return pages


def _price(text):
    if text is None:
        return None
    return Decimal(text.strip()).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def model(pages):
    """The merge applied page by page: drop invalid records, first key wins in a page, last page wins."""
    table = {}
    ordered = sorted(((p["offset"], i, p) for i, p in enumerate(pages)), key=lambda t: t[:2])
    for batch_id, (_, _, page) in enumerate(ordered, start=1):
        seen = set()
        for text in page["records"]:
            import json
            r = json.loads(text)
            if r["Modal_Price"] == "NR" or r["Min_Price"] == "NR":
                continue
            key = (r["Market"], int(r["Commodity_Code"]), datetime.datetime.strptime(r["Arrival_Date"], "%d/%m/%Y").date())
            if key in seen:
                continue
            seen.add(key)
            values = (_price(r["Min_Price"]), _price(r["Modal_Price"]), batch_id)
            if key in table:
                table[key] = table[key][:2] + values
            else:
                table[key] = (r["Commodity"], r["Grade"]) + values
    return {k + v for k, v in table.items()}


def spark_rows(df):
    return {(r.market, r.commodity_code, r.arrival_date, r.commodity, r.grade, r.min_price, r.modal_price, r.batch_id)
            for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed=feeds, replay=st.one_of(st.none(), st.integers(0, 3)))
def test_fold_equals_page_by_page_model(spark, feed, replay):
    pages = _pages(feed, replay)
    pages_df, records_df = landed_feed(spark, pages)
    assert spark_rows(B.current_prices(pages_df, records_df)) == model(pages)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed=feeds)
def test_result_does_not_depend_on_partitioning(spark, feed):
    pages_df, records_df = landed_feed(spark, _pages(feed))
    one = spark_rows(B.current_prices(pages_df.repartition(1), records_df.repartition(1)))
    many = spark_rows(B.current_prices(pages_df.repartition(5), records_df.repartition(7, "rec_index")))
    assert one == many


def test_runs_split_at_page_boundaries_equal_one_run(spark):
    feed = [dict(market=m, code=c, date=d, grade="FAQ", commodity="Onion", modal_price=p, min_price="1")
            for m, c, d, p in [("M1", "23", "1/1/2024", "10"), ("M2", "23", "1/1/2024", "11"),
                               ("M1", "23", "1/1/2024", "12"), ("M1", "24", "2/1/2024", "13"),
                               ("M2", "23", "1/1/2024", None), ("M1", "23", "1/1/2024", "15"),
                               ("M3", "23", "3/1/2024", "16")]]
    pages = _pages(feed)
    pages_df, records_df = landed_feed(spark, pages)
    whole = TableStore(spark, new_location(spark, "whole"))
    one = run_strict_ingest(spark, pages_df, records_df, whole, RUN_TS)

    split = TableStore(spark, new_location(spark, "split"))
    first_pages = pages_df.where(F.col("page_offset") < PAGE)
    run_strict_ingest(spark, first_pages, records_df, split, RUN_TS)
    run_strict_ingest(spark, pages_df, records_df, split, RUN_TS)
    # A crash after publishing makes the next run replay nothing: the cursor moved with the data.
    last = run_strict_ingest(spark, pages_df, records_df, split, RUN_TS)

    cols = S.BRONZE_COLUMNS
    assert sorted(last.bronze.select(*cols).collect()) == sorted(one.bronze.select(*cols).collect())
    assert sorted(last.audit.drop("ingested_at").collect()) == sorted(one.audit.drop("ingested_at").collect())
    law = last.audit.where("raw_records != duplicate_records + ingested_records").count()
    assert law == 0


def test_replayed_page_changes_no_price(spark):
    feed = [dict(market="M1", code="23", date="1/1/2024", modal_price=str(10 + i)) for i in range(5)]
    pages = _pages(feed)
    pages_df, records_df = landed_feed(spark, pages)
    replayed_df, replayed_records = landed_feed(spark, pages + [dict(pages[0])])
    a = spark_rows(B.current_prices(pages_df, records_df))
    b = spark_rows(B.current_prices(replayed_df, replayed_records))
    assert {r[:7] for r in a} == {r[:7] for r in b}


def test_fact_plus_rejects_equal_bronze_and_join_back(spark, data_root):
    import os

    from price_warehouse.plans.jobs import run_silver_load

    pages_df = spark.read.parquet(os.path.join(data_root, "odd", "feed_pages.parquet"))
    records_df = spark.read.parquet(os.path.join(data_root, "odd", "feed_records.parquet"))
    bronze = B.current_prices(pages_df, records_df)
    silver = run_silver_load(spark, bronze, TableStore(spark, new_location(spark, "silver-law")), RUN_TS)
    assert silver.fact.count() + silver.rejects.count() == bronze.count()
    d = silver.dims
    back = (silver.fact
            .join(d["dim_date"].select("date_id", F.col("full_date").alias("arrival_date")), "date_id")
            .join(d["dim_market"].select(F.col("market_sk").alias("market_id"), F.col("market_name").alias("market"),
                                         "district", "state"), "market_id")
            .join(d["dim_commodity"].select(F.col("commodity_sk").alias("commodity_id"), "commodity_code"),
                  "commodity_id")
            .join(d["dim_variety"].select(F.col("variety_sk").alias("variety_id"), F.col("variety_name").alias("variety")),
                  "variety_id"))
    cols = [*S.PRICE_KEY, "min_price", "max_price", "modal_price"]
    placed = bronze.join(silver.rejects.select(*S.PRICE_KEY), S.PRICE_KEY, "left_anti").select(*cols)
    assert back.select(*cols).exceptAll(placed).count() == 0 and placed.exceptAll(back.select(*cols)).count() == 0
