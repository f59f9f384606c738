"""Jobs over a small made-up feed, with every expected row worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from price_warehouse import catalog as C
from price_warehouse import schemas as S
from tests.helpers import BASE_URL, landed_feed, record, write_feed
from tests.test_golden import GOLDEN_PAGES

DEC_30, JAN_2 = datetime.date(2023, 12, 30), datetime.date(2024, 1, 2)
LEGACY_PAGES = [
    {"offset": 0, "pipeline": S.LEGACY_PIPELINE, "records": [
        record(market="L1", grade="A", modal_price="5"), record(market="L1", date="31/02/2024")]},
    {"offset": 4, "pipeline": S.LEGACY_PIPELINE, "records": [record(market="L1", grade="B", modal_price="7")]},
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pages, records = landed_feed(spark, GOLDEN_PAGES + LEGACY_PAGES)
    # A record whose fetch never landed, a cursor after the first page, and stored dimensions that lack a member each.
    records = records.union(spark.createDataFrame([(9, 0, record())], S.FEED_RECORDS))
    return write_feed(
        pages, records, str(tmp_path_factory.mktemp("worked") / "feed"),
        ingest_cursors=spark.createDataFrame([(S.CURRENT_PIPELINE, 4, 6, None)], S.INGEST_CURSORS),
        commodity_dim=spark.createDataFrame([(7, "Potato", 24)], S.DIM_COMMODITY),
        market_dim=spark.createDataFrame([(3, "M1", "D2", "S1")], S.DIM_MARKET))


@pytest.mark.parametrize("job,columns,expected", [
    (C.duplicate_report, "fetch_id pos kept_pos", {(1, 1, 0), (2, 5, 4)}),
    (C.attach_batch_id, "batch_id pos", {(1, 0), (1, 2), (1, 3), (2, 4)}),
    (C.resume_from_offset, "pipeline_name pos start_offset",
     {(S.CURRENT_PIPELINE, 4, 4), (S.CURRENT_PIPELINE, 5, 4), (S.LEGACY_PIPELINE, 0, 0), (S.LEGACY_PIPELINE, 1, 0),
      (S.LEGACY_PIPELINE, 4, 0)}),
    (C.check_references, "fetch_id reason n_rows", {(9, "missing", 1)}),
    (C.insert_if_absent, "commodity_sk commodity_name commodity_code", {(7, "Potato", 24), (8, "Onion", 23)}),
    (C.surrogate_keys, "market_sk market_name district", {(3, "M1", "D2"), (4, "M1", "D1")}),
    (C.lookup_commodity, "district commodity_code commodity_sk", {("D1", 23, 1), ("D2", 23, 1), ("D1", 24, 2)}),
    (C.lookup_date, "arrival_date date_id", {(DEC_30, 20231230), (JAN_2, 20240102)}),
    (C.lookup_market, "district market_sk", {("D1", 1), ("D2", 2)}),
    (C.lookup_variety, "district commodity_sk variety_sk", {("D1", 1, 1), ("D2", 1, 1), ("D1", 2, 2)}),
    (C.grade_conflicts, "district commodity_code first_grade last_grade", {("D1", 23, "FAQ", "Small")}),
    (C.price_revision_history, "pos version n_versions", {(0, 1, 2), (4, 2, 2), (2, 1, 1), (3, 1, 1)}),
    (C.reject_summary, "pipeline_name page_offset field n_records",
     {(S.CURRENT_PIPELINE, 0, "modal_price", 1), (S.LEGACY_PIPELINE, 0, "arrival_date", 1)}),
    (C.market_name_collisions, "market n_places n_rows", {("M1", 2, 3)}),
    (C.monthly_commodity_prices, "commodity_code year month n_facts avg_modal_price", {(23, 2023, 12, 2, 210.0), (24, 2024, 1, 1, 60.56)}),
    (C.stamp_lineage, "pos _source_api", {(0, BASE_URL), (4, BASE_URL)}),
    (C.upsert_restamp, "market grade modal_price", {("L1", "A", Decimal("7.00"))}),
    (C.legacy_ingest, "market grade modal_price", {("L1", "A", Decimal("7.00"))}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_worked_case(spark, folder, job, columns, expected):
    assert {tuple(row) for row in job(spark, folder).select(*columns.split()).collect()} == expected
