"""Hand-worked cases: a six-record feed in pages of four, and single-value typing rules."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from price_warehouse import catalog as C
from price_warehouse import schemas as S
from price_warehouse.operators.records import parse_landed
from price_warehouse.plans import bronze as B
from price_warehouse.plans.jobs import PageRejected, run_strict_ingest
from price_warehouse.plans.tables import TableStore, new_location
from tests.helpers import landed_feed, record, write_feed

RUN_TS = datetime.datetime(2025, 4, 1, tzinfo=datetime.timezone.utc)

# Page size 4, feed length 6. Position 1 repeats position 0 once typed and carries a bad
# price that is never read; position 2 is the same market name in another district;
# position 4 revises position 0 on page two and position 5 repeats it in that page.
GOLDEN_PAGES = [
    {"offset": 0, "records": [
        record(district="D1", commodity="Onion", code="23", grade="FAQ", date="30/12/2023",
               min_price="100", max_price="200", modal_price="150"),
        record(district="D1", commodity="Onion", code="023", grade="Large", date=" 30/12/2023 ",
               min_price="110", max_price="210", modal_price="NR"),
        record(district="D2", commodity="Onion", code="23", grade="FAQ", date="30/12/2023",
               min_price="120", max_price="220", modal_price="170"),
        record(district="D1", commodity="Potato", code="24", grade="FAQ", date="2/1/2024",
               min_price="50", max_price="70", modal_price="60.555"),
    ]},
    {"offset": 4, "records": [
        record(district="D1", commodity="Red Onion", code="23", grade="Small", date="30/12/2023",
               min_price=None, max_price="300", modal_price="250"),
        record(district="D1", commodity="Onion", code="23", grade="FAQ", date="30/12/2023",
               min_price="1", max_price="3", modal_price="2"),
    ]},
]

GOLDEN_BRONZE = {
    ("D1", 23, datetime.date(2023, 12, 30), "Onion", "FAQ", None, Decimal("300.00"), Decimal("250.00"), 2),
    ("D2", 23, datetime.date(2023, 12, 30), "Onion", "FAQ", Decimal("120.00"), Decimal("220.00"), Decimal("170.00"), 1),
    ("D1", 24, datetime.date(2024, 1, 2), "Potato", "FAQ", Decimal("50.00"), Decimal("70.00"), Decimal("60.56"), 1),
}


def _bronze_rows(df):
    return {(r.district, r.commodity_code, r.arrival_date, r.commodity, r.grade, r.min_price, r.max_price,
             r.modal_price, r.batch_id) for r in df.collect()}


def test_golden_current_prices(spark):
    pages, records = landed_feed(spark, GOLDEN_PAGES)
    assert _bronze_rows(B.current_prices(pages, records)) == GOLDEN_BRONZE


def test_golden_strict_run_audit_and_cursor(spark):
    pages, records = landed_feed(spark, GOLDEN_PAGES)
    store = TableStore(spark, new_location(spark, "golden"))
    result = run_strict_ingest(spark, pages, records, store, RUN_TS)
    assert result.rejected is None
    assert _bronze_rows(result.bronze) == GOLDEN_BRONZE
    audit = {(r.batch_id, r.offset_start, r.raw_records, r.duplicate_records, r.ingested_records)
             for r in result.audit.collect()}
    assert audit == {(1, 0, 4, 1, 3), (2, 4, 2, 1, 1)}
    cursor = result.cursors.where(F.col("pipeline_name") == S.CURRENT_PIPELINE).first()
    assert cursor.last_offset == 6 and cursor.total_records == 6


def test_golden_silver_counts(spark):
    pages, records = landed_feed(spark, GOLDEN_PAGES)
    from price_warehouse.plans.jobs import run_silver_load

    store = TableStore(spark, new_location(spark, "golden-silver"))
    silver = run_silver_load(spark, B.current_prices(pages, records), store, RUN_TS)
    counts = {n: t.count() for n, t in silver.dims.items()}
    assert counts == {"dim_commodity": 2, "dim_market": 2, "dim_variety": 2, "dim_date": 4}
    weekend = [r.is_weekend for r in silver.dims["dim_date"].orderBy("full_date").collect()]
    assert weekend == [True, True, False, False]
    assert silver.fact.count() == 3


def test_bad_page_stops_the_run_and_later_pages(spark):
    bad = [dict(p) for p in GOLDEN_PAGES] + [{"offset": 8, "records": [record(date="2024-01-05")]}]
    bad.insert(1, {"offset": 4, "records": [record(district="D9", date="31/02/2024")], "fetch_id": 2})
    pages, records = landed_feed(spark, bad)
    store = TableStore(spark, new_location(spark, "golden-bad"))
    result = run_strict_ingest(spark, pages, records, store, RUN_TS)
    assert result.rejected["page_offset"] == 4 and result.rejected["fields"] == ["arrival_date"]
    assert result.audit.count() == 1
    assert result.cursors.where(F.col("pipeline_name") == S.CURRENT_PIPELINE).first().last_offset == 4
    with pytest.raises(PageRejected):
        result.raise_for_status()


@pytest.mark.parametrize("text,expected", [
    ("05/01/2024", datetime.date(2024, 1, 5)), ("5/1/2024", datetime.date(2024, 1, 5)),
    (" 05/01/2024 ", datetime.date(2024, 1, 5)), ("\t05/01/2024", datetime.date(2024, 1, 5)),
    ("29/02/2024", datetime.date(2024, 2, 29)), ("31/02/2024", None), ("05/01/24", None),
    ("2024-01-05", None), ("05/01/2024 x", None), ("", None), (None, None),
])
def test_date_rule(spark, text, expected):
    row = _typed(spark, record(date=text))
    assert row.arrival_date == expected
    assert ("arrival_date" in row.invalid_fields) == (expected is None)


@pytest.mark.parametrize("text,expected", [
    ("23", 23), (" 23 ", 23), ("023", 23), ("+23", 23),
    ("23.0", None), ("1_0", None), ("2147483648", None), ("", None), (None, None),
])
def test_code_rule(spark, text, expected):
    row = _typed(spark, record(code=text))
    assert row.commodity_code == expected
    assert ("commodity_code" in row.invalid_fields) == (expected is None)


@pytest.mark.parametrize("text,expected,valid", [
    ("1200.545", Decimal("1200.55"), True), (" 12 ", Decimal("12.00"), True), ("1e3", Decimal("1000.00"), True),
    ("0", Decimal("0.00"), True), ("-5", Decimal("-5.00"), True), (None, None, True),
    ("", None, False), ("NR", None, False), ("1,200", None, False), ("NaN", None, False),
    ("10000000000", None, False), (..., None, False),
])
def test_price_rule(spark, text, expected, valid):
    row = _typed(spark, record(modal_price=text))
    assert row.modal_price == expected
    assert ("modal_price" in row.invalid_fields) != valid


def test_bare_json_numbers_keep_their_literal_text(spark):
    text = '{"State": "S1", "District": "D1", "Market": "M1", "Commodity": "Onion", "Variety": "V", ' \
           '"Grade": null, "Arrival_Date": "01/01/2024", "Min_Price": 1.50, "Max_Price": 1e3, ' \
           '"Modal_Price": 2, "Commodity_Code": 23.0}'
    raw = [f"raw_{c}" for c in S.RECORD_COLUMNS]
    parsed = parse_landed(spark.createDataFrame([(1, 0, text)], S.FEED_RECORDS), extra=raw).first()
    assert (parsed.raw_min_price, parsed.raw_max_price, parsed.raw_modal_price) == ("1.50", "1e3", "2")
    assert parsed.raw_commodity_code == "23.0" and parsed.invalid_fields == ["commodity_code"]


def test_text_is_compared_exactly(spark):
    pages, records = landed_feed(spark, [{"offset": 0, "records": [
        record(market="Pune"), record(market="Pune "), record(market="Puné"), record(market="x" * 101)]}])
    rows = B.current_prices(pages, records).select("market").collect()
    assert sorted(r.market for r in rows) == ["Pune", "Pune ", "Puné"]


def _typed(spark, text):
    return parse_landed(spark.createDataFrame([(1, 0, text)], S.FEED_RECORDS)).first()


def test_missing_table_reads_empty(spark, tmp_path):
    from price_warehouse.plans.tables import read_table

    df = read_table(spark, str(tmp_path / "nothing-here"), S.BRONZE)
    assert df.count() == 0 and df.schema == S.BRONZE


def test_catalog_over_a_written_folder(spark, tmp_path):
    pages, records = landed_feed(spark, GOLDEN_PAGES)
    folder = write_feed(pages, records, str(tmp_path / "feed"))
    assert _bronze_rows(C.upsert_prices(spark, folder)) == GOLDEN_BRONZE
    assert _bronze_rows(C.incremental_ingest(spark, folder)) == GOLDEN_BRONZE


def test_column_rules_report_nulls_then_lengths_then_overflows(spark, tmp_path):
    # Made-up records: a null state, a market name over 100 characters, prices around 10^9, the least with ten digits.
    pages, records = landed_feed(spark, [{"offset": 0, "records": [
        record(state=None, market="m" * 101, max_price="1234567890"),
        record(grade="g" * 100, min_price="999999999.994"),
        record(date=..., variety="v" * 101, modal_price="999999999.995"),
    ]}])
    folder = write_feed(pages, records, str(tmp_path / "feed"))
    got = {r.pos: r.violations for r in C.check_columns(spark, folder).collect()}
    assert got == {0: ["state:null", "market:length", "max_price:overflow"],
                   2: ["arrival_date:null", "variety:length", "modal_price:overflow"]}


def test_lenient_rules_and_quarantine(spark, tmp_path):
    from price_warehouse.plans.legacy import lenient_rows

    pages, records = landed_feed(spark, [{"offset": 0, "pipeline": S.LEGACY_PIPELINE, "records": [
        record(min_price=..., max_price=" ", modal_price="0"),
        record(market="M2", commodity=..., grade=...),
        record(market="M3", date="31/02/2024", modal_price="NR"),
    ]}])
    rows = {r.pos: r for r in lenient_rows(pages, records).collect()}
    assert rows[0].accepted and (rows[0].min_price, rows[0].max_price, str(rows[0].modal_price)) == (None, None, "0.00")
    assert rows[1].accepted and rows[1].commodity is None and rows[1].grade is None
    assert not rows[2].accepted and rows[2].reject_fields == ["arrival_date", "modal_price"]
    assert rows[2].market == "M3" and rows[2].arrival_date is None


def test_fetch_diagnostics_on_a_made_up_fetch_log(spark, tmp_path):
    full = [record(market=f"M{i}") for i in range(4)]
    pages, records = landed_feed(spark, [
        {"offset": 0, "records": full, "total": " 10"},                       # 1: ok
        {"offset": 4, "records": full[:2], "total": "10"},                    # 2: short page
        {"offset": 4, "records": [], "http_status": None, "status": None},    # 3: no response
        {"offset": 4, "records": full, "total": "10"},                        # 4: full refetch
        {"offset": 8, "records": [], "http_status": 503, "status": None},     # 5: HTTP error
        {"offset": 8, "records": [], "status": "error"},                      # 6: error status
        {"offset": 0, "records": full, "total": "10"},                        # 7: replay
        {"offset": 12, "records": [], "total": "10"},                         # 8: empty page
    ])
    folder = write_feed(pages, records, str(tmp_path / "feed"))
    assert {(r.page_offset, tuple(r.fetch_ids), tuple(r.record_counts)) for r in C.replayed_pages(spark, folder).collect()} \
        == {(0, (1, 7), (4, 4)), (4, (2, 4), (2, 4))}
    assert [(r.fetch_id, r.records, r.total) for r in C.short_pages(spark, folder).collect()] == [(2, 2, 10)]
    health = {r.outcome: (r.attempts, r.pages) for r in C.fetch_health(spark, folder).collect()}
    assert health == {"ok": (4, 2), "no_response": (1, 1), "http_503": (1, 1), "status_error": (1, 1), "empty": (1, 1)}
    urls = [r.source_api for r in C.redact_request_urls(spark, folder).collect()]
    assert urls and all("?" not in u and "api-key" not in u for u in urls)
