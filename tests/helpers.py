"""Helpers for tests: build tiny landed feeds and compare DataFrames with DuckDB statements."""

from __future__ import annotations

import datetime
import decimal
import json
import os
from collections import Counter

import duckdb

from price_warehouse import schemas as S

BASE_URL = "https://prices.example.invalid/v1/resource/r1"


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def rows_of(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{data_dir}/{name}'")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], rows_of(cur.fetchall())


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    columns, expected = duckdb_rows(data_dir, sql)
    got = rows_of(df.collect())
    assert df.columns == columns
    assert got == expected, f"only in Spark: {list(got - expected)[:3]}; only in SQL: {list(expected - got)[:3]}"


def record(state="S1", district="D1", market="M1", commodity="Onion", variety="V", grade="FAQ",
           date="30/12/2023", min_price="100", max_price="200", modal_price="150", code="23", **extra) -> str:
    """A record's JSON text; pass ``None`` for JSON null and ``...`` to leave a field out."""
    fields = {"State": state, "District": district, "Market": market, "Commodity": commodity,
              "Variety": variety, "Grade": grade, "Arrival_Date": date, "Min_Price": min_price,
              "Max_Price": max_price, "Modal_Price": modal_price, "Commodity_Code": code, **extra}
    return json.dumps({k: v for k, v in fields.items() if v is not ...}, ensure_ascii=False)


def landed_feed(spark, pages: list[dict], pipeline: str = S.CURRENT_PIPELINE):
    """Pages given as dicts with offset, records (JSON texts) and optional status fields."""
    page_rows, record_rows = [], []
    for i, page in enumerate(pages, start=1):
        fetch_id = page.get("fetch_id", i)
        limit = page.get("limit", 4)
        page_rows.append((
            fetch_id, page.get("pipeline", pipeline),
            f"{BASE_URL}?api-key=not-a-real-key&offset={page['offset']}&limit={limit}",
            page["offset"], limit,
            datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(hours=i),
            page.get("http_status", 200), page.get("status", "ok"), None, page.get("total", "6")))
        for j, text in enumerate(page.get("records", [])):
            record_rows.append((fetch_id, j, text))
    return (spark.createDataFrame(page_rows, S.FEED_PAGES),
            spark.createDataFrame(record_rows, S.FEED_RECORDS))


def write_feed(pages_df, records_df, folder: str, **extra) -> str:
    """Write a landed feed (and optional stored tables) as Parquet tables of a data folder."""
    pages_df.write.parquet(os.path.join(folder, "feed_pages.parquet"))
    records_df.write.parquet(os.path.join(folder, "feed_records.parquet"))
    for name, df in extra.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
