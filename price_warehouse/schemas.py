"""Declared schemas and column lists shared by the whole package.

Nothing is ever inferred: landed tables, bronze, audit, cursor and the silver
tables are all read and written with the types declared here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Pipelines whose pages land in the same tables.
CURRENT_PIPELINE = "price_feed_bronze"
LEGACY_PIPELINE = "price_feed_legacy"

# The eleven API fields of a record, in output order, with their column names.
API_FIELDS = [
    ("State", "state"),
    ("District", "district"),
    ("Market", "market"),
    ("Commodity", "commodity"),
    ("Variety", "variety"),
    ("Grade", "grade"),
    ("Arrival_Date", "arrival_date"),
    ("Min_Price", "min_price"),
    ("Max_Price", "max_price"),
    ("Modal_Price", "modal_price"),
    ("Commodity_Code", "commodity_code"),
]
RECORD_COLUMNS = [col for _, col in API_FIELDS]
PRICE_COLUMNS = ["min_price", "max_price", "modal_price"]

# Natural key of a current price (bronze) and of the legacy table.
PRICE_KEY = ["state", "district", "market", "commodity_code", "variety", "arrival_date"]
LEGACY_KEY = ["state", "district", "market", "commodity", "variety", "arrival_date"]
# Fields whose failure makes a record unusable even as a duplicate.
KEY_FIELDS = ["state", "district", "market", "variety", "arrival_date", "commodity_code"]

PRICE_TYPE = T.DecimalType(12, 2)
MAX_TEXT_LENGTH = 100

FEED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("limit_used", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("total", T.StringType()),
])

FEED_RECORDS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("rec_index", T.IntegerType()),
    T.StructField("record", T.StringType()),
])

INGEST_CURSORS = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("last_offset", T.LongType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("last_run_at", T.TimestampType()),
])

TYPED_RECORD = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("variety", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("arrival_date", T.DateType()),
    T.StructField("min_price", PRICE_TYPE),
    T.StructField("max_price", PRICE_TYPE),
    T.StructField("modal_price", PRICE_TYPE),
    T.StructField("commodity_code", T.IntegerType()),
])

BRONZE = T.StructType(TYPED_RECORD.fields + [T.StructField("batch_id", T.LongType())])
BRONZE_COLUMNS = BRONZE.fieldNames()

PRICE_HISTORY = T.StructType(TYPED_RECORD.fields + [
    T.StructField("valid_from", T.LongType()),
    T.StructField("valid_to", T.LongType()),
])

LEGACY_BRONZE = T.StructType(TYPED_RECORD.fields + [
    T.StructField("_ingested_datetime", T.TimestampType()),
    T.StructField("_source_api", T.StringType()),
])

AUDIT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("source_api", T.StringType()),
    T.StructField("offset_start", T.LongType()),
    T.StructField("limit_used", T.IntegerType()),
    T.StructField("raw_records", T.LongType()),
    T.StructField("duplicate_records", T.LongType()),
    T.StructField("ingested_records", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

INGEST_RUNS = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

DIM_COMMODITY = T.StructType([
    T.StructField("commodity_sk", T.IntegerType()),
    T.StructField("commodity_name", T.StringType()),
    T.StructField("commodity_code", T.IntegerType()),
])

DIM_MARKET = T.StructType([
    T.StructField("market_sk", T.IntegerType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("state", T.StringType()),
])

DIM_VARIETY = T.StructType([
    T.StructField("variety_sk", T.IntegerType()),
    T.StructField("variety_name", T.StringType()),
    T.StructField("commodity_sk", T.IntegerType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day", T.ShortType()),
    T.StructField("month", T.ShortType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.ShortType()),
    T.StructField("year", T.ShortType()),
    T.StructField("day_of_week", T.ShortType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("week_of_year", T.ShortType()),
])

FACT_PRICES = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("market_id", T.IntegerType()),
    T.StructField("commodity_id", T.IntegerType()),
    T.StructField("variety_id", T.IntegerType()),
    T.StructField("min_price", PRICE_TYPE),
    T.StructField("max_price", PRICE_TYPE),
    T.StructField("modal_price", PRICE_TYPE),
    T.StructField("source_batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])
FACT_KEY = ["date_id", "market_id", "commodity_id", "variety_id"]

FACT_REJECTS = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("commodity_code", T.IntegerType()),
    T.StructField("variety", T.StringType()),
    T.StructField("arrival_date", T.DateType()),
    T.StructField("reason", T.StringType()),
])

SILVER_RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_started_at", T.TimestampType()),
    T.StructField("run_finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_dim_commodity", T.IntegerType()),
    T.StructField("rows_dim_market", T.IntegerType()),
    T.StructField("rows_dim_variety", T.IntegerType()),
    T.StructField("rows_dim_date", T.IntegerType()),
    T.StructField("rows_fact_prices", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("record", T.StringType()),
    T.StructField("invalid_fields", T.ArrayType(T.StringType())),
])
