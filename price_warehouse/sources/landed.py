"""Landed feed tables: fetch attempts (pages), delivered records and stored state.

Each reader applies the declared schema, so Parquet column pruning and filter
pushdown reach the scan and nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_warehouse import schemas as S
from price_warehouse.functions import trimmed_bigint


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.FEED_PAGES).parquet(table_path(data_dir, "feed_pages"))


def read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records, spread over the cluster when the files give too few scan splits.

    Parsing JSON is the costliest per-row step. A landing of a few large row groups
    scans in only a few tasks, so it is redistributed round-robin first; a landing
    that already splits into at least as many tasks as the cluster has cores is
    read as it is.
    """
    return spread(spark, spark.read.schema(S.FEED_RECORDS).parquet(table_path(data_dir, "feed_records")))


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than that."""
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_ingest_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.INGEST_CURSORS).parquet(table_path(data_dir, "ingest_cursors"))


def read_commodity_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.DIM_COMMODITY).parquet(table_path(data_dir, "commodity_dim"))


def read_market_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.DIM_MARKET).parquet(table_path(data_dir, "market_dim"))


def is_successful(pages: DataFrame) -> "F.Column":
    """A fetch succeeded when HTTP answered 200 and the body status is exactly 'ok'."""
    return (F.col("http_status") == 200) & (F.col("status") == F.lit("ok"))


def successful_fetches(pages: DataFrame, pipeline: str | None = None) -> DataFrame:
    """Successful fetch attempts, optionally of one pipeline, with the reported total typed."""
    ok = pages.where(is_successful(pages))
    if pipeline is not None:
        ok = ok.where(F.col("pipeline_name") == F.lit(pipeline))
    return ok.withColumn("total_records", trimmed_bigint("total"))


def records_of(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Records of the given fetches, picked before anything costly such as parsing is done to them."""
    return records.join(fetches.select("fetch_id"), "fetch_id", "left_semi")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (fetch_id, rec_index): records landed twice are whole-row copies.

    A plain ``distinct`` is a hash aggregate with a map-side partial step, so even a
    large group of copies collapses before the shuffle.
    """
    return records.select("fetch_id", "rec_index", "record").distinct()


def fetch_record_counts(records: DataFrame) -> DataFrame:
    """Per fetch: distinct delivered records and landed rows (copies included)."""
    return records.groupBy("fetch_id").agg(
        F.count_distinct("rec_index").alias("n_records"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def deliveries(pages: DataFrame, records: DataFrame, pipeline: str | None = None) -> DataFrame:
    """Successful fetches that delivered at least one record, with their record count.

    The per-fetch count is an aggregate over records (one small row per fetch), so
    the join with the page table never shuffles the records themselves.
    """
    counts = fetch_record_counts(records)
    return successful_fetches(pages, pipeline).join(counts, "fetch_id", "inner")


def page_explode(pages: DataFrame, records: DataFrame, pipeline: str | None = None) -> DataFrame:
    """One row per distinct delivered record of a successful fetch, with its feed position.

    Columns: fetch_id, pipeline_name, page_offset, pos, total, record.
    """
    ok = successful_fetches(pages, pipeline).select(
        "fetch_id", "pipeline_name", "page_offset", F.col("total_records").alias("total"))
    recs = distinct_records(records)
    return recs.join(ok, "fetch_id", "inner").select(
        "fetch_id",
        "pipeline_name",
        "page_offset",
        (F.col("page_offset") + F.col("rec_index")).alias("pos"),
        "total",
        "record",
    )


_TRIM_TOTAL = "regexp_replace(p.total, '^\\s+|\\s+$', '', 'g')"

# page_explode: one row per distinct record of a successful fetch (DuckDB).
EXPLODED_PAGES_SQL = f"""
SELECT r.fetch_id, p.pipeline_name, p.page_offset, p.page_offset + r.rec_index AS pos,
       CASE WHEN regexp_full_match({_TRIM_TOTAL}, '[+-]?\\d+') THEN TRY_CAST({_TRIM_TOTAL} AS BIGINT) END AS total,
       r.record
FROM (SELECT DISTINCT fetch_id, rec_index, record FROM feed_records) r
JOIN feed_pages p USING (fetch_id)
WHERE p.http_status = 200 AND p.status = 'ok'
"""

# resume_from_offset: delivered records at or beyond each pipeline's saved offset (DuckDB).
RESUME_POSITIONS_SQL = f"""
SELECT e.pipeline_name, e.fetch_id, e.page_offset, e.pos, coalesce(c.last_offset, 0) AS start_offset
FROM ({EXPLODED_PAGES_SQL}) e LEFT JOIN ingest_cursors c USING (pipeline_name)
WHERE e.page_offset >= coalesce(c.last_offset, 0)
"""
