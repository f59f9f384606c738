"""Batches of a pipeline: numbering, tagging and the strict page gate.

A batch is one successful fetch that delivered records. Batches are ordered by
(page_offset, fetch_id), so a replayed page is a new batch right after the
earlier delivery of the same page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_warehouse.functions import redact_url
from price_warehouse.operators.ordinals import numbered_in_order, running_aggregate
from price_warehouse.schemas import PRICE_KEY
from price_warehouse.sources.landed import successful_fetches

# Feed positions per numbering block: batch ids are prefix sums over blocks this wide.
POSITIONS_PER_BLOCK = 1 << 24


def pending_fetches(pages: DataFrame, pipeline: str, start_offset: int = 0) -> DataFrame:
    """Successful fetches of ``pipeline`` whose page starts at or after ``start_offset``."""
    return (successful_fetches(pages, pipeline)
            .where(F.col("page_offset") >= F.lit(start_offset)))


def pending_records(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Landed records of the given fetches only, so a run types nothing it will not use."""
    return records.join(fetches.select("fetch_id"), "fetch_id", "left_semi")


def number_batches(
    fetches: DataFrame,
    records: DataFrame,
    first_batch_id: int = 1,
) -> DataFrame:
    """Fetches that delivered records (present in ``records``), numbered 1, 2, ... by (page_offset, fetch_id).

    Columns: batch_id, fetch_id, pipeline_name, source_api, page_offset, limit_used,
    total (bigint), fetched_at.
    """
    has_records = records.select("fetch_id").distinct()
    fetches = (fetches.join(has_records, "fetch_id", "left_semi")
               .withColumn("_blk", F.floor(F.col("page_offset") / F.lit(POSITIONS_PER_BLOCK))))
    numbered = numbered_in_order(fetches, ["_blk", "page_offset", "fetch_id"], "batch_id")
    return numbered.select(
        (F.col("batch_id") + F.lit(first_batch_id - 1)).alias("batch_id"),
        "fetch_id",
        "pipeline_name",
        redact_url("request_url").alias("source_api"),
        "page_offset",
        "limit_used",
        F.col("total_records").alias("total"),
        "fetched_at",
    )


def batch_records(parsed: DataFrame, batches: DataFrame) -> DataFrame:
    """Parsed records (see :func:`parse_landed`) of the given batches with batch_id and pos."""
    return (parsed.join(batches.select("fetch_id", "batch_id", "page_offset"), "fetch_id", "inner")
            .withColumn("pos", F.col("page_offset") + F.col("rec_index")))


def mark_kept(typed: DataFrame, key: list[str] = PRICE_KEY, batch_col: str = "fetch_id") -> DataFrame:
    """Flag the first record (smallest pos) per key within each batch among key-valid records.

    Adds ``kept_pos`` (the pos kept for the record's key in its batch, NULL for
    records with an invalid key) and ``kept``. The window is partitioned by batch
    and key, so a partition never holds more than one page of records.
    """
    w = Window.partitionBy(batch_col, *key)
    valid_key = ~F.col("key_invalid")
    kept_pos = F.when(valid_key, F.min(F.when(valid_key, F.col("pos"))).over(w))
    return (typed.withColumn("kept_pos", kept_pos)
            .withColumn("kept", F.coalesce(F.col("pos") == F.col("kept_pos"), F.lit(False))))


def batch_summary(marked: DataFrame) -> DataFrame:
    """Per batch, in one aggregate: valid, raw_records and duplicate_records.

    A batch is invalid when a record has a bad key field or a kept record has any
    bad field; duplicates are key-valid records that the in-page dedup skipped.
    """
    bad = F.col("key_invalid") | (F.col("kept") & F.col("other_invalid"))
    return marked.groupBy("fetch_id").agg(
        (~F.max(bad)).alias("valid"),
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(~F.col("key_invalid") & ~F.col("kept")).alias("duplicate_records"),
    )


def gate_batches(batches: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the batch summary and ``applied``: a batch applies only if no batch up to it is invalid.

    The "any invalid so far" flag is a blocked running max over batch_id, so the
    gate never gathers the batch table into one task.
    """
    flagged = batches.join(summary, "fetch_id", "left").withColumn(
        "valid", F.coalesce(F.col("valid"), F.lit(True)))
    gated = running_aggregate(
        flagged, "batch_id", (~F.col("valid")).cast("int"), "_bad_so_far", how="max")
    return gated.withColumn("applied", F.col("_bad_so_far") == 0).drop("_bad_so_far")
