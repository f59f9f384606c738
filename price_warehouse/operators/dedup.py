"""First-record-wins deduplication inside each page, and the report of what it skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.operators.batches import mark_kept
from price_warehouse.schemas import PRICE_KEY, RECORD_COLUMNS


def first_in_page(typed: DataFrame, key: list[str] = PRICE_KEY) -> DataFrame:
    """Records with valid key fields that are the first (smallest pos) for their key in their batch.

    Keys compare exactly: text is not trimmed or case-folded; codes and dates compare
    by typed value. The same key in different batches is kept in each.
    """
    marked = mark_kept(typed, key)
    return marked.where(F.col("kept")).select("fetch_id", "pos", *RECORD_COLUMNS)


def skipped_duplicates(typed: DataFrame, key: list[str] = PRICE_KEY) -> DataFrame:
    """Each key-valid record that repeats an earlier key in its batch, with the pos that was kept."""
    marked = mark_kept(typed, key)
    return marked.where(~F.col("key_invalid") & ~F.col("kept")).select(
        "fetch_id", "pos", "state", "market", "commodity_code", "arrival_date", "kept_pos")
