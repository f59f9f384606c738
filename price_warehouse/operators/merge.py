"""Set-based merges: fold ordered page revisions, upsert into a stored table, insert if absent.

Parquet has no row-level MERGE, so a merge is a function from (target, changes) to
the new table. Order-dependent upserts become order-aware aggregates: ``min_by`` for
columns that keep their first-inserted value and ``max_by`` for overwritten ones,
ordered by (batch, pos). These aggregates have a map-side partial step, so a key or
a group of copies holding much of the data is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold_pages(
    rows: DataFrame,
    key: list[str],
    insert_cols: list[str],
    update_cols: list[str],
    batch_col: str = "batch_id",
    pos_col: str = "pos",
    valid: Column | None = None,
) -> DataFrame:
    """Apply page revisions in order as one aggregation: first record wins inside a page, last page wins.

    ``insert_cols`` keep the value of the first record of the first batch holding
    the key; ``update_cols`` take the value of the first record of the last batch,
    NULLs included. Exact copies of a record tie and carry equal values. Rows where
    ``valid`` is false take no part (their ordering is NULL, which ``min_by`` and
    ``max_by`` skip), and keys with no valid row are dropped after the aggregate.
    """
    first_order = F.struct(F.col(batch_col), F.col(pos_col))
    last_order = F.struct(F.col(batch_col), -F.col(pos_col))
    if valid is not None:
        first_order = F.when(valid, first_order)
        last_order = F.when(valid, last_order)
    folded = rows.groupBy(*key).agg(
        F.min_by(F.struct(*insert_cols), first_order).alias("_first"),
        F.max_by(F.struct(*update_cols), last_order).alias("_last"),
        F.min(first_order).alias("_first_order"),
        F.max(last_order).alias("_last_order"),
    )
    if valid is not None:
        folded = folded.where(F.col("_first_order").isNotNull())
    return folded.select(
        *key,
        *[F.col(f"_first.{c}").alias(c) for c in insert_cols],
        *[F.col(f"_last.{c}").alias(c) for c in update_cols],
        F.col("_first_order").alias("_first_order"),
        F.col("_last_order").alias("_last_order"),
    )


def upsert(target: DataFrame, changes: DataFrame, key: list[str], update_cols: list[str]) -> DataFrame:
    """Insert unseen keys whole; on a matched key overwrite ``update_cols`` (NULLs included).

    Columns are chosen by which side of the full join is present, never by
    coalescing values, so a NULL in the changes overwrites a stored value. Key
    columns are never NULL (keys are validated before a merge), so this is a plain
    equi-join on them.
    """
    others = [c for c in target.columns if c not in key]
    t = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in others], F.lit(True).alias("_in_target"))
    c = changes.select(*key, *[F.col(x).alias(f"_c_{x}") for x in others], F.lit(True).alias("_in_changes"))
    joined = t.join(c, key, "full")
    has_c = F.coalesce(F.col("_in_changes"), F.lit(False))
    has_t = F.coalesce(F.col("_in_target"), F.lit(False))
    out = []
    for x in target.columns:
        if x in key:
            out.append(F.col(x))
        elif x in update_cols:
            out.append(F.when(has_c, F.col(f"_c_{x}")).otherwise(F.col(f"_t_{x}")).alias(x))
        else:
            out.append(F.when(has_t, F.col(f"_t_{x}")).otherwise(F.col(f"_c_{x}")).alias(x))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, candidates: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``candidates`` whose key is not in ``target`` (the target is never changed)."""
    return candidates.join(target.select(*key), key, "left_anti")


def assign_surrogate_keys(
    target: DataFrame,
    new_members: DataFrame,
    sk_col: str,
    order_cols: list[str],
) -> DataFrame:
    """Number new members after the stored maximum id, in ``order_cols`` order.

    Dimensions are small (their size follows distinct members, not rows), so the
    ranking window over new members is bounded. Ids do not depend on partitioning.
    """
    stored_max = target.agg(F.max(sk_col)).first()[0] or 0
    w = Window.orderBy(*order_cols)
    ranked = new_members.withColumn("_rank", F.row_number().over(w))
    return ranked.select(
        *new_members.columns,
        (F.lit(stored_max) + F.col("_rank")).cast(target.schema[sk_col].dataType).alias(sk_col),
    )
