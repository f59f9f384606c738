"""Global orderings without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. These helpers
number rows, or run a prefix aggregate, in a global order by splitting it into
blocks: per-block totals are computed by an ordinary aggregation (one row per
block), the small block table is prefix-summed, and each block is then numbered
by a window partitioned by block. Only the block table passes through a single
task, so the work stays distributed as long as blocks are coarse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_in_order(
    df: DataFrame,
    order_cols: list[str],
    out_col: str,
    levels: int = 1,
    partition_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... in ``order_cols`` order (restarting per ``partition_cols``).

    The first ``levels`` order columns are used as nested blocks: each level's
    offsets come from a window over that level's block totals, partitioned by the
    enclosing blocks. The leading order column must have few distinct values (or be
    a coarse bucket of the real order); order columns must not be NULL.
    """
    parts = list(partition_cols or [])
    blocks = order_cols[:levels]
    rest = order_cols[levels:]
    counts = df.groupBy(*parts, *blocks).agg(F.count(F.lit(1)).alias("_n"))
    starts = None
    for i in range(levels):
        level_keys = parts + blocks[: i + 1]
        totals = counts.groupBy(*level_keys).agg(F.sum("_n").alias("_n"))
        w = (Window.partitionBy(*(parts + blocks[:i])).orderBy(blocks[i])
             .rowsBetween(Window.unboundedPreceding, -1))
        base = totals.select(*level_keys, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(f"_base{i}"))
        starts = base if starts is None else starts.join(base, parts + blocks[:i], "inner")
    starts = starts.select(*parts, *blocks, sum((F.col(f"_base{i}") for i in range(levels)), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*parts, *blocks).orderBy(*rest) if rest else Window.partitionBy(*parts, *blocks).orderBy(*blocks)
    return (df.join(starts, parts + blocks, "inner")
            .withColumn(out_col, (F.col("_start") + F.row_number().over(within)).cast("long"))
            .drop("_start"))


def running_aggregate(
    df: DataFrame,
    order_col: str,
    value: Column,
    out_col: str,
    how: str = "sum",
    block_size: int = 1 << 20,
    partition_cols: list[str] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Prefix sum or max of ``value`` in ``order_col`` order (a non-null bigint).

    Rows are grouped into blocks of ``block_size`` consecutive order values; block
    totals are prefix-aggregated over the small block table and combined with a
    window inside each block. ``inclusive=False`` aggregates strictly earlier rows.
    Ties in ``order_col`` are not allowed.
    """
    parts = list(partition_cols or [])
    agg = {"sum": F.sum, "max": F.max}[how]
    with_block = df.withColumn("_value", value).withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    per_block = with_block.groupBy(*parts, "_blk").agg(agg("_value").alias("_tot"))
    before = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select(*parts, "_blk", agg("_tot").over(before).alias("_prior"))
    upper = 0 if inclusive else -1
    inside = (Window.partitionBy(*parts, "_blk").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, upper))
    local = agg("_value").over(inside)
    if how == "sum":
        combined = F.coalesce(F.col("_prior"), F.lit(0)) + F.coalesce(local, F.lit(0))
    else:
        combined = F.greatest(F.col("_prior"), local)
    return (with_block.join(prior, parts + ["_blk"], "inner")
            .withColumn(out_col, combined)
            .drop("_value", "_blk", "_prior"))
