"""Groups of linked rows: connected components, and comparing all members of large groups.

Neither step gathers a group in one task. Links are kept as a few per member, never as all
pairs, and a large group is compared in pairs of blocks that different tasks take.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.llm.batches import runs
from price_warehouse.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``member`` and ``component``, its smallest reachable member, for every end of a link (a, b).

    Links are redrawn to ever smaller members in turns: first the larger neighbours of a
    member, then the member and its smaller neighbours link to the smallest one around. The
    number of turns grows with the logarithm of the longest chain.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.explode(F.array("a", "b")).alias("a")
        links = saved(links.join(least, "a").select(ends, F.col("least").alias("b")).filter("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("member"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row that it reaches."""
    own = np.arange(len(linked))
    some = np.flatnonzero(linked.any(1))
    inner, label = linked[np.ix_(some, some)], some
    while len(some):
        now = np.minimum(label, np.where(inner, label, len(linked)).min(1))
        if (now == label).all():
            break
        label = now
    own[some] = label
    return own


def compared_in_blocks(rows: DataFrame, size: int, compare: Callable[[pa.Table], np.ndarray],
                       report: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Compare all rows that share a ``group`` with each other; ``member`` tells them apart.

    A group is dealt to blocks of about ``size`` rows, and each pair of blocks is one
    comparison. ``compare`` returns a square matrix of links between the rows it gets;
    ``report`` turns them into rows of the result, one for each member at most. Every pair
    of members is compared exactly once.
    """
    blocks = rows.groupBy("group").agg(F.ceil(F.count("*") / size).cast("int").alias("_blocks"))
    dealt = (rows.join(blocks, "group").withColumn("_block", F.expr("cast(pmod(xxhash64(member), _blocks) as int)"))
             .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
             .withColumn("_pair", F.xxhash64("group", F.least("_block", "_other"), F.greatest("_block", "_other")))
             .withColumn("_alone", F.col("_block") == F.col("_other")).drop("_blocks", "_other", "group")
             .repartition("_pair").sortWithinPartitions("_pair"))

    def batches(parts):
        for table in runs(parts, "_pair"):
            linked = compare(table)
            if not table["_alone"][0].as_py():
                block = table["_block"].to_numpy()
                linked = linked & (block[:, None] != block)
            np.fill_diagonal(linked, False)
            yield report(table, linked)

    return dealt.mapInArrow(batches, schema)
