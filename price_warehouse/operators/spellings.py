"""Find spellings of one market: names of a district that differ by at most one character.

No two names are compared. Names that agree once the same character is blanked out differ by
one replaced character; a name that becomes another one when a character is left out differs by
an inserted one. Both are found by equi-joins and aggregations on such shortened names, whose
number grows with the text and not with the pairs.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from price_warehouse.plans.tables import saved

PLACE = ["state", "district", "market"]


@F.pandas_udf(T.StringType())
def plain_text(texts):
    """Composed Unicode form in lower case, without outer white space and with single spaces inside."""
    return texts.map(lambda t: " ".join(unicodedata.normalize("NFC", t).lower().split()), na_action="ignore")


def spelling_links(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of names that differ by one character, enough to connect all that do.

    ``names`` has distinct rows of ``place``, which must be equal, and ``name``; links hold structs of both.
    """
    named = names.withColumn("node", F.struct("place", "name"))
    positions = "IF(length(name) = 0, cast(array() AS array<int>), sequence(1, length(name)))"
    places = named.select("place", "name", "node", F.explode(F.expr(positions)).alias("i"))
    blanked = places.groupBy("place", F.expr("concat(left(name, i - 1), '\\u0000', substring(name, i + 1))").alias("pattern"))
    alike = (places.withColumn("pattern", F.expr("concat(left(name, i - 1), '\\u0000', substring(name, i + 1))"))
             .join(blanked.agg(F.min("node").alias("first")), ["place", "pattern"]).select(F.col("node").alias("a"), F.col("first").alias("b")))
    shorter = places.select("place", F.col("node").alias("a"), F.expr("concat(left(name, i - 1), substring(name, i + 1))").alias("name"))
    return alike.union(shorter.join(named.select("place", "name", F.col("node").alias("b")), ["place", "name"]).select("a", "b")).where("a != b").distinct()


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each ``node`` with ``group``, the smallest node that links lead to."""
    both = saved(links.union(links.select("b", "a")), "spelling_links")
    groups = saved(nodes.select("node", F.col("node").alias("group")), "spelling_groups")
    while True:
        near = both.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        lower = groups.join(near, "node", "left").select("node", "group", F.least("group", "near").alias("lower"))
        # A group that has itself joined a lower one hands its members on.
        further = groups.select(F.col("node").alias("lower"), F.col("group").alias("further"))
        found = saved(lower.join(further, "lower").select("node", F.col("group").alias("before"), F.least("lower", "further").alias("group")), "spelling_groups")
        if found.where("group != before").isEmpty():
            return found.select("node", "group")
        groups = found.select("node", "group")


def resolved_markets(bronze: DataFrame) -> DataFrame:
    """Each market of bronze with its rows, the size of its group of spellings, and the group's canonical market.

    Markets of one state and district belong together when their names differ by at most one
    character, directly or through others, once case, outer white space and Unicode form are set
    aside. The canonical one has the most rows; of equal ones the first in binary order.
    """
    markets = bronze.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n_rows"))
    markets = saved(markets.withColumn("place", F.struct(plain_text("state").alias("state"), plain_text("district").alias("district")))
                    .withColumn("name", plain_text("market")).withColumn("node", F.struct("place", "name")), "markets")
    names = markets.select("place", "name", "node").distinct()
    grouped = saved(markets.join(connected(names, spelling_links(names)), "node"), "markets")
    canonical = grouped.groupBy("group").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct((-F.col("n_rows")).alias("rows"), *PLACE)).alias("best"))
    return grouped.join(canonical, "group").select(
        *PLACE, "n_rows", "group_size", F.col("best.state").alias("canonical_state"), F.col("best.district").alias("canonical_district"),
        F.col("best.market").alias("canonical_market"))
