"""Near-duplicate vectors by sorted passes over random projections.

Each pass sorts the vectors by the signs of their products with its own random directions.
Similar vectors agree in most signs and so come to stand near each other, and each vector
is compared with a bounded window of its neighbours. In a dense crowd of vectors signs tell
fewer of them apart, so passes are added until new ones join no more groups. The links of all
passes together form the groups; links are then counted between all members of a group.
Exact copies of a vector take part as one, told by a digest of 128 bits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_warehouse.llm.batches import runs
from price_warehouse.llm.groups import compared_in_blocks, components, roots
from price_warehouse.llm.storage import saved

WINDOW = 1024
#: Sorted vectors that one task compares at a time; each span also gets the first window of the next.
SPAN = 4 * WINDOW
SIGNS = 62
RECALL = 0.99


def passes_needed(vectors: int, similarity: float) -> int:
    """Passes after which a pair that is just similar enough has met with probability ``RECALL``.

    In one pass it meets if it agrees in the signs that narrow evenly spread vectors down to a window.
    """
    agree = (1 - math.acos(similarity) / math.pi) ** max(0.0, math.log2(max(vectors, 1) / WINDOW))
    return 1 if agree >= RECALL else math.ceil(math.log(1 - RECALL) / math.log(1 - agree))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", similarity: float = 0.9) -> DataFrame:
    """For each row: the key, ``n_links``, ``component_id`` and ``kept``.

    Rows link when their cosine is at least ``similarity``; ``component_id`` is the smallest
    key that a row reaches by links, and a row is kept if that is its own. Vectors that are
    null, zero or hold null or non-finite components link with nothing, and so do vectors of
    different lengths. Rows that repeat a key are compared like any others.
    """
    vector = F.col(embedding).cast("array<double>")
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), vector.alias("vector"))
    sound = ("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity')) "
             "AND exists(vector, x -> x != 0)")
    # Rows without a sound vector have no second half of the digest, so they equal none; the first half spreads them.
    rows = saved(rows.withColumn("sound", F.expr(f"coalesce({sound}, false)")).select(
        "row", "key", "vector", F.when(F.col("sound"), F.xxhash64("vector")).otherwise(F.col("row")).alias("digest"),
        F.when(F.col("sound"), F.xxhash64(F.lit(1), "vector")).alias("digest_2")), "vectors")
    copies = saved(rows.filter("digest_2 IS NOT NULL").groupBy("digest", "digest_2")
                   .agg(F.min("row").alias("row"), F.min("key").alias("first"), F.count("*").alias("copies")), "distinct_vectors")
    sound = saved(rows.select("row", "vector").join(copies.select("row", "copies"), "row")
                  .select("row", "vector", F.size("vector").alias("width"), "copies"), "compared_vectors")
    passes = passes_needed(sound.count(), similarity)

    def linked_in_windows(parts):
        for table in runs(parts, "span"):
            for start in range(0, max(len(table) - WINDOW, 1), WINDOW):
                window = table.slice(start, 2 * WINDOW)
                unit = _matrix(window["vector"])
                linked = unit @ unit.T >= similarity
                np.fill_diagonal(linked, False)
                yield _links(window["row"].to_numpy(), linked)

    def links_of_turn(turn):
        spans = _spans(sound, turn, passes)
        return (spans.join(sound.select("row", "vector"), "row").repartition("span").sortWithinPartitions("span", "place")
                .select("span", "row", "vector").mapInArrow(linked_in_windows, "a long, b long"))

    groups = saved(components(links_of_turn(0)), "vector_groups")
    turn = 1
    while True:
        new = links_of_turn(turn)
        for end in ("a", "b"):
            named = groups.withColumnsRenamed({"member": end, "component": "_group"})
            new = new.join(named, end, "left").withColumn(end, F.coalesce("_group", end)).drop("_group")
        new = saved(new.filter("a != b").distinct(), "vector_links")
        if new.isEmpty():
            break
        known = groups.select(F.col("member").alias("a"), F.col("component").alias("b"))
        groups = saved(components(known.union(new.select("a", "b"))), "vector_groups")
        turn += 1

    def report(table, linked):
        return pa.RecordBatch.from_arrays([table["member"].combine_chunks(), pa.array(linked @ table["copies"].to_numpy())], names=["row", "n"])

    def compare(table):
        unit = _matrix(table["vector"])
        return unit @ unit.T >= similarity

    members = groups.withColumnRenamed("component", "group").join(sound.select(F.col("row").alias("member"), "vector", "copies"), "member")
    counts = compared_in_blocks(members, WINDOW, compare, report, "row long, n long").groupBy("row").agg(F.sum("n").alias("others"))
    known = (copies.join(groups.withColumnRenamed("member", "row"), "row", "left").join(counts, "row", "left")
             .withColumn("component", F.coalesce("component", "row")))
    smallest = known.groupBy("component").agg(F.min("first").alias("smallest"))
    known = known.join(smallest, "component").select(
        "digest", "digest_2", "component", "smallest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.select("key", "digest", "digest_2").join(known, ["digest", "digest_2"], "left")
    component = F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("smallest"))
    return found.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def _spans(vectors: DataFrame, turn: int, passes: int) -> DataFrame:
    """Each pass's rows in the order of their signs, as (row, span, place).

    Places count on over the borders of partitions, so rows that stand within a window of
    each other share a span wherever the sort cut them apart.
    """
    def signs(parts):
        for part in parts:
            for width in set(part.column(2).to_pylist()):
                own = part.filter(pc.equal(part.column(2), width))
                products = _matrix(own.column(1)) @ np.random.default_rng((width, turn)).standard_normal((width, passes * SIGNS))
                keys = (products > 0).reshape(len(own), passes, SIGNS) @ (1 << np.arange(SIGNS - 1, -1, -1))
                for number in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), number * 2**20 + width)), pa.array(keys[:, number]), own.column(0)],
                        names=["pass", "signs", "row"])

    order = ["pass", "signs", "row"]
    signed = vectors.select("row", "vector", "width").mapInArrow(signs, "pass long, signs long, row long")
    placed = saved(signed.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("pass", "row", F.monotonically_increasing_id().alias("id")), "sorted_vectors")
    placed = placed.select("pass", "row", F.expr("shiftright(id, 33)").alias("part"), F.expr("id & 8589934591").alias("place"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    placed = placed.join(F.broadcast(starts), "part").withColumn("place", F.col("place") + F.col("start"))
    number = F.expr(f"place div {SPAN}")
    numbers = F.when(F.col("place") % SPAN < WINDOW, F.array(number, number - 1)).otherwise(F.array(number))
    return placed.withColumn("number", F.explode(numbers)).select("row", F.xxhash64("pass", "number").alias("span"), "place")


def _links(rows: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """A link from each row to the first that it reaches, which is all that the groups need."""
    root = roots(linked)
    far = np.flatnonzero(root != np.arange(len(rows)))
    return pa.RecordBatch.from_arrays([pa.array(rows[far]), pa.array(rows[root[far]])], names=["a", "b"])
