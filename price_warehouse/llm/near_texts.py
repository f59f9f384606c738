"""Near-duplicate texts: a similarity join on word shingles by a MinHash forest.

A text's signature holds one list of minimum hashes for each tree of the forest. Similar
texts share the beginning of such lists with a probability that falls with its length.
The join starts with long beginnings, which bring together nearly equal texts only, and
shortens them until pairs at the threshold meet in some tree with the wanted probability.
Texts that meet are compared by their whole sets of shingles. Copies of a text are joined
beforehand and count as one text; a tree's group is compared only while it still holds
texts that no link connects.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.llm.batches import small, text_apart, with_small_batches
from price_warehouse.llm.groups import compared_in_blocks, components, roots
from price_warehouse.llm.storage import saved

WORDS = 5
SIMILARITY = 0.8
TREES = 16
LONGEST_PREFIX = 8
RECALL = 0.999
#: Texts compared at once.
BLOCK = 256
#: Shingles in at most this many texts of a block are counted pair by pair, others by a matrix product.
RARE = 8

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**63, TREES * LONGEST_PREFIX, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**63, TREES * LONGEST_PREFIX, np.uint64)


def prefix_lengths(similarity: float = SIMILARITY, recall: float = RECALL) -> list[int]:
    """Prefix lengths to try, down to the first that finds a pair at the threshold often enough."""
    lengths = []
    for length in range(LONGEST_PREFIX, 0, -2):
        lengths.append(length)
        if 1 - (1 - similarity**length) ** TREES >= recall:
            break
    return lengths


def shingles(text: str | None, size: int = WORDS) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words; a shorter text is a single run, one without words has none."""
    words = (text or "").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Minimum of each of the forest's hash functions over the shingles."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[start : start + 4096, None] * _FACTORS + _TERMS).min(0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _signatures(parts):
    for part in small(parts):
        found = [shingles(text) for text in part.column(1).to_pylist()]
        values = np.concatenate([signature(x) for x in found] or [np.zeros(0, np.uint32)]).view(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([len(x) for x in found], pa.int64()),
             pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(_FACTORS), pa.array(values))],
            names=["text_id", "n", "signature"])


def _sets(parts):
    for part in small(parts):
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([shingles(t).view(np.int64) for t in part.column(1).to_pylist()], pa.list_(pa.int64()))],
            names=["text_id", "shingles"])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each pair of sets has in common."""
    n = len(sets)
    values, rows = np.concatenate(sets), np.repeat(np.arange(n), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    often = np.diff(np.append(starts, len(values)))
    common = np.zeros(n * n)
    held = np.repeat(often, often)
    few = (held > 1) & (held <= RARE)
    values_few, rows_few = values[few], rows[few]
    for gap in range(1, RARE):
        same = values_few[gap:] == values_few[:-gap]
        common += np.bincount(rows_few[:-gap][same] * n + rows_few[gap:][same], minlength=n * n)
    common = common.reshape(n, n)
    common += common.T
    many = held > RARE
    column = np.cumsum(np.append(True, values[many][1:] != values[many][:-1])) - 1 if many.any() else np.zeros(0, int)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        here = slice(*np.searchsorted(column, [first, first + 4096]))
        present = np.zeros((n, 4096), np.float32)
        present[rows[many][here], column[here] - first] = 1
        common += present @ present.T
    return common


def _similar(similarity: float):
    def compare(table: pa.Table) -> np.ndarray:
        column = table["shingles"].combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        values, ends = column.values.to_numpy(), column.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        common, sizes = common_shingles(sets), np.diff(ends)
        return common >= similarity * (sizes[:, None] + sizes - common) - 1e-9

    return compare


def _first_links(table: pa.Table, linked: np.ndarray) -> pa.RecordBatch:
    root = roots(linked)
    far = np.flatnonzero(root != np.arange(len(root)))
    members = table["member"].combine_chunks()
    return pa.RecordBatch.from_arrays([members.take(pa.array(far)), members.take(pa.array(root[far]))], names=["a", "b"])


def _link_counts(table: pa.Table, linked: np.ndarray) -> pa.RecordBatch:
    counts = linked @ table["copies"].to_numpy()
    return pa.RecordBatch.from_arrays([table["member"].combine_chunks(), pa.array(counts, pa.int64())], names=["text_id", "n"])


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                   count_links: bool = True) -> DataFrame:
    """For each row: the key, ``text_id``, ``class_id``, ``n_links`` and ``kept_text_id``.

    Two rows link when the Jaccard similarity of their shingles is at least ``similarity``.
    ``class_id`` is the smallest key that links lead to, ``n_links`` counts the other rows
    linked directly, copies included, and ``kept_text_id`` names the text of the row with
    the smallest key. Texts without words, null ones among them, link with nothing. Rows
    that repeat a key are compared like any others. Without ``count_links`` only the classes are
    found, ``n_links`` then counts copies alone, and the members of a class are not compared.
    """
    docs = with_small_batches(docs).select(F.col(key).alias("key"), F.md5(F.coalesce(F.col(text), F.lit(""))).alias("text_id"), F.col(text).alias("text"))
    rows = docs.select("key", "text_id")
    copies = rows.groupBy("text_id").agg(F.count("*").alias("copies"), F.min("key").alias("first"))
    signed = docs.select("text_id", "text").mapInArrow(_signatures, "text_id string, n long, signature array<int>").filter("n > 0")
    lengths = prefix_lengths(similarity)

    def trees(length: int):
        """A text's groups: one for each tree, by the first hashes of its list."""
        return F.explode(F.array(*(F.xxhash64(F.lit(t), F.slice("signature", t * LONGEST_PREFIX + 1, length)) for t in range(TREES))))

    signed = saved(signed.dropDuplicates(["text_id"]), "signatures")
    met = signed.select("text_id", trees(lengths[-1]).alias("tree"))
    shared = met.groupBy("tree").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).filter("a != b").select("tree")
    candidates = saved(signed.join(met.join(shared, "tree").select("text_id").distinct(), "text_id"), "candidates")
    sets = docs.select("text_id", "text").join(candidates.select("text_id"), "text_id", "left_semi").dropDuplicates(["text_id"])
    sets = saved(sets.mapInArrow(_sets, "text_id string, shingles array<long>"), "shingle_sets")

    groups = None
    for length in lengths:
        met = candidates.select("text_id", trees(length).alias("group"))
        if groups is None:
            met = met.withColumn("component", F.col("text_id"))
        else:
            met = (met.join(groups.withColumnRenamed("member", "text_id"), "text_id", "left")
                   .withColumn("component", F.coalesce("component", "text_id")))
        unlinked = (met.groupBy("group").agg(F.min("component").alias("a"), F.max("component").alias("b"),
                                             F.count("*").alias("n"), F.expr("bit_xor(xxhash64(text_id))").alias("members"))
                    .filter("a != b").groupBy("n", "members").agg(F.min("group").alias("group")).select("group"))
        together = met.join(unlinked, "group").select("group", "text_id").join(sets, "text_id").withColumnRenamed("text_id", "member")
        found = saved(compared_in_blocks(together, BLOCK, _similar(similarity), _first_links, "a string, b string"), "text_links")
        if groups is None or not found.isEmpty():
            links = found if groups is None else found.union(groups.filter("member != component"))
            groups = saved(components(links), "text_groups")

    members = (groups.withColumnRenamed("component", "group").join(sets.withColumnRenamed("text_id", "member"), "member")
               .join(copies.select(F.col("text_id").alias("member"), "copies"), "member"))
    if count_links:
        counts = (compared_in_blocks(members, BLOCK, _similar(similarity), _link_counts, "text_id string, n long")
                  .groupBy("text_id").agg(F.sum("n").alias("others")))
    else:
        counts = groups.sparkSession.createDataFrame([], "text_id string, others long")
    texts = (signed.select("text_id").join(copies, "text_id").join(groups.withColumnRenamed("member", "text_id"), "text_id", "left")
             .withColumn("component", F.coalesce("component", "text_id")).join(counts, "text_id", "left"))
    first = texts.groupBy("component").agg(F.min(F.struct(F.col("first").isNull().alias("none"), "first", "text_id")).alias("least"))
    texts = saved(texts.join(first, "component").select(
        "text_id", F.col("least.first").alias("class_id"), F.col("least.text_id").alias("kept_text_id"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "text_classes")
    alone = F.col("kept_text_id").isNull()
    return rows.join(texts, "text_id", "left").select(
        F.col("key").alias(key), "text_id", F.when(alone, F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("kept_text_id", "text_id").alias("kept_text_id"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Keep the row with the smallest key of each class of similar texts, with all its columns.

    Rows that repeat both key and text are one row in the result. Texts without words, null
    and empty ones among them, are alike only if they are equal. Long texts are compared whole.
    """
    groups = similar_groups(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_key", "_text", similarity, count_links=False)
    kept = groups.filter(F.col("text_id") == F.col("kept_text_id")).filter(F.col("_key").eqNullSafe(F.col("class_id")))
    kept = kept.select(F.col("_key").alias("_kept_key"), F.col("text_id").alias("_kept_id")).distinct()
    apart, together = text_apart(docs, text)
    apart = apart.withColumns({"_key": F.col(f"_row.`{key}`"), "_text_id": F.md5(F.coalesce("_text", F.lit("")))})
    return together(apart.join(kept, (F.col("_text_id") == F.col("_kept_id")) & F.col("_key").eqNullSafe(F.col("_kept_key")), "left_semi")
                    .dropDuplicates(["_key", "_text_id"]))
