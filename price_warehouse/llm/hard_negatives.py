"""Mine hard negatives: for anchors and their positives, rows of another label that score almost as high.

Scores are inner products. Rows are searched in buckets of similar length, the longest first.
A bucket keeps, for each coordinate, a list of its rows sorted by their value there. To reach
a given score, a row must point closely enough towards the anchor, which leaves it a range of
values in every coordinate. The ranges of the anchor's largest coordinates (its focus) are cut
out of the sorted lists, and only rows in all of them are scored exactly. The score to reach is
known beforehand for negatives, and rises with the best rows found so far for positives.

Anchors and rows are dealt to blocks of bounded size, and each task compares blocks of both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_warehouse.llm.batches import runs
from price_warehouse.llm.storage import saved

#: Anchors and rows that are compared at a time, and rows of a bucket.
ANCHOR_BLOCK, ROW_BLOCK, BUCKET = 1024, 8192, 1024
FOCUS = 4
_NONE = np.iinfo(np.int64).min


class Bucket:
    """Rows of similar length with a sorted list for each coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max(initial=0)
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.values = np.take_along_axis(unit, self.order, axis=0)
        self.rank = np.argsort(self.order, axis=0)

    def candidates(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Rows that may reach the score ``least`` with an anchor of this length; None if all may."""
        if least <= 0:
            return None
        cosine = least / max(length * self.longest, 1e-300)
        if cosine > 1 + 1e-9:
            return np.zeros(0, np.int64)
        focus = np.argpartition(-np.abs(anchor), min(FOCUS, len(anchor)) - 1)[:FOCUS]
        angle, reach = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(min(cosine, 1))
        lowest, highest = np.cos(np.minimum(angle + reach, np.pi)) - 1e-9, np.cos(np.maximum(angle - reach, 0)) + 1e-9
        starts = [np.searchsorted(self.values[:, f], x) for f, x in zip(focus, lowest, strict=True)]
        ends = [np.searchsorted(self.values[:, f], x, "right") for f, x in zip(focus, highest, strict=True)]
        narrow = int(np.argmin(np.subtract(ends, starts)))
        found = self.order[starts[narrow] : ends[narrow], focus[narrow]]
        for f, start, end in zip(focus, starts, ends, strict=True):
            place = self.rank[found, f]
            found = found[(place >= start) & (place < end)]
        return found

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Exact score of each anchor (first axis) with each row that may reach ``least``, the smallest integer for others."""
        found, whole = np.full((len(anchors), len(self.vectors)), _NONE), []
        for i, (anchor, length) in enumerate(zip(anchors, np.linalg.norm(anchors, axis=1), strict=True)):
            rows = self.candidates(anchor, length, least[i])
            if rows is None or 2 * len(rows) > len(self.vectors):
                whole.append(i)  # scoring all of them at once is faster than picking most
            elif len(rows):
                found[i, rows] = self.vectors[rows] @ anchor
        found[whole] = anchors[whole] @ self.vectors.T
        return found


def best(scores: np.ndarray, ranks: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` highest scores of each line, as lines and columns; of equal ones those with the smallest rank."""
    order = np.where(scores > _NONE, scores * len(ranks) - ranks, _NONE)
    first = max(0, order.shape[1] - count)
    columns = np.argpartition(order, first, axis=1)[:, first:] if first else np.broadcast_to(np.arange(order.shape[1]), order.shape)
    lines = np.repeat(np.arange(len(order)), columns.shape[1])
    columns = columns.ravel()
    real = order[lines, columns] > _NONE
    return lines[real], columns[real]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def _buckets(table: pa.Table) -> list[pa.Table]:
    vectors = _matrix(table["vector"])
    table = table.take(pa.array(np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")))
    return [table.slice(i, BUCKET) for i in range(0, len(table), BUCKET)]


def _ranks(keys: pa.ChunkedArray) -> np.ndarray:
    """Place of each row in the order of the keys, null ones last."""
    ranks = np.empty(len(keys), np.int64)
    ranks[pc.sort_indices(keys, null_placement="at_end").to_numpy()] = np.arange(len(keys))
    return ranks


def _dealt(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of rows, told apart by ``pair``."""
    blocks = [max(1, -(-table.count() // size)) for table, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK))]

    def dealt(table: DataFrame, own: int) -> DataFrame:
        places = [F.expr(f"pmod(xxhash64(row), {blocks[own]})"), F.explode(F.expr(f"sequence(0L, {blocks[1 - own] - 1}L)"))]
        anchor_block, row_block = places if own == 0 else reversed(places)
        return table.select("*", F.lit(own == 0).alias("anchor"), anchor_block.alias("_a"), row_block.alias("_b"))

    both = dealt(anchors, 0).unionByName(dealt(rows, 1), allowMissingColumns=True)
    return both.withColumn("pair", F.xxhash64("_a", "_b", F.size("vector"))).drop("_a", "_b").repartition("pair").sortWithinPartitions("pair")


def mine(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, band: tuple[int, int] = (80, 100), scale: int = 256,
         key: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of the rows that the SQL condition ``anchors`` picks.

    Components are first multiplied by ``scale`` and rounded down. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. Each gets up to
    ``negatives`` rows of other labels, the highest first, whose scores lie within ``band``, in
    percent of the positive's own. Of equal scores the smaller key comes first. One row for each
    negative: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null label or vector, or with a null or non-finite component, take no part;
    vectors of different lengths never meet. Rows that repeat a key are rows of their own, null
    keys come last among equals. Scores are exact up to 2**53 / 1024.
    """
    sound = f"`{label}` IS NOT NULL AND `{embedding}` IS NOT NULL AND NOT exists(`{embedding}`, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    whole = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = saved(vectors.filter(sound).select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(label).alias("label"),
                                              whole.alias("vector"), F.coalesce(F.expr(anchors), F.lit(False)).alias("chosen")), "vectors")
    chosen, rows = rows.filter("chosen").drop("chosen"), rows.drop("chosen")
    kind = rows.schema["key"].dataType.simpleString()
    low, high = band

    def best_of_own_label(parts):
        for table in runs(parts, "pair"):
            table, lines = table.filter(pc.invert(table["anchor"])), table.filter(table["anchor"])
            for own in pc.unique(lines["label"]):
                inner = lines.filter(pc.equal(lines["label"], own))
                anchors, least, held = _matrix(inner["vector"]), np.full(len(inner), -np.inf), np.full((len(inner), positives), _NONE)
                for part in _buckets(table.filter(pc.equal(table["label"], own))):
                    scores = Bucket(_matrix(part["vector"])).scores(anchors, least)
                    scores[inner["row"].to_numpy()[:, None] == part["row"].to_numpy()] = _NONE
                    line, column = best(scores, _ranks(part["key"]), positives)
                    found = scores[line, column]
                    top = np.full((len(inner), positives), _NONE)
                    top[line, np.arange(len(line)) - np.searchsorted(line, line)] = found
                    held = -np.sort(-np.concatenate([held, top], axis=1).astype(float), axis=1)[:, :positives]
                    least = np.where(held[:, -1] > _NONE, held[:, -1], -np.inf)
                    good = found >= least[line]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(inner["row"].to_numpy()[line[good]]), part["key"].take(pa.array(column[good])).combine_chunks(), pa.array(found[good])],
                        names=["row", "key", "score"])

    order = [F.col("score").desc(), F.col("key").asc_nulls_last()]
    found = _dealt(chosen, rows).mapInArrow(best_of_own_label, f"row long, key {kind}, score long")
    number = F.row_number().over(Window.partitionBy("row").orderBy(*order))
    found = saved(found.withColumn("number", number).filter(F.col("number") <= positives), "positives")

    def near_positives(parts):
        for table in runs(parts, "pair"):
            table, lines = table.filter(pc.invert(table["anchor"])), table.filter(table["anchor"])
            if not len(lines):
                continue
            anchors = _matrix(lines["vector"])
            targets = np.array([x + [_NONE] * (positives - len(x)) for x in lines["targets"].to_pylist()], np.int64)
            lowest = np.where(targets > _NONE, -(-low * targets // 100), np.iinfo(np.int64).max)
            highest = np.where(targets > _NONE, high * targets // 100, _NONE)
            for part in _buckets(table):
                scores = Bucket(_matrix(part["vector"])).scores(anchors, lowest.min(axis=1))
                codes = pc.dictionary_encode(pa.concat_arrays([*lines["label"].chunks, *part["label"].chunks])).indices.to_numpy()
                scores[codes[: len(lines), None] == codes[len(lines) :]] = _NONE
                ranks = _ranks(part["key"])
                for number in range(positives):
                    fits = (scores >= lowest[:, number, None]) & (scores <= highest[:, number, None])
                    some = np.flatnonzero(fits.any(axis=1))
                    line, column = best(np.where(fits[some], scores[some], _NONE), ranks, negatives)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lines["row"].to_numpy()[some[line]]), pa.array(np.full(len(line), number + 1, np.int32)),
                         part["key"].take(pa.array(column)).combine_chunks(), pa.array(scores[some[line], column])], names=["row", "number", "key", "score"])

    targets = found.groupBy("row").agg(F.expr("transform(sort_array(collect_list(struct(number, score))), x -> x.score)").alias("targets"))
    close = _dealt(chosen.join(targets, "row"), rows).mapInArrow(near_positives, f"row long, number int, key {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("row", "number").orderBy(*order))
    close = close.withColumn("rank", rank).filter(F.col("rank") <= negatives).withColumnsRenamed({"key": "negative_id", "score": "negative_score"})
    return (close.join(found.withColumnsRenamed({"key": "positive_id", "score": "positive_score"}), ["row", "number"])
            .join(chosen.select("row", F.col("key").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
