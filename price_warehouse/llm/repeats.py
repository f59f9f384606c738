"""Remove byte strings of a given length that occur more than once in a corpus.

Finding them by one suffix array of all texts would need a round over the whole corpus for
every byte of the longest text. So the windows are first dealt to small groups in which all
equal ones meet: neighbouring windows that have their smallest hash of 32 bytes in the same
place form a stretch, and the hash is its group. Stretches alone in their group hold nothing
repeated, equal stretches are repeated whole, and only the others, around the ends of a
repeated passage, are compared, as a collection of windows that is sorted column by column.
Each round puts one more symbol in front of what is known of every window. A stable sort by
that symbol keeps all of them in order, neighbours that were equal and got the same symbol
stay equal, and windows that equal no other leave the collection.

A passage with very many different surroundings makes a group too large for one task. Its
windows are dealt out one by one, by their own digests, and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from price_warehouse.llm.batches import runs, small, text_apart, with_mapped, with_small_batches
from price_warehouse.llm.storage import saved

LENGTH = 200
GRAM = 32
#: Longer texts are hashed in parts of this many bytes; a place in a part fits in 24 bits.
PART = (1 << 24) - LENGTH
#: Different stretches whose windows are sorted together; the windows of a larger group are counted by digest.
SORTED_TOGETHER = 2000

_FACTORS = np.random.default_rng(11).integers(0, 2**63, 6, np.uint64) * np.uint64(2) + np.uint64(1)


def stretches(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Group, digest, start and number of windows of each stretch of a text, part by part."""
    for first in range(0, len(data) - LENGTH + 1, PART):
        part = data[first : first + PART + LENGTH - 1]
        hashes = np.frombuffer(part, np.uint8).astype(np.uint64) + np.uint64(1)
        for i, step in enumerate((1, 2, 4, 8, 16)):
            hashes = hashes[:-step] * _FACTORS[i] + hashes[step:]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _FACTORS[5]
        hashes ^= hashes >> np.uint64(29)
        least = (hashes & np.uint64(2**64 - 2**24)) | np.arange(len(hashes), dtype=np.uint64)
        for step in (1, 2, 4, 8, 16, 32, 64, LENGTH - GRAM + 1 - 128):
            least = np.minimum(least[:-step], least[step:])
        place = (least & np.uint64(2**24 - 1)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        counts = np.diff(np.append(starts, len(place)))
        digests = [xxhash.xxh3_64_intdigest(part[s : s + n + LENGTH - 1]) for s, n in zip(starts.tolist(), counts.tolist(), strict=True)]
        yield hashes[place[starts]].view(np.int64), np.array(digests, np.uint64).view(np.int64), starts + first, counts


def _stretch_rows(parts):
    for part in small(parts):
        found = [(a, b, *columns) for a, b, text in zip(*(c.to_pylist() for c in part.columns), strict=True)
                 for columns in stretches(text.encode())]
        if found:
            columns = [np.repeat(np.array([x[i] for x in found]), [len(x[2]) for x in found]) for i in (0, 1)]
            columns += [np.concatenate([x[i] for x in found]) for i in range(2, 6)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "group", "digest", "start", "n"])


def repeated_windows(strings: list[bytes]) -> list[np.ndarray]:
    """For each string, which of its windows occur more than once in all strings together.

    ``order`` holds the windows by what has been read of them so far, from their ends;
    windows that are equal so far share a ``group``.
    """
    text = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(x) for x in strings], np.int64)
    firsts = np.cumsum(sizes) - sizes
    window = np.zeros(len(text), bool)
    for first, size in zip(firsts.tolist(), sizes.tolist(), strict=True):
        window[first : first + size - LENGTH + 1] = True
    order = np.flatnonzero(window)
    group = np.zeros(len(order), np.int32)
    for column in range(LENGTH - 1, -1, -1):
        symbols = text[order + column]
        by_symbol = np.argsort(symbols, kind="stable")
        order, group, symbols = order[by_symbol], group[by_symbol], symbols[by_symbol]
        begins = np.ones(len(order) + 1, bool)
        begins[1:-1] = (symbols[1:] != symbols[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(begins[:-1], dtype=np.int32)
        if column % 8 == 0:
            shared = ~(begins[:-1] & begins[1:])
            order, group = order[shared], group[shared]
    window[:] = False
    window[order] = True
    return [window[first : first + size - LENGTH + 1] for first, size in zip(firsts.tolist(), sizes.tolist(), strict=True)]


def shared_stretches(texts: DataFrame) -> DataFrame:
    """Stretches that are not alone in their group.

    ``copies`` counts the equal ones, of which one is ``first``, and ``kinds`` the different ones of the group.
    """
    found = texts.mapInArrow(_stretch_rows, "a long, b long, group long, digest long, start long, n long")
    ordered = Window.partitionBy("group").orderBy("digest")
    equal = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    return (found.withColumns({"copies": F.count("*").over(equal), "first": F.row_number().over(ordered) == F.rank().over(ordered)})
            .withColumn("kinds", F.count_if("first").over(Window.partitionBy("group")))
            .filter("copies > 1 OR kinds > 1").drop("digest"))


def _pieces(parts):
    """Cut the bytes of its stretches out of each text; copies of a text follow each other, and the first is enough."""
    last = None
    for part in small(parts):
        for row in part.select(["a", "b", "text", "stretches"]).to_pylist():
            if (row["a"], row["b"]) == last:
                continue
            last = row["a"], row["b"]
            data = row["text"].encode()
            found = row["stretches"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["a"]] * len(found)), pa.array([row["b"]] * len(found)), pa.array([x["group"] for x in found]),
                 pa.array([x["start"] for x in found]), pa.array([x["copies"] for x in found]),
                 pa.array([data[x["start"] : x["start"] + x["n"] + LENGTH - 1] for x in found], pa.binary())],
                names=["a", "b", "group", "start", "copies", "bytes"])


def cut_out(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    """The bytes of each distinct stretch, once, however many copies there are of its text.

    The merge join brings the copies of a text together. Other columns of ``texts`` are read but not used.
    """
    one = (stretches.select("one.a", "one.b", F.struct("group", "one.start", "one.n", "copies").alias("stretch"))
           .groupBy("a", "b").agg(F.collect_list("stretch").alias("stretches")))
    return (texts.join(one.hint("merge"), ["a", "b"])
            .mapInArrow(_pieces, "a long, b long, group long, start long, copies long, bytes binary"))


def _compared(parts):
    held: list[dict] = []

    def spans():
        a, b, first, last = [], [], [], []
        for row, repeated in zip(held, repeated_windows([x["bytes"] for x in held]), strict=True):
            if row["copies"] == 1 and repeated.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]]))).tolist()
                for start, end in zip(edges[::2], edges[1::2], strict=True):
                    a.append(row["a"])
                    b.append(row["b"])
                    first.append(row["start"] + start)
                    last.append(row["start"] + end + LENGTH - 1)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, first, last)], names=["a", "b", "first", "last"])

    for table in runs(parts, "group"):
        held += table.to_pylist()
        if len(held) >= SORTED_TOGETHER:
            yield spans()
            held = []
    yield spans()


def _window_rows(parts):
    """Place and digest of each window of each stretch."""
    for part in small(parts):
        a, b, _, start, copies, pieces = (c.to_pylist() for c in part.columns)
        counts = [len(x) - LENGTH + 1 for x in pieces]
        digests = b"".join(xxhash.xxh3_128_digest(x[i : i + LENGTH]) for x, n in zip(pieces, counts, strict=True) for i in range(n))
        halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        stretch = np.repeat(np.array(start, np.int64), counts)
        place = stretch + np.concatenate([np.arange(n) for n in counts] or [np.zeros(0, np.int64)])
        columns = [np.repeat(np.array(x, np.int64), counts) for x in (a, b, copies)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, stretch, place, halves[:, 0], halves[:, 1])],
                                         names=["a", "b", "copies", "stretch", "place", "x", "y"])


def counted_windows(pieces: DataFrame) -> DataFrame:
    """Spans of the repeated windows of groups of any size, from counts of each window's digest."""
    windows = pieces.mapInArrow(_window_rows, "a long, b long, copies long, stretch long, place long, x long, y long")
    repeated = windows.withColumn("all", F.sum("copies").over(Window.partitionBy("x", "y"))).filter("all > 1 AND copies = 1")
    own = Window.partitionBy("a", "b", "stretch").orderBy("place")
    return (repeated.withColumn("run", F.col("place") - F.row_number().over(own))
            .groupBy("a", "b", "stretch", "run").agg(F.min("place").alias("first"), (F.max("place") + LENGTH).alias("last"))
            .select("a", "b", "first", "last"))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``repeated``: the byte spans (first, last), end exclusive, covered by repeated strings.

    A string of ``LENGTH`` bytes is repeated if it starts anywhere else too, in the same text
    or another. Spans are in order and apart from each other. Null and short texts have none.
    Rows are told apart by their texts, so repeated and null keys do not matter.
    """
    apart, _ = text_apart(with_small_batches(docs), text)
    texts = apart.select("_row", F.col("_text").alias("text"), F.xxhash64("_text").alias("a"), F.xxhash64(F.lit(1), "_text").alias("b"))
    found = saved(shared_stretches(texts.filter(F.octet_length("text") >= LENGTH).select("a", "b", "text")), "stretches")

    # Cutting and the last join take the same columns of all texts, so Spark shuffles the texts once for both.
    mixed = found.filter("first AND kinds > 1").select("group", "copies", "kinds", F.struct("a", "b", "start", "n").alias("one"))
    large = F.col("kinds") > SORTED_TOGETHER
    partly = (cut_out(mixed.filter(~large), texts).repartition("group").sortWithinPartitions("group")
              .mapInArrow(_compared, "a long, b long, first long, last long"))
    if not mixed.filter(large).isEmpty():
        partly = partly.union(counted_windows(cut_out(mixed.filter(large), texts)))

    whole = found.filter("copies > 1").select("a", "b", F.col("start").alias("first"), F.expr(f"start + n + {LENGTH - 1}").alias("last"))
    spans = whole.union(partly).groupBy("a", "b").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    joined = texts.join(spans, ["a", "b"], "left")

    spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    merged = with_mapped(joined, "repeated", "array<struct<first: bigint, last: bigint>>", spans,
                         lambda x: [{"first": a, "last": b} for a, b in _merged([(s["first"], s["last"]) for s in x or ()])], "spans")
    names = [*docs.columns, *([] if "repeated" in docs.columns else ["repeated"])]
    return merged.select(*[F.col({text: "text", "repeated": "repeated"}.get(c, f"_row.`{c}`")).alias(c) for c in names])


def remaining(text: str | None, spans: list) -> bytes:
    """The bytes of a text outside the spans."""
    data, parts, done = (text or "").encode(), [], 0
    for span in spans:
        parts.append(data[done : span["first"]])
        done = span["last"]
    return b"".join([*parts, data[done:]])


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Cut the repeated strings out of every text; characters that a cut splits go too.

    All rows and columns stay. Null texts stay null, and texts shorter than ``LENGTH`` bytes as
    they are; a row that occurs twice loses its whole text if it is long enough. Long texts are
    read whole.
    """
    def cut(text: str | None, spans: list) -> str | None:
        return remaining(text, spans).decode(errors="ignore") if spans else text

    apart, together = text_apart(docs, text)
    found = repeated_spans(apart, "_row", "_text")
    return together(with_mapped(found, "_text", "string", pa.string(), cut, "_text", "repeated"))
