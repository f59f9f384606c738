"""Token ids of documents in raw binary shards, with an index for access by document key.

``shard-N.ids`` holds nothing but ids, document after document in the order of the keys, so
a trainer can map it into memory. ``shard-N.index`` finds a key's documents in constant
time: a minimal perfect hash numbers the keys, and the entry with that number has the
place of the key's documents and a fingerprint that tells foreign keys apart.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_warehouse.llm.batches import small, with_small_batches
from price_warehouse.llm.perfect_hash import PerfectHash
from price_warehouse.llm.word_ids import library_ids


def _hashes(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit halves: one to number a key, one as its fingerprint."""
    whole = [xxhash.xxh3_128_intdigest(k) for k in keys]
    return (np.fromiter((x >> 64 for x in whole), np.uint64, len(keys)),
            np.fromiter((x & (2**64 - 1) for x in whole), np.uint64, len(keys)))


def _index(keys: list[str], lengths: list[int]) -> bytes:
    """The index of a shard; documents of equal keys stand side by side."""
    runs = [(key, len(list(run))) for key, run in groupby(keys)]
    numbered, prints = _hashes([key for key, _ in runs])
    perfect = PerfectHash.build(numbered)
    place = perfect.number(numbered)
    counts = np.array([n for _, n in runs], np.int64)
    entries = np.zeros((len(runs), 2), np.int64)
    entries[place] = np.stack([np.cumsum(counts) - counts, counts], axis=1)
    fingerprints = np.zeros(len(runs), np.uint64)
    fingerprints[place] = prints
    out = io.BytesIO()
    np.savez(out, bits=np.packbits(perfect.bits), sizes=perfect.sizes, entries=entries, fingerprints=fingerprints,
             ends=np.cumsum([0, *lengths], dtype=np.int64), keys=np.array([k.encode() for k, _ in runs], "S"))
    return out.getvalue()


class Shard:
    """One shard, opened for reading."""

    def __init__(self, path: str, number: int, id_bytes: int):
        files, folder = FileSystem.from_uri(path)
        with files.open_input_stream(f"{folder}/shard-{number:05}.index") as stream:
            index = np.load(io.BytesIO(stream.read()))
        sizes = index["sizes"].tolist()
        self._perfect = PerfectHash(np.unpackbits(index["bits"], count=sum(sizes)).astype(bool), sizes)
        self._entries, self._prints, self.ends = index["entries"], index["fingerprints"], index["ends"]
        self.keys = [k.decode() for k in index["keys"].tolist()]
        self._file, self._id_bytes = files.open_input_file(f"{folder}/shard-{number:05}.ids"), id_bytes

    def find(self, keys: list[str]) -> list[range]:
        """The numbers of each key's documents in this shard; an empty range for a foreign key."""
        numbered, prints = _hashes(keys)
        places = self._perfect.number(numbered)
        return [range(first, first + n) if p >= 0 and self._prints[p] == own else range(0)
                for p, own, (first, n) in zip(places, prints, self._entries[places].tolist(), strict=True)] if len(self.keys) else [range(0)] * len(keys)

    def ids(self, document: int) -> np.ndarray:
        start, end = (int(x) * self._id_bytes for x in self.ends[document : document + 2])
        return np.frombuffer(self._file.read_at(end - start, start), f"<u{self._id_bytes}")


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id",
                 text: str = "text", id_bytes: int = 2) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and write them to ``path`` in the order of their keys.

    ``path`` is a new folder that all executors share. Returns one row for each shard:
    ``shard``, ``n_tokens``, ``id_bytes`` and ``start``, the ids in all shards before it. A
    null key counts as the empty string and comes first; rows that repeat a key follow each
    other; a null text is its end id alone.
    """
    spark = docs.sparkSession
    docs = with_small_batches(docs).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    FileSystem.from_uri(path)[0].create_dir(FileSystem.from_uri(path)[1], recursive=True)

    def shards(parts):
        task = TaskContext.get()
        files, folder = FileSystem.from_uri(path)
        name, own = f"{folder}/shard-{task.partitionId():05}", f".{task.taskAttemptId()}"
        keys, lengths = [], []
        with files.open_output_stream(f"{name}.ids{own}") as out:
            for part in small(parts):
                keys += part.column(0).to_pylist()
                for ids in library_ids(tokenizer_path).batch(part.column(1).to_pylist()):
                    ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                    if ids.max() >> 8 * id_bytes:
                        raise ValueError(f"an id needs more than {id_bytes} bytes")
                    lengths.append(len(ids))
                    out.write(ids.astype(f"<u{id_bytes}").tobytes())
        with files.open_output_stream(f"{name}.index{own}") as out:
            out.write(_index(keys, lengths))
        for kind in ("ids", "index"):  # an attempt that fails leaves no half-written shard
            files.move(f"{name}.{kind}{own}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"shard": [task.partitionId()], "n_tokens": [sum(lengths)]})

    done = (docs.repartitionByRange("_key").sortWithinPartitions("_key", "_text")
            .select(F.coalesce(F.col("_key").cast("string"), F.lit("")), "_text")
            .mapInArrow(shards, "shard long, n_tokens long").collect())  # one row for each task
    rows, start = [], 0
    for shard, tokens in sorted(map(tuple, done)):
        rows.append((shard, tokens, id_bytes, start))
        start += tokens
    return spark.createDataFrame(rows, "shard long, n_tokens long, id_bytes int, start long")


def read_shards(spark: SparkSession, path: str, shards: DataFrame) -> DataFrame:
    """Every document of the shards: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers. Each document is fetched by its key through the shard's index.
    """
    def documents(parts) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                shard = Shard(path, row["shard"], row["id_bytes"])
                for first in range(0, len(shard.keys), 1000):
                    keys = shard.keys[first : first + 1000]
                    found = [(k, row["start"] + int(shard.ends[d]), shard.ids(d).astype("<u4"))
                             for k, places in zip(keys, shard.find(keys), strict=True) for d in places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x[0] for x in found]), pa.array([x[1] for x in found], pa.int64()),
                         pa.array([len(x[2]) for x in found], pa.int64()), pa.array([x[2].tobytes() for x in found], pa.binary())],
                        names=["key", "start", "n_tokens", "ids"])

    each = shards.repartition(max(1, shards.count()), "shard")
    return each.mapInArrow(documents, "key string, start long, n_tokens long, ids binary")
