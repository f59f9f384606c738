"""Byte-level BPE: texts to token ids and back.

A text is split by the vocabulary's pattern, and each distinct piece is encoded once while
it stays in use. A minimal perfect hash over the vocabulary resolves at once the pieces
that are tokens themselves. Any other piece is merged from its bytes: a heap hands out the
lowest-ranked pair of neighbours, the leftmost first, and links between the parts are
joined until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.llm.batches import small, with_mapped, with_small_batches
from price_warehouse.llm.perfect_hash import PerfectHash
from price_warehouse.llm.word_ids import known_runs

#: How texts are split before merging; the vocabulary files were made with this pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Beyond so many characters of distinct pieces, a Python worker drops those that it hasn't met since the last time.
CACHED_CHARACTERS = 2_000_000
#: Texts are encoded together up to about so many pieces, so that the hash is asked for many at once.
GROUPED_PIECES = 50_000
#: Higher than any rank.
NO_TOKEN = 1 << 32


def _keys(pieces: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))


class Vocabulary:
    """Ranked tokens; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        whole = regex.compile(pattern).findall
        self._split = (lambda text: known_runs(text) or whole(text)) if pattern == PATTERN else whole
        self._ranks = ranks
        self._tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        tokens, keys = list(ranks), _keys(list(ranks))
        self._hash = PerfectHash.build(keys)
        order = np.argsort(self._hash.number(keys))
        self._numbered = [(tokens[i], np.uint32(ranks[tokens[i]]).tobytes()) for i in order]
        self._bytes = [ranks.get(bytes([a]), NO_TOKEN) for a in range(256)]
        self._two_bytes = [[ranks.get(bytes([a, b]), NO_TOKEN) for b in range(256)] for a in range(256)]
        self._pieces: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._cached = 0

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read lines of a base64-coded token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        group, size = [], 0
        for text in texts:
            group.append(self._split(text or ""))
            size += len(group[-1])
            if size > GROUPED_PIECES:
                yield from self._joined(group)
                group, size = [], 0
        yield from self._joined(group)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _joined(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts that are split into pieces."""
        if self._cached > CACHED_CHARACTERS:
            self._pieces, self._older, self._cached = {}, self._pieces, 0
        ids, older = self._pieces, self._older
        new = set().union(*texts).difference(ids)
        self._cached += sum(map(len, new))
        ids.update((x, older[x]) for x in older.keys() & new)
        new = list(new.difference(older))
        coded = [x.encode() for x in new]
        for text, piece, number in zip(new, coded, self._hash.number(_keys(coded)).tolist(), strict=True):
            token, rank = self._numbered[number] if number >= 0 else (None, b"")
            ids[text] = rank if token == piece else self._merged(piece)
        return [b"".join(map(ids.__getitem__, text)) for text in texts]

    def _merged(self, piece: bytes) -> bytes:
        """Ids of a piece that isn't a token.

        ``after`` links each part's start to the next part's, ``before`` to the one before
        it. ``pairs`` has an entry of the heap for each part joined with the next one: the
        rank and, in the low bits, the start. An entry that isn't there any more is out of date.
        """
        rank_of, size, bits = self._ranks.get, len(piece), len(piece).bit_length()
        after, before, low = list(range(1, size + 2)), list(range(-1, size)), (1 << bits) - 1
        parts, none = [self._bytes[x] for x in piece], NO_TOKEN << bits
        pairs = [self._two_bytes[a][b] << bits | i for i, (a, b) in enumerate(pairwise(piece))]
        heap = pairs.copy()
        pairs.append(none)
        heapify(heap)
        while heap and (entry := heappop(heap)) < none:
            start = entry & low
            if pairs[start] != entry:
                continue
            middle = after[start]
            end = after[start] = after[middle]
            parts[start], parts[middle] = entry >> bits, None
            pairs[start] = pairs[middle] = none
            if end < size:
                before[end] = start
                if (rank := rank_of(piece[start : after[end]])) is not None:
                    pairs[start] = entry = rank << bits | start
                    heappush(heap, entry)
            if start:
                left = before[start]
                pairs[left] = none
                if (rank := rank_of(piece[left:end])) is not None:
                    pairs[left] = entry = rank << bits | left
                    heappush(heap, entry)
        ids = [x for x in parts if x is not None]
        return pack(f"<{len(ids)}I", *ids)


_LOADED: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once for each Python worker."""
    if path not in _LOADED:
        _LOADED[path] = Vocabulary.from_file(path)
    return _LOADED[path]


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text: the key and ``ids``, little-endian unsigned 32-bit token ids.

    ``ranks_path`` must be readable by every executor. A null text has no ids. Repeated
    rows and null keys are kept; other columns are ignored.
    """
    docs = with_small_batches(docs).select(F.col(key), F.col(text).alias("_text"))

    def batches(parts):
        own = vocabulary(ranks_path)
        for part in small(parts):
            ids = pa.array(own.encode(part.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[key, "ids"])

    return docs.mapInArrow(batches, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; null ids give no bytes."""
    return with_mapped(encoded, "decoded", "binary", pa.binary(), lambda x: vocabulary(ranks_path).decode(x or b""), ids)


def round_trip_digests(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens and digests of the ids and of the bytes decoded from them, for each text.

    The two steps run in one pass, so neither ids nor decoded bytes leave the task.
    """
    docs = with_small_batches(docs).select(F.col(key), F.col(text).alias("_text"))

    def batches(parts):
        own = vocabulary(ranks_path)
        for part in small(parts):
            rows = [(len(ids) // 4, sha256(ids).hexdigest(), sha256(own.decode(ids)).hexdigest())
                    for ids in own.encode(part.column(1).to_pylist())]
            counts, of_ids, of_bytes = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(batches, f"`{key}` {docs.schema[key].dataType.simpleString()}, "
                                    "n_tokens long, ids_sha256 string, decoded_sha256 string")
