"""Pack documents into training sequences of a fixed length.

Documents are placed one after the other as they come. A document's full sequences are
cut off first; its rest goes to an open sequence, at the fill level that leaves the
smallest sum of squared counts of open sequences by level. Even counts leave an open
sequence for every size of rest to come. Each task packs its own rows, so nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.llm.batches import small, with_small_batches
from price_warehouse.llm.word_ids import library_ids

#: A piece: document number, first id in the document, ids as bytes.
Piece = tuple[int, int, bytes]


class Packer:
    """Open sequences by fill level. ``put`` and ``close`` return the sequences that are done."""

    def __init__(self, length: int):
        self.length = length
        self._counts = np.zeros(length + 1, np.int64)
        self._open: list[list[list[Piece]]] = [[] for _ in range(length + 1)]

    def put(self, document: int, ids: bytes) -> list[list[Piece]]:
        full = len(ids) // 4 // self.length * self.length
        done = [[(document, i, ids[4 * i : 4 * (i + self.length)])] for i in range(0, full, self.length)]
        size = len(ids) // 4 - full
        if not size:
            return done
        level = self._best(size)
        self._counts[level] -= level > 0
        sequence = [*(self._open[level].pop() if level else []), (document, full, ids[4 * full :])]
        if level + size == self.length:
            return [*done, sequence]
        self._counts[level + size] += 1
        self._open[level + size].append(sequence)
        return done

    def _best(self, size: int) -> int:
        """The level to fill up by ``size``; 0 opens a sequence.

        Moving one sequence from a level to the next changes the sum of squares by twice
        the difference of their counts and a constant; a full sequence leaves the sum.
        """
        now, then = self._counts[: self.length - size + 1], 2 * self._counts[size:] + 1
        then[-1] = 0
        change = then - 2 * now + 1
        change[1:][now[1:] == 0] = np.iinfo(np.int64).max
        change[0] = then[0]
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def waiting(self) -> set[int]:
        """Documents with a piece in an open sequence."""
        return {document for level in self._open for sequence in level for document, _, _ in sequence}

    def close(self) -> list[list[Piece]]:
        """Join what is left open into full sequences, and cut the last at powers of two.

        Sequences whose length is a power of two need no padding.
        """
        pieces = [piece for level in reversed(self._open) for sequence in level for piece in sequence]
        left, done = sum(len(ids) // 4 for _, _, ids in pieces), []
        pieces.reverse()
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left, sequence = left - room, []
            while room:
                document, start, ids = pieces.pop()
                sequence.append((document, start, ids[: 4 * room]))
                if len(ids) > 4 * room:
                    pieces.append((document, start + room, ids[4 * room :]))
                room -= len(sequence[-1][2]) // 4
            done.append(sequence)
        self.__init__(self.length)
        return done


def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and pack them.

    One row for each piece: the key, ``start`` (the document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. A null or empty text is its end id alone. Repeated rows are
    packed as separate documents; other columns are ignored.
    """
    docs = with_small_batches(docs).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = docs.schema["_key"].dataType
    names = ["_key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def batches(parts):
        packer, end, number, open_docs = Packer(length), np.uint32(end_id).tobytes(), 0, {}
        next_id = TaskContext.get().partitionId() << 33

        def rows(sequences):
            nonlocal next_id
            found = []
            for sequence in sequences:
                offset = 0
                for document, start, ids in sequence:
                    doc_key, tokens = open_docs[document]
                    found.append((doc_key, start, len(ids) // 4, ids, tokens, next_id, offset))
                    offset += len(ids) // 4
                next_id += 1
            return found

        schema = None
        for part in small(parts):
            schema = schema or pa.schema([("_key", part.schema.field(0).type), *((n, pa.binary() if n == "ids" else pa.int64()) for n in names[1:])])
            keys, found = part.column(0).to_pylist(), []
            for doc_key, ids in zip(keys, library_ids(tokenizer_path).batch(part.column(1).to_pylist()), strict=True):
                ids += end
                open_docs[number] = (doc_key, len(ids) // 4)
                found += rows(packer.put(number, ids))
                number += 1
            yield _batch(found, schema)
            open_docs = {d: open_docs[d] for d in packer.waiting()}
        if schema:
            yield _batch(rows(packer.close()), schema)

    packed = docs.mapInArrow(batches, ", ".join(
        f"{n} {kind.simpleString() if n == '_key' else 'binary' if n == 'ids' else 'long'}" for n in names))
    return packed.withColumnRenamed("_key", key)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
