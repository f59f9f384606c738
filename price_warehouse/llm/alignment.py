"""Align the tokens of two tokenizers over a corpus, and find how often each pair of tokens goes together.

The two tokenizers cut a text at different bytes; tokens whose bytes overlap are linked. An
inverted index holds, for each pair of linked tokens, a compressed bitmap of the documents
in which they are linked. Bit planes beside it hold the number of links in a document. The
union of a pair's planes is popcounted to its number of documents, and the postings then take that
number back to every document that they name.

Documents are numbered in blocks, so a bitmap never covers the whole corpus, and all postings
of a block fit in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.llm.batches import runs, small, with_small_batches
from price_warehouse.llm.storage import saved
from price_warehouse.llm.word_ids import _written_bytes, library_ids

#: Documents of a block at most; a place takes 15 bits.
BLOCK = 1 << 15
#: A block also ends when it holds this many pairs of its documents.
BLOCK_PAIRS = 4_000_000
#: Words and links that one Python worker keeps; the cache starts anew beyond them.
CACHED_WORDS, CACHED_LINKS = 300_000, 4_000_000

_CUT = re.compile(r"(?<=\S)(?= )")


def _cumulated(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


class PieceIds:
    """Token ids and token bytes of a ``sentencepiece`` model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        self.bytes = [bytes([int(p[3:-1], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._space = self._model.piece_to_id("▁")
        #: Whether no piece continues from a word into the space after it.
        self.words_apart = not any("▁" in p.lstrip("▁") for p in pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with a space before it, and the number of ids of each text."""
        # The model leaves the space out when nothing follows it.
        ids = [x or [self._space] for x in self._model.encode(texts, num_threads=1)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes


class ByteLevelIds:
    """Token ids and token bytes of a byte-level tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        byte = {c: b for b, c in enumerate(_written_bytes())}
        vocabulary = Tokenizer.from_file(path).get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes[number] = bytes(byte[c] for c in token)
        self._ids = library_ids(path)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with a space before it, and the number of ids of each text."""
        ids = list(self._ids.batch(" " + text for text in texts))
        return np.frombuffer(b"".join(ids), "<u4").astype(np.int64), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


class WordAlignments:
    """Links and groups of single words, each with the space before it, by the word's number.

    Neither tokenizer joins a word with the space that follows it, so both cut there and the
    alignment of a text is that of its words, one after the other.
    """

    def __init__(self, first: ByteLevelIds, second: PieceIds):
        self._first, self._second = first, second
        #: A pair is the first token's id times this number, plus the second token's id.
        self.second_size = len(second.bytes)
        self._lengths = [np.array([len(x) for x in t.bytes], np.int64) for t in (first, second)]
        # Ids as they are written: of the first tokenizer within a group and at its end, then those of the second.
        self._names = np.array([f"{i}{mark}" for t, marks in ((first, ",|"), (second, ",;")) for mark in marks for i in range(len(t.bytes))], object)
        self._name_lengths = np.array([len(x) for x in self._names], np.int64)
        self.clear()

    def clear(self) -> None:
        self._numbers: dict[str, int] = {}
        #: Groups of each word, each with a semicolon after it.
        self.groups: list[str] = []
        #: For each word: tokens of both kinds, groups; whether its tokens give its bytes; whether it may not be cut off.
        self.sizes, self.whole, self.loose = np.zeros((0, 3), np.int64), np.zeros(0, bool), np.zeros(0, bool)
        #: Pairs of linked tokens of all words, and where those of each word begin.
        self.links, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def make_room(self) -> None:
        if len(self._numbers) > CACHED_WORDS or len(self.links) > CACHED_LINKS:
            self.clear()

    def numbers(self, text: str) -> np.ndarray:
        """Numbers of the words of a text."""
        if not self._second.words_apart:
            return self._numbered([text])
        found = self._numbered(text.split(" "))
        if self.loose[found[:-1]].any():
            found = self._numbered([word[1:] for word in _CUT.split(" " + text)])
        return found

    def _numbered(self, words: list[str]) -> np.ndarray:
        try:
            return np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        except KeyError:
            self.learn(words)
            return self._numbered(words)

    def learn_texts(self, texts: list[str]) -> None:
        """Align the new words of many texts together, which is faster than text by text."""
        if self._second.words_apart:
            self.learn(word for text in texts for word in text.split(" "))

    def learn(self, words: Iterable[str]) -> None:
        """Align words that are new."""
        new = [w for w in dict.fromkeys(words) if w not in self._numbers]
        if not new:
            return
        data = [b" " + w.encode() for w in new]
        found, whole = [], np.ones(len(new), bool)
        for tokenizer in (self._first, self._second):
            ids, sizes = tokenizer.encode(new)
            written = [tokenizer.bytes[i] for i in ids.tolist()]
            if b"".join(written) != b"".join(data):
                ends = _cumulated(sizes).tolist()
                whole &= [b"".join(written[a:b]) == d for a, b, d in zip(ends, ends[1:], data, strict=False)]
            found.append((ids, sizes))
        tokens = [ids[np.repeat(whole, sizes)] for ids, sizes in found]
        sizes = [np.where(whole, sizes, 0) for _, sizes in found]
        ends = [np.cumsum(lengths[x]) for lengths, x in zip(self._lengths, tokens, strict=True)]
        word_ends = np.cumsum(np.where(whole, [len(d) for d in data], 0))

        # Between two neighbouring cuts of either kind lies exactly one link; where both kinds cut, a group ends.
        both = np.isin(ends[1], ends[0], assume_unique=True, kind="sort")
        cuts, common = np.sort(np.concatenate([ends[0], ends[1][~both]]), kind="stable"), ends[1][both]
        first, second = (x[np.searchsorted(e, cuts)] for x, e in zip(tokens, ends, strict=True))
        groups = [np.searchsorted(common, e) for e in ends]
        last = [np.diff(g, append=len(common)) > 0 for g in groups]
        written = np.concatenate([tokens[0] + len(self._first.bytes) * last[0],
                                  tokens[1] + self.second_size * last[1] + 2 * len(self._first.bytes)])
        written = written[np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")]
        text = "".join(self._names[written].tolist())
        letters = _cumulated(self._name_lengths[written])[_cumulated(sizes[0] + sizes[1])].tolist()
        self.groups += [text[a:b] for a, b in zip(letters, letters[1:], strict=False)]

        n_groups = np.diff(np.searchsorted(common, word_ends, "right"), prepend=0)
        self.sizes = np.concatenate([self.sizes, np.stack([*sizes, n_groups], axis=1)])
        self.whole = np.concatenate([self.whole, whole])
        self.loose = np.concatenate([self.loose, np.array([not w or w[-1].isspace() for w in new], bool)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.searchsorted(cuts, word_ends, "right")])
        self.links = np.concatenate([self.links, first * self.second_size + second])
        self._numbers.update(zip(new, range(len(self._numbers), len(self.groups)), strict=True))

    def links_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs linked in the words of these numbers, and how many each word has."""
        counts = self.starts[numbers + 1] - self.starts[numbers]
        shift = np.repeat(self.starts[numbers] - _cumulated(counts)[:-1], counts)
        return self.links[shift + np.arange(len(shift))], counts


def postings(pairs: np.ndarray, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bitmaps of a block: distinct pairs, their numbers of documents, words, and where each pair's words end.

    ``pairs``, ``places`` and ``counts`` say how often a pair is linked in the document at a
    place. A word covers 16 documents in one plane; plane k holds those whose count has bit k.
    It is a 32-bit integer: 11 bits for its position, 5 for its plane, 16 for the documents.
    Words without documents are left out.
    """
    keys = []
    for plane in range(int(counts.max(initial=0)).bit_length()):
        held = np.flatnonzero(counts >> plane & 1)
        keys.append(pairs[held] << 20 | (places[held] >> 4) << 9 | plane << 4 | places[held] & 15)
    keys = np.sort(np.concatenate([np.zeros(0, np.int64), *keys]))

    def firsts(values: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))

    def merged(bits: np.ndarray, starts: np.ndarray, how: np.ufunc = np.bitwise_or) -> np.ndarray:
        return how.reduceat(bits, starts) if len(starts) else bits

    word = firsts(keys >> 4)
    bits, heads = merged(1 << (keys & 15), word), keys[word] >> 4
    place = firsts(heads >> 5)
    present, owners = merged(bits, place), heads[place] >> 16
    documents = merged(np.bitwise_count(present).astype(np.int64), firsts(owners), np.add)
    pair = firsts(heads >> 16)
    return heads[pair] >> 16, documents, ((heads & 0xFFFF) << 16 | bits).astype("<u4"), np.append(pair[1:], len(heads))[: len(pair)]


_LOADED: dict[tuple[str, str], WordAlignments] = {}


def _aligner(first: str, second: str) -> WordAlignments:
    if (first, second) not in _LOADED:
        _LOADED[first, second] = WordAlignments(ByteLevelIds(first), PieceIds(second))
    return _LOADED[first, second]


def align(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Documents with their aligned tokens, and the postings of all pairs of linked tokens.

    ``first`` is the file of a byte-level tokenizer, which gets each text with a space before
    it, ``second`` that of a piece model, which adds the space itself. A document has its key,
    ``block`` and ``place``, the numbers ``n_a`` and ``n_b`` of its tokens, ``n_groups`` and
    ``n_links``, and ``groups``: ids as ``a1,a2|b1;a3|b2,b3``, a semicolon wherever both
    tokenizers cut. Texts that are null or empty, or that one of the tokenizers does not give
    back unchanged, have no tokens. Repeated rows are documents of their own, null keys are
    kept, other columns are ignored. A long text is read whole, and its size adds to the memory of its task.
    """
    docs = with_small_batches(docs).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    numbers, kind = ("block", "place", "n_a", "n_b", "n_groups", "n_links"), docs.schema["_key"].dataType.simpleString()

    def batches(parts) -> Iterator[pa.RecordBatch]:
        aligner, block, place, held, size = _aligner(first, second), TaskContext.get().partitionId() << 32, 0, [], 0
        schema = None

        def posted() -> pa.RecordBatch:
            pairs, places, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            found, documents, words, ends = postings(pairs, places, counts)
            offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
            columns = {"block": np.full(len(found), block), "a": found // aligner.second_size, "b": found % aligner.second_size, "documents": documents,
                       "words": pa.Array.from_buffers(pa.binary(), len(found), [None, offsets, pa.py_buffer(words)])}
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name]) if f.name in columns else pa.nulls(len(found), f.type) for f in schema], schema=schema)

        for part in small(parts, 200):
            schema = schema or pa.schema([("_key", part.schema.field(0).type), *((n, pa.int64()) for n in numbers), ("groups", pa.string()),
                                          *((n, pa.int64()) for n in ("a", "b", "documents")), ("words", pa.binary())])
            if place + len(part) > BLOCK or size > BLOCK_PAIRS:
                yield posted()
                block, place, held, size = block + 1, 0, [], 0
            aligner.make_room()
            texts = [t or "" for t in part.column(1).to_pylist()]
            aligner.learn_texts(texts)
            words, groups = [], []
            for t in texts:
                found = aligner.numbers(t) if t else np.zeros(0, np.int64)
                words.append(found if aligner.whole[found].all() else found[:0])
                groups.append("".join(map(aligner.groups.__getitem__, words[-1].tolist()))[:-1])
            lengths = np.array([len(x) for x in words], np.int64)
            words = np.concatenate([np.zeros(0, np.int64), *words])
            links, counts = aligner.links_of(words)
            totals = np.diff(_sums(np.column_stack([aligner.sizes[words], counts]))[_cumulated(lengths)], axis=0)
            owners = place + np.repeat(np.repeat(np.arange(len(texts)), lengths), counts)
            pairs, times = np.unique(links << 15 | owners, return_counts=True)
            held.append((pairs >> 15, pairs & BLOCK - 1, times))
            size += len(pairs)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.full(len(texts), block)), pa.array(np.arange(place, place + len(texts))),
                 *(pa.array(totals[:, i]) for i in range(4)), pa.array(groups, pa.string()),
                 *(pa.nulls(len(texts), f.type) for f in list(schema)[-4:])], schema=schema)
            place += len(texts)
        if held:
            yield posted()

    both = saved(docs.mapInArrow(batches, f"_key {kind}, {', '.join(f'{n} long' for n in numbers)}, groups string, "
                                          "a long, b long, documents long, words binary"), "token_links", compression="zstd")
    return (both.filter("place IS NOT NULL").select(F.col("_key").alias(key), *numbers, "groups"),
            both.filter("a IS NOT NULL").select("block", "a", "b", "documents", "words"))


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0)])


def pair_counts(index: DataFrame) -> DataFrame:
    """Each pair of linked tokens (a, b) and its number of ``documents`` in the corpus."""
    return index.groupBy("a", "b").agg(F.sum("documents").alias("documents"))


def with_scores(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to documents that ``align`` returned.

    A link's count is the number of documents in which its pair is linked. ``count_sum`` adds
    up the counts of all links of a document; ``n_best`` is the number of links whose count
    is the highest that the first token has with any second one, ties included.
    """
    counts = saved(pair_counts(index), "pair_counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    scores = counts.join(highest, "a").select("a", "b", F.col("documents").alias("count"), (F.col("documents") == F.col("highest")).cast("long").alias("best"))
    # The number of pairs grows with the corpus, so the scores are never sent to every task.
    scores = scores.hint("merge")

    def scored(parts):
        for table in runs(parts, "block"):
            words = table["words"].combine_chunks()
            words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
            lengths = np.diff(np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]) // 4
            start = np.frombuffer(words.buffers()[1], np.int32)[words.offset] // 4
            words = np.frombuffer(words.buffers()[2], "<u4")[start : start + lengths.sum()].astype(np.int64)
            sums = np.zeros((2, BLOCK))
            weights = [np.repeat(table[c].to_numpy(), lengths) << (words >> 16 & 31) for c in ("best", "count")]
            for bit in range(16):
                held = np.flatnonzero(words >> bit & 1)
                place = (words[held] >> 21 << 4) + bit
                for total, weight in zip(sums, weights, strict=True):
                    total += np.bincount(place, weight[held], BLOCK)
            named = np.flatnonzero(sums[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(named), table["block"][0].as_py())), pa.array(named), *(pa.array(x[named].astype(np.int64)) for x in sums)],
                names=["block", "place", "n_best", "count_sum"])

    found = (index.join(scores, ["a", "b"]).select("block", "words", "count", "best").repartition("block").sortWithinPartitions("block")
             .mapInArrow(scored, "block long, place long, n_best long, count_sum long"))
    return documents.join(found, ["block", "place"], "left").fillna(0, ["n_best", "count_sum"])
