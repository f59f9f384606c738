"""Find licence notices and licence expressions in texts.

One Aho-Corasick automaton looks for the words of all notices and identifier tags at once.
What follows a tag, such as ``SPDX-License-Identifier: MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``, is an expression: a shunting-yard parser works out how much it
restricts use. ``and`` binds all its licences, so the strictest counts; ``or`` leaves the
choice, so the mildest counts; ``with`` adds an exception to the licence before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.llm.batches import small, with_small_batches

#: Words of each notice, in lower case, and the label that it gives.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "public domain": "public-domain",
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
}
#: Words of the tags that an expression follows.
TAGS = ("spdx license identifier",)
#: How much a licence restricts the use of a text, from 0 (free for all) to 1 (none allowed), by the beginning of its name.
RESTRICTION = {
    "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1, "cc-by": 0.2,
    "mpl": 0.4, "lgpl": 0.4, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7, "cc-by-nc": 0.8, "cc-by-nd": 0.8, "reserved": 1.0,
}
UNKNOWN = 0.5
#: An exception takes this share of a licence's restriction away.
EXCEPTION = 0.5

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_AFTER_TAG = re.compile(r"[: \t]*")
_PART = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
#: Every byte as a word's own or as a space; capital letters become small ones, and bytes above ASCII belong to words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def restriction(name: str) -> float:
    """Restriction of a licence by the longest known beginning of its name."""
    known = [start for start in RESTRICTION if name == start or name.startswith((f"{start}-", f"{start}+"))]
    return RESTRICTION[max(known, key=len)] if known else UNKNOWN


def evaluate(text: str, place: int = 0) -> tuple[set[str], float] | None:
    """Licences of the expression at a place of a lower-case text, and how much they restrict together.

    Reading stops at the end of the line and where the text no longer continues an
    expression. An operator without a right side and a bracket that is not closed are passed
    over. None if there is no licence at all.
    """
    names, values, waiting, expects_name = set(), [], [], True

    def apply() -> None:
        operator, right = waiting.pop(), values.pop()
        values[-1] = {"or": min, "and": max, "with": lambda left, _: left * EXCEPTION}[operator](values[-1], right)

    while part := _PART.match(text, place):
        word, place = part[1].rstrip(".:"), part.end()
        if expects_name:
            if word == ")" or word in _PRECEDENCE:
                break
            if word == "(":
                waiting.append(word)
                continue
            if waiting[-1:] != ["with"]:
                names.add(word)
            values.append(restriction(word))
            expects_name = False
        elif word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif word in _PRECEDENCE:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[word]:
                apply()
            waiting.append(word)
            expects_name = True
        else:
            break
    while expects_name and waiting:
        expects_name = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return (names, values[0]) if values else None


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def phrase_places(words: list[bytes], phrases: tuple[str, ...]) -> Iterator[tuple[int, str]]:
    """Number of the first word and the phrase, for every place where its words stand one after the other."""
    joined = f" {b' '.join(words).decode('latin-1')} "
    counted = number = 0
    for end, phrase in _automaton(phrases).iter(joined):
        last = end - 1
        number += joined.count(" ", counted, last)
        counted = last
        yield number - 1 - phrase.count(" "), phrase


def find_licenses(text: str | None, notices: tuple[tuple[str, str], ...] = tuple(NOTICES.items())) -> dict:
    """``n_words``, ``places`` (word, label) of all notices, and ``labels`` and ``score`` with those of expressions.

    ``score`` is the restriction of the strictest notice or expression, 0 without any.
    """
    data = (text or "").encode()
    words, labels = data.translate(_WORD_BYTES).split(), dict(notices)
    places, found, score, ends = [], set(), 0.0, None
    for word, phrase in phrase_places(words, (*labels, *TAGS)):
        if phrase in labels:
            places.append((word, labels[phrase]))
            found.add(labels[phrase])
            score = max(score, restriction(labels[phrase]))
        else:
            if ends is None:
                ends, plain = [m.end() for m in _WORD.finditer(data)], data.lower().decode("latin-1")
            named = evaluate(plain, _AFTER_TAG.match(plain, ends[word + phrase.count(" ")]).end())
            if named:
                found |= named[0]
                score = max(score, named[1])
    return {"n_words": len(words), "places": places, "labels": sorted(found), "score": score}


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: dict[str, str] = NOTICES) -> DataFrame:
    """Each row's key with ``n_words``, ``places``, ``labels`` and ``score`` as ``find_licenses`` gives them.

    A null or empty text has no words and no places, and a score of 0. Long texts are read
    whole, in time proportional to their length. Repeated rows and null keys are kept; other
    columns are ignored.
    """
    docs = with_small_batches(docs).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    places = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))

    def batches(parts):
        for part in small(parts):
            found = [find_licenses(t, tuple(notices.items())) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([x["n_words"] for x in found], pa.int64()),
                 pa.array([[{"word": w, "label": x} for w, x in f["places"]] for f in found], places),
                 pa.array([x["labels"] for x in found], pa.list_(pa.string())), pa.array([x["score"] for x in found], pa.float64())],
                names=["_key", "n_words", "places", "labels", "score"])

    return docs.mapInArrow(batches, f"_key {docs.schema['_key'].dataType.simpleString()}, n_words long, "
                                    "places array<struct<word: bigint, label: string>>, labels array<string>, score double"
                           ).withColumnRenamed("_key", key)
