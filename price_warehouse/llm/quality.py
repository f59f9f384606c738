"""Judge documents by rules that vote, weighted by how reliable each proves to be.

Every rule calls a document good (1) or bad (-1) or abstains (0). No rule is trusted as
such: expectation-maximisation over all votes estimates how often each rule gives each
answer on good and on bad documents, and from that the probability that a document with
these votes is good. Only the distinct combinations of votes and their counts reach the
driver, at most three to the power of the number of rules.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_warehouse.llm.batches import text_apart, with_mapped
from price_warehouse.llm.storage import saved

WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_loud_words", "n_plain_words")

#: Each rule's vote, from the counts of a text. The bounds leave a gap in which a rule abstains.
RULES = {
    "length": "CASE WHEN n_words < 10 THEN -1 WHEN n_words >= 50 THEN 1 ELSE 0 END",
    "symbols": "CASE WHEN n_symbols > 0.15 * n_words THEN -1 WHEN n_symbols <= 0.05 * n_words THEN 1 ELSE 0 END",
    "repeats": "CASE WHEN n_repeat_words > 0.2 * n_words THEN -1 WHEN n_repeat_words <= 0.1 * n_words THEN 1 ELSE 0 END",
    "lines": "CASE WHEN n_dup_lines > 0.3 * n_lines THEN -1 WHEN n_dup_lines <= 0.1 * n_lines THEN 1 ELSE 0 END",
    "loud": "CASE WHEN n_loud_words > 0.3 * n_words THEN -1 WHEN n_loud_words <= 0.1 * n_words THEN 1 ELSE 0 END",
    "plain": "CASE WHEN n_plain_words < 0.6 * n_words THEN -1 WHEN n_plain_words >= 0.8 * n_words THEN 1 ELSE 0 END",
    "word_length": "CASE WHEN word_chars > 15 * n_words OR word_chars < 2 * n_words THEN -1 "
                   "WHEN word_chars BETWEEN 3 * n_words AND 12 * n_words THEN 1 ELSE 0 END",
}
#: A document that fails one of these is out, whatever the votes say.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_SYMBOLS = re.compile(r"[#*$%&|<>]")
#: Words of letters or digits with at most one mark after them.
_PLAIN = re.compile(r"(?<![^\s])\w+[^\w\s]?(?![^\s])")


def repeated_words(words: list, size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur twice or more, the first time included."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + size - max(start, end)
            end = start + size
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text; words are separated by ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (len(words), len(b"".join(words).decode()), len(_SYMBOLS.findall(text or "")), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), sum(w.isupper() and len(w) > 2 for w in words),
            len(_PLAIN.findall(text or "")))


def vote_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document is good, for each distinct row of votes and its count.

    The first guess takes a document for good unless some rule calls it bad, so "good" stays
    the side without complaints. A rule that abstains says nothing about the document. One
    added document for each answer keeps every probability above zero.
    """
    answers = np.stack([votes == x for x in (-1, 1)], axis=2).astype(float)
    good = np.where((votes < 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        scores = []
        for share in (good, 1 - good):
            weight = share * counts
            given = np.einsum("n,nra->ra", weight, answers) + 1
            given /= given.sum(1, keepdims=True)
            scores.append(np.log(weight.sum() + 1) + np.einsum("nra,ra->n", answers, np.log(given)))
        now = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -500, 500)))
        if np.abs(now - good).max(initial=0) < 1e-9:
            return now
        good = now
    return good


def _fitted(spark: SparkSession, votes: DataFrame) -> DataFrame:
    """For each combination in the column ``_votes``, the probability ``_good``: a table bounded by the number of rules."""
    seen = votes.groupBy("_votes").count().collect()
    table = np.array([r["_votes"] for r in seen]).reshape(len(seen), len(seen[0]["_votes"]) if seen else 0)
    good = vote_model(table, np.array([r["count"] for r in seen], float))
    return F.broadcast(spark.createDataFrame([(r["_votes"], float(p)) for r, p in zip(seen, good, strict=True)], "_votes array<int>, _good double"))


def _counted(docs: DataFrame, text: str, rules: dict[str, str]) -> tuple[DataFrame, str]:
    """Add ``_counts`` and ``_votes``; also the base check, all in terms of ``_counts``."""
    def on_counts(expression: str) -> str:
        return re.sub(rf"\b({'|'.join(COUNTS)})\b", lambda name: f"_counts[{COUNTS.index(name[0])}]", expression)

    docs = with_mapped(docs, "_counts", "array<bigint>", pa.list_(pa.int64()), text_counts, text)
    return docs.withColumn("_votes", F.expr(f"array({', '.join(map(on_counts, rules.values()))})")), on_counts(BASE_FAILED)


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: dict[str, str] = RULES) -> DataFrame:
    """Each row's key, its counts, ``good`` (a probability), ``base_failed`` and ``kept``.

    A row is kept when it passes the base checks and is more likely good than bad. A null
    text has no words and fails. Repeated rows and null keys are kept apart; other columns
    are ignored.
    """
    counted, failed = _counted(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text", rules)
    counted = saved(counted.select("_key", "_counts", "_votes"), "quality_votes")
    return (counted.join(_fitted(docs.sparkSession, counted), "_votes").withColumn("base_failed", F.expr(failed))
            .select(F.col("_key").alias(key), *(F.col("_counts")[i].alias(c) for i, c in enumerate(COUNTS)),
                    F.col("_good").alias("good"), "base_failed",
                    (~F.col("base_failed") & (F.col("_good") >= 0.5)).alias("kept")))


def keep_good(docs: DataFrame, text: str = "text", rules: dict[str, str] = RULES) -> DataFrame:
    """The rows that ``judge`` keeps, with all their columns.

    Texts are counted again once the votes are weighed, so that none is shuffled or stored.
    Null, empty and very short texts go; repeated rows are judged alike, and an empty table
    stays empty. Long texts are counted whole.
    """
    apart, together = text_apart(docs, text)
    counted, failed = _counted(apart, "_text", rules)
    votes, _ = _counted(apart.select("_text"), "_text", rules)
    return together(counted.join(_fitted(docs.sparkSession, votes), "_votes").filter(f"_good >= 0.5 AND NOT ({failed})"))
