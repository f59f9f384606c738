"""Allow or block web addresses by a list of rules, and by what their words tell.

An address that no rule covers is judged by its words. Host names join words without
spaces, so the most likely split into words is searched for (Viterbi over word
frequencies of the pages' own texts). Multinomial naive Bayes then compares how often the
words of host and path occur in the addresses that the rules allow and block.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from price_warehouse.llm.storage import saved

#: Words below this share of all words are left out of the dictionary, which so has at most 1 / SHARE words.
SHARE = 1e-5
#: Steps in which the score of a word is counted, for each unit of its logarithm.
PRECISION = 1 << 20
LONGEST_WORD = 24


def with_address_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty when the address is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumn("host", F.translate(host, upper, lower)).withColumn("path", path)


def matched_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path`` and its verdict; null if none fits.

    A rule is a host, which covers its subdomains, and the beginning of a path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        host, slash, path = text.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def word_shares(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """Share of each word among all words of the pages' texts, for words of at least ``SHARE``."""
    # What follows each tag up to the next one; a "<" that no ">" follows ends the text before it.
    parts = F.transform(F.split(F.concat(F.lit(">"), F.lower(html)), "<"), lambda part: F.when(
        part.rlike(r"^(script|style)\b"), "").otherwise(F.regexp_extract(part, "(?s)^[^>]*+>(.*)", 1)))
    words = (pages.select(F.explode(F.split(F.array_join(parts, " "), "[^a-z]+")).alias("word"))
             .filter(f"length(word) BETWEEN 1 AND {LONGEST_WORD}").groupBy("word").count())
    words = saved(words, "page_words")
    total = words.agg(F.sum("count")).first()[0] or 0
    return {r["word"]: r["count"] / total for r in words.filter(F.col("count") >= SHARE * total).collect()}


class Segmenter:
    """Splits joined words; unknown words are likely in proportion to ten to the power of minus their length."""

    def __init__(self, shares: dict[str, float]):
        self._logs = {word: math.log(share) for word, share in shares.items()}
        self._unknown = math.log(SHARE)
        self._seen: dict[str, tuple[str, ...]] = {}

    def split(self, name: str) -> tuple[str, ...]:
        if name not in self._seen:
            if len(self._seen) > 100_000:
                self._seen = {}
            self._seen[name] = self._split(name)
        return self._seen[name]

    def _split(self, name: str) -> tuple[str, ...]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(max((best[start][0] + self._logs.get(name[start:end], self._unknown - 2.3 * (end - start)), start)
                            for start in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host and of the path, marked by where they stand; numbers in a path count alike."""
        names = [f"host {w}" for part in re.findall(r"[^.\-_]+", host) for w in self.split(part)]
        parts = re.findall(r"[^/.\-_]+", path.lower())
        return names + ["path 0" if part.isdigit() else f"path {w}"
                        for part in parts for w in ([part] if part.isdigit() else self.split(part))]


def _with_words(addresses: DataFrame, segmenter: Segmenter) -> DataFrame:
    """One row for each word of each address; an address without words keeps a row of its own."""
    @F.pandas_udf("array<string>")
    def words(host, path):
        return host.combine(path, segmenter.tokens)

    return addresses.withColumn("word", F.explode_outer(words("host", "path")))


def classify(labelled: DataFrame, addresses: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Add ``guess``, allow or block, to ``addresses`` as learned from the ``verdict`` of ``labelled``.

    Both have ``host`` and ``path``. All labelled rows are counted, word by word; with none at
    all, or with equal scores, an address is allowed.
    """
    blocked = F.col("verdict") == "block"
    classes = labelled.groupBy("host", "path").agg(F.count_if(blocked).alias("blocked"), F.count_if(~blocked).alias("allowed"))
    classes = saved(classes, "labelled_addresses")
    counts = (_with_words(classes, segmenter).filter("word IS NOT NULL")
              .groupBy("word").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")))
    counts = saved(counts, "address_words")

    def sums(rows: DataFrame) -> tuple[int, int, int]:
        return tuple(n or 0 for n in rows.agg(F.sum("blocked"), F.sum("allowed"), F.count("*")).first())

    (blocked_rows, allowed_rows, _), (blocked_words, allowed_words, different) = sums(classes), sums(counts)
    prior = math.log((blocked_rows + 1) / (allowed_rows + 1))
    unseen = math.log((allowed_words + different + 1) / (blocked_words + different + 1))

    def whole(score: Column) -> Column:  # sums of whole numbers don't depend on their order
        return F.round(score * PRECISION).cast("long")

    weights = counts.select("word", whole(F.log((F.col("blocked") + 1) / (F.col("allowed") + 1)) + unseen).alias("weight"))
    weight = F.when(F.col("word").isNull(), 0).otherwise(F.coalesce("weight", whole(F.lit(unseen))))
    scores = (_with_words(addresses.select("host", "path").distinct(), segmenter).join(weights, "word", "left")
              .groupBy("host", "path").agg((F.sum(weight) + whole(F.lit(prior))).alias("_score")))
    return (addresses.join(scores, ["host", "path"], "left").withColumn("guess", F.when(F.col("_score") > 0, "block").otherwise("allow"))
            .select(*addresses.columns, "guess"))


def judge(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Each page's key, ``host``, ``path``, the ``rule`` that decides (else null) and the ``verdict``.

    Null addresses have an empty host and path and are judged as such; repeated rows and null
    keys are kept; other columns are ignored.
    """
    rule, verdict = matched_rule(rules)
    parts = (with_address_parts(pages.select(F.col(key).alias("_key"), F.col(url).alias("_url")), "_url")
             .select("_key", "host", "path", rule.alias("rule"), verdict.alias("verdict")))
    known, open_ = parts.filter("verdict IS NOT NULL"), parts.filter("verdict IS NULL")
    guessed = classify(known, open_, Segmenter(word_shares(pages, html))).withColumn("verdict", F.col("guess")).drop("guess")
    return known.union(guessed).withColumnRenamed("_key", key)
