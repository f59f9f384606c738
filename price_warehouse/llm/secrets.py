"""Find credentials in texts with one automaton for all rules.

The automaton reads each text once, from its last byte to its first, and so stops at
every byte where a match of some rule begins. From the leftmost such byte the rule's own
automaton then finds the longest match, and matches that overlap an earlier one of the
same rule are passed over.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from operator import length_hint

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_warehouse.llm.automaton import compiled
from price_warehouse.llm.batches import small, text_apart, with_mapped, with_small_batches


@dataclass(frozen=True)
class Rule:
    """``find`` says what a match is; a match that ``keep`` does not fit whole is dropped.

    ``begin`` is a short pattern that fits the beginning of every match, for long ones.
    """

    kind: str
    find: str
    keep: str | None = None
    begin: str | None = None


def either_case(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(either_case, ("password", "passwd", "secret", "token", "api_?key")))
_ASSIGNED = f"({_NAMES})[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]"

_KEY_HEADER = "-----BEGIN [A-Z ]*PRIVATE KEY-----"
# Line ends may be written as \n in quoted text, and lines may be quoted or indented.
_KEY_BREAK = "([ \t\r\n\"',>]|\\\\[rn])"
_KEY_FIELD = "(Proc-Type|DEK-Info): *([A-Za-z0-9,]+-?)+"
# Up to the END line, or over the lines of a key that is cut off before it.
_KEY_REST = (f"([A-Za-z0-9+/=]|{_KEY_BREAK}|{_KEY_FIELD})*-----END [A-Z ]*PRIVATE KEY-----"
             f"|({_KEY_BREAK}+{_KEY_FIELD})*({_KEY_BREAK}+[A-Za-z0-9+/]{{16,}}=*)+")

RULES = (
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    # A shorter run has no match at all, and a longer one is a single match.
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", f"{_KEY_HEADER}({_KEY_REST})?", begin=_KEY_HEADER),
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]+", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_claims", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


@lru_cache(maxsize=8)
def _scanner(rules: tuple[Rule, ...]):
    return (compiled([r.begin or r.find for r in rules], anywhere=True, backward=True),
            [compiled([r.find]) for r in rules], [r.keep and compiled([r.keep]) for r in rules])


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start and then by the order of the rules."""
    data = (text or "").encode()
    begins, finders, keepers = _scanner(rules)
    rows, first_final, state, hits = begins.rows, begins.first_final, 0, []
    places = reversed(data)
    for byte in places:
        state = rows[state][byte]
        if state >= first_final:
            hits.append((length_hint(places), state))
    done, spans = [0] * len(rules), []
    for start, state in reversed(hits):
        for rule in begins.found[state]:
            if start >= done[rule]:
                done[rule] = end = finders[rule].longest(data, start)
                if keepers[rule] is None or keepers[rule].longest(data, start, end) == end:
                    spans.append((start, end, rule))
    if len(data) != len(text or ""):
        spans = [(len(data[:a].decode()), len(data[:b].decode()), rule) for a, b, rule in spans]
    return [(a, b, rules[rule].kind) for a, b, rule in spans]


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row's key and ``secrets``, an array of (start, end, kind); a null or clean text has none.

    Repeated rows and null keys are kept; other columns are ignored.
    """
    docs = with_small_batches(docs).select(F.col(key), F.col(text).alias("_text"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def batches(parts):
        for part in small(parts):
            found = [[dict(zip(("start", "end", "kind"), x, strict=True)) for x in find_secrets(t, rules)]
                     for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, spans)], names=[key, "secrets"])

    return docs.mapInArrow(batches, f"`{key}` {docs.schema[key].dataType.simpleString()}, "
                                    "secrets array<struct<start: bigint, end: bigint, kind: string>>")


def redact(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping ones are replaced together.

    All rows and columns stay, repeated rows too; null texts stay null. Long texts are read whole.
    """
    apart, together = text_apart(docs, text)
    return together(with_mapped(apart, "_text", "string", pa.string(), lambda t: _redacted(t, rules, mark), "_text"))


def _redacted(text: str | None, rules: tuple[Rule, ...], mark: str) -> str | None:
    if text is None:
        return None
    parts, done = [], 0
    for start, end, _ in find_secrets(text, rules):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])
