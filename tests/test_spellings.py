"""Groups of market spellings against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import unicodedata

import pytest

from price_warehouse import catalog as C
from price_warehouse.operators.spellings import resolved_markets


def _plain(text):
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def _close(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _by_pairs(counts):
    markets, group = sorted(counts), {}
    for market in markets:
        plain = tuple(map(_plain, market))
        near = [m for m in group if tuple(map(_plain, m[:2])) == plain[:2] and _close(_plain(m[2]), plain[2])]
        together = {x for m in near for x in group[m]} | {market}
        group.update(dict.fromkeys(together, together))
    return {m: (counts[m], len(group[m]), *min(group[m], key=lambda x: (-counts[x], *(t.encode() for t in x)))) for m in markets}


def _found(rows):
    return {tuple(r)[:3]: tuple(r)[3:] for r in rows.collect()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    # Made-up names: short ones over few letters, so that many are close, with odd spaces, case and accents.
    pick, rows = random.Random(7), []
    for _ in range(250):
        name = "".join(pick.choice("abcdé ") for _ in range(pick.randint(0, 6)))
        name = pick.choice([name, name.upper(), f" {name}\t", unicodedata.normalize("NFD", name)])
        rows += [(pick.choice(["S", "s "]), pick.choice(["D1", "D2", "D3"]), name)] * pick.randint(1, 3)
    found = _found(resolved_markets(spark.createDataFrame(rows, "state string, district string, market string")))
    assert found == _by_pairs({r: rows.count(r) for r in rows})


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_markets_of_the_feed(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    counts = {tuple(r)[:3]: r["count"] for r in C.upsert_prices(spark, data).groupBy("state", "district", "market").count().collect()}
    assert _found(C.market_resolution(spark, data)) == _by_pairs(counts)
