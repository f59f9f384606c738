"""Blocked global orderings equal a plain single-partition computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from price_warehouse.operators.ordinals import numbered_in_order, running_aggregate


def _rows(n=300, seed=5):
    rng = random.Random(seed)
    return [(i * 3 + rng.randint(0, 2), rng.randint(0, 9), rng.randint(0, 4), rng.choice(["p", "q"]),
             rng.randint(-50, 50)) for i in range(n)]


def test_nested_numbering_matches_a_global_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "pos long, a int, b int, part string, v int")
    got = numbered_in_order(df, ["a", "b", "pos"], "n", levels=2)
    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2], r[0])))}
    assert {r.pos: r.n for r in got.collect()} == expected


def test_numbering_restarts_per_partition(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "pos long, a int, b int, part string, v int")
    got = {r.pos: r.n for r in numbered_in_order(df, ["a", "pos"], "n", partition_cols=["part"]).collect()}
    for part in "pq":
        mine = sorted((r for r in rows if r[3] == part), key=lambda r: (r[1], r[0]))
        assert all(got[r[0]] == i + 1 for i, r in enumerate(mine))


def test_running_sum_and_max_across_many_blocks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "pos long, a int, b int, part string, v int")
    ordered = sorted(rows)
    sums = running_aggregate(df, "pos", F.col("v"), "s", how="sum", block_size=7)
    prior_max = running_aggregate(df, "pos", F.col("v"), "m", how="max", block_size=5, inclusive=False)
    total, best, want_sum, want_max = 0, None, {}, {}
    for r in ordered:
        want_max[r[0]] = best
        total += r[4]
        best = r[4] if best is None else max(best, r[4])
        want_sum[r[0]] = total
    assert {r.pos: r.s for r in sums.collect()} == want_sum
    assert {r.pos: r.m for r in prior_max.collect()} == want_max
