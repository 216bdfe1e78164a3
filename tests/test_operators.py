"""Operators on small hand-built rows, checked against brute force or by hand.

Block sizes are set tiny so that every scan crosses many block edges.
"""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from shoplens.operators import ordered, traffic, windows
from shoplens.operators.matching import band_join


def test_interval_counts_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), lo, lo + rnd.randint(-1, 30))
            for lo in (rnd.randint(-50, 400) for _ in range(300))]
    df = spark.createDataFrame(rows, "k string, lo long, hi long")
    got = {(r.k, r.e): r.cnt for r in
           windows.interval_counts(df, ["k"], F.col("lo"), F.col("hi"), block_len=16).collect()}
    want: dict = {}
    for k, lo, hi in rows:
        for e in range(lo, hi + 1):
            want[(k, e)] = want.get((k, e), 0) + 1
    assert got == want


def test_floor_div_is_exact_for_large_and_negative_values(spark):
    values = [0, 1, 4, 5, -1, -5, -6, 2**53 + 1, 2**62 + 3, -(2**62) - 7, 177240960004794200]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: r.q for r in df.select("v", windows.floor_div("v", 5).alias("q")).collect()}
    assert got == {v: v // 5 for v in values}


def test_sliding_counts_window_edges(spark):
    # Times exactly at a window start and end, and a gap longer than the window.
    rows = [(0,), (299,), (300,), (3599,), (3600,), (20000,)]
    df = spark.createDataFrame(rows, "t long")
    got = {int(r.end): r.cnt for r in windows.sliding_counts(df, [], "t", 3600, 300)
           .select(F.unix_seconds("window_end").alias("end"), "cnt").collect()}
    want: dict = {}
    for (t,) in rows:
        first = t // 300 + 1
        for e in range(first, first + 12):
            want[e * 300] = want.get(e * 300, 0) + 1
    assert got == want


def test_sliding_counts_empty_input(spark):
    df = spark.createDataFrame([], "t long")
    assert windows.sliding_counts(df, [], "t", 3600, 300).count() == 0


def test_prior_max_over_many_blocks(spark):
    rnd = random.Random(3)
    rows = [(s * 7 + rnd.randint(0, 3), rnd.randint(0, 1000)) for s in range(500)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = {r.seq: r.m for r in ordered.prior_max(df, "seq", "t", out="m", rows_per_block=23).collect()}
    best, want = None, {}
    for seq, t in sorted(rows):
        want[seq] = best
        best = t if best is None else max(best, t)
    assert got == want


def test_with_previous_over_many_blocks(spark):
    rnd = random.Random(5)
    # One hot key with most rows, plus a few sparse ones.
    rows = [(rnd.choice([1, 1, 1, 1, 2, 3]), s, rnd.randint(0, 9)) for s in range(400)]
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    got = {r.seq: (r.prev1_v, r.prev2_v) for r in
           ordered.with_previous(df, ["k"], ["seq"], ["v"], depth=2, rows_per_block=11).collect()}
    want, last = {}, {}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        hist = last.setdefault(k, [])
        want[seq] = (hist[-1] if hist else None, hist[-2] if len(hist) > 1 else None)
        hist.append(v)
    assert got == want


def test_running_index_over_many_blocks(spark):
    rows = [(s % 3, s * 5) for s in range(300)]
    df = spark.createDataFrame(rows, "k long, o long")
    got = {(r.k, r.o): r.idx for r in ordered.running_index(df, ["k"], "o", rows_per_block=17).collect()}
    want = {}
    for k in range(3):
        for i, (_, o) in enumerate(sorted(r for r in rows if r[0] == k), start=1):
            want[(k, o)] = i
    assert got == want


def test_band_join_pairs_and_antijoin(spark):
    left = spark.createDataFrame([(1, "x", 100), (2, "x", 200), (3, "y", 100)], "ls long, lk string, lt long")
    offsets = [-4, -3, 0, 2, 3, 5, 6]
    right = spark.createDataFrame([(10 + i, "x", 100 + d) for i, d in enumerate(offsets)],
                                  "rs long, rk string, rt long")
    pairs = band_join(left, right, ["lk"], ["rk"], "lt", "rt", -3, 5)
    got = sorted((r.ls, r.rt - r.lt) for r in pairs.collect())
    assert got == [(1, -3), (1, 0), (1, 2), (1, 3), (1, 5)]
    lonely = band_join(left, right, ["lk"], ["rk"], "lt", "rt", -3, 5, how="left_anti")
    assert sorted(r.ls for r in lonely.collect()) == [2, 3]
    plus = band_join(left, right, ["lk"], ["rk"], "lt", "rt", 3, 5)
    assert sorted(r.rt - r.lt for r in plus.collect()) == [3, 5]


def test_one_stray_value_does_not_crowd_the_blocks(spark):
    df = spark.range(100_000).select((F.col("id") + 1_772_409_600).alias("t")).union(spark.sql("select 0L as t"))
    blocks = ordered.plan_blocks(df, "t", rows_per_block=10_000)
    fullest = df.groupBy(blocks.of("t").alias("b")).count().agg(F.max("count")).first()[0]
    assert fullest < 12_000


def test_approximate_hot_items_keep_their_error_bound_with_many_items(spark):
    # Six leaders among more items than a sketch tracks.
    rng = random.Random(8)
    items = [i for i in range(6) for _ in range(6000 - 900 * i)] + [rng.randrange(100, 60_000) for _ in range(120_000)]
    rng.shuffle(items)
    rows = spark.createDataFrame([(i, 1_772_409_600 + rng.randrange(3600)) for i in items], "item_id long, epoch_s long")
    events = rows.withColumn("behavior", F.lit("pv"))
    found = traffic.hot_items_approx(events).collect()
    exact = {(r.window_end, r.item_id): r.cnt for r in traffic.item_view_counts(events).collect()}
    totals, ranked = Counter(), {}
    for (end, _), cnt in exact.items():
        totals[end] += cnt
        ranked.setdefault(end, []).append(cnt)
    for row in found:
        n, true = totals[row.window_end], exact[row.window_end, row.item_id]
        assert abs(row.cnt - true) <= 0.001 * n
        assert true >= sorted(ranked[row.window_end])[-5] - 0.002 * n
    assert Counter(r.window_end for r in found) == dict.fromkeys(totals, 5)
