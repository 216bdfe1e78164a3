"""The clean behaviour table and what is learned from it, on rows built for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from compare import rows_of_spark

from shoplens.operators import cleaning, recommendations

EVENT = "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long"


def test_events_are_merged_and_others_set_aside(spark):
    # Made up for the test: dirty spellings, repeated deliveries and missing categories.
    rows = [(5, 1, 10, None, " PV ", 100), (3, 1, 10, 7, "pv", 100), (9, 1, 10, 8, "view", 900), (4, 1, 11, None, "buy", 100),
            (6, 1, 10, None, "Fav", 100), (7, 1, 10, 7, None, 100), (8, 2, 10, 6, "\tpv", 100)]
    events = spark.createDataFrame(rows, EVENT)
    clean = cleaning.merge_deliveries(events)
    assert sorted(map(tuple, clean.collect())) == [
        (3, 1, 10, 7, "pv", 100, 2), (4, 1, 11, None, "buy", 100, 1), (6, 1, 10, 8, "fav", 100, 1)]
    assert {(r.seq, r.bad_reason) for r in cleaning.set_aside(events).collect()} == {
        (7, "no behavior"), (8, "unknown behavior"), (9, "unknown behavior")}
    again = cleaning.merge_deliveries(clean.drop("deliveries"))
    assert rows_of_spark(again.drop("deliveries")) == rows_of_spark(clean.drop("deliveries"))


def brute(rows, n, latest, popular):
    by_user = defaultdict(list)
    for seq, user, item, _, _, t in rows:
        by_user[user].append((t, seq, item))
    steps = set()
    for user, at in by_user.items():
        at.sort()
        steps |= {(user, a[2], b[2]) for a, b in zip(at, at[1:]) if a[2] != b[2] and b[0] - a[0] < 1800}
    users = Counter((a, b) for _, a, b in steps)
    out = Counter(a for _, a, _ in steps)
    follows = defaultdict(list)
    for (a, b), c in users.items():
        if c >= 2:
            follows[a].append((-round(c / out[a], 9), b))
    visitors = Counter(item for _, item in {(user, x[2]) for user, at in by_user.items() for x in at})
    top = sorted(visitors, key=lambda i: (-visitors[i], i))[:popular]
    found = {}
    for user, at in by_user.items():
        seen = {item: (t, seq) for t, seq, item in at}
        score = Counter()
        for item in sorted(seen, key=seen.get, reverse=True)[:latest]:
            for weight, b in sorted(follows[item])[:20]:
                score[b] -= weight
        picks = sorted((-round(s, 6), b) for b, s in score.items() if b not in seen)[:n]
        picks = [(b, -s) for s, b in picks]
        picks += [(i, 0.0) for i in top if i not in seen and i not in dict(picks)]
        found[user] = picks[:n]
    return {user: picks for user, picks in found.items() if picks}


def test_recommendations_equal_a_plain_count_of_steps(spark):
    rng = random.Random(5)
    rows = [(i, min(39, int(rng.paretovariate(0.5))), int(rng.paretovariate(0.7)) % 60, None, rng.choice(["pv", None]),
             rng.randrange(40000)) for i in range(1500)]
    rows += [(9000 + i, 77, i, None, "pv", i) for i in range(60)]  # knows every item
    events = spark.createDataFrame(rows, EVENT)
    got = defaultdict(list)
    follows = recommendations.followers(events, least=2)
    for r in recommendations.recommend(recommendations.looks(events), follows, 6, 4, 30).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r.item_id, pytest.approx(r.score, abs=2e-6)))
    want = brute(rows, 6, 4, 30)
    assert 77 not in got and want == got and follows.count() > 100


def test_no_events_no_recommendations(spark):
    events = spark.createDataFrame([], EVENT)
    assert recommendations.recommend(recommendations.looks(events), recommendations.followers(events)).count() == 0
