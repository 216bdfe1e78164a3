"""Hard negatives against scoring every anchor with every row."""

from __future__ import annotations

import math
from itertools import islice

import numpy as np
import pytest

from shoplens.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def plain_negatives(rows, anchors, scale=256, low=30, high=90):
    usable = [(i, [math.floor(scale * float(np.float32(x))) for x in v], lab) for i, v, lab, *_ in rows
              if None not in (i, v, lab) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, lab in usable:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable)
        for p, j, _ in islice((x for x in scored if x[2] == lab and x[1] != i), 5):
            fits = (x for x in scored if x[2] != lab and low * -p <= 100 * -x[0] <= high * -p)
            out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(islice(fits, 10), 1)]
    return sorted(out)


def some_rows(n, width=24, seed=0):
    rng = np.random.default_rng(seed)
    centre = rng.normal(size=width)
    vectors = rng.normal(size=(n, width)) + centre
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[5:9] = vectors[4]  # ties
    return [(i, v.tolist(), int(rng.integers(4)), 1.0) for i, v in enumerate(vectors)]


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_scoring_all(spark):
    rows = some_rows(700)
    rows += [(None, [1.0], 1, 0.0), (701, None, 1, 0.0), (702, [1.0] * 24, None, 0.0), (703, [1.0, None] * 12, 1, 0.0),
             (704, [float("nan")] * 24, 1, 0.0), (705, [float("inf")] * 24, 2, 0.0), (706, [], 2, 0.0), (707, [0.9, 0.4], 2, 0.0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    anchors = table.where("vec_id % 20 = 0 or vec_id > 700")
    got = found(negatives.mine_negatives(table, anchors))
    want = plain_negatives(rows, {i for i, *_ in rows if i is not None and (i % 20 == 0 or i > 700)})
    assert len(want) > 500
    assert got == want


def test_anchors_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 7)
    rows = some_rows(200, seed=4)
    table = spark.createDataFrame(rows, SCHEMA)
    assert found(negatives.mine_negatives(table, table.where("vec_id % 10 = 0"))) == plain_negatives(rows, set(range(0, 200, 10)))


def test_few_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert found(negatives.mine_negatives(empty, empty)) == []
    rows = [(1, [1.0, 0.0], 1, 0.0), (2, [0.5, 0.5], 1, 0.0), (3, [0.25, 0.0], 2, 0.0)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert found(negatives.mine_negatives(table, table.where("vec_id = 1"))) == [(1, 2, 1, 3, 32768, 16384)]


@pytest.mark.parametrize("size", [1, 100, 2**20, 2**40])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(7)
    a, b = (np.floor(rng.normal(size=(n, 9)) * size) for n in (5, 11))
    want = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    want = np.clip(np.array(want, object), negatives.LOWEST, negatives.HIGHEST).astype(np.int64)
    assert (negatives.exact_scores(a, b) == want).all()
