"""The pruned search gives what scoring every document gives."""

from __future__ import annotations

import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from plain_words import ALPHANUMERIC, words_of

from shoplens.llm import search


def brute(rows, query, k):
    docs = [(doc, words_of(text, ALPHANUMERIC)) for doc, text in rows if doc is not None]
    docs = [(doc, words) for doc, words in docs if words]
    mean = sum(len(w) for _, w in docs) / max(1, len(docs))
    frequency = Counter(t for _, words in docs for t in set(words))
    found = []
    for doc, words in docs:
        counts, score = Counter(words), 0.0
        for term, repeats in Counter(words_of(query, ALPHANUMERIC)).items():
            if counts[term]:
                n = frequency[term]
                scale = search.K1 * (1 - search.B + search.B * len(words) / mean)
                score += (repeats * math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
                          * counts[term] * (search.K1 + 1) / (counts[term] + scale))
        if score:
            found.append((-round(score, 6), doc))
    return [(doc, -score) for score, doc in sorted(found)[:k]]


@pytest.mark.parametrize("shard_words", [10**6, 400])
def test_best_documents_equal_those_of_scoring_all(spark, documents, monkeypatch, shard_words):
    monkeypatch.setattr(search, "SHARD_WORDS", shard_words)
    rng = random.Random(3)
    text = lambda n: " ".join(f"t{int(rng.paretovariate(0.6)) % 500}" for _ in range(n))
    rows = [(i, text(rng.choice([0, 1, 4, 30, 90]))) for i in range(300)]
    rows += [(1000 + i, rows[20][1]) for i in range(12)] + [(2000, None), (None, text(20))]
    queries = [(1, text(3)), (2, text(60)), (3, ""), (4, None), (5, "nowhere"), (6, rows[20][1]), (7, "t1 t1 T1")]
    asked = spark.createDataFrame(queries, "query_id long, text string")
    found = {}
    for row in search.search(documents(rows), asked, k=8).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.doc_id, pytest.approx(row.score, abs=2e-6)))
    assert {q: brute(rows, t, 8) for q, t in queries if brute(rows, t, 8)} == found


@pytest.mark.parametrize("k", [1, 5])
def test_scores_equal_when_rounded_are_ties(spark, documents, k):
    rows = [(i, "t1 " + "f " * (3000 + (i * 7 + 3) % 5)) for i in range(200)]
    found = search.search(documents(rows), spark.createDataFrame([(1, "t1")], "query_id long, text string"), k=k)
    want = brute(rows, "t1", k)
    assert [r.doc_id for r in found.orderBy("rank").collect()] == [doc for doc, _ in want]


def test_an_empty_corpus_has_no_matches(spark, documents):
    asked = spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert search.search(documents([]), asked).count() == 0


@pytest.mark.parametrize("postings", [1, 1 << 18])
def test_a_shard_scores_many_queries_at_once(monkeypatch, postings):
    n, k, calls = 300, 3, []
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 4, (40, n)) * (rng.random((40, n)) < np.linspace(0.01, 0.5, 40)[:, None])
    counts[:, 0] += 1
    terms, docs = np.nonzero(counts)
    shard = search.Shard(np.arange(n), counts.sum(axis=0), np.arange(40, dtype=np.uint64),
                         np.searchsorted(terms, np.arange(41)), docs.astype(np.int32), counts[terms, docs])
    weights = rng.random((200, 40))
    queries = (np.arange(200), np.arange(201) * 40, shard.terms, np.tile(np.arange(40), 200), weights.ravel())
    monkeypatch.setattr(search, "POSTINGS", postings)
    best = search.Shard.best
    monkeypatch.setattr(search.Shard, "best", lambda *given: calls.append(1) or best(*given))
    run = search._searcher(SimpleNamespace(value=queries), SimpleNamespace(value=np.zeros((200, k))), 20.0)
    found = pa.Table.from_batches(run([pa.RecordBatch.from_pydict({"shard": [search.pickle.dumps(shard)]})]))
    scale = search.K1 * (1 - search.B + search.B * counts.sum(axis=0) / 20)
    scores = np.round(weights @ (counts * (search.K1 + 1) / (counts + scale)), search.DIGITS)
    assert found["doc_id"].to_numpy().reshape(200, k).tolist() == np.argsort(-scores, axis=1, kind="stable")[:, :k].tolist()
    assert len(calls) == 1


def test_single_precision_only_sorts_out_what_cannot_be_among_the_best():
    n, k, weight = 60, 3, 1000.0
    lengths = 10**8 + 10 * np.random.default_rng(2).permutation(n)  # impacts differ beyond single precision
    shard = search.Shard(np.arange(n), lengths, np.arange(1, dtype=np.uint64), np.array([0, n]),
                         np.arange(n, dtype=np.int32), np.ones(n, np.int32))
    shard.ready(1e8)
    assert shard.rough.dtype == np.float32 and len(np.unique(shard.rough)) < n
    scores = np.round(weight * (search.K1 + 1) / (1 + search.K1 * (1 - search.B + search.B * lengths / 1e8)), search.DIGITS)
    order = np.argsort(-scores)
    known = np.array([0, scores[order[1]], 1e6])  # nothing, the second best score, and more than any document has
    query, rank, docs, found = shard.best(np.arange(3), np.zeros(3, int), np.full(3, weight), known, k)
    assert (query.tolist(), rank.tolist()) == ([0, 0, 0, 1, 1], [0, 1, 2, 0, 1])
    assert docs.tolist() == [*order[:3], *order[:2]] and found.tolist() == scores[docs].tolist()
    assert not len(shard.best(np.arange(1), np.zeros(1, int), np.full(1, weight), known[2:], k)[0])


def test_rows_of_the_same_query_add_up(spark, documents):
    rows = [(i, "a " * (i % 4) + "b " * (i % 3) + f"c{i}") for i in range(30)]
    asked = spark.createDataFrame([(1, "a b"), (1, "a c7")], "query_id long, text string")
    found = search.search(documents(rows), asked, k=5).orderBy("rank").collect()
    assert [(r.doc_id, pytest.approx(r.score, abs=2e-6)) for r in found] == brute(rows, "a b a c7", 5)
