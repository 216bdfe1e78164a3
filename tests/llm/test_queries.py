"""The ready-made corpus jobs give, for a folder of small tables, what plain Python finds in the same texts."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from plain_words import ALPHANUMERIC, words_of
from test_neardup import groups
from test_passages import texts_with_shared_passages
from test_search import brute
from tokenizers import Tokenizer

from shoplens.llm import queries
from shoplens.llm.tokens import tokenizer_path

ITEMS = [("b", 0, 30), ("a", 20, 50), ("short", 70, 74), ("other", 500, 530)]


@pytest.fixture(scope="module")
def rows():
    """Texts that share passages of up to 80 words, nearly equal ones, and odd ones."""
    rng = random.Random(11)
    passages = [[f"p{i}" for i in range(80)], [f"r{rng.randrange(10**5)}" for _ in range(60)]]
    texts = texts_with_shared_passages(rng, passages)
    base = [f"Near{i}" for i in range(120)]
    texts += [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in (3, 50, 90)]
    texts += [" ".join(passages[0][:18]), "long " * 3000]
    return list(enumerate(texts, start=5))


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.selectExpr("*", "'web' as source", "7 as n_words", "1 as start").repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [(name, " ".join(f"P{i}" for i in range(first, last))) for name, first, last in ITEMS] + [("none", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_document(found, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()}


def sha256(text):
    return hashlib.sha256(text).hexdigest()


def encoded(name, text, end):
    return np.array([*Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_near_duplicates(spark, tables, rows):
    found = by_document(queries.near_duplicates(spark, tables), "n_shingles", "component_id", "kept")
    assert found == groups(rows, 2, 80)
    assert sum(not kept for _, _, kept in found.values()) > 5


def test_encoded_documents(spark, tables, rows):
    expected, start = {}, 0
    for doc, text in rows:
        ids = encoded("byte_bpe_50k.json", text, 2)
        expected[doc] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert by_document(queries.encoded_documents(spark, tables), "start", "n_tokens", "ids_crc32") == expected


def test_packed_documents(spark, tables, rows):
    expected = {}
    for doc, text in rows:
        ids = encoded("word_bpe_49k.json", text, 0)
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            expected[doc, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    packed = queries.packed_documents(spark, tables).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == expected and len(packed) == len(expected)
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) == -(-sum(ends.values()) // 2048)


def test_benchmark_overlap(spark, tables, rows):
    windows = {}
    for name, first, last in ITEMS:
        for i in range(first, max(first + 1, last - 9)):
            windows.setdefault(tuple(f"p{k}".encode() for k in range(i, min(i + 10, last))), set()).add(name)
    expected = {}
    for doc, text in rows:
        words, hit, items = words_of(text, ALPHANUMERIC), set(), set()
        for i in range(len(words)):
            for size in (4, 10):
                if names := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= names
        expected[doc] = (len(words), len(hit), len(items), sha256(",".join(sorted(items)).encode()), bool(hit))
    found = queries.benchmark_overlap(spark, tables)
    assert by_document(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert {n for _, _, n, _, _ in expected.values()} >= {0, 1, 3}


def test_repeated_passages(spark, tables, rows):
    first, expected = {}, {}
    for doc, text in rows:
        words = words_of(text, lower=False)
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, w in enumerate(windows) if first.setdefault(w, doc) < doc for k in range(50)}
        kept = [w for i, w in enumerate(words) if i not in gone]
        expected[doc] = (len(words), len(gone), sha256(b" ".join(kept)))
    assert by_document(queries.repeated_passages(spark, tables), "n_words", "n_removed", "kept_sha256") == expected
    assert sum(n > 0 for _, n, _ in expected.values()) > 5


def test_similar_documents(spark, tables, rows):
    found = {}
    for r in queries.similar_documents(spark, tables).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.doc_id, pytest.approx(r.score, abs=2e-6)))
    expected = {doc: brute(rows, text, 10) for doc, text in rows if doc % 20 == 0}
    assert found == {doc: best for doc, best in expected.items() if best} and len(found) > 2
