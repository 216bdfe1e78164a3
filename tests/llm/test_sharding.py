"""Shards keep to their byte limit and split no further than they must."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shoplens.llm.queries import document_shards
from shoplens.llm.sharding import SHARD, assign_shards, write_shards


@pytest.mark.parametrize("limit", [10**9, 5000, 700, 1])
def test_only_oversized_buckets_are_split(documents, limit):
    rng = random.Random(4)
    rows = [(i, "é" * rng.choice([0, 3, 40, 300])) for i in range(400)] + [(9999, "x" * 20_000), (None, "a"), (None, "b")]
    rows += [(5000, "same row")] * 3 + [(6000, None)]
    found = assign_shards(documents(rows), limit).collect()
    assert Counter(r.doc_id for r in found) == Counter(doc for doc, _ in rows)
    sizes, members = Counter(), {}
    for row in found:
        sizes[row.shard] += row.n_bytes
        members.setdefault(row.shard, set()).add(row.doc_id)
    for shard, size in sizes.items():
        assert size <= limit or len(members[shard]) == 1
    for depth in range(max(map(len, sizes))):
        for prefix in {s[:depth] for s in sizes if len(s) > depth}:
            assert sum(size for s, size in sizes.items() if s.startswith(prefix)) > limit


def plain_directory(sizes, limit, prefix=""):
    """The shards of (hash in binary, doc_id, n_bytes), split on one more bit while they are too large."""
    if sum(n for *_, n in sizes) <= limit or len({code for code, *_ in sizes}) == 1:
        return {doc: prefix for _, doc, _ in sizes}
    halves = [[x for x in sizes if x[0][len(prefix)] == bit] for bit in "01"]
    return {d: s for bit, half in zip("01", halves) if half for d, s in plain_directory(half, limit, prefix + bit).items()}


@pytest.mark.parametrize("limit", [10**6, 3000, 90, 1])
def test_directory_equals_splitting_one_by_one(documents, limit):
    rng = random.Random(8)
    docs = documents([(i, "x" * rng.randrange(200)) for i in range(300)] + [(7777, "y" * 5000), (7777, None)])
    sizes = [(f"{r.code % 2**64:064b}", r.doc_id, r.n) for r in docs.selectExpr(
        "doc_id", "xxhash64(doc_id) as code", "coalesce(octet_length(text), 0) as n").collect()]
    assert {r.doc_id: r.shard for r in assign_shards(docs, limit).collect()} == plain_directory(sizes, limit)


@pytest.mark.parametrize("limit", [800, 10**6])
def test_shards_are_written_whole(spark, documents, tmp_path, limit):
    docs = documents([(i, "text " * i) for i in range(50)] + [(None, "no id"), (60, None)]).selectExpr("*", "'own' as shard")
    shards = assign_shards(docs, limit)
    back = write_shards(docs, shards, str(tmp_path / "shards"))
    assert back.columns == [*docs.columns, SHARD] and {r.shard for r in back.collect()} == {"own"}
    assert Counter((r.doc_id, r[SHARD]) for r in back.collect()) == Counter((r.doc_id, r.shard) for r in shards.collect())
    assert len([p for p in (tmp_path / "shards").iterdir() if p.is_dir()]) == shards.select("shard").distinct().count()
    assert assign_shards(documents([]), 10).count() == 0


def test_documents_come_back_from_their_shards(spark, documents, tmp_path):
    documents([(i, "é" * i) for i in range(30)]).write.parquet(str(tmp_path / "documents.parquet"))
    found = document_shards(spark, str(tmp_path), max_bytes=100)
    assert {r.doc_id: r.n_bytes for r in found.collect()} == {i: 2 * i for i in range(30)}
    assert found.select("shard").distinct().count() > 5
