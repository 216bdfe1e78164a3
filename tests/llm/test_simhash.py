"""SimHash fingerprints and links against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), seed=42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks):
    """The smallest id that each one reaches; ``marks`` has a fingerprint per id."""
    owner = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i, x in marks.items():
            least = min(owner[j] for j, y in marks.items() if (x ^ y).bit_count() <= 3)
            if least < owner[i]:
                owner[i], changed = least, True
    return owner


def random_rows():
    rng = random.Random(5)
    words = [f"W{i}" for i in range(60)] + ["über", "naïve"]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "one two"), (6, "é" * 70_000)]
    for start in range(10, 400, 10):
        text = rng.choices(words, k=rng.choice([4, 40, 400]))
        for i in range(rng.randrange(1, 9)):
            rows.append((start + i, rng.choice([" ", "\n"]).join(text)))
            text[rng.randrange(len(text))] = rng.choice(words)
    return rows + rows[12:14]


def test_components_equal_comparing_all_pairs(documents):
    rows = random_rows()
    found = simhash.link_fingerprints(documents(rows)).collect()
    marks = {i: plain_fingerprint(t) for i, t in rows}
    owner = plain_components(marks)
    assert len(set(owner.values())) < len(set(marks.values())), "some different fingerprints are linked"
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted(
        (i, f"{marks[i]:016x}", owner[i]) for i, _ in rows)


@pytest.mark.parametrize("portion", [7, 20_000])
def test_crowds_of_close_fingerprints(spark, portion):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    marks = {}
    for i in range(500):
        marks[i] = rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7)))
    marks = {i: m for i, m in marks.items() if m not in set(list(marks.values())[:i])}
    rows = [(int(np.uint64(m).view(np.int64)), i) for i, m in marks.items()]
    links = simhash._links(simhash._dealt(simhash._placed(spark.createDataFrame(rows, "mark long, node long")), portion))
    links = [(r.a, r.b) for r in links.distinct().collect()]
    assert all((marks[a] ^ marks[b]).bit_count() <= 3 for a, b in links)
    owner = {i: i for i in marks}
    for _ in range(len(marks)):
        before = dict(owner)
        for a, b in links:
            owner[a] = owner[b] = min(owner[a], owner[b])
        if owner == before:
            break
    assert owner == plain_components(marks)


def test_popcounts_bound_the_distance_from_below():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**64, (2, 1000), dtype=np.uint64)
    counts = [np.stack([(simhash.segment_counts(x) >> np.uint64(s)) & np.uint64(3) for s in range(0, 64, 2)]).astype(int)
              for x in (a, b)]
    assert (counts[0].sum(axis=0) == np.bitwise_count(a)).all()
    assert (abs(counts[0] - counts[1]).sum(axis=0) <= np.bitwise_count(a ^ b)).all()


def test_no_rows_and_rows_without_id(documents, spark):
    assert simhash.link_fingerprints(documents([])).count() == 0
    found = simhash.link_fingerprints(documents([(None, "a b c"), (4, "a b c")])).orderBy(F.col("doc_id").asc_nulls_first())
    assert [(r.doc_id, r.component_id) for r in found.collect()] == [(None, None), (4, 4)]
