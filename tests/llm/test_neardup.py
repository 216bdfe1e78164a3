"""Groups of near duplicates equal those of a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from plain_words import words_of

from shoplens.llm import neardup
from shoplens.llm.components import components
from shoplens.llm.neardup import link_near_duplicates
from shoplens.llm.staging import Staging


def shingles(text, size):
    words = words_of(text)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def groups(rows, size, percent):
    sets = {doc: shingles(text, size) for doc, text in rows}
    owner = {doc: doc for doc in sets}

    def root(x):
        while owner[x] != x:
            x = owner[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                owner[y] = x
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in sets}


def family(rng, base, copies, share):
    out = []
    for _ in range(copies):
        words = list(base)
        for i in rng.sample(range(len(words)), int(len(words) * share)):
            words[i] = f"changed{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(documents, size):
    rng = random.Random(size)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE  two", "x" * 5000, "ß É ñ", "one two three four"]
    texts += [" ".join(word() for _ in range(rng.randrange(5, 120))) for _ in range(60)]
    for share in (0.01, 0.02, 0.04, 0.05, 0.06):
        texts += family(rng, [word() for _ in range(100)], 25, share)
    texts += texts[-30:]  # exact copies
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in link_near_duplicates(documents(rows), shingle=size).collect()}
    assert found == groups(rows, size, 80)


@pytest.mark.parametrize("portion", [4, 5000])
def test_similar_texts_meet_in_a_crowd_that_shares_a_template(documents, monkeypatch, portion):
    monkeypatch.setattr(neardup, "PORTION", portion)
    rng = random.Random(3)
    template = [f"t{i}" for i in range(120)]
    own = [[f"own{i}-{k}" for k in range(rng.randrange(19, 23))] for i in range(300)]
    for i in range(75):
        own[-1 - i][:6] = own[i][:6]
    rows = [(i, " ".join(template + words)) for i, words in enumerate(own)]
    rows += list(enumerate(family(rng, template, 30, 0.05), len(rows)))
    expected = groups(rows, 1, 80)
    assert sum(not kept for _, _, kept in expected.values()) > 40
    found = link_near_duplicates(documents(rows), shingle=1, reach=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected


def test_groups_do_not_depend_on_the_number_of_partitions(spark, documents):
    texts = [" ".join(text) for i in (2, 38, 50, 90, 116, 146, 171, 191) for base in [[f"b{i}-{k}" for k in range(90)]]
             for text in (base + [f"x{i}-{k}" for k in range(11)], base + [f"y{i}-{k}" for k in range(11)])]
    rows = list(enumerate(texts))
    settings = {"spark.sql.shuffle.partitions": "150", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = link_near_duplicates(documents(rows), shingle=1).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups(rows, 1, 80)


def test_rows_without_id_are_kept_and_an_empty_table_gives_none(documents):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f")]
    found = sorted((r.doc_id is None, r.doc_id or 0, r.component_id, r.kept)
                   for r in link_near_duplicates(documents(rows)).collect())
    assert found == [(False, 2, 2, True), (False, 2, 2, True), (False, 4, 2, False), (True, 0, None, True)]
    assert link_near_duplicates(documents([])).count() == 0


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(500, 100 + i) for i in range(40)]
    links = spark.createDataFrame(path + star + [(900, 901), (901, 900)], "a long, b long")
    found = {r.node: r.component for r in components(links, Staging(spark, "test"), "c").collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys([*range(100, 140), 500], 100), 900: 900, 901: 900}
