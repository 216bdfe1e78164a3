"""Repeated passages and benchmark passages equal those found word by word."""

from __future__ import annotations

import random

import pytest
from plain_words import ALPHANUMERIC, words_of

from shoplens.llm import decontamination, substrings
from shoplens.llm.decontamination import remove_items
from shoplens.llm.substrings import levels, remove_repeats


def texts_with_shared_passages(rng, passages):
    word = lambda: f"{rng.choice(['a', 'B', 'é', '9'])}{rng.randrange(400)}{rng.choice(['', '.', ',', '!'])}"
    out = [None, "", "  ", "one", " ".join(["same"] * 90), " ".join(["same"] * 70)]
    for _ in range(60):
        parts = [word() for _ in range(rng.randrange(0, 80))]
        for passage in rng.sample(passages, rng.randrange(0, 3)):
            at, cut = rng.randrange(len(parts) + 1), rng.randrange(0, 12)
            parts[at:at] = passage[cut:]
        out.append(rng.choice([" ", "  ", "\n", "\t "]).join(parts))
    return out + out[-5:]


@pytest.mark.parametrize("size", [3, 20, 50, 70])
def test_removed_words_are_those_of_windows_seen_before(documents, size):
    rng = random.Random(size)
    passages = [[f"p{rng.randrange(10**5)}" for _ in range(size + rng.randrange(0, 25))] for _ in range(8)]
    rows = list(enumerate(texts_with_shared_passages(rng, passages)))
    first, expected = {}, {}
    for doc, text in rows:
        words = words_of(text, lower=False)
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        gone = {i + j for i, w in enumerate(windows) if first.get(w, doc) < doc for j in range(size)}
        for window in windows:
            first.setdefault(window, doc)
        expected[doc] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    out = remove_repeats(documents(rows), size)
    assert out.columns.count("n_words") == 1 and "source" in out.columns
    found = {r.doc_id: r for r in out.collect()}
    assert {d: (r.n_words, r.n_removed, words_of(r.text, lower=False)) for d, r in found.items()} == expected
    assert all(found[d].text == text for d, text in rows if not expected[d][1])
    assert levels(50) == [25, 50] and levels(3) == [3]


def test_repeats_leave_rows_without_id_and_copies_of_a_row(documents):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(None, passage), (None, passage), (3, passage), (3, passage), (8, passage)]
    removed = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(documents(rows), 10).collect())
    assert removed == [(0, 0), (0, 0), (3, 0), (3, 0), (8, 12)]
    assert remove_repeats(documents([]), 10).count() == 0


def test_a_line_repeated_in_a_text_has_one_row_with_all_its_places(documents):
    line = [f"w{i}" for i in range(7)]
    docs = documents([(1, " ".join(line * 30)), (2, " ".join(["own", *line * 20]))])
    rows = substrings._windows(docs, 20, 20, narrowed=False).collect()
    assert len({(r.doc_id, r.code) for r in rows}) == len(rows) == 7 + 8
    places = {doc: sorted(at for r in rows if r.doc_id == doc for at in r[substrings.PLACES]) for doc in (1, 2)}
    assert places == {1: list(range(191)), 2: list(range(122))}
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs, 20).collect()} == {1: 0, 2: 140}


@pytest.mark.parametrize("automaton_words", [100_000, 60])
def test_benchmark_passages_equal_those_found_word_by_word(spark, documents, monkeypatch, automaton_words):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", automaton_words)
    rng = random.Random(5)
    passages = [[f"q{rng.randrange(40)}" for _ in range(rng.choice([1, 2, 3, 9, 10, 11, 30]))] for _ in range(14)]
    items = [(i, " ".join(p).upper()) for i, p in enumerate(passages)] + [(50, None), (51, "?!"), (7, "q1 Q2 q3 q4")]
    rows = list(enumerate(texts_with_shared_passages(rng, [p * 2 for p in passages])))
    windows = {}
    for item, text in items:
        words = words_of(text, ALPHANUMERIC)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    out = remove_items(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    for row in out.collect():
        text = rows[row.doc_id][1]
        words, hit, seen = words_of(text, ALPHANUMERIC), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    seen |= ids
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(seen)), text
        assert words_of(row.text, ALPHANUMERIC) == [w for i, w in enumerate(words) if i not in hit]
        assert hit or row.text == text


def test_no_items_and_coverage_limit(spark, documents):
    items = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    rows = [(1, "a b c d"), (2, "a b c d and more words of its own"), (None, None)]
    assert remove_items(documents(rows), items.limit(0)).where("n_hit > 0").count() == 0
    kept = remove_items(documents(rows), items, max_coverage=0.5).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, None), (2, "and more words of its own")]
