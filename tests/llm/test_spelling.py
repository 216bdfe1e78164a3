"""Spelling variants against comparing each two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(texts, least_length=5, least_count=3):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in Counter(runs).items() if len(w) >= least_length and c >= least_count}
    beside = {w: [v for v in n if near(v, w)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in beside.items()}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(beside[w]), form[w] and n[form[w]]) for w in n}


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("ab", min_size=1, max_size=6), min_size=1))
def test_pairs_of_one_edit(words):
    words = sorted(words)
    found = list(spelling.one_edit_pairs(words))
    assert len(found) == len({frozenset(p) for p in found}), "each pair comes once"
    assert all(len(a) >= len(b) for a, b in found)
    assert {frozenset(p) for p in found} == {frozenset((a, b)) for a in words for b in words if a < b and near(a, b)}


def test_acceptor_shares_endings():
    states, start = spelling.minimal_acceptor(["tap", "taps", "top", "tops"])
    assert len(states) == 5
    assert states[states[start]["t"]]["a"] == states[states[start]["t"]]["o"]


def some_texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abé", k=rng.randrange(4, 9))) for _ in range(60)] + ["station", "stations", "Über", "ÀÉÎÕÜ"]
    for w in list(words):
        i = rng.randrange(len(w))
        words += [w[:i] + w[i + 1:], w[:i] + "b" + w[i:], w[:i] + "ß" + w[i + 1:]]
    weights = [rng.choice([1, 2, 4, 8, 40]) for _ in words]
    texts = [rng.choice(" ,-1×\n").join(rng.choices(words, weights, k=60)) for _ in range(60)]
    return [*texts, None, "", "STATION Station", "z" * 30_000, "z" * 30_000, "z" * 30_000 + " " + "z" * 29_999,
            "z" * 29_999 + " " + "z" * 29_999]


def test_variants_equal_comparing_all_words(documents):
    texts = some_texts()
    found = spelling.group_variants(documents([(i, t) for i, t in enumerate(texts)]).repartition(3)).collect()
    want = plain_variants(texts)
    assert sum(form is not None for _, form, *_ in want) > 20
    assert len(found) == len(want)
    assert {tuple(r) for r in found} == want


def test_chains_end_at_the_root(documents):
    counts = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "bbbbb": 96, "cbbbb": 96}
    found = spelling.group_variants(documents([(1, " ".join(w for w, n in counts.items() for _ in range(n)))])).collect()
    assert {r.word: r.root for r in found} == {w: "bbbbb" if w[0] != "c" else "cbbbb" for w in counts}


def test_no_words(documents):
    assert spelling.group_variants(documents([])).count() == 0
    assert spelling.group_variants(documents([(1, None), (2, "12 three")])).count() == 0
