"""Removing passages of benchmark items from training texts.

A generalised suffix automaton of the normalised items (ASCII lower case, words of
letters, digits and non-ASCII characters) reads the words of every text and knows,
at each word, the longest run ending there that also occurs in an item. Runs of at
least ``window`` words are contaminated, as is a whole item that is shorter than that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import count_by_text, covered, map_texts, without_words
from shoplens.llm.words import ALPHANUMERIC, cut_words, window_codes, window_fits

#: Item words in one automaton. Larger sets of items make several, and the texts
#: pass through one after another.
AUTOMATON_WORDS = 100_000
#: Words looked up at once to skip what no item contains.
PROBE_WORDS = 4


class ItemAutomaton:
    """All runs of words of some items, with the items in which each window occurs."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, codes in items:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self._index(items)

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self._next.append(following)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _extend(self, last: int, code: int) -> int:
        """The state of the item's words so far, ``code`` included."""
        known = self._next[last].get(code)
        if known is not None:
            return known if self._length[known] == self._length[last] + 1 else self._split(last, code, known)
        state = self._add(self._length[last] + 1, 0, {})
        at = last
        while at >= 0 and code not in self._next[at]:
            self._next[at][code] = state
            at = self._link[at]
        if at >= 0:
            known = self._next[at][code]
            self._link[state] = known if self._length[known] == self._length[at] + 1 else self._split(at, code, known)
        return state

    def _split(self, at: int, code: int, known: int) -> int:
        """Give the shorter runs of ``known`` that go on from ``at`` a state of their own."""
        half = self._add(self._length[at] + 1, self._link[known], dict(self._next[known]))
        self._link[known] = half
        while at >= 0 and self._next[at].get(code) == known:
            self._next[at][code] = half
            at = self._link[at]
        return half

    def _suffix(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a run ending in ``state``."""
        while self._length[self._link[state]] >= length:
            state = self._link[state]
        return state

    def _index(self, items: list[tuple[str, list[int]]]) -> None:
        self._items: dict[int, set[str]] = {}               # items by state of a window
        short: dict[int, list[tuple[int, str]]] = {}        # whole items below a window, by state
        probes = set()
        self.probe = max(1, min([PROBE_WORDS, self.window, *[len(c) for _, c in items if c]]))
        for item, codes in items:
            state = 0
            for i, code in enumerate(codes, 1):
                state = self._next[state][code]
                if i >= self.window:
                    self._items.setdefault(self._suffix(state, self.window), set()).add(item)
            if 0 < len(codes) < self.window:
                short.setdefault(self._suffix(state, len(codes)), []).append((len(codes), item))
        self._short = {}
        if short:
            for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
                found = short.get(state, []) + self._short.get(self._link[state], [])
                if found:
                    self._short[state] = found

    def spans(self, codes: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Contaminated spans of a sequence of words, which may overlap, with their items."""
        following, link, lengths, window = self._next, self._link, self._length, self.window
        state = length = 0
        for i, code in enumerate(codes, 1):
            while state and code not in following[state]:
                state = link[state]
                length = lengths[state]
            state = following[state].get(code, 0)
            length = length + 1 if state else 0
            if length >= window:
                yield i - length, i, self._items[self._suffix(state, window)]
            for size, item in self._short.get(state, ()):
                if size <= length:
                    yield i - size, i, {item}


def _automata(items: DataFrame, window: int) -> Iterator[tuple[ItemAutomaton, np.ndarray]]:
    """Automata of all items, each with the sorted codes of the probes that its items contain."""
    group: list[tuple[str, list[int]]] = []
    probed: list[pa.Array] = []
    size = 0

    def build() -> tuple[ItemAutomaton, np.ndarray]:
        automaton = ItemAutomaton(group, window)
        words = cut_words(pa.array(probed, pa.string()), ALPHANUMERIC)
        codes = window_codes(words, automaton.probe)
        return automaton, np.unique(codes[window_fits(words, automaton.probe)])

    for item, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        codes = cut_words(pa.array([text], pa.string()), ALPHANUMERIC).codes.tolist()
        if codes:
            group.append((item, codes))
            probed.append(text)
            size += len(codes)
        if size >= AUTOMATON_WORDS:
            yield build()
            group, probed, size = [], [], 0
    if group:
        yield build()


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 1.0) -> DataFrame:
    """``docs`` with the passages of ``items`` (item_id, text) cut out of ``text``.

    Adds n_words, n_hit (words within a passage) and items (distinct ids, as text, of
    the items with a passage in the text). Texts without a passage stay as they are; a
    null text has no words and stays null. Documents of which more than the share
    ``max_coverage`` is hit are left out. Items without words match nothing; without
    any item all texts stay. Rows are judged one by one, so doc_id may be null or
    repeated. A null item_id is given as ''.
    """
    context = docs.sparkSession.sparkContext
    automata = [context.broadcast(a) for a in _automata(items, window)] or [None]
    marked = docs
    for k, automaton in enumerate(automata):
        marked = _mark(marked, automaton, first=k == 0, last=k == len(automata) - 1)
    if max_coverage < 1:
        marked = marked.where(F.col("n_hit") <= F.col("n_words") * F.lit(max_coverage))
    return marked


def _mark(docs: DataFrame, automaton, first: bool, last: bool) -> DataFrame:
    """One pass over the texts. Passes before the last hand on the spans found so far."""
    spans_so_far = "_contaminated_spans"

    def compute(rows: pa.RecordBatch) -> dict[str, object]:
        texts = rows["text"]
        words = cut_words(texts, ALPHANUMERIC)
        found: list[set[str]] = [set() for _ in range(len(texts))]
        begins, ends = [], []
        if not first:
            found = [set(x) for x in rows["items"].to_pylist()]
            for at, spans in zip(words.first.tolist(), rows[spans_so_far].to_pylist()):
                begins += [at + x for x in spans[::2]]
                ends += [at + x for x in spans[1::2]]
        if automaton is not None:
            matcher, probes = automaton.value
            for begin, end in _runs(words, matcher.probe, probes):
                doc = int(np.searchsorted(words.first, begin, side="right")) - 1
                for a, b, items in matcher.spans(words.codes[begin:end].tolist()):
                    begins.append(begin + a)
                    ends.append(begin + b)
                    found[doc] |= items
        out: dict[str, object] = {"items": [sorted(x) for x in found]}
        hit = covered(len(words.codes), np.array(begins, np.int64), np.array(ends, np.int64))
        if last:
            return out | {"text": without_words(texts, words, hit), "n_words": pa.array(words.counts),
                          "n_hit": pa.array(count_by_text(words, hit))}
        return out | {spans_so_far: [_spans_of(hit[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]}

    if last:
        marked = map_texts(docs, "text string, n_words long, n_hit long, items array<string>", compute)
        return marked if first else marked.drop(spans_so_far)
    return map_texts(docs, f"items array<string>, {spans_so_far} array<long>", compute)


def _spans_of(hit: np.ndarray) -> list[int]:
    """Begins and ends, in turn, of the marked spans of one text, from its first word on."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).tolist()


def _runs(words, probe: int, probes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of words, each within one text, outside which no item can match."""
    codes = window_codes(words, probe)
    if not len(codes) or not len(probes):
        return
    at = np.minimum(np.searchsorted(probes, codes), len(probes) - 1)
    seen = np.flatnonzero((probes[at] == codes) & window_fits(words, probe))
    if not len(seen):
        return
    text = np.searchsorted(words.first, seen, side="right")
    breaks = np.flatnonzero((np.diff(seen) > 1) | (np.diff(text) > 0))
    for begin, end in zip(seen[np.concatenate([[0], breaks + 1])].tolist(),
                          seen[np.concatenate([breaks, [len(seen) - 1]])].tolist()):
        yield begin, end + probe
