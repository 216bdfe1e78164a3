"""Grouping the spelling variants of a corpus's vocabulary by finite-state composition.

Two words are near if one inserted, deleted or replaced letter makes them equal. The pairs are
those that the vocabulary's minimal acceptor, a transducer with one edit and the acceptor again
accept when composed. A state of the composition is a state of either acceptor and whether the
edit is done; until then both acceptors have read the same and are in the same state.

The composition is enumerated per initial state. The edit leaves either the first half of a word as
it is or the second. So words are dealt out by length and first half, after which reading starts in
the state behind it, and again by length and second half. Each partition builds the acceptor of what
is left of its words; it is as small as the words that share half their letters are few, however
large the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import Staging
from shoplens.llm.words import slices

#: Letters A to Z and U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
#: Different words that a task counts before it hands them on.
COUNTED = 500_000

Acceptor = list[dict[str, int]]
#: Where a state leads after the last letter of a word.
ACCEPTED = -1


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of all runs of letters in ``text``, lower-cased (A-Z)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part["text"]:
                    if text.is_valid:
                        counts.update(LETTERS.findall(text.as_buffer().to_pybytes().lower()))
                if len(counts) > COUNTED:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def minimal_acceptor(words: Iterable[str]) -> tuple[Acceptor, int]:
    """The smallest acceptor of sorted, distinct words, and its initial state.

    A state has the state that each letter leads to, and '' if a word may end there.
    """
    states: Acceptor = []
    known: dict[tuple, int] = {}
    path: Acceptor = [{}]  # states along the last word, to which the next may add
    last = ""

    def finish(length: int) -> None:
        while len(path) > length:
            state = path.pop()
            number = known.setdefault(tuple(state.items()), len(states))
            if number == len(states):
                states.append(state)
            if path:
                path[-1][last[len(path) - 1]] = number
            else:
                path_start.append(number)

    path_start: list[int] = []
    for word in words:
        finish(len(commonprefix([last, word])) + 1)
        path.extend({} for _ in range(len(word) - len(path) + 1))
        path[-1][""] = ACCEPTED
        last = word
    finish(0)
    return states, path_start[0]


def common_endings(states: Acceptor, p: int, q: int, but: str | None = None) -> Iterator[str]:
    """What is accepted from both states, less what begins with the letter ``but``."""
    waiting = [(p, q, "")]
    while waiting:
        p, q, read = waiting.pop()
        for letter, following in states[p].items():
            if letter in states[q] and (read or letter != but):
                if letter:
                    waiting.append((following, states[q][letter], read + letter))
                else:
                    yield read


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Each pair of near words among sorted, distinct ones, once; a longer one comes first."""
    states, start = minimal_acceptor(words)
    waiting = [(start, "")]
    while waiting:
        state, read = waiting.pop()
        edges = [(letter, following) for letter, following in states[state].items() if letter]
        for i, (letter, following) in enumerate(edges):
            waiting.append((following, read + letter))
            for other, beside in edges[:i]:
                for ending in common_endings(states, following, beside):
                    yield read + letter + ending, read + other + ending
            # A letter inserted next to its like is taken to be the last of them.
            for ending in common_endings(states, following, state, but=letter):
                yield read + letter + ending, read + ending


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): each two near words of ``words`` (word, n), both ways round."""
    size = F.length("word")
    # Two words of lengths k and k or k + 1 meet where length is k.
    lengths = F.explode(F.array(size - 1, size)).alias("length")
    half = F.floor(F.col("length") / 2).cast("int")
    first, second = F.left("word", half), F.right("word", F.col("length") - half)
    sides = F.explode(F.array(
        F.struct(F.lit(True).alias("begins"), first.alias("half"), F.substr("word", half + 1).alias("rest")),
        F.struct(F.lit(False).alias("begins"), second.alias("half"),
                 F.left("word", F.length("word") - F.col("length") + half).alias("rest"))))
    dealt = words.select("word", "n", lengths).select("word", "n", "length", sides.alias("side")).select(
        "length", "side.*", "word", "n")
    partition = ["length", "begins", "half"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rests = None, {}
        for batch in batches:
            found: list[tuple[str, str, int]] = []
            for *at, rest, word, n in zip(*(batch[c].to_pylist() for c in [*partition, "rest", "word", "n"])):
                if at != now:
                    if len(rests) > 1:
                        found += pairs(rests, *now[:2])
                    now, rests = at, {}
                rests[rest] = word, n
            yield table(found)
        if len(rests) > 1:
            yield table(list(pairs(rests, *now[:2])))

    def pairs(rests: dict[str, tuple[str, int]], length: int, begins: bool) -> Iterator[tuple[str, str, int]]:
        for x, y in one_edit_pairs(list(rests)):
            (a, n), (b, m) = rests[x], rests[y]
            # Left out: two longer words, which meet elsewhere, and those that share the other half as well.
            if len(b) == length and (begins or not x.startswith(y)):
                yield a, b, m
                yield b, a, n

    def table(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                          ["word", "near", "near_n"])

    return dealt.repartition(*partition).sortWithinPartitions(*partition, "rest").mapInArrow(
        run, "word string, near string, near_n long")


def _roots(forms: DataFrame, staging: Staging) -> DataFrame:
    """(word, root) of every word that has a form: where following the forms ends.

    Each round doubles how far a word looks ahead.
    """
    now, k = staging.keep(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = staging.keep(now.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"roots-{k + 1}")
        staging.drop(f"roots-{k}")
        k += 1
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.drop("moved")


def group_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near, form_n of every word of ``docs`` (text).

    Words are runs of the letters A to Z and U+00C0 to U+00FF, with A to Z lower-cased, that have at least
    ``least_length`` letters and occur ``least_count`` times (n). A word's form is the most frequent of
    its ``n_near`` near words (of equally frequent ones the first in code-point order) if that occurs
    ``ratio`` times as often as the word, else null. root is where following the forms ends. A null text
    has no words; repeated rows count each time.
    """
    staging = Staging(docs.sparkSession, "spelling")
    words = staging.keep(count_words(docs).where(
        (F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    chosen = form_n >= ratio * F.col("n")
    found = staging.keep(words.join(near, "word", "left").select(
        "word", F.when(chosen, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, form_n).alias("form_n")), "found")
    roots = _roots(found.where("form is not null"), staging)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
