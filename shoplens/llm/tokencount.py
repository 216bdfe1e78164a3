"""Token counts by greedy longest match, without building tokens.

The vocabulary is a trie. Each node also knows what happens when no longer match goes on
from it: how many tokens are then complete, and at which node the rest of the text read so
far continues (its failure link). So a word is read once, byte by byte, and its
tokens are counted but never cut out.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.texts import map_texts
from shoplens.llm.tokens import byte_characters
from shoplens.llm.words import NON_SPACE, cut_words

#: Words whose counts are remembered per Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 2_000_000


class LongestMatchCounter:
    """Counts the tokens of byte strings under a vocabulary that has every single byte."""

    def __init__(self, vocabulary: set[bytes]):
        missing = 256 - len({t for t in vocabulary if len(t) == 1})
        if missing:
            raise ValueError(f"the vocabulary lacks {missing} single bytes")
        children: list[dict[int, int]] = [{}]
        ends = [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(False)
                node = children[node][byte]
            ends[node] = True
        self._children = children
        self._failure, self._complete = [0] * len(children), [0] * len(children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in children[parent].items():
                    below.append(node)
                    if ends[node]:
                        self._failure[node], self._complete[node] = 0, 1
                        continue
                    # The parent's text gives way until what is left can go on with this byte.
                    count, rest = self._complete[parent], self._failure[parent]
                    while byte not in children[rest]:
                        count += self._complete[rest]
                        rest = self._failure[rest]
                    self._failure[node], self._complete[node] = children[rest][byte], count
            level = below

    def count(self, text: bytes) -> int:
        children, failure, complete = self._children, self._failure, self._complete
        node = total = 0
        for byte in text:
            while byte not in children[node]:
                total += complete[node]
                node = failure[node]
            node = children[node][byte]
        while node:
            total += complete[node]
            node = failure[node]
        return total


@lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> tuple[LongestMatchCounter, dict[int, int]]:
    """The counter of a byte-level tokenizer's vocabulary, and the counts of words so far."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    to_byte = {c: b for b, c in byte_characters().items()}
    special = {t["content"] for t in spec["added_tokens"]}
    return LongestMatchCounter({bytes(to_byte[c] for c in token) for token in spec["model"]["vocab"]
                                if token not in special}), {}


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add n_words and n_tokens to every row of ``docs``.

    Words stand between ASCII white space, and each counts with one space before it, as
    the vocabulary has it. A null or empty text has none of either.
    """

    def compute(rows: pa.RecordBatch) -> dict[str, object]:
        automaton, known = counter(tokenizer_file)
        words = cut_words(rows["text"], NON_SPACE, lower=False)
        codes, first, place = np.unique(words.codes, return_index=True, return_inverse=True)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        counts = []
        for code, i in zip(codes.tolist(), first.tolist()):
            if code not in known:
                known[code] = automaton.count(b" " + words.data[words.begins[i]:words.ends[i]].tobytes())
            counts.append(known[code])
        total = np.concatenate([[0], np.cumsum(np.array(counts, np.int64)[place])]).astype(np.int64)
        return {"n_words": pa.array(words.counts), "n_tokens": pa.array(total[words.first[1:]] - total[words.first[:-1]])}

    return map_texts(docs, "n_words long, n_tokens long", compute)
