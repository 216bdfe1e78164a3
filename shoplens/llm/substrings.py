"""Removing passages that repeat across documents.

A passage is ``size`` consecutive words. Comparing every such window at once would
shuffle one row per word of the corpus, so windows are compared level by level at
doubling lengths: at the first, short length each passage is stood for by its window
with the smallest hash, which neighbouring passages share and which is the same in
every document. Only passages whose window occurs in another document as well are
extended to twice the length, until the full length is reached or none is left.

Hot passages are no hot spots: windows are aggregated before they are shuffled, and
the join back to their places has one row per window on one side, so Spark can split
the other. That has one row per window and text, with all places at which the text
repeats the window, so a line that fills many texts makes no more rows than others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import Staging
from shoplens.llm.texts import count_by_text, covered, map_texts, without_words
from shoplens.llm.words import NON_SPACE, cut_words, slices, window_codes, window_fits

#: The first level compares windows of at most this many words.
FIRST_LEVEL = 32
#: Column with word positions of one document's windows.
PLACES = "_places"


def levels(size: int) -> list[int]:
    """Window lengths from the first level to ``size``, each about twice the one before."""
    out = [size]
    while out[0] > FIRST_LEVEL:
        out.insert(0, -(-out[0] // 2))
    return out


def _running(best: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """The best of each ``span`` neighbouring values, by doubling."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = best(values[:-step], values[step:])
        width += step
    return values


def representatives(codes: np.ndarray, alive: np.ndarray, span: int) -> np.ndarray:
    """Positions of the windows that stand for the passages marked in ``alive``: for the
    passage at p the smallest code among positions p to p + span - 1."""
    smallest = np.where(alive, _running(np.minimum, codes, span), 0)
    edge = np.zeros(span - 1, np.uint64)
    return np.flatnonzero(_running(np.maximum, np.concatenate([edge, smallest, edge]), span) == codes)


def _windows(docs: DataFrame, size: int, level: int, narrowed: bool) -> DataFrame:
    """(code, doc_id, PLACES) of the different windows of ``level`` words that stand for the passages
    of each text; if ``narrowed``, only for those around the positions in column PLACES."""
    before = -(-level // 2)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words = cut_words(rows["text"], NON_SPACE, lower=False)
                alive = window_fits(words, size)
                if not len(alive):
                    continue
                if narrowed:
                    near = rows[PLACES]
                    at = near.flatten().to_numpy() + np.repeat(words.first[:-1], near.value_lengths().to_numpy())
                    begins = np.maximum(at - (size - before), 0)
                    alive &= covered(len(alive) + size, begins, at + 1)[:len(alive)]
                codes = window_codes(words, level)
                at = representatives(codes, alive, size - level + 1)
                text = np.searchsorted(words.first, at, side="right") - 1
                order = np.lexsort((codes[at], text))
                at, text = at[order], text[order]
                new = np.ones(len(at), bool)
                new[1:] = (codes[at[1:]] != codes[at[:-1]]) | (text[1:] != text[:-1])
                begins = np.flatnonzero(new)
                places = pa.ListArray.from_arrays(
                    pa.array(np.append(begins, len(at)).astype(np.int32)),
                    pa.array((at - words.first[text]).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[at[begins]].view(np.int64)), rows["doc_id"].take(pa.array(text[begins])), places],
                    ["code", "doc_id", PLACES])

    columns = ["doc_id", "text", PLACES] if narrowed else ["doc_id", "text"]
    return docs.select(*columns).mapInArrow(find, f"code long, doc_id long, {PLACES} array<int>")


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` without the words of passages that start in a document with a smaller doc_id.

    Every run of ``size`` words that also occurs in such a document is cut out of
    ``text``, judged on the texts as given. Adds n_words and n_removed. Other texts stay
    as they are; a null text has no words and stays null. Repeats within one document
    stay. doc_id is a whole number that identifies a document: rows with the same
    doc_id count as one document, and rows without one stay as they are.
    """
    staging = Staging(docs.sparkSession, "repeats")
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    known = docs.where("doc_id is not null").select("doc_id", "text")
    near = None
    for level in levels(size):
        texts = known if near is None else known.join(near.hint("shuffle_hash"), "doc_id")
        windows = staging.keep(_windows(texts, size, level, near is not None), f"windows-{level}")
        first = windows.groupBy("code").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        repeated = staging.keep(first.where("first < last").select("code", "first"), f"repeated-{level}")
        found = windows.join(repeated, "code")
        if level == size:
            found = found.where("first < doc_id")
        places = F.flatten(F.collect_list(PLACES)).alias(PLACES)
        near = staging.keep(found.groupBy("doc_id").agg(places), f"near-{level}")
        staging.drop(f"windows-{level}", f"repeated-{level}")
        if near.isEmpty():
            break
    placed = docs.join(near.hint("shuffle_hash"), "doc_id", "left").withColumn(
        PLACES, F.coalesce(PLACES, F.array().cast("array<int>")))
    return _without(placed, size).select(
        *[c for c in docs.columns if c.lower() not in ("n_words", "n_removed")], "n_words", "n_removed")


def _without(docs: DataFrame, size: int) -> DataFrame:
    """Cut the passages of ``size`` words at the positions in column PLACES."""

    def compute(rows: pa.RecordBatch) -> dict[str, object]:
        words = cut_words(rows["text"], NON_SPACE, lower=False)
        near = rows[PLACES]
        begins = near.flatten().to_numpy() + np.repeat(words.first[:-1], near.value_lengths().to_numpy())
        gone = covered(len(words.codes), begins, begins + size)
        return {"text": without_words(rows["text"], words, gone), "n_words": pa.array(words.counts),
                "n_removed": pa.array(count_by_text(words, gone))}

    return map_texts(docs, "text string, n_words long, n_removed long", compute)
