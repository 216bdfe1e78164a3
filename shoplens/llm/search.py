"""Exact top-k search with BM25 over an inverted index of shards.

Each shard indexes some documents: postings by term, and the largest impact of each term. Many queries
are scored at once: the postings of rarer terms are added up, and the impacts of frequent terms, which
most queries and documents share, are multiplied as matrices in single precision. Only documents that may be
among the best by that are scored in double precision. A query leaves out a shard whose largest impacts
together can't reach the k-th best score found so far. So pruning never changes a result.

Shards are searched in rounds, a few at first and then about three times as many as in all rounds
before. Each round starts from the best scores found so far, so a shard only returns documents that can
still be among the best, and what a query moves hardly grows with the number of shards.

Document frequencies, the number of documents and their mean length are those of the whole
corpus, so scores of all shards compare and the best k of each merge exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import Staging
from shoplens.llm.words import ALPHANUMERIC, cut_words, slices, text_of_word

#: Scores are compared at so many digits; two that are up to ``MARGIN`` apart may be equal.
DIGITS = 6
MARGIN = 2 * 10.0**-DIGITS
#: A shard closes at so many words.
SHARD_WORDS = 1_500_000
#: Text of the queries that are sent to all shards together.
QUERY_BYTES = 16 << 20
#: The first round searches at least so many shards.
FIRST_SHARDS = 8
#: Terms in more than this share of a shard's documents are frequent.
FREQUENT = 0.05
#: Scores, of some queries for all documents of a shard, that are worked out at once.
SCORES = 1 << 19
#: Postings of rarer terms that are added up at once, or those of one query if it has more.
POSTINGS = 1 << 18
#: BM25: how soon repeats of a term stop to count, and how much long texts are marked down.
K1, B = 1.2, 0.75


@dataclass
class Shard:
    """Postings of some documents: term ``i`` has postings ``first[i]`` to ``first[i + 1]``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    def ready(self, mean_length: float) -> None:
        """Work out impacts, and matrices of them for frequent terms: exact by document, rough by term."""
        scale = K1 * (1 - B + B * self.lengths / mean_length)
        self.impacts = self.counts * (K1 + 1) / (self.counts + scale[self.docs])
        self.highest = np.maximum.reduceat(self.impacts, self.first[:-1])
        sizes = np.diff(self.first)
        frequent = np.flatnonzero(sizes > FREQUENT * len(self.doc_ids))
        self.row = np.full(len(self.terms), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.dense = np.zeros((len(self.doc_ids), len(frequent)))
        row = np.repeat(self.row, sizes)
        at = np.flatnonzero(row >= 0)
        self.dense[self.docs[at], row[at]] = self.impacts[at]
        self.rough = self.dense.T.astype(np.float32)
        self.docs = self.docs.astype(np.int64)

    def _rare(self, query: np.ndarray, place: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """What the terms at ``place`` add to the scores of all documents, a row for each of ``n`` queries."""
        begins, sizes = self.first[place], self.first[place + 1] - self.first[place]
        ends = np.append(0, np.cumsum(sizes))[np.searchsorted(query, np.arange(n + 1))]
        scores, low = np.zeros((n, len(self.doc_ids))), 0
        while low < n:
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + POSTINGS, side="right")) - 1)
            some = slice(*np.searchsorted(query, [low, high]))
            size = sizes[some]
            at = np.repeat(begins[some] - np.cumsum(size) + size, size)
            at += np.arange(len(at))
            cell = self.docs.take(at)
            cell += np.repeat((query[some] - low) * len(self.doc_ids), size)
            added = self.impacts.take(at)
            added *= np.repeat(weights[some], size)
            scores[low:high] = np.bincount(cell, added, (high - low) * len(self.doc_ids)).reshape(high - low, -1)
            low = high
        return scores

    def best(self, query: np.ndarray, place: np.ndarray, weights: np.ndarray, known: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Query, rank (from 0), document (by position) and score of the ``k`` best above 0 for each query.

        Those that score less than the query's value in ``known`` are left out. All documents are scored in
        single precision first; those that may be among the best by that are scored again in double precision.
        """
        able = np.bincount(query, weights * self.highest[place], len(known))
        able = np.flatnonzero((able > 0) & (able >= known - MARGIN))
        number = np.full(len(known), -1)
        number[able] = np.arange(len(able))
        query = number[query]
        row = self.row[place]
        often, seldom = np.flatnonzero((query >= 0) & (row >= 0)), np.flatnonzero((query >= 0) & (row < 0))
        # Rows of the same query repeat terms, so weights are added up.
        frequent = np.bincount(query[often] * self.dense.shape[1] + row[often], weights[often],
                               len(able) * self.dense.shape[1]).reshape(len(able), self.dense.shape[1])
        rare = self._rare(query[seldom], place[seldom], weights[seldom], len(able))
        rough = frequent.astype(np.float32) @ self.rough
        rough += rare
        least = known[able] - MARGIN
        new = np.flatnonzero(known[able] == 0)
        if len(new) and rough.shape[1] > k:
            least[new] = np.partition(rough[new], -k, axis=1)[:, -k] - MARGIN
        # No part of a score is negative, so single precision is wrong by at most this share of it.
        least *= 1 - 2 * (self.dense.shape[1] + 4) * np.finfo(np.float32).eps
        least = np.maximum(least, np.finfo(np.float32).tiny).astype(np.float32)
        query, docs = np.divmod(np.flatnonzero(rough >= least[:, None]), rough.shape[1])
        scores = rare[query, docs]
        begins = np.flatnonzero(np.diff(query, prepend=-1))
        for begin, end in zip(begins, np.append(begins[1:], len(query))):
            scores[begin:end] += self.dense[docs[begin:end]] @ frequent[query[begin]]
        scores, query = np.round(scores, DIGITS), able[query]
        order = np.lexsort((self.doc_ids[docs], -scores, query))
        order = order[scores[order] >= known[query[order]]]
        query, docs, scores = query[order], docs[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < k
        return query[top], rank[top], docs[top], scores[top]


def _index(docs: DataFrame) -> DataFrame:
    """Rows of one shard each: its first document, its number of documents and words, and the pickled shard."""

    def build(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, sizes, codes = (np.concatenate(x) for x in zip(*parts))
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        order = np.lexsort((owner, codes))
        codes, owner = codes[order], owner[order]
        new = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])))
        counts, codes, owner = np.diff(np.append(new, len(codes))), codes[new], owner[new]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        shard = Shard(ids, sizes.astype(np.int32), codes[first], np.append(first, len(codes)),
                      owner.astype(np.int32), counts.astype(np.int32))
        return pa.RecordBatch.from_pydict({"first_doc": ids[:1], "n_docs": [len(ids)], "n_words": [int(sizes.sum())],
                                           "shard": pa.array([pickle.dumps(shard, protocol=5)], pa.binary())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for rows in slices(batch, "text"):
                words = cut_words(rows["text"], ALPHANUMERIC)
                full = words.counts > 0
                if full.any():
                    parts.append((rows["doc_id"].to_numpy()[full], words.counts[full], words.codes))
                    held += len(words.codes)
                if held >= SHARD_WORDS:
                    yield build(parts)
                    parts, held = [], 0
        if parts:
            yield build(parts)

    return docs.mapInArrow(run, "first_doc long, n_docs long, n_words long, shard binary")


def _frequencies(index: DataFrame) -> DataFrame:
    """(term, n): the number of documents with each term."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["shard"]:
                shard = pickle.loads(data.as_buffer())
                for at in range(0, len(shard.terms), 100_000):
                    some = slice(at, at + 100_000)
                    yield pa.RecordBatch.from_pydict({"term": pa.array(shard.terms[some].view(np.int64)),
                                                      "n": pa.array(np.diff(shard.first)[some])})

    return index.select("shard").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _query_terms(queries: DataFrame) -> DataFrame:
    """(query_id, term, repeats) of every query."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words = cut_words(rows["text"], ALPHANUMERIC)
                pairs = np.stack([text_of_word(words).astype(np.uint64), words.codes], axis=1)
                pairs, counts = np.unique(pairs, axis=0, return_counts=True) if len(pairs) else (pairs, np.zeros(0, int))
                yield pa.RecordBatch.from_arrays(
                    [rows["query_id"].take(pa.array(pairs[:, 0].astype(np.int64))),
                     pa.array(np.ascontiguousarray(pairs[:, 1]).view(np.int64)), pa.array(counts)],
                    ["query_id", "term", "repeats"])

    return queries.mapInArrow(run, "query_id long, term long, repeats long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: query_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``queries`` has query_id and text; ids are whole numbers, and
    rows without an id are left out. Texts are lower-cased (A-Z) and cut into words of
    letters, digits and non-ASCII characters; each word of a query counts as often as it
    stands there. Documents that share no word with the query aren't listed, so a query may have
    fewer than ``k`` rows, and one without words has none. Equal scores, to six decimals,
    rank by doc_id.
    """
    staging = Staging(docs.sparkSession, "search")
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    queries = queries.select(F.col("query_id").cast("bigint"), "text").where("query_id is not null")
    # Of all shards, one in 4 has level 1 or more, one in 16 level 2 or more, and so on.
    index = staging.keep(_index(docs).withColumn("hash", F.xxhash64("first_doc").bitwiseAND(F.lit(2**24 - 1))).select(
        "n_docs", "n_words", "shard", F.expr("cast(bit_count((hash & -hash) - 1) div 2 as int)").alias("level")),
        "index", by="level", maxRecordsPerFile=1)
    levels = index.groupBy("level").agg(F.count("*").alias("shards"), F.sum("n_docs").alias("docs"),
                                        F.sum("n_words").alias("words")).orderBy(F.desc("level")).collect()
    n_docs, n_words = sum(r.docs for r in levels), sum(r.words for r in levels)
    nothing = "query_id long, doc_id long, score double"
    found = docs.sparkSession.createDataFrame([], nothing)
    if n_docs:
        n = F.col("n")
        weight = F.col("repeats") * F.log(1 + (n_docs - n + 0.5) / (n + 0.5))
        weighed = _query_terms(queries).join(_frequencies(index), "term").groupBy("query_id").agg(
            F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms"))
        blocks = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // QUERY_BYTES)
        asked = staging.keep(weighed.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")),
                             "queries", by="block")
        for block in range(blocks):
            some = _packed(asked.where(F.col("block") == block).select("query_id", "terms").toArrow())
            sent, of_block = context.broadcast(some), docs.sparkSession.createDataFrame([], nothing)
            for i, chosen in enumerate(_rounds(levels)):
                best = context.broadcast(_best_scores(_ranked(of_block, k), some[0], k))
                shards = index.where(F.col("level").isin(chosen)).select("shard")
                of_block = of_block.union(staging.keep(
                    shards.mapInArrow(_searcher(sent, best, n_words / n_docs), nothing), f"found-{block}-{i}"))
            found = found.union(of_block)
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each query among those found."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def _best_scores(ranked: DataFrame, ids: np.ndarray, k: int) -> np.ndarray:
    """The scores in ``ranked``, a row of ``k`` for each query of ``ids``; 0 where there are fewer."""
    best, rows = np.zeros((len(ids), k)), ranked.select("query_id", "rank", "score").toArrow()
    order = np.argsort(ids)
    at = order[np.searchsorted(ids, rows["query_id"].to_numpy(), sorter=order)]
    best[at, rows["rank"].to_numpy() - 1] = rows["score"].to_numpy()
    return best


def _rounds(levels: list[Row]) -> list[list[int]]:
    """The levels of the shards that are searched together, from the highest level down."""
    rounds, first, held = [], [], 0
    for row in levels:
        if held < FIRST_SHARDS:
            first.append(row.level)
            held += row.shards
        else:
            rounds.append([row.level])
    return [first, *rounds]


def _packed(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, where each one's terms begin, the different terms, which of them each is, and its weight."""
    terms = table["terms"].combine_chunks()
    flat = terms.flatten()
    first = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())]).astype(np.int64)
    different, which = np.unique(flat.field("term").to_numpy().view(np.uint64), return_inverse=True)
    return table["query_id"].to_numpy(), first, different, which.astype(np.int32), flat.field("weight").to_numpy()


def _searcher(queries, best_scores, mean_length: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, first, terms, which, weights = queries.value
        best = best_scores.value.copy()
        k = best.shape[1]
        for batch in batches:
            for data in batch["shard"]:
                shard = pickle.loads(data.as_buffer())
                shard.ready(mean_length)
                _, asked, held = np.intersect1d(terms, shard.terms, assume_unique=True, return_indices=True)
                places = np.full(len(terms), -1)
                places[asked] = held
                step, found = max(1, SCORES // len(shard.doc_ids)), []
                for begin in range(0, len(ids), step):
                    of = first[begin:begin + step + 1]
                    place = places[which[of[0]:of[-1]]]
                    here = np.flatnonzero(place >= 0)
                    query = np.repeat(np.arange(len(of) - 1), np.diff(of))[here]
                    known = best[begin:begin + step]
                    query, rank, docs, scores = shard.best(
                        query, place[here], weights[of[0]:of[-1]][here], known.min(axis=1), k)
                    if len(query):
                        more = np.zeros_like(known)
                        more[query, rank] = scores
                        best[begin:begin + step] = np.sort(np.concatenate([known, more], axis=1))[:, -k:]
                        found.append((ids[begin + query], shard.doc_ids[docs], scores))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                     ["query_id", "doc_id", "score"])

    return run
