"""Hard negatives for training embeddings: rows of another label that score nearly like a positive.

Scores are exact inner products of components rounded down to whole numbers. To get several
at once, rows are packed by Kronecker substitution: component by component, some rows share
one wide number, each in a field of its own, and one product with an anchor's component
multiplies them all. One more component, 1 in the anchor, biases every field so that none is
negative, and the fields of the sum are the scores. A field is as wide as the longest vectors
at hand need, and a number has as many as a double holds exactly, so that the products are a
plain matrix product.

Anchors are taken in blocks of bounded size, each against all rows where these are: a task
keeps the best few rows of each anchor and only these are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import Staging

#: Anchors that are compared with all rows in one pass, and how many of them at a time.
BLOCK, SOME = 16384, 256
#: Rows that are compared at a time, after a few smaller steps that find good ones to beat.
FIRST_ROWS, MOST_ROWS = 128, 4096
#: Whole numbers up to this are exact in a double.
EXACT = 2**53
LOWEST, HIGHEST = 1 - 2**63, 2**63 - 1


def whole_components(vectors: pa.Array, scale: float) -> np.ndarray:
    """One row per vector: its components times ``scale``, rounded down. Shorter vectors end in zeros."""
    sizes = np.asarray(vectors.value_lengths())
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of each anchor with each row. One beyond 64 bits counts as the last within."""
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, rows))
    longest = [float(np.sqrt((x * x).sum(axis=1)).max(initial=0)) for x in (anchors, rows)]
    most = longest[0] * longest[1] * (1 + 1e-9) + 1
    if 2 * most + 1 > EXACT:
        wide = [np.vectorize(int, otypes=[object])(x) for x in (anchors, rows)]
        return np.clip(np.dot(wide[0], wide[1].T), LOWEST, HIGHEST).astype(np.int64)
    most = math.ceil(most)
    base, fields = 2 * most + 1, 1
    while base ** (fields + 1) <= EXACT:
        fields += 1
    n = -(-len(rows) // fields)
    packed = np.zeros((n, width + 1))
    for field in range(fields):
        part = rows[field * n:(field + 1) * n]
        packed[:len(part), :width] += part * float(base**field)
        packed[:, width] += most * float(base**field)
    sums = (np.column_stack([anchors, np.ones(len(anchors))]) @ packed.T).astype(np.int64)
    scores = np.empty((len(anchors), n * fields), np.int64)
    for field in range(fields):
        sums, own = np.divmod(sums, base)
        scores[:, field * n:(field + 1) * n] = own - most
    return scores[:, :len(rows)]


class Best:
    """The ``k`` best rows of each of some groups: higher scores first, then smaller ids."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.group, self.score, self.row_id = (np.zeros(0, np.int64) for _ in range(3))
        #: The score that another row of a group needs at least.
        self.needed = np.full(groups, LOWEST)

    def add(self, group: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        if not len(group):
            return
        group, score, row_id = (np.concatenate(x) for x in (
            (self.group, group), (self.score, score), (self.row_id, row_id)))
        order = np.lexsort((row_id, -score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = order[place < self.k]
        last = order[place == self.k - 1]
        self.needed[group[place == self.k - 1]] = score[last]
        self.group, self.score, self.row_id = group[place < self.k], score[kept], row_id[kept]


def _steps(n: int) -> Iterator[slice]:
    begin, size = 0, FIRST_ROWS
    while begin < n:
        yield slice(begin, begin + size)
        begin, size = begin + size, min(2 * size, MOST_ROWS)


def _best_rows(rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same_label: bool, k: int,
               scale: float) -> DataFrame:
    """(anchor, slot, row_id, score): each task's best rows for every anchor and every range of scores.

    ``low`` and ``high`` have a row per anchor and a column, its slot, per range.
    """
    ids, labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
    vectors = anchors["embedding"].combine_chunks()
    slots = low.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = whole_components(vectors, scale)
        parts = [(slice(i, i + SOME), Best(len(ids[i:i + SOME]) * slots, k)) for i in range(0, len(ids), SOME)]
        for batch in batches:
            found, row_ids, row_labels = (whole_components(batch["embedding"], scale), batch["vec_id"].to_numpy(),
                                          batch["label"].to_numpy())
            for step in _steps(batch.num_rows):
                for part, best in parts:
                    scores = exact_scores(own[part], found[step])
                    fits = (labels[part, None] == row_labels[step]) == same_label
                    fits &= ids[part, None] != row_ids[step]
                    for slot in range(slots):
                        least = np.maximum(low[part, slot], best.needed[slot::slots])
                        a, r = np.nonzero(fits & (scores >= least[:, None]) & (scores <= high[part, slot, None]))
                        best.add(a * slots + slot, scores[a, r], row_ids[step][r])
        for part, best in parts:
            at, slot = np.divmod(best.group, slots)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[part][at]), pa.array(slot.astype(np.int32)), pa.array(best.row_id), pa.array(best.score)],
                ["anchor_id", "slot", "row_id", "score"])

    found = rows.mapInArrow(run, "anchor_id long, slot int, row_id long, score long")
    first = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k)


def _share(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of each score, rounded up or down to a whole number."""
    hundreds, rest = np.divmod(scores, 100)
    return hundreds * percent + (rest * percent + 99 * up) // 100


def mine_negatives(vectors: DataFrame, anchors: DataFrame, scale: float = 256, n_positives: int = 5,
                   n_negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` and ``anchors``, some of its rows, have vec_id, label and embedding. An anchor's
    positives are the ``n_positives`` best other rows of its label. For each, the ``n_negatives``
    best rows of other labels that score ``low`` to ``high`` percent of it follow, ranked
    from 1. Better is a higher score, then a smaller vec_id. A positive without such rows,
    as any with a score below 0, gives none.

    Rows with a null vec_id or label, a null or empty vector, or a component that is null or not
    finite take no part. A repeated row counts each time as a row, but once as an anchor.
    """
    staging = Staging(vectors.sparkSession, "negatives")
    component = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~component
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "embedding"]
    rows = vectors.where(usable).select(*columns)
    chosen = anchors.where(usable).select(*columns).dropDuplicates(["vec_id"])
    blocks = max(1, math.ceil(chosen.count() / BLOCK))
    chosen = staging.keep(chosen.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "anchors")
    results = []
    for block in range(blocks):
        own = chosen.where(F.col("block") == block).drop("block").toArrow()
        anywhere = np.full((own.num_rows, 1), HIGHEST)
        positives = _best_rows(rows, own, -anywhere, anywhere, True, n_positives, scale)
        positives = staging.keep(positives.drop("slot"), f"positives-{block}")
        known = positives.toArrow()
        place = np.full((own.num_rows, n_positives), LOWEST)  # no row has a score in the range of a missing positive
        order = np.argsort(own["vec_id"].to_numpy())
        at = order[np.searchsorted(own["vec_id"].to_numpy(), known["anchor_id"].to_numpy(), sorter=order)] \
            if known.num_rows else order[:0]
        place[at, known["place"].to_numpy() - 1] = known["score"].to_numpy()
        ranges = _share(place, low, up=True), _share(place, high, up=False)
        negatives = _best_rows(rows, own, *ranges, False, n_negatives, scale).withColumnsRenamed(
            {"row_id": "negative_id", "score": "negative_score", "place": "rank"})
        named = positives.select("anchor_id", (F.col("place") - 1).alias("slot"), F.col("row_id").alias("positive_id"),
                                 F.col("score").alias("positive_score"))
        results.append(staging.keep(negatives.join(named, ["anchor_id", "slot"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), f"found-{block}"))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
