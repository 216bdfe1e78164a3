"""A quality classifier: logistic regression over hashed word n-grams.

Words, runs of punctuation, and pairs of neighbours are hashed into a fixed number of
weights. Training follows the regularised leader (FTRL-Proximal), one example after
another, with a learning rate per weight; scoring is one sparse dot product per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import map_texts
from shoplens.llm.words import WORDS_AND_SYMBOLS, cut_words, text_of_word, window_codes, window_fits

#: Base-2 logarithm of the number of weights.
WEIGHT_BITS = 18
#: The first weights stand for what isn't one n-gram: a repeated word, and the
#: length of a text in powers of two.
_REPEATED, _LENGTHS = 0, 1
_LENGTH_VALUE = 0.5


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight positions and values of all texts, and where each text's begin.

    N-gram counts are scaled to length 1 per text, so long texts don't weigh more.
    """
    words = cut_words(texts, WORDS_AND_SYMBOLS)
    n, text = len(texts), text_of_word(words)
    shift = np.uint64(64 - WEIGHT_BITS)
    pairs, fits = window_codes(words, 2) >> shift, window_fits(words, 2)
    pairs[words.codes[1:] == words.codes[:-1]] = _REPEATED
    grams = np.concatenate([words.codes >> shift, pairs[fits]])
    owner = np.concatenate([text, text[:len(pairs)][fits]]).astype(np.uint64)
    found, counts = np.unique((owner << np.uint64(WEIGHT_BITS)) | grams, return_counts=True)
    owner = (found >> np.uint64(WEIGHT_BITS)).astype(np.int64)
    norms = np.sqrt(np.bincount(owner, counts.astype(float) ** 2, n))
    lengths = _LENGTHS + np.frexp(words.counts)[1]
    # Each text's length follows its n-grams.
    at = np.searchsorted(owner, np.arange(n), side="right")
    positions = np.insert((found & np.uint64((1 << WEIGHT_BITS) - 1)).astype(np.int64), at, lengths)
    values = np.insert(counts / norms[owner], at, _LENGTH_VALUE)
    return positions, values, np.concatenate([[0], at + np.arange(1, n + 1)])


def fit(examples: DataFrame, passes: int = 2, rate: float = 0.5, l1: float = 0.1, l2: float = 0.1) -> QualityModel:
    """Learn from rows with doc_id, text and label (1: good, 0: bad).

    The caller bounds the number of examples: their n-grams, computed on the executors,
    are gathered on the driver. They are learned in an order that depends on doc_id
    alone. Rows without a label are ignored; without any, every text will score 1.
    """

    def compute(rows: pa.RecordBatch) -> dict[str, object]:
        positions, values, first = features(rows["text"])
        cut = pa.array(first.astype(np.int32))
        return {"positions": pa.ListArray.from_arrays(cut, pa.array(positions.astype(np.int32))),
                "values": pa.ListArray.from_arrays(cut, pa.array(values))}

    labelled = examples.where("label is not null").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    rows = map_texts(labelled, "positions array<int>, values array<double>", compute).drop("text").orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").toArrow()
    if not rows.num_rows:
        return QualityModel(np.zeros(1 << WEIGHT_BITS), np.inf)
    known = [(p.values.to_numpy(), v.values.to_numpy(), y.as_py())
             for p, v, y in zip(rows["positions"], rows["values"], rows["label"])]
    # The last position is the bias.
    sums, squares = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)
    penalty = np.full(len(sums), l1)
    penalty[-1] = 0

    def weights(at) -> np.ndarray:
        z = sums[at]
        lead = np.maximum(np.abs(z) - penalty[at], 0)
        return -np.sign(z) * lead / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(passes):
        for positions, values, label in known:
            at, x = np.append(positions, len(sums) - 1), np.append(values, 1.0)
            w = weights(at)
            gradient = (_sigmoid(w @ x) - label) * x
            grown = squares[at] + gradient ** 2
            sums[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    learned = weights(slice(None))
    return QualityModel(learned[:-1], float(learned[-1]))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, from 0 (bad) to 1 (good), to every row of ``docs``.

    A null or empty text is scored by its length alone. Only ``text`` decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(rows: pa.RecordBatch) -> dict[str, object]:
        positions, values, first = features(rows["text"])
        total = np.concatenate([[0], np.cumsum(shared.value.weights[positions] * values)])
        return {"score": pa.array(_sigmoid(total[first[1:]] - total[first[:-1]] + shared.value.bias))}

    return map_texts(docs, "score double", compute)
