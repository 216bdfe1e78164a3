"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and one linear classifier over hashed byte
n-grams predicts each bit. Decoding picks the language whose codeword costs the least,
where each bit's loss is weighted by how well its classifier did on that language in
training. So a few wrong bits don't change the answer, and texts for which the second
best language is nearly as cheap are flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import map_texts
from shoplens.llm.words import ALPHANUMERIC, text_bytes

#: Features: hashed runs of one to three bytes.
BUCKETS = 4096
#: Texts whose features are held at once.
BLOCK_TEXTS = 256
#: Language of texts without letters.
UNDETERMINED = "und"
#: Up to this many languages, the code has every useful split of them into two sets.
EXHAUSTIVE_LANGUAGES = 6


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x bits, -1 or 1
    weights: np.ndarray   # (BUCKETS + 1) x bits, the last row is the bias
    trust: np.ndarray     # languages x bits, each language's sums to 1


def codewords(languages: int) -> np.ndarray:
    """A code in which the codewords of any two languages differ in many bits."""
    if languages <= EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, (1 << languages) // 2))
        return np.array([np.where((splits >> k) & 1, -1, 1) for k in range(languages)]).reshape(languages, len(splits))
    rng = np.random.Generator(np.random.PCG64(languages))
    bits = 10 * int(np.ceil(np.log2(languages)))
    tried = [rng.choice([-1, 1], (languages, bits)) for _ in range(50)]
    return max(tried, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(languages)))


def features(texts: pa.Array) -> np.ndarray:
    """Scaled n-gram counts, one row per text. Case of A-Z and digits don't count."""
    data, offsets = text_bytes(texts)
    lower = data | np.where((data >= 0x41) & (data <= 0x5A), 0x20, 0).astype(np.uint8)
    plain = np.where(ALPHANUMERIC[lower] & ~((lower >= 0x30) & (lower <= 0x39)), lower, 0x20).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets)) * BUCKETS
    counts = np.zeros(len(texts) * BUCKETS)
    gram = np.zeros(len(plain), np.uint32)
    for size in (1, 2, 3):
        gram = gram[:len(plain) - size + 1] * np.uint32(257) + plain[size - 1:]
        inside = owner[size - 1:] == owner[:len(gram)]
        bucket = (gram * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount((owner[:len(gram)] + bucket)[inside], minlength=len(counts))
        if len(plain) <= size:
            break
    found = np.sqrt(counts.reshape(len(texts), BUCKETS))
    return (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit(docs: DataFrame, per_language: int = 400, steps: int = 150) -> LanguageModel:
    """Learn from rows with doc_id, text and lang; every value of lang is a language.

    At most ``per_language`` texts of each language are used, those whose doc_id has the
    smallest hash. Rows without text or lang are ignored.
    """
    known = docs.where("lang is not null and text is not null")
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("turn", F.row_number().over(turn)).where(
        F.col("turn") <= per_language).select("doc_id").distinct()

    def compute(rows: pa.RecordBatch) -> dict[str, object]:
        return {"grams": [row.tobytes() for block in _blocks(rows["text"]) for row in features(block)]}

    rows = map_texts(known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id"), "grams binary",
                     compute).select("lang", "grams", "doc_id").orderBy("lang", "doc_id").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    code = codewords(len(languages))
    if not languages:
        return LanguageModel([], code, np.zeros((BUCKETS + 1, code.shape[1])), np.ones(code.shape))
    x = np.frombuffer(b"".join(rows["grams"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    owner = np.searchsorted(languages, rows["lang"].to_pylist())
    share = (1 / np.bincount(owner, minlength=len(languages)) / len(languages))[owner].astype(np.float32)[:, None]
    y = code[owner].astype(np.float32)
    # Logistic loss, languages weighted alike, by gradient steps with momentum.
    weights = ahead = np.zeros((x.shape[1], code.shape[1]), np.float32)
    for step in range(steps):
        pull = y * share / (1 + np.exp(np.clip(y * (x @ ahead), -30, 30)))
        moved = ahead + 4 * (x.T @ pull) - 1e-5 * ahead
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    right = (y * (x @ weights) > 0).astype(float)
    trust = np.array([right[owner == k].mean(axis=0) + 1e-3 for k in range(len(languages))])
    return LanguageModel(languages, code, weights, trust / trust.sum(axis=1, keepdims=True))


def _blocks(texts: pa.Array):
    for at in range(0, len(texts), BLOCK_TEXTS):
        yield texts.slice(at, BLOCK_TEXTS)


def identify(docs: DataFrame, model: LanguageModel, margin: float = 0.2) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text
    if the model knows no language. ``ambiguous`` says that the second best language's
    score is within ``margin`` of the best one's. Only ``text`` decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(rows: pa.RecordBatch) -> dict[str, object]:
        known = shared.value
        best, scores, close = [], [], []
        for texts in _blocks(rows["text"]):
            margins = features(texts) @ known.weights[:-1] + known.weights[-1]
            loss = np.logaddexp(0, -margins[:, None, :] * known.code[None])
            cost = (loss * known.trust[None]).sum(axis=2)
            chance = np.exp(2 * (cost.min(axis=1, keepdims=True, initial=np.inf) - cost))
            chance /= np.maximum(chance.sum(axis=1, keepdims=True), 1e-300)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
            for row, has_letter in zip(chance, lettered):
                if not has_letter or not known.languages:
                    best.append(UNDETERMINED)
                    scores.append(0.0)
                    close.append(False)
                    continue
                k = int(row.argmax())
                best.append(known.languages[k])
                scores.append(float(row[k]))
                close.append(len(row) > 1 and float(row[k] - np.partition(row, -2)[-2]) < margin)
        return {"lang_pred": best, "score": scores, "ambiguous": close}

    return map_texts(docs, "lang_pred string, score double, ambiguous boolean", compute)
