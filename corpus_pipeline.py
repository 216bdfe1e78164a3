"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it left, as read back from Parquet,
and the folder of tables, of which it may need others (labels, benchmark). All stages
but the last return documents again, with the same columns: doc_id, text, and any others,
which pass unchanged whatever their names, but for n_chars, the length of the text.

A null or empty text is scored like any other, has no passages, and is packed as its end token.
Documents equal in doc_id are one document. Without documents there are no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, neardup, packing, quality, substrings
from shoplens.llm.queries import quality_model
from shoplens.llm.staging import Staging
from shoplens.llm.tokens import tokenizer_path
from shoplens.sources.tables import load

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.7
#: Words of a passage that may stand in one document only.
PASSAGE_WORDS = 50
#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one, so that none clashes with what a stage adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows with the columns of ``docs`` as they were."""
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    scored = quality.score(_packed(docs), quality_model(docs, load(spark, sf_dir, "labels")))
    return _unpacked(scored.where(F.col("score") >= LEAST_QUALITY), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document, that with the smallest doc_id, of each group of near duplicates."""
    found = neardup.link_near_duplicates(docs, shingle=5)
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def _with_cut_texts(docs: DataFrame, cut: DataFrame, removed: str) -> DataFrame:
    """Documents after words were cut out, less those of which nothing is left."""
    left = cut.where(f"{removed} = 0 or {removed} < n_words")
    if "n_chars" in docs.columns:
        length = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("_others.n_chars"))
        left = left.withColumn("_others", F.col("_others").withField("n_chars", length.cast(docs.schema["n_chars"].dataType)))
    return _unpacked(left, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has as well."""
    return _with_cut_texts(docs, substrings.remove_repeats(_packed(docs), PASSAGE_WORDS), "n_removed")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of benchmark items."""
    return _with_cut_texts(docs, decontamination.remove_items(_packed(docs), load(spark, sf_dir, "benchmark")), "n_hit")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; returns the packed pieces."""
    staging = Staging(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staging.keep(stage(spark, docs, sf_dir), name)
    return docs
