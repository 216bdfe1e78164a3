"""The ready-made jobs over a folder of tables, with production parameters.

Each reads ``<tables_dir>/documents.parquet`` (doc_id, text, ...) whole and returns
one small row per document (or piece) that says what the operator did to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    decontamination, language, neardup, packing, quality, search, sharding, simhash, substrings, tokencount, tokenfile,
)
from shoplens.llm.staging import Staging
from shoplens.llm.tokens import tokenizer_path
from shoplens.session import new_run_dir
from shoplens.sources.tables import load


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose sets of word pairs are at least 80 % alike."""
    return neardup.link_near_duplicates(load(spark, tables_dir, "documents"), shingle=2)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each as read back from them."""
    files = tokenfile.write_tokens(load(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return tokenfile.read_tokens(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens."""
    pieces = packing.cut_pieces(load(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
                                capacity, end_id=0)
    kept = Staging(spark, "packing").keep(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(kept, capacity, packing.groups_for(kept.count()))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the passages of benchmark items in all documents."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.remove_items(docs, load(spark, tables_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has as well out of all documents."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return substrings.remove_repeats(docs, size=50).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def _held_out() -> Column:
    """A fixed quarter of the documents that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, learned from those that aren't held out."""
    docs = load(spark, tables_dir, "documents")
    model = language.fit(docs.where(~_held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_model(docs: DataFrame, labels: DataFrame, examples: int = 4000) -> quality.QualityModel:
    """Learn ``labels.quality`` from at most ``examples`` labelled documents that aren't held out."""
    chosen = labels.where(~_held_out() & F.col("quality").isNotNull()).select(
        "doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    return quality.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score the quality of all documents."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, load(spark, tables_dir, "labels"))
    return quality.score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str, max_bytes: int = 16 << 20) -> DataFrame:
    """Write all documents in shards of at most 16 MiB of text and name the shard of each as read back."""
    docs = load(spark, tables_dir, "documents")
    stored = sharding.write_shards(docs, sharding.assign_shards(docs, max_bytes), new_run_dir(spark, "document-shards"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return stored.select("doc_id", n_bytes, F.col(sharding.SHARD).alias("shard"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words and the greedy longest-match tokens of all documents."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return tokencount.count_tokens(docs, tokenizer_path("byte_bpe_50k.json")).drop("text")


def similar_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The best matches among all documents for every twentieth one, taken as a query."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    queries = docs.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id")
    return search.search(docs, queries, k)


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.link_fingerprints(load(spark, tables_dir, "documents"))
