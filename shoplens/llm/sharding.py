"""Cutting a corpus into shards of bounded size by extendible hashing.

A document's place is decided by the leading bits of a hash of its doc_id. The
directory starts with one bucket for all; a bucket over the byte limit splits on its
next bit, and only such buckets do. So shards are bounded however documents are spread
over hashes and sizes, and when a corpus grows, documents move only where a shard splits.

The directory follows from byte counts per hash prefix: texts are read once for their
lengths and stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import Staging
from shoplens.sources.outputs import write_labelled

#: Bits by which buckets are counted finer than an even spread would need.
SPARE_BITS = 4
#: Column with a stored row's shard.
SHARD = "_shard"


def _prefix(depth):
    """The first ``depth`` bits of the hash, as a number."""
    return F.when(F.lit(0) == depth, F.lit(0).cast("bigint")).otherwise(
        F.call_function("shiftrightunsigned", F.col("code"), (F.lit(64) - depth).cast("int")))


def _buckets(cells: DataFrame, begin: int, end: int) -> DataFrame:
    """Each cell of depth ``end`` once for every bucket of depth ``begin`` to ``end`` that holds it."""
    bucket = F.call_function("shiftrightunsigned", F.col("cell"), (F.lit(end) - F.col("depth")).cast("int"))
    return cells.withColumn("depth", F.explode(F.sequence(F.lit(begin), F.lit(end)))).withColumn(
        "bucket", F.when(F.col("depth") == 0, F.lit(0).cast("bigint")).otherwise(bucket))


def _leaves(buckets: DataFrame, max_bytes: int) -> DataFrame:
    """(depth, bucket) of the largest buckets that are small enough, or can't be split as all hashes are one."""
    fits = buckets.groupBy("depth", "bucket").agg(
        F.sum("n_bytes").alias("n_bytes"), F.min("low").alias("low"), F.max("high").alias("high")).where(
        (F.col("n_bytes") <= max_bytes) | (F.col("low") == F.col("high"))).select("depth", "bucket")
    halves = [F.shiftleft("bucket", 1).bitwiseOR(F.lit(half).cast("bigint")) for half in (0, 1)]
    within = fits.select((F.col("depth") + 1).alias("depth"), F.explode(F.array(*halves)).alias("bucket"))
    return fits.join(within, ["depth", "bucket"], "left_anti")


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """doc_id, n_bytes (of its text in UTF-8) and shard for every row of ``docs``.

    A shard is named by its hash prefix in binary ('' if one shard holds all) and has at
    most ``max_bytes`` bytes of text. Rows with the same doc_id, or none, stay together: only
    if they alone exceed the limit, they are a larger shard of their own. A null text
    has 0 bytes.
    """
    staging = Staging(docs.sparkSession, "shards")
    sized = staging.keep(docs.select(
        "doc_id", F.xxhash64("doc_id").alias("code"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")), "sized")
    total = sized.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    begin, end = 0, min(64, SPARE_BITS + math.ceil(math.log2(max(1, total / max_bytes))))
    placed, waiting = [], sized
    while True:
        cells = waiting.groupBy(_prefix(F.lit(end)).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.min("code").alias("low"), F.max("code").alias("high"))
        cells = staging.keep(cells, f"cells-{end}")
        leaves = staging.keep(_leaves(_buckets(cells, begin, end), max_bytes), f"leaves-{end}")
        least = leaves.agg(F.min("depth")).first()[0]
        places = _buckets(cells, end if least is None else least, end).select("cell", "depth", "bucket")
        directory = staging.keep(cells.select("cell").join(
            places.join(leaves, ["depth", "bucket"]).select("cell", "depth"), "cell", "left"), f"directory-{end}")
        found = waiting.withColumn("cell", _prefix(F.lit(end))).join(directory, "cell")
        bits = F.lpad(F.bin(_prefix(F.col("depth"))), F.col("depth"), F.lit("0"))
        placed.append(found.where("depth is not null").select("doc_id", "n_bytes", bits.alias("shard")))
        if end == 64 or directory.where("depth is null").isEmpty():
            break
        waiting = found.where("depth is null").select("doc_id", "code", "n_bytes")
        begin, end = end + 1, min(64, end + 8)
    out = placed[0]
    for more in placed[1:]:
        out = out.union(more)
    return out


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> DataFrame:
    """Write the rows of ``docs`` as Parquet, one folder per shard of ``assign_shards``.

    Returns them as stored, with the shard in column ``_shard``.
    """
    names = shards.select(F.col("shard").alias(SHARD)).distinct()
    # Texts are shuffled once, by the bits that all shard names have, which brings a shard to one task.
    common = names.agg(F.min(F.length(SHARD))).first()[0] or 0
    names = names.withColumn("_begin", F.left(SHARD, F.lit(common))).hint("shuffle_hash")
    coded = docs.withColumn("_code", F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0"))
    placed = coded.join(names, (F.left("_code", F.lit(common)) == F.col("_begin")) & F.startswith("_code", SHARD))
    stored = write_labelled(placed.drop("_code", "_begin"), SHARD, path)
    return stored.withColumn(SHARD, F.coalesce(SHARD, F.lit("")))  # the folder of the only shard has no name
