"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import Staging


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame, staging: Staging, name: str) -> DataFrame:
    """(node, component) of every node with a link: the smallest node it can reach.

    ``links`` has columns a and b. Alternating stars: every node tells its larger, then
    its smaller neighbours of the smallest node it knows, until each component is one
    star around its smallest node. That takes a number of rounds that grows with the
    logarithm of the longest path; each works on whole tables and keeps none in memory.
    """
    now = staging.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a > b").distinct(), f"{name}-0")
    before, k = None, 0
    while (seen := _fingerprint(now)) != before:
        before, k = seen, k + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = staging.keep(larger.where("a > b").distinct(), f"{name}-{k}-large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large.join(least, "a")
        star = smaller.select("a", F.col("least").alias("b")).union(
            smaller.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        now = staging.keep(star.distinct(), f"{name}-{k}")
        staging.drop(f"{name}-{k}-large", f"{name}-{k - 1}")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
