"""Items that a user may want to see next, learned from the steps that all users take between items.

A step leads from one item to the next one that the same user turns to within half an hour. There is at most one
step per row, so busy users and popular items list no pairs, and each user counts once per pair of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import seconds_to_ts
from shoplens.operators.ordered import with_previous
from shoplens.operators.windows import MINUTE

#: Items kept as followers of each item, and latest items of a user whose followers are suggested.
FOLLOWERS, LATEST = 20, 10
#: Users who must have taken a step.
LEAST = 3
#: Items with the most users, from which lists are filled up.
POPULAR = 1000
DIGITS = 9


def looks(events: DataFrame) -> DataFrame:
    """``user_id, item_id, last``: the items of each user, and when (time, ``seq``) the user last turned to them."""
    return events.groupBy("user_id", "item_id").agg(F.max(F.struct("epoch_s", "seq")).alias("last"))


def followers(events: DataFrame, keep: int = FOLLOWERS, least: int = LEAST, within: int = 30 * MINUTE) -> DataFrame:
    """``item_id, next_id, weight``: the items to which most users go on from each item.

    The weight is the share of the steps out of the item. A step that fewer than ``least`` users take says too little.
    """
    timed = events.where(seconds_to_ts("epoch_s").isNotNull()).select("user_id", "item_id", "epoch_s", "seq")
    moved = with_previous(timed, ["user_id"], ["epoch_s", "seq"], ["item_id", "epoch_s"]).where(
        (F.col("prev1_item_id") != F.col("item_id")) & (F.col("epoch_s") - F.col("prev1_epoch_s") < within))
    steps = moved.select("user_id", F.col("prev1_item_id").alias("item_id"), F.col("item_id").alias("next_id")).distinct(
    ).groupBy("item_id", "next_id").agg(F.count("*").alias("users"))
    out = steps.groupBy("item_id").agg(F.sum("users").alias("out"))
    weight = F.round(F.col("users") / F.col("out"), DIGITS)
    best = Window.partitionBy("item_id").orderBy(F.desc("weight"), "next_id")
    return (steps.where(F.col("users") >= least).join(out, "item_id").select("item_id", "next_id", weight.alias("weight"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep).drop("place"))


def recommend(seen: DataFrame, follows: DataFrame, n: int = 10, latest: int = LATEST, popular: int = POPULAR) -> DataFrame:
    """``user_id, rank, item_id, score``: ``n`` items for each user that the user hasn't turned to yet.

    ``seen`` comes from ``looks`` and ``follows`` from ``followers``. First come followers of the user's ``latest``
    items, by the sum of their weights. Lists that are still short are filled up, with score 0, from the ``popular``
    items with the most users; only who knows nearly all of these can get fewer than ``n``.
    """
    by_time = Window.partitionBy("user_id").orderBy(F.desc("last"), "item_id")
    recent = seen.withColumn("place", F.row_number().over(by_time)).where(F.col("place") <= latest)
    scored = recent.join(follows, "item_id").groupBy("user_id", F.col("next_id").alias("item_id")).agg(
        F.round(F.sum("weight"), DIGITS - 3).alias("score")).join(seen, ["user_id", "item_id"], "left_anti")
    by_score = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    chosen = scored.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= n).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "item_id", "score"))).alias("chosen"))

    top = [r.item_id for r in seen.groupBy("item_id").count().orderBy(F.desc("count"), "item_id").limit(popular).collect()]
    known = seen.groupBy("user_id").agg(F.collect_list(F.when(F.col("item_id").isin(top), F.col("item_id"))).alias("known"))
    suggested = F.coalesce(F.transform("chosen", lambda c: F.struct(c.item_id.alias("item_id"), c.score.alias("score"))),
                           F.array().cast("array<struct<item_id: bigint, score: double>>"))
    both = known.join(chosen, "user_id", "left").withColumn("chosen", suggested)
    rest = F.array_except(F.array_except(F.lit(top).cast("array<bigint>"), "known"), F.col("chosen.item_id"))
    more = F.transform(rest, lambda i: F.struct(i.alias("item_id"), F.lit(0.0).alias("score")))
    filled = F.when(F.size("chosen") < n, F.slice(F.concat("chosen", more), 1, n)).otherwise(F.col("chosen"))
    return both.select("user_id", F.posexplode(filled).alias("at", "pick")).select(
        "user_id", (F.col("at") + 1).alias("rank"), "pick.item_id", "pick.score")
