"""Items that the same customers buy."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(events: DataFrame, one_in: int = 2000, least: int = 2) -> DataFrame:
    """items, customers: every set of two or more items that enough customers have all bought.

    Enough are ``least`` and one in ``one_in`` of all customers with a purchase. Items that too few customers buy are
    in no such set and go before baskets are gathered; the sets are then mined from shared prefix trees, without
    listing the pairs of a basket.
    """
    bought = events.where(F.col("behavior") == "buy").select("user_id", "item_id").distinct()
    customers = bought.select("user_id").distinct().count()
    enough = max(least, -(-customers // one_in))
    popular = bought.groupBy("item_id").count().where(F.col("count") >= enough).select("item_id")
    baskets = bought.join(popular, "item_id").groupBy("user_id").agg(F.collect_list("item_id").alias("items")).where(
        F.size("items") > 1).select("items").persist()
    share = min(1.0, (enough - 0.5) / max(1, baskets.count()))
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    baskets.unpersist()
    return sets.where((F.size("items") > 1) & (F.col("freq") >= enough)).select(
        F.sort_array("items").alias("items"), F.col("freq").alias("customers"))
