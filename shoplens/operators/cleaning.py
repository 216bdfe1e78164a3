"""Turning the raw behaviour log into one row per event."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The behaviours that analyses know.
BEHAVIORS = ("pv", "cart", "fav", "buy")
EVENT = ["user_id", "item_id", "behavior", "epoch_s"]


def clean_behavior(behavior: str = "behavior") -> Column:
    """A behaviour without the spaces around it and with A-Z in lower case."""
    return F.translate(F.trim(behavior), ascii_uppercase, ascii_lowercase)


def set_aside(events: DataFrame) -> DataFrame:
    """The rows without a known behaviour, as they came, with ``bad_reason``."""
    known = F.coalesce(clean_behavior().isin(*BEHAVIORS), F.lit(False))
    reason = F.when(F.col("behavior").isNull(), "no behavior").otherwise("unknown behavior")
    return events.where(~known).withColumn("bad_reason", reason)


def merge_deliveries(events: DataFrame) -> DataFrame:
    """One row per event: ``seq, user_id, item_id, category_id, behavior, epoch_s, deliveries``.

    Rows alike in user, item, cleaned behaviour and time are deliveries of one event, which takes
    number and category of the first. A missing category is that of the item's latest row that has one,
    rows without a known behaviour included. Only events that lack their category are joined with
    the items' categories; the others aren't moved again.
    """
    kept = events.withColumn("behavior", clean_behavior()).where(F.col("behavior").isin(*BEHAVIORS))
    merged = kept.groupBy(*EVENT).agg(
        F.min("seq").alias("seq"), F.min_by("category_id", "seq").alias("category_id"), F.count("*").alias("deliveries"))
    latest = events.where("category_id is not null").groupBy("item_id").agg(
        F.max_by("category_id", "seq").alias("category_id"))
    filled = merged.where("category_id is null").drop("category_id").join(latest, "item_id", "left")
    return merged.where("category_id is not null").unionByName(filled).select(
        "seq", "user_id", "item_id", "category_id", "behavior", "epoch_s", "deliveries")
