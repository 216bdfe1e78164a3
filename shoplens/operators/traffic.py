"""Shop traffic: trending items, page views and visitor counts over behaviour events.

Inputs are behaviour rows with at least ``user_id, item_id, category_id,
behavior`` and an integer event time in epoch seconds (``epoch_s`` by default).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import seconds_to_ts, user_hash_offset
from shoplens.operators.ordered import Blocks, running_index
from shoplens.operators.ranking import ranked_counts, text_report
from shoplens.operators.windows import (
    DAY, HOUR, MINUTE, floor_div, sliding_counts, tumbling_counts, tumbling_end, windows_per_row,
)

PAGE_VIEW = "pv"


def page_views(events: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Rows whose behaviour is exactly ``behavior`` (case and spaces matter)."""
    return events.where(F.col("behavior") == F.lit(behavior))


def item_view_counts(events: DataFrame, size: int = HOUR, slide: int = 5 * MINUTE,
                     t: str = "epoch_s") -> DataFrame:
    """Page views per item and sliding window: ``item_id, window_end, cnt``."""
    return sliding_counts(page_views(events), ["item_id"], t, size, slide)


def hot_items(events: DataFrame, n: int = 5, size: int = HOUR, slide: int = 5 * MINUTE,
              t: str = "epoch_s") -> DataFrame:
    """Top ``n`` items per window by page views: ``window_end, rank, item_id, cnt``."""
    return ranked_counts(item_view_counts(events, size, slide, t), "item_id", n)


def hot_categories(events: DataFrame, n: int = 3, size: int = HOUR, slide: int = 5 * MINUTE,
                   t: str = "epoch_s") -> DataFrame:
    """Top ``n`` categories per window by page views (unknown category left out)."""
    views = page_views(events).where(F.col("category_id").isNotNull())
    counts = sliding_counts(views, ["category_id"], t, size, slide)
    return ranked_counts(counts, "category_id", n)


def hot_items_text_report(events: DataFrame, n: int = 5, size: int = HOUR, slide: int = 5 * MINUTE,
                          t: str = "epoch_s") -> DataFrame:
    """One text block per window with its top ``n`` items: ``window_end, report``."""
    return text_report(hot_items(events, n, size, slide, t), "item_id", "cnt")


def hot_items_by_visitors(events: DataFrame, n: int = 5, size: int = HOUR,
                          t: str = "epoch_s") -> DataFrame:
    """Top ``n`` items per tumbling window by distinct visitors: ``window_end, rank, item_id, visitors``.

    The distinct count is planned as a de-duplication on (window, item, user)
    followed by a count, both with partial aggregation, so a popular item's
    visitors are spread over all tasks.
    """
    visitors = (page_views(events)
                .groupBy(tumbling_end(t, size).alias("window_end"), "item_id")
                .agg(F.count_distinct("user_id").alias("visitors")))
    return ranked_counts(visitors, "item_id", n, count_col="visitors")


def page_view_totals(events: DataFrame, size: int = HOUR, t: str = "epoch_s") -> DataFrame:
    """Page views per tumbling window: ``window_end, cnt``."""
    return tumbling_counts(page_views(events), [], t, size)


def page_view_totals_salted(events: DataFrame, size: int = HOUR, salts: int = 10,
                            t: str = "epoch_s") -> DataFrame:
    """The same counts in two explicit steps: per window and salt, then per window.

    The salt is a hash of the arrival number, so a retried task recomputes the
    same split. Spark's partial aggregation already combines before the
    shuffle; this form spreads a single very hot window over ``salts`` reducers.
    """
    salt = F.pmod(F.xxhash64("seq"), F.lit(salts))
    partial = (page_views(events)
               .groupBy(tumbling_end(t, size).alias("window_end"), salt.alias("salt"))
               .agg(F.count(F.lit(1)).alias("part")))
    return partial.groupBy("window_end").agg(F.sum("part").cast("bigint").alias("cnt"))


def behavior_counts(events: DataFrame, size: int = HOUR, t: str = "epoch_s") -> DataFrame:
    """Rows per behaviour value (as stored, NULL included) and tumbling window."""
    return tumbling_counts(events, ["behavior"], t, size)


def unique_visitors(events: DataFrame, size: int = HOUR, t: str = "epoch_s") -> DataFrame:
    """Exact distinct visitors among page views per tumbling window: ``window_end, cnt``."""
    return (page_views(events).groupBy(tumbling_end(t, size).alias("window_end"))
            .agg(F.count_distinct("user_id").alias("cnt")))


def daily_unique_visitors(events: DataFrame, t: str = "epoch_s") -> DataFrame:
    """Exact distinct visitors among page views per UTC day."""
    return unique_visitors(events, DAY, t)


def unique_visitors_approx(events: DataFrame, size: int = HOUR, lg_k: int = 14,
                           t: str = "epoch_s") -> DataFrame:
    """Estimated distinct visitors per tumbling window from a fixed-size HLL sketch.

    Each window keeps one sketch of ``2**lg_k`` registers (16 KiB at the
    default) however many visitors it has; sketches from different tasks are
    merged, never the visitor ids. Below a few thousand visitors the sketch
    keeps hashed ids in list or set form and the estimate is exact up to
    hash collisions; above it the relative standard error is about 0.8%.
    """
    return (page_views(events).groupBy(tumbling_end(t, size).alias("window_end"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("cnt")))


def visitor_offsets(events: DataFrame, bits: int = 29, seed: int = 61) -> DataFrame:
    """Page views with ``offset``: the visitor's position in a ``2**bits`` bitmap."""
    return page_views(events).withColumn("offset", user_hash_offset(F.col("user_id"), bits, seed))


def uv_bitmap(events: DataFrame, size: int = HOUR, bits: int = 29, seed: int = 61,
              t: str = "epoch_s") -> DataFrame:
    """Distinct bitmap offsets per tumbling window: ``window_end, cnt``.

    Offsets are gathered in 32768-bit bitmap chunks per window (4 KiB each,
    built with partial aggregation), and the set bits are summed over chunks.
    Colliding visitors share a bit, so counts never exceed the exact ones.
    """
    offs = visitor_offsets(events, bits, seed).withColumn("window_end", tumbling_end(t, size))
    chunks = (offs.groupBy("window_end", F.bitmap_bucket_number("offset").alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bitmap")))
    return chunks.groupBy("window_end").agg(F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("cnt"))


def uv_running(events: DataFrame, size: int = HOUR, bits: int = 29, seed: int = 61,
               t: str = "epoch_s", rows_per_block: int = 1_000_000,
               blocks: Blocks | None = None) -> DataFrame:
    """The running visitor count of each window, one row per newly set offset.

    A page view emits when its offset is first set in the window, in arrival
    order: ``window_end, cnt, seq`` with ``cnt`` = 1, 2, ... per window.
    ``blocks`` cut ``seq``; planned on the events' own ``seq`` they spare a
    second run of the first-offset aggregation.
    """
    offs = visitor_offsets(events, bits, seed).withColumn("window_end", tumbling_end(t, size))
    firsts = offs.groupBy("window_end", "offset").agg(F.min("seq").alias("seq"))
    numbered = running_index(firsts, ["window_end"], "seq", out="cnt", rows_per_block=rows_per_block,
                             blocks=blocks)
    return numbered.select("window_end", "cnt", "seq")


def hot_items_approx(events: DataFrame, n: int = 5, size: int = HOUR, slide: int = 5 * MINUTE,
                     tracked: int = 10_000, candidates: int = 50, t: str = "epoch_s") -> DataFrame:
    """Approximate top ``n`` items per sliding window from sketches of bounded size.

    Each ``slide``-wide pane is one frequent-items sketch that tracks at most ``tracked``
    items, updated row by row before the shuffle, and a window combines the sketches of its
    panes. So no item is ever counted exactly, and memory doesn't grow with the number of
    items. A count is off by at most a few times ``N / tracked`` (N = the window's page
    views), and exact while a window has fewer items than that. The leading ``candidates``
    are ranked again, so that equal counts go by item_id.
    """
    k = windows_per_row(size, slide)
    views = page_views(events).where(seconds_to_ts(t).isNotNull()).withColumn("pane", floor_div(t, slide))
    panes = views.groupBy("pane").agg(F.expr(f"approx_top_k_accumulate(item_id, {int(tracked)})").alias("sketch"))
    windows = (panes.withColumn("e", F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + k)))
               .groupBy("e").agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch")))
    leaders = windows.select("e", F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(candidates)})")).alias("top"))
    counted = leaders.select(F.col("top.item").alias("item_id"), seconds_to_ts(F.col("e") * slide).alias("window_end"),
                             F.col("top.count").alias("cnt")).where("window_end is not null")
    return ranked_counts(counted, "item_id", n)


def behavior_messages(events: DataFrame, topic: str = "hotitems") -> DataFrame:
    """One unkeyed comma-separated message per behaviour row: ``seq, topic, value``.

    Fields are user_id, item_id, category_id, behavior and epoch_s; a NULL
    field is written as an empty field, so every message has four commas.
    """
    fields: list[Column] = [F.coalesce(F.col(c).cast("string"), F.lit(""))
                            for c in ("user_id", "item_id", "category_id", "behavior", "epoch_s")]
    return events.select("seq", F.lit(topic).alias("topic"), F.concat_ws(",", *fields).alias("value"))
