"""Change points of the page-view rate: cumulative sums over the minutes of whole days.

Two sums add up by how much views exceed, or fall short of, the usual level, and start again at 0 instead of
going below. Such a sum is the total of all steps so far less the lowest total so far, which is a
running sum and a running minimum: both are computed block by block, whatever the length of the series.
Steps are whole numbers of a tiny unit, so that blocks of any size give the same sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import seconds_to_ts
from shoplens.operators.ordered import DEFAULT_ROWS_PER_BLOCK, plan_blocks, prior_max, prior_sum
from shoplens.operators.traffic import page_views
from shoplens.operators.windows import DAY, MINUTE, floor_div

MINUTES_OF_DAY = DAY // MINUTE


def views_per_minute(events: DataFrame) -> DataFrame:
    """minute (number since 1970) and x, its page views. Times that no timestamp can hold are left out."""
    return page_views(events).where(seconds_to_ts("epoch_s").isNotNull()).groupBy(
        floor_div("epoch_s", MINUTE).alias("minute")).agg(F.count("*").alias("x"))


def change_points(counts: DataFrame, slack: float = 0.5, limit: float = 5,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """minute, direction (``up`` or ``down``), since: when a sum of ``counts`` (minute, x) first exceeds its limit.

    The series has all minutes of every day in ``counts``. The usual level is the mean of the hour of day, d the
    root mean square of the distance from it. ``slack`` and ``limit`` are in units of d. since is the first
    minute after the sum was last 0.
    """
    day = floor_div("minute", MINUTES_OF_DAY)
    minutes = counts.select((day * MINUTES_OF_DAY).alias("first")).distinct().select(
        F.explode(F.sequence("first", F.col("first") + MINUTES_OF_DAY - 1)).alias("minute"))
    series = minutes.join(counts, "minute", "left").select(
        "minute", F.coalesce("x", F.lit(0)).alias("x"), F.pmod(floor_div("minute", 60), F.lit(24)).alias("hour"))
    levels = series.groupBy("hour").agg(F.avg("x").alias("level"))  # 24 rows
    series = series.join(F.broadcast(levels), "hour")
    excess = F.col("x") - F.col("level")
    spread, steps = series.agg(F.sqrt(F.avg(excess * excess)), F.sum(F.abs(excess)) + F.count("*")).first()
    # So many units that the sum of all steps still fits 62 bits.
    unit = 2.0 ** (61 - math.ceil(math.log2((steps or 1) * (1 + slack * (spread or 0)))))
    slack, limit = slack * (spread or 0), F.lit(round(limit * (spread or 0) * unit))
    both = F.array(F.struct(F.lit("up").alias("direction"), (excess - slack).alias("step")),
                   F.struct(F.lit("down").alias("direction"), (-excess - slack).alias("step")))
    rows = series.select("minute", F.explode(both).alias("_s")).select(
        "minute", "_s.direction", F.round(F.col("_s.step") * unit).cast("bigint").alias("step"))

    key, blocks = ["direction"], plan_blocks(minutes, "minute", rows_per_block)
    rows = prior_sum(rows, "minute", "step", "total", keys=key, blocks=blocks)
    rows = prior_max(rows.withColumn("_down", -(F.col("total") + F.col("step"))), "minute", "_down", "_lowest", keys=key, blocks=blocks)
    before = F.col("total") + F.greatest(F.coalesce("_lowest", F.lit(0)), F.lit(0))
    rows = rows.select("minute", "direction", "step", before.alias("before"))
    rows = rows.withColumn("start", F.when(F.col("before") == 0, F.col("minute")))
    rows = prior_max(rows, "minute", "start", "started", keys=key, blocks=blocks)
    changed = (F.col("before") <= limit) & (F.col("before") + F.col("step") > limit)
    return rows.where(changed).select(
        F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute"), "direction",
        F.timestamp_seconds(F.greatest("start", "started") * MINUTE).alias("since"))
