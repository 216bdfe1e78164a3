"""Event-time windows over integer epoch times.

Windows are ``[end - size, end)`` with ``end`` a multiple of ``slide`` since the
epoch, so a time ``t`` lies in the windows whose end index ``e`` (window end =
``e * slide``) runs from ``floor(t / slide) + 1`` to ``floor(t / slide) + size / slide``.
Every row therefore covers a closed range of window indices, and a sliding
count is a count of covering ranges per index.

``interval_counts`` computes those counts without exploding every row into
each of its windows (720 copies for an hour every five seconds). Rows are first
pre-aggregated per distinct ``(key, lo, hi)`` range, which the partial hash
aggregate does before the shuffle. Each range becomes a ``+c`` at ``lo`` and a
``-c`` at ``hi + 1``; a running sum in index order gives the count at every
index where it changes, and the indices between two changes repeat the last
count. To keep the running sum parallel for hot keys and for unkeyed counts,
the index line is cut into blocks of ``block_len`` indices and ranges are split
at block edges, so that every ``(key, block)`` is summed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import col_, seconds_to_ts

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400


def floor_div(value: str | Column, divisor: int) -> Column:
    """Exact integer floor division of a BIGINT by a positive constant.

    ``v - pmod(v, d)`` is a multiple of ``d``, so the integral ``div`` (which
    truncates) is exact and stays in 64-bit integers for any magnitude.
    """
    v = col_(value)
    d = F.lit(divisor).cast("bigint")
    return F.call_function("div", v - F.pmod(v, d), d)


def windows_per_row(size: int, slide: int) -> int:
    if size % slide:
        raise ValueError(f"window size {size} must be a multiple of the slide {slide}")
    return size // slide


def first_window(t: str | Column, slide: int) -> Column:
    """Index of the earliest window end after ``t`` (the first window holding it)."""
    return floor_div(t, slide) + 1


def last_window(t: str | Column, size: int, slide: int) -> Column:
    """Index of the last window holding ``t``."""
    return floor_div(t, slide) + windows_per_row(size, slide)


def interval_counts(rows: DataFrame, keys: Sequence[str], lo: Column, hi: Column,
                    block_len: int = 4096, counted: DataFrame | None = None) -> DataFrame:
    """Per key and integer index ``e``, the number of rows with ``lo <= e <= hi``.

    Returns ``keys..., e, cnt`` for every index with ``cnt > 0``. Rows with
    ``lo > hi`` (no admissible window) count nowhere. ``counted``, rows of the
    same form, are earlier counts to go on from.
    """
    keys = list(keys)
    L = int(block_len)
    ranges = (rows.select(*keys, lo.cast("bigint").alias("_lo"), hi.cast("bigint").alias("_hi"))
              .where(F.col("_lo") <= F.col("_hi"))
              .groupBy(*keys, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_c")))
    if counted is not None:
        ranges = ranges.unionByName(counted.select(
            *keys, F.col("e").alias("_lo"), F.col("e").alias("_hi"), F.col("cnt").alias("_c")))
    # Split each range at block edges; with block_len >= the range length a
    # range falls into at most two blocks.
    pieces = ranges.select(
        *keys, "_lo", "_hi", "_c",
        F.explode(F.sequence(floor_div("_lo", L), floor_div("_hi", L))).alias("_b"),
    ).select(
        *keys, "_b", "_c",
        F.greatest(F.col("_lo"), F.col("_b") * L).alias("_plo"),
        F.least(F.col("_hi"), F.col("_b") * L + (L - 1)).alias("_phi"),
    )
    deltas = pieces.select(
        *keys, "_b",
        F.explode(F.array(
            F.struct(F.col("_plo").alias("e"), F.col("_c").alias("d")),
            F.struct((F.col("_phi") + 1).alias("e"), (-F.col("_c")).alias("d")),
        )).alias("_x"),
    ).select(*keys, "_b", F.col("_x.e").alias("e"), F.col("_x.d").alias("d"))
    ordered = Window.partitionBy(*keys, "_b").orderBy("e")
    running = F.sum("d").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    steps = (deltas.select(*keys, "e", running.alias("cnt"), F.lead("e").over(ordered).alias("_next"))
             .where(F.col("_next").isNotNull() & (F.col("_next") != F.col("e")) & (F.col("cnt") > 0)))
    return steps.select(*keys, F.explode(F.sequence(F.col("e"), F.col("_next") - 1)).alias("e"),
                        F.col("cnt").cast("bigint").alias("cnt"))


def sliding_counts(rows: DataFrame, keys: Sequence[str], t: str | Column, size: int, slide: int,
                   admit_from: Column | None = None, to_ts=seconds_to_ts) -> DataFrame:
    """Row counts per key and sliding window: ``keys..., window_end, cnt``.

    ``t`` is the event time as an integer (seconds unless ``to_ts`` says
    otherwise); ``size`` and ``slide`` are in the same unit. ``admit_from`` is
    an optional per-row index of the first window that may still count the row
    (late-data rules); earlier windows skip it. Rows whose time no timestamp
    can hold count nowhere, and neither do windows with such an end.
    """
    k = windows_per_row(size, slide)
    lo = first_window(t, slide)
    if admit_from is not None:
        lo = F.greatest(lo, admit_from)
    hi = last_window(t, size, slide)
    counted = interval_counts(rows.where(to_ts(t).isNotNull()), keys, lo, hi, block_len=max(8 * k, 64))
    return counted.select(*keys, to_ts(F.col("e") * F.lit(slide)).alias("window_end"), "cnt").where(
        F.col("window_end").isNotNull())


def tumbling_index(t: str | Column, size: int) -> Column:
    """Index of the tumbling window holding ``t``; its end is ``(index + 1) * size``."""
    return floor_div(t, size) + 1


def tumbling_end(t: str | Column, size: int, to_ts=seconds_to_ts) -> Column:
    """End of the tumbling window holding ``t``, as a timestamp (NULL if none can hold it)."""
    return F.when(to_ts(t).isNotNull(), to_ts(tumbling_index(t, size) * F.lit(size)))


def tumbling_counts(rows: DataFrame, keys: Sequence[str], t: str | Column, size: int,
                    to_ts=seconds_to_ts) -> DataFrame:
    """Row counts per key and tumbling window: ``keys..., window_end, cnt``."""
    return (rows.groupBy(*keys, tumbling_end(t, size, to_ts).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("cnt")).where(F.col("window_end").isNotNull()))
