"""Equi-joins with an event-time band, and reconciliation built on them.

A band join pairs ``left`` and ``right`` rows with equal keys and
``l_t + lower <= r_t <= l_t + upper``. Joining on the key alone would compare
every pair of a key; a key that repeats across the whole history (a reused
transaction id) then lands in one task with a quadratic pair count. Both
sides also get a time bucket of ``width`` seconds: the left row keeps the
bucket of ``l_t``, and each right row is copied to the buckets its band can
reach (``[r_t - upper, r_t - lower]``, at most two when ``width`` covers the
band). Exactly one copy of a matching right row meets the left row, so pairs
are neither lost nor repeated, and only nearby rows are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.windows import floor_div


def _bucketed_right(right: DataFrame, r_t: str, lower: int, upper: int, width: int) -> DataFrame:
    first = floor_div(F.col(r_t) - F.lit(upper), width)
    last = floor_div(F.col(r_t) - F.lit(lower), width)
    return right.withColumn("_bkt", F.explode(F.sequence(first, last)))


def band_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
              l_t: str, r_t: str, lower: int, upper: int, how: str = "inner",
              width: int | None = None) -> DataFrame:
    """Join rows with equal keys and ``l_t + lower <= r_t <= l_t + upper``.

    ``how`` is ``inner``, ``left_outer``, ``left_semi`` or ``left_anti``; ``l_t`` and
    ``r_t`` are integer times in the same unit. Unless only left rows come out, the two
    sides must not share column names. The bucket columns are dropped from the result.
    """
    if lower > upper:
        raise ValueError("lower bound above upper bound")
    width = width or max(60, 2 * (upper - lower))
    lb = left.withColumn("_lbkt", floor_div(F.col(l_t), width))
    rb = _bucketed_right(right, r_t, lower, upper, width)
    cond: Column = F.lit(True)
    for lk, rk in zip(left_keys, right_keys, strict=True):
        cond = cond & (lb[lk] == rb[rk])
    cond = (cond & (lb["_lbkt"] == rb["_bkt"])
            & (rb[r_t] >= lb[l_t] + F.lit(lower)) & (rb[r_t] <= lb[l_t] + F.lit(upper)))
    joined = lb.join(rb, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_lbkt")
    return joined.drop(rb["_bkt"]).drop(lb["_lbkt"])
