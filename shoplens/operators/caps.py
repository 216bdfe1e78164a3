"""Per-key click caps and the blacklist warnings they raise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLICK_WARNING = "click over {limit} times"


def number_first(df: DataFrame, keys: Sequence[str], order_col: str, upto: int,
                 out: str = "click_no") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order_col`` order and keep numbers ``<= upto``.

    The filter on ``row_number`` becomes a group limit that runs before the
    shuffle too, so a key with millions of clicks sends at most ``upto`` rows
    per task instead of all of them.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= upto)


def capped(df: DataFrame, keys: Sequence[str] = ("user_id", "ad_id"), limit: int = 100,
           order_col: str = "seq") -> DataFrame:
    """Rows numbered ``1..limit`` per key in arrival order; later rows are dropped."""
    return number_first(df, keys, order_col, limit).drop("click_no")


def blacklist(df: DataFrame, keys: Sequence[str] = ("user_id", "ad_id"), limit: int = 100,
              order_col: str = "seq") -> DataFrame:
    """One warning per key, at its row ``limit + 1``: ``keys..., warning_msg, seq``."""
    numbered = number_first(df, keys, order_col, limit + 1)
    return (numbered.where(F.col("click_no") == limit + 1)
            .select(*keys, F.lit(CLICK_WARNING.format(limit=limit)).alias("warning_msg"),
                    F.col(order_col).alias("seq")))
