"""Per-window top-N rankings and their printable reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import col_, utc_text


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= n`` is planned as a group limit applied on both sides of
    the shuffle, so each task ships at most ``n`` rows per group, however big
    the group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def ranked_counts(counts: DataFrame, key: str, n: int, window_col: str = "window_end",
                  count_col: str = "cnt") -> DataFrame:
    """Top ``n`` keys per window by count descending, ties by key ascending.

    Output: ``window_end, rank, key, cnt``.
    """
    ranked = top_n(counts, [window_col], [F.desc(count_col), F.asc(key)], n)
    return ranked.select(window_col, F.col("rank").cast("int").alias("rank"), key, count_col)


def leading_counts(counts: DataFrame, n: int, window_col: str, count_col: str = "cnt") -> DataFrame:
    """The rows that can be among the ``n`` largest counts of their window, ties included.

    Most keys have one of a few small counts. How many keys have each count is found without sorting them, and
    a ranking of what is left then sorts few rows. ``counts`` is read twice, so it should be stored.
    """
    larger = F.sum("_keys").over(Window.partitionBy(window_col).orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1))
    least = (counts.groupBy(window_col, count_col).agg(F.count("*").alias("_keys")).withColumn("_larger", larger)
             .where(F.coalesce("_larger", F.lit(0)) < n).groupBy(window_col).agg(F.min(count_col).alias("_least")))
    return counts.join(F.broadcast(least), window_col).where(F.col(count_col) >= F.col("_least")).drop("_least")


def text_report(ranked: DataFrame, key: str, count_col: str = "cnt", window_col: str = "window_end",
                key_label: str | None = None, count_label: str | None = None,
                rule: str = "=" * 20) -> DataFrame:
    """One printable block per window: ``window_end, report``.

    The block is a rule, ``window end: <yyyy-MM-dd HH:mm:ss>`` in UTC, one
    ``No <rank>: <key> = <k> <count> = <c>`` line per rank, and a closing rule,
    joined by newlines. The ranking per window is small (top N), so gathering
    it into one row is bounded.
    """
    key_label = key_label or key
    count_label = count_label or count_col
    lines = (ranked.groupBy(window_col)
             .agg(F.array_sort(F.collect_list(F.struct("rank", key, count_col))).alias("_r")))
    body = F.transform("_r", lambda r: F.format_string(
        f"No %d: {key_label} = %s {count_label} = %s",
        r["rank"], r[key].cast("string"), r[count_col].cast("string")))
    head = F.array(F.lit(rule), F.concat(F.lit("window end: "), utc_text(col_(window_col))))
    report = F.array_join(F.concat(head, body, F.array(F.lit(rule))), "\n")
    return lines.select(window_col, report.alias("report"))
