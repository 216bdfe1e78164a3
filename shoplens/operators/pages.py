"""Trending pages from web-server requests, with allowed lateness and late output.

Inputs are parsed request rows ``seq, ip, user_id, ts, method, url`` (see
``shoplens.sources.lines.parse_access_log``). Lateness follows the replay of
a stream in arrival order: ``M`` is the largest event time among the good
lines that arrived before a row, and a window ending at ``end`` still takes
the row while ``end + delay + lateness > M``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ends_with_any
from shoplens.operators.ordered import DEFAULT_ROWS_PER_BLOCK, Blocks, prior_max, with_previous
from shoplens.operators.ranking import ranked_counts, text_report
from shoplens.operators.windows import DAY, MINUTE, floor_div, last_window, sliding_counts

STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")  # static files left out of page rankings
PAGE_SIZE = 10 * MINUTE
PAGE_SLIDE = 5
WATERMARK_DELAY = 1
ALLOWED_LATENESS = MINUTE


def page_requests(requests: DataFrame, method: str = "GET",
                  static_suffixes: Sequence[str] = STATIC_SUFFIXES) -> DataFrame:
    """Requests with exactly ``method`` whose url does not end in a static suffix."""
    return requests.where((F.col("method") == F.lit(method)) & ~ends_with_any("url", static_suffixes))


def with_event_seconds(requests: DataFrame) -> DataFrame:
    return requests.withColumn("t", F.unix_seconds("ts"))


def with_watermark_seen(requests: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                        blocks: Blocks | None = None) -> DataFrame:
    """Add ``t`` (epoch seconds) and ``m``: the largest ``t`` among earlier arrivals.

    ``blocks`` cut ``seq`` for the scan; plan them on the raw lines' ``seq``
    to avoid parsing every line once more just to find its range.
    """
    return prior_max(with_event_seconds(requests), "seq", "t", out="m", rows_per_block=rows_per_block,
                     blocks=blocks)


def page_view_counts(requests: DataFrame, size: int = PAGE_SIZE, slide: int = PAGE_SLIDE) -> DataFrame:
    """Requests per url and sliding window, late ones included: ``url, window_end, cnt``."""
    return sliding_counts(page_requests(with_event_seconds(requests)), ["url"], "t", size, slide)


def _first_open_window(slide: int, delay: int, lateness: int):
    # The first window index e with e * slide + delay + lateness > m.
    return floor_div(F.col("m") - F.lit(delay + lateness), slide) + 1


def counts_with_lateness(requests: DataFrame, size: int = PAGE_SIZE, slide: int = PAGE_SLIDE,
                         delay: int = WATERMARK_DELAY, lateness: int = ALLOWED_LATENESS,
                         rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                         blocks: Blocks | None = None) -> DataFrame:
    """Final per-url counts when each row only reaches windows still open for it.

    ``m`` is taken over all good requests before the method and url filters,
    as a stream's watermark would be.
    """
    seen = with_watermark_seen(requests, rows_per_block, blocks)
    kept = page_requests(seen)
    admit = F.when(F.col("m").isNotNull(), _first_open_window(slide, delay, lateness))
    return sliding_counts(kept, ["url"], "t", size, slide, admit_from=admit)


def hot_pages(requests: DataFrame, n: int = 3, size: int = PAGE_SIZE, slide: int = PAGE_SLIDE,
              delay: int = WATERMARK_DELAY, lateness: int = ALLOWED_LATENESS,
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, blocks: Blocks | None = None) -> DataFrame:
    """Top ``n`` urls per window by their late-tolerant count: ``window_end, rank, url, cnt``."""
    counts = counts_with_lateness(requests, size, slide, delay, lateness, rows_per_block, blocks)
    return ranked_counts(counts, "url", n)


def hot_pages_text_report(ranked: DataFrame) -> DataFrame:
    return text_report(ranked, "url", "cnt")


def late_requests(requests: DataFrame, size: int = PAGE_SIZE, slide: int = PAGE_SLIDE,
                  delay: int = WATERMARK_DELAY, lateness: int = ALLOWED_LATENESS,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, blocks: Blocks | None = None) -> DataFrame:
    """Kept requests that every one of their windows had already closed for."""
    seen = with_watermark_seen(requests, rows_per_block, blocks)
    last_end = last_window("t", size, slide) * F.lit(slide)
    late = page_requests(seen).where(F.col("m").isNotNull()
                                     & (last_end + F.lit(delay + lateness) <= F.col("m")))
    return late.select("seq", "ip", "user_id", "ts", "method", "url")


def branch_requests(requests: DataFrame) -> DataFrame:
    """day, branch, requests: how many requests (url, ts) lie in each branch of the site.

    A request lies in its page, the url up to the first '?', and in every beginning of it that ends in '/'.
    Requests are counted per page before pages are split up.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), floor_div(F.unix_seconds("ts"), DAY).cast("int"))
    per_page = requests.groupBy(day.alias("day"), F.substring_index("url", "?", 1).alias("page")).agg(F.count("*").alias("n"))
    page = F.col("page")
    slashes = F.length(page) - F.length(F.replace(page, F.lit("/"), F.lit("")))
    above = F.when(slashes > 0, F.transform(
        F.sequence(F.lit(1), slashes), lambda i: F.concat(F.call_function("substring_index", page, F.lit("/"), i), F.lit("/"))))
    branches = F.array_distinct(F.concat(F.array(page), F.coalesce(above, F.array().cast("array<string>"))))
    return per_page.select("day", "n", F.explode(branches).alias("branch")).groupBy("day", "branch").agg(
        F.sum("n").alias("requests"))


def _own_requests(found: pd.DataFrame, percent: float) -> pd.DataFrame:
    """The hot ones among the branches of one day, from the longest to the shortest."""
    own = dict(zip(found["branch"], found["requests"].astype(int)))
    hot = []
    for branch in sorted(own, key=len, reverse=True):
        if 100 * own[branch] >= percent * int(found["total"].iloc[0]):
            hot.append(branch)
            end = branch.find("/") + 1
            while 0 < end < len(branch):  # what lies in a hot branch no longer counts for those above
                own[branch[:end]] -= own[branch]
                end = branch.find("/", end) + 1
    return found[found["branch"].isin(hot)].assign(own_requests=lambda x: x["branch"].map(own))[
        ["day", "branch", "requests", "own_requests"]]


def hot_branches(requests: DataFrame, percent: float = 1) -> DataFrame:
    """day, branch, requests, own_requests of the branches that draw ``percent`` of a day's requests by themselves.

    A branch's own requests are those that lie in no longer hot branch. Only branches that hold ``percent`` of the
    requests at all can be hot. A day has at most 100 / ``percent`` of them side by side, so judging them
    is little work however many requests there are.
    """
    counted = branch_requests(requests)
    day = F.date_add(F.lit("1970-01-01").cast("date"), floor_div(F.unix_seconds("ts"), DAY).cast("int"))
    totals = requests.groupBy(day.alias("day")).agg(F.count("*").alias("total"))
    large = counted.join(totals, "day").where(100 * F.col("requests") >= percent * F.col("total"))
    return large.groupBy("day").applyInPandas(
        lambda found: _own_requests(found, percent), "day date, branch string, requests bigint, own_requests bigint")


def page_steps(requests: DataFrame, idle: int = 30 * MINUTE, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """from_page, to_page, steps: how often visitors went from one page to the next, ``from_page`` NULL where a visit begins.

    Visitors are known by their user id or, without one (``-``), by their address. A visit ends after ``idle`` seconds
    without a request. A page is the url up to the first '?'. Requesting the same page again is no step, which also keeps
    repeated log lines out.
    """
    visitor = F.when(F.col("user_id") != "-", F.col("user_id")).otherwise(F.col("ip"))
    views = with_event_seconds(requests).select(
        visitor.alias("visitor"), "t", "seq", F.substring_index("url", "?", 1).alias("page"))
    before = with_previous(views, ["visitor"], ["t", "seq"], ["t", "page"], rows_per_block=rows_per_block)
    return before.select(
        F.when(F.col("t") - F.col("prev1_t") < idle, F.col("prev1_page")).alias("from_page"),
        F.col("page").alias("to_page")).where(~F.col("from_page").eqNullSafe(F.col("to_page"))).groupBy(
        "from_page", "to_page").agg(F.count("*").alias("steps"))


def page_flows(steps: DataFrame) -> DataFrame:
    """``steps`` with those that leave the site (``to_page`` NULL), and each one's share of all that leave its page.

    Whoever comes to a page also leaves it, so a page's exits are the steps to it less the steps from it.
    """
    arrived = steps.groupBy(F.col("to_page").alias("from_page")).agg(F.sum("steps").alias("arrived"))
    left = steps.where("from_page is not null").groupBy("from_page").agg(F.sum("steps").alias("gone"))
    exits = arrived.join(left, "from_page", "left").select(
        "from_page", F.lit(None).cast("string").alias("to_page"),
        (F.col("arrived") - F.coalesce("gone", F.lit(0))).alias("steps")).where("steps > 0")
    visits = steps.where("from_page is null").groupBy("from_page").agg(F.sum("steps").alias("arrived"))
    totals = arrived.unionByName(visits).withColumnRenamed("from_page", "_page")
    flows = steps.unionByName(exits)
    return flows.join(totals, flows["from_page"].eqNullSafe(totals["_page"])).select(
        "from_page", "to_page", "steps", (F.col("steps") / F.col("arrived")).alias("share"))
