"""App marketing statistics and regional ad clicks with a click-fraud cap.

Marketing rows carry ``user_id, behavior, channel`` and ``epoch_ms``; ad
clicks carry ``seq, user_id, ad_id, province, city, epoch_s``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import millis_to_ts, utc_date_with_offset
from shoplens.operators.caps import CLICK_WARNING, blacklist, capped, number_first
from shoplens.operators.ordered import prior_max
from shoplens.operators.ranking import ranked_counts
from shoplens.operators.windows import DAY, HOUR, MINUTE, floor_div, sliding_counts

UNINSTALL = "UNINSTALL"
MS = 1000
UTC_PLUS_8 = 8 * HOUR


def without_uninstalls(actions: DataFrame) -> DataFrame:
    """Drop actions whose behaviour is exactly ``UNINSTALL``; a NULL behaviour stays."""
    return actions.where(~F.col("behavior").eqNullSafe(F.lit(UNINSTALL)))


def channel_counts(actions: DataFrame, size: int = HOUR, slide: int = 5) -> DataFrame:
    """Actions per channel, behaviour and sliding window (seconds), uninstalls excluded.

    Groups keep values exactly as stored; NULL is a group of its own.
    Output: ``channel, behavior, window_end, cnt``.
    """
    return sliding_counts(without_uninstalls(actions), ["channel", "behavior"], "epoch_ms",
                          size * MS, slide * MS, to_ts=millis_to_ts)


def marketing_totals(actions: DataFrame, size: int = HOUR, slide: int = 5) -> DataFrame:
    """All actions but uninstalls per sliding window: ``window_end, cnt``."""
    return sliding_counts(without_uninstalls(actions), [], "epoch_ms", size * MS, slide * MS,
                          to_ts=millis_to_ts)


def install_attribution(actions: DataFrame) -> DataFrame:
    """Installs per day and channel of the user's last click before, in (time, seq) order.

    A user's clicks and installs are scanned in time blocks, so a user with a large share of
    the log is no single task. Output: ``day, clicked, channel, installs, users``.
    """
    click = F.when(F.col("behavior") == "CLICK", F.struct("epoch_ms", "seq", "channel"))
    steps = actions.where(F.col("behavior").isin("CLICK", "INSTALL") & millis_to_ts("epoch_ms").isNotNull())
    credited = prior_max(steps.withColumn("_click", click), ["epoch_ms", "seq"], "_click", "_last", keys=["user_id"])
    day = F.date_add(F.lit("1970-01-01").cast("date"), floor_div("epoch_ms", DAY * MS).cast("int"))
    return credited.where(F.col("behavior") == "INSTALL").groupBy(
        day.alias("day"), F.col("_last").isNotNull().alias("clicked"), F.col("_last.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("installs"), F.count_distinct("user_id").alias("users"))


def shared_visitors(actions: DataFrame, log_entries: int = 17) -> DataFrame:
    """day, channel_a, channel_b, shared, reached: users that two channels both reach, and that either does.

    Uninstalls, a NULL channel and times that no timestamp can hold are left out. A channel's users of a day are a
    theta sketch of at most 2 ** ``log_entries`` hashes, exact below that and then within about 0.3 % of what the
    two channels reach. Only sketches, one per channel and day, meet each other.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), floor_div("epoch_ms", DAY * MS).cast("int"))
    sketches = without_uninstalls(actions).where(F.col("channel").isNotNull() & millis_to_ts("epoch_ms").isNotNull()).groupBy(
        day.alias("day"), "channel").agg(F.theta_sketch_agg("user_id", log_entries).alias("users"))
    a, b = (sketches.select("day", F.col("channel").alias(f"channel_{x}"), F.col("users").alias(x)) for x in "ab")
    return a.join(b, "day").where("channel_a < channel_b").select(
        "day", "channel_a", "channel_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"),
        F.theta_sketch_estimate(F.theta_union("a", "b", log_entries)).alias("reached"))


def click_day(clicks: DataFrame, utc_offset: int = UTC_PLUS_8) -> DataFrame:
    """Add ``day``: the calendar date of the click at a fixed UTC offset."""
    return clicks.withColumn("day", utc_date_with_offset(F.col("epoch_s"), utc_offset))


def capped_clicks(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """Each user's first ``limit`` clicks per ad over the whole log, in arrival order."""
    return capped(clicks, ("user_id", "ad_id"), limit)


def blacklist_warnings(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """One warning per user and ad on click ``limit + 1``: ``user_id, ad_id, warning_msg, seq``."""
    return blacklist(clicks, ("user_id", "ad_id"), limit)


def daily_capped_clicks(clicks: DataFrame, limit: int = 100, utc_offset: int = UTC_PLUS_8) -> DataFrame:
    """The first ``limit`` clicks per user, ad and local day; the count restarts each day."""
    return capped(click_day(clicks, utc_offset), ("user_id", "ad_id", "day"), limit).drop("day")


def daily_blacklist(clicks: DataFrame, limit: int = 100, utc_offset: int = UTC_PLUS_8) -> DataFrame:
    """One warning per user, ad and local day on that day's click ``limit + 1``."""
    return blacklist(click_day(clicks, utc_offset), ("user_id", "ad_id", "day"), limit)


def province_counts(passing: DataFrame, size: int = HOUR, slide: int = 5 * MINUTE) -> DataFrame:
    """Clicks per province and sliding window: ``province, window_end, cnt``."""
    return sliding_counts(passing, ["province"], "epoch_s", size, slide)


def province_counts_and_warnings(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """The counts of capped clicks and the warnings of who went over the cap, from one numbering of the clicks.

    Output: ``province, window_end, cnt`` of the counts and ``user_id, ad_id, warning_msg, seq`` of the
    warnings; each leaves the other's columns NULL.
    """
    numbered = number_first(clicks, ("user_id", "ad_id"), "seq", limit + 1)
    warnings = numbered.where(F.col("click_no") > limit).select(
        "user_id", "ad_id", F.lit(CLICK_WARNING.format(limit=limit)).alias("warning_msg"), "seq")
    return province_counts(numbered.where(F.col("click_no") <= limit)).unionByName(warnings, allowMissingColumns=True)


def province_ranking(passing: DataFrame, n: int = 3, size: int = HOUR, slide: int = 5 * MINUTE) -> DataFrame:
    """Top ``n`` provinces per window: ``window_end, rank, province, cnt``."""
    return ranked_counts(province_counts(passing, size, slide), "province", n)
