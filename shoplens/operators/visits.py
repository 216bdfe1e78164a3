"""What visitors do over a day and over weeks: sessions, purchase funnel, return visits.

Behaviour rows carry ``user_id, item_id, category_id, behavior, epoch_s``. Rows whose
time no timestamp can hold are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import seconds_to_ts
from shoplens.operators.windows import DAY, HOUR, MINUTE, floor_div, sliding_counts

VIEW, CART, BUY = "pv", "cart", "buy"


def _timed(events: DataFrame) -> DataFrame:
    return events.where(seconds_to_ts("epoch_s").isNotNull())


def _day(t: str = "epoch_s") -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), floor_div(t, DAY).cast("int"))


def sessions(events: DataFrame, idle: int = 30 * MINUTE) -> DataFrame:
    """Each user's rows cut where ``idle`` seconds or more pass between two of them.

    Rows of one user in one stretch ``[k * idle, (k + 1) * idle)`` are always in one
    session, so rows are added up per user, stretch and item first. Sessions are then found
    among stretches, of which even the busiest user has few. Output: ``user_id,
    session_start, session_end, events, views, items, bought``.
    """
    per_item = _timed(events).groupBy("user_id", floor_div("epoch_s", idle).alias("stretch"), "item_id").agg(
        F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == VIEW).alias("views"),
        F.coalesce(F.bool_or(F.col("behavior") == BUY), F.lit(False)).alias("bought"))
    stretches = per_item.groupBy("user_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    before = F.lag("last").over(in_order)
    opens = F.when(before.isNull() | (F.col("first") - before >= idle), F.col("first"))
    started = stretches.withColumn("opens", opens).select(
        "user_id", "stretch", F.last("opens", ignorenulls=True).over(in_order).alias("start"))
    return (per_item.join(started, ["user_id", "stretch"]).groupBy("user_id", "start").agg(
        F.max("last").alias("end"), F.sum("events").alias("events"), F.sum("views").alias("views"),
        F.count_distinct("item_id").alias("items"), F.bool_or("bought").alias("bought"))
        .select("user_id", F.timestamp_seconds("start").alias("session_start"),
                F.timestamp_seconds("end").alias("session_end"), "events", "views", "items", "bought"))


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Users per day and category who viewed, then put in the cart, then bought.

    A step counts at or after the earliest time of the step before it. Per user,
    category and day only the distinct seconds with a cart or a purchase are gathered.
    Output: ``day, category_id, viewed, carted, bought``.
    """
    def times(behavior: str) -> Column:
        return F.collect_set(F.when(F.col("behavior") == behavior, F.col("epoch_s")))

    steps = _timed(events).where("category_id is not null").groupBy("user_id", "category_id", _day().alias("day")).agg(
        F.min(F.when(F.col("behavior") == VIEW, F.col("epoch_s"))).alias("viewed"),
        times(CART).alias("carts"), times(BUY).alias("buys")).where("viewed is not null")
    carted = steps.withColumn("carted", F.array_min(F.filter("carts", lambda t: t >= F.col("viewed"))))
    bought = carted.withColumn("bought", F.exists("buys", lambda t: t >= F.col("carted")))
    return bought.groupBy("day", "category_id").agg(
        F.count("viewed").alias("viewed"), F.count("carted").alias("carted"), F.count_if("bought").alias("bought"))


def retention(events: DataFrame) -> DataFrame:
    """Visitors by their first day and the days later on which they visit again.

    Output: ``first_day, days_later, visitors``.
    """
    days = _timed(events).where(F.col("behavior") == VIEW).select("user_id", _day().alias("day")).distinct()
    each = days.groupBy("user_id").agg(F.min("day").alias("first_day"), F.collect_list("day").alias("days"))
    return each.select("first_day", F.explode("days").alias("day")).groupBy(
        "first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))


def item_window_counts(events: DataFrame, size: int = HOUR, slide: int = 5 * MINUTE) -> DataFrame:
    """Page views per item and sliding window: ``item_id, window_end, cnt``."""
    return sliding_counts(events.where(F.col("behavior") == VIEW), ["item_id"], "epoch_s", size, slide)


def active_users(events: DataFrame, spans: dict[str, int]) -> DataFrame:
    """Distinct users of each day and of the days before it: ``day`` and a column for each of ``spans``, in days.

    There is a row for each day with an event. A user counts from a day of activity until the span has passed or the
    next such day comes, where the user counts anew. So only the users who come and go are added up, by pairs of
    neighbouring days, and no user is copied to every day that a span covers.
    """
    days = _timed(events).groupBy("user_id").agg(
        F.array_sort(F.collect_set(floor_div("epoch_s", DAY).cast("int"))).alias("days"))
    neighbours = F.transform("days", lambda day, i: F.struct(day.alias("day"), F.get("days", i + 1).alias("next")))
    stays = days.select(F.inline(neighbours)).groupBy("day", "next").agg(F.count("*").alias("users"))
    moves = [F.struct(F.col("day").alias("at"), F.lit("came").alias("move"), "users")] + [
        F.struct(F.least(F.col("day") + length, "next").alias("at"), F.lit(name).alias("move"), "users")
        for name, length in spans.items()]
    by_day = stays.select(F.inline(F.array(*moves))).groupBy("at").agg(*[
        F.coalesce(F.sum(F.when(F.col("move") == name, F.col("users"))), F.lit(0)).alias(name) for name in ("came", *spans)])
    so_far = Window.orderBy("at")  # one row per day
    counts = [F.sum(F.col("came") - F.col(name)).over(so_far).alias(name) for name in spans]
    return by_day.select("at", "came", *counts).where("came > 0").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("at")).alias("day"), *spans)
