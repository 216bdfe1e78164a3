"""Named jobs over the behaviour log that follow visitors and items over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, changes, cleaning, recommendations, visits
from shoplens.plans.common import sql_ts, table
from shoplens.plans.ingest import register_events
from shoplens.session import new_run_dir
from shoplens.sources.outputs import write_table


def behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "user_behavior")


_DAY_SQL = "DATE '1970-01-01' + (epoch_s // 86400)::INTEGER"


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits separated by thirty idle minutes, with length, activity and whether they led to a purchase."""
    return visits.sessions(behavior(spark, tables_dir))


USER_SESSIONS_SQL = f"""
SELECT user_id, {sql_ts("min(epoch_s)")} AS session_start, {sql_ts("max(epoch_s)")} AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views, count(DISTINCT item_id) AS items,
       coalesce(bool_or(behavior = 'buy'), false) AS bought
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS session
  FROM (
    SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) < 1800
              THEN 0 ELSE 1 END AS opens
    FROM user_behavior
  )
) GROUP BY user_id, session
"""


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many daily visitors of each category go on to the cart, and from there to buying."""
    return visits.purchase_funnel(behavior(spark, tables_dir))


PURCHASE_FUNNEL_SQL = f"""
WITH e AS (SELECT *, {_DAY_SQL} AS day FROM user_behavior WHERE category_id IS NOT NULL),
v AS (SELECT user_id, category_id, day, min(epoch_s) AS t FROM e WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT user_id, category_id, day, min(epoch_s) AS t FROM e JOIN v USING (user_id, category_id, day)
      WHERE behavior = 'cart' AND epoch_s >= v.t GROUP BY ALL),
b AS (SELECT DISTINCT user_id, category_id, day FROM e JOIN c USING (user_id, category_id, day)
      WHERE behavior = 'buy' AND epoch_s >= c.t)
SELECT v.day, v.category_id, count(*) AS viewed, count(c.t) AS carted, count(b.user_id) AS bought
FROM v LEFT JOIN c ON c.user_id = v.user_id AND c.category_id = v.category_id AND c.day = v.day
LEFT JOIN b ON b.user_id = v.user_id AND b.category_id = v.category_id AND b.day = v.day
GROUP BY v.day, v.category_id
"""


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors first seen on each day come back on each later day."""
    return visits.retention(behavior(spark, tables_dir))


VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {_DAY_SQL} AS day FROM user_behavior WHERE behavior = 'pv')
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*) AS visitors
FROM (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d) GROUP BY ALL
"""

def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with any behaviour on each day, in the week and in the four weeks that end with it."""
    return visits.active_users(behavior(spark, tables_dir), {"daily": 1, "weekly": 7, "monthly": 28})


ACTIVE_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {_DAY_SQL} AS day FROM user_behavior), d AS (SELECT DISTINCT day FROM a)
SELECT d.day, count(DISTINCT user_id) FILTER (WHERE a.day = d.day) AS daily,
       count(DISTINCT user_id) FILTER (WHERE a.day > d.day - 7) AS weekly, count(DISTINCT user_id) AS monthly
FROM d JOIN a ON a.day <= d.day AND a.day > d.day - 28 GROUP BY d.day
"""

# Growth of each item against the window that ended one hour earlier, ranked in one statement.
RISING_ITEMS_STATEMENT = """
SELECT window_end, CAST(rank AS INT) AS rank, item_id, cnt, previous, growth FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY growth DESC, item_id) AS rank FROM (
    SELECT now.window_end, now.item_id, now.cnt, coalesce(before.cnt, 0) AS previous,
           now.cnt - coalesce(before.cnt, 0) AS growth
    FROM {view} AS now LEFT JOIN {view} AS before
      ON before.item_id = now.item_id AND before.window_end = now.window_end - INTERVAL 1 HOUR
  ) WHERE growth > 0
) WHERE rank <= {n}
"""


def rising_items(spark: SparkSession, tables_dir: str, view: str = "item_window_counts", n: int = 5) -> DataFrame:
    """Top five items whose views grew most against the hour before, every five minutes."""
    register_events(visits.item_window_counts(behavior(spark, tables_dir)), view)
    return spark.sql(RISING_ITEMS_STATEMENT.format(view=view, n=int(n)))


RISING_ITEMS_SQL = f"""
WITH w AS (
  SELECT item_id, epoch_s // 300 + i AS e, count(*) AS cnt FROM user_behavior, range(1, 13) AS r(i)
  WHERE behavior = 'pv' GROUP BY ALL
)
SELECT {sql_ts("e * 300")} AS window_end, rank::INTEGER AS rank, item_id, cnt, previous, cnt - previous AS growth FROM (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt - previous DESC, item_id) AS rank FROM (
    SELECT w.*, coalesce(p.cnt, 0) AS previous FROM w LEFT JOIN w AS p ON p.item_id = w.item_id AND p.e = w.e - 12
  ) WHERE cnt > previous
) WHERE rank <= 5
"""


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of items that at least two customers, and one in 2,000, have all bought."""
    return baskets.bought_together(behavior(spark, tables_dir))


def traffic_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes at which page views have clearly left their usual level for the hour of day, and since when."""
    counts = write_table(changes.views_per_minute(behavior(spark, tables_dir)), new_run_dir(spark, "minutes"))
    return changes.change_points(counts)


def clean_behavior_log(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One row per behaviour event: spellings mended, categories filled in, repeated deliveries merged.

    Writes tables ``clean`` and ``quarantine`` (rows without a known behaviour, with the reason) below ``path``.
    """
    path = path or new_run_dir(spark, "clean-behavior")
    events = behavior(spark, tables_dir)
    write_table(cleaning.set_aside(events), f"{path}/quarantine")
    return write_table(cleaning.merge_deliveries(events), f"{path}/clean")


CLEAN_BEHAVIOR_LOG_SQL = """
WITH e AS (
  SELECT * REPLACE (translate(trim(behavior, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS behavior)
  FROM user_behavior
), c AS (SELECT item_id, arg_max(category_id, seq) AS latest FROM e WHERE category_id IS NOT NULL GROUP BY item_id)
SELECT min(seq) AS seq, user_id, item_id, arg_min(coalesce(category_id, latest), seq) AS category_id, behavior, epoch_s,
       count(*) AS deliveries
FROM e LEFT JOIN c USING (item_id) WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY user_id, item_id, behavior, epoch_s
"""


def item_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten items for each user that the user hasn't turned to yet, learned from the steps of all users."""
    events = behavior(spark, tables_dir)
    path = new_run_dir(spark, "recommendations")
    seen = write_table(recommendations.looks(events), f"{path}/looks")
    return recommendations.recommend(seen, write_table(recommendations.followers(events), f"{path}/followers"), n)
