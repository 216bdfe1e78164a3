"""Named jobs over the behaviour log: trending items, page views and visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import ordered, traffic
from shoplens.plans.common import sql_ts, table


def behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "user_behavior")


def item_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per item over the last hour, every five minutes."""
    return traffic.item_view_counts(behavior(spark, tables_dir))


ITEM_VIEW_COUNTS_SQL = f"""
SELECT item_id, {sql_ts("(epoch_s // 300 + i) * 300")} AS window_end, count(*) AS cnt
FROM user_behavior, range(1, 13) AS r(i)
WHERE behavior = 'pv'
GROUP BY ALL
"""


def _ranked_sql(counts_sql: str, key: str, n: int, count_col: str = "cnt") -> str:
    return f"""
SELECT window_end, rank::INTEGER AS rank, {key}, {count_col} FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY {count_col} DESC, {key}) AS rank
  FROM ({counts_sql})
) WHERE rank <= {n}
"""


HOT_ITEMS_SQL = _ranked_sql(ITEM_VIEW_COUNTS_SQL, "item_id", 5)


def hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three viewed categories of the last hour, every five minutes."""
    return traffic.hot_categories(behavior(spark, tables_dir))


HOT_CATEGORIES_SQL = _ranked_sql(f"""
SELECT category_id, {sql_ts("(epoch_s // 300 + i) * 300")} AS window_end, count(*) AS cnt
FROM user_behavior, range(1, 13) AS r(i)
WHERE behavior = 'pv' AND category_id IS NOT NULL
GROUP BY ALL
""", "category_id", 3)


def hot_items_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printable text block per window listing its top five viewed items."""
    return traffic.hot_items_text_report(behavior(spark, tables_dir))


HOT_ITEMS_TEXT_REPORT_SQL = f"""
SELECT window_end,
  '====================' || chr(10) || 'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10)
  || string_agg('No ' || rank || ': item_id = ' || item_id || ' cnt = ' || cnt, chr(10) ORDER BY rank)
  || chr(10) || '====================' AS report
FROM ({HOT_ITEMS_SQL})
GROUP BY window_end
"""


def hot_items_by_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five items of each hour by distinct visitors rather than by views."""
    return traffic.hot_items_by_visitors(behavior(spark, tables_dir))


HOT_ITEMS_BY_VISITORS_SQL = _ranked_sql(f"""
SELECT {sql_ts("(epoch_s // 3600 + 1) * 3600")} AS window_end, item_id, count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
""", "item_id", 5, "visitors")


def hot_items_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top five viewed items per hourly window, every five minutes, in bounded memory."""
    return traffic.hot_items_approx(behavior(spark, tables_dir))


def hourly_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per hour over the behaviour log."""
    return traffic.page_view_totals(behavior(spark, tables_dir))


HOURLY_PAGE_VIEWS_SQL = f"""
SELECT {sql_ts("(epoch_s // 3600 + 1) * 3600")} AS window_end, count(*) AS cnt
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""


def hourly_page_views_salted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per hour, aggregated per hashed salt first and per hour second."""
    return traffic.page_view_totals_salted(behavior(spark, tables_dir))


def hourly_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per hour for each behaviour value, dirty values included."""
    return traffic.behavior_counts(behavior(spark, tables_dir))


HOURLY_BEHAVIOR_COUNTS_SQL = f"""
SELECT behavior, {sql_ts("(epoch_s // 3600 + 1) * 3600")} AS window_end, count(*) AS cnt
FROM user_behavior GROUP BY ALL
"""


def hourly_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per hour among page views."""
    return traffic.unique_visitors(behavior(spark, tables_dir))


HOURLY_UNIQUE_VISITORS_SQL = f"""
SELECT {sql_ts("(epoch_s // 3600 + 1) * 3600")} AS window_end, count(DISTINCT user_id) AS cnt
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""


def daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per UTC day among page views."""
    return traffic.daily_unique_visitors(behavior(spark, tables_dir))


DAILY_UNIQUE_VISITORS_SQL = f"""
SELECT {sql_ts("(epoch_s // 86400 + 1) * 86400")} AS window_end, count(DISTINCT user_id) AS cnt
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""


def hourly_uv_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct visitors per hour from a fixed-size sketch per window."""
    return traffic.unique_visitors_approx(behavior(spark, tables_dir))


def hourly_uv_bitmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per hour as distinct bitmap offsets of a fixed user-id hash."""
    return traffic.uv_bitmap(behavior(spark, tables_dir))


# The offset hash, h = h * 61 + code over the id's decimal text, kept to its low 29 bits
# (reducing at every step gives the same low bits as 64-bit wraparound).
_OFFSET_SQL = ("list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT), "
               "lambda h, c: (h * 61 + c) % 536870912, 0::BIGINT)")

HOURLY_UV_BITMAP_SQL = f"""
SELECT {sql_ts("(epoch_s // 3600 + 1) * 3600")} AS window_end, count(DISTINCT {_OFFSET_SQL}) AS cnt
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""


def uv_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running visitor count per hour, one row each time a page view sets a new offset."""
    events = behavior(spark, tables_dir)
    return traffic.uv_running(events, blocks=ordered.plan_blocks(events, "seq"))


UV_RUNNING_COUNTS_SQL = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY seq) AS cnt, seq FROM (
  SELECT {sql_ts("(epoch_s // 3600 + 1) * 3600")} AS window_end, {_OFFSET_SQL} AS off, min(seq) AS seq
  FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
)
"""


def publish_behavior_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour rows encoded as unkeyed comma-separated messages for the behaviour topic."""
    return traffic.behavior_messages(behavior(spark, tables_dir))


PUBLISH_BEHAVIOR_MESSAGES_SQL = """
SELECT seq, 'hotitems' AS topic,
  concat_ws(',', coalesce(user_id::VARCHAR, ''), coalesce(item_id::VARCHAR, ''),
            coalesce(category_id::VARCHAR, ''), coalesce(behavior, ''), coalesce(epoch_s::VARCHAR, '')) AS value
FROM user_behavior
"""
