"""Named jobs over marketing actions and ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import journeys, marketing
from shoplens.plans.common import sql_ts, sql_ts_ms, store_outputs, table
from shoplens.sources.outputs import output


def actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "marketing_actions")


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ad_click_log")


def channel_marketing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing actions per channel and behaviour over the last hour, every five seconds."""
    return marketing.channel_counts(actions(spark, tables_dir))


_KEPT_ACTIONS = "behavior IS DISTINCT FROM 'UNINSTALL'"

CHANNEL_MARKETING_COUNTS_SQL = f"""
SELECT channel, behavior, {sql_ts_ms("(epoch_ms // 5000 + i) * 5000")} AS window_end, count(*) AS cnt
FROM marketing_actions, range(1, 721) AS r(i)
WHERE {_KEPT_ACTIONS}
GROUP BY ALL
"""


def marketing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All marketing actions except uninstalls over the last hour, every five seconds."""
    return marketing.marketing_totals(actions(spark, tables_dir))


MARKETING_TOTALS_SQL = f"""
SELECT {sql_ts_ms("(epoch_ms // 5000 + i) * 5000")} AS window_end, count(*) AS cnt
FROM marketing_actions, range(1, 721) AS r(i)
WHERE {_KEPT_ACTIONS}
GROUP BY ALL
"""


def ad_click_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first 100 clicks on each ad; later clicks are dropped."""
    return marketing.capped_clicks(clicks(spark, tables_dir))


_NUMBERED_CLICKS_SQL = """
SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) AS click_no FROM ad_click_log
"""

AD_CLICK_CAP_SQL = f"""
SELECT seq, user_id, ad_id, province, city, epoch_s FROM ({_NUMBERED_CLICKS_SQL}) WHERE click_no <= 100
"""


def ad_blacklist_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One warning per user and ad clicked more than 100 times."""
    return marketing.blacklist_warnings(clicks(spark, tables_dir))


AD_BLACKLIST_WARNINGS_SQL = f"""
SELECT user_id, ad_id, 'click over 100 times' AS warning_msg, seq FROM ({_NUMBERED_CLICKS_SQL})
WHERE click_no = 101
"""

_DAY_SQL = "(DATE '1970-01-01' + CAST((epoch_s + 28800) // 86400 AS INTEGER))"

_DAILY_NUMBERED_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS click_no
FROM (SELECT *, {_DAY_SQL} AS day FROM ad_click_log)
"""


def ad_blacklist_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily click cap: one warning per user, ad and UTC+8 day on that day's 101st click."""
    return marketing.daily_blacklist(clicks(spark, tables_dir))


AD_BLACKLIST_DAILY_SQL = f"""
SELECT user_id, ad_id, day, 'click over 100 times' AS warning_msg, seq FROM ({_DAILY_NUMBERED_SQL})
WHERE click_no = 101
"""


def province_ad_clicks(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Capped ad clicks per province over the last hour, every five minutes.

    Outputs: ``counts``, which are returned, and the ``warnings`` of users over the cap.
    """
    found = marketing.province_counts_and_warnings(clicks(spark, tables_dir))
    kind = F.when(F.col("cnt").isNotNull(), "counts").otherwise("warnings")
    stored = store_outputs(found, kind, "province-clicks", path)
    return output(stored, "output", "counts").select("province", "window_end", "cnt")


def _province_counts_sql(passing_sql: str) -> str:
    return f"""
SELECT province, {sql_ts("(epoch_s // 300 + i) * 300")} AS window_end, count(*) AS cnt
FROM ({passing_sql}), range(1, 13) AS r(i)
GROUP BY ALL
"""


PROVINCE_AD_CLICKS_SQL = _province_counts_sql(AD_CLICK_CAP_SQL)


def province_ad_click_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three provinces by capped ad clicks over the last hour, every five minutes."""
    return marketing.province_ranking(marketing.capped_clicks(clicks(spark, tables_dir)))


PROVINCE_AD_CLICK_RANKING_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, province, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, province) AS rank
  FROM ({PROVINCE_AD_CLICKS_SQL})
) WHERE rank <= 3
"""


def daily_capped_province_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad clicks per province over the last hour, every five minutes, under the daily cap."""
    return marketing.province_counts(marketing.daily_capped_clicks(clicks(spark, tables_dir)))


DAILY_CAPPED_PROVINCE_CLICKS_SQL = _province_counts_sql(
    f"SELECT * FROM ({_DAILY_NUMBERED_SQL}) WHERE click_no <= 100")


def install_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App installs per day, credited to the channel that the user last clicked."""
    return marketing.install_attribution(actions(spark, tables_dir))


INSTALL_ATTRIBUTION_SQL = """
SELECT DATE '1970-01-01' + (epoch_ms // 86400000)::INTEGER AS day, click IS NOT NULL AS clicked,
       click.channel AS channel, count(*) AS installs, count(DISTINCT user_id) AS users
FROM (
  SELECT *, last_value(CASE WHEN behavior = 'CLICK' THEN {'channel': channel} END IGNORE NULLS) OVER (
    PARTITION BY user_id ORDER BY epoch_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS click
  FROM marketing_actions
) WHERE behavior = 'INSTALL' GROUP BY ALL
"""


def shared_channel_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated users that each two marketing channels reach both on one day, and that either reaches."""
    return marketing.shared_visitors(actions(spark, tables_dir))


def channel_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App installs that would be lost without each marketing channel, judged by all clicks on the way to them."""
    return journeys.channel_removal(actions(spark, tables_dir))
