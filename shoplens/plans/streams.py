"""Named streaming jobs, run end to end over the logs of a table folder.

Each replays its log as a stream, in parts and with restarts in between, and returns
the job's output after the last part. The ``*_SQL`` constants state that output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import ingest, pages, payments, visits
from shoplens.plans.common import table
from shoplens.session import new_run_dir
from shoplens.streaming import jobs, stateful
from shoplens.streaming.daily_items import DailyItemStats
from shoplens.streaming.replay import feed, replay

#: Parts in which a log goes through Spark's own state, whose micro-batches each cost a few seconds.
STATEFUL_PARTS = 3


def _replay(spark: SparkSession, tables_dir: str, name: str, make_job, order: str = "seq"):
    return replay(table(spark, tables_dir, name), order, make_job, make_job.name)


def hourly_page_views_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "user_behavior", jobs.HourlyPageViews).result()


def unique_visitors_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "user_behavior", jobs.UniqueVisitors).result()


def uv_bitmap_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "user_behavior", jobs.UvBitmap).result()


def channel_marketing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "marketing_actions", jobs.ChannelMarketing).result()


def province_ad_clicks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "ad_click_log", jobs.ProvinceAdClicks).result()


def hot_items_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "topic_records", jobs.HotItems, "timestamp").result()


def login_fail_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "login_log", jobs.LoginFailPairs).result()


def order_pay_timeout_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "order_log", jobs.OrderPayTimeout).result()


def hot_pages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "access_lines", jobs.HotPages).result()


def login_fail_pattern_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "login_log", jobs.LoginFailPattern).result()


def top_items_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "user_behavior", jobs.TopItemsChangelog).changelog()


def order_outcomes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "order_log", jobs.OrderOutcomes).result()


def payment_reconciliation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(_both_logs(spark, tables_dir), "seq", jobs.PaymentReconciliation, "payments").result()


def daily_item_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's daily views, visitors, carts, favourites and purchases, earlier days corrected by late events."""
    return _replay(spark, tables_dir, "user_behavior", DailyItemStats).result()


def _append(log: DataFrame, name: str, make_rows, by: str | None = None) -> DataFrame:
    """Replay the log through a query that appends to a table, started anew for every part; returns the table."""
    root = new_run_dir(log.sparkSession, name)
    path = os.path.join(root, "table")
    schema = None

    def consume(stream: DataFrame) -> None:
        nonlocal schema
        rows = make_rows(stream)
        schema = rows.schema
        stateful.append_available(rows, path, os.path.join(root, "checkpoint"), by)

    feed(log, "seq", root, consume, parts=STATEFUL_PARTS)
    return log.sparkSession.read.schema(schema).parquet(path)


def _both_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events and receipts as one log, each row tagged with the log it came from."""
    orders = table(spark, tables_dir, "order_log").withColumn("source", F.lit("orders"))
    receipts = table(spark, tables_dir, "receipt_log").withColumn("source", F.lit("receipts"))
    return orders.unionByName(receipts, allowMissingColumns=True)


def payment_interval_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with the receipts three to five seconds after them, as a join of two streams."""
    return _append(_both_logs(spark, tables_dir), "payment-pairs", lambda rows: stateful.interval_pairs(
        rows.where("source = 'orders'"), rows.where("source = 'receipts'")))


def daily_click_cap_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings of users who click an ad more than 100 times on one day; passing clicks are an output of their own."""
    return stateful.click_warnings(_append(
        table(spark, tables_dir, "ad_click_log"), "daily-clicks", stateful.daily_click_cap, by="output"))


def ended_visits_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of all users, each reported once it is over; those still open at the end of the log aren't."""
    return _append(table(spark, tables_dir, "user_behavior"), "visits", stateful.ended_visits)


def behavior_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic in micro-batches with restarts, then read the ingested table back."""
    root = new_run_dir(spark, "ingest")
    stored = os.path.join(root, "table")

    def ingest_available(stream: DataFrame) -> None:
        for query in jobs.ingest_topic(stream, stored, os.path.join(root, "quarantine"), os.path.join(root, "checkpoint")):
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()

    feed(table(spark, tables_dir, "topic_records"), "timestamp", root, ingest_available)
    return spark.read.parquet(stored).drop("event_date")


# Final results the streams must reach, as DuckDB statements over the same tables.
def _ts(expr: str) -> str:
    return f"make_timestamp(({expr})::BIGINT * 1000000)"


_M = "max({t}) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

HOURLY_PAGE_VIEWS_STREAM_SQL = f"""
SELECT {_ts("(epoch_s // 3600 + 1) * 3600")} AS window_end, count(*) AS cnt FROM (
  SELECT *, {_M.format(t="epoch_s", order="seq")} AS m FROM user_behavior
) WHERE behavior = 'pv' AND (m IS NULL OR (epoch_s // 3600 + 1) * 3600 > m) GROUP BY ALL
"""

UNIQUE_VISITORS_STREAM_SQL = f"""
SELECT {_ts("(epoch_s // 3600 + 1) * 3600")} AS window_end, count(DISTINCT user_id) AS cnt FROM (
  SELECT *, {_M.format(t="epoch_s", order="seq")} AS m FROM user_behavior
) WHERE behavior = 'pv' AND (m IS NULL OR (epoch_s // 3600 + 1) * 3600 > m) GROUP BY ALL
"""

_OFFSET = ("list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT), "
           "lambda h, c: (h * 61 + c) % 536870912, 0::BIGINT)")

UV_BITMAP_STREAM_SQL = f"""
SELECT {_ts("(epoch_s // 3600 + 1) * 3600")} AS window_end, count(DISTINCT {_OFFSET}) AS cnt FROM (
  SELECT *, {_M.format(t="epoch_s", order="seq")} AS m FROM user_behavior
) WHERE behavior = 'pv' AND (m IS NULL OR (epoch_s // 3600 + 1) * 3600 > m) GROUP BY ALL
"""

CHANNEL_MARKETING_STREAM_SQL = f"""
SELECT channel, behavior, make_timestamp(((epoch_ms // 5000 + i) * 5000)::BIGINT * 1000) AS window_end,
       count(*) AS cnt
FROM (SELECT *, {_M.format(t="epoch_ms", order="seq")} AS m FROM marketing_actions), range(1, 721) AS r(i)
WHERE behavior IS DISTINCT FROM 'UNINSTALL' AND (m IS NULL OR (epoch_ms // 5000 + i) * 5000 > m)
GROUP BY ALL
"""

PROVINCE_AD_CLICKS_STREAM_SQL = f"""
SELECT province, {_ts("(epoch_s // 300 + i) * 300")} AS window_end, count(*) AS cnt
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) AS click_no,
         {_M.format(t="epoch_s", order="seq")} AS m
  FROM ad_click_log
), range(1, 13) AS r(i)
WHERE click_no <= 100 AND (m IS NULL OR (epoch_s // 300 + i) * 300 > m)
GROUP BY ALL
"""

_GOOD_TOPIC = """
SELECT *, CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS epoch_s,
       p[4] AS behavior, CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS item_id
FROM (SELECT *, string_split(try(decode(value)), ',') AS p FROM topic_records)
WHERE len(p) >= 5
  AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(p[5], '-?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL
"""

HOT_ITEMS_STREAM_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM (
    SELECT item_id, {_ts("(epoch_s // 300 + i) * 300")} AS window_end, count(*) AS cnt
    FROM (SELECT *, {_M.format(t="epoch_s", order='"timestamp", "partition", "offset"')} AS m
          FROM ({_GOOD_TOPIC})), range(1, 13) AS r(i)
    WHERE behavior = 'pv' AND (m IS NULL OR (epoch_s // 300 + i) * 300 > m)
    GROUP BY ALL
  )
) WHERE rank <= 5
"""

LOGIN_FAIL_STREAM_SQL = f"""
SELECT seq, user_id, {_ts("prev_t")} AS first_fail_time, {_ts("epoch_s")} AS last_fail_time,
       'login fail 2 times in 2s' AS warning_msg
FROM (
  SELECT *, lag(login_state) OVER w AS prev_state, lag(epoch_s) OVER w AS prev_t
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY seq)
) WHERE login_state = 'fail' AND prev_state = 'fail' AND epoch_s - prev_t <= 2
"""

ORDER_PAY_TIMEOUT_STREAM_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM order_log
  ) WHERE m IS NULL OR epoch_s >= m
), c AS (
  SELECT order_id, arg_min(epoch_s, (epoch_s, seq)) AS ct, arg_min(seq, (epoch_s, seq)) AS cs
  FROM kept WHERE event_type = 'create' GROUP BY order_id
), p AS (
  SELECT o.order_id, min(o.epoch_s) AS pt
  FROM kept o JOIN c ON o.order_id = c.order_id
  WHERE o.event_type = 'pay' AND (o.epoch_s > c.ct OR (o.epoch_s = c.ct AND o.seq > c.cs))
  GROUP BY o.order_id
)
SELECT c.order_id,
       CASE WHEN p.pt IS NOT NULL AND p.pt < c.ct + 900 THEN 'payed'
            ELSE 'timeout' || ((c.ct + 900) * 1000)::VARCHAR END AS result_state
FROM c LEFT JOIN p ON c.order_id = p.order_id
"""

HOT_PAGES_STREAM_SQL = pages.HOT_PAGES_REPORT_SQL

LOGIN_FAIL_PATTERN_STREAM_SQL = f"""
SELECT prev_seq AS first_seq, seq AS last_seq, user_id, {_ts("prev_t")} AS first_fail_time,
       {_ts("epoch_s")} AS last_fail_time, 'login fail 2 times' AS warning_msg
FROM (
  SELECT *, lag(login_state) OVER w AS prev_state, lag(epoch_s) OVER w AS prev_t, lag(seq) OVER w AS prev_seq
  FROM (
    SELECT * FROM (SELECT *, {_M.format(t="epoch_s", order="seq")} AS m FROM login_log)
    WHERE m IS NULL OR epoch_s > m - 3
  ) WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
) WHERE login_state = 'fail' AND prev_state = 'fail' AND epoch_s - prev_t < 5
"""

PAYMENT_RECONCILIATION_STREAM_SQL = payments.PAYMENT_RECONCILIATION_SQL

BEHAVIOR_TOPIC_INGEST_SQL = ingest.DECODE_TOPIC_RECORDS_SQL

# All rows of user_behavior, each on the UTC day of its own time.
DAILY_ITEM_STATS_STREAM_SQL = """
SELECT item_id, DATE '1970-01-01' + (epoch_s // 86400)::INTEGER AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS visitors,
       count(*) FILTER (WHERE behavior = 'cart') AS carts, count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY ALL
"""

# Visits are over when thirty minutes, and six hours for late events, have passed since their last event.
ENDED_VISITS_STREAM_SQL = f"""
SELECT user_id, session_start, session_end, events, views, bought FROM ({visits.USER_SESSIONS_SQL})
WHERE epoch(session_end) <= (SELECT max(epoch_s) FROM user_behavior) - 1800 - 6 * 3600
"""
