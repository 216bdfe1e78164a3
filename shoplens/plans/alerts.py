"""One feed of every alert for the duty desk, each kind also in an output of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import seconds_to_ts
from shoplens.operators import caps, sequences
from shoplens.operators import payments as pay
from shoplens.plans.common import sql_ts, table
from shoplens.session import new_run_dir
from shoplens.sources.outputs import write_labelled

PAY_WITHIN = 900


def _alert(kind: str, rows: DataFrame, subject: str, at: Column, seq: str = "seq") -> DataFrame:
    return rows.select(F.lit(kind).alias("kind"), F.col(seq).alias("seq"), F.col(subject).cast("string").alias("subject"),
                       at.alias("alert_ts"))


def alerts(logins: DataFrame, clicks: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """All alerts: ``kind, seq, subject, alert_ts``. Rows whose time no timestamp can hold are ignored."""
    logins, clicks, orders, receipts = (
        t.where(seconds_to_ts("epoch_s").isNotNull()) for t in (logins, clicks, orders, receipts))
    fraud = caps.number_first(clicks, ["user_id", "ad_id"], "seq", 101).where("click_no = 101")
    event = F.struct("epoch_s", "seq")
    firsts = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == sequences.CREATE, event)).alias("created"),
        F.min(F.when(F.col("event_type") == sequences.PAY, F.col("epoch_s"))).alias("paid")).where("created is not null")
    late = firsts.where(F.col("paid").isNull() | (F.col("paid") - F.col("created.epoch_s") >= PAY_WITHIN)).select(
        "order_id", "created.*")
    alone = pay.reconcile(orders, receipts).where(F.col("outcome") != pay.MATCHED)
    found = [
        _alert("login_fail", sequences.login_fail_pairs(logins), "user_id", F.col("last_fail_time")),
        _alert("click_fraud", fraud, "user_id", seconds_to_ts("epoch_s")),
        _alert("order_timeout", late, "order_id", seconds_to_ts(F.col("epoch_s") + PAY_WITHIN)),
        alone.select(F.col("outcome").alias("kind"), F.coalesce("pay_seq", "receipt_seq").alias("seq"),
                     F.col("tx_id").alias("subject"), F.coalesce("pay_ts", "receipt_ts").alias("alert_ts")),
    ]
    feed = found[0]
    for more in found[1:]:
        feed = feed.unionByName(more)
    return feed


def alert_feed(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Failed logins, click fraud, order timeouts, and payments or receipts without a partner.

    Each kind is written to its own output in one pass; the feed is all outputs together.
    """
    names = ("login_log", "ad_click_log", "order_log", "receipt_log")
    found = alerts(*[table(spark, tables_dir, name) for name in names])
    return write_labelled(found, "kind", path or new_run_dir(spark, "alerts"))


ALERT_FEED_SQL = f"""
SELECT 'login_fail' AS kind, seq, user_id::VARCHAR AS subject, {sql_ts("epoch_s")} AS alert_ts FROM (
  SELECT *, lag(login_state) OVER w AS s, lag(epoch_s) OVER w AS t FROM login_log
  WINDOW w AS (PARTITION BY user_id ORDER BY seq)
) WHERE login_state = 'fail' AND s = 'fail' AND epoch_s - t <= 2
UNION ALL
SELECT 'click_fraud', seq, user_id::VARCHAR, {sql_ts("epoch_s")} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) AS n FROM ad_click_log) WHERE n = 101
UNION ALL
SELECT 'order_timeout', c.seq, c.order_id::VARCHAR, {sql_ts("c.epoch_s + 900")} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) AS n FROM order_log
  WHERE event_type = 'create') AS c
LEFT JOIN (SELECT order_id, min(epoch_s) AS t FROM order_log WHERE event_type = 'pay' GROUP BY 1) AS p
  ON p.order_id = c.order_id
WHERE c.n = 1 AND (p.t IS NULL OR p.t - c.epoch_s >= 900)
UNION ALL
SELECT 'unmatched_pay', seq, tx_id, {sql_ts("epoch_s")} FROM order_log AS o
WHERE tx_id <> '' AND NOT EXISTS (
  SELECT 1 FROM receipt_log AS r WHERE r.tx_id = o.tx_id AND r.epoch_s - o.epoch_s BETWEEN -3 AND 5)
UNION ALL
SELECT 'unmatched_receipt', seq, tx_id, {sql_ts("epoch_s")} FROM receipt_log AS r
WHERE NOT EXISTS (
  SELECT 1 FROM order_log AS o WHERE o.tx_id <> '' AND r.tx_id = o.tx_id AND r.epoch_s - o.epoch_s BETWEEN -3 AND 5)
"""
