"""Named jobs reconciling order payments with provider receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import payments
from shoplens.plans.common import sql_ts, store_outputs, table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "order_log"), table(spark, tables_dir, "receipt_log")


def payment_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment paired with receipts of its transaction three to five seconds after it."""
    return payments.interval_pairs(*_inputs(spark, tables_dir))


_PAYS_SQL = "SELECT seq AS pay_seq, order_id, tx_id, epoch_s AS pt FROM order_log WHERE tx_id <> ''"
_RECS_SQL = "SELECT seq AS receipt_seq, tx_id AS rtx, pay_channel, epoch_s AS rt FROM receipt_log"

_PAIR_COLS = (f"pay_seq, receipt_seq, tx_id, order_id, {sql_ts('pt')} AS pay_ts, "
              f"{sql_ts('rt')} AS receipt_ts, pay_channel")

PAYMENT_INTERVAL_JOIN_SQL = f"""
SELECT {_PAIR_COLS} FROM ({_PAYS_SQL}) p JOIN ({_RECS_SQL}) r
ON p.tx_id = r.rtx AND r.rt BETWEEN p.pt + 3 AND p.pt + 5
"""


def _reconcile_sql(cond: str) -> str:
    return f"""
SELECT pay_seq, receipt_seq, coalesce(tx_id, rtx) AS tx_id, order_id,
       CASE WHEN pt IS NOT NULL THEN {sql_ts('pt')} END AS pay_ts,
       CASE WHEN rt IS NOT NULL THEN {sql_ts('rt')} END AS receipt_ts,
       pay_channel,
       CASE WHEN pay_seq IS NOT NULL AND receipt_seq IS NOT NULL THEN 'matched'
            WHEN pay_seq IS NOT NULL THEN 'unmatched_pay' ELSE 'unmatched_receipt' END AS outcome
FROM ({_PAYS_SQL}) p FULL OUTER JOIN ({_RECS_SQL}) r ON p.tx_id = r.rtx {cond}
"""


def payment_reconciliation(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Matched payment-receipt pairs, payments without a receipt and receipts without a payment.

    Each outcome is an output of its own.
    """
    found = payments.reconcile(*_inputs(spark, tables_dir))
    return store_outputs(found, F.col("outcome"), "payments", path).drop("output")


PAYMENT_RECONCILIATION_SQL = _reconcile_sql("AND r.rt - p.pt BETWEEN -3 AND 5")


def payment_full_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and receipts reconciled by transaction id alone, with no time bound."""
    return payments.reconcile_unbounded(*_inputs(spark, tables_dir))


PAYMENT_FULL_MATCH_SQL = _reconcile_sql("")


def hourly_payment_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of matched payments, unmatched payments and unmatched receipts."""
    return payments.hourly_matching(payments.reconcile(*_inputs(spark, tables_dir)))


HOURLY_PAYMENT_MATCHING_SQL = f"""
SELECT {sql_ts("(epoch(coalesce(pay_ts, receipt_ts))::BIGINT // 3600 + 1) * 3600")} AS window_end,
       outcome, count(*) AS cnt
FROM ({PAYMENT_RECONCILIATION_SQL}) GROUP BY ALL
"""


def receipt_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th percentile of each payment channel's receipt delay over the last hour, every five minutes."""
    return payments.delay_percentiles(*_inputs(spark, tables_dir))


def payments_to_refund(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges to pay back: orders paid twice, paid after they had timed out, or never placed."""
    return payments.refunds(*_inputs(spark, tables_dir))


PAYMENTS_TO_REFUND_SQL = f"""
WITH r AS (
  SELECT rtx, pay_channel FROM ({_RECS_SQL}) QUALIFY row_number() OVER (PARTITION BY rtx ORDER BY rt, receipt_seq) = 1
), u AS (
  SELECT * FROM ({_PAYS_SQL}) QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY pt, pay_seq) = 1
), c AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pt, pay_seq) AS nth FROM u JOIN r ON rtx = tx_id
), o AS (SELECT order_id, min(epoch_s) AS created FROM order_log WHERE event_type = 'create' GROUP BY order_id)
SELECT order_id, tx_id, {sql_ts("pt")} AS paid_at, pay_channel,
       CASE WHEN nth > 1 THEN 'paid again' WHEN created IS NULL THEN 'no order' ELSE 'paid late' END AS reason
FROM c LEFT JOIN o USING (order_id) WHERE nth > 1 OR created IS NULL OR pt >= created + 900
"""
