"""Named jobs over order events: payment deadlines and order outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import sequences
from shoplens.plans.common import sql_ts, store_outputs, table


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "order_log")


def order_pay_timeout(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Each created order marked as paid within fifteen minutes, or timed out with its deadline.

    Outputs: ``paid`` and ``timeout``.
    """
    found = sequences.order_pay_timeout(orders(spark, tables_dir))
    kind = F.when(F.col("result_state") == "payed", "paid").otherwise("timeout")
    return store_outputs(found, kind, "order-timeouts", path).drop("output")


ORDER_PAY_TIMEOUT_SQL = """
WITH c AS (
  SELECT order_id, arg_min(epoch_s, (epoch_s, seq)) AS ct, arg_min(seq, (epoch_s, seq)) AS cs
  FROM order_log WHERE event_type = 'create' GROUP BY order_id
), p AS (
  SELECT o.order_id, min(o.epoch_s) AS pt
  FROM order_log o JOIN c ON o.order_id = c.order_id
  WHERE o.event_type = 'pay' AND (o.epoch_s > c.ct OR (o.epoch_s = c.ct AND o.seq > c.cs))
  GROUP BY o.order_id
)
SELECT c.order_id,
       CASE WHEN p.pt IS NOT NULL AND p.pt < c.ct + 900 THEN 'payed'
            ELSE 'timeout' || ((c.ct + 900) * 1000)::VARCHAR END AS result_state
FROM c LEFT JOIN p ON c.order_id = p.order_id
"""


def order_outcomes(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every order classified as paid in time, paid late, paid without a create, or never paid.

    Outputs: ``main`` with orders paid in time, and ``side`` with all others.
    """
    found = sequences.order_outcomes(orders(spark, tables_dir))
    kind = F.when(F.col("result_state") == sequences.PAYED_IN_TIME, "main").otherwise("side")
    return store_outputs(found, kind, "order-outcomes", path).drop("output")


_FIRSTS_SQL = """
SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
       min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
FROM order_log GROUP BY order_id
"""

_OUTCOME_SQL = """
CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'payed successfully'
     WHEN c IS NOT NULL AND p IS NOT NULL THEN 'payed but already timeout'
     WHEN p IS NOT NULL THEN 'payed but not found create log'
     ELSE 'timeout' END
"""

ORDER_OUTCOMES_SQL = f"""
SELECT order_id, {_OUTCOME_SQL} AS result_state FROM ({_FIRSTS_SQL}) WHERE c IS NOT NULL OR p IS NOT NULL
"""


def hourly_order_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per outcome and hour of the order's first event."""
    return sequences.hourly_order_outcomes(orders(spark, tables_dir))


HOURLY_ORDER_OUTCOMES_SQL = f"""
SELECT {sql_ts("(coalesce(c, p) // 3600 + 1) * 3600")} AS window_end, {_OUTCOME_SQL} AS result_state,
       count(*) AS orders
FROM ({_FIRSTS_SQL}) WHERE c IS NOT NULL OR p IS NOT NULL GROUP BY ALL
"""
