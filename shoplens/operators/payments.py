"""Reconciliation of order payments with payment-provider receipts.

Payments are order events with a non-empty transaction id, whatever their
type; receipts are all receipt rows. Both sides keep their arrival number as
``pay_seq`` / ``receipt_seq`` and their time in epoch seconds. Rows whose time no
timestamp can hold take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import seconds_to_ts
from shoplens.operators.matching import band_join
from shoplens.operators.sequences import CREATE
from shoplens.operators.windows import HOUR, MINUTE, first_window, tumbling_end

MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT = "matched", "unmatched_pay", "unmatched_receipt"
PAIR_COLUMNS = ["pay_seq", "receipt_seq", "tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel"]


def payments(orders: DataFrame) -> DataFrame:
    """Order events carrying a transaction id: ``pay_seq, order_id, tx_id, pay_t``."""
    return (orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "") & seconds_to_ts("epoch_s").isNotNull())
            .select(F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.col("epoch_s").alias("pay_t")))


def receipt_rows(receipts: DataFrame) -> DataFrame:
    """Receipts as ``receipt_seq, r_tx_id, pay_channel, receipt_t``."""
    return receipts.where(seconds_to_ts("epoch_s").isNotNull()).select(
        F.col("seq").alias("receipt_seq"), F.col("tx_id").alias("r_tx_id"), "pay_channel",
        F.col("epoch_s").alias("receipt_t"))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(
        "pay_seq", "receipt_seq", "tx_id", "order_id",
        F.timestamp_seconds("pay_t").alias("pay_ts"),
        F.timestamp_seconds("receipt_t").alias("receipt_ts"),
        "pay_channel",
    )


def interval_pairs(orders: DataFrame, receipts: DataFrame, lower: int = 3, upper: int = 5) -> DataFrame:
    """Every payment and receipt of one tx id with ``pay + lower <= receipt <= pay + upper``."""
    joined = band_join(payments(orders), receipt_rows(receipts), ["tx_id"], ["r_tx_id"],
                       "pay_t", "receipt_t", lower, upper)
    return _pairs(joined)


def _unmatched_pays(pays: DataFrame) -> DataFrame:
    return pays.select("pay_seq", F.lit(None).cast("bigint").alias("receipt_seq"), "tx_id", "order_id",
                       F.timestamp_seconds("pay_t").alias("pay_ts"),
                       F.lit(None).cast("timestamp").alias("receipt_ts"),
                       F.lit(None).cast("string").alias("pay_channel"))


def _unmatched_receipts(recs: DataFrame) -> DataFrame:
    return recs.select(F.lit(None).cast("bigint").alias("pay_seq"), "receipt_seq",
                       F.col("r_tx_id").alias("tx_id"), F.lit(None).cast("bigint").alias("order_id"),
                       F.lit(None).cast("timestamp").alias("pay_ts"),
                       F.timestamp_seconds("receipt_t").alias("receipt_ts"), "pay_channel")


def reconcile(orders: DataFrame, receipts: DataFrame, before: int = 3, after: int = 5) -> DataFrame:
    """Matched pairs and the payments and receipts left without a partner.

    A pair matches on tx id when ``receipt - pay`` lies in ``[-before, +after]``
    seconds. Output: the pair columns plus ``outcome`` (``matched``,
    ``unmatched_pay`` or ``unmatched_receipt``); the missing side is NULL.
    Both joins are on (tx id, time bucket), so a tx id reused over the whole
    history never compares rows that are far apart.
    """
    pays, recs = payments(orders), receipt_rows(receipts)
    paid = band_join(pays, recs, ["tx_id"], ["r_tx_id"], "pay_t", "receipt_t", -before, after, how="left_outer")
    lonely = band_join(recs, pays, ["r_tx_id"], ["tx_id"], "receipt_t", "pay_t", -after, before, how="left_anti")
    return _with_outcomes(paid, lonely)


def reconcile_unbounded(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Reconciliation by tx id alone, whatever the times: an audit of the whole history."""
    pays, recs = payments(orders), receipt_rows(receipts)
    same = F.col("tx_id") == F.col("r_tx_id")
    return _with_outcomes(pays.join(recs, same, "left_outer"), recs.join(pays, same, "left_anti"))


def _with_outcomes(paid: DataFrame, lonely_receipts: DataFrame) -> DataFrame:
    """Payments with their receipts, if any, and receipts without a payment, each with its ``outcome``."""
    outcome = F.when(F.col("receipt_ts").isNull(), UNMATCHED_PAY).otherwise(MATCHED)
    return _pairs(paid).withColumn("outcome", outcome).unionByName(
        _unmatched_receipts(lonely_receipts).withColumn("outcome", F.lit(UNMATCHED_RECEIPT)))


def hourly_matching(reconciled: DataFrame, size: int = HOUR) -> DataFrame:
    """Rows per outcome and tumbling hour of the payment (else of the receipt)."""
    t = F.unix_seconds(F.coalesce("pay_ts", "receipt_ts"))
    return (reconciled.groupBy(tumbling_end(t, size).alias("window_end"), "outcome")
            .agg(F.count(F.lit(1)).alias("cnt")))


def delay_percentiles(orders: DataFrame, receipts: DataFrame, size: int = HOUR, slide: int = 5 * MINUTE,
                      k: int = 4096) -> DataFrame:
    """pay_channel, window_end, pairs, median_s, p99_s: how long after the payment receipts come.

    Every payment and receipt of one tx id are a pair, in the windows that hold the receipt's time. Delays are
    gathered in quantile sketches of bounded size, one per channel and ``slide``, and those of a window are
    merged; the rank of a percentile is off by about 0.1 %.
    """
    pays, recs = payments(orders), receipt_rows(receipts)
    panes = pays.join(recs, pays["tx_id"] == recs["r_tx_id"]).groupBy(
        "pay_channel", first_window("receipt_t", slide).alias("first")).agg(
        F.count("*").alias("pairs"), F.kll_sketch_agg_bigint(F.col("receipt_t") - F.col("pay_t"), k).alias("delays"))
    last = F.col("first") + (size // slide - 1)
    merged = panes.withColumn("e", F.explode(F.sequence("first", last))).groupBy("pay_channel", "e").agg(
        F.sum("pairs").alias("pairs"), F.kll_merge_agg_bigint("delays", k).alias("delays"))
    return merged.select(
        "pay_channel", seconds_to_ts(F.col("e") * slide).alias("window_end"), "pairs",
        F.kll_sketch_get_quantile_bigint("delays", F.lit(0.5)).alias("median_s"),
        F.kll_sketch_get_quantile_bigint("delays", F.lit(0.99)).alias("p99_s")).where(F.col("window_end").isNotNull())


def refunds(orders: DataFrame, receipts: DataFrame, within: int = 15 * MINUTE) -> DataFrame:
    """order_id, tx_id, paid_at, pay_channel, reason: what customers were charged without owing it.

    A transaction with a receipt is one charge, however often it is logged, on the order that used it first. An order owes
    one charge, made under ``within`` s after its creation. Its first charge goes back if it came later (``paid late``) or
    the order was never created (``no order``), every other one always (``paid again``). pay_channel is that of the
    first receipt.
    """
    received = receipt_rows(receipts).groupBy(F.col("r_tx_id").alias("tx_id")).agg(
        F.min_by("pay_channel", F.struct("receipt_t", "receipt_seq")).alias("pay_channel"))
    used = payments(orders).groupBy("tx_id").agg(F.min(F.struct("pay_t", "pay_seq", "order_id")).alias("_use"))
    charges = used.select("tx_id", "_use.*").join(received, "tx_id")
    first = charges.groupBy("order_id").agg(F.min(F.struct("pay_t", "pay_seq")).alias("_first"))
    created = orders.where((F.col("event_type") == CREATE) & seconds_to_ts("epoch_s").isNotNull()).groupBy(
        "order_id").agg(F.min("epoch_s").alias("_created"))
    reason = (F.when(F.struct("pay_t", "pay_seq") != F.col("_first"), "paid again")
              .when(F.col("_created").isNull(), "no order")
              .when(F.col("pay_t") >= F.col("_created") + within, "paid late"))
    return charges.join(first, "order_id").join(created, "order_id", "left").select(
        "order_id", "tx_id", F.timestamp_seconds("pay_t").alias("paid_at"), "pay_channel", reason.alias("reason")).where(
        "reason is not null")
