"""Loading the shop's tables and giving them event-time columns.

Each loader returns a lazy DataFrame over one Parquet table. Catalyst prunes
the columns a job does not use and pushes its filters into the scan, so the
loaders select nothing themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import millis_to_ts, seconds_to_ts


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def with_event_time(df: DataFrame, source: str = "epoch_s", unit: str = "s",
                    name: str = "ts") -> DataFrame:
    """Add a TIMESTAMP event-time column from epoch seconds or milliseconds."""
    conv = seconds_to_ts if unit == "s" else millis_to_ts
    return df.withColumn(name, conv(F.col(source)))


def user_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour events: seq, user_id, item_id, category_id, behavior, epoch_s, ts."""
    return with_event_time(load(spark, tables_dir, "user_behavior"))


def marketing_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing actions: seq, user_id, behavior, channel, epoch_ms, ts."""
    return with_event_time(load(spark, tables_dir, "marketing_actions"), "epoch_ms", "ms")


def ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad clicks: seq, user_id, ad_id, province, city, epoch_s, ts."""
    return with_event_time(load(spark, tables_dir, "ad_click_log"))


def logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login attempts: seq, user_id, ip, login_state, epoch_s, ts."""
    return with_event_time(load(spark, tables_dir, "login_log"))


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events: seq, order_id, event_type, tx_id, epoch_s, ts."""
    return with_event_time(load(spark, tables_dir, "order_log"))


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment-provider receipts: seq, tx_id, pay_channel, epoch_s, ts."""
    return with_event_time(load(spark, tables_dir, "receipt_log"))


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw web-server log lines: seq, line."""
    return load(spark, tables_dir, "access_lines")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comma-separated lines of several formats: seq, source, line."""
    return load(spark, tables_dir, "csv_lines")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the behaviour topic as a queue reader returns them."""
    return load(spark, tables_dir, "topic_records")
