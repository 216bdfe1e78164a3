"""Message-queue records of the behaviour topic: decoding, reading and publishing.

A record looks like what Spark's Kafka source returns: ``key, value`` (binary),
``topic, partition, offset, timestamp, timestampType``. The value is a UTF-8
behaviour line ``user_id,item_id,category_id,behavior,epoch_s``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import seconds_to_ts
from shoplens.sources.lines import USER_BEHAVIOR, split_fields

BEHAVIOR_TOPIC = "hotitems"
RECORD_KEY = ["topic", "partition", "offset"]
DECODED_COLUMNS = ["topic", "partition", "offset", "broker_ts", "user_id", "item_id", "category_id",
                   "behavior", "ts"]


def decode_records(records: DataFrame) -> DataFrame:
    """Parse every record's value; ``bad_reason`` is NULL for good records.

    The value is read as UTF-8 with invalid bytes replaced by U+FFFD, then
    split like a behaviour line. Output: the record key, ``broker_ts``, the
    typed fields, ``epoch_s``, ``ts``, ``line`` (the decoded text) and
    ``bad_reason``.
    """
    text = F.make_valid_utf8(F.col("value").cast("string"))
    fields = split_fields(text, USER_BEHAVIOR)
    return records.select(
        *RECORD_KEY, F.col("timestamp").alias("broker_ts"), text.alias("line"), *fields,
    ).withColumn("ts", seconds_to_ts("epoch_s"))


def good_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("bad_reason").isNull())


def bad_records(decoded: DataFrame) -> DataFrame:
    """Quarantined records: ``topic, partition, offset, broker_ts, line, bad_reason``."""
    return decoded.where(F.col("bad_reason").isNotNull()).select(
        *RECORD_KEY, "broker_ts", "line", "bad_reason")


def read_topic(spark: SparkSession, servers: str, topic: str = BEHAVIOR_TOPIC,
               starting_offsets: str = "earliest", stream: bool = True) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def publish(messages: DataFrame, servers: str, topic: str = BEHAVIOR_TOPIC) -> None:
    """Write ``value`` messages (with an optional ``key``) to a Kafka topic."""
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in messages.columns:
        cols.append(F.col("key").cast("binary").alias("key"))
    (messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
