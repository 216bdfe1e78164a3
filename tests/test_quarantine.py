"""The quarantine of bad input: exact reasons on invented lines, and agreement with the parsers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shoplens.plans import ingest, pages


def test_quarantine_reasons_on_invented_lines(spark):
    # Made-up lines for the test, one per kind of defect, next to good ones.
    folder = tempfile.mkdtemp(prefix="shoplens-quarantine-")
    csv = [
        (1, "user_behavior", "1,2,3,pv,1700000000"),          # good
        (2, "user_behavior", "1,2,3,pv"),                     # too short
        (3, "user_behavior", "1,x,3,pv,1700000000"),          # bad item id
        (4, "user_behavior", "1,2,99999999999,pv,17"),        # category id out of int range
        (5, "orders", "70,create,,1700000000"),               # good, empty tx id
        (6, "orders", "70,pay,tx,17e9"),                      # bad time
        (7, "receipts", ""),                                  # empty line
        (8, "logins", "5,1.2.3.4,fail,1700000000,extra"),     # good, extra field ignored
        (9, "ad_clicks", " 1,2,north,city,1700000000"),      # padded user id
    ]
    spark.createDataFrame(csv, "seq long, source string, line string").write.parquet(
        os.path.join(folder, "csv_lines.parquet"))
    access = [
        (1, "1.2.3.4 - - 17/05/2015:10:05:03 +0000 GET /index.html"),   # good
        (2, "1.2.3.4 - - 17/05/2015:10:05:03 +0000 GET"),               # too short
        (3, "1.2.3.4 - - 31/02/2015:10:05:03 +0000 GET /a"),            # no such day
        (4, "1.2.3.4 - - 17/05/2015:24:00:00 +0000 GET /a"),            # no such hour
    ]
    spark.createDataFrame(access, "seq long, line string").write.parquet(os.path.join(folder, "access_lines.parquet"))
    records = [
        (b"1,2,3,pv,1700000000", 0, 10),   # good
        (b"1,2,3,pv", 0, 11),              # too short
        (b"\xff,2,3,pv,1700000000", 1, 12),  # invalid UTF-8 in the user id
    ]
    topic = spark.createDataFrame(records, "value binary, partition int, offset long").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("hotitems").alias("topic"), "partition",
        "offset", F.timestamp_seconds(F.lit(1700000000)).alias("timestamp"), F.lit(0).alias("timestampType"))
    topic.write.parquet(os.path.join(folder, "topic_records.parquet"))

    got = {(r.source, r.seq, r.partition, r.offset, r.bad_reason)
           for r in ingest.quarantined_lines(spark, folder).collect()}
    assert got == {
        ("user_behavior", 2, None, None, "fewer than 5 fields"),
        ("user_behavior", 3, None, None, "bad item_id"),
        ("user_behavior", 4, None, None, "bad category_id"),
        ("orders", 6, None, None, "bad epoch_s"),
        ("receipts", 7, None, None, "fewer than 3 fields"),
        ("ad_clicks", 9, None, None, "bad user_id"),
        ("access_log", 2, None, None, "fewer than 7 fields"),
        ("access_log", 3, None, None, "bad time"),
        ("access_log", 4, None, None, "bad time"),
        ("hotitems", None, 0, 11, "fewer than 5 fields"),
        ("hotitems", None, 1, 12, "bad user_id"),
    }


def test_quarantine_is_the_complement_of_the_parsers(spark, sf01):
    bad = ingest.quarantined_lines(spark, sf01).groupBy("source").count()
    got = {r.source: r["count"] for r in bad.collect()}
    want = {r.source: r.bad_lines for r in ingest.input_line_quality(spark, sf01).collect() if r.bad_lines}
    total_access = spark.read.parquet(os.path.join(sf01, "access_lines.parquet")).count()
    want["access_log"] = total_access - pages.parse_access_lines(spark, sf01).count()
    total_records = spark.read.parquet(os.path.join(sf01, "topic_records.parquet")).count()
    want["hotitems"] = total_records - ingest.decode_topic_records(spark, sf01).count()
    assert got == {k: v for k, v in want.items() if v}
