"""Streams that correct earlier days, join two logs or count per day, over restarts and with late rows."""

from __future__ import annotations

import os

import pytest
from compare import compare, diff, duck, rows_of_spark
from pyspark.sql import functions as F

from shoplens.plans import marketing, payments, streams, visits
from shoplens.streaming import stateful
from shoplens.streaming.daily_items import DailyItemStats
from shoplens.streaming.microbatch import StateTables

DAY, T0 = 86400, 1772409600  # 2026-03-02 00:00:00 UTC
EVENT = "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long"


@pytest.mark.parametrize("job, sql", [
    (streams.daily_item_stats_stream, streams.DAILY_ITEM_STATS_STREAM_SQL),
    (streams.ended_visits_stream, streams.ENDED_VISITS_STREAM_SQL)])
def test_streams_equal_sql(spark, sf001, job, sql):
    got, want = compare(job(spark, sf001), duck(sf001), sql)
    assert got == want, diff(got, want)


def _files(path, day):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f"day_no={day}" in d and f.endswith(".parquet")}


def test_a_late_event_corrects_its_day_only(spark, tmp_path):
    job = DailyItemStats(StateTables(spark, str(tmp_path)))
    first = [(1, 1, 7, 1, "pv", T0), (2, 1, 7, 1, "pv", T0 + 5), (3, 2, 7, None, "pv", T0 + DAY), (4, 2, 7, 1, "PV", T0),
             (5, 1, 8, 1, "pv", 2**63 - 1)]
    late = [(6, 1, 7, 1, "pv", T0 + 9), (7, 3, 7, 1, "pv", T0), (8, 3, 7, 1, "buy", T0)]
    job.process(spark.createDataFrame(first, EVENT), 0)
    other_day = _files(tmp_path / "out", T0 // DAY + 1)
    for _ in range(2):  # the second time as after a failure
        job.process(spark.createDataFrame(late, EVENT), 1)
        found = job.result().withColumn("day", F.datediff("day", F.timestamp_seconds(F.lit(T0)).cast("date")))
        assert sorted(tuple(r) for r in found.collect()) == [(7, 0, 4, 2, 0, 0, 1), (7, 1, 1, 1, 0, 0, 0)]
    job.process(spark.createDataFrame([], EVENT), 2)
    assert job.result().count() == 2
    assert other_day and _files(tmp_path / "out", T0 // DAY + 1) == other_day


def test_pairs_of_two_streams_equal_the_batch_join(spark, tmp_path):
    times = [0, 3, 200, 5, 500, 400, 900, 850, 1500, 2900, 2800, 3000]
    orders = [(i, i, "pay", f"t{i % 5}", T0 + t) for i, t in enumerate(times)] + [
        (50, 50, "create", "", T0 + 3000), (51, 51, "pay", None, T0 + 3000), (52, 52, "pay", "t1", 2**63 - 1)]
    receipts = [(i, f"t{i % 5}", None if i % 2 else "qq", T0 + t + 3 + i % 4) for i, t in enumerate(times)]
    spark.createDataFrame(orders, "seq long, order_id long, event_type string, tx_id string, epoch_s long").write.parquet(
        str(tmp_path / "order_log.parquet"))
    spark.createDataFrame(receipts, "seq long, tx_id string, pay_channel string, epoch_s long").write.parquet(
        str(tmp_path / "receipt_log.parquet"))
    want = rows_of_spark(payments.payment_interval_join(spark, str(tmp_path)))
    assert len(want) > 5
    assert rows_of_spark(streams.payment_interval_join_stream(spark, str(tmp_path))) == want


def test_pairs_on_the_shop_logs(spark, sf001):
    """Late rows may lose a pair; nothing else differs from the batch join."""
    got = rows_of_spark(streams.payment_interval_join_stream(spark, sf001))
    want = rows_of_spark(payments.payment_interval_join(spark, sf001))
    assert max(got.values()) == 1 and not got - want
    late = {}
    for side, name in enumerate(("order_log", "receipt_log")):
        late[side] = {r[0] for r in duck(sf001).sql(f"""SELECT seq FROM (SELECT seq, epoch_s, max(epoch_s) OVER (
            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM {name}) WHERE m > epoch_s + 600""").fetchall()}
    assert all(pair[0] in late[0] or pair[1] in late[1] for pair in want - got)


def test_daily_click_cap(spark, tmp_path):
    day_change = T0 + 16 * 3600  # midnight at UTC+8
    clicks = [(i, 1, 9, "north", None, day_change - 400 + i) for i in range(700)]  # over the cap on both days
    clicks += [(1000 + i, 2, 9, "north", "c", day_change + 700 + i) for i in range(100)]
    clicks += [(2000, 1, 9, "north", "c", 2**63 - 1), (2001, 3, 9, "north", "c", day_change + 5 * DAY)]
    table = spark.createDataFrame(clicks, "seq long, user_id long, ad_id long, province string, city string, epoch_s long")
    table.where("seq != 2000").write.parquet(str(tmp_path / "batch" / "ad_click_log.parquet"))
    table.write.parquet(str(tmp_path / "ad_click_log.parquet"))
    want = rows_of_spark(marketing.ad_blacklist_daily(spark, str(tmp_path / "batch")))
    assert len(want) == 2
    assert rows_of_spark(streams.daily_click_cap_stream(spark, str(tmp_path))) == want


def test_counters_of_past_days_are_dropped_and_passing_clicks_stored(spark, tmp_path):
    fields = "seq long, user_id long, ad_id long, province string, city string, epoch_s long"
    counters = []
    for part, day in enumerate([0, 0, 3, 6]):
        rows = [(10 * part + i, 1, 9, "north", "c", T0 + day * DAY + i) for i in range(4)]
        spark.createDataFrame(rows, fields).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(fields).parquet(str(tmp_path / "in"))
        query = stateful.append_available(stateful.daily_click_cap(stream, limit=5), str(tmp_path / "out"),
                                          str(tmp_path / "checkpoint"), by="output")
        counters.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert {r.output: r["count"] for r in stored.groupBy("output").count().collect()} == {"clicks": 13, "warnings": 1}
    assert counters[-1] == 1, counters


def test_many_counters_share_few_rows_of_state(spark, tmp_path):
    """Every user has a counter of their own, over a restart and with clicks in any order, however few groups hold them."""
    fields = "seq long, user_id long, ad_id long, province string, city string, epoch_s long"
    for part in range(2):
        rows = [(10_000 * part + 300 * i + user, user, 9, "north", None, T0 + i) for i in (1, 0) for user in range(300)]
        spark.createDataFrame(rows, fields).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(fields).parquet(str(tmp_path / "in"))
        query = stateful.append_available(stateful.daily_click_cap(stream, limit=2, groups=8), str(tmp_path / "out"),
                                          str(tmp_path / "checkpoint"), by="output")
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 8
    stored = spark.read.parquet(str(tmp_path / "out")).select("user_id", "click_no", "seq", "output")
    assert sorted(tuple(r) for r in stored.collect()) == [
        (user, no, seq + user, output) for user in range(300)
        for no, seq, output in ((1, 0, "clicks"), (2, 300, "clicks"), (3, 10_000, "warnings"))]


def test_visits_are_reported_once_they_are_over(spark, tmp_path):
    """Visits over restarts, gaps just below and of thirty minutes, slightly late rows, and one visit still open."""
    times = {1: [0, 1799, 3598, 5398], 2: [0, 1800, 3599], 3: [100, 90, 2500, 2400, 9000], 4: [9000, 50_000]}
    behaviors = ["pv", "buy", None, "cart"]
    events = [(user, 1, 1, behaviors[i % 4], T0 + t) for user, found in times.items() for i, t in enumerate(found)]
    events.sort(key=lambda e: e[4] + 300 * (e[0] == 3))  # user 3 comes up to 300 seconds late
    events = [(i, *e) for i, e in enumerate(events)] + [(999, 1, 1, 1, "pv", 2**63 - 1)]
    spark.createDataFrame(events, EVENT).write.parquet(str(tmp_path / "user_behavior.parquet"))
    batch = visits.user_sessions(spark, str(tmp_path)).drop("items")
    want = rows_of_spark(batch.where(F.unix_seconds("session_end") < T0 + 50_000))
    assert sum(want.values()) == 8
    assert rows_of_spark(streams.ended_visits_stream(spark, str(tmp_path))) == want


@pytest.mark.parametrize("name", ["daily_item_stats_stream", "payment_interval_join_stream", "daily_click_cap_stream",
                                  "ended_visits_stream"])
def test_empty_logs(spark, sf001, tmp_path, name):
    for log in ("user_behavior", "order_log", "receipt_log", "ad_click_log"):
        spark.read.parquet(f"{sf001}/{log}.parquet").limit(0).write.parquet(str(tmp_path / f"{log}.parquet"))
    assert getattr(streams, name)(spark, str(tmp_path)).count() == 0
