"""Any 64-bit time is survived: what no timestamp can hold is left out of windows, not an error."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import marketing, payments, sequences, traffic, visits
from shoplens.plans import ingest
from shoplens.sources import lines, topic
from shoplens.streaming import jobs
from shoplens.streaming.microbatch import StateTables

LOWEST, HIGHEST = -(2**63), 2**63 - 1
LAST_SECOND = HIGHEST // 1_000_000
T0 = 1772409600  # 2026-03-02 00:00:00 UTC
TIMES = [LOWEST, HIGHEST, LAST_SECOND, -LAST_SECOND, T0 * 1_000_000, T0]


@pytest.mark.parametrize("layout", lines.LAYOUTS.values(), ids=list(lines.LAYOUTS))
def test_parsers_keep_every_integer_time(spark, layout):
    fields = [{"long": "7", "int": "7", "text": "x"}[kind] for _, kind in layout.fields[:-1]]
    rows = [(i, layout.name, ",".join([*fields, str(t)])) for i, t in enumerate(TIMES)]
    parsed = lines.parse_source_lines(spark.createDataFrame(rows, "seq long, source string, line string"), layout)
    found = parsed.selectExpr("epoch_s", "bad_reason", "ts is null as no_ts").collect()
    assert {r.epoch_s: (r.bad_reason, r.no_ts) for r in found} == {
        LOWEST: (None, True), HIGHEST: (None, True), LAST_SECOND: (None, False), -LAST_SECOND: (None, False),
        T0 * 1_000_000: (None, True), T0: (None, False)}


def test_topic_records_and_rankings_survive_any_time(spark, tmp_path):
    values = [(None, f"1,{9 + i},3,pv,{t}".encode(), "hotitems", 0, i, dt.datetime(2026, 3, 2), 0)
              for i, t in enumerate(TIMES)]
    records = spark.createDataFrame(values, "key binary, value binary, topic string, partition int, offset long, "
                                            "timestamp timestamp, timestampType int")
    good = topic.good_records(topic.decode_records(records))
    assert good.count() == len(TIMES)
    ends = traffic.hot_items(good).where("item_id = 14").count()
    assert ends == 12

    rows = [(i, "user_behavior", f"1,{9 + i},3,pv,{t}") for i, t in enumerate(TIMES)]
    spark.createDataFrame(rows, "seq long, source string, line string").write.parquet(str(tmp_path / "csv_lines.parquet"))
    ranked = ingest.hot_items_sql(spark, str(tmp_path), view="any_time_events")
    assert {r.item_id for r in ranked.select("item_id").distinct().collect()} == {14}


def test_window_and_visit_jobs_survive_any_time(spark):
    events = spark.createDataFrame([(i, 1, 2, 3, "pv", t) for i, t in enumerate(TIMES)],
                                   "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long")
    assert traffic.page_view_totals(events).selectExpr("sum(cnt)").first()[0] >= 1
    assert visits.sessions(events).selectExpr("sum(events)").first()[0] == 3
    actions = spark.createDataFrame([(i, 1, "CLICK", "qq", t) for i, t in enumerate(TIMES)],
                                    "seq long, user_id long, behavior string, channel string, epoch_ms long")
    assert marketing.marketing_totals(actions).where("cnt > 1").count() == 0


ORDER = "seq long, order_id long, event_type string, tx_id string, epoch_s long"
RECEIPT = "seq long, tx_id string, pay_channel string, epoch_s long"
LOGIN = "seq long, user_id long, ip string, login_state string, epoch_s long"


def test_payments_and_logins_survive_any_time(spark):
    orders = spark.createDataFrame([(i, i, "pay", "a", t) for i, t in enumerate(TIMES)], ORDER)
    receipts = spark.createDataFrame([(i, "a", "qq", t) for i, t in enumerate(TIMES)], RECEIPT)
    matched = payments.reconcile(orders, receipts).where("outcome = 'matched'").select("pay_seq", "receipt_seq")
    assert {(r.pay_seq, r.receipt_seq) for r in matched.collect()} >= {(5, 5)}
    logins = [(i, 1, "10.0.0.1", "fail", t) for i, t in enumerate([*TIMES, T0 + 1, HIGHEST, HIGHEST, LOWEST])]
    logins = spark.createDataFrame(logins, LOGIN)
    assert {r.seq for r in sequences.login_fail_pairs(logins).select("seq").collect()} == {3, 6}
    assert {r.last_seq for r in sequences.login_fail_runs(logins).select("last_seq").collect()} == {6}


def test_streams_survive_any_time(spark, tmp_path):
    """A time that no timestamp can hold moves no clock: what comes after it isn't late."""
    times = [LOWEST, HIGHEST, T0 * 1_000_000, T0, T0 + 60]
    values = [(f"1,9,3,pv,{t}".encode(), "hotitems", 0, i, dt.datetime(2026, 3, 2)) for i, t in enumerate(times)]
    records = spark.createDataFrame(values, "value binary, topic string, partition int, offset long, timestamp timestamp")
    hot = jobs.HotItems(StateTables(spark, str(tmp_path / "items")))
    hot.process(records, 0)
    assert {r.cnt for r in hot.result().collect()} == {2}
    events = spark.createDataFrame([(i, i, 2, 3, "pv", t) for i, t in enumerate(times)],
                                   "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long")
    for kind in (jobs.HourlyPageViews, jobs.UniqueVisitors, jobs.UvBitmap):
        job = kind(StateTables(spark, str(tmp_path / kind.name)))
        job.process(events, 0)
        assert [r.cnt for r in job.result().collect()] == [2]
    orders = spark.createDataFrame([(i, i, "create", "", t) for i, t in enumerate(times)], ORDER)
    for kind in (jobs.OrderPayTimeout, jobs.OrderOutcomes):
        job = kind(StateTables(spark, str(tmp_path / kind.name)))
        job.process(orders, 0)
        assert {r.order_id for r in job.result().collect()} == {3, 4}
