"""Streaming queries, replayed in several micro-batches with a restart, equal their stated final results."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import compare, diff, duck, rows_of_spark, rows_of_sql
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.operators import payments as pay
from shoplens.operators.ranking import leading_counts, ranked_counts
from shoplens.plans import orders, streams
from shoplens.streaming import jobs
from shoplens.streaming.microbatch import KeyedState, StateTables

NAMES = ["hourly_page_views_stream", "unique_visitors_stream", "uv_bitmap_stream", "channel_marketing_stream",
         "province_ad_clicks_stream", "hot_items_stream", "login_fail_stream", "order_pay_timeout_stream",
         "hot_pages_stream", "login_fail_pattern_stream", "payment_reconciliation_stream",
         "behavior_topic_ingest"]


@pytest.mark.parametrize("name", NAMES)
def test_stream_final_result(spark, sf001, name):
    df = getattr(streams, name)(spark, sf001)
    got, want = compare(df, duck(sf001), getattr(streams, name.upper() + "_SQL"))
    assert got == want, diff(got, want)


# The ranking the changelog must add up to: top five pv items per hourly window every
# five minutes, each row counting only in windows whose end is after the largest earlier time.
FINAL_TOP_ITEMS_SQL = """
SELECT window_end, rank::INTEGER AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM (
    SELECT item_id, make_timestamp(((epoch_s // 300 + i) * 300)::BIGINT * 1000000) AS window_end, count(*) AS cnt
    FROM (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
          FROM user_behavior), range(1, 13) AS r(i)
    WHERE behavior = 'pv' AND (m IS NULL OR (epoch_s // 300 + i) * 300 > m)
    GROUP BY ALL
  )
) WHERE rank <= 5
"""


def test_top_items_changelog_adds_up_to_final_ranking(spark, sf001):
    log = streams.top_items_changelog(spark, sf001)
    assert log.select("batch_id").distinct().count() > 1
    sign = F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1))
    net = (log.groupBy("window_end", "rank", "item_id", "cnt").agg(F.sum(sign).alias("n")))
    assert net.where((F.col("n") != 0) & (F.col("n") != 1)).count() == 0
    got = rows_of_spark(net.where(F.col("n") == 1).drop("n"))
    want = rows_of_sql(duck(sf001), FINAL_TOP_ITEMS_SQL, ["window_end", "rank", "item_id", "cnt"],
                       stamps={"window_end"})
    assert got == want, diff(got, want)


def test_order_outcomes_stream_matches_batch_when_grace_covers_lateness(spark, sf001):
    df = streams.order_outcomes_stream(spark, sf001)
    got, want = compare(df, duck(sf001), orders.ORDER_OUTCOMES_SQL)
    assert got == want, diff(got, want)
    assert sum(got.values()) == len(got)
    assert Counter(k for k, _ in got) == Counter(k for k, _ in want)


def _clicks(spark, seqs):
    return spark.createDataFrame([(i, 1, 9, "north", "c", 1772409600 + i) for i in seqs],
                                 "seq long, user_id long, ad_id long, province string, city string, epoch_s long")


def test_a_repeated_batch_counts_once_and_warnings_have_their_own_output(spark, tmp_path):
    job = jobs.ProvinceAdClicks(StateTables(spark, str(tmp_path)), limit=5)
    job.process(_clicks(spark, range(4)), 0)
    for _ in range(2):  # the second time as after a failure
        job.process(_clicks(spark, range(4, 9)), 1)
    assert [(r.user_id, r.ad_id, r.seq) for r in job.warnings().collect()] == [(1, 9, 5)]
    assert {r.cnt for r in job.result().collect()} == {5}


def test_a_lost_snapshot_is_an_error(spark, tmp_path):
    job = jobs.HourlyPageViews(StateTables(spark, str(tmp_path)))
    rows = spark.createDataFrame([(1, 1, 2, 3, "pv", 1772409600)],
                                 "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long")
    job.process(rows, 0)
    (tmp_path / "state" / "clock").rename(tmp_path / "lost")
    with pytest.raises(AnalysisException):
        job.process(rows, 1)


def test_a_batch_writes_the_windows_it_touches(spark, tmp_path):
    job = jobs.UvBitmap(StateTables(spark, str(tmp_path)))
    schema = "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long"
    for batch in range(3):
        start = 1772409600 + batch * 3600
        job.process(spark.createDataFrame([(batch * 10 + i, i, 2, 3, "pv", start + i) for i in range(4)], schema), batch)
    written = spark.read.parquet(str(tmp_path / "out" / "uv_bitmap_table"))
    assert {r["count"] for r in written.groupBy("batch_id").count().collect()} == {1}
    assert [r.cnt for r in job.result().collect()] == [4, 4, 4]


def test_late_page_requests_have_their_own_output(spark, tmp_path):
    job = jobs.HotPages(StateTables(spark, str(tmp_path)))
    line = "10.0.0.1 7 - 02/03/2026:{}:00:00 +0000 GET /{}"
    rows = [(1, line.format("10", "a")), (2, line.format("12", "b")), (3, line.format("10", "late")), (4, "broken")]
    job.process(spark.createDataFrame(rows, "seq long, line string"), 0)
    assert [r.url for r in job.late_rows().collect()] == ["/late"]
    assert {r.url for r in job.updates().collect()} == {"/a", "/b"}


def test_a_partner_two_hours_late_withdraws_the_reports(spark, tmp_path):
    job = jobs.PaymentReconciliation(StateTables(spark, str(tmp_path)))
    t = 1772409600
    orders = lambda rows: spark.createDataFrame(
        rows, "seq long, order_id long, event_type string, tx_id string, epoch_s long")
    receipts = lambda rows: spark.createDataFrame(rows, "seq long, tx_id string, pay_channel string, epoch_s long")
    steps = [([(1, 1, "pay", "a", t), (2, 2, "pay", "b", t)], [(3, "c", "qq", t + 1)]),
             ([(4, 3, "pay", "d", t + 7200)], []), ([], [(5, "a", "qq", t + 2), (6, "a", "qq", t + 3)]),
             ([(7, 4, "pay", "c", t)], [(8, "a", "qq", t + 4)])]
    for batch, (new_orders, new_receipts) in enumerate(steps):
        job.process_both(orders(new_orders), receipts(new_receipts), batch)
    everything = pay.reconcile(orders([x for o, _ in steps for x in o]), receipts([x for _, r in steps for x in r]))
    assert rows_of_spark(job.result()) == rows_of_spark(everything)
    assert {(r.pay_seq, r.receipt_seq) for r in job.withdrawn().distinct().collect()} == {(1, None), (None, 3)}


def test_an_order_paid_after_the_grace_is_revised(spark, tmp_path):
    job = jobs.OrderOutcomes(StateTables(spark, str(tmp_path)))
    t, fields = 1772409600, "seq long, order_id long, event_type string, tx_id string, epoch_s long"
    steps = [[(1, 1, "create", "", t), (2, 2, "create", "", t)], [(3, 3, "create", "", t + 9000)],
             [(4, 1, "pay", "a", t + 5)], [(5, 2, "pay", "b", t + 5000), (6, 1, "pay", "a", t + 5)]]
    for batch, rows in enumerate(steps):
        job.process(spark.createDataFrame(rows, fields), batch)
    assert {r.order_id: r.result_state for r in job.result().collect()} == {
        1: "payed successfully", 2: "payed but already timeout", 3: "timeout"}


def test_timeouts_have_an_output_of_their_own(spark, tmp_path):
    job = jobs.OrderPayTimeout(StateTables(spark, str(tmp_path)))
    t, fields = 1772409600, "seq long, order_id long, event_type string, tx_id string, epoch_s long"
    job.process(spark.createDataFrame([(1, 1, "create", "", t), (2, 2, "create", "", t), (3, 1, "pay", "a", t + 5),
                                       (4, 9, "modify", "", t + 9000)], fields), 0)
    stored = {name: spark.read.parquet(str(tmp_path / "out" / name)) for name in (job.name, f"{job.name}_timeouts")}
    assert {name: [r.order_id for r in rows.collect()] for name, rows in stored.items()} == {
        job.name: [1], f"{job.name}_timeouts": [2]}


@pytest.mark.parametrize("kind, fields, rows, most", [
    (jobs.OrderPayTimeout, "seq long, order_id long, event_type string, tx_id string, epoch_s long",
     [(1, 1, "create", "", 0), (2, 2, "create", "", 0), (3, 1, "pay", "a", 5)], 45),
    (jobs.TopItemsChangelog, "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long",
     [(1, 1, 1, 1, "pv", 0), (2, 1, 2, 1, "pv", 0), (3, 2, 1, 1, "pv", 5)], 35)])
def test_outputs_of_a_batch_share_its_work(spark, tmp_path, kind, fields, rows, most):
    job, context = kind(StateTables(spark, str(tmp_path))), spark.sparkContext
    try:
        for batch in range(2):
            context.setJobGroup(f"{job.name}-{batch}", "one batch")
            job.process(spark.createDataFrame([(10 * batch + r[0], *r[1:-1], 1772409600 + r[-1]) for r in rows], fields), batch)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup(f"{job.name}-1")) <= most


def test_leading_counts_keep_every_ranked_row(spark):
    counts = [(w, item, 1 + (item * w) % 7 // 2) for w in (1, 2, 3) for item in range(20)] + [(4, 1, 9), (4, 2, 1)]
    rows = spark.createDataFrame(counts, "window_end long, item_id long, cnt long")
    left = leading_counts(rows, 3, "window_end")
    assert left.count() < rows.count()
    assert rows_of_spark(ranked_counts(left, "item_id", 3)) == rows_of_spark(ranked_counts(rows, "item_id", 3))


def test_keyed_state_reads_as_few_files_late_as_early(spark, tmp_path):
    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    state = KeyedState(StateTables(spark, str(tmp_path)), "state", ["k"], schema, buckets=4, merged_every=3)
    want, read = {}, []
    for batch in range(9):
        wanted = spark.createDataFrame([(1, 0), (batch, 0)], schema)
        before = state.before(batch, wanted)
        assert {r.k: r.v for r in before.collect()} == {k: v for k, v in want.items() if k in (1, batch)}
        read.append(len(before.inputFiles()))
        for _ in range(2):  # the second time as after a failure
            state.put(batch, spark.createDataFrame([(1, batch), (batch + 1, -batch)][batch == 0:], schema))
        want |= {1: batch, batch + 1: -batch} if batch else {1: 0}
    assert max(read[7:]) <= max(read[1:5]), read
    assert {r.k: r.v for r in state.after(8).collect()} == want
