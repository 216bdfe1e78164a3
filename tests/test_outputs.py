"""Jobs write each kind of row to an output of its own, which can be read back, empty ones included."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import SHOP_TABLES, rows_of_spark

from shoplens.plans import alerts, ingest, marketing, orders, pages, payments
from shoplens.sources import lines
from shoplens.sources.outputs import output, write_labelled

#: Jobs with several outputs: which output each row of the result is in.
ROUTED = {
    "order_pay_timeout": (orders.order_pay_timeout, lambda r: "paid" if r.result_state == "payed" else "timeout"),
    "order_outcomes": (orders.order_outcomes, lambda r: "main" if r.result_state == "payed successfully" else "side"),
    "payment_reconciliation": (payments.payment_reconciliation, lambda r: r.outcome),
}


@pytest.mark.parametrize("name", ROUTED)
def test_rows_go_to_their_output(spark, sf001, tmp_path, name):
    job, output_of = ROUTED[name]
    found = job(spark, sf001, str(tmp_path / "out"))
    want = Counter(output_of(r) for r in found.collect())
    assert len(want) > 1
    for output, n in want.items():
        stored = spark.read.parquet(str(tmp_path / "out" / f"output={output}")).select(found.columns).collect()
        assert len(stored) == n and {output_of(r) for r in stored} == {output}


def test_counts_and_warnings_of_clicks(spark, sf001, tmp_path):
    counts = marketing.province_ad_clicks(spark, sf001, str(tmp_path / "out"))
    warnings = spark.read.parquet(str(tmp_path / "out" / "output=warnings")).select("user_id", "ad_id", "warning_msg", "seq")
    assert rows_of_spark(warnings) == rows_of_spark(marketing.ad_blacklist_warnings(spark, sf001))
    assert warnings.count() > 0
    assert spark.read.parquet(str(tmp_path / "out" / "output=counts")).count() == counts.count()


@pytest.mark.parametrize("job", [ingest.parse_behavior_lines, ingest.parse_order_lines, pages.parse_access_lines])
def test_bad_lines_go_to_a_quarantine(spark, sf01, tmp_path, job):
    good = job(spark, sf01, str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out"))
    bad = stored.where("output = 'bad'").select("source", "seq", "line", "bad_reason")
    everything = ingest.quarantined_lines(spark, sf01).select(bad.columns)
    assert rows_of_spark(bad) == rows_of_spark(everything.join(bad.select("source").distinct(), "source", "left_semi"))
    assert bad.count() > 0 and stored.where("output = 'good' and line is null").count() == good.count()


def test_hot_items_write_ranking_report_and_quarantine(spark, sf001, tmp_path):
    ranking = ingest.hot_items_report(spark, sf001, str(tmp_path / "out"))
    stored = {name: spark.read.parquet(str(tmp_path / "out" / name)) for name in ("ranking", "report", "quarantine")}
    assert stored["ranking"].count() == ranking.count() > 0
    assert stored["report"].count() == ranking.select("window_end").distinct().count()
    assert {"partition", "offset", "bad_reason"} <= set(stored["quarantine"].columns)


@pytest.mark.parametrize("job", [alerts.alert_feed, orders.order_pay_timeout, orders.order_outcomes, payments.payment_reconciliation,
                                 marketing.province_ad_clicks, ingest.parse_login_lines, pages.parse_access_lines,
                                 ingest.hot_items_report])
def test_empty_tables_give_empty_outputs(spark, sf001, tmp_path, job):
    for name in SHOP_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0


def test_labels_stay_text(spark, tmp_path):
    rows = spark.createDataFrame([(1, "007"), (2, "7"), (3, None)], "n long, label string")
    stored = write_labelled(rows, "label", str(tmp_path / "out"))
    assert rows_of_spark(stored) == rows_of_spark(rows)
    assert output(stored, "label", "007").collect() == [(1,)]


def test_quarantine_counts_equal_line_quality_with_an_unknown_source(spark, tmp_path):
    rows = [(1, "logins", "1,10.0.0.1,fail,5"), (2, "logins", "1,10.0.0.1"), (3, "clickstream", "1,2,3")]
    table = spark.createDataFrame(rows, "seq long, source string, line string")
    bad = {r["source"]: r["count"] for r in lines.bad(lines.with_reason(table)).groupBy("source").count().collect()}
    quality = {r.source: r.bad_lines for r in lines.line_quality(table).collect()}
    assert bad == {"logins": 1, "clickstream": 1} == quality
    assert ingest.QUARANTINE_COLUMNS[0] == "source"
