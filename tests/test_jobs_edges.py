"""Boundary cases of the jobs on small invented tables written for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators import marketing, ordered, pages, sequences, traffic
from shoplens.operators import payments as pay
from shoplens.sources import lines

T0 = 1772409600  # 2026-03-02 00:00:00 UTC


def test_click_cap_and_blacklist_bounds(spark):
    # Users with exactly 100, 101 and 102 clicks on one ad; one user on two ads.
    rows, seq = [], 0
    for user, ad, n in [(1, 9, 100), (2, 9, 101), (3, 9, 102), (4, 8, 101), (4, 9, 5)]:
        for _ in range(n):
            seq += 1
            rows.append((seq, user, ad, "north", None, T0 + seq))
    df = spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, city string, epoch_s long")
    passed = Counter((r.user_id, r.ad_id) for r in marketing.capped_clicks(df).collect())
    assert passed == {(1, 9): 100, (2, 9): 100, (3, 9): 100, (4, 8): 100, (4, 9): 5}
    warned = {(r.user_id, r.ad_id): r.warning_msg for r in marketing.blacklist_warnings(df).collect()}
    assert warned == {(2, 9): "click over 100 times", (3, 9): "click over 100 times",
                      (4, 8): "click over 100 times"}


def test_daily_cap_restarts_at_local_midnight(spark):
    # 16:00 UTC is midnight at UTC+8: 101 clicks straddling it give no warning.
    rows = [(i, 1, 9, "east", "c", T0 + 16 * 3600 - 50 + i) for i in range(101)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, city string, epoch_s long")
    assert marketing.daily_blacklist(df).count() == 0
    assert marketing.daily_capped_clicks(df).count() == 101
    days = {r.day.isoformat() for r in marketing.click_day(df).collect()}
    assert days == {"2026-03-02", "2026-03-03"}


def test_login_pairs_gaps_and_breaks(spark):
    rows = [
        # user 1: gaps of 2 then 3 seconds
        (1, 1, "fail", T0), (2, 1, "fail", T0 + 2), (3, 1, "fail", T0 + 5),
        # user 2: a success between fails, then an older fail arriving second
        (4, 2, "fail", T0), (5, 2, "success", T0 + 1), (6, 2, "fail", T0 + 2), (7, 2, "fail", T0 - 100),
        # user 3: 'FAIL' and NULL break runs
        (8, 3, "fail", T0), (9, 3, "FAIL", T0 + 1), (10, 3, None, T0 + 1), (11, 3, "fail", T0 + 1),
    ]
    df = spark.createDataFrame(rows, "seq long, user_id long, login_state string, epoch_s long")
    got = sorted(r.seq for r in sequences.login_fail_pairs(df, rows_per_block=2).collect())
    assert got == [2, 7]


def test_login_runs_event_time_order(spark):
    rows = [
        (1, 1, "fail", T0 + 10), (2, 1, "fail", T0 + 5),   # arrive reversed; span 5 s: no match
        (3, 1, "fail", T0 + 14),                            # 4 s after T0+10: match
        (4, 2, "fail", T0), (5, 2, "fail", T0), (6, 2, "fail", T0 + 4),  # ties by seq; two matches
    ]
    df = spark.createDataFrame(rows, "seq long, user_id long, login_state string, epoch_s long")
    got = sorted((r.first_seq, r.last_seq) for r in sequences.login_fail_runs(df, rows_per_block=2).collect())
    assert got == [(1, 3), (4, 5), (5, 6)]
    three = sorted((r.first_seq, r.last_seq) for r in sequences.login_fail_runs(df, times=3).collect())
    assert three == [(4, 6)]


def test_order_deadlines(spark):
    rows, seq = [], 0

    def ev(order, kind, t, tx=""):
        nonlocal seq
        seq += 1
        rows.append((seq, order, kind, tx, t))

    for order, delay in [(1, 0), (2, 899), (3, 900), (4, 901)]:
        ev(order, "create", T0)
        ev(order, "pay", T0 + delay, f"tx{order}")
    ev(5, "create", T0)                 # never paid
    ev(6, "pay", T0, "tx6")            # no create
    ev(7, "pay", T0 + 10, "tx7")       # pay arrives before its create
    ev(7, "create", T0)
    ev(8, "create", T0)                 # repeated create, another event between
    ev(8, "modify", T0 + 1)
    ev(8, "create", T0 + 2)
    ev(8, "pay", T0 + 100, "tx8")
    df = spark.createDataFrame(rows, "seq long, order_id long, event_type string, tx_id string, epoch_s long")
    timeout = {r.order_id: r.result_state for r in sequences.order_pay_timeout(df).collect()}
    deadline = f"timeout{(T0 + 900) * 1000}"
    assert timeout == {1: "payed", 2: "payed", 3: deadline, 4: deadline, 5: deadline, 7: "payed", 8: "payed"}
    outcome = {r.order_id: r.result_state for r in sequences.order_outcomes(df).collect()}
    assert outcome == {1: sequences.PAYED_IN_TIME, 2: sequences.PAYED_IN_TIME, 3: sequences.PAYED_LATE,
                       4: sequences.PAYED_LATE, 5: sequences.TIMEOUT, 6: sequences.PAYED_NO_CREATE,
                       7: sequences.PAYED_IN_TIME, 8: sequences.PAYED_IN_TIME}


def test_reconciliation_partitions_both_sides(spark):
    orders = spark.createDataFrame(
        [(1, 10, "pay", "a", T0), (2, 11, "pay", "b", T0), (3, 12, "create", "", T0), (4, 13, "pay", None, T0),
         (5, 14, "pay", "a", T0 + 1000)],
        "seq long, order_id long, event_type string, tx_id string, epoch_s long")
    receipts = spark.createDataFrame(
        [(100 + i, "a", "wechat", T0 + d) for i, d in enumerate([-4, -3, 0, 2, 3, 5, 6])]
        + [(200, "z", "alipay", T0)],
        "seq long, tx_id string, pay_channel string, epoch_s long")
    rec = pay.reconcile(orders, receipts).collect()
    outcomes = Counter(r.outcome for r in rec)
    assert outcomes == {"matched": 5, "unmatched_pay": 2, "unmatched_receipt": 3}
    matched_pays = {r.pay_seq for r in rec if r.outcome == "matched"}
    assert matched_pays == {1}
    assert {r.pay_seq for r in rec if r.outcome == "unmatched_pay"} == {2, 5}
    pairs = pay.interval_pairs(orders, receipts).collect()
    assert sorted(int(r.receipt_ts.timestamp()) - T0 for r in pairs) == [3, 5]
    audit = Counter(r.outcome for r in pay.reconcile_unbounded(orders, receipts).collect())
    assert audit == {"matched": 14, "unmatched_pay": 1, "unmatched_receipt": 1}


def test_static_suffixes_are_exact(spark):
    urls = ["/a.css", "/a.css?v=1", "/a.CSS", "/a.json", "/a.js/b", "/a.js", "/x.png", "/i.ico", "/p"]
    df = spark.createDataFrame([(i, "10.0.0.1", "-", T0, "GET", u) for i, u in enumerate(urls)],
                               "seq long, ip string, user_id string, epoch long, method string, url string")
    df = df.withColumn("ts", F.timestamp_seconds("epoch"))
    kept = sorted(r.url for r in pages.page_requests(df).collect())
    assert kept == sorted(["/a.css?v=1", "/a.CSS", "/a.json", "/a.js/b", "/p"])


def test_access_log_parser_bad_lines(spark):
    good = "10.0.0.1 - - 02/03/2026:00:00:03 +0000 GET /p/1"
    samples = [
        good,
        good + " HTTP/1.1 200 5",                               # extra fields are ignored
        "10.0.0.1 7 - 31/02/2026:00:00:03 +0000 GET /p/1",     # impossible date
        "10.0.0.1 - - 2026-03-02T00:00:03 +0000 GET /p/1",     # ISO time
        "10.0.0.1 - - 02/03/2026:00:00:03 +0000 GET",          # short
        "10.0.0.1  - - 02/03/2026:00:00:03 +0000 GET /p/1",    # double space shifts the fields
        "",
        "10.0.0.1 - - 29/02/2024:23:59:59 +0000 GET /p/2",     # leap day, last second
        "10.0.0.1 - - 29/02/2023:12:00:00 +0000 GET /p/2",     # no leap day that year
        "10.0.0.1 - - 02/03/2026:24:00:00 +0000 GET /p/1",     # hour 24
        "10.0.0.1 - - 02/03/2026:00:60:00 +0000 GET /p/1",     # minute 60
        "10.0.0.1 - - 02/03/2026:00:00:60 +0000 GET /p/1",     # second 60
        "10.0.0.1 - - ٠٢/03/2026:00:00:03 +0000 GET /p/1",  # non-ASCII digits
        "10.0.0.1 - - 2/03/2026:00:00:03 +0000 GET /p/1",      # one-digit day
    ]
    df = spark.createDataFrame(list(enumerate(samples)), "seq long, line string")
    parsed = {r.seq: r for r in lines.parse_access_log(df).collect()}
    assert [s for s, r in sorted(parsed.items()) if r.bad_reason is None] == [0, 1, 7]
    assert parsed[0].ts.isoformat() == "2026-03-02T00:00:03"
    assert parsed[7].ts.isoformat() == "2024-02-29T23:59:59"


def test_csv_parser_strict_integers(spark):
    samples = ["1,2,3,pv,100", "1,2,3,pv,100,extra", "1,2,3,pv", " 1,2,3,pv,100", "1,2,3,pv,100\r",
               "﻿1,2,3,pv,100", "1,2,3,pv,1.5", "1,2,3,pv,", "1,2,99999999999,pv,100", "-1,2,3,,100",
               "1,2,3,pv,1772409600000"]
    df = spark.createDataFrame([(i, "user_behavior", s) for i, s in enumerate(samples)],
                               "seq long, source string, line string")
    parsed = {r.seq: r for r in lines.parse_source_lines(df, lines.USER_BEHAVIOR).drop("ts").collect()}
    good = sorted(s for s, r in parsed.items() if r.bad_reason is None)
    assert good == [0, 1, 9, 10]
    assert parsed[9].behavior == "" and parsed[9].user_id == -1


def test_uv_bitmap_collisions_only_undercount(spark):
    # With 4 bits many of these ids collide; a negative and a 19-digit id are included.
    ids = [0, 1, 2, 3, 15, 16, 17, 31, -5, 1234567890123456789, 42, 42]
    df = spark.createDataFrame([(i, u, 1, 1, "pv", T0) for i, u in enumerate(ids)],
                               "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long")

    def offset(u: int, bits: int) -> int:
        h = 0
        for ch in str(u):
            h = (h * 61 + ord(ch)) % (1 << 64)
        return h % (1 << bits)

    for bits in (4, 29):
        got = traffic.uv_bitmap(df, bits=bits).first().cnt
        assert got == len({offset(u, bits) for u in ids})
        assert got <= len(set(ids))
        running = sorted(r.cnt for r in traffic.uv_running(df, bits=bits).collect())
        assert running == list(range(1, got + 1))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approximate_counts_within_bounds(spark, data_root, folder):
    events = spark.read.parquet(os.path.join(data_root, folder, "user_behavior.parquet"))
    exact = {r.window_end: r.cnt for r in traffic.unique_visitors(events).collect()}
    approx = {r.window_end: r.cnt for r in traffic.unique_visitors_approx(events).collect()}
    assert exact.keys() == approx.keys()
    for w, n in exact.items():
        if n < 100:
            assert approx[w] == n
        else:
            assert abs(approx[w] - n) <= 0.05 * n


def test_approximate_top_items_within_bounds(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.01", "user_behavior.parquet"))
    counts: dict = {}
    for r in traffic.item_view_counts(events).collect():
        counts.setdefault(r.window_end, {})[r.item_id] = r.cnt
    # A sketch too small for all items of a window.
    got: dict = {}
    for r in traffic.hot_items_approx(events, tracked=96).collect():
        got.setdefault(r.window_end, []).append((r.rank, r.item_id, r.cnt))
    assert got.keys() == counts.keys()
    for w, exact in counts.items():
        n = sum(exact.values())
        eps = n / 21
        top = sorted(exact.values(), reverse=True)
        c5 = top[4] if len(top) >= 5 else 0
        rows = sorted(got[w])
        assert len(rows) == min(5, len(exact))
        for _, item, cnt in rows:
            assert abs(cnt - exact[item]) <= eps
            assert exact[item] >= c5 - 2 * eps
        reported = {item for _, item, _ in rows}
        assert all(i in reported for i, c in exact.items() if c > c5 + 2 * eps)


def test_page_lateness_with_many_blocks_planned_on_raw_lines(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "access_lines.parquet"))
    requests = lines.good(lines.parse_access_log(raw), lines.ACCESS_COLUMNS)
    fine = ordered.plan_blocks(raw, "seq", rows_per_block=37)
    assert fine.count > 10
    one = sorted(tuple(r) for r in pages.counts_with_lateness(requests, rows_per_block=10**9).collect())
    many = sorted(tuple(r) for r in pages.counts_with_lateness(requests, blocks=fine).collect())
    assert many == one
    late_one = sorted(r.seq for r in pages.late_requests(requests, rows_per_block=10**9).collect())
    late_many = sorted(r.seq for r in pages.late_requests(requests, blocks=fine).collect())
    assert late_many == late_one


def test_uv_running_with_many_blocks_planned_on_raw_events(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "user_behavior.parquet"))
    fine = ordered.plan_blocks(events, "seq", rows_per_block=53)
    assert fine.count > 10
    one = sorted(tuple(r) for r in traffic.uv_running(events, rows_per_block=10**9).collect())
    many = sorted(tuple(r) for r in traffic.uv_running(events, blocks=fine).collect())
    assert many == one
