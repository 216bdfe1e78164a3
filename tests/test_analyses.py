"""Analyses that aren't one SQL statement, against plain Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest

from shoplens.operators import baskets, changes, journeys, marketing, pages, sequences, visits
from shoplens.operators import payments as pay
from shoplens.plans import marketing as marketing_jobs
from shoplens.plans import pages as page_jobs
from shoplens.plans import payments as payment_jobs
from shoplens.plans import visits as visit_jobs
from shoplens.sources.tables import load

T0 = 1772409600  # 2026-03-02 00:00:00 UTC
EVENT = "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long"
ACTION = "seq long, user_id long, behavior string, channel string, epoch_ms long"


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def rows(df):
    return [tuple(r) for r in df.collect()]


def epoch_day(seconds):
    return date(1970, 1, 1) + timedelta(days=seconds // 86400)


def plain_shared(actions):
    reached = defaultdict(set)
    for _, user, behavior, channel, ms in actions:
        if behavior != "UNINSTALL" and channel is not None:
            reached[epoch_day(ms // 1000), channel].add(user)
    return {(day, a, b, len(x & y), len(x | y)) for (day, a), x in reached.items() for (other, b), y in reached.items()
            if day == other and a < b}


def test_shared_channel_visitors(spark, tables):
    assert set(rows(marketing_jobs.shared_channel_visitors(spark, tables))) == plain_shared(
        rows(load(spark, tables, "marketing_actions").select("seq", "user_id", "behavior", "channel", "epoch_ms")))


def test_shared_visitors_of_many(spark):
    """With sketches far smaller than the number of users, both counts stay within a few of their errors."""
    users = spark.range(60_000).selectExpr("id as seq", "id * 7919 as user_id", "'CLICK' as behavior", f"{T0}000 as epoch_ms")
    actions = users.where("seq < 40000").selectExpr("*", "'a' as channel").union(users.where("seq >= 20000").selectExpr("*", "'b' as channel"))
    [(_, _, _, shared, reached)] = rows(marketing.shared_visitors(actions, log_entries=13))
    assert abs(shared - 20_000) < 0.05 * 60_000 and abs(reached - 60_000) < 0.05 * 60_000


def plain_removal(actions):
    users = defaultdict(list)
    for seq, user, behavior, channel, ms in actions:
        if behavior in ("CLICK", "INSTALL"):
            users[user].append((ms, seq, behavior, channel))
    paths = []
    for events in users.values():
        now = []
        for *_, behavior, channel in sorted(events, key=lambda e: e[:2]):
            if behavior == "CLICK":
                now.append((channel,))
            elif now:
                paths.append(["start", *now, "install"])
                now = []
            if behavior == "INSTALL":
                now = []
        if now:
            paths.append(["start", *now, "none"])
    steps = Counter(s for p in paths for s in zip(p, p[1:]))
    channels = sorted({c for p in paths for c in p[1:-1]}, key=str)

    def chance(removed):
        places = ["start", *[c for c in channels if c != removed]]
        leaving = {a: sum(n for (x, _), n in steps.items() if x == a) for a in places}
        matrix = np.array([[steps[a, b] / leaving[a] for b in places] for a in places])
        return np.linalg.solve(np.eye(len(places)) - matrix, [steps[a, "install"] / leaving[a] for a in places])[0]

    installs = sum(p[-1] == "install" for p in paths)
    if not installs:
        return {}
    return {c[0]: (sum(p.count(c) for p in paths), 1 - chance(c) / chance(None), (1 - chance(c) / chance(None)) * installs)
            for c in channels}


@pytest.mark.parametrize("rows_per_block", [50, 10**6])
def test_channel_removal_effect(spark, tables, rows_per_block):
    actions = load(spark, tables, "marketing_actions").select("seq", "user_id", "behavior", "channel", "epoch_ms")
    got = {c: rest for c, *rest in rows(journeys.channel_removal(actions, rows_per_block))}
    want = plain_removal(rows(actions))
    assert got.keys() == want.keys() and len(want) > 2
    assert all(got[c] == pytest.approx(want[c]) for c in want)


def test_no_installs(spark):
    assert rows(journeys.channel_removal(spark.createDataFrame([(1, 1, "CLICK", "qq", 5), (2, 2, "INSTALL", "qq", 5)], ACTION))) == []
    assert rows(journeys.channel_removal(spark.createDataFrame([], ACTION))) == []


def test_receipt_delay_percentiles(spark, tables):
    orders, receipts = load(spark, tables, "order_log"), load(spark, tables, "receipt_log")
    delays = defaultdict(list)
    paid = defaultdict(list)
    for tx, t in rows(orders.select("tx_id", "epoch_s")):
        if tx:
            paid[tx].append(t)
    for tx, channel, t in rows(receipts.select("tx_id", "pay_channel", "epoch_s")):
        for i in range(1, 13):
            delays[channel, (t // 300 + i) * 300].extend(t - p for p in paid[tx])
    found = rows(payment_jobs.receipt_delay_percentiles(spark, tables).selectExpr(
        "pay_channel", "unix_seconds(window_end)", "pairs", "median_s", "p99_s"))
    assert {(c, end): n for c, end, n, *_ in found} == {k: len(d) for k, d in delays.items() if d}
    for channel, end, n, *percentiles in found:
        own = delays[channel, end]
        for value, share in zip(percentiles, (0.5, 0.99)):
            assert value in own
            assert sum(d < value for d in own) <= (share + 0.005) * n and sum(d <= value for d in own) >= (share - 0.005) * n


def test_delay_percentiles_of_many(spark):
    orders = spark.range(50_000).selectExpr("id as seq", "id as order_id", "'pay' as event_type", "string(id) as tx_id", f"{T0} as epoch_s")
    receipts = spark.range(50_000).selectExpr("id as seq", "string(id) as tx_id", "'qq' as pay_channel", f"{T0} + pmod(hash(id), 3600) as epoch_s")
    last = pay.delay_percentiles(orders, receipts).where(f"unix_seconds(window_end) = {T0 + 3600}").first()
    assert last.pairs == 50_000 and abs(last.median_s - 1800) < 40 and abs(last.p99_s - 3564) < 25


def plain_sets(bought, one_in=2000, least=2):
    owners = defaultdict(set)
    for user, item in bought:
        owners[frozenset([item])].add(user)
    customers = len({u for u, _ in bought})
    found, level = {}, {s: u for s, u in owners.items() if len(u) >= max(least, customers / one_in)}
    while level:
        found |= level
        level = {a | b: level[a] & level[b] for a, b in combinations(level, 2) if len(a | b) == len(a) + 1}
        level = {s: u for s, u in level.items() if len(u) >= max(least, customers / one_in)}
    return {(tuple(sorted(s)), len(u)) for s, u in found.items() if len(s) > 1}


def test_items_bought_together(spark, data_root):
    for name in ("sf0.01", "odd"):
        path = os.path.join(data_root, name)
        if os.path.isdir(path):
            bought = set(rows(load(spark, path, "user_behavior").where("behavior = 'buy'").select("user_id", "item_id")))
            got = rows(visit_jobs.items_bought_together(spark, path))
            assert sorted((tuple(i), n) for i, n in got) == sorted(plain_sets(bought))


def test_sets_of_every_size(spark):
    shelves = [[1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 9], [1, 9], [1, 8], [7], [4, 3, 2, 1, 1]]
    events = [(i, user, item, 1, "buy", T0) for user, items in enumerate(shelves) for i, item in enumerate(items)]
    for one_in, least in ((2000, 2), (2, 2), (1, 2)):
        got = rows(baskets.bought_together(spark.createDataFrame(events, EVENT), one_in, least))
        assert sorted((tuple(i), n) for i, n in got) == sorted(plain_sets({(u, i) for _, u, i, *_ in events}, one_in, least))
    assert rows(baskets.bought_together(spark.createDataFrame([], EVENT))) == []


def plain_changes(counts):
    days = sorted({m // 1440 for m in counts})
    series = [d * 1440 + i for d in days for i in range(1440)]
    x = {m: counts.get(m, 0) for m in series}
    by_hour = defaultdict(list)
    for m in series:
        by_hour[m // 60 % 24].append(x[m])
    level = {h: sum(v) / len(v) for h, v in by_hour.items()}
    d = math.sqrt(sum((x[m] - level[m // 60 % 24]) ** 2 for m in series) / len(series)) if series else 0
    found = []
    for direction, sign in (("up", 1), ("down", -1)):
        total, since = 0.0, None
        for m in series:
            since = m if total == 0 else since
            before, total = total, max(0.0, total + sign * (x[m] - level[m // 60 % 24]) - d / 2)
            if before <= 5 * d < total:
                found.append((m * 60, direction, since * 60))
    return sorted(found)


@pytest.mark.parametrize("rows_per_block", [700, 10**6])
def test_traffic_change_points(spark, tables, rows_per_block):
    counts = changes.views_per_minute(load(spark, tables, "user_behavior")).persist()
    got = changes.change_points(counts, rows_per_block=rows_per_block).selectExpr("unix_seconds(minute)", "direction", "unix_seconds(since)")
    want = plain_changes(dict(rows(counts)))
    assert len(want) > 3
    assert sorted(rows(got)) == want


def test_change_points_of_steady_or_no_traffic(spark):
    assert rows(changes.change_points(spark.createDataFrame([], "minute long, x long"))) == []
    steady = spark.range(T0 // 60, T0 // 60 + 1440).selectExpr("id as minute", "3L as x")
    assert rows(changes.change_points(steady)) == []


def plain_branches(requests):
    by_day = defaultdict(list)
    for url, t in requests:
        page = url.split("?")[0]
        by_day[epoch_day(t)].append({page} | {page[:i + 1] for i, c in enumerate(page) if c == "/"})
    found = set()
    for day, pages_ in by_day.items():
        totals, hot = Counter(b for bs in pages_ for b in bs), set()
        for branch in sorted(totals, key=len, reverse=True):
            if totals[branch] * 100 < len(pages_):
                continue
            own = sum(branch in bs and not any(h in bs and len(h) > len(branch) for h in hot) for bs in pages_)
            if own * 100 >= len(pages_):
                hot.add(branch)
                found.add((day, branch, totals[branch], own))
    return found


def test_hot_url_branches(spark, tables):
    requests = pages.page_requests(page_jobs.requests(spark, tables)).selectExpr("url", "unix_seconds(ts)")
    want = plain_branches(rows(requests))
    assert len(want) > 10
    got = rows(page_jobs.hot_url_branches(spark, tables))
    assert len(got) == len(want) and set(got) == want


def test_branches_of_odd_urls(spark):
    urls = ["/a/b/c", "/a/b/c?x=/y/z", "/a/b/d", "/a/b/", "/a/b", "/", "", "?q", "x", "x/y", "//", "/é/ß", "/a/b/c/"]
    found = spark.createDataFrame([(u, datetime.fromtimestamp(T0, timezone.utc)) for u in urls for _ in range(3)], "url string, ts timestamp")
    for percent in (1, 10, 20):
        got = rows(pages.hot_branches(found, percent))
        assert sum(own for *_, own in got) <= 39
    assert set(rows(pages.hot_branches(found))) == plain_branches([(u, T0) for u in urls for _ in range(3)])


def test_active_users_over_gaps_and_far_days(spark):
    """Users that stay away for less than, exactly and more than a week; a time that no timestamp can hold."""
    days = {1: [0, 1, 6, 13, 14, 40], 2: [0, 7], 3: [0, 8, 9], 4: [27, 28, 56], 5: [100], 6: [-3]}
    events = [(i, user, 1, 1, "pv", T0 + day * 86400 + i) for i, (user, day) in enumerate(
        (user, day) for user, found in days.items() for day in found * 2)] + [(99, 7, 1, 1, "pv", 2**63 - 1)]
    expected = {(date(2026, 3, 2) + timedelta(days=d), *(
        len({u for u, found in days.items() if any(d - span < x <= d for x in found)}) for span in (1, 7, 28)))
        for found in days.values() for d in found}
    found = visits.active_users(spark.createDataFrame(events, EVENT), {"daily": 1, "weekly": 7, "monthly": 28})
    assert sorted(rows(found)) == sorted(expected)
    assert rows(visits.active_users(spark.createDataFrame([], EVENT), {"daily": 1})) == []


@pytest.mark.parametrize("rows_per_block", [2, 10**6])
def test_guessed_logins(spark, rows_per_block):
    """Made-up logins: a state per letter (fail, success, other), a minute apart unless a gap is given."""
    histories = {1: "fffs", 2: "ffs", 3: "sfffffsfffs", 4: "ffxfs", 5: "fff9s", 6: "fffss", 7: "f1ff8s"}
    logins, expected = [], []
    for user, history in histories.items():
        minute, states = 0, ""
        for letter in history:
            if letter.isdigit():
                minute += int(letter) - 1
                continue
            state = {"f": "fail", "s": "success", "x": None}[letter]
            logins.append((len(logins), user, f"10.0.0.{user}", state, T0 + 60 * minute))
            states, minute = states + letter, minute + 1
            if states.endswith("fffs") and logins[-1][4] - logins[-4][4] <= 600:
                expected.append((len(logins) - 1, user, logins[-4][4], logins[-1][4], states.count("s") == 1))
    logins.append((999, 1, "10.0.0.1", "success", 2**62))
    found = sequences.guessed_logins(
        spark.createDataFrame(logins, "seq long, user_id long, ip string, login_state string, epoch_s long"), rows_per_block=rows_per_block)
    found = found.selectExpr("seq", "user_id", "unix_seconds(fails_since)", "unix_seconds(login_time)", "new_address")
    assert sorted(rows(found)) == expected and {u for _, u, *_ in expected} == {1, 3, 6, 7}


def test_page_flows(spark):
    """Reloads and repeated lines are no steps, an idle half hour ends a visit, and block edges change nothing."""
    seen = [("u", 0, "/"), ("u", 10, "/a?x=1"), ("u", 10, "/a?x=1"), ("u", 1809, "/b"), ("u", 3609, "/b"), ("u", 3700, "/"),
            ("-", 5, "/a"), ("-", 6, "/")]
    requests = spark.createDataFrame(
        [(i, "10.0.0.1" if user == "-" else f"10.0.0.{i}", user, datetime.fromtimestamp(T0 + t, timezone.utc), "GET", url)
         for i, (user, t, url) in enumerate(seen)], "seq long, ip string, user_id string, ts timestamp, method string, url string")
    want = {(None, "/", 1, 1 / 3), (None, "/b", 1, 1 / 3), (None, "/a", 1, 1 / 3), ("/", "/a", 1, 1 / 3), ("/", None, 2, 2 / 3),
            ("/a", "/b", 1, 1 / 2), ("/a", "/", 1, 1 / 2), ("/b", None, 1, 1 / 2), ("/b", "/", 1, 1 / 2)}
    for size in (2, 100):
        steps = pages.page_steps(requests, rows_per_block=size).persist()
        assert set(rows(pages.page_flows(steps))) == want
    assert not rows(pages.page_flows(pages.page_steps(requests.limit(0))))


def test_refunds(spark):
    """One charge per order is owed, if it comes in time; others go back. Transactions without a receipt charged nothing."""
    orders = [(1, 1, "create", "", 0), (2, 1, "pay", "a", 899), (3, 1, "pay", "a", 950), (4, 1, "pay", "b", 899),
              (5, 2, "create", None, 0), (6, 2, "pay", "c", 900), (7, 2, "pay", "unreceived", 5), (8, 3, "pay", "d", 7),
              (9, 4, "create", "", 0), (10, 4, "pay", "a", 1000), (11, 4, "pay", "e", 2**62)]
    receipts = [(1, "a", "wechat", 900), (2, "b", None, 900), (3, "b", "alipay", 901), (4, "c", "alipay", 0),
                (5, "d", "card", 9), (6, "e", "card", 9), (7, "stray", "card", 9)]
    events = spark.createDataFrame([(s, o, k, tx, T0 + t) for s, o, k, tx, t in orders],
                                   "seq long, order_id long, event_type string, tx_id string, epoch_s long")
    received = spark.createDataFrame([(s, tx, c, T0 + t) for s, tx, c, t in receipts],
                                     "seq long, tx_id string, pay_channel string, epoch_s long")
    found = pay.refunds(events, received)
    assert {(r.order_id, r.tx_id, r.pay_channel, r.reason) for r in found.collect()} == {
        (1, "b", None, "paid again"), (2, "c", "alipay", "paid late"), (3, "d", "card", "no order")}
    assert not rows(pay.refunds(events.limit(0), received)) and not rows(pay.refunds(events, received.limit(0)))
