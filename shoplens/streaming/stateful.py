"""Streams whose state Spark keeps: a join of two streams, a counter per key with timers, and visits that are still open.

Spark's watermark follows the largest event time less a delay and moves from one micro-batch to the next.
It decides when waiting rows and counters go, so state stays bounded however long the stream runs.
State, watermark and source positions are in the query's checkpoint and survive a restart. Rows that
come later than the delay allows may be left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplens.functions.columns import seconds_to_ts, utc_date_with_offset
from shoplens.operators import payments
from shoplens.operators.caps import CLICK_WARNING
from shoplens.operators.marketing import UTC_PLUS_8
from shoplens.operators.visits import BUY, VIEW
from shoplens.operators.windows import DAY, HOUR, MINUTE, floor_div

#: Counters of one day are kept in so many groups, each updated at once.
COUNTER_GROUPS = 1024


def _with_watermark(rows: DataFrame, time: str, name: str, late: int) -> DataFrame:
    """Add event time ``name``; a row up to ``late`` seconds behind the largest time is still on time."""
    return rows.withColumn(name, F.timestamp_seconds(time)).withWatermark(name, f"{late + 1} seconds")


def interval_pairs(orders: DataFrame, receipts: DataFrame, lower: int = 3, upper: int = 5, late: int = 600) -> DataFrame:
    """Each payment with the receipts of its transaction ``lower`` to ``upper`` seconds after it.

    Both sides wait in the join's state until the watermark rules out a partner. A pair is output
    once, when its second row arrives.
    """
    room = seconds_to_ts(F.col("epoch_s") + upper).isNotNull()
    usable = seconds_to_ts("epoch_s").isNotNull()
    pays = _with_watermark(payments.payments(orders.where(usable).where(room)), "pay_t", "pay_ts", late)
    found = _with_watermark(payments.receipt_rows(receipts.where(usable)), "receipt_t", "receipt_ts", late)
    partner = F.expr(f"""tx_id = r_tx_id and receipt_ts >= pay_ts + interval {lower} seconds
        and receipt_ts <= pay_ts + interval {upper} seconds""")
    return pays.join(found, partner).select(*payments.PAIR_COLUMNS)


def daily_click_cap(clicks: DataFrame, limit: int = 100, utc_offset: int = UTC_PLUS_8, late: int = 3600,
                    groups: int = COUNTER_GROUPS) -> DataFrame:
    """The first ``limit`` clicks per user, ad and local day, and the next, which raises a warning.

    Output: the columns of ``clicks`` that are named below, ``click_no`` in order of ``seq``, and ``output``,
    ``clicks`` or ``warnings``. The counters of a day are kept in up to ``groups`` maps by a hash of user and ad, as
    most of them count few clicks. A map has a timer at the end of its day and is gone after that. ``groups`` stays
    the same for as long as a checkpoint is used.
    """
    columns = ["seq", "user_id", "ad_id", "province", "city", "epoch_s"]
    fields = "seq long, user_id long, ad_id long, province string, city string, epoch_s long, click_no long"

    def step(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        before = state.get[0] if state.exists else {}

        def first_clicks(found: list[pd.DataFrame]) -> pd.DataFrame:
            rows = pd.concat(found).sort_values("seq")
            earlier = np.array([before.get(counter, 0) for counter in rows["counter"]], np.int64)
            rows["click_no"] = earlier + rows.groupby("counter").cumcount() + 1
            return rows[rows["click_no"] <= limit + 1]

        found, held, new = [], 0, 0
        for part in parts:
            found.append(part)
            new += len(part)
            if new > held:  # of a counter, no more rows than it lets pass are held for long
                found = [first_clicks(found)]
                held, new = len(found[0]), 0
        first = first_clicks(found)
        state.update((before | dict(zip(first["counter"], first["click_no"].tolist())),))
        state.setTimeoutTimestamp(((int(key[1]) + 1) * DAY - utc_offset) * 1000)
        yield first[[*columns, "click_no"]]

    room = seconds_to_ts(F.col("epoch_s") + 2 * DAY).isNotNull() & seconds_to_ts(F.col("epoch_s") - 2 * DAY).isNotNull()
    rows = clicks.where(seconds_to_ts("epoch_s").isNotNull()).where(room).select(
        *columns, floor_div(F.col("epoch_s") + utc_offset, DAY).alias("day_no"),
        F.struct("user_id", "ad_id").cast("string").alias("counter"),
        F.pmod(F.xxhash64("user_id", "ad_id"), F.lit(groups)).alias("counters"))
    numbered = _with_watermark(rows, "epoch_s", "ts", late).groupBy("counters", "day_no").applyInPandasWithState(
        step, fields, "clicks map<string, long>", "append", GroupStateTimeout.EventTimeTimeout)
    return numbered.withColumn("output", F.when(F.col("click_no") > limit, "warnings").otherwise("clicks"))


def click_warnings(capped: DataFrame, limit: int = 100, utc_offset: int = UTC_PLUS_8) -> DataFrame:
    """The warnings among the stored rows of ``daily_click_cap``: user_id, ad_id, day, warning_msg, seq."""
    return capped.where("output = 'warnings'").select(
        "user_id", "ad_id", utc_date_with_offset("epoch_s", utc_offset).alias("day"),
        F.lit(CLICK_WARNING.format(limit=limit)).alias("warning_msg"), "seq")


def ended_visits(events: DataFrame, idle: int = 30 * MINUTE, late: int = 6 * HOUR) -> DataFrame:
    """Each user's visits, once ``idle`` seconds without an event and ``late`` more have passed.

    Output: ``user_id, session_start, session_end, events, views, bought``, as batch sessions have them. An open visit is
    one row of state, however many events it has. A row that comes more than ``late`` seconds behind the
    largest time may open a visit of its own or be left out.
    """
    room = seconds_to_ts(F.col("epoch_s") + idle).isNotNull()
    rows = events.where(seconds_to_ts("epoch_s").isNotNull()).where(room).select("user_id", "behavior", "epoch_s")
    # Spark still joins rows that are exactly a gap apart; times are whole seconds.
    visit = F.session_window("ts", f"{idle - 1} seconds")
    return _with_watermark(rows, "epoch_s", "ts", late).groupBy("user_id", visit).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"),
        F.count_if(F.col("behavior") == VIEW).alias("views"),
        F.coalesce(F.bool_or(F.col("behavior") == BUY), F.lit(False)).alias("bought")).drop("session_window")


def append_available(rows: DataFrame, path: str, checkpoint: str, by: str | None = None) -> StreamingQuery:
    """Append what the stream has now to a Parquet table, each row once across restarts, and wait for the end."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if by:
        writer = writer.partitionBy(by)
    query = writer.outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
