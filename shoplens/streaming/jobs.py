"""Streaming forms of the shop jobs, as ``foreachBatch`` processors.

Each job object is built with the ``StateTables`` folder it owns; its
``process(batch, batch_id)`` is handed to ``foreachBatch`` and its
``result()`` reads the final output. Input rows are those of the matching
batch table (behaviour rows, ad clicks, logins, orders, topic records), read
as a stream in arrival order; the jobs rely on arrival order only through
``seq`` (or the record position for topics), not on how rows are batched.

A window is *closed* once the carried event-time maximum ``M`` has passed it,
because no later row can count in it any more; closed windows are emitted
once and dropped from state. At the end of a bounded input, ``result()``
adds the windows that are still open, as if a final watermark had passed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from shoplens.functions.columns import millis_to_ts, seconds_to_ts
from shoplens.operators import caps, matching, pages, sequences, traffic
from shoplens.operators import payments as pay
from shoplens.operators.marketing import without_uninstalls
from shoplens.operators.ranking import leading_counts, ranked_counts
from shoplens.operators.windows import first_window, floor_div, interval_counts, last_window
from shoplens.sources import lines, topic
from shoplens.streaming.microbatch import KeyedState, StateTables, carried_clock, save_clock, with_arrival_watermark

HOUR, FIVE_MIN = 3600, 300


def _timed(rows: DataFrame, time: str = "epoch_s", to_ts=seconds_to_ts) -> DataFrame:
    """Rows with their event time as ``t``. A time that no timestamp can hold is ignored: it moves no clock."""
    return rows.where(to_ts(time).isNotNull()).withColumn("t", F.col(time))


def _with_end(counts: DataFrame, slide: int, to_ts=seconds_to_ts) -> DataFrame:
    """Counts with the end of window ``e``, less windows whose end no timestamp can hold."""
    return counts.withColumn("window_end", to_ts(F.col("e") * slide)).where(F.col("window_end").isNotNull())


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


def _key_fields(df_schema: StructType, keys: Sequence[str]) -> list[tuple[str, object]]:
    return [(k, df_schema[k].dataType) for k in keys]


class WindowCounts:
    """Row counts per key and window, each row counting only in windows still open for it.

    A row with event time ``t`` (integer, the unit of ``size`` and ``slide``)
    counts in the window ending at ``end`` when ``end + margin > m``, ``m``
    being the largest event time of all earlier arrivals. Output rows are
    ``keys..., e, cnt`` with ``e * slide`` the window end.
    """

    def __init__(self, tables: StateTables, name: str, keys: Sequence[str], key_types: Sequence[object],
                 size: int, slide: int, margin: int = 0):
        self.tables, self.name = tables, name
        self.keys, self.size, self.slide, self.margin = list(keys), size, slide, margin
        self.schema = _schema(*zip(self.keys, key_types, strict=True), ("e", LongType()), ("cnt", LongType()))

    def _first_open(self):
        """Index of the first window a row (``t``, ``m``) still counts in."""
        lo = first_window("t", self.slide)
        admit = floor_div(F.col("m") - F.lit(self.margin), self.slide) + 1
        return F.when(F.col("m").isNull(), lo).otherwise(F.greatest(lo, admit))

    def touched(self, rows: DataFrame) -> DataFrame:
        """Distinct window indices ``e`` that ``rows`` count in (ranges deduplicated before expanding)."""
        ranges = (rows.select(self._first_open().alias("lo"), last_window("t", self.size, self.slide).alias("hi"))
                  .where(F.col("lo") <= F.col("hi")).distinct())
        return ranges.select(F.explode(F.sequence("lo", "hi")).alias("e")).distinct()

    def step(self, batch_id: int, rows: DataFrame, clock: int | None) -> DataFrame:
        """Add counts of ``rows`` (with ``t`` and ``m``); return the windows that closed."""
        merged = interval_counts(rows, self.keys, self._first_open(), last_window("t", self.size, self.slide),
                                 block_len=max(8 * self.size // self.slide, 64),
                                 counted=self.tables.previous(f"{self.name}_open", batch_id, self.schema))
        closes = (F.col("e") * F.lit(self.slide) + F.lit(self.margin) <= F.lit(clock)) if clock is not None \
            else F.lit(False)
        saved = self.tables.save(f"{self.name}_merged", batch_id, merged)
        self.tables.save(f"{self.name}_open", batch_id, saved.where(~closes))
        return saved.where(closes)

    def open_windows(self) -> DataFrame:
        return self.tables.latest(f"{self.name}_open", self.schema)


class HourlyPageViews:
    """Page views per tumbling hour with an ascending event-time watermark."""

    name = "hourly_page_views"
    OUT = _schema(("window_end", TimestampType()), ("cnt", LongType()))

    def __init__(self, tables: StateTables, size: int = HOUR):
        self.tables, self.size = tables, size
        self.counts = WindowCounts(tables, self.name, [], [], size, size)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = _timed(batch).persist()
        carried = carried_clock(self.tables, "clock", batch_id)
        rows = with_arrival_watermark(batch, "seq", "t", carried)
        clock = save_clock(self.tables, "clock", batch_id, batch, "t", carried)
        closed = self.counts.step(batch_id, traffic.page_views(rows), clock)
        self.tables.emit(self.name, batch_id, self._shape(closed))
        batch.unpersist()

    def _shape(self, counts: DataFrame) -> DataFrame:
        return _with_end(counts, self.size).select("window_end", "cnt")

    def result(self) -> DataFrame:
        return (self.tables.output(self.name, self.OUT).drop("batch_id")
                .unionByName(self._shape(self.counts.open_windows())))


class ChannelMarketing:
    """Marketing actions per channel, behaviour and hour-long window every five seconds."""

    name = "channel_marketing"
    OUT = _schema(("channel", StringType()), ("behavior", StringType()), ("window_end", TimestampType()),
                  ("cnt", LongType()))

    def __init__(self, tables: StateTables, size: int = HOUR, slide: int = 5):
        self.tables, self.size, self.slide = tables, size * 1000, slide * 1000
        self.counts = WindowCounts(tables, self.name, ["channel", "behavior"], [StringType(), StringType()],
                                   self.size, self.slide)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = _timed(batch, "epoch_ms", millis_to_ts).persist()
        carried = carried_clock(self.tables, "clock", batch_id)
        rows = with_arrival_watermark(batch, "seq", "t", carried)
        clock = save_clock(self.tables, "clock", batch_id, batch, "t", carried)
        closed = self.counts.step(batch_id, without_uninstalls(rows), clock)
        self.tables.emit(self.name, batch_id, self._shape(closed))
        batch.unpersist()

    def _shape(self, counts: DataFrame) -> DataFrame:
        return _with_end(counts, self.slide, millis_to_ts).select("channel", "behavior", "window_end", "cnt")

    def result(self) -> DataFrame:
        return (self.tables.output(self.name, self.OUT).drop("batch_id")
                .unionByName(self._shape(self.counts.open_windows())))


class DistinctPerWindow:
    """Distinct values per tumbling window for rows still on time, kept until the window closes."""

    def __init__(self, tables: StateTables, name: str, value: str, value_type: object, size: int):
        self.tables, self.name, self.value, self.size = tables, name, value, size
        self.schema = _schema(("e", LongType()), (value, value_type))

    def step(self, batch_id: int, rows: DataFrame, clock: int | None) -> tuple[DataFrame, DataFrame]:
        """Return (closed distinct rows, all distinct rows after this batch)."""
        e = floor_div("t", self.size) + 1
        on_time = rows.where(F.col("m").isNull() | (e * F.lit(self.size) > F.col("m")))
        new = on_time.select(e.alias("e"), self.value).distinct()
        prev = self.tables.previous(f"{self.name}_open", batch_id, self.schema)
        merged = self.tables.save(f"{self.name}_merged", batch_id, prev.unionByName(new).distinct())
        closes = (F.col("e") * F.lit(self.size) <= F.lit(clock)) if clock is not None else F.lit(False)
        self.tables.save(f"{self.name}_open", batch_id, merged.where(~closes))
        return merged.where(closes), merged

    def open_rows(self) -> DataFrame:
        return self.tables.latest(f"{self.name}_open", self.schema)


class UniqueVisitors:
    """Exact distinct visitors per tumbling hour among on-time page views."""

    name = "unique_visitors"
    OUT = _schema(("window_end", TimestampType()), ("cnt", LongType()))

    def __init__(self, tables: StateTables, size: int = HOUR):
        self.tables, self.size = tables, size
        self.sets = DistinctPerWindow(tables, self.name, "user_id", LongType(), size)

    def _count(self, rows: DataFrame) -> DataFrame:
        return _with_end(rows.groupBy("e").agg(F.count(F.lit(1)).alias("cnt")), self.size).select("window_end", "cnt")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = _timed(batch).persist()
        carried = carried_clock(self.tables, "clock", batch_id)
        rows = with_arrival_watermark(batch, "seq", "t", carried)
        clock = save_clock(self.tables, "clock", batch_id, batch, "t", carried)
        closed, _ = self.sets.step(batch_id, traffic.page_views(rows), clock)
        self.tables.emit(self.name, batch_id, self._count(closed))
        batch.unpersist()

    def result(self) -> DataFrame:
        return (self.tables.output(self.name, self.OUT).drop("batch_id")
                .unionByName(self._count(self.sets.open_rows())))


class UvBitmap:
    """Distinct visitor-hash offsets per hour, upserted into a keyed table after every batch.

    A batch writes the windows it touched; the latest row of a window is the current one.
    """

    name = "uv_bitmap"
    TABLE = _schema(("window_end", TimestampType()), ("cnt", LongType()))

    def __init__(self, tables: StateTables, size: int = HOUR, bits: int = 29, seed: int = 61):
        self.tables, self.size, self.bits, self.seed = tables, size, bits, seed
        self.sets = DistinctPerWindow(tables, self.name, "offset", LongType(), size)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = _timed(batch).persist()
        carried = carried_clock(self.tables, "clock", batch_id)
        rows = with_arrival_watermark(batch, "seq", "t", carried)
        clock = save_clock(self.tables, "clock", batch_id, batch, "t", carried)
        views = traffic.visitor_offsets(rows, self.bits, self.seed)
        touched = views.where(F.col("m").isNull() | ((floor_div("t", self.size) + 1) * self.size > F.col("m")))
        touched_e = touched.select((floor_div("t", self.size) + 1).alias("e")).distinct()
        _, merged = self.sets.step(batch_id, views, clock)
        fresh = merged.join(touched_e, "e", "left_semi").groupBy("e").agg(F.count(F.lit(1)).alias("cnt"))
        fresh = _with_end(fresh, self.size).select("window_end", "cnt")
        self.tables.emit(f"{self.name}_table", batch_id, fresh)
        batch.unpersist()

    def result(self) -> DataFrame:
        written = self.tables.output(f"{self.name}_table", self.TABLE)
        return written.groupBy("window_end").agg(F.max_by("cnt", "batch_id").alias("cnt"))


class HotItems:
    """Top items per hourly window every five minutes from topic records, ranked as windows close."""

    name = "hot_items"
    OUT = _schema(("window_end", TimestampType()), ("rank", IntegerType()), ("item_id", LongType()),
                  ("cnt", LongType()))

    def __init__(self, tables: StateTables, n: int = 5, size: int = HOUR, slide: int = FIVE_MIN):
        self.tables, self.n, self.slide = tables, n, slide
        self.counts = WindowCounts(tables, self.name, ["item_id"], [LongType()], size, slide)

    def _rank(self, counts: DataFrame) -> DataFrame:
        return ranked_counts(_with_end(counts, self.slide), "item_id", self.n)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = topic.decode_records(batch).persist()
        self.tables.emit(f"{self.name}_quarantine", batch_id, topic.bad_records(decoded))
        good = _timed(topic.good_records(decoded)).withColumn("_o", F.unix_micros("broker_ts"))
        carried = carried_clock(self.tables, "clock", batch_id)
        rows = with_arrival_watermark(good, ["_o", "partition", "offset"], "t", carried)
        clock = save_clock(self.tables, "clock", batch_id, good, "t", carried)
        closed = self.counts.step(batch_id, traffic.page_views(rows), clock)
        self.tables.emit(self.name, batch_id, self._rank(closed))
        decoded.unpersist()

    def result(self) -> DataFrame:
        return (self.tables.output(self.name, self.OUT).drop("batch_id")
                .unionByName(self._rank(self.counts.open_windows())))

    def quarantine(self) -> DataFrame:
        return self.tables.output(f"{self.name}_quarantine", _schema(
            ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
            ("broker_ts", TimestampType()), ("line", StringType()), ("bad_reason", StringType())))


class ProvinceAdClicks:
    """Capped ad clicks per province and sliding window, with blacklist warnings, across restarts."""

    name = "province_ad_clicks"
    OUT = _schema(("province", StringType()), ("window_end", TimestampType()), ("cnt", LongType()))
    WARN = _schema(("user_id", LongType()), ("ad_id", LongType()), ("warning_msg", StringType()),
                   ("seq", LongType()))
    COUNTERS = _schema(("user_id", LongType()), ("ad_id", LongType()), ("n", LongType()))

    def __init__(self, tables: StateTables, limit: int = 100, size: int = HOUR, slide: int = FIVE_MIN):
        self.tables, self.limit, self.slide = tables, limit, slide
        self.counts = WindowCounts(tables, self.name, ["province"], [StringType()], size, slide)
        self.counters = KeyedState(tables, "counters", ["user_id", "ad_id"], self.COUNTERS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = _timed(batch).persist()
        keys = ["user_id", "ad_id"]
        before = self.counters.before(batch_id, batch)
        # Number this batch's clicks per key; only the first limit + 1 can still matter.
        numbered = (caps.number_first(batch, keys, "seq", self.limit + 1)
                    .join(before, keys, "left")
                    .withColumn("click_no", F.col("click_no") + F.coalesce(F.col("n"), F.lit(0))))
        passing = numbered.where(F.col("click_no") <= self.limit).select("seq", F.lit(True).alias("passes"))
        warnings = numbered.where(F.col("click_no") == self.limit + 1).select(
            *keys, F.lit(caps.CLICK_WARNING.format(limit=self.limit)).alias("warning_msg"), "seq")
        self.tables.emit(f"{self.name}_warnings", batch_id, warnings)
        grown = (before.unionByName(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
                 .groupBy(*keys).agg(F.least(F.sum("n"), F.lit(self.limit + 1)).cast("long").alias("n")))
        self.counters.put(batch_id, grown)
        carried = carried_clock(self.tables, "clock", batch_id)
        rows = with_arrival_watermark(batch, "seq", "t", carried)
        clock = save_clock(self.tables, "clock", batch_id, batch, "t", carried)
        counted = rows.join(passing, "seq", "left_semi")
        closed = self.counts.step(batch_id, counted, clock)
        self.tables.emit(self.name, batch_id, self._shape(closed))
        batch.unpersist()

    def _shape(self, counts: DataFrame) -> DataFrame:
        return _with_end(counts, self.slide).select("province", "window_end", "cnt")

    def result(self) -> DataFrame:
        return (self.tables.output(self.name, self.OUT).drop("batch_id")
                .unionByName(self._shape(self.counts.open_windows())))

    def warnings(self) -> DataFrame:
        return self.tables.output(f"{self.name}_warnings", self.WARN).drop("batch_id")


class LoginFailPairs:
    """Two fails in a row per user in arrival order within ``within`` s; no row is dropped as late."""

    name = "login_fail"
    LAST = _schema(("user_id", LongType()), ("seq", LongType()), ("login_state", StringType()),
                   ("epoch_s", LongType()), ("_carried", BooleanType()))
    OUT = _schema(("seq", LongType()), ("user_id", LongType()), ("first_fail_time", TimestampType()),
                  ("last_fail_time", TimestampType()), ("warning_msg", StringType()))

    def __init__(self, tables: StateTables, within: int = 2):
        self.tables, self.within = tables, within
        self.last = KeyedState(tables, "last", ["user_id"], self.LAST)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "seq", "login_state", "epoch_s", F.lit(False).alias("_carried"))
        # Each user's last row from earlier batches comes first in arrival order.
        both = rows.unionByName(self.last.before(batch_id, batch)).persist()
        alerts = sequences.login_fail_pairs(both, self.within).join(
            both.where(~F.col("_carried")).select("seq"), "seq", "left_semi")
        self.tables.emit(self.name, batch_id, alerts)
        self.last.put(batch_id, self._newest(rows))
        both.unpersist()

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("user_id").agg(F.max(F.struct("seq", "login_state", "epoch_s")).alias("r"))
                .select("user_id", "r.seq", "r.login_state", "r.epoch_s", F.lit(True).alias("_carried")))

    def result(self) -> DataFrame:
        return self.tables.output(self.name, self.OUT).drop("batch_id")


class OrderPayTimeout:
    """Paid-or-timed-out result per created order; timeouts are emitted once event time passes the deadline.

    A row whose time is below the largest earlier time is late and dropped.
    Open orders (a create without a pay yet) are the job's state. Timeouts are an output of their own.
    """

    name = "order_pay_timeout"
    PENDING = _schema(("order_id", LongType()), ("ct", LongType()), ("cs", LongType()))
    OUT = _schema(("order_id", LongType()), ("result_state", StringType()))

    def __init__(self, tables: StateTables, within: int = 900):
        self.tables, self.within = tables, within
        self.done = KeyedState(tables, "done", ["order_id"], _schema(("order_id", LongType())))

    def _timeout(self) -> F.Column:
        return F.concat(F.lit(sequences.TIMEOUT), ((F.col("ct") + F.lit(self.within)) * F.lit(1000)).cast("string"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = _timed(batch).persist()
        carried = carried_clock(self.tables, "clock", batch_id)
        rows = with_arrival_watermark(batch, "seq", "t", carried)
        clock = save_clock(self.tables, "clock", batch_id, batch, "t", carried)
        on_time = rows.where(F.col("m").isNull() | (F.col("t") >= F.col("m")))
        done = self.done.before(batch_id, batch)
        pending = self.tables.previous("pending", batch_id, self.PENDING)
        creates = (on_time.where(F.col("event_type") == sequences.CREATE)
                   .join(done, "order_id", "left_anti").join(pending.select("order_id"), "order_id", "left_anti")
                   .groupBy("order_id").agg(F.min(F.struct("t", "seq")).alias("c"))
                   .select("order_id", F.col("c.t").alias("ct"), F.col("c.seq").alias("cs")))
        open_orders = pending.unionByName(creates).alias("o")
        pays = on_time.where(F.col("event_type") == sequences.PAY).select("order_id", "t", "seq").alias("p")
        after = F.struct("p.t", "p.seq") > F.struct(F.col("o.ct").alias("t"), F.col("o.cs").alias("seq"))
        first_pay = (open_orders.join(pays, (F.col("o.order_id") == F.col("p.order_id")) & after, "left")
                     .groupBy("o.order_id", "ct", "cs").agg(F.min("p.t").alias("pt")))
        deadline = F.col("ct") + F.lit(self.within)
        expired = deadline <= F.lit(clock).cast("long")
        # Every output below takes its rows from here; computing them anew for each took most of a batch's time.
        orders = first_pay.withColumn("result_state", F.when(F.col("pt") < deadline, F.lit("payed"))
                                      .when(F.col("pt").isNotNull() | expired, self._timeout())).persist()
        results = orders.where("result_state is not null").select(*self.OUT.names)
        in_time = F.col("result_state") == "payed"
        self.tables.emit(self.name, batch_id, results.where(in_time))
        self.tables.emit(f"{self.name}_timeouts", batch_id, results.where(~in_time))
        self.done.put(batch_id, results)
        self.tables.save("pending", batch_id, orders.where("result_state is null").select(*self.PENDING.names))
        orders.unpersist()
        batch.unpersist()

    def result(self) -> DataFrame:
        emitted = self.tables.output(self.name, self.OUT).unionByName(
            self.tables.output(f"{self.name}_timeouts", self.OUT)).drop("batch_id")
        pending = self.tables.latest("pending", self.PENDING)
        return emitted.unionByName(pending.select("order_id", self._timeout().alias("result_state")))


def ingest_topic(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str):
    """Continuously decode behaviour-topic records into a typed table partitioned by event date.

    Good records are appended to ``table_path`` and bad ones to
    ``quarantine_path``, both Parquet; the file sink commits each batch with
    the source offsets in ``checkpoint``, so every record lands exactly once
    across stops and restarts. Returns the started queries (table, quarantine).
    """
    decoded = topic.decode_records(records)
    good = (topic.good_records(decoded).select(*topic.DECODED_COLUMNS)
            .withColumn("event_date", F.to_date("ts")))
    bad = topic.bad_records(decoded)
    q1 = (good.writeStream.format("parquet").option("path", table_path)
          .option("checkpointLocation", checkpoint + "/table").partitionBy("event_date")
          .trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", checkpoint + "/quarantine").trigger(availableNow=True).start())
    return q1, q2


class HotPages:
    """Top pages per ten-minute window every five seconds, revised for a minute of lateness.

    A window takes a row while ``end + delay + lateness > m``; every batch
    emits the revised counts of the windows it touched (``updates``), rows
    late for every window (``late``), and the final ranking of windows that
    stopped accepting rows.
    """

    name = "hot_pages"
    OUT = _schema(("window_end", TimestampType()), ("rank", IntegerType()), ("url", StringType()),
                  ("cnt", LongType()))
    UPDATES = _schema(("url", StringType()), ("window_end", TimestampType()), ("cnt", LongType()))
    LATE = _schema(("seq", LongType()), ("ip", StringType()), ("user_id", StringType()), ("ts", TimestampType()),
                   ("method", StringType()), ("url", StringType()))

    def __init__(self, tables: StateTables, n: int = 3, size: int = 600, slide: int = 5, delay: int = 1,
                 lateness: int = 60):
        self.tables, self.n, self.size, self.slide = tables, n, size, slide
        self.margin = delay + lateness
        self.counts = WindowCounts(tables, self.name, ["url"], [StringType()], size, slide, margin=self.margin)

    def _shape(self, counts: DataFrame) -> DataFrame:
        return _with_end(counts, self.slide).select("url", "window_end", "cnt")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = lines.parse_access_log(batch).persist()
        self.tables.emit(f"{self.name}_quarantine", batch_id, lines.bad(parsed))
        good = lines.good(parsed, lines.ACCESS_COLUMNS).withColumn("t", F.unix_seconds("ts"))
        carried = carried_clock(self.tables, "clock", batch_id)
        rows = with_arrival_watermark(good, "seq", "t", carried)
        clock = save_clock(self.tables, "clock", batch_id, good, "t", carried)
        kept = pages.page_requests(rows)
        last_end = last_window("t", self.size, self.slide) * F.lit(self.slide)
        late = kept.where(F.col("m").isNotNull() & (last_end + F.lit(self.margin) <= F.col("m")))
        self.tables.emit(f"{self.name}_late", batch_id, late.select(*self.LATE.fieldNames()))
        touched = self.counts.touched(kept)
        closed = self.counts.step(batch_id, kept, clock)
        merged = self.tables.previous(f"{self.name}_merged", batch_id + 1, self.counts.schema)
        self.tables.emit(f"{self.name}_updates", batch_id, self._shape(merged.join(touched, "e", "left_semi")))
        self.tables.emit(self.name, batch_id, ranked_counts(self._shape(closed), "url", self.n))
        parsed.unpersist()

    def result(self) -> DataFrame:
        still_open = ranked_counts(self._shape(self.counts.open_windows()), "url", self.n)
        return self.tables.output(self.name, self.OUT).drop("batch_id").unionByName(still_open)

    def late_rows(self) -> DataFrame:
        return self.tables.output(f"{self.name}_late", self.LATE).drop("batch_id")

    def updates(self) -> DataFrame:
        return self.tables.output(f"{self.name}_updates", self.UPDATES)


class LoginFailPattern:
    """Two adjacent fails of a user in event-time order under ``within`` s, after dropping late rows.

    A row with ``t <= m - delay`` is late. Kept rows wait in a buffer until
    the clock is ``delay`` past them: no later row can then sort before them,
    so a pair ending in such a row is final. Each user's last final row stays
    as the predecessor of the next.
    """

    name = "login_fail_pattern"
    BUF = _schema(("user_id", LongType()), ("seq", LongType()), ("login_state", StringType()),
                  ("epoch_s", LongType()), ("_old", BooleanType()))
    OUT = _schema(("first_seq", LongType()), ("last_seq", LongType()), ("user_id", LongType()),
                  ("first_fail_time", TimestampType()), ("last_fail_time", TimestampType()),
                  ("warning_msg", StringType()))

    def __init__(self, tables: StateTables, within: int = 5, delay: int = 3):
        self.tables, self.within, self.delay = tables, within, delay

    def _pairs(self, rows: DataFrame, final: F.Column) -> tuple[DataFrame, DataFrame]:
        """Matches ending in a final, not yet reported row; and the rows tagged ``_final``."""
        tagged = rows.withColumn("_final", final).persist()
        matches = sequences.login_fail_runs(tagged, 2, self.within)
        fresh = tagged.where(F.col("_final") & ~F.col("_old")).select(F.col("seq").alias("last_seq"))
        return matches.join(fresh, "last_seq", "left_semi"), tagged

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = _timed(batch).persist()
        carried = carried_clock(self.tables, "clock", batch_id)
        rows = with_arrival_watermark(batch, "seq", "t", carried)
        clock = save_clock(self.tables, "clock", batch_id, batch, "t", carried)
        kept = (rows.where(F.col("m").isNull() | (F.col("t") > F.col("m") - F.lit(self.delay)))
                .select("user_id", "seq", "login_state", "epoch_s", F.lit(False).alias("_old")))
        buffered = self.tables.previous("buffer", batch_id, self.BUF)
        pool = buffered.unionByName(kept)
        final = (F.col("epoch_s") <= F.lit(clock - self.delay)) if clock is not None else F.lit(False)
        final = final | F.col("_old")
        matches, tagged = self._pairs(pool, final)
        self.tables.emit(self.name, batch_id, matches)
        last_final = (tagged.where(F.col("_final")).groupBy("user_id")
                      .agg(F.max(F.struct("epoch_s", "seq", "login_state")).alias("r"))
                      .select("user_id", "r.seq", "r.login_state", "r.epoch_s", F.lit(True).alias("_old")))
        if clock is not None:
            # Any later kept row has t > clock - delay, so a predecessor at or before
            # clock - delay - within can no longer complete a match.
            last_final = last_final.where(F.col("epoch_s") > F.lit(clock - self.delay - self.within))
        waiting = tagged.where(~F.col("_final")).select(*self.BUF.fieldNames())
        self.tables.save("buffer", batch_id, waiting.unionByName(last_final))
        tagged.unpersist()
        batch.unpersist()

    def result(self) -> DataFrame:
        """Emitted matches plus those the end of input makes final."""
        rest, tagged = self._pairs(self.tables.latest("buffer", self.BUF), F.lit(True))
        return self.tables.output(self.name, self.OUT).drop("batch_id").unionByName(rest)


class TopItemsChangelog:
    """The changing top-N item ranking as retractions and additions per micro-batch.

    Counts follow the same on-time rule as ``HotItems`` (a window takes a
    row while its end is after ``m``). After each batch the ranking of every
    touched window is compared with the previous one: rows that left are
    emitted with ``is_add = false``, rows that came in with ``is_add = true``.
    Applying the changelog in batch order yields the current ranking.
    """

    name = "top_items"
    RANKS = _schema(("window_end", TimestampType()), ("rank", IntegerType()), ("item_id", LongType()),
                    ("cnt", LongType()))
    OUT = _schema(("is_add", BooleanType()), ("window_end", TimestampType()), ("rank", IntegerType()),
                  ("item_id", LongType()), ("cnt", LongType()))

    def __init__(self, tables: StateTables, n: int = 5, size: int = HOUR, slide: int = FIVE_MIN):
        self.tables, self.n, self.size, self.slide = tables, n, size, slide
        self.counts = WindowCounts(tables, self.name, ["item_id"], [LongType()], size, slide)
        self.rankings = KeyedState(tables, "ranking", ["window_end"], self.RANKS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = _timed(batch).persist()
        carried = carried_clock(self.tables, "clock", batch_id)
        rows = with_arrival_watermark(batch, "seq", "t", carried)
        clock = save_clock(self.tables, "clock", batch_id, batch, "t", carried)
        self.counts.step(batch_id, traffic.page_views(rows), clock)
        merged = self.tables.previous(f"{self.name}_merged", batch_id + 1, self.counts.schema)
        # Rankings are few rows; each is used several times below.
        leading = leading_counts(merged, self.n, "e")
        fresh = ranked_counts(_with_end(leading, self.slide), "item_id", self.n).persist()
        old = self.rankings.before(batch_id, fresh).persist()
        changes = (old.exceptAll(fresh).withColumn("is_add", F.lit(False))
                   .unionByName(fresh.exceptAll(old).withColumn("is_add", F.lit(True))))
        self.tables.emit(self.name, batch_id, changes.select(*self.OUT.fieldNames()))
        self.rankings.put(batch_id, fresh)
        for kept in (old, fresh, batch):
            kept.unpersist()

    def changelog(self) -> DataFrame:
        return self.tables.output(self.name, self.OUT)


class OrderOutcomes:
    """Four-way order outcome, emitted once an order's deadline plus a grace period has passed.

    Per order the earliest create ``c`` and pay ``p`` seen so far are kept. When the clock passes ``first
    event + within + grace`` the outcome is emitted: orders paid in time to the main output, all others to
    the side output. An event that comes even later revises it: the order's outcome is emitted again, and
    the last one counts. So after all events the outcomes equal the batch job's.
    """

    name = "order_outcomes"
    STATE = _schema(("order_id", LongType()), ("c", LongType()), ("p", LongType()))
    OUT = _schema(("order_id", LongType()), ("result_state", StringType()))

    def __init__(self, tables: StateTables, within: int = 900, grace: int = HOUR):
        self.tables, self.within, self.grace = tables, within, grace
        self.done = KeyedState(tables, "done", ["order_id"], self.STATE)

    @staticmethod
    def _merged(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.unionByName(b).groupBy("order_id").agg(F.min("c").alias("c"), F.min("p").alias("p"))

    def _outcomes(self, orders: DataFrame) -> DataFrame:
        return orders.select("order_id", sequences.outcome_of(within=self.within).alias("result_state"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(seconds_to_ts("epoch_s").isNotNull()).persist()
        carried = carried_clock(self.tables, "clock", batch_id)
        clock = save_clock(self.tables, "clock", batch_id, batch, "epoch_s", carried)
        fresh = sequences.order_first_events(batch)
        known = self.done.before(batch_id, fresh).persist()
        revised = self._merged(known, fresh.join(known, "order_id", "left_semi")).exceptAll(known)
        state = self._merged(self.tables.previous("open", batch_id, self.STATE), fresh.join(known, "order_id", "left_anti"))
        ready = F.least("c", "p") + F.lit(self.within + self.grace) <= F.lit(clock) if clock is not None \
            else F.lit(False)
        saved = self.tables.save("merged", batch_id, state)
        finished = saved.where(ready).unionByName(revised).persist()
        in_time = F.col("result_state") == sequences.PAYED_IN_TIME
        self.tables.emit(self.name, batch_id, self._outcomes(finished).where(in_time))
        self.tables.emit(f"{self.name}_side", batch_id, self._outcomes(finished).where(~in_time))
        self.done.put(batch_id, finished)
        self.tables.save("open", batch_id, saved.where(~ready))
        for used in (finished, known, batch):
            used.unpersist()

    def result(self) -> DataFrame:
        emitted = self.tables.output(self.name, self.OUT).unionByName(self.tables.output(f"{self.name}_side", self.OUT))
        last = emitted.groupBy("order_id").agg(F.max_by("result_state", "batch_id").alias("result_state"))
        return last.unionByName(self._outcomes(self.tables.latest("open", self.STATE)))


class PaymentReconciliation:
    """Payments and receipts matched as they arrive, with bounded waits on both sides.

    A pair matches on tx id with ``receipt - pay`` in ``[-before, +after]``
    seconds; it is found when its later row arrives, as the earlier one is
    still held. A payment is held until the clock passes ``pay + after +
    grace``, a receipt until ``receipt + before + grace``; one that matched
    nothing then goes to its unmatched output. What is no longer held stays in
    stored tables, of which a batch reads only the times around its own rows:
    however late a partner comes, the pair is output and the reports that it
    disproves are withdrawn.
    """

    name = "payments"
    PAYS = _schema(("pay_seq", LongType()), ("order_id", LongType()), ("tx_id", StringType()),
                   ("pay_t", LongType()), ("hit", BooleanType()))
    RECS = _schema(("receipt_seq", LongType()), ("r_tx_id", StringType()), ("pay_channel", StringType()),
                   ("receipt_t", LongType()), ("hit", BooleanType()))
    OUT = _schema(("pay_seq", LongType()), ("receipt_seq", LongType()), ("tx_id", StringType()),
                  ("order_id", LongType()), ("pay_ts", TimestampType()), ("receipt_ts", TimestampType()),
                  ("pay_channel", StringType()), ("outcome", StringType()))

    def __init__(self, tables: StateTables, before: int = 3, after: int = 5, grace: int = HOUR):
        self.tables, self.before, self.after, self.grace = tables, before, after, grace

    def process_both(self, orders: DataFrame, receipts: DataFrame, batch_id: int) -> None:
        """One step over the new order events and receipts of a batch."""
        new_p = pay.payments(orders).withColumn("hit", F.lit(False))
        new_r = pay.receipt_rows(receipts).withColumn("hit", F.lit(False))
        old_p = self.tables.previous("pays", batch_id, self.PAYS)
        old_r = self.tables.previous("receipts", batch_id, self.RECS)
        all_p, all_r = old_p.unionByName(new_p), old_r.unionByName(new_r)
        times = new_p.select(F.col("pay_t").alias("t")).unionByName(new_r.select(F.col("receipt_t").alias("t")))
        low, high = times.agg(F.min("t"), F.max("t")).first()

        def past(name: str, schema: StructType, t: str) -> DataFrame:
            near = self.tables.earlier(name, batch_id, schema).drop("batch_id")
            reach = self.before + self.after
            return near.where(F.lit(False) if low is None else F.col(t).between(low - reach, high + reach))

        past_p, past_r = past("past_pays", self.PAYS, "pay_t"), past("past_receipts", self.RECS, "receipt_t")

        def pairs(p: DataFrame, r: DataFrame) -> DataFrame:
            return matching.band_join(p.drop("hit"), r.drop("hit"), ["tx_id"], ["r_tx_id"], "pay_t", "receipt_t",
                                      -self.before, self.after)

        found = (pairs(new_p, all_r.unionByName(past_r)).unionByName(pairs(old_p.unionByName(past_p), new_r))).persist()
        self.tables.emit(self.name, batch_id, pay._pairs(found).withColumn("outcome", F.lit(pay.MATCHED)))
        disproved = past_p.where(~F.col("hit")).select("pay_seq", F.lit(None).cast("long").alias("receipt_seq")).join(
            found.select("pay_seq"), "pay_seq", "left_semi").unionByName(
            past_r.where(~F.col("hit")).select("receipt_seq", F.lit(None).cast("long").alias("pay_seq")).join(
                found.select("receipt_seq"), "receipt_seq", "left_semi"))
        self.tables.emit(f"{self.name}_withdrawn", batch_id, disproved)
        hit_p = found.select("pay_seq").distinct().withColumn("_h", F.lit(True))
        hit_r = found.select("receipt_seq").distinct().withColumn("_h", F.lit(True))
        all_p = (all_p.join(hit_p, "pay_seq", "left")
                 .withColumn("hit", F.col("hit") | F.coalesce("_h", F.lit(False))).drop("_h"))
        all_r = (all_r.join(hit_r, "receipt_seq", "left")
                 .withColumn("hit", F.col("hit") | F.coalesce("_h", F.lit(False))).drop("_h"))
        carried = carried_clock(self.tables, "clock", batch_id)
        clock = save_clock(self.tables, "clock", batch_id, times, "t", carried)
        p_due = (F.col("pay_t") + F.lit(self.after + self.grace) <= F.lit(clock)) if clock is not None \
            else F.lit(False)
        r_due = (F.col("receipt_t") + F.lit(self.before + self.grace) <= F.lit(clock)) if clock is not None \
            else F.lit(False)
        all_p = self.tables.save("pays_all", batch_id, all_p)
        all_r = self.tables.save("receipts_all", batch_id, all_r)
        self.tables.emit(f"{self.name}_unmatched_pays", batch_id,
                         pay._unmatched_pays(all_p.where(p_due & ~F.col("hit")))
                         .withColumn("outcome", F.lit(pay.UNMATCHED_PAY)))
        self.tables.emit(f"{self.name}_unmatched_receipts", batch_id,
                         pay._unmatched_receipts(all_r.where(r_due & ~F.col("hit")))
                         .withColumn("outcome", F.lit(pay.UNMATCHED_RECEIPT)))
        self.tables.save("pays", batch_id, all_p.where(~p_due))
        self.tables.save("receipts", batch_id, all_r.where(~r_due))
        self.tables.emit("past_pays", batch_id, all_p.where(p_due))
        self.tables.emit("past_receipts", batch_id, all_r.where(r_due))
        found.unpersist()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """For one stream carrying both inputs, tagged by ``source`` (``orders`` / ``receipts``)."""
        batch = batch.persist()
        orders = batch.where(F.col("source") == "orders").select("seq", "order_id", "event_type", "tx_id",
                                                                   "epoch_s")
        receipts = batch.where(F.col("source") == "receipts").select("seq", F.col("tx_id"), "pay_channel",
                                                                       "epoch_s")
        self.process_both(orders, receipts, batch_id)
        batch.unpersist()

    def result(self) -> DataFrame:
        out = self.tables.output(self.name, self.OUT)
        withdrawn = self.withdrawn()
        for side, seq in (("unmatched_pays", "pay_seq"), ("unmatched_receipts", "receipt_seq")):
            reported = self.tables.output(f"{self.name}_{side}", self.OUT)
            out = out.unionByName(reported.join(withdrawn.select(seq), seq, "left_anti").select(out.columns))
        rest_p = self.tables.latest("pays", self.PAYS).where(~F.col("hit"))
        rest_r = self.tables.latest("receipts", self.RECS).where(~F.col("hit"))
        return (out.drop("batch_id")
                .unionByName(pay._unmatched_pays(rest_p).withColumn("outcome", F.lit(pay.UNMATCHED_PAY)))
                .unionByName(pay._unmatched_receipts(rest_r).withColumn("outcome", F.lit(pay.UNMATCHED_RECEIPT))))

    def withdrawn(self) -> DataFrame:
        """Reports of a payment or receipt as unmatched that a late partner disproved."""
        return self.tables.output(f"{self.name}_withdrawn", _schema(
            ("pay_seq", LongType()), ("receipt_seq", LongType()))).drop("batch_id")
