"""Parsers for raw text lines, with quarantine of malformed ones.

A parser returns every input line once: typed fields plus ``bad_reason``, which
is NULL for a good line and names the first failed check otherwise. ``good``
and ``bad`` split the two sides; ``sources.outputs.write_labelled`` stores both
in one pass.

Comma-separated layouts split on every comma and keep empty fields (so
``70,create,,1704067200`` has four fields and an empty ``tx_id``). Fields past
the layout's last are ignored; fewer fields make the line bad.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import seconds_to_ts, strict_int, strict_long

TEXT, LONG, INT = "text", "long", "int"


@dataclass(frozen=True)
class Layout:
    """Field names and kinds of one comma-separated format, in file order.

    The last field is the event time in epoch seconds; it becomes ``ts``.
    """

    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def width(self) -> int:
        return len(self.fields)


# The five comma-separated formats the shop's jobs read.
USER_BEHAVIOR = Layout("user_behavior", (("user_id", LONG), ("item_id", LONG), ("category_id", INT),
                                         ("behavior", TEXT), ("epoch_s", LONG)))
AD_CLICKS = Layout("ad_clicks", (("user_id", LONG), ("ad_id", LONG), ("province", TEXT),
                                 ("city", TEXT), ("epoch_s", LONG)))
LOGINS = Layout("logins", (("user_id", LONG), ("ip", TEXT), ("login_state", TEXT), ("epoch_s", LONG)))
ORDERS = Layout("orders", (("order_id", LONG), ("event_type", TEXT), ("tx_id", TEXT), ("epoch_s", LONG)))
RECEIPTS = Layout("receipts", (("tx_id", TEXT), ("pay_channel", TEXT), ("epoch_s", LONG)))

LAYOUTS = {lay.name: lay for lay in (USER_BEHAVIOR, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)}


def _typed(raw: Column, kind: str) -> Column:
    if kind == LONG:
        return strict_long(raw)
    if kind == INT:
        return strict_int(raw)
    return raw


def split_fields(line: str | Column, layout: Layout) -> list[Column]:
    """Typed field columns of a line (NULL where absent or malformed) and the reason column."""
    parts = F.split(F.col(line) if isinstance(line, str) else line, ",", -1)
    n = F.size(parts)
    typed = []
    reason = F.when(n < layout.width, F.lit(f"fewer than {layout.width} fields"))
    for i, (name, kind) in enumerate(layout.fields):
        raw = F.get(parts, i)
        value = _typed(raw, kind)
        typed.append(value.alias(name))
        if kind != TEXT:
            reason = reason.when(value.isNull(), F.lit(f"bad {name}"))
    return typed + [reason.alias("bad_reason")]


def parse_csv(lines: DataFrame, layout: Layout, line_col: str = "line",
              keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Parse comma-separated lines of one layout.

    Output: the ``keep`` columns, the layout's typed fields, ``ts`` (from the
    last field, epoch seconds), ``bad_reason`` and the raw line.
    """
    cols = split_fields(line_col, layout)
    last = layout.fields[-1][0]
    return (lines.select(*keep, F.col(line_col).alias("line"), *cols)
            .withColumn("ts", seconds_to_ts(F.col(last))))


def parse_source_lines(csv_lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the rows of a mixed ``(seq, source, line)`` table whose source names the layout."""
    rows = csv_lines.where(F.col("source") == layout.name)
    return parse_csv(rows, layout, keep=("seq", "source"))


def good(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The good lines, as typed rows with the given columns."""
    return parsed.where(F.col("bad_reason").isNull()).select(*columns)


def bad(parsed: DataFrame, columns: tuple[str, ...] = ("seq", "source", "line", "bad_reason")) -> DataFrame:
    """The quarantined lines with their reason."""
    return parsed.where(F.col("bad_reason").isNotNull()).select(*columns)


# Web-server access log: single-space separated
#   ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url [ignored...]
ACCESS_FIELDS = {"ip": 0, "user_id": 1, "time": 3, "method": 5, "url": 6}
ACCESS_MIN_FIELDS = 7
ACCESS_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# 1-based start and length of each field in a text that matches the pattern.
ACCESS_TIME_PARTS = {"day": (1, 2), "month": (4, 2), "year": (7, 4),
                     "hour": (12, 2), "minute": (15, 2), "second": (18, 2)}


def parse_log_time(text: Column) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` read as UTC; NULL unless it is a real calendar time.

    The anchored pattern is matched once; after a match every field sits at a
    fixed offset, so the parts are plain substrings rather than more regex
    evaluations per row.
    """
    def part(name: str) -> Column:
        pos, length = ACCESS_TIME_PARTS[name]
        return F.substring(text, pos, length).try_cast("int")

    ok = (text.rlike(ACCESS_TIME_PATTERN) & (part("hour") < 24) & (part("minute") < 60)
          & (part("second") < 60))
    return F.when(ok, F.try_make_timestamp(part("year"), part("month"), part("day"), part("hour"),
                                           part("minute"), part("second"), F.lit("UTC")))


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse web-server log lines into seq, ip, user_id, ts, method, url, bad_reason, line."""
    parts = F.split(F.col(line_col), " ", -1)
    ts = parse_log_time(F.get(parts, ACCESS_FIELDS["time"]))
    reason = (F.when(F.size(parts) < ACCESS_MIN_FIELDS, F.lit(f"fewer than {ACCESS_MIN_FIELDS} fields"))
              .when(ts.isNull(), F.lit("bad time")))
    return lines.select(
        "seq",
        F.lit("access_log").alias("source"),
        F.col(line_col).alias("line"),
        F.get(parts, ACCESS_FIELDS["ip"]).alias("ip"),
        F.get(parts, ACCESS_FIELDS["user_id"]).alias("user_id"),
        ts.alias("ts"),
        F.get(parts, ACCESS_FIELDS["method"]).alias("method"),
        F.get(parts, ACCESS_FIELDS["url"]).alias("url"),
        reason.alias("bad_reason"),
    )


ACCESS_COLUMNS = ["seq", "ip", "user_id", "ts", "method", "url"]


def with_reason(csv_lines: DataFrame) -> DataFrame:
    """Add ``bad_reason`` to the lines of a mixed table, each judged by its source's layout.

    All lines of a source without a known layout are bad.
    """
    reason = F.lit("unknown source")
    for name, layout in LAYOUTS.items():
        cols = split_fields("line", layout)
        reason = F.when(F.col("source") == name, cols[-1]).otherwise(reason)
    return csv_lines.withColumn("bad_reason", reason)


def line_quality(csv_lines: DataFrame) -> DataFrame:
    """Good and bad line counts per source format: source, good_lines, bad_lines."""
    flagged = with_reason(csv_lines).select("source", F.col("bad_reason").isNull().alias("ok"))
    return flagged.groupBy("source").agg(
        F.count_if(F.col("ok")).alias("good_lines"),
        F.count_if(~F.col("ok")).alias("bad_lines"),
    )
