"""Named jobs that turn raw input into typed rows: CSV lines and topic records.

Also the two rankings that start from raw input: the hot-items report from the
behaviour topic, and the SQL form of the same ranking from raw CSV lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import MAX_EPOCH_SECONDS
from shoplens.operators import traffic
from shoplens.operators.ranking import text_report
from shoplens.plans.common import sql_strict, sql_ts, store_outputs, table
from shoplens.plans.pages import parsed_access_lines
from shoplens.session import new_run_dir
from shoplens.sources import lines, topic
from shoplens.sources.outputs import output, write_table

# --- comma-separated lines -------------------------------------------------------------------


def parsed_lines(spark: SparkSession, tables_dir: str, layout: lines.Layout) -> DataFrame:
    """All lines of one source format, typed, with ``bad_reason``."""
    return lines.parse_source_lines(table(spark, tables_dir, "csv_lines"), layout)


def _typed_columns(layout: lines.Layout) -> list[str]:
    return [*[name for name, _ in layout.fields[:-1]], "ts"]


def _stored(spark: SparkSession, tables_dir: str, layout: lines.Layout, path: str | None) -> DataFrame:
    """The good lines as typed rows, after one pass that writes them and the quarantine.

    Output ``good`` has the typed columns, output ``bad`` seq, source, line and bad_reason; each leaves
    the other's columns NULL.
    """
    parsed, typed = parsed_lines(spark, tables_dir, layout), _typed_columns(layout)
    is_good = F.col("bad_reason").isNull()
    rows = parsed.select("seq", "source", *[F.when(is_good, F.col(c)).alias(c) for c in typed],
                         F.when(~is_good, F.col("line")).alias("line"), "bad_reason")
    stored = store_outputs(rows, F.when(is_good, "good").otherwise("bad"), layout.name.replace("_", "-"), path)
    return output(stored, "output", "good").select("seq", *typed)


def parse_behavior_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Raw behaviour lines parsed into typed rows (good lines)."""
    return _stored(spark, tables_dir, lines.USER_BEHAVIOR, path)


def parse_ad_click_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Raw ad-click lines parsed into typed rows (good lines)."""
    return _stored(spark, tables_dir, lines.AD_CLICKS, path)


def parse_login_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Raw login lines parsed into typed rows (good lines)."""
    return _stored(spark, tables_dir, lines.LOGINS, path)


def parse_order_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Raw order-event lines parsed into typed rows; an empty tx id stays ''."""
    return _stored(spark, tables_dir, lines.ORDERS, path)


def parse_receipt_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Raw payment-receipt lines parsed into typed rows (good lines)."""
    return _stored(spark, tables_dir, lines.RECEIPTS, path)


def input_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and bad raw lines per source format."""
    return lines.line_quality(table(spark, tables_dir, "csv_lines"))


_SQL_KIND = {lines.LONG: "BIGINT", lines.INT: "INTEGER"}


def parse_lines_sql(layout: lines.Layout) -> str:
    """DuckDB statement of the good rows of one layout."""
    typed, checks = [], []
    for i, (name, kind) in enumerate(layout.fields, start=1):
        raw = f"p[{i}]"
        if kind == lines.TEXT:
            typed.append(f"{raw} AS {name}")
        else:
            expr = sql_strict(raw, _SQL_KIND[kind])
            typed.append(f"{expr} AS {name}")
            checks.append(f"{expr} IS NOT NULL")
    last = layout.fields[-1][0]
    names = ", ".join(name for name, _ in layout.fields[:-1])
    return f"""
SELECT seq, {names}, {sql_ts(last)} AS ts FROM (
  SELECT seq, {", ".join(typed)}
  FROM (SELECT seq, string_split(line, ',') AS p FROM csv_lines WHERE source = '{layout.name}')
  WHERE len(p) >= {layout.width} AND {" AND ".join(checks)}
)
"""


PARSE_BEHAVIOR_LINES_SQL = parse_lines_sql(lines.USER_BEHAVIOR)
PARSE_AD_CLICK_LINES_SQL = parse_lines_sql(lines.AD_CLICKS)
PARSE_LOGIN_LINES_SQL = parse_lines_sql(lines.LOGINS)
PARSE_ORDER_LINES_SQL = parse_lines_sql(lines.ORDERS)
PARSE_RECEIPT_LINES_SQL = parse_lines_sql(lines.RECEIPTS)


def _good_line_sql(layout: lines.Layout) -> str:
    checks = [f"{sql_strict(f'p[{i}]', _SQL_KIND[kind])} IS NOT NULL"
              for i, (_, kind) in enumerate(layout.fields, start=1) if kind != lines.TEXT]
    return f"(source = '{layout.name}' AND len(p) >= {layout.width} AND {' AND '.join(checks)})"


INPUT_LINE_QUALITY_SQL = f"""
SELECT source, count(*) FILTER (WHERE ok) AS good_lines, count(*) FILTER (WHERE NOT ok) AS bad_lines
FROM (
  SELECT source, coalesce({" OR ".join(_good_line_sql(lay) for lay in lines.LAYOUTS.values())}, false) AS ok
  FROM (SELECT source, string_split(line, ',') AS p FROM csv_lines)
) GROUP BY source
"""

# --- topic records ---------------------------------------------------------------------------


def decoded_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.decode_records(table(spark, tables_dir, "topic_records"))


def decode_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour-topic records decoded into typed behaviour rows (good records)."""
    return topic.good_records(decoded_topic(spark, tables_dir)).select(*topic.DECODED_COLUMNS)


DECODE_TOPIC_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", broker_ts, user_id, item_id, category_id, behavior, ts FROM (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts,
         {sql_strict("p[1]")} AS user_id, {sql_strict("p[2]")} AS item_id,
         {sql_strict("p[3]", "INTEGER")} AS category_id, p[4] AS behavior, {sql_strict("p[5]")} AS epoch_s,
         {sql_ts(sql_strict("p[5]"))} AS ts, len(p) AS n
  FROM (SELECT *, string_split(try(decode(value)), ',') AS p FROM topic_records)
) WHERE n >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND epoch_s IS NOT NULL
"""


def hot_items_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Top five viewed items per hourly window every five minutes, from the behaviour topic.

    Writes three tables below ``path``: the ``ranking``, a ``report`` with a text block per window, and the
    ``quarantine`` of records that don't parse.
    """
    path = path or new_run_dir(spark, "hot-items")
    decoded = decoded_topic(spark, tables_dir)
    write_table(topic.bad_records(decoded), f"{path}/quarantine")
    ranking = write_table(traffic.hot_items(topic.good_records(decoded)), f"{path}/ranking")
    write_table(text_report(ranking, "item_id"), f"{path}/report")
    return ranking


HOT_ITEMS_REPORT_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM (
    SELECT item_id, {sql_ts("(epoch(ts)::BIGINT // 300 + i) * 300")} AS window_end, count(*) AS cnt
    FROM ({DECODE_TOPIC_RECORDS_SQL}), range(1, 13) AS r(i)
    WHERE behavior = 'pv' GROUP BY ALL
  )
) WHERE rank <= 5
"""

# --- the SQL form ----------------------------------------------------------------------------

# The ranking as one Spark SQL statement over a view with an event-time column. Times so far
# from 1970 that a timestamp can't hold all of their windows' ends are left out.
LAST_WINDOWED_SECOND = MAX_EPOCH_SECONDS - 3600
TOP_ITEMS_STATEMENT = """
SELECT window_end, CAST(rank AS INT) AS rank, item_id, cnt FROM (
  SELECT window_end, item_id, cnt,
         ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
  FROM (
    SELECT item_id, window.end AS window_end, count(item_id) AS cnt
    FROM {view}
    WHERE behavior = 'pv' AND unix_seconds(ts) BETWEEN -{last} AND {last}
    GROUP BY item_id, window(ts, '1 hour', '5 minutes')
  )
) WHERE rank <= {n}
"""


def register_events(df: DataFrame, name: str) -> DataFrame:
    """Expose typed rows as a temporary SQL view; ``ts`` is its event-time column."""
    df.createOrReplaceTempView(name)
    return df


def hot_items_sql(spark: SparkSession, tables_dir: str, view: str = "behavior_events", n: int = 5) -> DataFrame:
    """The top-five item ranking from raw behaviour lines, through a view and one SQL statement."""
    parsed = parsed_lines(spark, tables_dir, lines.USER_BEHAVIOR)
    register_events(lines.good(parsed, ["seq", *_typed_columns(lines.USER_BEHAVIOR)]), view)
    return spark.sql(TOP_ITEMS_STATEMENT.format(view=view, n=int(n), last=LAST_WINDOWED_SECOND))


HOT_ITEMS_SQL_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM (
    SELECT item_id, {sql_ts("(epoch(ts)::BIGINT // 300 + i) * 300")} AS window_end, count(*) AS cnt
    FROM ({PARSE_BEHAVIOR_LINES_SQL}), range(1, 13) AS r(i)
    WHERE behavior = 'pv' GROUP BY ALL
  )
) WHERE rank <= 5
"""


QUARANTINE_COLUMNS = ["source", "seq", "partition", "offset", "line", "bad_reason"]


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad CSV line, access line and topic record with its origin and reason.

    Output: ``source, seq, partition, offset, line, bad_reason``. Lines carry
    their ``seq``; topic records carry ``partition`` and ``offset`` and the
    topic name as ``source``. Each source is parsed by the same expressions
    as its job, so a line is here exactly when that job leaves it out.
    """
    no_seq, no_offset = F.lit(None).cast("bigint"), F.lit(None).cast("bigint")
    parts = [lines.bad(lines.with_reason(table(spark, tables_dir, "csv_lines"))),
             lines.bad(parsed_access_lines(spark, tables_dir))]
    out = [p.select("source", "seq", F.lit(None).cast("int").alias("partition"), no_offset.alias("offset"),
                    "line", "bad_reason") for p in parts]
    records = topic.bad_records(decoded_topic(spark, tables_dir))
    out.append(records.select(F.col("topic").alias("source"), no_seq.alias("seq"), "partition", "offset",
                              "line", "bad_reason"))
    result = out[0]
    for p in out[1:]:
        result = result.unionByName(p)
    return result.select(*QUARANTINE_COLUMNS)
