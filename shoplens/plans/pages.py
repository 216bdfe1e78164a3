"""Named jobs over the web-server access log: parsing, page counts and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import ordered, pages
from shoplens.plans.common import sql_ts, store_outputs, table
from shoplens.session import new_run_dir
from shoplens.sources import lines
from shoplens.sources.outputs import output, write_table


def parsed_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access line with its typed fields and ``bad_reason``."""
    return lines.parse_access_log(table(spark, tables_dir, "access_lines"))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.good(parsed_access_lines(spark, tables_dir), lines.ACCESS_COLUMNS)


def arrival_blocks(spark: SparkSession, tables_dir: str) -> ordered.Blocks:
    """Blocks of ``seq`` planned on the raw lines: one narrow column, no parsing."""
    return ordered.plan_blocks(table(spark, tables_dir, "access_lines"), "seq")


def parse_access_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Raw web-server log lines parsed into typed request rows (good lines only).

    Output ``good`` has the typed columns, output ``bad`` seq, source, line and bad_reason; each leaves
    the other's columns NULL.
    """
    is_good, typed = F.col("bad_reason").isNull(), lines.ACCESS_COLUMNS
    rows = parsed_access_lines(spark, tables_dir).select(
        "seq", "source", *[F.when(is_good, F.col(c)).alias(c) for c in typed[1:]],
        F.when(~is_good, F.col("line")).alias("line"), "bad_reason")
    stored = store_outputs(rows, F.when(is_good, "good").otherwise("bad"), "access-lines", path)
    return output(stored, "output", "good").select(*typed)


ACCESS_TIME_REGEX = "[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"

PARSE_ACCESS_LINES_SQL = f"""
SELECT seq, p[1] AS ip, p[2] AS user_id, ts, p[6] AS method, p[7] AS url FROM (
  SELECT seq, p, CASE WHEN regexp_full_match(p[4], '{ACCESS_TIME_REGEX}')
                      THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM (SELECT seq, string_split(line, ' ') AS p FROM access_lines)
  WHERE len(p) >= 7
) WHERE ts IS NOT NULL
"""

_REQUESTS_WITH_M_SQL = f"""
SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
FROM (SELECT *, epoch(ts)::BIGINT AS t FROM ({PARSE_ACCESS_LINES_SQL}))
"""

_KEPT = ("method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') "
         "OR suffix(url, '.png') OR suffix(url, '.ico'))")


def page_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per page over the last ten minutes, every five seconds, static files excluded."""
    return pages.page_view_counts(requests(spark, tables_dir))


PAGE_VIEW_COUNTS_SQL = f"""
SELECT url, {sql_ts("(t // 5 + i) * 5")} AS window_end, count(*) AS cnt
FROM (SELECT *, epoch(ts)::BIGINT AS t FROM ({PARSE_ACCESS_LINES_SQL})), range(1, 121) AS r(i)
WHERE {_KEPT}
GROUP BY ALL
"""

_COUNTS_WITH_LATENESS_SQL = f"""
SELECT url, {sql_ts("(t // 5 + i) * 5")} AS window_end, count(*) AS cnt
FROM ({_REQUESTS_WITH_M_SQL}), range(1, 121) AS r(i)
WHERE {_KEPT} AND (m IS NULL OR (t // 5 + i) * 5 + 61 > m)
GROUP BY ALL
"""


def page_counts_with_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-page ten-minute counts accepting each row only in windows still open for it."""
    return pages.counts_with_lateness(requests(spark, tables_dir), blocks=arrival_blocks(spark, tables_dir))


PAGE_COUNTS_WITH_LATENESS_SQL = _COUNTS_WITH_LATENESS_SQL


def hot_pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three requested pages of the last ten minutes, every five seconds, up to a minute late."""
    return pages.hot_pages(requests(spark, tables_dir), blocks=arrival_blocks(spark, tables_dir))


HOT_PAGES_REPORT_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank
  FROM ({_COUNTS_WITH_LATENESS_SQL})
) WHERE rank <= 3
"""


def late_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that arrived too late for every ten-minute window they belong to."""
    return pages.late_requests(requests(spark, tables_dir), blocks=arrival_blocks(spark, tables_dir))


LATE_PAGE_EVENTS_SQL = f"""
SELECT seq, ip, user_id, ts, method, url FROM ({_REQUESTS_WITH_M_SQL})
WHERE {_KEPT} AND m IS NOT NULL AND (t // 5 + 120) * 5 + 61 <= m
"""


def hot_pages_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printable text block per ten-minute window listing its top three pages."""
    return pages.hot_pages_text_report(hot_pages_report(spark, tables_dir))


HOT_PAGES_TEXT_REPORT_SQL = f"""
SELECT window_end,
  '====================' || chr(10) || 'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10)
  || string_agg('No ' || rank || ': url = ' || url || ' cnt = ' || cnt, chr(10) ORDER BY rank)
  || chr(10) || '====================' AS report
FROM ({HOT_PAGES_REPORT_SQL})
GROUP BY window_end
"""


def hot_url_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the branches of the site that draw one percent of its page requests beyond their own busy branches."""
    return pages.hot_branches(pages.page_requests(requests(spark, tables_dir)))


def page_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visitors go from each page: the next page or off the site, and on which pages visits begin."""
    steps = pages.page_steps(pages.page_requests(requests(spark, tables_dir)))
    return pages.page_flows(write_table(steps, new_run_dir(spark, "page-steps")))


PAGE_FLOWS_SQL = f"""
WITH v AS (
  SELECT *, lag(page) OVER w AS last_page, t - lag(t) OVER w < 1800 AS same_visit
  FROM (SELECT CASE user_id WHEN '-' THEN ip ELSE user_id END AS visitor, seq, epoch(ts)::BIGINT AS t,
               string_split(url, '?')[1] AS page
        FROM ({PARSE_ACCESS_LINES_SQL}) WHERE {_KEPT})
  WINDOW w AS (PARTITION BY visitor ORDER BY t, seq)
), s AS (
  SELECT *, lead(page) OVER w AS next_page, lead(from_page) OVER w AS next_from
  FROM (SELECT *, CASE WHEN same_visit THEN last_page END AS from_page FROM v)
  WHERE from_page IS DISTINCT FROM page
  WINDOW w AS (PARTITION BY visitor ORDER BY t, seq)
), f AS (
  SELECT from_page, page AS to_page FROM s
  UNION ALL
  SELECT page, NULL FROM s WHERE next_page IS NULL OR next_from IS NULL
)
SELECT from_page, to_page, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM f GROUP BY from_page, to_page
"""
