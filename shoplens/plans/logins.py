"""Named jobs over the login log: repeated-failure alerts and guessed passwords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import sequences
from shoplens.plans.common import sql_ts, table


def logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "login_log")


def login_fail_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two failed logins of a user in a row, in arrival order, within two seconds."""
    return sequences.login_fail_pairs(logins(spark, tables_dir))


LOGIN_FAIL_ALERTS_SQL = f"""
SELECT seq, user_id, {sql_ts("prev_t")} AS first_fail_time, {sql_ts("epoch_s")} AS last_fail_time,
       'login fail 2 times in 2s' AS warning_msg
FROM (
  SELECT *, lag(login_state) OVER w AS prev_state, lag(epoch_s) OVER w AS prev_t
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY seq)
) WHERE login_state = 'fail' AND prev_state = 'fail' AND epoch_s - prev_t <= 2
"""


def login_fail_pattern_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two strictly consecutive failed logins of a user in event-time order, under five seconds apart."""
    return sequences.login_fail_runs(logins(spark, tables_dir))


LOGIN_FAIL_PATTERN_ALERTS_SQL = f"""
SELECT prev_seq AS first_seq, seq AS last_seq, user_id, {sql_ts("prev_t")} AS first_fail_time,
       {sql_ts("epoch_s")} AS last_fail_time, 'login fail 2 times' AS warning_msg
FROM (
  SELECT *, lag(login_state) OVER w AS prev_state, lag(epoch_s) OVER w AS prev_t, lag(seq) OVER w AS prev_seq
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
) WHERE login_state = 'fail' AND prev_state = 'fail' AND epoch_s - prev_t < 5
"""


def guessed_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins right after three failures within ten minutes: someone may have guessed the password."""
    return sequences.guessed_logins(logins(spark, tables_dir))


GUESSED_LOGINS_SQL = f"""
SELECT seq, user_id, ip, {sql_ts("t3")} AS fails_since, {sql_ts("epoch_s")} AS login_time, nth = 1 AS new_address
FROM (
  SELECT *, lag(login_state) OVER w AS s1, lag(login_state, 2) OVER w AS s2, lag(login_state, 3) OVER w AS s3,
         lag(epoch_s, 3) OVER w AS t3,
         row_number() OVER (PARTITION BY user_id, ip, login_state ORDER BY epoch_s, seq) AS nth
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
) WHERE login_state = 'success' AND s1 = 'fail' AND s2 = 'fail' AND s3 = 'fail' AND epoch_s - t3 <= 600
"""
