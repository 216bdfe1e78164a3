"""Event sequences per key: repeated login failures and order payment deadlines.

Login rows carry ``seq, user_id, ip, login_state, epoch_s``; order rows carry
``seq, order_id, event_type, tx_id, epoch_s``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import seconds_to_ts
from shoplens.operators.ordered import DEFAULT_ROWS_PER_BLOCK, with_previous
from shoplens.operators.windows import HOUR, MINUTE, tumbling_end

FAIL, SUCCESS = "fail", "success"
CREATE, PAY = "create", "pay"
PAYED_IN_TIME = "payed successfully"
PAYED_LATE = "payed but already timeout"
PAYED_NO_CREATE = "payed but not found create log"
TIMEOUT = "timeout"


def _seconds_between(earlier: str, later: str) -> Column:
    """Signed difference of two times; NULL if no timestamp can hold one of them."""
    both = seconds_to_ts(earlier).isNotNull() & seconds_to_ts(later).isNotNull()
    return F.when(both, F.col(later) - F.col(earlier))


def login_fail_pairs(logins: DataFrame, within: int = 2,
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """A fail right after a fail of the same user, in arrival order, at most ``within`` s later.

    The gap is signed, so an older fail that arrives second always alerts.
    Any other state between two fails breaks the pair. Output: ``seq,
    user_id, first_fail_time, last_fail_time, warning_msg``.
    """
    prev = with_previous(logins, ["user_id"], ["seq"], ["login_state", "epoch_s"],
                         rows_per_block=rows_per_block)
    hits = prev.where((F.col("login_state") == FAIL) & (F.col("prev1_login_state") == FAIL)
                      & (_seconds_between("prev1_epoch_s", "epoch_s") <= within))
    return hits.select(
        "seq", "user_id",
        F.timestamp_seconds("prev1_epoch_s").alias("first_fail_time"),
        F.timestamp_seconds("epoch_s").alias("last_fail_time"),
        F.lit(f"login fail 2 times in {within}s").alias("warning_msg"),
    )


def login_fail_runs(logins: DataFrame, times: int = 2, within: int = 5,
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``times`` adjacent fails of a user in event-time order spanning under ``within`` s.

    Rows are ordered by ``(epoch_s, seq)``; matches overlap. Output:
    ``first_seq, last_seq, user_id, first_fail_time, last_fail_time, warning_msg``.
    """
    if times < 2:
        raise ValueError("a run needs at least two failures")
    back = times - 1
    prev = with_previous(logins, ["user_id"], ["epoch_s", "seq"], ["login_state", "epoch_s", "seq"],
                         depth=back, rows_per_block=rows_per_block)
    all_fail = F.col("login_state") == FAIL
    for j in range(1, times):
        all_fail = all_fail & (F.col(f"prev{j}_login_state") == FAIL)
    hits = prev.where(all_fail & (_seconds_between(f"prev{back}_epoch_s", "epoch_s") < within))
    return hits.select(
        F.col(f"prev{back}_seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        "user_id",
        F.timestamp_seconds(f"prev{back}_epoch_s").alias("first_fail_time"),
        F.timestamp_seconds("epoch_s").alias("last_fail_time"),
        F.lit(f"login fail {times} times").alias("warning_msg"),
    )


def guessed_logins(logins: DataFrame, fails: int = 3, within: int = 10 * MINUTE,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Logins that succeed right after ``fails`` or more failures in a row, the last ``fails`` at most ``within`` s before.

    Rows are ordered by ``(epoch_s, seq)``; any other state between them ends a row of failures. Output: ``seq, user_id,
    ip, fails_since`` (the first of the last ``fails``), ``login_time`` and ``new_address``: whether the user hasn't
    logged in from this address before.
    """
    order = ["epoch_s", "seq"]
    hits = with_previous(logins.where(seconds_to_ts("epoch_s").isNotNull()), ["user_id"], order, ["login_state", "epoch_s"],
                         depth=fails, rows_per_block=rows_per_block).where(F.col("login_state") == SUCCESS)
    for j in range(1, fails + 1):
        hits = hits.where(F.col(f"prev{j}_login_state") == FAIL)
    hits = hits.where(F.col("epoch_s") - F.col(f"prev{fails}_epoch_s") <= within)
    first = logins.where((F.col("login_state") == SUCCESS) & seconds_to_ts("epoch_s").isNotNull()).groupBy(
        "user_id", "ip").agg(F.min(F.struct(*order)).alias("first"))
    return hits.join(first, ["user_id", "ip"]).select(
        "seq", "user_id", "ip", F.timestamp_seconds(f"prev{fails}_epoch_s").alias("fails_since"),
        F.timestamp_seconds("epoch_s").alias("login_time"), (F.col("first") == F.struct(*order)).alias("new_address"))


def order_pay_timeout(orders: DataFrame, within: int = 900) -> DataFrame:
    """Per created order: ``payed`` if its first pay after the first create is under ``within`` s.

    Otherwise ``timeout`` followed by the deadline in epoch milliseconds.
    Events are ordered by ``(epoch_s, seq)``. Orders without a create give
    no row. Output: ``order_id, result_state``.
    """
    event = F.struct(F.col("epoch_s").alias("t"), F.col("seq").alias("s"))
    firsts = (orders.where(F.col("event_type") == CREATE)
              .groupBy("order_id").agg(F.min(event).alias("c")))
    pays = orders.where(F.col("event_type") == PAY).select("order_id", event.alias("p"))
    first_pay = (pays.join(firsts, "order_id").where(F.col("p") > F.col("c"))
                 .groupBy("order_id").agg(F.min("p").alias("p")))
    both = firsts.join(first_pay, "order_id", "left")
    deadline = F.col("c.t") + F.lit(within)
    state = (F.when(F.col("p").isNotNull() & (F.col("p.t") < deadline), F.lit("payed"))
             .otherwise(F.concat(F.lit(TIMEOUT), (deadline * F.lit(1000)).cast("string"))))
    return both.select("order_id", state.alias("result_state"))


def order_first_events(orders: DataFrame) -> DataFrame:
    """Per order the earliest create ``c`` and earliest pay ``p`` (epoch seconds)."""
    return orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == CREATE, F.col("epoch_s"))).alias("c"),
        F.min(F.when(F.col("event_type") == PAY, F.col("epoch_s"))).alias("p"),
    ).where(F.col("c").isNotNull() | F.col("p").isNotNull())


def outcome_of(c: str = "c", p: str = "p", within: int = 900):
    cc, pc = F.col(c), F.col(p)
    return (F.when(cc.isNotNull() & pc.isNotNull() & (pc < cc + F.lit(within)), F.lit(PAYED_IN_TIME))
            .when(cc.isNotNull() & pc.isNotNull(), F.lit(PAYED_LATE))
            .when(pc.isNotNull(), F.lit(PAYED_NO_CREATE))
            .otherwise(F.lit(TIMEOUT)))


def order_outcomes(orders: DataFrame, within: int = 900) -> DataFrame:
    """Four-way outcome per order from its earliest create and pay: ``order_id, result_state``."""
    return order_first_events(orders).select("order_id", outcome_of(within=within).alias("result_state"))


def hourly_order_outcomes(orders: DataFrame, within: int = 900, size: int = HOUR) -> DataFrame:
    """Orders per outcome and tumbling hour of the first create (else the first pay)."""
    firsts = order_first_events(orders)
    return (firsts.groupBy(tumbling_end(F.coalesce("c", "p"), size).alias("window_end"),
                           outcome_of(within=within).alias("result_state"))
            .agg(F.count(F.lit(1)).alias("orders")))
