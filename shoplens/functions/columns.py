"""Column expressions shared by the jobs.

Everything here builds a ``Column`` from built-in functions, so it runs inside
whole-stage code generation on the executors; nothing calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field is an optional minus sign and ASCII digits, nothing else:
# no spaces, plus signs, fractions, carriage returns or byte-order marks.
# \A and \z anchor at the very ends (Java's $ would also accept a final newline).
STRICT_INTEGER_PATTERN = r"\A-?[0-9]+\z"

MICROS_PER_SECOND = 1_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: str | Column) -> Column:
    """Text to BIGINT when it is an in-range decimal integer, else NULL."""
    t = col_(text)
    return F.when(t.rlike(STRICT_INTEGER_PATTERN), t.try_cast("bigint"))


def strict_int(text: str | Column) -> Column:
    """Text to INT when it is an in-range decimal integer, else NULL."""
    t = col_(text)
    return F.when(t.rlike(STRICT_INTEGER_PATTERN), t.try_cast("int"))


# Largest magnitudes of epoch seconds and milliseconds a microsecond TIMESTAMP can hold.
MAX_EPOCH_SECONDS = (2**63 - 1) // MICROS_PER_SECOND
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def seconds_to_ts(epoch_s: str | Column) -> Column:
    """Epoch seconds to TIMESTAMP (an instant, independent of the session zone).

    NULL when the value is outside the range a timestamp can hold, rather than
    an overflow error under ANSI arithmetic.
    """
    v = col_(epoch_s)
    return F.when(v.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(v))


def millis_to_ts(epoch_ms: str | Column) -> Column:
    """Epoch milliseconds to TIMESTAMP; NULL outside the range a timestamp can hold."""
    v = col_(epoch_ms)
    return F.when(v.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(v))


def ts_micros(ts: str | Column) -> Column:
    return F.unix_micros(col_(ts))


def micros_to_ts(micros: str | Column) -> Column:
    return F.timestamp_micros(col_(micros))


def utc_text(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as UTC wall-clock text, whatever the session zone is."""
    return F.date_format(F.to_utc_timestamp(col_(ts), F.current_timezone()), pattern)


def utc_date_with_offset(epoch_s: str | Column, offset_seconds: int) -> Column:
    """Calendar date of an epoch-second time at a fixed UTC offset (e.g. +8 h)."""
    days = F.floor((col_(epoch_s) + F.lit(offset_seconds)) / F.lit(86400))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def ends_with_any(text: str | Column, suffixes: Iterable[str]) -> Column:
    """True when the text ends with one of the suffixes (case-sensitive)."""
    t = col_(text)
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | t.endswith(s)
    return cond


def user_hash_offset(user_id: str | Column, bits: int = 29, seed: int = 61) -> Column:
    """Bit offset of a user in a per-window visitor bitmap.

    The hash runs over the decimal text of the id ('-' first when negative):
    h = 0, then h = h * seed + character code for each character, with 64-bit
    wraparound, and the offset is the low ``bits`` bits of h. Reducing modulo
    2**bits at every step gives the same low bits as the wrapped 64-bit value
    (the modulus is a power of two) and never overflows, so it is safe under
    ANSI arithmetic.
    """
    mask = (1 << bits) - 1
    chars = F.split(col_(user_id).cast("string"), "")
    # split(s, '') yields one element per character ('' for an empty string,
    # which cannot occur for a number's text).
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda h, c: F.when(c == "", h).otherwise(
            (h * F.lit(seed) + F.ascii(c).cast("bigint")).bitwiseAND(F.lit(mask))
        ),
    )
