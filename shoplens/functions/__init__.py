"""Column expressions used across the jobs."""

from shoplens.functions.columns import (
    STRICT_INTEGER_PATTERN,
    ends_with_any,
    millis_to_ts,
    seconds_to_ts,
    strict_int,
    strict_long,
    user_hash_offset,
    utc_date_with_offset,
    utc_text,
)

__all__ = [
    "STRICT_INTEGER_PATTERN",
    "ends_with_any",
    "millis_to_ts",
    "seconds_to_ts",
    "strict_int",
    "strict_long",
    "user_hash_offset",
    "utc_date_with_offset",
    "utc_text",
]
