"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Every feed row has a broker arrival timestamp and a sequence number used as a tiebreaker.
ARRIVAL_COL = "arrival_ts"
SEQ_COL = "seq"


def floor_time(ts: Column | str, seconds: Column | int) -> Column:
    """Floor `ts` to an epoch-aligned window of `seconds`. Supports timestamps before 1970."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, _seconds_to_micros(seconds)))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds, which may be negative, to `ts`."""
    return timestamp_micros(unix_micros(ts) + _seconds_to_micros(seconds))


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return `end_ts` minus `start_ts` in microseconds."""
    return unix_micros(end_ts) - unix_micros(start_ts)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_from_unix_date(
        floor_div(unix_micros(ts), DAY * MICROS_PER_SECOND).cast("int")
    )


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format `ts` as `YYYY-MM-DD HH:MM:SS` in UTC, adding six fractional digits if non-zero."""
    micros = unix_micros(ts)
    fraction = pmod(micros, lit(MICROS_PER_SECOND))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    ts_str = timestamp_add("MICROSECOND", micros - fraction, epoch).cast("string")
    return when(fraction != 0, format_string("%s.%06d", ts_str, fraction)).otherwise(
        ts_str
    )


def _seconds_to_micros(seconds: Column | int) -> Column:
    return lit(seconds).cast("long") * MICROS_PER_SECOND
