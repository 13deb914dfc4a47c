"""Exact integer epoch arithmetic, valid before 1970 and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_millis,
)

from evenstep.settings import DAY_MS, SECOND_MS


def floor_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, step)


def ceil_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` up to a multiple of ``step``."""
    return value + pmod(-value, step)


def quotient(value: Column, step: Column | int) -> Column:
    """Divide integers, truncating toward zero. Unlike ``/``, this does not cast to double."""
    return call_function("div", value, lit(step))


def floor_div(value: Column, step: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return quotient(floor_to(value, step), step)


def to_millis(micros: Column | str) -> Column:
    """Convert epoch microseconds to milliseconds, rounding down."""
    return unix_millis(timestamp_micros(micros))


def window_start_millis(micros: Column | str, size_ms: Column | int) -> Column:
    """Return the start of the epoch-aligned window containing ``micros``, in epoch milliseconds."""
    return floor_to(to_millis(micros), size_ms)


def window_midpoint_micros(start_us: Column, size_ms: Column | int) -> Column:
    """Return the midpoint of a window, in epoch microseconds."""
    return start_us + size_ms * 500


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - _ntz_epoch()).cast("decimal(19, 6)"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_millis(timestamp), DAY_MS).cast("int"))


def format_utc(millis: Column) -> Column:
    """Format epoch milliseconds as a UTC string, such as ``2025-03-14 23:43:05.000``."""
    seconds = _ntz_epoch() + expr("INTERVAL 1 SECOND") * floor_div(millis, SECOND_MS)
    fraction = lpad(pmod(millis, SECOND_MS).cast("string"), 3, "0")
    return concat(seconds.cast("string"), lit("."), fraction)


def _ntz_epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
