"""Conversion of breakpoint rows to points, and operators that need no sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnotnull,
    max_by,
    pmod,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import to_millis, window_start_millis
from evenstep.functions.ordering import PointOrder
from evenstep.functions.values import hash_coin_flip, in_outage, is_finite
from evenstep.settings import (
    CYCLE_MS,
    OUTAGE_MS,
    SAW_TOOTH_HEIGHT,
    WINDOW_MS,
    WRITER_SERIES,
)


def to_points(breakpoints: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``(id, time_us, value, *extra_cols)`` from rows with an ID, time and finite value."""
    is_point = isnotnull("id") & isnotnull("event_time") & is_finite("data")
    return breakpoints.filter(is_point).select(
        "id",
        unix_micros("event_time").alias("time_us"),
        col("data").alias("value"),
        *extra_cols,
    )


def cast_values_to_double(points: DataFrame) -> DataFrame:
    """Cast ``value`` to double. Floats are widened exactly, without rounding."""
    return points.withColumn("value", col("value").cast("double"))


def point_struct() -> Column:
    """Build a point struct whose sort order defines "latest": by time, with ties broken by value."""
    return struct("time_us", "value")


def get_time_range(points: DataFrame) -> tuple[int, int] | None:
    """Return the first and last point times in microseconds, or None if there are no points."""
    first_us, last_us = points.select(F.min("time_us"), F.max("time_us")).first()
    return None if first_us is None else (first_us, last_us)


def mask_outages(
    breakpoints: DataFrame, cycle_ms: int = CYCLE_MS, outage_ms: int = OUTAGE_MS
) -> DataFrame:
    """Set the readings in the first ``outage_ms`` of every cycle to null."""
    is_outage = in_outage(unix_micros("event_time"), cycle_ms, outage_ms)
    return breakpoints.withColumn("data", when(~is_outage, col("data")))


def ticks_to_breakpoints(ticks: DataFrame) -> DataFrame:
    """Convert batch or streaming ticks into two sawtooth series with missing readings.

    Ticks alternate between ``A`` and ``B``. Every second reading of a series is null, as are all
    readings in the periodic outage. The mapping is deterministic, so retries are safe.
    """
    even_id, odd_id = WRITER_SERIES
    reading = pmod("counter", SAW_TOOTH_HEIGHT).cast("float")
    breakpoints = ticks.select(
        when(pmod("counter", 2) == 0, even_id).otherwise(odd_id).alias("id"),
        when(pmod("counter", 4) < 2, reading).alias("data"),
        col("tick_time").alias("event_time"),
    )
    return mask_outages(breakpoints)


def tag_with_windows(points: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add each point's window start, in epoch milliseconds and as a timestamp."""
    window_ms = window_start_millis("time_us", size_ms)
    return cast_values_to_double(points).select(
        "id",
        "value",
        timestamp_micros("time_us").alias("event_time"),
        to_millis("time_us").alias("event_ms"),
        window_ms.alias("window_ms"),
        timestamp_millis(window_ms).alias("window_start"),
    )


def flag_half_sample(breakpoints: DataFrame) -> DataFrame:
    """Flag a deterministic, hash-based 50% sample of each series' timestamps as ``kept``."""
    return breakpoints.filter(is_finite("data")).select(
        "id", "event_time", "data", hash_coin_flip("id", "event_time").alias("kept")
    )


def summarise_series(breakpoints: DataFrame) -> DataFrame:
    """Return each series' point count, first time and latest point, even if it has no points."""
    time_us = when(is_finite("data"), unix_micros("event_time"))
    readings = breakpoints.select(
        "id", time_us.alias("time_us"), col("data").alias("value")
    )
    order = PointOrder(readings)
    span_stats = readings.groupBy(
        "id", window_start_millis("time_us", order.span_ms)
    ).agg(
        count("time_us").alias("point_count"),
        F.min("time_us").alias("first_us"),
        F.max("time_us").alias("latest_us"),
        max_by("value", order.by_time()).alias("latest_value"),
    )
    return span_stats.groupBy("id").agg(
        F.sum("point_count").alias("point_count"),
        timestamp_micros(F.min("first_us")).alias("first_time"),
        timestamp_micros(F.max("latest_us")).alias("latest_time"),
        max_by("latest_value", "latest_us").cast("double").alias("latest_value"),
    )
