"""Repair a corrupted window table when the source readings are no longer available."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import quotient
from evenstep.functions.values import is_finite
from evenstep.operators.curves import normalize_windows
from evenstep.operators.repeat import repeat_rows
from evenstep.operators.slices import Slicing, lead_monotonic
from evenstep.quality.windows import is_off_grid


def with_rejection_reason(windows: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each row's rejection reason, or null if the row is valid."""
    reason = (
        when(isnull("value"), "no_value")
        .when(~is_finite("value"), "not_finite")
        .when(col("window_size") <= 0, "bad_size")
        .when(is_off_grid(unix_micros("window_start")), "off_grid")
    )
    return windows.withColumn("reason", reason)


def repair_windows(windows: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate by keeping the maximum value, and forward-fill gaps."""
    size = col("window_size")
    time_us = col("time_us")
    step_no = col("step_no")
    valid_rows = normalize_windows(
        with_rejection_reason(windows).filter(isnull("reason")), "window_size"
    )
    slicing = Slicing.measure(valid_rows, "window_size")
    deduplicated = slicing.merge_instants(valid_rows)
    with_next = slicing.scan(
        valid_rows, {"next_us": lead_monotonic(time_us)}, arranged=deduplicated
    )
    window_count = coalesce(
        quotient(quotient(col("next_us") - time_us, 1000), size), lit(1)
    )
    action = (
        when(step_no > 0, "filled").when(col("copies") > 1, "merged").otherwise("kept")
    )
    return repeat_rows(
        with_next, window_count, "step_no", spread_by=["id", "slice"]
    ).select(
        "id",
        "value",
        timestamp_micros(time_us + step_no * size * 1000).alias("window_start"),
        size,
        action.alias("repair"),
    )
