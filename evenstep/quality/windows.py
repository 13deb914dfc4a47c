"""Data quality checks for window tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    call_function,
    count,
    count_if,
    greatest,
    isnan,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import floor_div, quotient
from evenstep.functions.rows import stack_rows
from evenstep.functions.values import is_finite, sum_or_zero
from evenstep.operators.slices import Slicing, previous


class QualityError(ValueError):
    """Raised when a table fails a required data quality check."""


def count_per_window(windows: DataFrame, per: Sequence[str] = ("id",)) -> DataFrame:
    """Count rows, nulls and NaNs per window, using the ``per`` columns as the series key."""
    return windows.groupBy(*per, "window_start").agg(*_value_counts())


def violation_aggregates() -> list[Column]:
    """Return aggregates over ``count_per_window`` for violation counts and a ``passed`` flag."""
    nulls = sum_or_zero("null_count")
    nans = sum_or_zero("nan_count")
    duplicates = count_if(col("row_count") > 1)
    return [
        sum_or_zero("row_count").alias("row_count"),
        nulls.alias("null_count"),
        nans.alias("nan_count"),
        duplicates.alias("duplicate_windows"),
        (nulls + nans + duplicates == 0).alias("passed"),
    ]


def _value_counts() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_count"),
        count_if(isnan("value")).alias("nan_count"),
    ]


def sanity_report(windows: DataFrame, per: Sequence[str] = ("id",)) -> DataFrame:
    """Report NaNs, nulls and duplicate windows within a series in a single pass."""
    checks = [
        ("nan", col("nan_count")),
        ("null", col("null_count")),
        ("duplicate", col("duplicate_windows")),
    ]
    return (
        count_per_window(windows, per)
        .agg(*violation_aggregates())
        .select(stack_rows(["check_name", "violations"], checks), "row_count")
        .withColumnRenamed("row_count", "checked_rows")
        .withColumn("passed", col("violations") == 0)
    )


def require_sane(windows: DataFrame, per: Sequence[str] = ("id",)) -> None:
    """Raise ``QualityError`` unless the table passes every check in ``sanity_report``."""
    if _passes_fast_check(windows, per):
        return
    failed_checks = sanity_report(windows, per).filter(~col("passed")).collect()
    if failed_checks:
        summary = ", ".join(
            f"{check.violations} {check.check_name}" for check in failed_checks
        )
        raise QualityError(f"the window table failed its checks: {summary}")


def _passes_fast_check(windows: DataFrame, per: Sequence[str]) -> bool:
    """Run a bitmap-based sanity check that shuffles one row per 64 windows.

    Each row with a non-null, non-NaN value sets its window's bit. A series with a single window
    size is valid if its bit count equals its row count. False is inconclusive and only means that
    the full check is needed.
    """
    size = greatest("window_size", lit(1))
    index = floor_div(unix_millis("window_start"), size)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(index, 64).cast("int")
    )
    bit_count = F.bit_count(bit_or(when(isnotnull("value") & ~isnan("value"), mask)))
    buckets = windows.groupBy(*per, size.alias("size"), shiftright(index, 6)).agg(
        bit_count.eqNullSafe(count("*")).alias("sound")
    )
    is_valid = bool_and("sound") & (F.min("size") == F.max("size"))
    return (
        buckets.groupBy(*per)
        .agg(is_valid.alias("sound"))
        .filter(~col("sound"))
        .isEmpty()
    )


def count_invalid_values(windows: DataFrame) -> DataFrame:
    """Count null, NaN and infinite values per series, with their first and last occurrence."""
    invalid_start = when(is_finite("value"), None).otherwise(col("window_start"))
    return windows.groupBy("id").agg(
        *_value_counts(),
        count_if(F.abs("value") == math.inf).alias("infinite_count"),
        F.min(invalid_start).alias("first_bad"),
        F.max(invalid_start).alias("last_bad"),
    )


def find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return duplicate windows; ``distinct_values`` above 1 indicates conflicting values."""
    return (
        windows.groupBy("id", "window_start", "value")
        .agg(count("*").alias("copies"))
        .groupBy("id", "window_start")
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_values"))
        .filter(col("row_count") > 1)
    )


def find_spacing_violations(windows: DataFrame) -> DataFrame:
    """Return windows that are off the grid, follow a gap, or overlap the previous window."""
    size, time_us = col("window_size"), col("time_us")
    starts = windows.filter(size > 0).select(
        "id", size, unix_micros("window_start").alias("time_us")
    )
    slicing = Slicing.measure(starts, "window_size")
    with_previous = slicing.scan(
        starts,
        {"previous_us": previous(time_us)},
        arranged=slicing.merge_instants(starts, {}),
    )
    gap_us = time_us - col("previous_us")
    spacing = (
        when(gap_us.isNull(), "first")
        .when(quotient(gap_us, 1000) < size, "overlap")
        .when(gap_us > size * 1000, "hole")
        .otherwise("even")
    )
    return with_previous.select(
        "id",
        size,
        timestamp_micros(time_us).alias("window_start"),
        timestamp_micros("previous_us").alias("previous_start"),
        spacing.alias("spacing"),
        is_off_grid(time_us).alias("off_grid"),
    ).filter(col("off_grid") | col("spacing").isin("hole", "overlap"))


def require_even(windows: DataFrame) -> None:
    """Raise ``QualityError`` unless each series and window size is valid, aligned and gapless."""
    series_key = ["id", "window_size"]
    start_ms = unix_millis("window_start")
    require_sane(windows, per=series_key)
    # Distinct, aligned windows are gapless if and only if their count matches their time span.
    gapless = quotient(
        F.max(start_ms) - F.min(start_ms), col("window_size")
    ) + 1 == count("*")
    is_even = gapless & ~bool_or(is_off_grid(unix_micros("window_start")))
    results = (
        windows.filter(col("window_size") > 0)
        .groupBy(series_key)
        .agg(is_even.alias("even"))
    )
    uneven_count = results.filter(~col("even")).count()
    if uneven_count:
        raise QualityError(f"{uneven_count} series have holes or windows off the grid")


def is_off_grid(start_us: Column) -> Column:
    """Return True where the start time is not a multiple of the row's ``window_size``."""
    return (start_us % 1000 != 0) | (quotient(start_us, 1000) % col("window_size") != 0)


def compare_tables(
    expected: DataFrame, actual: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Count the ``expected`` windows per series, and those missing or changed in ``actual``."""
    actual_values = actual.select(
        "id", "window_start", col("value").alias("actual_value")
    )
    difference = F.abs(col("value") - col("actual_value"))
    significant_difference = when(difference > tolerance, difference)
    return (
        expected.join(actual_values.hint("merge"), ["id", "window_start"], "left")
        .groupBy("id")
        .agg(
            count("*").alias("expected_windows"),
            count_if(difference.isNull()).alias("missing_windows"),
            count(significant_difference).alias("changed_windows"),
            F.max(significant_difference).alias("max_difference"),
        )
    )
