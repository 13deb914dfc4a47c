"""Inspect the breakpoint and window tables, including while streams are writing to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnan, isnull, lit

from evenstep.operators.curves import (
    normalize_breakpoints,
    build_comparison_chart,
    preview,
    normalize_windows,
)
from evenstep.quality.windows import count_per_window, violation_aggregates
from evenstep.sources.tables import print_schema, write_table


def preview_tables(
    breakpoints: DataFrame, windows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Print both tables' schemas and return their previews."""
    print_schema("the breakpoint table", breakpoints)
    print_schema("the window table", windows)
    return preview(normalize_breakpoints(breakpoints)), preview(
        normalize_windows(windows)
    )


def inspect_series(
    breakpoints: DataFrame, windows: DataFrame, series_id: str, chart_path: str
) -> DataFrame:
    """Preview both tables, then write and return the comparison chart data for one series."""
    for preview_df in preview_tables(breakpoints, windows):
        preview_df.show(truncate=60)
    chart_df = build_comparison_chart(
        breakpoints.filter(breakpoints.id == series_id),
        windows.filter(windows.id == series_id),
    )
    return write_table(chart_df.drop("id"), chart_path)


def check_table_health(breakpoints: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each table's row count, latest timestamp, violation counts and ``passed`` flag.

    Nulls and duplicates are expected in the breakpoint table, so it fails only on NaN values.
    """
    nan_count = count_if(isnan("data"))
    breakpoint_stats = breakpoints.agg(
        lit("breakpoints").alias("table_name"),
        F.max("event_time").alias("newest_time"),
        count("*").alias("row_count"),
        count_if(isnull("data")).alias("null_count"),
        nan_count.alias("nan_count"),
        (nan_count == 0).alias("passed"),
    )
    window_stats = count_per_window(windows).agg(
        lit("windows").alias("table_name"),
        F.max("window_start").alias("newest_time"),
        *violation_aggregates(),
    )
    return window_stats.unionByName(breakpoint_stats, allowMissingColumns=True)
