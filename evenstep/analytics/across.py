"""Pivot and aggregate multiple series on a common time grid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, count_if, timestamp_millis, when
from pyspark.sql.functions import col

from evenstep.operators.grid import Grid
from evenstep.operators.resample import resample_points


def pivot_series(
    points: DataFrame, grid: Grid, ids_by_name: Mapping[str, str]
) -> DataFrame:
    """Pivot to ``value_<name>`` and ``observed_<name>`` columns for each ``name: id`` entry."""
    windows = resample_points(
        points.filter(col("id").isin(*ids_by_name.values())), grid
    )
    value_cols = (
        F.max(when(col("id") == series_id, col("value"))).alias(f"value_{name}")
        for name, series_id in ids_by_name.items()
    )
    observed_cols = (
        bool_or((col("id") == series_id) & col("observed")).alias(f"observed_{name}")
        for name, series_id in ids_by_name.items()
    )
    window_start = timestamp_millis("window_ms").alias("window_start")
    return windows.groupBy(window_start).agg(*value_cols, *observed_cols)


def aggregate_by_window(points: DataFrame, grid: Grid) -> DataFrame:
    """Aggregate across series per window, using forward-filled values for unobserved series."""
    return (
        resample_points(points, grid)
        .groupBy(timestamp_millis("window_ms").alias("window_start"))
        .agg(
            count("*").alias("series_count"),
            count_if("observed").alias("observed_count"),
            F.sum("value").alias("total"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
