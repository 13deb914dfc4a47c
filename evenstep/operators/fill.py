"""Alternative fill strategies built on the same buckets and runs as ``resample``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    max_by,
    timestamp_micros,
    timestamp_millis,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import window_start_millis
from evenstep.operators.buckets import aggregate_buckets
from evenstep.operators.grid import Grid
from evenstep.operators.points import cast_values_to_double
from evenstep.operators.resample import expand_runs, observed_or_filled, to_runs
from evenstep.operators.slices import Slicing, lead_monotonic
from evenstep.settings import WINDOW_MS


def forward_fill(points: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Return each window's carried-forward point and closing value, with all series on one grid.

    Both are null until a series has a point; values are never backfilled.
    """
    grid = Grid.covering(points, size_ms)
    latest = col("latest_value")
    runs = to_runs(aggregate_buckets(points, size_ms), grid, from_grid_start=True)
    return expand_runs(runs, size_ms).select(
        "id",
        timestamp_millis("window_ms").alias("window_start"),
        timestamp_micros(_carried_field("us")).alias("carried_time"),
        _carried_field("value").alias("carried_value"),
        observed_or_filled(latest, latest).alias("closing_value"),
    )


def list_members(points: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """List the observed and carried-forward points that contribute to each resampled value."""
    runs = to_runs(aggregate_buckets(points, size_ms), Grid.covering(points, size_ms))
    carried = expand_runs(runs, size_ms).withColumns(
        {
            "time_us": _carried_field("us"),
            "value": _carried_field("value"),
            "carried": lit(True),
        }
    )
    observed = cast_values_to_double(points).withColumns(
        {"window_ms": window_start_millis("time_us", size_ms), "carried": lit(False)}
    )
    columns = [
        "id",
        timestamp_millis("window_ms").alias("window_start"),
        timestamp_micros("time_us").alias("point_time"),
        col("value").alias("point_value"),
        "carried",
    ]
    return observed.select(columns).union(
        carried.filter(col("time_us").isNotNull()).select(columns)
    )


def _carried_field(field: str) -> Column:
    """Return a field of the carried-forward point; empty windows use their run's latest point."""
    return observed_or_filled(col(f"carry_{field}"), col(f"latest_{field}"))


def compute_time_weighted_mean(
    points: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute the time-weighted mean, min and max of the values in effect during each window."""
    size_us = size_ms * 1000
    observed_us = col("own_us")
    latest = col("latest_value")
    runs = to_runs(
        _aggregate_weighted_buckets(points, size_ms), Grid.covering(points, size_ms)
    )
    # The carried value applies until the first point; ignore it if that is at the window start.
    carried = when(observed_us < size_us, col("carry_value"))
    covered_us = when(carried.isNull(), observed_us).otherwise(size_us)
    mean = (col("area") + zeroifnull(carried * (size_us - observed_us))) / covered_us
    return expand_runs(runs, size_ms).select(
        "id",
        timestamp_millis("window_ms").alias("window_start"),
        observed_or_filled(mean, latest).alias("value"),
        observed_or_filled(least("low", carried), latest).alias("min_value"),
        observed_or_filled(greatest("high", carried), latest).alias("max_value"),
        observed_or_filled(covered_us, lit(size_us)).alias("covered_us"),
    )


def _aggregate_weighted_buckets(points: DataFrame, size_ms: int) -> DataFrame:
    """Compute time-weighted aggregates per non-empty window, from its first point to its end."""
    points, slicing = cast_values_to_double(points), Slicing.measure(points)
    with_next = slicing.scan(
        points,
        {"next_us": lead_monotonic(col("time_us"))},
        arranged=slicing.merge_instants(points),
    )
    bucket_ms = window_start_millis("time_us", size_ms)
    duration_us = least("next_us", (bucket_ms + size_ms) * 1000) - col("time_us")
    return with_next.groupBy(bucket_ms.alias("bucket_ms"), "id").agg(
        F.sum(col("value") * duration_us).alias("area"),
        F.sum(duration_us).alias("own_us"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        max_by("value", "time_us").alias("latest_value"),
    )
