"""Detect value changes and constant segments in time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    lag,
    lead,
    lit,
    max_by,
    timestamp_micros,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.values import is_finite
from evenstep.operators.curves import normalize_windows
from evenstep.operators.points import point_struct, cast_values_to_double
from evenstep.operators.slices import Slicing, previous


def find_value_changes(points: DataFrame) -> DataFrame:
    """Return each series' first point and every value change, with its ``previous_value``."""
    slicing = Slicing.measure(points)
    previous_value = col("before.value")
    with_previous = slicing.scan(
        points,
        {"before": previous(point_struct())},
        arranged=slicing.merge_instants(points),
    )
    return with_previous.filter(~previous_value.eqNullSafe(col("value"))).select(
        "id", "time_us", "value", previous_value.alias("previous_value")
    )


def windows_to_breakpoints(windows: DataFrame) -> DataFrame:
    """Invert resampling by dropping non-finite windows and keeping only value changes."""
    changes = find_value_changes(normalize_windows(windows.filter(is_finite("value"))))
    return changes.select(
        "id", timestamp_micros("time_us").alias("event_time"), "value"
    )


def build_value_history(points: DataFrame) -> DataFrame:
    """Return each value's validity interval; a series' last interval has a null ``valid_to``."""
    return _find_segments(points, label=col("value")).select(
        "id",
        timestamp_micros("start_us").alias("valid_from"),
        timestamp_micros("end_us").alias("valid_to"),
        col("label").alias("value"),
        "instants",
    )


def find_episodes_above(points: DataFrame, limit: float) -> DataFrame:
    """Return the intervals in which a series exceeds ``limit``.

    The duration of an ongoing episode is measured up to the latest timestamp in the table.
    """
    table_end_us = points.select(F.max("time_us")).scalar()
    episodes = _find_segments(points, label=col("value") > limit).filter("label")
    return episodes.select(
        "id",
        timestamp_micros("start_us").alias("start_time"),
        timestamp_micros("end_us").alias("end_time"),
        (coalesce("end_us", table_end_us) - col("start_us")).alias("duration_us"),
        "peak",
    )


def _find_segments(points: DataFrame, label: Column) -> DataFrame:
    """Group consecutive timestamps with equal ``label`` into segments with bounds, count and peak.

    Segments are computed per slice. Only a slice's first and last segments can cross a slice
    boundary, so only those two are shuffled for the per-series merge.
    """
    slicing = Slicing.measure(points)
    point_segments = slicing.merge_instants(cast_values_to_double(points)).select(
        *slicing.group_keys,
        col("time_us").alias("start_us"),
        label.alias("label"),
        lit(1).alias("instants"),
        col("value").alias("peak"),
    )
    slice_spec = Window.partitionBy(*slicing.group_keys).orderBy("start_us")
    flagged = point_segments.withColumns(
        {
            "end_us": lead("start_us").over(slice_spec),
            "continues": lag("label").over(slice_spec) == col("label"),
        }
    )
    segments = _merge_segments(flagged, slicing.group_keys)
    if not slicing.hot_ids:
        return segments
    is_boundary = slicing.is_hot() & (col("is_first") | col("end_us").isNull())
    series_spec = Window.partitionBy("id").orderBy("start_us")
    to_merge = segments.filter(is_boundary).withColumns(
        {
            "end_us": coalesce("end_us", lead("start_us").over(series_spec)),
            "continues": col("is_first")
            & (lag("label").over(series_spec) == col("label")),
        }
    )
    return (
        segments.filter(~is_boundary)
        .drop("slice")
        .unionByName(_merge_segments(to_merge, ["id"]))
    )


def _merge_segments(segments: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge each segment flagged as ``continues`` into the preceding segment."""
    spec = Window.partitionBy(*group_keys).orderBy("start_us")
    new_start = when(col("continues"), None).otherwise(col("start_us"))
    start_us = F.max(new_start).over(
        spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        segments.withColumn("opening", start_us)
        .groupBy(*group_keys, "opening")
        .agg(
            max_by("end_us", "start_us").alias("end_us"),
            F.max("label").alias("label"),
            F.sum("instants").alias("instants"),
            F.max("peak").alias("peak"),
            bool_or(col("continues").isNull()).alias("is_first"),
        )
        .withColumnRenamed("opening", "start_us")
    )
