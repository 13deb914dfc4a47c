"""Batch queries that resample breakpoints into evenly spaced time series."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    size,
    timestamp_micros,
    timestamp_millis,
)

from evenstep import schemas
from evenstep.operators import fill, grid, requests
from evenstep.operators import resample as resampling
from evenstep.operators.binding import Binding
from evenstep.operators.buckets import aggregate_buckets
from evenstep.operators.incremental import Increment, flatten_state, nest_state
from evenstep.plans.data import DataFolder
from evenstep.settings import HOUR_MS, MINUTE_MS, SECOND_MS, WINDOW_MS
from evenstep.sources.commits import AppendTable
from evenstep.sources.files import materialize, work_folder
from evenstep.sources.tables import write_table

BACKFILL_RANGE = (
    datetime(2025, 3, 14, 23, 58, tzinfo=UTC),
    datetime(2025, 3, 15, 0, 3, tzinfo=UTC),
)
ZOOM_LEVELS_MS = (SECOND_MS, 10 * SECOND_MS, MINUTE_MS)


def resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to one-second windows, for methods that need a fixed interval.

    A window's value is the unweighted mean of its points and the last point before the window.
    Each series spans from its own first point to the last point in the table.
    """
    return resampling.resample(DataFolder(spark, data_dir).breakpoints())


def resample_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``BACKFILL_RANGE`` (both ends inclusive) without recomputing other windows.

    Each series' last value before the range is carried forward, so the values match a full run.
    """
    start_ms, end_ms = (int(bound.timestamp() * 1000) for bound in BACKFILL_RANGE)
    breakpoints = DataFolder(spark, data_dir).breakpoints()
    return resampling.resample(breakpoints, between_ms=(start_ms, end_ms))


def resample_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each request's series over the requested range and at the requested window size.

    Requests with a missing field, a non-positive window size or a start after the end produce no
    rows. A series' last value is forward-filled to the end of the requested range.
    """
    data = DataFolder(spark, data_dir)
    return requests.resample_on_request(data.points(), data.range_requests())


def resample_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample events to hourly windows per user, producing many sparse series."""
    events = DataFolder(spark, data_dir).events()
    return resampling.resample(
        Binding("user_id", "value", "ts").breakpoints(events), HOUR_MS
    )


def resample_long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample events to one-minute windows per event type, producing a few very long series."""
    events = DataFolder(spark, data_dir).events()
    return resampling.resample(
        Binding("event_type", "value", "ts").breakpoints(events), MINUTE_MS
    )


def resample_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean per second, which is not biased by bursts of points.

    Each row also has the minimum and maximum value, and the microseconds covered by a value.
    """
    return fill.compute_time_weighted_mean(DataFolder(spark, data_dir).points())


def resample_multi_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series at each resolution in ``ZOOM_LEVELS_MS`` to support zooming.

    Each resolution is computed from the raw points rather than from finer-grained means. The
    output is written partitioned by window size.
    """
    breakpoints = DataFolder(spark, data_dir).breakpoints()
    windows = resampling.resample_at_sizes(breakpoints, ZOOM_LEVELS_MS)
    return write_table(
        windows, work_folder(spark, "zoom-levels"), partition_by="window_size"
    )


def ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill all series onto a shared dense grid, without averaging.

    Each one-second window has the point carried into it and its closing value. Both are null
    before the series starts.
    """
    return fill.forward_fill(DataFolder(spark, data_dir).points())


def window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the points that contribute to each resampled value, to debug unexpected results.

    There is one row per point in a window, plus one flagged ``carried`` for the point carried
    forward into it.
    """
    return fill.list_members(DataFolder(spark, data_dir).points())


def bucket_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and latest point per non-empty one-second bucket, without gap filling.

    Windows of any whole number of seconds can be derived from this without rereading the points.
    """
    return aggregate_buckets(DataFolder(spark, data_dir).points(), WINDOW_MS).select(
        "id",
        timestamp_millis("bucket_ms").alias("window_start"),
        "point_count",
        "total",
        timestamp_micros("latest_us").alias("latest_time"),
        "latest_value",
    )


def range_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each requested range into evenly spaced timestamps over ``[start, end)``."""
    return requests.expand_ranges(DataFolder(spark, data_dir).range_requests())


def series_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the expected windows for each series, for joins or gap detection."""
    points = DataFolder(spark, data_dir).points()
    return grid.series_grid(points, grid.Grid.covering(points))


def points_union_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each series' points with one null placeholder per second, for custom gap filling."""
    points = DataFolder(spark, data_dir).points()
    return grid.union_with_grid(points, grid.Grid.covering(points))


def value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested series' value as of the start of the range, without resampling.

    Every request produces a row, with nulls if its series has no point at or before that time.
    """
    data = DataFolder(spark, data_dir)
    return requests.look_up_values(data.points(), data.range_requests())


def incremental_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample incrementally from the saved state, using the breakpoint table as the next batch.

    Each series emits windows from its saved boundary through the one containing the watermark.
    The append is keyed by batch number, so it is idempotent.
    """
    data = DataFolder(spark, data_dir)
    table = AppendTable(spark, work_folder(spark, "increments"), schemas.WINDOWS)
    increment = Increment(flatten_state(data.saved_state()), data.breakpoints())
    table.append(increment.windows(), number=1)
    return table.read()


def advance_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state after the incremental batch, so the next run need not reread history.

    The result summarises each series' new boundary, carried-forward point and buffer. Boundaries
    never decrease.
    """
    data = DataFolder(spark, data_dir)
    increment = Increment(flatten_state(data.saved_state()), data.breakpoints())
    return materialize(nest_state(increment.next_state()), "state").select(
        "id",
        "next_start",
        col("last_before.event_time").alias("carry_time"),
        col("last_before.value").alias("carry_value"),
        size("data_buffer").cast("bigint").alias("buffered"),
        array_max("data_buffer.value").alias("buffered_max"),
        "call_id",
    )
