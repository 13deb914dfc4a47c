"""Queries that ingest, sort, compress and chart time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros
from pyspark.sql.functions import col

from evenstep.jobs.inspection import preview_tables, inspect_series
from evenstep.jobs.maintenance import import_table
from evenstep.operators import changes, curves, deadband, points
from evenstep.operators.binding import Binding
from evenstep.plans.data import DataFolder
from evenstep.sources.files import materialize, work_folder

INSPECTED_SERIES = "A"
EPISODE_LIMIT = 120.0
DEADBAND = 2.0


def bind_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the events table as breakpoints and return every row with its validation status.

    Rows with a null key or timestamp, or a value that is not finite as a float, are quarantined.
    """
    output_dir = work_folder(spark, "import")
    validated = import_table(
        DataFolder(spark, data_dir).events(),
        Binding("event_type", "value", "ts"),
        f"{output_dir}/breakpoints",
        f"{output_dir}/quarantine",
        "event_id",
    )
    data_as_double = col("data").cast("double").alias("widened")
    return validated.select(
        "event_id", "id", "data", data_as_double, "event_time", "verdict"
    )


def prep_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the writer's output in batch, to backfill ticks that were never streamed."""
    return points.ticks_to_breakpoints(DataFolder(spark, data_dir).ticks())


def periodic_gap_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakpoints with readings set to null during the periodic outage."""
    masked = points.mask_outages(DataFolder(spark, data_dir).breakpoints())
    return masked.select("id", "data", "event_time")


def tag_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each point with its window, to use as a join key with window tables."""
    return points.tag_with_windows(DataFolder(spark, data_dir).points())


def thin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each point that falls in a pseudo-random 50% sample of its series' timestamps.

    Sampling depends only on the series and the timestamp, so it is deterministic across runs.
    """
    return points.flag_half_sample(DataFolder(spark, data_dir).breakpoints())


def last_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and observed time range of each series.

    Recency is based on event time, not arrival order. Series with no points are included.
    """
    return points.summarise_series(DataFolder(spark, data_dir).breakpoints())


def sorted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the breakpoints sorted and with sequence numbers, for tools that read sequentially."""
    return materialize(
        curves.sort_series(DataFolder(spark, data_dir).breakpoints()), "sorted"
    )


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the schemas of the input and the window table, and return the first rows of each."""
    data = DataFolder(spark, data_dir)
    raw, resampled = preview_tables(data.breakpoints(), data.stored_windows())
    return raw.select(lit("breakpoints").alias("table_name"), "*").unionByName(
        resampled.select(lit("stored_windows").alias("table_name"), "*")
    )


def inspect_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data comparing one series' raw points with its stored windows.

    There are four layers: breakpoints, windows, window midpoints and the step curve. Invalid rows
    are retained because the chart is meant to expose them.
    """
    data = DataFolder(spark, data_dir)
    chart_path = work_folder(spark, "chart")
    return inspect_series(
        data.breakpoints(), data.stored_windows(), INSPECTED_SERIES, chart_path
    )


def step_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of a step curve (zero-order hold) for each stored series."""
    return curves.build_step_curves(DataFolder(spark, data_dir).stored_windows())


def window_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored window with its midpoint, where its value should be plotted."""
    return curves.with_midpoints(DataFolder(spark, data_dir).stored_windows()).drop(
        "info"
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample large series for charting to their first, last, min and max points per minute."""
    downsampled = curves.downsample_m4(DataFolder(spark, data_dir).points())
    return downsampled.withColumnRenamed("window_start", "minute_start")


def valid_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history table with the validity interval of each value.

    An unchanged value does not start a new interval. Each series' last interval is open-ended.
    """
    return changes.build_value_history(DataFolder(spark, data_dir).points())


def threshold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a series exceeds ``EPISODE_LIMIT``, with duration and peak.

    Only a point at or below the threshold ends an episode; a gap in the data does not.
    """
    return changes.find_episodes_above(
        DataFolder(spark, data_dir).points(), EPISODE_LIMIT
    )


def to_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the window table, keeping only the rows where the value changes.

    Forward-filling these rows reconstructs every window with a finite value.
    """
    windows = DataFolder(spark, data_dir).stored_windows()
    return materialize(changes.windows_to_breakpoints(windows), "archive")


def deadband_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress noisy series by dropping readings within ``DEADBAND`` of the last retained value.

    Forward-filling the result gives a reconstruction error of at most ``DEADBAND``.
    """
    compressed = deadband.compress(DataFolder(spark, data_dir).points(), DEADBAND)
    event_time = timestamp_micros("time_us").alias("event_time")
    return compressed.select("id", event_time, col("value").cast("float").alias("data"))
