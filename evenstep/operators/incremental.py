"""Resample batches incrementally, using a state table instead of reprocessing history.

For each series, the state stores the readings not yet emitted, the carried-forward reading and the
next window to emit. It is processed as ``schemas.FLAT_STATE``, with one row per reading, so a hot
series' buffer is distributed across partitions like any other rows. ``nest_state`` and
``flatten_state`` convert to and from ``schemas.SAVED_STATE``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import floor_to, to_millis
from evenstep.operators.buckets import aggregate_grid_buckets
from evenstep.operators.grid import Grid
from evenstep.operators.joins import join_lookup
from evenstep.operators.lateness import settled_boundary
from evenstep.operators.points import summarise_series, to_points
from evenstep.operators.resample import as_window_table, to_runs, window_values
from evenstep.settings import WATERMARK_DELAY_MS, WINDOW_MS
from evenstep.sources.files import materialize

# A Spark row must stay under 2 GB, and each buffered reading takes 32 bytes.
MOST_NESTED_READINGS = 60_000_000


def flatten_state(nested_state: DataFrame) -> DataFrame:
    """Explode the state from one row per series to one row per reading."""
    readings = inline(array_append("data_buffer", col("last_before")))
    return nested_state.select("id", "next_start", "call_id", readings)


def nest_state(state: DataFrame) -> DataFrame:
    """Nest a flat state into one row per series; raise ``ValueError`` if a buffer is too large."""
    oversized = (
        state.groupBy("id").count().filter(col("count") > MOST_NESTED_READINGS).first()
    )
    if oversized:
        raise ValueError(
            f"{oversized.id!r} has too many readings for one row; keep the state flat"
        )
    reading = struct("event_time", "value")
    is_pending = unix_millis("event_time") >= col("next_start")
    nested = state.groupBy("id", "next_start", "call_id").agg(
        sort_array(collect_list(when(is_pending, reading))).alias("data_buffer"),
        F.max(when(~is_pending, reading)).alias("last_before"),
    )
    return nested.select("id", "data_buffer", "last_before", "next_start", "call_id")


def saved_points(state: DataFrame) -> DataFrame:
    """Return the valid buffered and carried-forward readings of a flat state as points."""
    return to_points(state.withColumnRenamed("value", "data"))


def get_saved_boundaries(state: DataFrame, size_ms: int) -> DataFrame:
    """Return ``(id, next_start_ms)``, the first window that each saved series may still emit."""
    return state.groupBy("id").agg(
        floor_to(F.max("next_start"), size_ms).alias("next_start_ms")
    )


class Increment:
    """One step of an incremental run, producing output windows and the updated flat state."""

    def __init__(
        self,
        state: DataFrame,
        batch: DataFrame,
        size_ms: int = WINDOW_MS,
        delay_ms: int = WATERMARK_DELAY_MS,
    ) -> None:
        self._state = state
        self._delivery = batch
        self._size_ms = size_ms
        self._delay_ms = delay_ms
        self._new_points = to_points(batch)
        self._saved_points = saved_points(state)

    def windows(self) -> DataFrame:
        """Return each series' windows from its saved boundary through the watermark's window."""
        grid = Grid.empty(self._state.sparkSession, self._size_ms)
        if self._boundary_ms is not None:
            grid = grid.holding(self._extent.start_ms, self._boundary_ms - 1)
        # Saved readings are doubles, but mostly came from floats, which are faster to bucket.
        saved_value = col("value").cast(
            "double" if self._extent.needs_doubles else "float"
        )
        points = self._new_points.union(
            self._saved_points.withColumn("value", saved_value)
        )
        runs = (
            to_runs(aggregate_grid_buckets(points, grid), grid)
            .join(self._boundaries(points, grid).hint("merge"), grid.group_keys, "left")
            .withColumn("run_start", greatest("run_start", "next_start_ms"))
        )
        return as_window_table(window_values(runs, self._size_ms), self._size_ms)

    def next_state(self) -> DataFrame:
        """Return the state after emitting ``windows()``.

        Only readings at or after the boundary remain buffered.
        """
        boundary_ms = lit(self._boundary_ms).cast("bigint")
        time_us = col("time_us")
        entries = self._still_needed(timestamp_millis(boundary_ms))
        counters = entries.groupBy("id").agg(
            greatest(F.max("next_start"), boundary_ms).alias("next_start"),
            zeroifnull(F.max("call_id") + 1).alias("call_id"),
        )
        joined = join_lookup(entries.drop("next_start", "call_id"), counters, ["id"])
        reading = struct(timestamp_micros(time_us).alias("event_time"), "value")
        is_pending = to_millis(time_us) >= col("next_start")
        carried = F.max(when(~is_pending, reading)).alias("reading")
        pending = joined.filter(is_pending).select(*counters.columns, reading)
        readings = joined.groupBy(counters.columns).agg(carried).union(pending)
        return readings.select(*counters.columns, "reading.*")

    def _boundaries(self, points: DataFrame, grid: Grid) -> DataFrame:
        """Replicate each saved boundary to the blocks where it truncates runs.

        This lets the runs be joined with the boundaries without being reshuffled.
        """
        boundaries = get_saved_boundaries(self._state, self._size_ms)
        if grid.block_count == 1:
            return boundaries
        first_ms = col("first_ms")
        end_ms = least("next_start_ms", lit(grid.end_ms))
        blocks = sequence(grid.block_of(first_ms), grid.block_of(end_ms - 1))
        return (
            points.groupBy("id")
            .agg(to_millis(F.min("time_us")).alias("first_ms"))
            .join(boundaries.hint("merge"), "id")
            .filter(first_ms < end_ms)
            .select("id", "next_start_ms", explode(blocks).alias("block"))
        )

    def _still_needed(self, boundary: Column) -> DataFrame:
        """Materialize the points and saved per-series counters needed to build the next state.

        Of the new points before the boundary, only the latest per series is retained.
        """
        is_finalized = col("event_time") < boundary
        latest_finalized = summarise_series(
            self._delivery.filter(is_finalized)
        ).withColumnsRenamed({"latest_time": "event_time", "latest_value": "data"})
        counters = self._state.select("id", "next_start", "call_id")
        entries = (
            self._saved_points.union(to_points(latest_finalized))
            .union(to_points(self._delivery.filter(~is_finalized)))
            .unionByName(counters, allowMissingColumns=True)
        )
        return materialize(entries, "state-entries")

    @cached_property
    def _extent(self) -> Row:
        """The earliest output time, latest point time, and whether any saved value needs a double.

        An old carried-forward reading does not extend the time range.
        """
        needs_double = col("value") != col("value").cast("float").cast("double")
        combined = (
            self._new_points.select(to_millis("time_us"), "time_us", lit(False))
            .union(self._saved_points.select(lit(None), "time_us", needs_double))
            .union(self._state.select("next_start", lit(None), lit(False)))
            .toDF("start_ms", "time_us", "needs_double")
        )
        return combined.agg(
            F.min("start_ms").alias("start_ms"),
            F.max("time_us").alias("last_us"),
            bool_or("needs_double").alias("needs_doubles"),
        ).first()

    @property
    def _boundary_ms(self) -> int | None:
        last_us = self._extent.last_us
        return (
            None
            if last_us is None
            else settled_boundary(last_us, self._size_ms, self._delay_ms)
        )
