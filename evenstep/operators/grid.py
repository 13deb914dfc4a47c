"""The time grid of a regularly sampled table."""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    least,
    lit,
    timestamp_micros,
    timestamp_millis,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import quotient, window_start_millis
from evenstep.operators.points import cast_values_to_double
from evenstep.operators.repeat import repeat_rows
from evenstep.settings import BLOCK_WINDOWS, WINDOW_MS

# Over three years of one-second windows. A single outlier timestamp can make a grid this large.
_WINDOW_COUNT_THRESHOLD = 100_000_000


@dataclass(frozen=True)
class Grid:
    """Epoch-aligned windows of ``size_ms`` from ``start_ms`` (inclusive) to ``end_ms`` (exclusive).

    The grid is split into *blocks* of ``block_windows`` windows. Operators group by series and
    block, so group size is bounded regardless of a series' length or density. For a single-block
    grid, the query plan skips propagating values between blocks.

    :param row_count: estimated number of input rows; only used to choose the task count.
    """

    size_ms: int
    start_ms: int
    end_ms: int
    block_windows: int = BLOCK_WINDOWS.default
    row_count: int = field(default=0, compare=False)

    def __post_init__(self) -> None:
        if self.size_ms < 1 or self.block_windows < 1:
            raise ValueError(f"window and block sizes must be positive: {self}")
        if self.start_ms % self.size_ms or self.end_ms % self.size_ms:
            raise ValueError(f"bounds must be multiples of the window size: {self}")

    @classmethod
    def empty(cls, spark: SparkSession, size_ms: int = WINDOW_MS) -> Grid:
        """Create an empty grid with the session's configured block size."""
        return cls(size_ms, 0, 0, BLOCK_WINDOWS.get(spark))

    @classmethod
    def covering(cls, points: DataFrame, size_ms: int = WINDOW_MS) -> Grid:
        """Create the smallest grid that covers all points. Triggers a scan of ``points``."""
        grid = cls.empty(points.sparkSession, size_ms)
        stats = points.agg(F.min("time_us"), F.max("time_us"), count("*"))
        first_us, last_us, row_count = stats.first()
        if first_us is not None:
            grid = replace(grid, row_count=row_count).holding(
                first_us // 1000, last_us // 1000
            )
        if grid.window_count > _WINDOW_COUNT_THRESHOLD:
            message = (
                f"a series may get {grid.window_count:,} windows; is a clock wrong?"
            )
            warnings.warn(message, stacklevel=2)
        return grid

    def between(self, first_ms: int, last_ms: int) -> Grid:
        """Return the grid of windows of this size that start within ``[first_ms, last_ms]``."""
        start_ms = first_ms + -first_ms % self.size_ms
        end_ms = last_ms - last_ms % self.size_ms + self.size_ms
        return replace(self, start_ms=start_ms, end_ms=max(start_ms, end_ms))

    def holding(self, first_ms: int, last_ms: int) -> Grid:
        """Return the grid of windows of this size that overlap ``[first_ms, last_ms]``."""
        return self.between(first_ms - first_ms % self.size_ms, last_ms)

    def coarsened(self, size_ms: int) -> Grid:
        """Return a grid covering the same range at ``size_ms``, a multiple of the current size."""
        if size_ms % self.size_ms:
            raise ValueError(f"{size_ms} ms is not a multiple of {self.size_ms} ms")
        coarse = replace(self, size_ms=size_ms, start_ms=0, end_ms=0)
        return coarse.holding(self.start_ms, self.end_ms - 1)

    @property
    def window_count(self) -> int:
        return max(0, (self.end_ms - self.start_ms) // self.size_ms)

    @property
    def block_ms(self) -> int:
        return self.block_windows * self.size_ms

    @property
    def block_count(self) -> int:
        return max(1, -(-self.window_count // self.block_windows))

    @property
    def group_keys(self) -> list[str]:
        """The key columns that identify one block of one series."""
        return ["id"] if self.block_count == 1 else ["id", "block"]

    def block_of(self, window_ms: Column) -> Column:
        """Return a window's block index; windows before the grid map to the first block."""
        return quotient(greatest(window_ms - self.start_ms, lit(0)), self.block_ms)

    def block_start(self, block: Column) -> Column:
        """Return a block's start time, capped at the end of the grid."""
        return least(block * self.block_ms + self.start_ms, lit(self.end_ms))

    def in_order(self, time_col: str = "window_ms") -> WindowSpec:
        """Return a window spec partitioned by series and block, ordered by ``time_col``."""
        return Window.partitionBy(*self.group_keys).orderBy(time_col)


def series_grid(points: DataFrame, grid: Grid) -> DataFrame:
    """Generate ``(id, window_start)`` rows from each series' first window to the grid's end."""
    first_window = greatest(
        window_start_millis(F.min("time_us"), grid.size_ms), lit(grid.start_ms)
    )
    series = points.groupBy("id").agg(first_window.alias("first_ms"))
    window_count = quotient(grid.end_ms - col("first_ms"), grid.size_ms)
    window_ms = col("first_ms") + col("step_no") * grid.size_ms
    return repeat_rows(series, window_count, "step_no", spread_by=["id"]).select(
        "id", timestamp_millis(window_ms).alias("window_start")
    )


def union_with_grid(points: DataFrame, grid: Grid) -> DataFrame:
    """Union the points with one null placeholder row per window, for custom fill strategies."""
    readings = cast_values_to_double(points).select(
        "id",
        timestamp_millis(window_start_millis("time_us", grid.size_ms)).alias(
            "window_start"
        ),
        timestamp_micros("time_us").alias("point_time"),
        "value",
        lit(False).alias("placeholder"),
    )
    placeholders = series_grid(points, grid).withColumns(
        {"point_time": col("window_start"), "placeholder": lit(True)}
    )
    return readings.unionByName(placeholders, allowMissingColumns=True)
