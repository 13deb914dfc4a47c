"""Rolling statistics and exponential smoothing of resampled series."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    first,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    timestamp_millis,
    zeroifnull,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import quotient
from evenstep.operators.grid import Grid
from evenstep.operators.resample import resample_points

# Below this weight an old value cannot affect a double, since 32-bit readings span only 1e84.
_NEGLIGIBLE_WEIGHT = 1e-100


def resample_with_lookback(
    points: DataFrame, grid: Grid, lookback: int, *steps: dict[str, Column]
) -> DataFrame:
    """Resample and add columns over ``grid.in_order()`` that read up to ``lookback`` prior windows.

    The windows just before each block are replicated into it, so blocks are evaluated
    independently. Columns in each of the ``steps`` may reference those added by earlier steps.
    """
    windows = resample_points(points, grid).withColumn("home", col("block"))
    if grid.block_count > 1:
        last_use_ms = least(
            col("window_ms") + lookback * grid.size_ms, lit(grid.end_ms - 1)
        )
        target_blocks = sequence("home", grid.block_of(last_use_ms))
        windows = windows.withColumn("block", explode(target_blocks))
    for columns in steps:
        windows = windows.withColumns(columns)
    return windows.filter(col("block").eqNullSafe(col("home")))


def compute_rolling_stats(points: DataFrame, grid: Grid, length: int) -> DataFrame:
    """Compute each window's delta and the trailing mean, min and max over ``length`` windows.

    Spark re-aggregates a sliding frame for every row, so only short chunks are aggregated that way.
    The full frame is assembled from a few adjacent chunk aggregates fetched with ``lag``.
    """
    window_spec = grid.in_order()
    chunk_size = math.isqrt(2 * length)
    remainder = length % chunk_size
    agg_funcs = {"total": F.sum, "low": F.min, "high": F.max}

    def aggregate_trailing(count: int, name: str) -> Column:
        return agg_funcs[name]("value").over(
            window_spec.rowsBetween(1 - count, Window.currentRow)
        )

    def get_partial_aggs(name: str) -> list[Column]:
        chunks = [
            F.lag(name, lag).over(window_spec)
            for lag in range(remainder, length, chunk_size)
        ]
        return [*chunks, aggregate_trailing(remainder, name)] if remainder else chunks

    count = least(row_number().over(window_spec), lit(length))
    stats = {
        "delta": col("value") - F.lag("value").over(window_spec),
        "rolling_mean": sum(map(zeroifnull, get_partial_aggs("total"))) / count,
        "rolling_min": least("value", *get_partial_aggs("low")),
        "rolling_max": greatest("value", *get_partial_aggs("high")),
    }
    chunk_aggs = {name: aggregate_trailing(chunk_size, name) for name in agg_funcs}
    return resample_with_lookback(points, grid, length, chunk_aggs, stats).select(
        "id", timestamp_millis("window_ms").alias("window_start"), "value", *stats
    )


def smooth_exponentially(points: DataFrame, grid: Grid, alpha: float) -> DataFrame:
    """Compute each series' exponentially weighted moving average, seeded with its first value.

    The recurrence ``smoothed = alpha * value + (1 - alpha) * previous smoothed`` unrolls to a
    cumulative sum of values scaled by powers of ``1 - alpha``. Blocks are short enough to keep
    those powers in floating-point range, and look back until the weights become negligible.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    lookback = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log1p(-alpha))
    grid = replace(grid, block_windows=min(grid.block_windows, lookback))
    offset_in_block = quotient(
        col("window_ms") - grid.block_start(col("block")), grid.size_ms
    )
    scale = F.pow(1 - alpha, -offset_in_block)
    scaled = col("value") * scale
    frame = grid.in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = alpha * F.sum(scaled).over(frame) + (1 - alpha) * first(scaled).over(
        frame
    )
    return resample_with_lookback(
        points, grid, lookback, {"smoothed": weighted / scale}
    ).select(
        "id", timestamp_millis("window_ms").alias("window_start"), "value", "smoothed"
    )
