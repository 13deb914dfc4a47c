"""Aggregate points into buckets: mergeable summaries per series and window.

A bucket is a row ``(bucket_ms, id, point_count, total, latest_us, latest_value)``. Partial
aggregation reduces a dense series to its buckets before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, when
from pyspark.sql.functions import col

from evenstep.functions.epoch import floor_to, window_start_millis
from evenstep.functions.ordering import PointOrder
from evenstep.operators.grid import Grid


def bucket_aggregates(order: PointOrder) -> list[Column]:
    """Return the aggregate expressions that summarise a group of points as a bucket."""
    return [
        count("*").alias("point_count"),
        F.sum("value").alias("total"),
        F.max("time_us").alias("latest_us"),
        max_by("value", order.by_time()).cast("double").alias("latest_value"),
    ]


def aggregate_buckets(
    points: DataFrame, size_ms: int, *extra_aggs: Column
) -> DataFrame:
    """Return one bucket per series and non-empty window, including any ``extra_aggs``."""
    grouped = points.groupBy(
        window_start_millis("time_us", size_ms).alias("bucket_ms"), "id"
    )
    return grouped.agg(*bucket_aggregates(PointOrder(points, size_ms)), *extra_aggs)


def aggregate_grid_buckets(points: DataFrame, grid: Grid) -> DataFrame:
    """Aggregate the points before the end of the grid into buckets.

    Points before the grid start only seed the forward fill, so they use coarser buckets.
    """
    order = PointOrder(points, grid.size_ms)
    time_us = col("time_us")
    size_ms = when(time_us < grid.start_ms * 1000, order.span_ms).otherwise(
        grid.size_ms
    )
    return (
        points.filter(time_us < grid.end_ms * 1000)
        .groupBy(window_start_millis(time_us, size_ms).alias("bucket_ms"), "id")
        .agg(*bucket_aggregates(order))
    )


def bucket_merge_aggregates(by: str) -> list[Column]:
    """Return the aggregate expressions that merge buckets, using column ``by`` for time order."""
    return [
        F.sum("point_count").alias("point_count"),
        F.sum("total").alias("total"),
        F.max("latest_us").alias("latest_us"),
        max_by("latest_value", by).alias("latest_value"),
    ]


def roll_up_buckets(buckets: DataFrame, size_ms: int) -> DataFrame:
    """Roll buckets up to ``size_ms``, which must be a multiple of their current size."""
    grouped = buckets.groupBy(
        floor_to(col("bucket_ms"), size_ms).alias("bucket_ms"), "id"
    )
    return grouped.agg(*bucket_merge_aggregates(by="bucket_ms"))
