"""Serve a table of requests, each with its own series, range and step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    element_at,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    timestamp_millis,
    try_multiply,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import (
    ceil_to,
    floor_div,
    floor_to,
    quotient,
    window_start_millis,
)
from evenstep.functions.ordering import PointOrder
from evenstep.operators.buckets import (
    bucket_aggregates,
    bucket_merge_aggregates,
    aggregate_buckets,
)
from evenstep.operators.joins import join_lookup, join_salted, join_stored
from evenstep.operators.lookup import join_as_of
from evenstep.operators.repeat import repeat_rows
from evenstep.operators.resample import window_values
from evenstep.operators.slices import max_before, scan_slices
from evenstep.settings import BLOCK_WINDOWS, MINUTE_MS
from evenstep.sources.files import materialize

_SCALE = ["id", "window_size"]
_PAGE = [*_SCALE, "page"]
_PAGE_WINDOWS = 64

# Up to this many window sizes, bucketing a series once per size is cheaper than pre-aggregating it.
_FEW_SIZES = 10


def expand_ranges(requests: DataFrame) -> DataFrame:
    """Expand each request to timestamps in ``[start_ms, end_ms)``, in steps of ``window_size``."""
    start_ms = col("start_ms")
    end_ms = col("end_ms")
    step_ms = col("window_size")
    is_valid = (step_ms > 0) & (start_ms < end_ms)
    step_count = when(is_valid, quotient(end_ms - 1 - start_ms, step_ms) + 1)
    grid_ms = start_ms + col("step_no") * step_ms
    return repeat_rows(
        requests, step_count, "step_no", spread_by=["request_id"]
    ).select(
        "request_id",
        "step_no",
        grid_ms.alias("grid_ms"),
        timestamp_millis(grid_ms).alias("grid_time"),
    )


def look_up_values(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest point of each request's series at or before its ``start_ms``."""
    probes = requests.select("request_id", "id", col("start_ms").alias("at_ms"))
    return join_as_of(probes, points).select(
        "request_id",
        "id",
        timestamp_micros(try_multiply("at_ms", lit(1000))).alias("as_of"),
        timestamp_micros("point.time_us").alias("point_time"),
        "point.value",
    )


def resample_on_request(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the resampled windows that start within each request's inclusive range.

    A window's value depends on its series and size, not on the request, so buckets are computed
    once per series and requested size. They are grouped into *pages* of a few dozen windows, and
    requests are joined to the pages they overlap before any windows are generated.
    """
    ranges = _align_ranges(requests)
    first_page = _page_index("first_ms")
    page_requests = repeat_rows(
        ranges, _page_index("last_ms") - first_page + 1, "step_no", ["request_id"]
    )
    page_requests = page_requests.withColumn("page", first_page + col("step_no"))
    pages = _build_requested_pages(
        _aggregate_partial_buckets(points, ranges), page_requests
    )
    runs = _clip_runs_to_range(join_salted(page_requests, pages, _PAGE))
    windows = window_values(runs, col("window_size"), "request_id", "window_size")
    window_start = timestamp_millis("window_ms").alias("window_start")
    return windows.select("request_id", "id", "value", window_start, "window_size")


def _align_ranges(requests: DataFrame) -> DataFrame:
    """Compute each request's first and last window start, dropping requests with no windows."""
    size = when(col("window_size") > 0, col("window_size"))
    return requests.select(
        "request_id",
        *_SCALE,
        ceil_to(col("start_ms"), size).alias("first_ms"),
        floor_to(col("end_ms"), size).alias("last_ms"),
    ).filter(col("id").isNotNull() & (col("first_ms") <= col("last_ms")))


def _page_index(window_ms: str) -> Column:
    return floor_div(quotient(col(window_ms), col("window_size")), _PAGE_WINDOWS)


def _aggregate_partial_buckets(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Aggregate partial buckets per series and requested size, up to the last requested window.

    Points before the first requested window are aggregated coarsely. A long window has several
    partial buckets, since points are summed within the spans of a ``PointOrder``. A series
    requested at many sizes is pre-aggregated once, and its buckets are rolled up from the result.
    """
    scales = ranges.groupBy(_SCALE).agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )
    has_many_sizes = count("*").over(Window.partitionBy("id")) > _FEW_SIZES
    scales = materialize(scales.withColumn("has_many", has_many_sizes), "scales")
    order = PointOrder(points)
    size = col("window_size")

    def aggregate_by_size(
        df: DataFrame, time_col: str, has_many: bool, aggs: list[Column]
    ) -> DataFrame:
        window_ms = window_start_millis(time_col, size)
        requested_ms = when(window_ms >= col("first_ms"), window_ms)
        part_ms = greatest(requested_ms, window_start_millis(time_col, order.span_ms))
        return (
            join_stored(df, scales.filter(col("has_many") == has_many), ["id"])
            .filter(window_ms <= col("last_ms"))
            .groupBy(part_ms.alias("part_ms"), *_SCALE)
            .agg(*aggs)
            .withColumn("bucket_ms", floor_to(col("part_ms"), size))
        )

    buckets = aggregate_by_size(points, "time_us", False, bucket_aggregates(order))
    rollup_ids = scales.filter("has_many").select("id").distinct()
    if rollup_ids.isEmpty():
        return buckets
    fine_buckets = bucket_by_request_boundaries(
        *(join_lookup(df, rollup_ids, ["id"]) for df in (points, ranges))
    )
    return buckets.unionByName(
        aggregate_by_size(
            fine_buckets, "latest_us", True, bucket_merge_aggregates("latest_us")
        )
    )


def bucket_by_request_boundaries(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Aggregate points into buckets between consecutive boundaries of all requested windows.

    The bucket count scales with the requests and the time span, not the number of points. Buckets
    are also split at every minute, so a task sorts at most one minute of a series' 1 ms buckets.
    """
    size = col("window_size")
    boundary_count = quotient(col("last_ms") - col("first_ms"), size) + 2
    boundaries = repeat_rows(ranges, boundary_count, "step_no", ["request_id"]).select(
        "id", (col("first_ms") + col("step_no") * size).alias("bucket_ms")
    )
    timeline = aggregate_buckets(points, 1).unionByName(
        boundaries.distinct(), allowMissingColumns=True
    )
    minute_window = Window.partitionBy("id", "minute_ms").orderBy("bucket_ms")
    last_boundary = F.max(when(isnull("point_count"), col("bucket_ms"))).over(
        minute_window
    )
    return (
        timeline.withColumn("minute_ms", floor_to(col("bucket_ms"), MINUTE_MS))
        .withColumn("edge_ms", last_boundary)
        .filter(isnotnull("point_count"))
        .groupBy("id", "minute_ms", "edge_ms")
        .agg(*bucket_merge_aggregates(by="bucket_ms"))
    )


def _build_requested_pages(
    partial_buckets: DataFrame, page_requests: DataFrame
) -> DataFrame:
    """Build each requested page with its sorted ``buckets`` and the value carried into it.

    Each page starts with a null placeholder bucket for the windows before its first real bucket.
    """
    placeholders = page_requests.select(_PAGE).distinct()
    bucket = struct("bucket_ms", "point_count", "total", "latest_value")
    pages = (
        partial_buckets.withColumn("page", _page_index("bucket_ms"))
        .unionByName(placeholders, allowMissingColumns=True)
        .repartition(*_PAGE)
        .groupBy(*_PAGE, "bucket_ms")
        .agg(*bucket_merge_aggregates(by="latest_us"))
        .groupBy(_PAGE)
        .agg(sort_array(collect_list(bucket)).alias("buckets"))
        .withColumn(
            "slice",
            quotient(col("page"), BLOCK_WINDOWS.get(page_requests.sparkSession)),
        )
    )
    running_aggs = {"entry": max_before(element_at("buckets", -1))}
    return (
        scan_slices(materialize(pages, "pages"), _SCALE, ["page"], running_aggs)
        .filter(col("buckets")[0]["bucket_ms"].isNull())
        .select(*_PAGE, "buckets", col("entry.latest_value").alias("entry_value"))
    )


def _clip_runs_to_range(requested_pages: DataFrame) -> DataFrame:
    """Convert each page's buckets to runs, clipped to the page and to the request's range."""
    size, position = col("window_size"), col("place")
    page_offset = col("page") * _PAGE_WINDOWS
    first_ms = greatest(page_offset, quotient(col("first_ms"), size)) * size
    last_ms = (
        least(page_offset + (_PAGE_WINDOWS - 1), quotient(col("last_ms"), size)) * size
    )
    prev_bucket = get("buckets", position - 1)
    next_bucket = get("buckets", position + 1)
    runs = requested_pages.select(
        "*", posexplode("buckets").alias("place", "bucket")
    ).select(
        "request_id",
        *_SCALE,
        coalesce("bucket.bucket_ms", first_ms - 1).alias("bucket_ms"),
        "bucket.point_count",
        "bucket.total",
        coalesce("bucket.latest_value", "entry_value").alias("latest_value"),
        coalesce(prev_bucket["latest_value"], "entry_value").alias("carry_value"),
        greatest("bucket.bucket_ms", first_ms).alias("run_start"),
        least(next_bucket["bucket_ms"], last_ms + 1).alias("run_end"),
    )
    return runs.filter(isnotnull("latest_value"))
