"""Sort series and prepare them for charts and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import window_midpoint_micros, window_start_millis
from evenstep.functions.ordering import PointOrder
from evenstep.functions.rows import stack_rows
from evenstep.operators.repeat import repeat_rows
from evenstep.operators.slices import Slicing, lead_monotonic, sum_before
from evenstep.settings import MINUTE_MS

PREVIEW_ROWS = 20


def normalize_breakpoints(breakpoints: DataFrame) -> DataFrame:
    """Convert a breakpoint table to ``(id, time_us, value)``, keeping nulls and NaNs."""
    value = col("data").cast("double").alias("value")
    return breakpoints.select("id", unix_micros("event_time").alias("time_us"), value)


def normalize_windows(windows: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert a window table to ``(id, time_us, value, *extra_cols)``, keeping nulls and NaNs."""
    return windows.select(
        "id", unix_micros("window_start").alias("time_us"), "value", *extra_cols
    )


def number_rows(
    df: DataFrame, ties: Sequence[str] = (), by_range: bool = False
) -> DataFrame:
    """Add ``seq_no`` and the next row's timestamp ``next_us``, ordered by time, value and ``ties``.

    :param by_range: range-partition by ``id`` and ``slice`` so a later sort can reuse the shuffle.
    """
    slicing = Slicing.measure(df)
    ties = ["value", *ties]
    if slicing.has_flood:
        return _number_duplicates(df, slicing, ties)
    partitioned = (
        slicing.assign(df).repartitionByRange(*slicing.group_keys) if by_range else None
    )
    scan_exprs = {
        "rows_before": sum_before(lit(1)),
        "next_us": lead_monotonic(col("time_us")),
    }
    numbered = slicing.scan(df, scan_exprs, ties=ties, arranged=partitioned)
    return numbered.withColumn("seq_no", zeroifnull("rows_before") + 1)


def _number_duplicates(
    df: DataFrame, slicing: Slicing, ties: Sequence[str]
) -> DataFrame:
    """Number rows by counting duplicates instead of sorting them.

    Duplicates share a timestamp, so slicing by time cannot spread them across tasks.
    """
    value = col("value")
    copies = col("copies")
    copy_no = col("copy_no")
    # Grouping treats -0.0 and 0.0 as equal, so preserve the sign in a separate grouping key.
    is_negative_zero = (value == 0) & value.cast("string").startswith("-")
    counts = (
        df.groupBy(*df.columns, is_negative_zero.alias("minus_zero"))
        .agg(count("*").alias("copies"))
        .withColumn("value", when(col("minus_zero"), -F.abs(value)).otherwise(value))
    )
    scan_exprs = {
        "rows_before": sum_before(copies),
        "next_us": lead_monotonic(col("time_us")),
    }
    ranked = slicing.scan(counts, scan_exprs, ties=[*ties, "minus_zero"])
    return repeat_rows(
        ranked, copies, "copy_no", spread_by=["id", "rows_before"]
    ).withColumns(
        {
            "seq_no": zeroifnull("rows_before") + copy_no + 1,
            "next_us": when(copy_no + 1 < copies, col("time_us")).otherwise(
                col("next_us")
            ),
        }
    )


def sort_series(breakpoints: DataFrame) -> DataFrame:
    """Number each series' rows and sort the table globally by ``id`` and ``seq_no``."""
    numbered = number_rows(normalize_breakpoints(breakpoints), by_range=True)
    return numbered.orderBy("id", "slice", "seq_no").select(
        "id",
        "seq_no",
        timestamp_micros("time_us").alias("event_time"),
        col("value").cast(breakpoints.schema["data"].dataType).alias("data"),
    )


def build_step_curves(windows: DataFrame) -> DataFrame:
    """Return step curve vertices that hold each window's value until the series' next window."""
    vertices = stack_rows(["vertex_no", "x_us"], _step_corners())
    return (
        number_rows(normalize_windows(windows))
        .select("id", "value", vertices)
        .filter(col("x_us").isNotNull())
        .select("id", "vertex_no", timestamp_micros("x_us"), "value")
        .toDF("id", "seq_no", "x", "y")
    )


def with_midpoints(windows: DataFrame) -> DataFrame:
    """Add each window's ``midpoint``, the timestamp that best represents its mean."""
    midpoint_us = window_midpoint_micros(
        unix_micros("window_start"), col("window_size")
    )
    return windows.withColumn("midpoint", timestamp_micros(midpoint_us))


def build_comparison_chart(breakpoints: DataFrame, windows: DataFrame) -> DataFrame:
    """Build chart marks ``(id, layer, seq_no, x, y)`` comparing raw and resampled data.

    The layers are raw points, windows, midpoints and the step curve.
    """
    mark_cols = ["layer", "mark_no", "x_us"]
    seq_no = col("seq_no")
    time_us = col("time_us")
    layers = [
        ("window", seq_no, time_us),
        ("midpoint", seq_no, window_midpoint_micros(time_us, col("window_size"))),
        *(("step", *vertex) for vertex in _step_corners()),
    ]
    raw = number_rows(normalize_breakpoints(breakpoints))
    resampled = number_rows(
        normalize_windows(windows, "window_size"), ties=["window_size"]
    )
    return (
        raw.select(
            "id", "value", stack_rows(mark_cols, [("breakpoint", seq_no, time_us)])
        )
        .union(resampled.select("id", "value", stack_rows(mark_cols, layers)))
        .filter(col("x_us").isNotNull())
        .select("id", "layer", "mark_no", timestamp_micros("x_us"), "value")
        .toDF("id", "layer", "seq_no", "x", "y")
    )


def _step_corners() -> list[tuple]:
    """Return ``(vertex number, time)`` for the start and end of a numbered row's step.

    The end time is null for the last row of a series.
    """
    end_vertex_no = 2 * col("seq_no")
    return [(end_vertex_no - 1, col("time_us")), (end_vertex_no, col("next_us"))]


def downsample_m4(points: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Downsample for plotting by keeping each window's first, last, min and max points (M4)."""
    order = PointOrder(points, size_ms)
    by_time = order.by_time()
    marks = {
        "first": (F.min("time_us"), min_by("value", by_time)),
        "last": (F.max("time_us"), max_by("value", by_time)),
        "low": (min_by("time_us", order.by_value()), F.min("value")),
        "high": (min_by("time_us", order.by_value(descending=True)), F.max("value")),
    }
    mark_aggs = (
        struct(timestamp_micros(x_us).alias("x"), y.cast("double").alias("y")).alias(
            mark
        )
        for mark, (x_us, y) in marks.items()
    )
    window_start = timestamp_millis(window_start_millis("time_us", size_ms)).alias(
        "window_start"
    )
    return (
        points.groupBy(window_start, "id")
        .agg(*mark_aggs)
        .unpivot(["id", "window_start"], list(marks), "mark", "point")
        .select("id", "window_start", "mark", "point.*")
    )


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows, numbered in deterministic time, id and value order."""
    sort_cols = ["time_us", "id", "value"]
    head = df.orderBy(sort_cols).limit(num_rows)
    return (
        head.agg(sort_array(collect_list(struct(sort_cols))).alias("head"))
        .select(posexplode("head").alias("place", "entry"))
        .select(
            (col("place") + 1).cast("bigint").alias("seq_no"),
            "entry.id",
            timestamp_micros("entry.time_us").alias("row_time"),
            "entry.value",
        )
    )
