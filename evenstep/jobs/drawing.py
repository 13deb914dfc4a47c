"""Render a series' comparison chart as a self-contained HTML page.

Spark downsamples the data to the first, min, max and last value per layer and pixel column (M4
aggregation). This preserves the chart's shape and bounds the page size regardless of series length.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, max_by, min_by, unix_micros, unix_millis
from pyspark.sql.functions import col

from evenstep.functions.epoch import format_utc
from evenstep.functions.values import is_finite

WIDTH, HEIGHT = 1_200, 500

_PAGE_TEMPLATE = """<!DOCTYPE html>
<meta charset="utf-8">
<title>{title}</title>
<h1>{title}</h1>
<p>{caption}</p>
<svg viewBox="-10 -10 {width} {height}" fill="none" stroke-linecap="round">
<path id="step" stroke="steelblue" d="{step}"/>
<path id="breakpoint" stroke="orange" stroke-width="3" d="{breakpoint}"/>
<path id="window" stroke="firebrick" stroke-width="3" d="{window}"/>
</svg>
<p>Orange dots are breakpoints, red dots are windows, and the blue line holds their values.</p>
"""


def render_chart(chart_df: DataFrame, title: str) -> str:
    """Render one series' chart data ``(layer, seq_no, x, y)`` as an HTML page."""
    finite_df = chart_df.filter(is_finite("y")).withColumn("x_us", unix_micros("x"))
    start_us, end_us, y_min, y_max, start_label, end_label = finite_df.agg(
        F.min("x_us"),
        F.max("x_us"),
        F.min("y"),
        F.max("y"),
        format_utc(unix_millis(F.min("x"))),
        format_utc(unix_millis(F.max("x"))),
    ).first()
    caption = "There is nothing to draw."
    pixel_columns = []
    if y_min is not None:
        caption = f"From {start_label} to {end_label} UTC, with values from {y_min:g} to {y_max:g}."
        x = _scale_to_pixels(col("x_us"), start_us, end_us, WIDTH)
        y = HEIGHT - _scale_to_pixels(col("y"), y_min, y_max, HEIGHT)
        m4_values = array(min_by(y, "seq_no"), F.min(y), F.max(y), max_by(y, "seq_no"))
        pixel_columns = sorted(
            finite_df.groupBy("layer", x.alias("x"))
            .agg(m4_values.alias("ys"))
            .collect()
        )
    step_coordinates = _layer_coordinates(pixel_columns, "step")
    return _PAGE_TEMPLATE.format(
        title=escape(title),
        caption=caption,
        width=WIDTH + 20,
        height=HEIGHT + 20,
        step="M" + "L".join(step_coordinates) if step_coordinates else "",
        breakpoint=_svg_dot_path(_layer_coordinates(pixel_columns, "breakpoint")),
        window=_svg_dot_path(_layer_coordinates(pixel_columns, "window")),
    )


def _scale_to_pixels(
    value: Column, min_value: float, max_value: float, length_px: int
) -> Column:
    return F.round((value - min_value) / (max_value - min_value or 1) * length_px).cast(
        "int"
    )


def _layer_coordinates(pixel_columns: Sequence[Row], layer: str) -> list[str]:
    return [
        f"{column.x} {y}"
        for column in pixel_columns
        if column.layer == layer
        for y in column.ys
    ]


def _svg_dot_path(coordinates: Sequence[str]) -> str:
    return "".join(f"M{point}h0" for point in dict.fromkeys(coordinates))
