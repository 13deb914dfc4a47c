"""Raise an alert when a series has no data for a given duration of event time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from evenstep.settings import SILENCE_MS, WATERMARK_DELAY_MS
from evenstep.streaming.cells import merge_cells, encode_series_ids
from evenstep.streaming.destination import Destination
from evenstep.streaming.layout import ShardLayout, Outlook
from evenstep.streaming.shards import ShardProcessor, StepResult, group_cells_by_shard

ALERTS_SCHEMA = (
    "id string, silent_since timestamp, alert_time timestamp, held_value double"
)


def start_silence_alerts(
    breakpoints: DataFrame,
    destination: Destination,
    silence_ms: int = SILENCE_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    outlook: Outlook = Outlook(),
) -> StreamingQuery:
    """Append one alert per silence as soon as the watermark confirms it, ignoring late points."""
    spark = breakpoints.sparkSession
    proposed_layout = ShardLayout.choose(
        spark, outlook, cell_ms=silence_ms, delay_ms=delay_ms, drops_late=True
    )
    layout = proposed_layout.pinned(spark, destination.checkpoint)
    detector = SilenceDetector(layout)
    silences = group_cells_by_shard(
        breakpoints, detector, delay_ms
    ).transformWithStateInPandas(
        detector,
        "id string, latest_us bigint, latest_value double",
        "Append",
        "EventTime",
    )
    alerts = silences.select(
        "id",
        timestamp_micros("latest_us").alias("silent_since"),
        timestamp_micros(col("latest_us") + silence_ms * 1000).alias("alert_time"),
        col("latest_value").alias("held_value"),
    )
    return destination.append(alerts, layout.tasks)


class SilenceDetector(ShardProcessor):
    """Uses cells as wide as the silence threshold, so a silence can only occur between cells."""

    def advance(
        self,
        state: list[pa.Table],
        new_cells: pa.Table,
        watermark_ms: int | None,
        now_ms: int,
    ) -> StepResult:
        cells = merge_cells([*state, new_cells], self.layout.cell_ms)
        deadline_us = cells["latest_us"].to_numpy() + self.layout.cell_ms * 1000
        has_next = np.diff(encode_series_ids(cells), append=-1) == 0
        meets_deadline = has_next & (np.roll(cells["first_us"], -1) <= deadline_us)
        is_expired = deadline_us <= (
            -np.inf if watermark_ms is None else watermark_ms * 1000
        )
        silences = cells.filter(is_expired & ~meets_deadline).select(
            ["id", "latest_us", "latest_value"]
        )
        return StepResult(
            silences, [] if is_expired.all() else [cells.filter(~is_expired)]
        )
