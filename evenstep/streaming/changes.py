"""Filter a stream of redundant, out-of-order readings down to value changes.

A reading can be evaluated only after the watermark passes it, so all newer points must be buffered,
and a hot series has too many for one state key. Time is therefore split into short slices
(*stripes*). The series in a shard share a state key (*lane*), and a hot series is salted by stripe
across several lanes. Changes are detected in two stages:

1. Each lane buffers its points until the watermark passes them, then detects the changes within
   each stripe. These changes are final.
2. Only the stripe boundaries are shuffled to the series' shard, which stores the series' last value
   and determines whether each stripe starts with a change.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, timestamp_micros, when, xxhash64
from pyspark.sql.functions import col
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import StructType

from evenstep import schemas
from evenstep.functions.epoch import floor_div
from evenstep.settings import MINUTE_MS, SECOND_MS, WATERMARK_DELAY_MS
from evenstep.streaming.cells import serialize_table, encode_series_ids, unpack
from evenstep.streaming.destination import Destination
from evenstep.streaming.layout import ShardLayout, Outlook
from evenstep.streaming.parcels import (
    StateBuffer,
    to_pandas_frames,
    gathered,
    unpack_in_batches,
    pack_rows,
    combine_and_pack,
)

CHANGES = f"{schemas.BREAKPOINTS}, previous_data float"

_STRIPE_US = 20_000
_BUFFER_BLOCK_MS = 10 * SECOND_MS
_LANE_OUTPUT_SCHEMA = "shard bigint, parcel binary, is_final boolean"
_DETECTED_CHANGES_SCHEMA = "id string, time_us bigint, value double, previous double"


def start_change_filter(
    breakpoints: DataFrame,
    destination: Destination,
    delay_ms: int = WATERMARK_DELAY_MS,
    outlook: Outlook = Outlook(),
) -> StreamingQuery:
    """Start a query that appends value changes as ``CHANGES`` rows, dropping late readings."""
    spark = breakpoints.sparkSession
    proposed_layout = ShardLayout.choose(
        spark, outlook, cell_ms=_BUFFER_BLOCK_MS, delay_ms=delay_ms, drops_late=True
    )
    layout = proposed_layout.pinned(spark, destination.checkpoint)
    changes = (
        combine_and_pack(
            assign_lanes(layout.watermarked(breakpoints, delay_ms), layout),
            ["lane"],
            _deduplicate_points,
        )
        .groupBy("lane")
        .transformWithStateInPandas(
            _LaneProcessor(layout), _LANE_OUTPUT_SCHEMA, "Append", "EventTime"
        )
        .groupBy("shard", "is_final")
        .transformWithStateInPandas(
            _StripeBoundaryProcessor(), _DETECTED_CHANGES_SCHEMA, "Append", "None"
        )
    )
    output_df = changes.select(
        "id",
        col("value").cast("float").alias("data"),
        timestamp_micros("time_us").alias("event_time"),
        col("previous").cast("float").alias("previous_data"),
    )
    return destination.append(output_df, layout.tasks)


def assign_lanes(points: DataFrame, layout: ShardLayout) -> DataFrame:
    """Add a ``lane`` column with the salted state key for each point's stripe.

    A lane sends a payload to every shard it has points for. When the hot series are known, each lane
    maps to a single shard, so the payload count does not grow quadratically with the shard count.
    """
    stripe_hash = xxhash64("id", floor_div(col("time_us"), _STRIPE_US))
    if layout.hot_ids is None:
        return points.withColumn(
            "lane", pmod(stripe_hash, layout.shards + layout.salts)
        )
    salt = when(
        col("id").isin(layout.hot_ids), pmod(stripe_hash, layout.salts)
    ).otherwise(0)
    return points.withColumn("lane", col("shard") + layout.shards * salt)


def _deduplicate_points(points: pa.Table) -> pa.Table:
    """Keep the highest value per series and timestamp, grouped by series and sorted by time."""
    if not points.num_rows:
        return points
    series_codes = encode_series_ids(points)
    time_us = points["time_us"].to_numpy()
    order = np.lexsort((points["value"].to_numpy(), time_us, series_codes))
    is_last = np.append(
        (np.diff(series_codes[order]) != 0) | (np.diff(time_us[order]) != 0), True
    )
    return points.take(order[is_last])


class _LaneProcessor(StatefulProcessor):
    """Buffers points until the watermark passes, then emits stripe changes and boundaries."""

    def __init__(self, layout: ShardLayout) -> None:
        self._layout = layout

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._held = StateBuffer(handle, "time_us", _BUFFER_BLOCK_MS)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        for points in unpack_in_batches(rows):
            on_time = (
                points["time_us"].to_numpy() > self._watermark_ms(timerValues) * 1000
            )
            self._held.put(points.filter(on_time), _deduplicate_points)
        self._handle.registerTimer(timerValues.getCurrentWatermarkInMs() + 1)
        return iter([])

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        for points in gathered(self._take_ripe(self._watermark_ms(timerValues))):
            yield from to_pandas_frames(
                _detect_stripe_changes(_deduplicate_points(points), lane=key[0])
            )
        if self._held.exists():
            self._handle.registerTimer(timerValues.getCurrentWatermarkInMs() + 1)

    def _take_ripe(self, watermark_ms: float) -> Iterator[pa.Table]:
        for _, points in self._held.take(watermark_ms):
            is_ready = points["time_us"].to_numpy() <= watermark_ms * 1000
            self._held.put(points.filter(~is_ready))
            if is_ready.any():
                yield points.filter(is_ready)

    def _watermark_ms(self, timer_values: TimerValues) -> float:
        watermark_ms = self._layout.watermark_ms(timer_values)
        return -math.inf if watermark_ms is None else watermark_ms


def _detect_stripe_changes(points: pa.Table, lane: int) -> pa.Table:
    """Pack each stripe's first point and last value by shard, and its internal changes by lane."""
    values = points["value"].to_numpy()
    stripes = points["time_us"].to_numpy() // _STRIPE_US
    is_start = np.append(
        True, (np.diff(encode_series_ids(points)) != 0) | (np.diff(stripes) != 0)
    )
    boundaries = points.filter(is_start).append_column(
        "last", [values[np.roll(is_start, -1)]]
    )
    previous = np.roll(values, 1)
    changes = points.append_column("previous", [previous]).filter(
        ~is_start & (values != previous)
    )
    # Final changes only pass through the next stage, so key them by lane to avoid skew.
    rekeyed = changes.drop_columns("shard").append_column(
        "shard", [np.full(len(changes), lane)]
    )
    payloads = {
        False: pack_rows(boundaries, ["shard"]),
        True: pack_rows(rekeyed, ["shard"]),
    }
    return pa.concat_tables(
        table.append_column("is_final", pa.repeat(is_final, len(table)))
        for is_final, table in payloads.items()
    )


class _StripeBoundaryProcessor(StatefulProcessor):
    """Detects changes at stripe boundaries, storing the last stripe of each series in a shard."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._lasts = handle.getValueState("lasts", StructType().add("rows", "binary"))
        self._in_order = StateBuffer(handle, "time_us", MINUTE_MS)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        _, is_final = key
        for batch in unpack_in_batches(rows):
            if is_final:
                yield from to_pandas_frames(batch)
            else:
                self._in_order.put(batch)
        for _, stripes in self._in_order.take(math.inf):
            yield from to_pandas_frames(self._stitch(stripes))

    def _stitch(self, stripes: pa.Table) -> pa.Table:
        merged = pa.concat_tables([stripes, *map(unpack, self._lasts.get() or ())])
        series_codes = encode_series_ids(merged)
        order = np.lexsort((merged["time_us"].to_numpy(), series_codes))
        merged = merged.take(order)
        is_first = np.diff(series_codes[order], prepend=-1) != 0
        self._lasts.update((serialize_table(merged.filter(np.roll(is_first, -1))),))
        previous = np.roll(merged["last"], 1)
        is_change = (order < len(stripes)) & (
            is_first | (merged["value"].to_numpy() != previous)
        )
        with_previous = merged.append_column(
            "previous", pa.array(previous, mask=is_first)
        )
        return with_previous.drop_columns("last").filter(is_change)
