"""Shared infrastructure for stateful streams: sharded state and skew handling for hot series.

* Series are hashed into *shards* of a few hundred. The shard is the state key, so one vectorized
  call and one state access cover all of its series.
* Points are pre-aggregated into cells and shuffled as one serialized payload per task and shard
  (the ``parcel`` column).
* A stream that drops late points must keep fine-grained cells until it can read the watermark,
  which requires a stateful operator. High-volume streams therefore salt large payloads and apply
  ``_LateCellFilter`` first, so a hot series reaches its shard as one cell per window and salt.
* A micro-batch may contain days of points. Excess cells spill to a ``StateBuffer`` and are
  replayed to the processor one time block at a time, as if they had arrived in small batches.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import length, pmod, when, xxhash64
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from evenstep.streaming.cells import (
    CELLS,
    merge_on_time_cells,
    merge_cells,
    serialize_table,
    to_cells,
    unpack,
)
from evenstep.streaming.layout import ShardLayout
from evenstep.streaming.parcels import (
    StateBuffer,
    to_pandas_frames,
    pack_rows,
    combine_and_pack,
)

STATE_NAME = "shard"

_PAYLOAD_SCHEMA = "shard bigint, parcel binary"
_MIN_SALTED_BYTES = 8_192
_CELLS_PER_BLOCK = 1_024


def group_cells_by_shard(
    breakpoints: DataFrame, processor: ShardProcessor, delay_ms: int
) -> GroupedData:
    """Watermark a breakpoint stream, aggregate into cells, and group by shard for ``processor``."""
    layout = processor.layout
    payloads = build_salted_cells(layout.watermarked(breakpoints, delay_ms), layout)
    if layout.salts > 1:
        salted = payloads.groupBy("shard", "salt")
        payloads = salted.transformWithStateInPandas(
            _LateCellFilter(layout), _PAYLOAD_SCHEMA, "Append", "EventTime"
        )
    return payloads.select("shard", "parcel").groupBy("shard")


def build_salted_cells(points: DataFrame, layout: ShardLayout) -> DataFrame:
    """Pre-aggregate points as ``(shard, parcel, salt)``. Only large payloads get a nonzero salt."""
    cell_ms = None if layout.drops_late else layout.cell_ms

    def aggregate_cells(rows: pa.Table) -> pa.Table:
        return merge_cells(
            [to_cells(rows).append_column("shard", rows["shard"])], cell_ms
        )

    is_large = length("parcel") >= _MIN_SALTED_BYTES
    salt = when(is_large, pmod(xxhash64("parcel"), layout.salts)).otherwise(0)
    return combine_and_pack(points, ["shard"], aggregate_cells).withColumn("salt", salt)


def _get_admitted_cells(
    payloads: pd.DataFrame, layout: ShardLayout, timer_values: TimerValues
) -> pa.Table:
    late_cutoff_ms = layout.watermark_ms(timer_values) if layout.drops_late else None
    return merge_on_time_cells(payloads["parcel"], layout.cell_ms, late_cutoff_ms)


class _LateCellFilter(StatefulProcessor):
    """Drops late cells and coarsens the rest. It keeps no state; it only needs the watermark."""

    def __init__(self, layout: ShardLayout) -> None:
        self._layout = layout

    def init(self, handle: StatefulProcessorHandle) -> None:
        pass

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        for payloads in rows:
            cells = _get_admitted_cells(payloads, self._layout, timerValues)
            keyed_cells = cells.append_column("shard", pa.repeat(key[0], len(cells)))
            yield from to_pandas_frames(pack_rows(keyed_cells, ["shard"]))


class StepResult(NamedTuple):
    """The output and new state tables of one ``advance`` call. An empty list clears the state.

    Without new data, the shard is next processed when the watermark advances or, in a stream that
    uses processing-time timers, at ``wake_ms``.
    """

    output: pa.Table
    state: list[pa.Table]
    wake_ms: int | None = None


class ShardProcessor(StatefulProcessor):
    """Manages a shard's state tables and single timer; calls ``advance`` on input and on timeout.

    :param reach_ms: how far beyond the watermark ``advance`` may emit cells.
    """

    def __init__(self, layout: ShardLayout, reach_ms: int = 0) -> None:
        self.layout = layout
        self._reach_ms = reach_ms

    @abstractmethod
    def advance(
        self,
        state: list[pa.Table],
        new_cells: pa.Table,
        watermark_ms: int | None,
        now_ms: int,
    ) -> StepResult:
        """Merge ``new_cells``, which may be empty, into the state and emit finalized results."""

    def needed(self, new_cells: pa.Table, watermark_ms: int | None) -> pa.Table:
        """Return the merged cells that can still affect the output of ``advance``."""
        return new_cells

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        schema = (
            StructType()
            .add("tables", ArrayType(BinaryType()))
            .add("timer_ms", LongType())
        )
        self._state = handle.getValueState(STATE_NAME, schema)
        self._backlog = StateBuffer(
            handle, "latest_us", _CELLS_PER_BLOCK * self.layout.cell_ms
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        new_cells = CELLS.empty_table()
        for payloads in rows:
            cells = _get_admitted_cells(payloads, self.layout, timerValues)
            new_cells = (
                self._merged(pa.concat_tables([new_cells, cells]))
                if len(new_cells)
                else cells
            )
            if len(new_cells) > self.layout.shard_cells:
                can_spill = self._backlog.block_starts(new_cells) > self._due_until_ms(
                    timerValues
                )
                self._backlog.put(new_cells.filter(can_spill), self._merged)
                watermark_ms = self.layout.watermark_ms(timerValues)
                new_cells = self.needed(new_cells.filter(~can_spill), watermark_ms)
        return self._call(self.load(cancel_timer=True), new_cells, timerValues)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        return self._call(
            self.load(cancel_timer=False), CELLS.empty_table(), timerValues
        )

    def load(self, cancel_timer: bool) -> list[pa.Table]:
        """Return the current shard's state tables, or an empty list if it has no state."""
        saved_state = self._state.get()
        if saved_state is None:
            return []
        serialized_tables, timer_ms = saved_state
        if cancel_timer:
            self._handle.deleteTimer(timer_ms)
        return [unpack(table) for table in serialized_tables]

    def save(self, state: list[pa.Table], timer_ms: int) -> None:
        """Save the shard's state and set its timer, or clear it if state and backlog are empty."""
        if state or self._backlog.exists():
            self._state.update(([serialize_table(table) for table in state], timer_ms))
            self._handle.registerTimer(timer_ms)
        else:
            self._state.clear()

    def _call(
        self, state: list[pa.Table], new_cells: pa.Table, timer_values: TimerValues
    ) -> Iterator[pd.DataFrame]:
        # Replay each buffered block with the watermark set to just before it became due. Use a
        # processing time of zero so that the replay does not postpone its series' timeouts.
        for start_ms, cells in self._backlog.take(self._due_until_ms(timer_values)):
            output, state, _ = self.advance(
                state, cells, start_ms - self._reach_ms - 1, now_ms=0
            )
            yield from to_pandas_frames(output)
        now_ms = timer_values.getCurrentProcessingTimeInMs()
        result = self.advance(
            state, new_cells, self.layout.watermark_ms(timer_values), now_ms
        )
        self.save(
            result.state, result.wake_ms or timer_values.getCurrentWatermarkInMs() + 1
        )
        yield from to_pandas_frames(result.output)

    def _due_until_ms(self, timer_values: TimerValues) -> float:
        watermark_ms = self.layout.watermark_ms(timer_values)
        return -math.inf if watermark_ms is None else watermark_ms + self._reach_ms

    def _merged(self, cells: pa.Table) -> pa.Table:
        return merge_cells([cells], self.layout.cell_ms)
