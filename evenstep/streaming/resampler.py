"""Resample a breakpoint stream with keyed state.

The state holds each series' open buckets and its last consumed bucket. When the watermark advances,
the processor emits the same compact runs as the batch operator. The batch operator's expressions
then compute their values and expand them into windows in the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, least, lit, sequence
from pyspark.sql.functions import col
from pyspark.sql.streaming.stateful_processor import TimerValues

from evenstep.operators.buckets import aggregate_buckets
from evenstep.operators.incremental import (
    flatten_state,
    get_saved_boundaries,
    saved_points,
)
from evenstep.operators.resample import window_values
from evenstep.quality.provenance import format_call_label
from evenstep.settings import BLOCK_WINDOWS
from evenstep.streaming.cells import CELLS, compact_before, merge_cells
from evenstep.streaming.layout import ShardLayout
from evenstep.streaming.policy import MIN_TIMESTAMP_MS, Policy
from evenstep.streaming.shards import ShardProcessor, StepResult, group_cells_by_shard

_SERIES_SCHEMA = pa.schema(
    {
        "id": pa.string(),
        "next_start_ms": pa.int64(),
        "call_no": pa.int64(),
        "called_ms": pa.int64(),
    }
)

_RUNS_SCHEMA = (
    "id string, bucket_ms bigint, point_count bigint, total double, latest_value double, "
    "carry_value double, run_start bigint, run_end bigint, "
    "call_no bigint, by_data boolean, span_start bigint, span_end bigint"
)


def resample_stream(
    breakpoints: DataFrame,
    policy: Policy,
    layout: ShardLayout,
    saved_state: DataFrame | None = None,
) -> DataFrame:
    """Resample to a stream of ``(id, window_ms, value, observed, info)``, one row per window.

    :param layout: must stay the same for a checkpoint; see ``ShardLayout.pinned``.
    :param saved_state: initial state table, used when the stream has no checkpoint.
    """
    processor = Resampler(policy, layout)
    runs = group_cells_by_shard(
        breakpoints, processor, policy.delay_ms
    ).transformWithStateInPandas(
        processor,
        _RUNS_SCHEMA,
        outputMode="Append",
        timeMode="ProcessingTime" if policy.wall_clock_timeout_ms else "EventTime",
        initialState=(
            None
            if saved_state is None
            else _build_initial_state(flatten_state(saved_state), layout)
        ),
    )
    label = format_call_label(
        col("call_no"), col("by_data"), col("span_start"), col("span_end") - 1
    )
    bounded_runs = _split_runs(runs.withColumn("info", label), policy.size_ms)
    return window_values(bounded_runs, policy.size_ms, "info")


def _split_runs(runs: DataFrame, size_ms: int) -> DataFrame:
    """Split runs into bounded chunks, since a large watermark jump produces equally long runs."""
    chunk_ms = BLOCK_WINDOWS.get(runs.sparkSession) * size_ms
    starts = sequence("run_start", col("run_end") - 1, lit(chunk_ms))
    return runs.withColumn("run_start", explode(starts)).withColumn(
        "run_end", least("run_end", col("run_start") + chunk_ms)
    )


def _build_initial_state(saved_state: DataFrame, layout: ShardLayout) -> GroupedData:
    """Aggregate saved readings into cells, adding one boundary row with no points per series."""
    first_us = F.min("time_us").alias("first_us")
    cells = aggregate_buckets(saved_points(saved_state), layout.cell_ms, first_us).drop(
        "bucket_ms"
    )
    boundaries = get_saved_boundaries(saved_state, layout.cell_ms)
    state_rows = cells.unionByName(boundaries, allowMissingColumns=True).fillna(0)
    return state_rows.select(layout.shard(), "*").groupBy("shard")


class Resampler(ShardProcessor):
    """Tracks a shard's buckets and, per series, the next window to emit and the last invocation."""

    def __init__(self, policy: Policy, layout: ShardLayout) -> None:
        super().__init__(layout, reach_ms=policy.step_ms)
        self._policy = policy

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues
    ) -> None:
        buckets, series = self.load(cancel_timer=True) or _create_empty_state()
        state_rows = pa.Table.from_pandas(initialState.assign(call_no=0, called_ms=0))
        has_points = initialState["point_count"].to_numpy() > 0
        cells = state_rows.filter(has_points).select(CELLS.names)
        buckets = merge_cells([buckets, cells], self._policy.size_ms)
        series = pa.concat_tables(
            [series, state_rows.filter(~has_points).select(_SERIES_SCHEMA.names)]
        )
        self.save([buckets, series], timer_ms=1)

    def needed(self, new_cells: pa.Table, watermark_ms: int | None) -> pa.Table:
        """Compact cells in finalized windows to one per series, as they only forward-fill."""
        return compact_before(new_cells, self._policy.boundary_ms(watermark_ms))

    def advance(
        self,
        state: list[pa.Table],
        new_cells: pa.Table,
        watermark_ms: int | None,
        now_ms: int,
    ) -> StepResult:
        buckets, series = state or _create_empty_state()
        boundary_ms = self._policy.boundary_ms(watermark_ms)
        spans, series = self._call_series(
            _register_new_series(series, new_cells), new_cells, boundary_ms, now_ms
        )
        # The watermark comes from earlier batches, so finalize windows before merging the new
        # cells. The output is then the same whether or not an empty batch ran in between.
        runs, buckets = self._settle(buckets, spans)
        buckets = merge_cells([buckets, new_cells], self._policy.size_ms)
        if self._policy.max_idle_ms is not None:
            starts_later = pc.greater(series["next_start_ms"], boundary_ms)
            series = series.filter(
                pc.or_(starts_later, pc.is_in(series["id"], buckets["id"]))
            )
        if not series.num_rows:
            return StepResult(runs, [])
        timeout_ms = self._policy.wall_clock_timeout_ms
        timer_ms = (
            pc.min(series["called_ms"]).as_py() + timeout_ms if timeout_ms else None
        )
        return StepResult(runs, [buckets, series], timer_ms)

    def _call_series(
        self, series: pa.Table, new_cells: pa.Table, boundary_ms: int, now_ms: int
    ) -> tuple[pa.Table, pa.Table]:
        """Return each series' span to emit (empty if not triggered) and the updated series."""
        ids = series["id"]
        timeout_ms = self._policy.wall_clock_timeout_ms
        start_ms, call_no, called_ms = (
            series[name].to_numpy() for name in _SERIES_SCHEMA.names[1:]
        )
        has_new_data = np.asarray(pc.is_in(ids, new_cells["id"]))
        is_triggered = has_new_data | (
            called_ms + timeout_ms <= now_ms if timeout_ms else True
        )
        end_ms = np.where(is_triggered, np.maximum(start_ms, boundary_ms), start_ms)
        spans = pa.table(
            [ids, call_no, has_new_data, start_ms, end_ms],
            names=["id", "call_no", "by_data", "span_start", "span_end"],
        )
        updated_columns = [
            ids,
            end_ms,
            call_no + is_triggered,
            np.where(is_triggered, now_ms, called_ms),
        ]
        return spans, pa.table(updated_columns, schema=_SERIES_SCHEMA)

    def _settle(self, buckets: pa.Table, spans: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return the runs within each series' span and the buckets to retain for later spans."""
        size_ms = self._policy.size_ms
        max_idle_ms = self._policy.max_idle_ms
        series_idx = pc.index_in(buckets["id"], spans["id"]).to_numpy()
        spans = spans.take(series_idx)
        start_ms = spans["span_start"].to_numpy()
        end_ms = spans["span_end"].to_numpy()
        latest_us = buckets["latest_us"].to_numpy()
        bucket_ms = latest_us // (size_ms * 1000) * size_ms
        is_first = np.diff(series_idx, prepend=-1) != 0
        is_last = np.diff(series_idx, append=-1) != 0

        # A bucket is valid until it expires or the next one starts and takes it as its carry value.
        until_ms = np.where(is_last, -MIN_TIMESTAMP_MS, np.roll(bucket_ms, -1))
        should_retain = until_ms >= end_ms
        has_carry = ~is_first
        if max_idle_ms is not None:
            expiry_ms = ((latest_us // 1000 + max_idle_ms) // size_ms + 1) * size_ms
            until_ms = np.minimum(until_ms, expiry_ms)
            should_retain &= expiry_ms > end_ms
            has_carry &= bucket_ms < np.roll(expiry_ms, 1)

        run_start = np.maximum(bucket_ms, start_ms)
        run_end = np.minimum(until_ms, end_ms)
        runs = pa.table(
            {
                **{
                    name: buckets[name]
                    for name in ("id", "point_count", "total", "latest_value")
                },
                **{name: spans[name] for name in ("call_no", "by_data", "span_end")},
                "span_start": run_start[is_first][np.cumsum(is_first) - 1],
                "bucket_ms": bucket_ms,
                "carry_value": pa.array(
                    np.roll(buckets["latest_value"], 1), mask=~has_carry
                ),
                "run_start": run_start,
                "run_end": run_end,
            }
        )
        return runs.filter(run_start < run_end), buckets.filter(should_retain)


def _create_empty_state() -> list[pa.Table]:
    return [CELLS.empty_table(), _SERIES_SCHEMA.empty_table()]


def _register_new_series(series: pa.Table, new_cells: pa.Table) -> pa.Table:
    """Add a row for each series seen for the first time."""
    ids = pc.unique(new_cells["id"])
    ids = ids.filter(pc.invert(pc.is_in(ids, series["id"])))
    zeros = np.zeros(len(ids), np.int64)
    new_series = pa.table(
        [ids, zeros + MIN_TIMESTAMP_MS, zeros, zeros], schema=_SERIES_SCHEMA
    )
    return pa.concat_tables([series, new_series])
