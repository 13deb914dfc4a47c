"""Queries that replay the recorded tables through the streaming jobs and return their output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, lit, pmod, xxhash64
from pyspark.sql.functions import col

from evenstep import schemas
from evenstep.jobs.inspection import check_table_health
from evenstep.jobs.processor import MINUTE_ROLLUP_SCHEMA, Processor
from evenstep.jobs.system import run_system
from evenstep.jobs.writer import start_writer
from evenstep.operators.grid import Grid
from evenstep.operators.points import ticks_to_breakpoints
from evenstep.operators.resample import as_window_table, resample_points
from evenstep.plans.data import DataFolder
from evenstep.quality.windows import compare_tables, require_sane
from evenstep.settings import MINUTE_MS, SILENCE_MS, WATERMARK_DELAY_MS
from evenstep.sources.commits import AppendTable
from evenstep.sources.files import work_folder
from evenstep.sources.replay import Replay, by_time
from evenstep.streaming.changes import CHANGES, start_change_filter
from evenstep.streaming.checkpoints import read_checkpoint_state
from evenstep.streaming.destination import (
    BatchHandler,
    Destination,
    await_termination,
    wait_for_idle_batch,
    running,
)
from evenstep.streaming.latest import LatestValues
from evenstep.streaming.layout import Outlook
from evenstep.streaming.monitor import QualityMonitor
from evenstep.streaming.policy import Policy
from evenstep.streaming.routing import Router
from evenstep.streaming.silence import ALERTS_SCHEMA, start_silence_alerts

H = TypeVar("H", bound=BatchHandler)

# Number of batches used to replay tables that have no recorded batch numbers.
DELIVERIES = 4
MAX_IDLE_MS = 2 * MINUTE_MS

STRICT = Policy()
LENIENT = Policy(strict=False)

SNAPSHOTS = (
    "snapshot_no int, table_name string, newest_time timestamp, row_count bigint, "
    "null_count bigint, nan_count bigint, duplicate_windows bigint, passed boolean"
)


def writer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks through the writer and return the breakpoint table, with one row per tick.

    The query is stopped halfway and restarted, and still processes each tick exactly once.
    """
    ticks = DataFolder(spark, data_dir).ticks()
    destination = Destination.fresh(spark, "writer")
    with Replay(ticks, by_time(ticks, "tick_time", DELIVERIES)) as replay:
        await_termination(start_writer(replay.release_half().stream(), destination))
        await_termination(start_writer(replay.release().stream(), destination))
    return destination.read(spark, schemas.BREAKPOINTS)


def processor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, which streams breakpoints into an append-only table of one-second windows.

    A window is final once the watermark reaches its start. Idle series are forward-filled. A late
    point never updates a final window but may be carried forward into later ones. The query is
    stopped halfway and restarted, which affects only the ``info`` labels.
    """
    destination = Destination.fresh(spark, "processor")
    with _open_replay(DataFolder(spark, data_dir)) as (replay, workload):
        processor = Processor(destination, LENIENT, workload)
        await_termination(processor.start(replay.release_half().stream(), "info"))
        await_termination(processor.start(replay.release().stream(), "info"))
    return destination.read(spark, schemas.LABELLED_WINDOWS)


def processor_wall_clock_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job live, with idle series emitting after a ten-second processing-time timeout.

    The query is stopped once every series has timed out after the last input batch.
    """
    destination = Destination.fresh(spark, "live-processor", live=True)
    policy = Policy(strict=False, wall_clock_timeout_ms=SILENCE_MS)
    with _open_replay(DataFolder(spark, data_dir)) as (replay, workload):
        processor = Processor(destination, policy, workload)
        with running(processor.start(replay.release().stream(), "info")) as query:
            wait_for_idle_batch(query, replay.delivery_count, SILENCE_MS)
    return destination.read(spark, schemas.LABELLED_WINDOWS)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the writer and processor concurrently on the ticks, then validate the window table."""
    ticks = DataFolder(spark, data_dir).ticks()
    breakpoints, windows = _create_live_tables(spark)
    workload = Outlook.of(ticks_to_breakpoints(ticks))
    with Replay(ticks, by_time(ticks, "tick_time", DELIVERIES)) as replay:
        tick_stream = replay.release().stream()
        with run_system(tick_stream, breakpoints, windows, LENIENT, workload) as system:
            system.catch_up()
    result = windows.read(spark, schemas.WINDOWS)
    require_sane(result)
    return result


def live_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot breakpoint and window table health during each batch and once at the end."""
    ticks = DataFolder(spark, data_dir).ticks()
    breakpoints, windows = _create_live_tables(spark)
    workload = Outlook.of(ticks_to_breakpoints(ticks))
    snapshots = AppendTable(spark, work_folder(spark, "snapshots"), SNAPSHOTS)

    def take_snapshot(number: int) -> None:
        tables = breakpoints.read(spark, schemas.BREAKPOINTS), windows.read(
            spark, schemas.WINDOWS
        )
        snapshots.append(
            check_table_health(*tables).withColumn("snapshot_no", lit(number)), number
        )

    with Replay(ticks, by_time(ticks, "tick_time", DELIVERIES)) as replay:
        with run_system(
            replay.stream(), breakpoints, windows, LENIENT, workload
        ) as system:
            for number in range(1, replay.delivery_count + 1):
                replay.release(1)
                take_snapshot(number)
            system.catch_up()
            take_snapshot(replay.delivery_count + 1)
    return snapshots.read()


def stream_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor in strict mode, which emits only closed windows and drops late points.

    The output matches batch resampling of the on-time points. ``filled`` flags windows that
    contain no points.
    """
    destination = _run_processor(
        DataFolder(spark, data_dir), STRICT, (~col("observed")).alias("filled")
    )
    return destination.read(spark, f"{schemas.WINDOWS}, filled boolean")


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor in strict mode three times using the same checkpoint.

    The runs receive the first half of the input, the second half, and no new data. ``run_no``
    identifies the run that wrote each window.
    """
    destination = Destination.fresh(spark, "restart")
    with _open_replay(DataFolder(spark, data_dir)) as (replay, workload):
        processor = Processor(destination, STRICT, workload)
        await_termination(
            processor.start(replay.release_half().stream(), lit(1).alias("run_no"))
        )
        await_termination(
            processor.start(replay.release().stream(), lit(2).alias("run_no"))
        )
        await_termination(processor.start(replay.stream(), lit(3).alias("run_no")))
    return destination.read(spark, f"{schemas.WINDOWS}, run_no int")


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new strict-mode query from the saved state, e.g. after losing a checkpoint.

    Saved readings count as points but do not advance the watermark, and no series emits windows
    before its saved boundary.
    """
    data = DataFolder(spark, data_dir)
    return _run_processor(data, STRICT, saved_state=data.saved_state()).read(
        spark, schemas.WINDOWS
    )


def stream_idle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor in strict mode, evicting state for series idle for ``MAX_IDLE_MS``.

    An expired series holds no state and emits no rows. If it resumes, no value is carried forward.
    """
    destination = _run_processor(
        DataFolder(spark, data_dir), Policy(max_idle_ms=MAX_IDLE_MS)
    )
    return destination.read(spark, schemas.WINDOWS)


def stream_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return each series' checkpointed boundary, carried point and backlog."""
    return read_checkpoint_state(
        spark, _run_processor(DataFolder(spark, data_dir), LENIENT).checkpoint
    )


def stream_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile strict-mode and batch output per series to show the impact of dropped late data."""
    data = DataFolder(spark, data_dir)
    stream_windows = _run_processor(data, STRICT).read(spark, schemas.WINDOWS)
    grid = Grid.covering(data.points())
    boundary_ms = STRICT.boundary_ms(grid.end_ms - 1 - WATERMARK_DELAY_MS)
    batch_windows = resample_points(
        data.points(), grid.between(grid.start_ms, boundary_ms - 1)
    )
    differences = compare_tables(
        as_window_table(batch_windows, grid.size_ms), stream_windows
    )
    return differences.withColumnRenamed("expected_windows", "batch_windows")


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up strict-mode one-second windows into completed minutes as the query runs."""
    destination = Destination.fresh(spark, "minutes")
    with _open_replay(DataFolder(spark, data_dir)) as (replay, workload):
        processor = Processor(destination, STRICT, workload)
        await_termination(processor.start_minute_rollup(replay.release().stream()))
    return AppendTable(spark, destination.table, MINUTE_ROLLUP_SCHEMA).read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a series is idle for ten seconds of event time.

    Each alert includes the start of the gap and the series' last value.
    """
    destination = Destination.fresh(spark, "alerts")
    with _open_replay(DataFolder(spark, data_dir)) as (replay, workload):
        await_termination(
            start_silence_alerts(
                replay.release().stream(), destination, outlook=workload
            )
        )
    return destination.read(spark, ALERTS_SCHEMA)


def stream_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stream to clean and quarantine tables, and return row counts by batch and route."""
    router = _handle(DataFolder(spark, data_dir).breakpoints(), Router)
    return router.counts.read().drop("watermark")


def stream_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest value and point count for each series.

    Late points are always counted, but an older value never overwrites a newer one.
    """
    return _handle(DataFolder(spark, data_dir).breakpoints(), LatestValues).table.read()


def stream_change_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a repetitive, out-of-order stream to the readings that change their series' value.

    Readings are compared in event-time order once the watermark has passed them.
    """
    destination = Destination.fresh(spark, "changes")
    with _open_replay(DataFolder(spark, data_dir)) as (replay, workload):
        await_termination(
            start_change_filter(
                replay.release().stream(), destination, outlook=workload
            )
        )
    return destination.read(spark, CHANGES).select(
        "id", "event_time", "data", "previous_data"
    )


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute data quality of the window table, replaying emitted groups out of order."""
    batch_no = pmod(xxhash64("id", "info"), DELIVERIES)
    windows = DataFolder(spark, data_dir).stored_windows()
    monitor = QualityMonitor(spark, Destination.fresh(spark, "monitor"))
    (series_count,) = windows.agg(approx_count_distinct("id")).first()
    with Replay(windows, batch_no) as replay:
        await_termination(
            monitor.start(replay.release().stream(), Outlook(series_count))
        )
    return monitor.report()


@contextmanager
def _open_replay(data: DataFolder) -> Iterator[tuple[Replay, Outlook]]:
    """Yield a replay of the breakpoint table and its workload estimate for a stateful query."""
    with Replay(data.breakpoints()) as replay:
        yield replay, Outlook.of(data.breakpoints(), replay.largest_delivery)


def _run_processor(
    data: DataFolder,
    policy: Policy,
    *extra_cols: Column,
    saved_state: DataFrame | None = None,
) -> Destination:
    """Replay the breakpoint table through a new processor and return its destination."""
    destination = Destination.fresh(data.spark, "processor")
    with _open_replay(data) as (replay, workload):
        processor = Processor(destination, policy, workload, saved_state)
        await_termination(processor.start(replay.release().stream(), *extra_cols))
    return destination


def _handle(df: DataFrame, kind: Callable[[SparkSession, str], H]) -> H:
    """Replay ``df`` through a new micro-batch handler built by ``kind`` and return the handler."""
    destination = Destination.fresh(df.sparkSession, "handled")
    handler = kind(df.sparkSession, destination.table)
    with Replay(df) as replay:
        await_termination(destination.each_batch(replay.release().stream(), handler))
    return handler


def _create_live_tables(spark: SparkSession) -> tuple[Destination, Destination]:
    return (
        Destination.fresh(spark, "breakpoints", live=True),
        Destination.fresh(spark, "windows", live=True),
    )
