"""Streaming integration tests for late data, idle series, restarts, crash recovery and labels."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_distinct,
    floor,
    max_by,
    pmod,
    timestamp_micros,
    unix_millis,
    unix_seconds,
    when,
    xxhash64,
)

from evenstep import Destination, Grid, Policy, Processor, resample, schemas
from evenstep.jobs.processor import MINUTE_ROLLUP_SCHEMA
from evenstep.operators.changes import find_value_changes
from evenstep.operators.lateness import flag_late_arrivals
from evenstep.operators.resample import as_window_table, resample_points
from evenstep.plans import streams, streams_sql
from evenstep.plans.data import DataFolder
from evenstep.quality.provenance import audit_calls
from evenstep.session import configured
from evenstep.settings import SHARD_CELLS, SHARD_ROWS, MAX_UNMERGED_CHANGES
from evenstep.sources.commits import AppendTable
from evenstep.sources.replay import Replay
from evenstep.streaming.cells import unpack
from evenstep.streaming.changes import CHANGES, start_change_filter
from evenstep.streaming.checkpoints import read_checkpoint_state
from evenstep.streaming.destination import (
    await_termination,
    wait_for_idle_batch,
    running,
)
from evenstep.streaming.latest import LatestValues
from evenstep.streaming.layout import ShardLayout, Outlook
from evenstep.streaming.monitor import QualityMonitor
from evenstep.streaming.parcels import BUFFER_STATE_NAME
from evenstep.streaming.routing import Router
from tests.support import assert_results_equal, run_sql, collect_sorted_rows
from tests.tables import RECENT_US, SECOND, breakpoints, reading, write_folder

TWENTY_SECOND_POLICY = Policy(size_ms=20_000)
FEW_SERIES = Outlook(series=3, batch_rows=4)

# The watermarks after these batches are -59.5, 40, 41, 70 and 140 seconds.
INPUT_BATCHES = [
    [("A", 0.2, 1), ("B", 0.5, 5)],
    [("A", 100, 2)],
    [("A", 101, 2)],
    [("A", 20, 7), ("A", 39.9, 8.5), ("A", 40.5, 9), ("A", 130, 3)],
    [("B", 200, 6), ("C", 10, 1)],
]
STRICT_VALUES = {"A": [1, 1, 1, 1, 1, 5 / 3, 2.5], "B": [5] * 7}
LENIENT_VALUES = {"A": [1, 1, 1, 9, 9, 13 / 3, 2.5, 3], "B": [5] * 8, "C": [1] * 4}


@pytest.fixture
def recorded(spark):
    rows = [
        reading(*row, batch_no)
        for batch_no, batch in enumerate(INPUT_BATCHES)
        for row in batch
    ]
    return breakpoints(spark, rows)


@pytest.fixture
def replay(recorded):
    with Replay(recorded) as active_replay:
        yield active_replay


@pytest.fixture
def destination(tmp_path):
    return Destination.beside(str(tmp_path / "table"))


def collect_values_by_series(windows_df):
    values_by_series = {}
    for series_id, _, value in collect_sorted_rows(
        windows_df.select("id", "window_start", "value")
    ):
        values_by_series.setdefault(series_id, []).append(value)
    return values_by_series


def crash_before_last_commit(destination):
    """Delete the latest checkpoint commit to simulate a crash after the sink wrote that batch."""
    commits_dir = Path(destination.checkpoint, "commits")
    max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)).unlink()


def test_strict_mode_drops_late_points_and_forward_fills_idle_series(
    spark, replay, destination
):
    await_termination(
        Processor(destination, TWENTY_SECOND_POLICY).start(replay.release().stream())
    )
    assert (
        collect_values_by_series(destination.read(spark, schemas.WINDOWS))
        == STRICT_VALUES
    )


@pytest.mark.parametrize(
    ("strict", "expected"), [(True, STRICT_VALUES), (False, LENIENT_VALUES)]
)
def test_restart_after_each_batch_produces_same_output(
    spark, replay, destination, strict, expected
):
    processor = Processor(
        destination, Policy(size_ms=20_000, strict=strict), FEW_SERIES
    )
    for _ in INPUT_BATCHES:
        await_termination(processor.start(replay.release(1).stream()))
    assert (
        collect_values_by_series(destination.read(spark, schemas.WINDOWS)) == expected
    )


def test_salted_hot_series_matches_batch_result(spark, destination):
    row_id = col("id")
    input_df = spark.range(0, 60_000, 1, 6).select(
        when(row_id % 5 > 0, "hot").otherwise((row_id % 7).cast("string")).alias("id"),
        (row_id % 11).cast("float").alias("data"),
        timestamp_micros(RECENT_US + row_id * 2_500).alias("event_time"),
        when((row_id % 2 == 0) & (row_id < 45_678), 0).otherwise(1).alias("batch_no"),
    )
    with configured(spark, {SHARD_ROWS.key: 10_000}), Replay(input_df) as replay:
        outlook = Outlook.of(input_df, replay.largest_delivery)
        await_termination(
            Processor(destination, Policy(), outlook).start(replay.release().stream())
        )
    finalized_grid = Grid(1_000, RECENT_US // 1000, RECENT_US // 1000 + 89_000)
    expected_df = resample_points(
        flag_late_arrivals(input_df).filter("NOT late"), finalized_grid
    )
    assert_results_equal(
        destination.read(spark, schemas.WINDOWS), as_window_table(expected_df, 1_000)
    )


@pytest.mark.parametrize("strict", [True, False])
def test_large_backlog_is_buffered_in_bounded_blocks_and_matches_batch(
    spark, destination, strict
):
    input_df = spark.range(0, 6 * 3_600 * 3, 1, 4).selectExpr(
        "IF(id % 9000 = 5, 'rare', string(id % 2)) id",
        "float(id % 11) data",
        f"timestamp_micros({RECENT_US} + id * 333333) event_time",
        "0 batch_no",
    )
    policy = Policy(strict=strict)
    with configured(spark, {SHARD_CELLS.key: 1_000}), Replay(input_df) as replay:
        await_termination(
            Processor(destination, policy, FEW_SERIES).start(replay.release().stream())
        )
    (max_event_time_ms,) = input_df.agg(unix_millis(F.max("event_time"))).first()
    is_final = unix_millis("window_start") < policy.boundary_ms(
        max_event_time_ms - policy.delay_ms
    )
    assert_results_equal(
        destination.read(spark, schemas.WINDOWS), resample(input_df).filter(is_final)
    )

    state_options = {"stateVarName": BUFFER_STATE_NAME, "batchId": 0}
    state_df = spark.read.load(destination.checkpoint, "statestore", **state_options)
    block_sizes = [
        len(unpack(block))
        for (block,) in state_df.select("user_map_value.rows").collect()
    ]
    assert sum(block_sizes) > 43_000 and max(block_sizes) < 2_100


def test_latest_of_many_late_points_is_carried_forward(spark, destination):
    late_rows = [reading("A", -second, second, 1) for second in range(7, 3_000)]
    rows = [reading("B", 100, 0, 0), *late_rows, reading("B", 103, 0, 2)]
    with configured(spark, {SHARD_CELLS.key: 10}), Replay(
        breakpoints(spark, rows)
    ) as replay:
        processor = Processor(destination, Policy(strict=False), FEW_SERIES)
        await_termination(processor.start(replay.release().stream()))
    assert collect_values_by_series(destination.read(spark, schemas.WINDOWS)) == {
        "A": [7, 7, 7]
    }


def test_change_filter_recovers_from_crash_on_dense_series(spark, destination):
    input_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 5 > 0, 'hot', string(id % 7)) id",
        "float(id DIV 3 % 4 DIV 2 + id DIV 999) data",
        f"timestamp_micros({RECENT_US} + id DIV 2 * 5001) event_time",
        "id DIV 27000 + IF(id % 97 = 0, 2, 0) batch_no",
    )
    with configured(spark, {SHARD_ROWS.key: 10_000}), Replay(input_df) as replay:
        outlook = Outlook.of(input_df, replay.largest_delivery)
        await_termination(
            start_change_filter(
                replay.release(2).stream(), destination, outlook=outlook
            )
        )
        crash_before_last_commit(destination)
        await_termination(start_change_filter(replay.release().stream(), destination))
    watermark_us = RECENT_US + (29_999 * 5_001 // 1000 - 60_000) * 1000
    finalized_df = flag_late_arrivals(input_df).filter(
        f"NOT late AND time_us <= {watermark_us}"
    )
    changes_df = destination.read(spark, CHANGES).select(
        "id", "event_time", "data", "previous_data"
    )
    assert collect_sorted_rows(changes_df) == collect_sorted_rows(
        find_value_changes(finalized_df)
    )


def test_wall_clock_timeouts_emit_same_windows_as_main_job(spark, tmp_path):
    rows = [
        reading(*row)
        for row in [("A", 0.5, 2), ("B", 1.5, 7), ("A", 2.5, 4), ("A", 63, 1, 1)]
    ]
    windows_df = streams.processor_wall_clock_timeouts(
        spark, write_folder(tmp_path, breakpoints=rows)
    )
    assert collect_values_by_series(windows_df) == {"A": [2, 2, 3, 4], "B": [7, 7, 7]}


def test_batch_retry_after_crash_does_not_duplicate_windows(spark, replay, destination):
    processor = Processor(destination, TWENTY_SECOND_POLICY, FEW_SERIES)
    await_termination(processor.start(replay.release(2).stream()))
    crash_before_last_commit(destination)
    await_termination(processor.start(replay.release().stream()))
    assert (
        collect_values_by_series(destination.read(spark, schemas.WINDOWS))
        == STRICT_VALUES
    )


def test_batch_retry_after_crash_does_not_duplicate_minute_rollups(
    spark, replay, destination
):
    processor = Processor(destination, TWENTY_SECOND_POLICY, FEW_SERIES)
    await_termination(processor.start_minute_rollup(replay.release(4).stream()))
    crash_before_last_commit(destination)
    await_termination(processor.start_minute_rollup(replay.release().stream()))
    rollup_df = AppendTable(spark, destination.table, MINUTE_ROLLUP_SCHEMA).read()
    assert collect_sorted_rows(
        rollup_df.select("id", "minute_start", "window_count", "max_value")
    ) == [
        ("A", RECENT_US, 3, 1),
        ("A", RECENT_US + 60 * SECOND, 3, 5 / 3),
        ("B", RECENT_US, 3, 5),
        ("B", RECENT_US + 60 * SECOND, 3, 5),
    ]


def test_expired_series_is_evicted_from_state(spark, replay, destination):
    policy = Policy(size_ms=20_000, max_idle_ms=5_000)
    await_termination(
        Processor(destination, policy, FEW_SERIES).start(replay.release().stream())
    )
    assert collect_sorted_rows(
        read_checkpoint_state(spark, destination.checkpoint)
    ) == [("B", RECENT_US + 140 * SECOND, None, None, 1, 1)]


def test_live_timeouts_emit_idle_series_with_correct_labels(spark, replay, tmp_path):
    destination = Destination.beside(str(tmp_path / "table"), live=True)
    policy = Policy(size_ms=20_000, strict=False, wall_clock_timeout_ms=1_500)
    query = Processor(destination, policy, FEW_SERIES).start(
        replay.release().stream(), "info"
    )
    with running(query):
        wait_for_idle_batch(query, replay.delivery_count, policy.wall_clock_timeout_ms)
    calls_df = audit_calls(destination.read(spark, schemas.LABELLED_WINDOWS))
    last_calls_df = calls_df.groupBy("id").agg(
        max_by("cause", "call_no"), F.max("span_end"), bool_and("complete")
    )
    expected_end_us = RECENT_US + 160 * SECOND - 1000
    assert collect_sorted_rows(last_calls_df) == [
        (series_id, "timeout", expected_end_us, True) for series_id in "ABC"
    ]


@pytest.mark.parametrize("change", [{"cell_ms": 5_000}, {"drops_late": False}])
def test_restart_reuses_shard_layout_and_rejects_incompatible_settings(
    spark, tmp_path, change
):
    initial_layout = ShardLayout(4_000, 1_000, drops_late=True, salts=7).pinned(
        spark, str(tmp_path)
    )
    assert (
        ShardLayout(1, 1_000, drops_late=True).pinned(spark, str(tmp_path))
        == initial_layout
    )
    with pytest.raises(ValueError):
        replace(initial_layout, **change).pinned(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("kind", "result", "expected"),
    [
        (Router, lambda router: router.clean.read().select("data"), [1, 2, 2, 3, 5, 6]),
        (
            Router,
            lambda router: router.quarantine.read().select("data"),
            [1, 7, 8.5, 9],
        ),
        (
            LatestValues,
            lambda upserter: upserter.table.read().select("point_count"),
            [1, 2, 7],
        ),
    ],
    ids=["clean", "quarantine", "latest"],
)
def test_batch_handler_is_idempotent(spark, recorded, tmp_path, kind, result, expected):
    for batch_no in sorted(2 * [*range(len(INPUT_BATCHES))]):
        handler = kind(spark, str(tmp_path))
        handler(recorded.filter(recorded.batch_no == batch_no), batch_no)
    assert [value for (value,) in collect_sorted_rows(result(handler))] == expected


def test_router_watermark_persists_across_batches_without_valid_points(spark, tmp_path):
    router = Router(spark, str(tmp_path))
    batches = [[("A", 100, 1)], [("A", 50, 2)], [], [("A", 900, None)], [("A", 40, 3)]]
    for batch_no, rows in enumerate(batches):
        router(
            breakpoints(spark, [reading(*row) for row in rows]).drop("batch_no"),
            batch_no,
        )
    assert collect_sorted_rows(
        router.quarantine.read().select("batch_no", "route")
    ) == [(4, "late")]


def test_monitor_updates_incrementally_across_unordered_batches_and_crash(
    spark, awkward_dir, destination
):
    windows_df = DataFolder(spark, awkward_dir).stored_windows()
    num_batches = 30
    minute_col = floor(unix_seconds("window_start") / 60)
    batch_col = pmod(xxhash64("value", "info"), num_batches // 2) * 2 + pmod(
        minute_col, 2
    )
    monitor = QualityMonitor(spark, destination)
    with Replay(windows_df, batch_col) as replay:
        await_termination(monitor.start(replay.release(9).stream(), FEW_SERIES))
        crash_before_last_commit(destination)
        await_termination(query := monitor.start(replay.release().stream()))
    assert_results_equal(
        monitor.report(), run_sql(streams_sql.STREAM_DQ_MONITOR, awkward_dir)
    )

    minute_counts_df = windows_df.groupBy(batch_col).agg(count_distinct(minute_col))
    minutes_per_batch = [count for _, count in collect_sorted_rows(minute_counts_df)]
    rows_per_append_df = (
        spark.read.parquet(f"{destination.table}/changes").groupBy("append").count()
    )
    assert (
        len(minutes_per_batch) == num_batches
        and [count for _, count in collect_sorted_rows(rows_per_append_df)]
        == minutes_per_batch
    )
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == minutes_per_batch[8:]


def test_upserter_writes_only_changed_series_and_bounds_read_amplification(
    spark, tmp_path
):
    with configured(spark, {MAX_UNMERGED_CHANGES.key: 8}):
        upserter = LatestValues(spark, str(tmp_path))
    upserter(
        breakpoints(
            spark, [reading(str(series_id), 0, -1) for series_id in range(500)]
        ),
        0,
    )
    for batch_no in range(1, 31):
        upserter(
            breakpoints(spark, [reading("7", batch_no * 13 % 31, batch_no)]), batch_no
        )
        assert pq.read_table(tmp_path / f"changes/append={batch_no}").num_rows == 1
        assert (
            len({Path(file).parent for file in upserter.table.read().inputFiles()}) <= 8
        )
    assert len(list(tmp_path.rglob("*=*"))) <= 2 * 8 + 2
    assert collect_sorted_rows(upserter.table.read().filter("point_count > 1")) == [
        ("7", RECENT_US + 30 * SECOND, 19, 31)
    ]


def test_concurrent_reader_sees_only_committed_appends(spark, awkward_dir):
    ticks_df = DataFolder(spark, awkward_dir).ticks()
    batch_col = streams.by_time(ticks_df, "tick_time", streams.DELIVERIES)
    valid_row_counts = {
        ticks_df.filter(batch_col < n).count() for n in range(streams.DELIVERIES + 1)
    }
    snapshots = sorted(
        streams.live_inspection(spark, awkward_dir).drop("newest_time").collect()
    )
    row_counts = [row.row_count for row in snapshots if row.table_name == "breakpoints"]
    assert (
        row_counts == sorted(row_counts)
        and set(row_counts) <= valid_row_counts
        and row_counts[-1] == ticks_df.count()
    )
    assert all(row.passed for row in snapshots) and snapshots[-1].row_count > 0
