"""Property-based tests for the stateful processors, run without a streaming query.

Thousands of small random micro-batch histories are passed to ``advance`` as Spark would pass them,
and the output is compared with a reference implementation. Extra empty batches simulate restarts.
"""

import math
from statistics import fmean

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from evenstep.streaming.cells import (
    CELLS,
    merge_on_time_cells,
    merge_cells,
    serialize_table,
)
from evenstep.streaming.layout import ShardLayout
from evenstep.streaming.policy import Policy
from evenstep.streaming.resampler import Resampler
from evenstep.streaming.silence import SilenceDetector
from tests import plain
from tests.support import collect_sorted_rows

SIZE_MS, DELAY_MS, SILENCE_MS = 3, 5, 4

POINTS = st.tuples(
    st.sampled_from("ABC"),
    st.builds(
        lambda ms, us: ms * 1000 + us,
        st.integers(-15, 25),
        st.sampled_from([0, 1, 999]),
    ),
    st.integers(-3, 9).map(float),
)
HISTORIES = st.lists(st.lists(POINTS, max_size=6), max_size=7)
POLICIES = st.builds(
    Policy,
    size_ms=st.just(SIZE_MS),
    delay_ms=st.just(DELAY_MS),
    strict=st.booleans(),
    max_idle_ms=st.sampled_from([None, 0, 4, 6]),
    emit_every_ms=st.sampled_from([None, 3 * SIZE_MS]),
    wall_clock_timeout_ms=st.none(),
)

thorough_settings = settings(
    max_examples=1_000, deadline=None, derandomize=True, database=None
)


def make_resampler(policy):
    return Resampler(policy, ShardLayout(1, policy.size_ms, drops_late=policy.strict))


def to_cells(points):
    rows = (
        (series_id, time_us, time_us, value, 1, value)
        for series_id, time_us, value in points
    )
    return pa.Table.from_pylist([dict(zip(CELLS.names, row)) for row in rows], CELLS)


def iter_batches(history, drops_late):
    """Yield each batch's accepted points and the watermark computed from earlier batches."""
    event_times_ms = []
    for batch in [*history, []]:
        watermark_ms = max(event_times_ms) - DELAY_MS if event_times_ms else None
        late_cutoff_us = (
            watermark_ms * 1000 if drops_late and event_times_ms else -math.inf
        )
        yield [point for point in batch if point[1] > late_cutoff_us], watermark_ms
        event_times_ms += [time_us // 1000 for _, time_us, _ in batch]


def run_processor(processor, history):
    state, rows = [], []
    for points, watermark_ms in iter_batches(history, processor.layout.drops_late):
        output, state, _ = processor.advance(
            state, to_cells(points), watermark_ms, now_ms=0
        )
        rows += output.to_pylist()
    return rows


def expand_runs_to_windows(runs):
    for run in runs:
        carried_values = [] if run["carry_value"] is None else [run["carry_value"]]
        mean = (run["total"] + sum(carried_values)) / (
            run["point_count"] + len(carried_values)
        )
        for start_ms in range(run["run_start"], run["run_end"], SIZE_MS):
            yield run["id"], start_ms, (
                mean if start_ms == run["bucket_ms"] else run["latest_value"]
            )


@thorough_settings
@given(HISTORIES, POLICIES)
def test_each_window_is_emitted_once_from_previously_received_points(history, policy):
    max_idle_us = math.inf if policy.max_idle_ms is None else policy.max_idle_ms * 1000
    expected, received_points, pending_starts = [], [], list(range(-30, 30, SIZE_MS))
    for points, watermark_ms in iter_batches(history, policy.strict):
        while pending_starts and pending_starts[0] < policy.boundary_ms(watermark_ms):
            start_ms = pending_starts.pop(0)
            for series_id in "ABC":
                series_points = [
                    point[1:] for point in received_points if point[0] == series_id
                ]
                values = plain.members(
                    series_points, start_ms * 1000, SIZE_MS * 1000, max_idle_us
                )
                expected += (
                    [(series_id, start_ms, approx(fmean(values)))] if values else []
                )
        received_points += points
    runs = run_processor(make_resampler(policy), history)
    assert sorted(expand_runs_to_windows(runs)) == sorted(expected)


@thorough_settings
@given(HISTORIES, POLICIES)
def test_pruning_unneeded_cells_does_not_change_windows(history, policy):
    processor = make_resampler(policy)
    state = []
    runs = []
    for points, watermark_ms in iter_batches(history, policy.strict):
        cells = processor.needed(merge_cells([to_cells(points)], SIZE_MS), watermark_ms)
        boundary_us = policy.boundary_ms(watermark_ms) * 1000
        ids_before_boundary = [
            cell["id"] for cell in cells.to_pylist() if cell["latest_us"] < boundary_us
        ]
        assert len(ids_before_boundary) == len(set(ids_before_boundary))
        output, state, _ = processor.advance(state, cells, watermark_ms, now_ms=0)
        runs += output.to_pylist()
    assert sorted(expand_runs_to_windows(runs)) == sorted(
        expand_runs_to_windows(run_processor(processor, history))
    )


@thorough_settings
@given(HISTORIES)
def test_silence_is_reported_once_when_watermark_reaches_deadline(history):
    batches, watermarks = zip(*iter_batches(history, drops_late=True))
    max_values = {point[:2]: point[2] for point in sorted(sum(batches, []))}

    def is_silence_start(series_id, time_us):
        deadline_us = time_us + SILENCE_MS * 1000
        has_activity = any(
            other_id == series_id and time_us < other_us <= deadline_us
            for other_id, other_us in max_values
        )
        return not has_activity and deadline_us <= watermarks[-1] * 1000

    expected = [
        (*key, value) for key, value in max_values.items() if is_silence_start(*key)
    ]
    alerts = run_processor(
        SilenceDetector(ShardLayout(1, SILENCE_MS, drops_late=True)), history
    )
    assert sorted(tuple(alert.values()) for alert in alerts) == expected


@thorough_settings
@given(st.lists(POINTS, max_size=30), st.integers(-15, 25))
def test_partial_aggregation_keeps_late_and_on_time_points_separate(
    points, watermark_ms
):
    payloads = [
        serialize_table(merge_cells([to_cells(partition)], None))
        for partition in (points[::2], points[1::2])
    ]
    on_time = to_cells([point for point in points if point[1] > watermark_ms * 1000])
    assert collect_sorted_rows(
        merge_on_time_cells(payloads, SIZE_MS, watermark_ms)
    ) == collect_sorted_rows(merge_cells([on_time], SIZE_MS))


def test_watermark_finalizes_strict_window_at_end_and_lenient_window_at_start():
    watermarks_ms = [-1, 0, 999, 1000]
    assert [Policy().boundary_ms(ms) for ms in watermarks_ms] == [-1000, 0, 0, 1000]
    assert [Policy(strict=False).boundary_ms(ms) for ms in watermarks_ms] == [
        0,
        1000,
        1000,
        2000,
    ]


def test_idle_series_emits_only_on_wall_clock_timeout():
    policy = Policy(SIZE_MS, DELAY_MS, strict=False, wall_clock_timeout_ms=10_000)
    processor = make_resampler(policy)
    first = processor.advance(
        [], to_cells([("A", 0, 1.0), ("B", 0, 2.0)]), None, now_ms=50_000
    )
    second = processor.advance(
        first.state, to_cells([("A", 9000, 3.0)]), 4, now_ms=59_999
    )
    third = processor.advance(second.state, to_cells([]), 4, now_ms=second.wake_ms)
    assert second.wake_ms == 60_000
    assert [(run["id"], run["by_data"]) for run in second.output.to_pylist()] == [
        ("A", True)
    ]
    assert [(run["id"], run["by_data"]) for run in third.output.to_pylist()] == [
        ("B", False)
    ]


def test_shard_state_is_cleared_when_all_series_expire():
    processor = make_resampler(Policy(SIZE_MS, DELAY_MS, max_idle_ms=6))
    state = processor.advance([], to_cells([("A", 0, 1.0)]), None, now_ms=0).state
    assert processor.advance(state, to_cells([]), 8, now_ms=0).state
    assert not processor.advance(state, to_cells([]), 9, now_ms=0).state
