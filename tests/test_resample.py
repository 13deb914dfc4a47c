"""Tests for batch resampling against hand-computed examples."""

import math
from itertools import product

import pytest
from pyspark.sql.functions import unix_millis

from evenstep import Binding, Grid, resample, schemas
from evenstep.operators.fill import (
    forward_fill,
    list_members,
    compute_time_weighted_mean,
)
from evenstep.operators.points import to_points
from evenstep.operators.requests import expand_ranges
from evenstep.plans.data import DataFolder
from tests.support import assert_results_equal, collect_sorted_rows
from tests.tables import RECENT_US, breakpoints, reading, table

# Readings keyed by epoch millisecond, for use with 3 ms windows.
WORKED_EXAMPLE = {0: 11, 1: 22, 8: 88, 9: 99, 11: 1111, 12: 1212}


def make_single_series(spark, readings):
    rows = [
        reading("A", time_ms / 1000, value, origin=0) for time_ms, value in readings
    ]
    return breakpoints(spark, rows)


def collect_by_window_start(windows_df, *columns):
    return collect_sorted_rows(
        windows_df.select(unix_millis("window_start"), *(columns or ["value"]))
    )


def test_window_value_is_mean_of_points_and_carried_value(spark, any_limits):
    windows_df = resample(
        make_single_series(spark, WORKED_EXAMPLE.items()), 3, between_ms=(0, 16)
    )
    assert dict(collect_by_window_start(windows_df)) == {
        0: 16.5,
        3: 22,
        6: 55,
        9: (88 + 99 + 1111) / 3,
        12: 1161.5,
        15: 1212,
    }


def test_list_members_returns_carried_and_in_window_points(spark):
    members_df = list_members(
        to_points(make_single_series(spark, WORKED_EXAMPLE.items())), 3
    )
    carried = collect_by_window_start(members_df.filter("carried"), "point_value")
    in_window = collect_by_window_start(members_df.filter("NOT carried"), "point_value")
    assert carried == [(3, 22), (6, 22), (9, 88), (12, 1111)]
    assert in_window == [(0, 11), (0, 22), (6, 88), (9, 99), (9, 1111), (12, 1212)]


def test_windows_align_to_grid_when_first_point_is_unaligned(spark):
    windows_df = resample(
        make_single_series(spark, [(1500, 10), (3200, 20)]), between_ms=(0, 4999)
    )
    assert collect_by_window_start(windows_df) == [
        (1000, 10),
        (2000, 10),
        (3000, 15),
        (4000, 20),
    ]


def test_leading_nulls_emits_null_windows_before_first_point(spark, any_limits):
    windows_df = resample(
        make_single_series(spark, [(301, 10)]),
        3,
        between_ms=(0, 305),
        leading_nulls=True,
    )
    null_windows = [(start, None) for start in range(0, 300, 3)]
    assert collect_by_window_start(windows_df) == [*null_windows, (300, 10), (303, 10)]


def test_mean_includes_duplicates_and_carries_max_value_on_timestamp_tie(spark):
    readings = [(900, 8), (900, 2), (900, 2), (950, None), (960, math.nan), (2000, 0)]
    assert collect_by_window_start(resample(make_single_series(spark, readings))) == [
        (0, 4),
        (1000, 8),
        (2000, 4),
    ]


def test_range_resample_matches_filtered_full_resample(spark, awkward_dir, any_limits):
    df = DataFolder(spark, awkward_dir).breakpoints()
    first_ms = RECENT_US // 1000 + 20_500
    last_ms = RECENT_US // 1000 + 300_000
    expected_df = resample(df).filter(
        unix_millis("window_start").between(first_ms, last_ms)
    )
    assert_results_equal(
        resample(df.repartition(5), between_ms=(first_ms, last_ms)), expected_df
    )


def test_last_value_is_carried_into_range_regardless_of_age(spark):
    year_ms = 365 * 86_400_000
    df = make_single_series(spark, [(-year_ms, 1), (5, 7), (4, 9), (year_ms + 1000, 3)])
    windows_df = resample(df, between_ms=(year_ms, year_ms + 2000))
    assert [value for _, value in collect_by_window_start(windows_df)] == [7, 5, 3]


def test_warns_on_outlier_timestamp(spark):
    with pytest.warns(UserWarning, match="is a clock wrong"):
        resample(make_single_series(spark, [(0, 1), (RECENT_US // 1000, 2)]))


def test_drops_rows_with_null_id_or_event_time(spark):
    rows = [(None, 1.0, 0, 0, 0), ("A", 2.0, None, 0, 0), ("A", 3.0, 0, 0, 0)]
    assert collect_by_window_start(
        resample(breakpoints(spark, rows)), "id", "value"
    ) == [(0, "A", 3)]


def test_reversed_range_returns_no_windows(spark):
    assert resample(
        make_single_series(spark, [(0, 1)]), between_ms=(5000, 2000)
    ).isEmpty()


def test_forward_fill_never_fills_backward(spark):
    rows = [
        reading(*row, origin=0) for row in [("A", 0, 1), ("B", 1.5, 2), ("A", 2, 3)]
    ]
    filled_df = forward_fill(to_points(breakpoints(spark, rows))).filter("id = 'B'")
    assert collect_by_window_start(filled_df, "carried_value", "closing_value") == [
        (0, None, None),
        (1000, None, 2),
        (2000, 2, 2),
    ]


def test_burst_does_not_bias_time_weighted_mean(spark):
    burst = [(1750 + offset_ms, 100) for offset_ms in range(50)]
    weighted_df = compute_time_weighted_mean(
        to_points(make_single_series(spark, [(500, 20), *burst]))
    )
    assert collect_by_window_start(weighted_df, "value", "covered_us") == [
        (0, 20, 500_000),
        (1000, 40, 1_000_000),
    ]


def test_expand_ranges_matches_python_range(spark, any_limits):
    cases = list(product(range(-3, 11), range(-3, 51), range(1, 11)))
    requests = table(
        "range_requests",
        [(request_id, None, *case) for request_id, case in enumerate(cases)],
    )
    expanded_df = expand_ranges(spark.createDataFrame(requests)).drop("grid_time")
    assert collect_sorted_rows(expanded_df) == [
        (request_id, *step)
        for request_id, case in enumerate(cases)
        for step in enumerate(range(*case))
    ]


@pytest.mark.parametrize("bounds", [(0, 0, 0), (1000, 500, 2000), (1000, 0, 2500)])
def test_grid_rejects_zero_size_or_unaligned_bounds(bounds):
    with pytest.raises(ValueError):
        Grid(*bounds)


def test_binding_maps_source_columns_by_name(spark):
    df = make_single_series(spark, WORKED_EXAMPLE.items())
    source_df = df.select("event_time", "data", "id").toDF(
        "eventTime", "reading.raw", "sensor"
    )
    mapped_df = Binding("sensor", "reading.raw", "eventTime").breakpoints(source_df)
    assert_results_equal(mapped_df, df.select("id", "data", "event_time"))


@pytest.mark.parametrize("names", [("id", "value", "event_time"), ("id", "data", "id")])
def test_binding_rejects_missing_column_or_wrong_type(spark, names):
    with pytest.raises(ValueError):
        Binding(*names).validate(spark.createDataFrame([], schemas.BREAKPOINTS))
