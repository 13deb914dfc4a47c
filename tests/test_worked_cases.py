"""Small hand-computed cases that catch mistakes shared by a query and its reference SQL."""

import math

from pytest import approx

from evenstep.plans import analysis, resampling, streams, upkeep
from tests.support import collect_sorted_rows
from tests.tables import RECENT_US, SECOND, reading, write_folder

RECENT_MS = RECENT_US // 1000


def timestamp_at(seconds):
    return RECENT_US + round(seconds * SECOND)


def test_late_rows(spark, tmp_path):
    first_batch = [reading("A", 30, 1), reading("B", 100.0009, 2)]
    second_batch = [reading("A", ts, 3, batch_no=1) for ts in (20, 40, 40.0001)]
    late_df = upkeep.late_rows(
        spark, write_folder(tmp_path, breakpoints=first_batch + second_batch)
    )
    assert collect_sorted_rows(late_df) == [
        ("A", 3, timestamp_at(20), 1, timestamp_at(40), 20 * SECOND, True),
        ("A", 3, timestamp_at(40), 1, timestamp_at(40), 0, False),
    ]


def test_resample_requests_and_as_of_lookups(spark, tmp_path):
    rows = [reading("A", 2, 10), reading("A", 2, 20), reading("A", 6.5, 50)]
    requests = [
        (1, "A", RECENT_MS - 1, RECENT_MS + 8_000, 2_000),
        (2, "A", RECENT_MS + 6_500, RECENT_MS + 6_500, 500),
        (3, "A", RECENT_MS + 6_499, RECENT_MS, 1_000),
    ]
    data_dir = write_folder(tmp_path, breakpoints=rows, range_requests=requests)
    windows_df = resampling.resample_requests(spark, data_dir)
    assert collect_sorted_rows(
        windows_df.select("request_id", "window_start", "value")
    ) == [
        (1, timestamp_at(2), 15),
        (1, timestamp_at(4), 20),
        (1, timestamp_at(6), 35),
        (1, timestamp_at(8), 50),
        (2, timestamp_at(6.5), 35),
    ]
    as_of_df = resampling.value_as_of(spark, data_dir).select(
        "request_id", "point_time", "value"
    )
    assert collect_sorted_rows(as_of_df) == [
        (1, None, None),
        (2, timestamp_at(6.5), 50),
        (3, timestamp_at(2), 20),
    ]


def test_warm_start_resumes_from_saved_state(spark, tmp_path):
    saved_state = [
        (
            "A",
            [(timestamp_at(1.5), 8.0), (timestamp_at(1.6), math.nan)],
            (timestamp_at(-9), 2.0),
            RECENT_MS + 300,
            4,
        )
    ]
    rows = [reading("A", 2.5, 4), reading("B", 64, 1)]
    data_dir = write_folder(tmp_path, breakpoints=rows, saved_state=saved_state)
    windows_df = streams.stream_warm_start(spark, data_dir).select(
        "id", "window_start", "value"
    )
    assert collect_sorted_rows(windows_df) == [
        ("A", timestamp_at(n), value) for n, value in enumerate([2, 5, 6, 4])
    ]


def test_window_size_tuning(spark, tmp_path):
    rows = [reading("A", 0, 0), reading("A", 0.5, 6), reading("A", 7, 12)]
    tuning_df = upkeep.window_size_tuning(
        spark, write_folder(tmp_path, breakpoints=rows)
    )
    assert collect_sorted_rows(tuning_df) == [
        (100, 71, 68, approx(2), 3),
        (1_000, 8, 6, approx(3), 3),
        (5_000, 2, 0, approx(3), 3),
        (20_000, 1, 0, approx(4), 6),
        (60_000, 1, 0, approx(4), 6),
    ]


def test_detects_seasonal_anomaly(spark, tmp_path):
    rows = [
        reading("A", 0, 0),
        reading("A", 5.1, 30),
        reading("A", 5.2, 0),
        reading("A", 39, 0),
    ]
    anomalies_df = analysis.seasonal_anomalies(
        spark, write_folder(tmp_path, breakpoints=rows)
    )
    # The seasonal slot's mean is 1, so the 40 per-second residuals are one 9, nine -1s and thirty 0s.
    assert collect_sorted_rows(anomalies_df) == [
        ("A", timestamp_at(5), 10, approx(1), approx(9 / math.sqrt(90 / 40)))
    ]
