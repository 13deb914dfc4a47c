"""Test table schemas and builders. All ids, readings and labels are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

SECOND = 1_000_000

# Two minutes before midnight UTC, on the night DST starts in the test session's time zone.
RECENT_US = int(datetime(2024, 3, 9, 23, 58, tzinfo=UTC).timestamp()) * SECOND
BEFORE_1970_US = -200 * SECOND

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_READING_TYPE = pa.struct({"event_time": _TIMESTAMP_TYPE, "value": pa.float64()})
_INT_TYPE = pa.int64()

SCHEMAS = {
    "breakpoints": {
        "id": pa.string(),
        "data": pa.float32(),
        "event_time": _TIMESTAMP_TYPE,
        "ingest_time": _TIMESTAMP_TYPE,
        "batch_no": _INT_TYPE,
    },
    "ticks": {"counter": _INT_TYPE, "tick_time": _TIMESTAMP_TYPE},
    "stored_windows": {
        "id": pa.string(),
        "value": pa.float64(),
        "window_start": _TIMESTAMP_TYPE,
        "window_size": _INT_TYPE,
        "info": pa.string(),
    },
    "saved_state": {
        "id": pa.string(),
        "data_buffer": pa.list_(_READING_TYPE),
        "last_before": _READING_TYPE,
        "next_start": _INT_TYPE,
        "call_id": pa.int32(),
    },
    "range_requests": {
        "request_id": _INT_TYPE,
        "id": pa.string(),
        "start_ms": _INT_TYPE,
        "end_ms": _INT_TYPE,
        "window_size": _INT_TYPE,
    },
    "events": {
        "event_id": _INT_TYPE,
        "ts": pa.timestamp("us"),
        "user_id": _INT_TYPE,
        "event_type": pa.string(),
        "value": pa.float64(),
    },
}

IDS = ["A", "B", "a", "A ", "", "café", "café", 'it\'s, "odd" \U0001f321', "～" * 301]
NOT_FINITE = [None, math.nan, math.inf, -math.inf]


def table(name, rows):
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_folder(folder, **rows_by_table):
    """Write each table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def reading(series_id, offset_seconds, data, batch_no=0, origin=RECENT_US):
    """Build a breakpoint row timestamped ``offset_seconds`` after ``origin``."""
    time_us = origin + round(offset_seconds * SECOND)
    return (series_id, data, time_us, time_us, batch_no)


def breakpoints(spark, rows):
    return spark.createDataFrame(table("breakpoints", rows))


def points(spark, rows):
    return spark.createDataFrame(rows, "id string, time_us bigint, value double")


def generate_edge_case_tables(origin, seed=1):
    """Generate rows covering edge cases for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "breakpoints": _generate_edge_case_breakpoints(rng, origin),
        "ticks": _generate_edge_case_ticks(rng, origin),
        "stored_windows": _generate_edge_case_windows(rng, origin),
        "saved_state": _generate_edge_case_state(rng, origin),
        "range_requests": _generate_edge_case_requests(rng, origin // 1000),
        "events": _generate_edge_case_events(rng, origin),
    }


def _random_value(rng):
    finite_values = [
        rng.randrange(-40, 800) / 4,
        rng.choice([0.0, -0.0, 1.0, 120.0, 120.5]),
    ]
    return rng.choice(NOT_FINITE if rng.random() < 0.15 else finite_values)


def _generate_edge_case_breakpoints(rng, origin):
    rows = []
    for batch_no, end in ((0, 100), (2, 190), (10, 420)):
        for _ in range(260):
            series_id = "A" if rng.random() < 0.4 else rng.choice(IDS)
            step_us = rng.choice([1, 1000, SECOND, 5 * SECOND])
            time_us = (
                origin
                + rng.randrange((end - 260) * SECOND, end * SECOND) // step_us * step_us
            )
            ingest_us = origin + rng.randrange(end - 5, end) * SECOND
            rows.append((series_id, _random_value(rng), time_us, ingest_us, batch_no))
    rows += rng.sample(rows, 40)
    rows += [(series_id, 7.0, *rest) for series_id, _, *rest in rng.sample(rows, 40)]
    rows += [(*row[:4], 10) for row in rng.sample(rows, 20)]
    explicit_cases = [
        ("only nulls", -170, None, -3),
        ("only nulls", 900, math.nan, 0),
        ("B", 100.250_7, 1.0, 0),
        *(
            ("on the watermark", t, t, 2)
            for t in (40.1, 40.25, 40.250_001, 40.250_7, 40.9, 41)
        ),
        ("all late", -100, 3.0, 10),
        ("one row", 17, -2.5, 0),
        ("too new", 421.5, 130.0, 10),
        *(("stuck", t, 0.1, 0) for t in range(-150, 100, 10)),
        *(("pauses", t, t, 0) for t in (-160, -150, -139.999_999, -19.5, 100.2)),
        ("pauses", 221, 5.0, 10),
        *[("flood", 3, 9.0, 0)] * 90,
    ]
    rows += [reading(*row, origin=origin) for row in explicit_cases]
    rng.shuffle(rows)
    return rows


def _generate_edge_case_ticks(rng, origin):
    cycle_start = origin - origin % (240 * SECOND) + 240 * SECOND
    times = [
        origin + rng.randrange(400) * rng.choice([SECOND, 999_000]) for _ in range(300)
    ]
    times += [
        cycle_start + offset
        for offset in (-1000, 0, 34_999_000, 35_000_000)
        for _ in range(4)
    ]
    return list(zip([*range(-100, 100), *range(2**32 - 50, 2**32 + 66)], times))


def _format_call_label(call_no, first_us, last_us):
    first, last = (
        (datetime(1970, 1, 1) + timedelta(microseconds=time_us)).isoformat(
            " ", "milliseconds"
        )
        for time_us in (first_us, last_us)
    )
    return f"{call_no} {'data' if call_no % 2 else 'timeout'} path {first} -> {last}"


def _generate_edge_case_windows(rng, origin):
    rows = []
    for series_id in ["A", "B", "a", "", "retired"]:
        for call_no in range(30):
            first_us = origin + (4 * call_no - 300) * SECOND
            label = _format_call_label(call_no, first_us, first_us + 3_999_000)
            starts = [
                first_us + step * SECOND for step in range(4) if rng.random() < 0.9
            ]
            rows += [
                (series_id, _random_value(rng), start, 1000, label) for start in starts
            ]
    rows += rng.sample(rows, 25) + [
        (row[0], 5.0, *row[2:]) for row in rng.sample(rows, 25)
    ]
    # These labels are deliberately corrupted for the test.
    valid = _format_call_label(7, origin, origin + 999_000)
    labels = [
        None,
        "",
        valid + "\n",
        " " + valid,
        valid[:-1],
        "1234567890" + valid[1:],
        "٧" + valid[1:],
    ]
    labels += [
        _format_call_label(3, origin, origin - SECOND),
        valid[:17] + "02-30" + valid[22:],
    ]
    labels += [valid[:23] + "24" + valid[25:], valid[:29] + "60" + valid[31:]]
    for label in labels * 3:
        start = (
            origin
            - 200 * SECOND
            + rng.choice([0, 1, 500_000, 5 * SECOND, 100 * SECOND])
        )
        rows.append(
            (
                rng.choice("AB"),
                _random_value(rng),
                start,
                rng.choice([-5, 0, 5, 5000]),
                label,
            )
        )
    return rows


def _generate_edge_case_state(rng, origin):
    def random_readings(count, start_s, end_s):
        times = (
            origin + rng.randrange(start_s * 4, end_s * 4) * SECOND // 4
            for _ in range(count)
        )
        return [(time_us, _random_value(rng)) for time_us in times]

    boundary_ms = origin // 1000 - 180_000
    long_buffer = random_readings(60, -185, -120) + [None, (None, 1.0)]
    return [
        ("A", long_buffer, (origin - 181 * SECOND, 0.1), boundary_ms, 9),
        ("B", [], (origin - 9_000 * SECOND, 4.0), boundary_ms - 2_500, 3),
        ("a", random_readings(5, -180, -170), None, boundary_ms + 7_250, 0),
        (
            "",
            random_readings(5, -180, -170),
            (origin - 180 * SECOND, None),
            boundary_ms,
            1,
        ),
        ("A ", [], None, origin // 1000 + 50_300, 2),
        (
            "far ahead",
            random_readings(12, 350, 410),
            (None, 2.0),
            origin // 1000 + 380_500,
            5,
        ),
        (
            "saved only",
            random_readings(4, -180, -170),
            (origin - 200 * SECOND, -1.0),
            boundary_ms,
            4,
        ),
        ("boundary reset", random_readings(3, -180, -170), None, -(10**12), 2),
        ("nothing usable", [(origin, math.nan)], None, boundary_ms, 0),
    ]


def _generate_edge_case_requests(rng, origin_ms):
    rows = []
    for _ in range(120):
        window_ms = rng.choice([None, -1000, 0, 7, 333, 1000, 1000, 5000, 3_600_000])
        start_ms = origin_ms + rng.randrange(-200, 500) * rng.choice([1000, 997])
        end_ms = (
            start_ms
            + rng.randrange(-2, 60) * (window_ms or 1000)
            + rng.choice([0, 0, 3])
        )
        series_id = rng.choice(["A", "A", "unknown", None, *IDS])
        bounds = [rng.choice([bound] * 9 + [None]) for bound in (start_ms, end_ms)]
        rows.append((series_id, *bounds, window_ms))
    rows += [("A", -5_500, 1_000, 1000)]
    rows += [("flood", origin_ms + 3000, origin_ms + 3000, 1000)] * 20
    return [(request_id, *row) for request_id, row in enumerate(rows)]


def _generate_edge_case_events(rng, origin):
    rows = [
        (
            rng.randrange(200),
            rng.choice([origin + rng.randrange(60) * 599 * SECOND] * 12 + [None]),
            rng.choice([None, -1, 0, 7, 2**40]),
            rng.choice([None, "", "view", "View", "view "]),
            rng.choice([_random_value(rng), rng.random(), rng.random()]),
        )
        for _ in range(300)
    ]
    return (
        rows
        + rows[:20]
        + [(1, origin, 8, "huge", 1e300), (2, origin, 9, "tiny", -1e-300)]
    )
