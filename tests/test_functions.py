"""Test column functions against equivalent Python calculations."""

import math
from datetime import UTC, date, datetime
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, unix_millis
from pyspark.sql.functions import col

from evenstep.functions import epoch, values
from evenstep.functions.ordering import PointOrder, float_rank
from tests.support import collect_sorted_rows


def evaluate(spark, rows, schema, column):
    """Evaluate ``column`` for each row and return the results in input order."""
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_integer_rounding_matches_python_floor_division(spark):
    cases = list(
        product([-(2**60) - 1, -18, -10, -1, 0, 10, 17, 18, 2**60 + 1], [1, 9, 10, 11])
    )
    n, step = col("n"), col("step")
    results = array(
        epoch.floor_to(n, step), epoch.ceil_to(n, step), epoch.floor_div(n, step)
    )
    assert evaluate(spark, cases, "n bigint, step bigint", results) == [
        [n // step * step, -(-n // step) * step, n // step] for n, step in cases
    ]


def test_window_includes_start_and_excludes_end(spark):
    expected = {-1_000_001: -2000, -1: -1000, 0: 0, 999_999: 0, 1_000_000: 1000}
    actual = evaluate(
        spark, zip(expected), "t bigint", epoch.window_start_millis("t", 1000)
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize(
    "text",
    # The last two fall in the session time zone's DST gap and overlap, respectively.
    ["1969-12-31 23:59:59.999", "2024-03-10 02:30:00.000", "2024-11-03 01:30:00.007"],
)
def test_utc_conversions_ignore_session_time_zone(spark, text):
    instant = epoch.ntz_to_utc(lit(text).cast("timestamp_ntz"))
    millis = unix_millis(instant)
    actual = (
        spark.range(1)
        .select(millis, epoch.format_utc(millis), epoch.utc_date(instant))
        .first()
    )
    expected_ms = round(
        datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000
    )
    assert tuple(actual) == (expected_ms, text, date.fromisoformat(text[:10]))


@pytest.mark.parametrize("data_type", ["float", "double"])
def test_is_finite_rejects_nan_and_infinity_and_propagates_null(spark, data_type):
    numbers = [0.0, -3e38, math.nan, math.inf, -math.inf, None]
    actual = evaluate(spark, zip(numbers), f"x {data_type}", values.is_finite("x"))
    assert actual == [True, True, False, False, False, None]


def test_outage_covers_first_35_seconds_of_cycle(spark):
    expected = {
        -240_000_000: True,
        -1: False,
        0: True,
        34_999_999: True,
        35_000_000: False,
    }
    actual = evaluate(spark, zip(expected), "t bigint", values.in_outage("t"))
    assert actual == list(expected.values())


def test_mean_counts_carried_value_as_extra_point(spark):
    windows = [(6.0, 2, 9.0), (6.0, 2, None), (None, None, 9.0), (None, None, None)]
    mean = values.mean_with_carry(col("total"), col("n"), col("carry"))
    assert evaluate(spark, windows, "total double, n bigint, carry double", mean) == [
        5,
        3,
        9,
        None,
    ]


def test_float_rank_distinguishes_adjacent_floats_at_every_magnitude(spark):
    # The relative gap between adjacent floats is smallest just below a power of two.
    bits_near_powers = (np.arange(256)[:, None] << 23) + np.arange(-200, 200)
    bits = bits_near_powers[(bits_near_powers > 0) & (bits_near_powers < 255 << 23)]
    positive = bits.astype(np.int32).view(np.float32)
    floats = pa.table(
        {"x": np.concatenate([-positive, np.zeros(1, np.float32), positive])}
    )
    ranked_df = spark.createDataFrame(floats).select("x", float_rank(col("x")))
    ranks = np.array([rank for _, rank in collect_sorted_rows(ranked_df)])
    assert np.diff(ranks).min() >= 1
    assert np.abs(ranks).max() < 2**33


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("key", [PointOrder.by_time, PointOrder.by_value])
def test_packed_sort_keys_match_struct_ordering(spark, key, descending):
    max_window_ms = 536_870
    times = [-max_window_ms * 1000, -max_window_ms * 1000 + 1, -2, -1]
    readings = [-3.4e38, -1.0, -1e-45, 0.0, 1.0, 1.000_000_1, 3.4e38]
    float_df = spark.createDataFrame(
        product(times, readings), "time_us bigint, value float"
    )
    double_df = float_df.withColumn("value", col("value").cast("double"))
    packed_key, struct_key = (
        key(PointOrder(df, max_window_ms), descending) for df in (float_df, double_df)
    )
    assert float_df.select(packed_key).dtypes[0][1] == "bigint"
    assert (
        float_df.orderBy(packed_key).collect()
        == double_df.orderBy(struct_key).collect()
    )
