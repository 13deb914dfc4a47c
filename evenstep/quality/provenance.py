"""Format and audit the ``info`` label that traces a window to the call that emitted it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    lit,
    split,
    substring_index,
    unix_millis,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import quotient, format_utc

# Example label: "7 data path 2025-03-14 23:43:05.000 -> 2025-03-14 23:43:08.999".
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}"
_LABEL_PATTERN = (
    rf"\A\d{{1,9}} (data|timeout) path {_TIMESTAMP_PATTERN} -> {_TIMESTAMP_PATTERN}\z"
)


def format_call_label(
    call_no: Column, triggered_by_data: Column, first_ms: Column, last_ms: Column
) -> Column:
    """Build a call's label from its number, cause (new data or timeout) and time span."""
    cause = when(triggered_by_data, "data path").otherwise("timeout path")
    span = format_utc(first_ms), lit("->"), format_utc(last_ms)
    return concat_ws(" ", call_no.cast("string"), cause, *span)


def audit_calls(windows: DataFrame) -> DataFrame:
    """Check that each call emitted the number of windows its label implies, without duplicates."""
    size = col("window_size")
    row_count = col("row_count")
    calls = windows.groupBy("id", size, coalesce("info", lit("")).alias("info")).agg(
        count("*").alias("row_count"),
        count_distinct("window_start").alias("distinct_starts"),
    )
    span_ms = unix_millis("span_end") - unix_millis("span_start")
    expected = (
        when(size <= 0, None)
        .when(span_ms < 0, 0)
        .otherwise(quotient(span_ms, size) + 1)
    )
    return _with_parsed_label(calls).select(
        "id",
        size,
        "info",
        "call_no",
        "cause",
        "span_start",
        "span_end",
        expected.alias("expected_windows"),
        row_count,
        "distinct_starts",
        (row_count.eqNullSafe(expected) & (row_count == col("distinct_starts"))).alias(
            "complete"
        ),
    )


def _with_parsed_label(calls: DataFrame) -> DataFrame:
    """Parse ``info`` into columns, all null if the label is malformed or has invalid timestamps."""
    parts = col("parts")

    def parse_utc(text: Column) -> Column:
        return concat(text, lit("Z")).try_cast("timestamp_ltz")

    split_label = when(col("info").rlike(_LABEL_PATTERN), split("info", " path | -> "))
    parsed = calls.withColumn("parts", split_label).withColumns(
        {"span_start": parse_utc(parts[1]), "span_end": parse_utc(parts[2])}
    )
    fields = {
        "call_no": substring_index(parts[0], " ", 1).cast("int"),
        "cause": substring_index(parts[0], " ", -1),
        "span_start": col("span_start"),
        "span_end": col("span_end"),
    }
    is_valid = isnotnull("span_start") & isnotnull("span_end")
    return parsed.withColumns(
        {name: when(is_valid, field) for name, field in fields.items()}
    )
