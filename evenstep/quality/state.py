"""Validate a saved state table before a run resumes from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, isnotnull, isnull, unix_millis
from pyspark.sql.functions import col

from evenstep.functions.rows import stack_rows


def find_state_violations(state: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``(id, rule_name)`` for each violated state invariant.

    Resuming with a violation would lose, duplicate or corrupt windows.
    """
    start_ms = unix_millis("window_start")
    boundary = col("next_start")
    window_summary = windows.groupBy("id").agg(
        F.max(start_ms).alias("last_start_ms"),
        F.max(start_ms + col("window_size").cast("decimal(20)")).alias("last_end_ms"),
    )
    state_summary = state.groupBy("id").agg(
        F.max(boundary).alias("next_start"),
        unix_millis(F.max("last_before.event_time")).alias("carry_ms"),
        F.max("last_before.value").alias("carry_value"),
        unix_millis(F.min(array_min("data_buffer.event_time"))).alias(
            "oldest_buffered_ms"
        ),
    )
    has_emitted = boundary.isNotNull() & isnotnull("last_start_ms")
    rules = {
        "state_missing": boundary.isNull(),
        "carry_lost": has_emitted & (isnull("carry_ms") | isnull("carry_value")),
        "carry_ahead": col("carry_ms") >= boundary,
        "buffer_behind": col("oldest_buffered_ms") < boundary,
        "would_repeat": col("last_start_ms") >= boundary,
        "would_skip": col("last_end_ms") < boundary,
    }
    return (
        state_summary.join(window_summary, "id", "full")
        .select("id", stack_rows(["rule_name", "broken"], rules.items()))
        .filter("broken")
        .drop("broken")
    )
