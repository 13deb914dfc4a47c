"""Processor job: stream the breakpoint table into append-only, uniformly sampled tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, timestamp_millis
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from evenstep.functions.epoch import floor_to
from evenstep.operators.resample import as_window_table
from evenstep.settings import MINUTE_MS
from evenstep.sources.commits import AppendTable
from evenstep.sources.tables import to_camel_case_columns, print_schema
from evenstep.streaming.destination import Destination
from evenstep.streaming.layout import ShardLayout, Outlook
from evenstep.streaming.resampler import Policy, resample_stream

MINUTE_ROLLUP_SCHEMA = (
    "id string, minute_start timestamp, window_count bigint, "
    "mean_value double, min_value double, max_value double"
)


@dataclass(frozen=True)
class Processor:
    """A restartable streaming job that resamples breakpoints.

    :param outlook: workload estimate used to size the state on the first start.
    :param saved_state: initial state table; ignored once a checkpoint exists.
    :param camel_case: write ``windowStart`` and ``windowSize`` for consumers that expect them.
    """

    destination: Destination
    policy: Policy = Policy()
    outlook: Outlook = Outlook()
    saved_state: DataFrame | None = None
    camel_case: bool = False

    def __post_init__(self) -> None:
        if self.policy.wall_clock_timeout_ms and not self.destination.live:
            raise ValueError(
                "a stream with wall-clock timeouts never ends, so it must be live"
            )

    def start(
        self, breakpoints: DataFrame, *extra_cols: Column | str
    ) -> StreamingQuery:
        """Append each window once. ``extra_cols`` may reference ``info`` and ``observed``."""
        layout = self._prepare(breakpoints)
        windows = resample_stream(breakpoints, self.policy, layout, self.saved_state)
        window_table = as_window_table(windows, self.policy.size_ms, *extra_cols)
        output_df = (
            to_camel_case_columns(window_table) if self.camel_case else window_table
        )
        return self.destination.append(output_df, layout.tasks)

    def start_minute_rollup(self, breakpoints: DataFrame) -> StreamingQuery:
        """Append window aggregates per series and completed minute to an ``AppendTable``.

        Windows are buffered until their minute is complete, so the rollup itself is stateless.
        """
        spark = breakpoints.sparkSession
        destination = self.destination
        table = AppendTable(
            spark, destination.table, MINUTE_ROLLUP_SCHEMA, destination.table_format
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.append(_aggregate_by_minute(batch_df), batch_id):
                # A replayed batch adds no rows, but must be evaluated to commit its state.
                batch_df.count()

        layout = self._prepare(breakpoints)
        policy = replace(self.policy, emit_every_ms=MINUTE_MS)
        windows = resample_stream(breakpoints, policy, layout, self.saved_state)
        values_df = windows.select("id", "window_ms", "value")
        return self.destination.each_batch(values_df, append_batch, layout.tasks)

    def _prepare(self, breakpoints: DataFrame) -> ShardLayout:
        print_schema("the processor's input", breakpoints)
        spark = breakpoints.sparkSession
        policy = self.policy
        layout = ShardLayout.choose(
            spark,
            self.outlook,
            cell_ms=policy.size_ms,
            delay_ms=policy.delay_ms,
            drops_late=policy.strict,
        )
        return layout.pinned(spark, self.destination.checkpoint)


def _aggregate_by_minute(windows: DataFrame) -> DataFrame:
    minute_start = timestamp_millis(floor_to(col("window_ms"), MINUTE_MS))
    return windows.groupBy("id", minute_start.alias("minute_start")).agg(
        count("*").alias("window_count"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
