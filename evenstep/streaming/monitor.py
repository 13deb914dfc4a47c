"""Run data quality checks continuously as rows are appended to a window table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnan,
    isnull,
    lit,
    timestamp_millis,
    unix_micros,
    unix_millis,
)
from pyspark.sql.functions import col
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import StructType

from evenstep.functions.epoch import floor_to
from evenstep.settings import MINUTE_MS
from evenstep.sources.commits import MergeOnReadTable
from evenstep.streaming.cells import serialize_table, unpack
from evenstep.streaming.destination import Destination
from evenstep.streaming.layout import ShardLayout, Outlook
from evenstep.streaming.parcels import unpack_rows, combine_and_pack

_ROW_COUNT_COLUMNS = ["row_count", "null_count", "nan_count"]
_COUNT_COLUMNS = [*_ROW_COUNT_COLUMNS, "duplicate_windows"]
_REPORT_SCHEMA = ", ".join(f"{name} bigint" for name in ("minute_ms", *_COUNT_COLUMNS))


class QualityMonitor:
    """Maintains per-minute data quality results for a window table.

    Late rows are never dropped, so the state retains every window, with one entry per minute and
    shard. Each batch loads only the entries it has rows for and writes only the count deltas to
    the report.
    """

    def __init__(self, spark: SparkSession, destination: Destination) -> None:
        self._destination = destination
        self._counts = MergeOnReadTable(
            spark,
            destination.table,
            _REPORT_SCHEMA,
            _aggregate_by_minute,
            destination.table_format,
        )

    def start(self, windows: DataFrame, outlook: Outlook = Outlook()) -> StreamingQuery:
        """Start monitoring a stream of windows. Rows with a null ``window_start`` are ignored."""
        spark = windows.sparkSession
        proposed_layout = ShardLayout.choose(
            spark, outlook, cell_ms=MINUTE_MS, delay_ms=0, drops_late=False
        )
        layout = proposed_layout.pinned(spark, self._destination.checkpoint)
        flagged_df = windows.dropna(subset="window_start").select(
            floor_to(unix_millis("window_start"), MINUTE_MS).alias("minute_ms"),
            layout.shard(),
            "id",
            unix_micros("window_start").alias("start_us"),
            lit(True).alias("row_count"),
            isnull("value").alias("null_count"),
            isnan("value").alias("nan_count"),
        )
        keys = ["minute_ms", "shard"]
        grouped = combine_and_pack(flagged_df, keys, _aggregate_by_window).groupBy(
            *keys
        )
        deltas = grouped.transformWithStateInPandas(
            _WindowCountProcessor(), _REPORT_SCHEMA, "Append", "None"
        )
        return self._destination.each_batch(deltas, self._add, layout.tasks)

    def report(self) -> DataFrame:
        """Return the current counts and pass/fail status for each minute."""
        violations = col("null_count") + col("nan_count") + col("duplicate_windows")
        minute_start = timestamp_millis("minute_ms").alias("minute_start")
        return self._counts.read().select(
            minute_start, *_COUNT_COLUMNS, (violations == 0).alias("passed")
        )

    def _add(self, deltas: DataFrame, batch_id: int) -> None:
        if not self._counts.add(deltas, batch_id):
            # A replayed batch writes nothing, but must still be evaluated to commit its state.
            deltas.count()


class _WindowCountProcessor(StatefulProcessor):
    """Counts rows per window for one minute and shard, and emits the deltas to its totals."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._windows = handle.getValueState(
            "windows", StructType().add("rows", "binary")
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        state = [unpack(payload) for payload in self._windows.get() or ()]
        previous_totals = sum(map(_compute_totals, state))
        for chunk in rows:
            state = [
                _aggregate_by_window(
                    pa.concat_tables([*state, unpack_rows(chunk["parcel"])])
                )
            ]
        self._windows.update((serialize_table(state[0]),))
        deltas = _compute_totals(state[0]) - previous_totals
        yield pd.DataFrame([[key[0], *deltas]], columns=["minute_ms", *_COUNT_COLUMNS])


def _aggregate_by_window(rows: pa.Table) -> pa.Table:
    keys = [name for name in rows.column_names if name not in _ROW_COUNT_COLUMNS]
    sums = rows.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in _ROW_COUNT_COLUMNS]
    )
    return pa.table(sums.columns, names=[*keys, *_ROW_COUNT_COLUMNS])


def _compute_totals(windows: pa.Table) -> np.ndarray:
    counts = np.array(
        [windows[name].to_numpy() for name in _ROW_COUNT_COLUMNS], np.int64
    )
    return np.append(counts.sum(axis=1), (counts[0] > 1).sum())


def _aggregate_by_minute(rows: DataFrame) -> DataFrame:
    return rows.groupBy("minute_ms").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
