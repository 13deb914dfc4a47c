"""Shard layout of a stateful stream. Like the state partition count, it is fixed per checkpoint."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming.stateful_processor import TimerValues

from evenstep.operators.points import to_points, cast_values_to_double
from evenstep.session import parallelism
from evenstep.settings import SHARD_CELLS, SHARD_ROWS, SHARD_SERIES
from evenstep.sources.files import FileSystem

_SHARDS_PER_TASK = 4
_CELLS_PER_SHARD = 1_000_000
_MAX_LISTED_SERIES = 1_000


@dataclass(frozen=True)
class Outlook:
    """Workload estimates used to size a new stream. Approximate values are sufficient.

    :param series: expected number of series; if None, state is distributed across all cores.
    :param batch_rows: maximum rows per micro-batch; if None, the batch size is unbounded.
    :param earliest_ms: lower bound on event times; only needed if they go back to 1970.
    :param hot_share: fraction of rows that belong to the largest series.
    :param largest: IDs and row fractions of the largest series; if None, any series may be hot.
    """

    series: int | None = None
    batch_rows: int | None = None
    earliest_ms: int | None = None
    hot_share: float = 1.0
    largest: tuple[tuple[str, float], ...] | None = None

    @classmethod
    def of(cls, breakpoints: DataFrame, batch_rows: int | None = None) -> Outlook:
        """Estimate the workload of streaming this table in batches of at most ``batch_rows``."""
        series_count, earliest_ms, row_count, top_series = breakpoints.agg(
            approx_count_distinct("id"),
            unix_millis(F.min("event_time")),
            F.count("*"),
            call_function("approx_top_k", col("id"), lit(_MAX_LISTED_SERIES)),
        ).first()
        largest = tuple(
            (series_id, count / row_count) for series_id, count in top_series or ()
        )
        return cls(
            series_count,
            batch_rows,
            earliest_ms,
            largest[0][1] if largest else 0.0,
            largest,
        )

    def series_above(self, row_threshold: int) -> list[str] | None:
        """Return the IDs of series exceeding ``row_threshold`` per batch, or None if unknown."""
        if self.largest is None or self.batch_rows is None:
            return None
        hot_ids = [
            series_id
            for series_id, share in self.largest
            if share * self.batch_rows > row_threshold
        ]
        return hot_ids if len(hot_ids) < _MAX_LISTED_SERIES else None


@dataclass(frozen=True)
class ShardLayout:
    """Defines how points are mapped to state keys.

    :param shards: number of state keys.
    :param cell_ms: duration of a cell in the state.
    :param drops_late: whether points at or before the watermark are excluded from the state.
    :param salts: number of salt values used to split a hot shard's input for filtering.
    :param clock_shift_ms: offset added to event times for watermarking, because Spark's watermark
        cannot be earlier than 1970.
    :param shard_cells: number of new cells a shard holds before spilling to its state buffer.
    :param hot_ids: IDs of series too large for one task; if None, any series may be hot.
    """

    shards: int
    cell_ms: int
    drops_late: bool
    salts: int = 1
    clock_shift_ms: int = 0
    shard_cells: int = SHARD_CELLS.default
    hot_ids: list[str] | None = None

    @classmethod
    def choose(
        cls,
        spark: SparkSession,
        outlook: Outlook,
        *,
        cell_ms: int,
        delay_ms: int,
        drops_late: bool,
    ) -> ShardLayout:
        """Choose a layout for a new stream from its workload estimates and the session config."""
        shards = salts = _SHARDS_PER_TASK * parallelism(spark)
        if outlook.series is not None:
            shards = outlook.series // SHARD_SERIES.get(spark) + 1
        if outlook.batch_rows is not None:
            shards = max(shards, outlook.batch_rows // _CELLS_PER_SHARD)
            salts = (
                int(outlook.batch_rows * outlook.hot_share) // SHARD_ROWS.get(spark) + 1
            )
        shift_ms = (
            0
            if outlook.earliest_ms is None
            else max(0, delay_ms + 1 - outlook.earliest_ms)
        )
        salts = salts if drops_late else 1
        hot_ids = outlook.series_above(SHARD_ROWS.get(spark))
        return cls(
            shards,
            cell_ms,
            drops_late,
            salts,
            shift_ms,
            SHARD_CELLS.get(spark),
            hot_ids,
        )

    def pinned(self, spark: SparkSession, checkpoint: str) -> ShardLayout:
        """Return the layout saved in ``checkpoint``, saving this one first if there is none.

        Restarts reuse the original layout, because a different shard count would route series away
        from their state. Raises ``ValueError`` if the saved layout's state is incompatible.
        """
        fs = FileSystem(spark, checkpoint)
        layout_path = f"{checkpoint}/evenstep-layout.json"
        if not fs.exists(layout_path):
            temp_path = f"{layout_path}.{uuid.uuid4().hex}"
            fs.write_text(temp_path, json.dumps(asdict(self)))
            fs.rename(temp_path, layout_path)
        saved = ShardLayout(**json.loads(fs.read_text(layout_path)))
        if (saved.cell_ms, saved.drops_late) != (self.cell_ms, self.drops_late):
            raise ValueError(
                f"{checkpoint} was made for {saved}, which does not suit {self}"
            )
        return saved

    @property
    def tasks(self) -> int:
        """The maximum number of state partitions the stream can use."""
        return max(self.salts, self.shards)

    def shard(self) -> Column:
        """Return a ``shard`` column computed by hashing the series ID."""
        return pmod(xxhash64("id"), self.shards).alias("shard")

    def watermarked(self, breakpoints: DataFrame, delay_ms: int) -> DataFrame:
        """Convert a stream to points, apply a watermark and add the ``shard`` column.

        The watermark column is dropped here so that Spark tracks the watermark without filtering
        late rows. Its built-in filter lags by one batch and would behave differently on restart.
        """
        shifted_time = timestamp_micros(
            unix_micros("event_time") + self.clock_shift_ms * 1000
        )
        return (
            cast_values_to_double(to_points(breakpoints, shifted_time.alias("clock")))
            .withWatermark("clock", f"{delay_ms} milliseconds")
            .select(self.shard(), "id", "time_us", "value")
        )

    def watermark_ms(self, timer_values: TimerValues) -> int | None:
        """Return the watermark in event time, or None if unset (which Spark reports as zero)."""
        shifted_ms = timer_values.getCurrentWatermarkInMs()
        return shifted_ms - self.clock_shift_ms if shifted_ms > 0 else None
