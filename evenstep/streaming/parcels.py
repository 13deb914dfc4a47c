"""Serialize rows as Arrow payloads for shuffling to a stateful operator and buffering in state.

Spark passes rows to a Python stateful processor one by one, and reads state one value at a time.
Packing many rows into each payload incurs both costs per table rather than per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessorHandle
from pyspark.sql.types import StructType

from evenstep.streaming.cells import STEP_BYTES, gathered, serialize_table, unpack

type Combine = Callable[[pa.Table], pa.Table]

BUFFER_STATE_NAME = "backlog"

_SORT_BUFFER_BYTES = 12 * 2**20
_MAX_ROWS_PER_PAYLOAD = 10_000


def combine_and_pack(df: DataFrame, keys: Sequence[str], combine: Combine) -> DataFrame:
    """Apply ``combine`` map-side, then pack the rows into payloads by the integer ``keys``.

    Rows are sorted by key in large buffers to minimize the number of payloads, then combined in
    smaller batches to limit worker memory usage.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sort_buffer in gathered(map(pa.table, batches), _SORT_BUFFER_BYTES):
            for batch in _iter_sorted_batches(sort_buffer, keys):
                yield from pack_rows(combine(batch), keys).to_batches()
        # Workers are reused across tasks, and Arrow would otherwise retain the memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        pack_partition, "".join(f"{key} bigint, " for key in keys) + "parcel binary"
    )


def pack_rows(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group by ``keys`` and serialize the other columns into row-limited ``parcel`` payloads."""
    sorted_table, offsets = _sort_and_group(table, keys)
    offsets = sorted({*offsets, *range(0, len(table), _MAX_ROWS_PER_PAYLOAD)})
    values = sorted_table.drop_columns(list(keys))
    payloads = pa.array(
        [serialize_table(values[start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )
    return (
        sorted_table.select(keys)
        .take(np.array(offsets[:-1], np.int64))
        .append_column("parcel", payloads)
    )


def unpack_rows(payloads: Iterable[bytes]) -> pa.Table:
    """Deserialize payloads into a single table."""
    return pa.concat_tables(map(unpack, payloads))


def unpack_in_batches(chunks: Iterable[pd.DataFrame]) -> Iterator[pa.Table]:
    """Deserialize a stateful processor's input payloads in batches of a few megabytes.

    Spark sizes chunks by the task's average serialized payload size. Payloads for a hot series are
    much larger, so a single chunk may contain all of its rows.
    """
    for chunk in chunks:
        yield from gathered(map(unpack, chunk["parcel"]))


def to_pandas_frames(table: pa.Table) -> list[pd.DataFrame]:
    """Convert a table to pandas DataFrames for a stateful processor to yield; none if empty."""
    return [table.to_pandas(use_threads=False)] if table.num_rows else []


class StateBuffer:
    """Buffers rows in the current key's map state, with one entry per time block.

    Each call reads and writes only the blocks it modifies.

    :param time_us: name of the timestamp column used to assign rows to blocks.
    """

    def __init__(
        self, handle: StatefulProcessorHandle, time_us: str, block_ms: int
    ) -> None:
        key_schema = StructType().add("start_ms", "long")
        value_schema = StructType().add("rows", "binary")
        self._blocks = handle.getMapState(BUFFER_STATE_NAME, key_schema, value_schema)
        self._time_us = time_us
        self._block_ms = block_ms

    def exists(self) -> bool:
        """Return whether any rows are buffered."""
        return self._blocks.exists()

    def block_starts(self, table: pa.Table) -> np.ndarray:
        """Return the start of each row's block, in milliseconds."""
        return (
            table[self._time_us].to_numpy() // (self._block_ms * 1000) * self._block_ms
        )

    def put(self, table: pa.Table, combine: Combine = lambda x: x) -> None:
        """Buffer rows, applying ``combine`` when merging into an existing block."""
        sorted_table, offsets = _sort_and_group(
            table.append_column("block", [self.block_starts(table)]), ["block"]
        )
        for start, end in pairwise(offsets):
            key = (sorted_table["block"][start].as_py(),)
            block_rows = sorted_table[start:end].drop_columns("block")
            if existing := self._blocks.getValue(key):
                block_rows = combine(
                    pa.concat_tables([unpack(existing[0]), block_rows])
                )
            self._blocks.updateValue(key, (serialize_table(block_rows),))

    def take(self, until_ms: float) -> Iterator[tuple[int, pa.Table]]:
        """Remove and yield, in time order, each block that starts at or before ``until_ms``."""
        starts = (
            [start_ms for (start_ms,) in self._blocks.keys()] if self.exists() else []
        )
        for start_ms in sorted(start_ms for start_ms in starts if start_ms <= until_ms):
            (payload,) = self._blocks.getValue((start_ms,))
            self._blocks.removeKey((start_ms,))
            yield start_ms, unpack(payload)


def _sort_and_group(table: pa.Table, keys: Sequence[str]) -> tuple[pa.Table, list[int]]:
    """Return the table stably sorted by ``keys``, and the offsets of the group boundaries."""
    sorted_table = table.sort_by([(key, "ascending") for key in keys])
    key_changed = np.any(
        [np.diff(sorted_table[key].to_numpy()) for key in keys], axis=0
    )
    return sorted_table, sorted(
        {0, *(np.flatnonzero(key_changed) + 1).tolist(), len(table)}
    )


def _iter_sorted_batches(table: pa.Table, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Iterate over the rows, stably sorted by ``keys``, in batches of about ``STEP_BYTES``."""
    contiguous = table.combine_chunks()
    order = pc.sort_indices(contiguous, [(key, "ascending") for key in keys]).to_numpy()
    return map(
        contiguous.take,
        np.array_split(order, min(len(order), contiguous.nbytes // STEP_BYTES + 1)),
    )
