"""Cells: partial aggregates that stateful streams shuffle and store as Arrow tables.

A cell aggregates one series' points over a short time bucket. Cells are mergeable, so the cost of a
series depends on its time range rather than its number of points.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CELLS = pa.schema(
    {
        "id": pa.string(),
        "first_us": pa.int64(),
        "latest_us": pa.int64(),
        "latest_value": pa.float64(),
        "point_count": pa.int64(),
        "total": pa.float64(),
    }
)

# Keep chunks small: each processing step holds several copies of its input in memory.
STEP_BYTES = 2 * 2**20
_STEP_ROWS = 500_000


def to_cells(points: pa.Table) -> pa.Table:
    """Convert each ``(id, time_us, value)`` point to a cell."""
    time_us = points["time_us"]
    value = points["value"]
    ones = np.ones(len(points), np.int64)
    return pa.table([points["id"], time_us, time_us, value, ones, value], schema=CELLS)


def encode_series_ids(cells: pa.Table) -> np.ndarray:
    """Dictionary-encode the series ids and return each row's integer code."""
    return cells["id"].combine_chunks().dictionary_encode().indices.to_numpy()


def merge_cells(parts: Iterable[pa.Table], cell_ms: int | None) -> pa.Table:
    """Merge into one cell per series and ``cell_ms`` bucket, grouped by series and sorted by time.

    Without ``cell_ms``, use the widest buckets that a watermark cannot split. Watermarks have
    millisecond precision, so each exact millisecond is a bucket, as is each open interval between
    consecutive milliseconds.
    """
    cells = pa.concat_tables(parts).combine_chunks()
    if not cells.num_rows:
        return cells
    series = encode_series_ids(cells)
    time_us = cells["latest_us"].to_numpy()
    bucket = (
        time_us // (cell_ms * 1000)
        if cell_ms
        else 2 * (time_us // 1000) + (time_us % 1000 > 0)
    )
    order = np.lexsort((cells["latest_value"].to_numpy(), time_us, series))
    boundaries = np.flatnonzero(
        (np.diff(series[order]) != 0) | (np.diff(bucket[order]) != 0)
    )
    group_starts = np.append(0, boundaries + 1)
    group_ends = np.append(boundaries, len(order) - 1)
    merged = cells.take(order[group_ends])
    for name, ufunc in (
        ("first_us", np.minimum),
        ("point_count", np.add),
        ("total", np.add),
    ):
        aggregated = ufunc.reduceat(cells[name].to_numpy()[order], group_starts)
        merged = merged.set_column(
            merged.schema.get_field_index(name), name, pa.array(aggregated)
        )
    return merged


def merge_on_time_cells(
    payloads: Iterable[bytes], cell_ms: int, late_until_ms: int | None
) -> pa.Table:
    """Merge serialized cells into ``cell_ms`` buckets, dropping any at or before ``late_until_ms``.

    Each chunk is pre-aggregated, so the fine-grained cells of a hot series are never all
    deserialized at once.
    """
    merged = []
    for cells in gathered(map(unpack, payloads)):
        if late_until_ms is not None:
            cells = cells.filter(cells["latest_us"].to_numpy() > late_until_ms * 1000)
        merged.append(merge_cells([cells], cell_ms))
    return (
        merged[0]
        if len(merged) == 1
        else merge_cells([CELLS.empty_table(), *merged], cell_ms)
    )


def compact_before(cells: pa.Table, boundary_ms: int) -> pa.Table:
    """Drop cells before ``boundary_ms``, except the latest per series. Expects merged cells."""
    is_before_boundary = cells["latest_us"].to_numpy() // 1000 < boundary_ms
    has_next = np.diff(encode_series_ids(cells), append=-1) == 0
    return cells.filter(~(has_next & np.roll(is_before_boundary, -1)))


def gathered(
    parts: Iterable[pa.Table], target_bytes: int = STEP_BYTES
) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into chunks, flushing at the row or byte threshold."""
    buffer, row_count, byte_count = [], 0, 0
    for part in parts:
        buffer.append(part)
        row_count += part.num_rows
        byte_count += part.nbytes
        if row_count >= _STEP_ROWS or byte_count >= target_bytes:
            yield pa.concat_tables(buffer)
            buffer, row_count, byte_count = [], 0, 0
    if row_count:
        yield pa.concat_tables(buffer)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to an LZ4-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.Table:
    """Deserialize a table produced by ``serialize_table``."""
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
