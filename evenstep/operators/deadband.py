"""Deadband compression: keep a reading only if it differs enough from the last one kept.

Each decision depends on the last kept value, the *anchor*, so the algorithm is sequential. A hot
series is still compressed in parallel, with exact results:

1. Summarise each slice as a mapping from any possible entry anchor to its exit anchor.
2. Chain these summaries in time order to get each slice's actual entry anchor.
3. Compress each slice starting from that anchor.

Every step streams over sorted partitions, so no series has to fit in memory. Within a batch, a
vectorised NumPy search links each point to the next one that would be kept, and pointer doubling
traverses those links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lit

from evenstep.operators.points import cast_values_to_double
from evenstep.operators.slices import Slicing

Batches = Iterator[pa.RecordBatch]


def compress(points: DataFrame, band: float) -> DataFrame:
    """Keep each series' first point and every point more than ``band`` from the last kept value."""
    if not band >= 0:
        raise ValueError(f"the band must not be negative, not {band}")
    slicing = Slicing.measure(points)
    deduped = slicing.merge_instants(cast_values_to_double(points))
    if slicing.hot_ids:
        anchors = _compute_entry_anchors(
            deduped.filter(slicing.is_hot()), slicing, band
        )
        deduped = deduped.join(anchors.hint("shuffle_hash"), slicing.group_keys, "left")
    else:
        deduped = deduped.withColumn("entry", lit(None).cast("double"))
    ordered = _in_order(deduped, slicing).select(
        "id", "time_us", "value", "opens", "entry"
    )
    return ordered.mapInArrow(
        partial(_filter_batches, band=band), "id string, time_us bigint, value double"
    )


def _compute_entry_anchors(
    points: DataFrame, slicing: Slicing, band: float
) -> DataFrame:
    """Return ``(id, slice, entry)`` for every slice except the first of each series."""
    summaries = _in_order(points, slicing).mapInArrow(
        partial(_summarise_slices, band=band),
        "id string, slice int, time_us bigint, value double, leaves double",
    )
    return (
        summaries.repartition("id")
        .sortWithinPartitions("id", "slice", "time_us")
        .mapInArrow(
            partial(_propagate_anchors, band=band), "id string, slice int, entry double"
        )
    )


def _in_order(points: DataFrame, slicing: Slicing) -> DataFrame:
    """Partition by slice, sort by time and flag each slice's first row as ``opens``.

    Consecutive duplicate values never pass the deadband filter, so they are dropped early.
    """
    prev_value = lag("value").over(
        Window.partitionBy(*slicing.group_keys).orderBy("time_us")
    )
    flags = {
        "opens": prev_value.isNull(),
        "repeats": prev_value.eqNullSafe(col("value")),
    }
    changes = points.withColumns(flags).filter(~col("repeats"))
    return changes.sortWithinPartitions(*slicing.group_keys, "time_us")


class _DeadbandScan:
    """Vectorised deadband filter over one batch, split into one segment per slice.

    ``firsts`` holds the start index of each segment. The index ``end``, one past the last row, is
    a sentinel meaning that no further point is kept in the segment.
    """

    def __init__(self, batch: pa.RecordBatch, band: float) -> None:
        self.values = batch["value"].to_numpy()
        self.end = batch.num_rows
        self._band = band
        is_start = batch["opens"].to_numpy(zero_copy_only=False)
        self.continues = not is_start[0]
        self.firsts = np.union1d(0, np.flatnonzero(is_start))
        bounds = np.append(self.firsts, self.end)
        self._stretch_ends = np.repeat(bounds[1:], np.diff(bounds))

        # Sparse table of the min and max over the 1, 2, 4, ... values starting at each index.
        self._ranges = [(np.append(self.values, math.nan),) * 2]
        while (span := 2 ** (len(self._ranges) - 1)) < np.diff(bounds).max():
            (lows, highs), padding = self._ranges[-1], np.full(span, math.nan)
            lows = np.minimum(lows, np.append(lows[span:], padding))
            self._ranges.append(
                (lows, np.maximum(highs, np.append(highs[span:], padding)))
            )
        self._next = np.append(
            self.first_kept(np.arange(self.end), self.values), self.end
        )

    def first_kept(self, starts: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the first index at or after each start whose value is outside its anchor's band.

        Every value is outside the band of a NaN anchor.
        """
        indices = starts
        for level, (lows, highs) in reversed(list(enumerate(self._ranges))):
            in_band = (
                np.maximum(highs[indices] - anchors, anchors - lows[indices])
                <= self._band
            )
            indices = indices + in_band * 2**level
        return np.where(indices < self._stretch_ends[starts], indices, self.end)

    def all_kept(self, entry_anchors: np.ndarray) -> np.ndarray:
        """Return the sorted indices of all kept points, given each segment's entry anchor."""
        indices = self.first_kept(self.firsts, entry_anchors)
        jumps = self._next
        while (targets := jumps[indices]).min() < self.end:
            indices = np.append(indices, targets[targets < self.end])
            jumps = jumps[jumps]
        return np.sort(indices[indices < self.end])

    def final_anchors(self, start: int, anchors: np.ndarray) -> np.ndarray:
        """Return the segment's exit anchor for each entry anchor, scanning from ``start``."""
        indices = self.first_kept(np.full(len(anchors), start), anchors)
        return np.where(
            indices < self.end, self.leaves[np.minimum(indices, self.end - 1)], anchors
        )

    @cached_property
    def leaves(self) -> np.ndarray:
        """The exit anchor of each point's segment, assuming that point is kept."""
        jumps = np.where(self._next < self.end, self._next, np.arange(self.end + 1))[
            :-1
        ]
        for _ in self._ranges:
            jumps = jumps[jumps]
        return self.values[jumps]


def _filter_batches(batches: Batches, band: float) -> Batches:
    anchor = math.nan
    for batch in batches:
        scan = _DeadbandScan(batch, band)
        anchors = batch["entry"].to_numpy(zero_copy_only=False)[scan.firsts]
        if scan.continues:
            anchors[0] = anchor
        indices = scan.all_kept(anchors)
        anchor = (
            scan.values[indices[-1]]
            if (indices >= scan.firsts[-1]).any()
            else anchors[-1]
        )
        yield batch.select(["id", "time_us", "value"]).take(indices)


def _summarise_slices(batches: Batches, band: float) -> Batches:
    """Yield the candidates for each slice's first kept point, with exit anchors in ``leaves``.

    Only a new running min or max can be the first point outside a band, and only while all
    earlier points still fit within a single band.
    """
    candidates = []
    anchors = np.empty(0)
    low = math.inf
    high = -math.inf
    for batch in batches:
        scan = _DeadbandScan(batch, band)
        for start, end in pairwise([*scan.firsts, scan.end]):
            if candidates and (start or not scan.continues):
                yield _with_exit_anchors(candidates, anchors)
                candidates = []
                anchors = np.empty(0)
                low = math.inf
                high = -math.inf
            values = scan.values[start:end]
            lows = np.minimum.accumulate(np.append(low, values))
            highs = np.maximum.accumulate(np.append(high, values))
            is_extreme = (values < lows[:-1]) | (values > highs[:-1])
            indices = start + np.flatnonzero(
                is_extreme & (highs - lows <= 3 * band)[:-1]
            )
            candidates.append(
                batch.select(["id", "slice", "time_us", "value"]).take(indices)
            )
            anchors = np.append(
                scan.final_anchors(start, anchors), scan.leaves[indices]
            )
            low, high = lows[-1], highs[-1]
    if candidates:
        yield _with_exit_anchors(candidates, anchors)


def _with_exit_anchors(
    candidates: list[pa.RecordBatch], anchors: np.ndarray
) -> pa.RecordBatch:
    return pa.concat_batches(candidates).append_column("leaves", pa.array(anchors))


def _propagate_anchors(batches: Batches, band: float) -> Batches:
    """Chain the slice summaries of each hot series to resolve every slice's entry anchor."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for series_id, summaries in groupby(rows, itemgetter("id")):
        anchor, entry_anchors = None, {}
        for slice_no, candidates in groupby(summaries, itemgetter("slice")):
            if anchor is not None:
                entry_anchors[slice_no] = anchor
            for candidate in candidates:
                if anchor is None or abs(candidate["value"] - anchor) > band:
                    anchor = candidate["leaves"]
                    break
        yield pa.record_batch(
            {
                "id": pa.array([series_id] * len(entry_anchors), pa.string()),
                "slice": pa.array(entry_anchors.keys(), pa.int32()),
                "entry": pa.array(entry_anchors.values(), pa.float64()),
            }
        )
