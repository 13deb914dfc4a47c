"""Skew-resistant ordered scans over series of any size.

A window function partitioned by ``id`` sorts a hot series in a single task. This module splits
such a series into time *slices* instead. Each slice is scanned by its own task and combined with
the other slices' aggregates, which come from a summary of one row per slice. The result is
identical to a single pass, regardless of the slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    count,
    desc,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import quotient
from evenstep.operators.joins import FIELD_BYTES, measure_skew
from evenstep.session import get_partition_count
from evenstep.settings import BROADCAST_BYTES, SLICE_ROWS

Aggregator = Callable[[Column], Column]

# Deduplicate points with the same timestamp by keeping the maximum value.
MAX_VALUE_AGG: Mapping[str, Aggregator] = {"value": F.max}

_FIELDS_PER_SUMMARY = 16


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of ``value`` over all preceding rows or all following rows.

    :param combine: merges two partial aggregates, either of which may be null.
    :param rising: the value increases monotonically in sort order, so the adjacent row suffices.
    """

    value: Column
    fold: Aggregator
    combine: Callable[[Column, Column], Column]
    backward: bool = False
    rising: bool = False

    def over(self, group_keys: Sequence[str], order: Sequence[str]) -> Column:
        """Build the per-group window expression. With one order column, the frame excludes ties."""
        window_spec = Window.partitionBy(*group_keys)
        if self.rising:
            return (lead if self.backward else lag)(self.value).over(
                window_spec.orderBy(*order)
            )
        ordered_spec = window_spec.orderBy(*map(desc if self.backward else asc, order))
        frame = (
            ordered_spec.rangeBetween if len(order) == 1 else ordered_spec.rowsBetween
        )
        return self.fold(self.value).over(frame(Window.unboundedPreceding, -1))


def previous(value: Column) -> RunningAggregate:
    """Return the previous row's value of a monotonically increasing expression, such as a point."""
    return RunningAggregate(value, F.max, greatest, rising=True)


def lead_monotonic(value: Column) -> RunningAggregate:
    """Return the next row's value of a monotonically increasing expression."""
    return RunningAggregate(value, F.min, least, backward=True, rising=True)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over all preceding rows, which is null for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum non-null value over all preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum non-null value over all following rows."""
    return RunningAggregate(value, F.min, least, backward=True)


@dataclass(frozen=True)
class Slicing:
    """The hot series to split and the ``time_us`` boundaries to split them at.

    The boundaries are time quantiles of the whole table, so a slice holds at most an even share of
    the table, and at most ``PARTITION_ROWS``, even if one series sends all the rows in one burst.

    :param keys: the columns that identify a series.
    :param row_count: the table's approximate row count, which determines the number of tasks.
    """

    hot_ids: tuple[str, ...] = ()
    cuts_us: tuple[int, ...] = ()
    keys: tuple[str, ...] = ("id",)
    row_count: int = 0

    @classmethod
    def measure(cls, df: DataFrame, *extra_keys: str) -> Slicing:
        """Find hot series and boundaries using fixed-size sketches of ``id`` and ``time_us``."""

        def build_quantile_aggs(num_slices: int) -> list[Column]:
            quantiles = [i / num_slices for i in range(1, num_slices)]
            return [
                percentile_approx("time_us", quantiles, 4 * num_slices).alias("cuts_us")
            ]

        hot_ids, stats, row_count = measure_skew(
            df.select("id", "time_us"), col("id"), build_quantile_aggs
        )
        return cls(
            tuple(hot_ids),
            tuple(stats.cuts_us) if hot_ids else (),
            ("id", *extra_keys),
            row_count,
        )

    @property
    def has_flood(self) -> bool:
        """Whether a single timestamp, which cannot be split, has too many rows for one slice."""
        return len(set(self.cuts_us)) < len(self.cuts_us)

    @property
    def group_keys(self) -> list[str]:
        """The columns that identify one slice of one series."""
        return [*self.keys, "slice"] if self.hot_ids else [*self.keys]

    def is_hot(self) -> Column:
        """Return a predicate that matches the rows of hot series."""
        return col("id").isin(*self.hot_ids)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``slice`` index that is non-decreasing over time within each series."""
        if not self.hot_ids:
            return df.withColumn("slice", lit(0))
        splits = [-math.inf, *sorted(set(map(float, self.cuts_us))), math.inf]
        binned = Bucketizer(
            splits=splits, inputCol="time_us", outputCol="slice"
        ).transform(df)
        slice_index = when(self.is_hot(), col("slice").cast("int")).otherwise(0)
        return binned.withColumn("slice", slice_index)

    def spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition by series and slice, keeping partition size bounded as the table grows.

        AQE would size partitions by compressed bytes, far less than the memory needed to sort them.
        """
        # Hash partitioning distributes large slices unevenly, so a partition must fit several.
        headroom_factor = 2 if self.hot_ids else 1
        num_partitions = get_partition_count(
            sliced.sparkSession, headroom_factor * self.row_count
        )
        return sliced.repartition(num_partitions, *self.group_keys)

    def merge_instants(
        self, df: DataFrame, aggregators: Mapping[str, Aggregator] = MAX_VALUE_AGG
    ) -> DataFrame:
        """Deduplicate by series and timestamp with ``aggregators``, adding ``slice`` and ``copies``.

        Duplicates are usually rare, so this reuses the shuffle that the ordered scan needs anyway.
        A separate pre-aggregation only pays off for a heavily skewed timestamp (``has_flood``).
        """
        sliced = self.assign(df)
        if not self.has_flood:
            sliced = self.spread(sliced)
        aggs = (agg_fn(col(name)).alias(name) for name, agg_fn in aggregators.items())
        grouped = sliced.groupBy(*self.keys, "slice", "time_us")
        merged = grouped.agg(count("*").alias("copies"), *aggs)
        return self.spread(merged) if self.has_flood else merged

    def scan(
        self,
        df: DataFrame,
        columns: Mapping[str, RunningAggregate],
        *,
        ties: Sequence[str] = (),
        arranged: DataFrame | None = None,
    ) -> DataFrame:
        """Add running aggregates to each series, ordered by ``time_us`` and then by ``ties``.

        :param arranged: a pre-sliced form of ``df`` to scan instead, e.g. from ``merge_instants``.
            It must yield the same per-slice aggregates, since the summaries come from ``df``.
        """
        sliced = self.assign(df)
        order = ["time_us", *ties]
        scan_input = self.spread(sliced) if arranged is None else arranged
        if not self.hot_ids:
            return _scan_within_groups(scan_input, self.keys, order, columns)
        summaries = _aggregate_other_slices(
            sliced.filter(self.is_hot()), self.keys, columns
        )
        join_hint = "broadcast" if self._summaries_are_small(df) else "shuffle_hash"
        return _scan_across_slices(
            scan_input, summaries.hint(join_hint), self.keys, order, columns
        )

    def _summaries_are_small(self, df: DataFrame) -> bool:
        row_sizes = (
            len(key.encode()) + _FIELDS_PER_SUMMARY * FIELD_BYTES
            for key in self.hot_ids
        )
        max_bytes = (len(self.cuts_us) + 1) * sum(row_sizes)
        return self.keys == ("id",) and max_bytes <= BROADCAST_BYTES.get(
            df.sparkSession
        )


def scan_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates to rows whose existing ``slice`` is non-decreasing in ``order``."""
    # The join infers these filters for the summaries. Applying them to both sides keeps the two
    # subplans identical, so Spark can reuse any upstream shuffle exchange.
    for key in (*keys, "slice"):
        sliced = sliced.filter(isnotnull(key))
    summaries = _aggregate_other_slices(sliced, keys, columns).hint("shuffle_hash")
    return _scan_across_slices(sliced, summaries, keys, order, columns)


def scan_table(
    df: DataFrame, index_col: str, columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add running aggregates ordered by the unique integer ``index_col``, without a global sort."""
    sliced = df.withColumn(
        "slice", quotient(col(index_col), SLICE_ROWS.get(df.sparkSession))
    )
    return scan_slices(sliced, [], [index_col], columns).drop("slice")


def _scan_within_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    return df.withColumns(
        {name: agg.over(group_keys, order) for name, agg in columns.items()}
    )


def _aggregate_other_slices(
    sliced: DataFrame, keys: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each slice, aggregate the preceding or following slices into ``<name>_outside``."""
    slice_aggs = (agg.fold(agg.value).alias(name) for name, agg in columns.items())
    cross_slice_aggs = {
        f"{name}_outside": replace(agg, value=col(name))
        for name, agg in columns.items()
    }
    summaries = sliced.groupBy(*keys, "slice").agg(*slice_aggs)
    return _scan_within_groups(summaries, keys, ["slice"], cross_slice_aggs).drop(
        *columns
    )


def _scan_across_slices(
    sliced: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    group_keys = [*keys, "slice"]
    combined_cols = {
        name: agg.combine(col(name), col(f"{name}_outside"))
        for name, agg in columns.items()
    }
    # The rows are already partitioned by the join key, so only the summaries need an exchange.
    joined = _scan_within_groups(sliced, group_keys, order, columns).join(
        summaries, group_keys, "left"
    )
    return joined.withColumns(combined_cols).select(*sliced.columns, *columns)
