"""Approximate nearest-neighbour search over series, avoiding an all-pairs comparison.

Each resampled series is mean-centred and L2-normalised, so similarity is a dot product. A random
sample of the vectors serves as the pivots of an inverted file (IVF) index: each series is assigned
to the list of its nearest pivot and probes the lists of several nearby pivots. Dense regions get
more pivots, which keeps the lists balanced. High-dimensional vectors are matched to pivots using a
random projection, and lists are searched in blocks of bounded size.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from evenstep.analytics.spectrum import apply_per_series
from evenstep.operators.grid import Grid
from evenstep.settings import BROADCAST_BYTES, Limit
from evenstep.sources.files import WorkTables

# Maximum bytes of vectors on each side of a block comparison. A single larger vector is not split.
VECTOR_BYTES = Limit("spark.evenstep.vectorBytes", 32 * 2**20)

_SKETCH_WIDTH = 2_048
_PAIRS_AT_ONCE = 2**22
_TIE_NOISE = 1e-5


def find_nearest_series(
    points: DataFrame, grid: Grid, count: int, list_series: int = 512, probes: int = 16
) -> DataFrame:
    """Return the ``count`` nearest neighbours of each non-constant series.

    The output columns are ``(id, rank_no, neighbour_id, similarity)``. Similarities are exact, but
    neighbours in lists that are not probed are missed.

    :param list_series: average number of series per inverted list.
    :param probes: minimum number of lists to probe per series; increased for large indexes.
    """
    spark = points.sparkSession
    width = grid.window_count
    with WorkTables(spark, "similarity") as work:
        vectors = work.keep(work.store(_build_unit_vectors(points, grid)))
        num_lists = math.ceil(vectors.count() / list_series)
        probes = max(probes, 2 * math.isqrt(num_lists))
        assignments = _assign_nearest_lists(
            vectors, min(width, _SKETCH_WIDTH), num_lists, probes, work
        )
        probes_df = work.keep(
            work.store(
                _explode_probes(
                    assignments, _vector_capacity(VECTOR_BYTES.get(spark), width)
                )
            )
        )

    def search_block(members: pa.Table, seekers: pa.Table) -> pa.Table:
        return _best_members(members, seekers, width, count + 1)

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        other_blocks = explode(sequence(lit(0), f"last_{other_block_col}")).alias(
            other_block_col
        )
        blocks = df.join(vectors.hint("merge"), "id").withColumnRenamed(
            "block", block_col
        )
        replicated = blocks.select("id", "vector", "list", block_col, other_blocks)
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return replicated.toDF(*replicated.columns).groupBy(
            "list", "seeker_block", "member_block"
        )

    member_groups = group_by_block_pair(
        probes_df.filter(col("probe") == 0), "member_block", "seeker_block"
    )
    query_groups = group_by_block_pair(probes_df, "seeker_block", "member_block")
    candidates = member_groups.cogroup(query_groups).applyInArrow(
        search_block, "id string, neighbour_id string, similarity double"
    )
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "neighbour_id")
    rank_no = row_number().over(rank_window).alias("rank_no")
    return (
        candidates.filter(col("id") != col("neighbour_id"))
        .select("id", rank_no, "neighbour_id", "similarity")
        .filter(col("rank_no") <= count)
    )


def _build_unit_vectors(points: DataFrame, grid: Grid) -> DataFrame:
    """Encode each non-constant series as a float32 unit vector, left-padded with zeros to the grid.

    High-dimensional vectors also get a ``sketch``: a random-sign projection that approximately
    preserves angles.
    """
    width = grid.window_count

    def pack_unit_vector(vector: np.ndarray) -> bytes:
        return (vector / (np.linalg.norm(vector) or 1)).astype(np.float32).tobytes()

    def build_sketch(vector: np.ndarray) -> bytes | None:
        if width <= _SKETCH_WIDTH:
            return None
        signs = np.random.default_rng(0).choice((-1, 1), width)
        return pack_unit_vector(
            np.bincount(np.arange(width) % _SKETCH_WIDTH, signs * vector)
        )

    def standardise(values: np.ndarray) -> pa.Table:
        centred = []
        if np.ptp(values):
            scaled = (values - values[0]) / np.ptp(values)
            centred.append(np.pad(scaled - scaled.mean(), (width - len(values), 0)))
        columns = [
            pa.array(map(encode, centred), pa.binary())
            for encode in (pack_unit_vector, build_sketch)
        ]
        return pa.table(columns, names=["vector", "sketch"])

    return apply_per_series(points, grid, standardise, "vector binary, sketch binary")


def _vector_capacity(size: int, width: int) -> int:
    """Return the number of vectors that fit in ``size`` bytes, with a minimum of one."""
    return max(1, size // (4 * max(1, width)))


def _to_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(
        len(rows), width
    )


def _assign_nearest_lists(
    vectors: DataFrame, width: int, lists: int, probes: int, work: WorkTables
) -> DataFrame:
    """Find each series' nearest lists, in multiple passes if pivots exceed the broadcast limit."""
    sketches = vectors.select("id", coalesce("sketch", "vector").alias("vector"))
    empty_columns = {
        "lists": array().cast("array<bigint>"),
        "nearness": array().cast("array<double>"),
    }
    assignments = sketches.withColumns(empty_columns)
    pivots_per_pass = _vector_capacity(BROADCAST_BYTES.get(vectors.sparkSession), width)
    shuffled_ids = vectors.select("id").orderBy(xxhash64("id"), "id")
    for offset in range(0, lists, pivots_per_pass):
        pivot_ids = shuffled_ids.limit(min(offset + pivots_per_pass, lists)).offset(
            offset
        )
        pivots = _to_matrix(
            sketches.join(pivot_ids, "id", "left_semi").toArrow().sort_by("id"), width
        )
        previous = assignments
        assignments = work.store(
            _update_nearest_lists(assignments, pivots, offset, probes)
        )
        if offset:
            work.release(previous)
    return assignments


def _update_nearest_lists(
    assignments: DataFrame, pivots: np.ndarray, first: int, probes: int
) -> DataFrame:
    """Update each series' nearest lists with a batch of pivots numbered from ``first``.

    Noise seeded by the series id breaks ties, spreading duplicate vectors across lists.
    """
    broadcast_pivots, (num_pivots, width) = (
        assignments.sparkSession.sparkContext.broadcast(pivots),
        pivots.shape,
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _pieces(batch, num_pivots + probes):
                seeds = (
                    zlib.crc32(series_id.encode(), first)
                    for series_id in chunk["id"].to_pylist()
                )
                noise = np.array(
                    [np.random.default_rng(seed).random(num_pivots) for seed in seeds]
                )
                scores = (
                    _to_matrix(chunk, width) @ broadcast_pivots.value.T
                    + _TIE_NOISE * noise
                )
                list_ids = np.broadcast_to(first + np.arange(num_pivots), scores.shape)
                list_ids = np.hstack(
                    (np.array(chunk["lists"].to_pylist(), np.int64), list_ids)
                )
                scores = np.hstack((chunk["nearness"].to_pylist(), scores))
                top_indices = np.argsort(-scores)[:, :probes]
                merged = chunk.select(["id", "vector"])
                for name, values in (("lists", list_ids), ("nearness", scores)):
                    top_values = np.take_along_axis(values, top_indices, axis=1)
                    merged = merged.append_column(name, pa.array(list(top_values)))
                yield merged

    schema = "id string, vector binary, lists array<bigint>, nearness array<double>"
    return assignments.mapInArrow(assign_lists, schema)


def _explode_probes(assignments: DataFrame, block_size: int) -> DataFrame:
    """Assign each series a ``block`` in every list it probes. ``probe`` 0 marks its own list."""
    list_window = Window.partitionBy("list")
    row_index = row_number().over(list_window.orderBy("probe", "id")) - 1
    member_block = when(col("probe") == 0, col("block"))
    return (
        assignments.select("id", posexplode("lists").alias("probe", "list"))
        .withColumn("block", (row_index / block_size).cast("int"))
        .withColumn("last_seeker_block", F.max("block").over(list_window))
        .withColumn("last_member_block", F.max(member_block).over(list_window))
    )


def _best_members(
    members: pa.Table, seekers: pa.Table, width: int, count: int
) -> pa.Table:
    member_matrix = _to_matrix(members, width).astype(np.float64)
    count = min(count, len(members))
    top_indices = [np.empty((0, count), np.int64)]
    similarities = [np.empty((0, count))]
    for chunk in _pieces(seekers, max(len(members), width)):
        dot_products = _to_matrix(chunk, width) @ member_matrix.T
        top_indices.append(np.argsort(-dot_products)[:, :count])
        similarities.append(np.take_along_axis(dot_products, top_indices[-1], axis=1))
    return pa.table(
        {
            "id": seekers["id"].take(np.arange(len(seekers)).repeat(count)),
            "neighbour_id": members["id"].take(np.vstack(top_indices).ravel()),
            "similarity": np.vstack(similarities).ravel(),
        }
    )


def _pieces[T: (pa.Table, pa.RecordBatch)](rows: T, partners: int) -> Iterator[T]:
    chunk_size = max(1, _PAIRS_AT_ONCE // partners)
    return (
        rows.slice(offset, chunk_size) for offset in range(0, len(rows), chunk_size)
    )
