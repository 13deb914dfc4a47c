"""Exchange clustering: move each word to the class that maximizes the class-bigram likelihood.

The objective is from Brown et al., "Class-Based n-gram Models of Natural Language" (1992).
As in the distributed algorithm of Uszkoreit and Brants (2008), tasks evaluate a subset of the words
in parallel against the previous step's classes, and the class counts are then recomputed.

Words are partitioned into *shards*, and class assignments are stored as one row per shard. The
bigrams from one shard to another form a *tile*, which each step joins with both shards' classes. No
process needs the classes of all words, or all neighbours of a single word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, min_by, struct
from pyspark.sql.functions import col

from evenstep.llm.arrays import run_offsets
from evenstep.llm.tables import group_count
from evenstep.operators.joins import join_stored
from evenstep.settings import Limit
from evenstep.sources.files import WorkTables

# Number of words that one task evaluates for reassignment at a time.
SHARD_WORDS = Limit("spark.evenstep.llm.shardWords", 32_768)

TILES_SCHEMA = (
    "left int, right int, size int, lefts binary, rights binary, counts binary"
)

# Simultaneous moves can cancel each other's gains, so each vocabulary sweep takes several steps.
_STEPS_PER_SWEEP = 3

_WORDS_PER_BATCH = 2_048
_SHARDS_PER_FILE = 128
_CLASSES_SCHEMA = "shard bigint, classes binary"


def shard_count(spark: SparkSession, n_words: int) -> int:
    """Return the shard count for ``n_words``, rounded up to divide evenly among a sweep's steps."""
    n_shards = group_count(spark, n_words, SHARD_WORDS.get(spark))
    return _STEPS_PER_SWEEP * math.ceil(n_shards / _STEPS_PER_SWEEP)


@dataclass(frozen=True)
class Shards:
    """A layout of ``count`` shards with ``width`` slots each. A word id is ``slot * count + shard``."""

    count: int
    width: int

    def __post_init__(self) -> None:
        if self.count * self.width >= 2**32:
            raise ValueError(f"the words' numbers must fit in 32 bits: {self}")

    def pair_keys(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Encode each pair of word ids as a unique key. Keys sort by tile and span all 64 bits."""
        (lefts, left_shards), (rights, right_shards) = np.divmod(
            lefts, self.count
        ), np.divmod(rights, self.count)
        tile_ids = left_shards.astype(np.uint64) * self.count + right_shards
        return ((tile_ids * self.width + lefts) * self.width + rights) * self._spacing

    def tiles(self, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Convert sorted ``pair_keys`` and their counts to a table with ``TILES_SCHEMA``."""
        tile_ids, cells = np.divmod(
            keys.view(np.uint64) // self._spacing, self.width**2
        )
        offsets = run_offsets(tile_ids)
        int_columns = *np.divmod(tile_ids[offsets[:-1]], self.count), np.diff(offsets)
        columns = [pa.array(values, pa.int32()) for values in int_columns] + [
            pa.array(
                [_pack(values[start:end]) for start, end in pairwise(offsets)],
                pa.binary(),
            )
            for values in (*np.divmod(cells, self.width), counts)
        ]
        return pa.table(
            columns, names=["left", "right", "size", "lefts", "rights", "counts"]
        )

    @property
    def _spacing(self) -> np.uint64:
        return np.uint64((2**64 - 1) // (self.count * self.width) ** 2)


def cluster_words(
    tiles: DataFrame,
    shards: Shards,
    n_classes: int,
    n_sweeps: int,
    work_tables: WorkTables,
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialized ``(number, class)`` table and class-bigram counts of the best step.

    :param tiles: the materialized bigrams, with word ids in roughly descending frequency order.
        Word 0 marks the boundary between texts and is the only member of class 0.
    """
    n_files = math.ceil(shards.count / _SHARDS_PER_FILE)
    classes = work_tables.store(
        _init_classes_round_robin(tiles.sparkSession, shards, n_classes).coalesce(
            n_files
        )
    )
    tiles_with_classes = _with_classes(tiles, classes)
    pairs = _count_class_pairs(tiles_with_classes, shards, n_classes)
    best = classes, pairs
    for step in range(n_sweeps * _STEPS_PER_SWEEP):
        is_active_shard = (col("shard") + step) % _STEPS_PER_SWEEP == 0
        updates = _run_exchange_step(
            _explode_tile_sides(tiles_with_classes).filter(is_active_shard),
            shards,
            pairs,
        )
        versions = classes.withColumn("age", lit(1)).union(
            updates.withColumn("age", lit(0))
        )
        latest_classes = min_by("classes", "age").alias("classes")
        classes = work_tables.store(
            versions.groupBy("shard").agg(latest_classes).coalesce(n_files)
        )
        tiles_with_classes = _with_classes(tiles, classes)
        pairs = _count_class_pairs(tiles_with_classes, shards, n_classes)
        if likelihood(pairs) > likelihood(best[1]):
            best = classes, pairs
    return work_tables.store(_explode_classes(best[0], shards)), best[1]


def likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return _n_log_n(pairs).sum() - 2 * _n_log_n(pairs.sum(axis=1)).sum()


def best_class(
    pairs: np.ndarray,
    current_class: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the nonzero class that maximizes ``likelihood`` for a word in ``current_class``.

    Accepts a single word, or a batch with one row per word.

    :param after: counts of other words that follow it, by class; ``before`` counts preceding words.
    :param self_counts: number of times the word follows itself.
    """
    shape = np.shape(current_class)
    current_class = np.ravel(current_class)
    self_counts = np.reshape(self_counts, (-1, 1))
    after, before = np.atleast_2d(after, before)
    is_current = current_class[:, None] == np.arange(len(pairs))
    intra_class = after + before + self_counts
    total = after.sum(axis=1, keepdims=True) + self_counts
    gains = _n_log_n_delta(pairs.diagonal() - is_current * intra_class, intra_class)
    gains -= 2 * _n_log_n_delta(pairs.sum(axis=1) - is_current * total, total)
    for counts, outgoing, incoming in (
        (pairs, after, before),
        (pairs.T, before, after),
    ):
        # Removing the word changes only the row and column of its current class.
        cross_class = outgoing * ~is_current
        move_gains = _n_log_n_delta(
            counts.T[current_class] - incoming, outgoing[is_current][:, None]
        )
        for other_class, column in enumerate(cross_class.T):
            word_indices = np.flatnonzero(column)
            unique_counts, inverse = np.unique(
                column[word_indices], return_inverse=True
            )
            deltas = _n_log_n_delta(counts[:, other_class], unique_counts[:, None])
            deltas[:, other_class] = 0
            move_gains[word_indices] += deltas[inverse]
        stay_gains = _n_log_n_delta(
            counts[current_class] - cross_class, cross_class
        ).sum(axis=1, keepdims=True)
        gains += np.where(is_current, stay_gains, move_gains)
    return (1 + gains[:, 1:].argmax(axis=1)).reshape(shape)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _pack(values: np.ndarray) -> bytes:
    """Serialize non-negative integers using the smallest dtype that fits them all."""
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // size}").astype(np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _init_classes_round_robin(
    spark: SparkSession, shards: Shards, n_classes: int
) -> DataFrame:
    """Assign each step's words to the classes in round-robin order.

    A class whose words all moved at once would become empty and attract every word in the next step.
    """

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            word_ids = np.arange(shards.width) * shards.count + row["id"]
            positions, steps = np.divmod(word_ids, _STEPS_PER_SWEEP)
            positions += steps * n_classes // _STEPS_PER_SWEEP
            classes = np.where(word_ids > 0, 1 + positions % (n_classes - 1), 0)
            yield pa.record_batch({"shard": [row["id"]], "classes": [_pack(classes)]})

    return spark.range(shards.count).mapInArrow(assign_classes, _CLASSES_SCHEMA)


def _explode_classes(classes: DataFrame, shards: Shards) -> DataFrame:
    def explode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            word_ids = np.arange(shards.width) * shards.count + row["shard"]
            word_classes = _unpack(row["classes"], shards.width)
            yield pa.record_batch({"number": word_ids, "class": word_classes})

    return classes.mapInArrow(explode_shards, "number bigint, class bigint")


def _with_classes(tiles: DataFrame, classes: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        side_classes = classes.select(col("shard").cast("int"), "classes").toDF(
            side, f"{side}_classes"
        )
        tiles = join_stored(tiles, side_classes, [side])
    return tiles


def _explode_tile_sides(tiles_with_classes: DataFrame) -> DataFrame:
    """Emit each tile twice: for its left ``shard`` (``leads`` is true) and for its right shard."""
    sides = (
        struct(col(side).alias("shard"), lit(side == "left").alias("leads"))
        for side in ("left", "right")
    )
    return tiles_with_classes.select("*", inline(array(*sides)))


def _count_class_pairs(
    tiles_with_classes: DataFrame, shards: Shards, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_classes**2, np.int64)
        for tile in _rows(batches):
            left_slots, left_classes = _unpack_tile_side(tile, "left", shards)
            right_slots, right_classes = _unpack_tile_side(tile, "right", shards)
            cells = left_classes[left_slots] * n_classes + right_classes[right_slots]
            np.add.at(totals, cells, _unpack(tile["counts"], tile["size"]))
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = tiles_with_classes.mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    pairs = np.zeros(n_classes**2, np.int64)
    pairs[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return pairs.reshape(n_classes, n_classes)


def _unpack_tile_side(
    tile: dict, side: str, shards: Shards
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot of each bigram's word on ``side``, and the class of each slot in that shard."""
    return _unpack(tile[f"{side}s"], tile["size"]), _unpack(
        tile[f"{side}_classes"], shards.width
    )


def _run_exchange_step(
    tile_sides: DataFrame, shards: Shards, pairs: np.ndarray
) -> DataFrame:
    """Move each word to its best class and return the updated classes per shard in ``tile_sides``."""
    n_classes = len(pairs)

    def reassign_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after, before = np.zeros((2, shards.width, n_classes), np.int64)
        self_counts = np.zeros(shards.width, np.int64)
        for tile in _rows(batches):
            word_side, neighbour_side = (
                ("left", "right") if tile["leads"] else ("right", "left")
            )
            word_slots, classes = _unpack_tile_side(tile, word_side, shards)
            neighbour_slots, neighbour_classes = _unpack_tile_side(
                tile, neighbour_side, shards
            )
            counts = _unpack(tile["counts"], tile["size"])
            if tile["left"] == tile["right"]:
                is_self_pair = word_slots == neighbour_slots
                np.add.at(
                    self_counts,
                    word_slots[is_self_pair],
                    counts[is_self_pair] * tile["leads"],
                )
                counts[is_self_pair] = 0
            context_counts = after if tile["leads"] else before
            np.add.at(
                context_counts.ravel(),
                word_slots * n_classes + neighbour_classes[neighbour_slots],
                counts,
            )
        observed_slots = np.flatnonzero(after.any(axis=1))
        for start in range(0, len(observed_slots), _WORDS_PER_BATCH):
            slots = observed_slots[start : start + _WORDS_PER_BATCH]
            new_classes = best_class(
                pairs, classes[slots], after[slots], before[slots], self_counts[slots]
            )
            classes[slots] = np.where(classes[slots] > 0, new_classes, 0)
        yield pa.record_batch({"shard": [tile["shard"]], "classes": [_pack(classes)]})

    return tile_sides.groupBy("shard").applyInArrow(reassign_words, _CLASSES_SCHEMA)
