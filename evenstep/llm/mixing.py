"""Mix sources to target weights with hash-based sampling, using only native Spark expressions.

Each source is assigned a target word count. Its documents are included once per full epoch, and
once more if their hash (the ``draw`` column) is below the source's sampling threshold. A histogram
of word counts by hash prefix locates the bucket containing the threshold, and only that bucket is
refined with a longer prefix. Documents are therefore never sorted or collected by source, and the
sample for a smaller target is a subset of the sample for a larger one.

A long document at the threshold can leave a small source far from its target. A correction pass
then computes another threshold in the same way, over documents no longer than the remaining gap,
and adds or removes those below it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    create_map,
    explode,
    greatest,
    lead,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.functions import col

from evenstep.operators.joins import join_stored
from evenstep.sources.files import WorkTables

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 60
_BUCKET_BITS = 10

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
type Weights = Callable[[Column, Column], Column]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weights:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    weight_map = create_map(*(lit(part) for entry in weights.items() for part in entry))
    return lambda source, _: coalesce(try_element_at(weight_map, source), lit(others))


def cyclic_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sorted sources."""
    return lambda _, source_index: lit(list(map(float, weights)))[
        source_index % len(weights)
    ]


@dataclass(frozen=True)
class DataMixture:
    """A sampling plan for ``documents``, with materialized ``sizes`` and per-source parameters."""

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int
    corrections: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        most_epochs: int = 1,
        seed: int = 0,
        most_corrections: int = 0,
        tolerance: float = 0.01,
    ) -> DataMixture:
        """Allocate ``budget`` times the word count of ``(doc_id, source, text)`` across sources.

        Each target is capped at ``most_epochs`` times the source size, and the excess is
        redistributed by weight. A source's sampled word count is within half a document of its
        target.

        Null is treated as a separate source. Texts that are null or have no words have size zero
        and are never sampled. Rows with the same id and text, including null ids, share a hash and
        are sampled identically.

        :param most_corrections: maximum number of correction passes for sources whose relative
            error exceeds ``tolerance``. Each pass at least halves the gap, provided enough short
            documents remain. Samples for different budgets stay nested except for those documents.
        """
        if budget < 0 or most_epochs < 1:
            raise ValueError(
                "budget must not be negative, and most_epochs must be positive"
            )
        with WorkTables(documents.sparkSession, "mix") as work_tables:
            sizes = work_tables.store(
                documents.select("doc_id", _word_count(), *_source_key_and_draw(seed))
            )
            targets = work_tables.store(
                _allocate_budget(sizes, weights, budget, most_epochs)
            )
            sources = work_tables.store(
                targets.join(
                    _compute_sampling_thresholds(sizes, targets, work_tables),
                    "origin",
                    "left",
                )
            )
            corrections, exceeds_tolerance = 0, F.abs("gap") > tolerance * col("target")
            while (
                corrections < most_corrections
                and not sources.filter(exceeds_tolerance).isEmpty()
            ):
                sources = work_tables.store(
                    _apply_gap_correction(
                        sizes, sources, exceeds_tolerance, corrections, work_tables
                    )
                )
                corrections += 1
            return cls(
                documents,
                work_tables.keep(sizes),
                work_tables.keep(sources),
                seed,
                corrections,
            )

    def accounts(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` for each row."""
        copies = (
            when(col("size") > 0, self._copies(col("size")))
            .otherwise(0)
            .alias("copies")
        )
        joined = join_stored(self.sizes, self.sources, ["origin"])
        return joined.select("doc_id", "size", "source_size", "target", copies)

    def rows(self) -> DataFrame:
        """Return one row per sampled copy, with all input columns and a zero-based ``epoch``.

        An existing ``epoch`` column is overwritten.
        """
        non_empty_docs = self.documents.filter(col("text").rlike(_WORD_PATTERN))
        hashed_docs = non_empty_docs.select(
            struct("*").alias("row"), *_source_key_and_draw(self.seed)
        )
        copies = self._copies(_word_count("row.text"))
        epochs = when(copies > 0, sequence(lit(0), copies - 1))
        joined = join_stored(hashed_docs, self.sources, ["origin"])
        exploded = joined.select("row", explode(epochs).alias("epoch"))
        row_with_epoch = col("row").withField("epoch", col("epoch"))
        return exploded.select(row_with_epoch.alias("row")).select("row.*")

    def _copies(self, size: Column) -> Column:
        return col("epochs") + _is_sampled(size, self.corrections).cast("int")


def _word_count(text_col: str = "text") -> Column:
    return (
        zeroifnull(regexp_count(text_col, lit(_WORD_PATTERN)))
        .cast("bigint")
        .alias("size")
    )


def _source_key_and_draw(seed: int) -> tuple[Column, Column]:
    """Return a non-null join key that preserves source sort order, and the sampling hash."""
    source_key = coalesce(concat(lit("="), col("source").cast("string")), lit("null"))
    sampling_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    return source_key.alias("origin"), sampling_hash.alias("draw")


def _is_sampled(size: Column, num_corrections: int) -> Column:
    """Return whether a document gets an extra copy beyond its source's full epochs."""
    is_sampled = col("draw") < zeroifnull("threshold")
    for pass_index in range(num_corrections):
        gap = col(f"gap_{pass_index}")
        threshold = col(f"threshold_{pass_index}")
        is_sampled = when(
            (col("draw") < threshold) & (size <= F.abs(gap)), gap > 0
        ).otherwise(is_sampled)
    return is_sampled


def _apply_gap_correction(
    sizes: DataFrame,
    sources: DataFrame,
    exceeds_tolerance: Column,
    pass_index: int,
    work_tables: WorkTables,
) -> DataFrame:
    """Add ``gap_<pass_index>`` and ``threshold_<pass_index>``, and set ``gap`` to the residual."""
    off_target_sources = sources.filter(exceeds_tolerance).withColumn(
        "wanted", F.abs("gap")
    )
    reduces_gap = (col("size") <= col("wanted")) & (
        _is_sampled(col("size"), pass_index) == (col("gap") < 0)
    )
    thresholds = _compute_sampling_thresholds(
        join_stored(sizes, off_target_sources, ["origin"]).filter(reduces_gap),
        off_target_sources,
        work_tables,
    )
    renamed = thresholds.withColumnsRenamed(
        {"threshold": f"threshold_{pass_index}", "gap": "rest"}
    )
    residual_gap = when(col("gap") < 0, -col("rest")).otherwise(col("rest"))
    gap_columns = {
        f"gap_{pass_index}": col("gap"),
        "gap": coalesce(residual_gap, "gap"),
    }
    return sources.join(renamed, "origin", "left").withColumns(gap_columns).drop("rest")


def _allocate_budget(
    sizes: DataFrame, weights: Weights, budget: float, most_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a ``wanted`` word remainder.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each source,
    assuming all earlier ones are capped gives a candidate level (words per unit weight) for the
    rest, and the true level is the maximum of these. The windows process only one row per source.
    """
    source_totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source = when(col("origin").startswith("="), substr("origin", lit(2)))
    source_index = row_number().over(Window.orderBy("origin")) - 1
    weighted_sources = source_totals.withColumn(
        "weight", weights(source, source_index).cast("double")
    )

    size, weight = col("source_size"), col("weight")
    cap = size * most_epochs
    running_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "origin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = budget * F.sum(size).over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    levels = weighted_sources.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least(cap, weight * zeroifnull(F.max("level").over(full_window)))

    rounded_target = F.round("target").cast("bigint")
    divisor = greatest(size, lit(1))
    return levels.select("origin", size, target.alias("target")).withColumns(
        {
            "epochs": call_function("div", rounded_target, divisor),
            "wanted": rounded_target % divisor,
        }
    )


def _compute_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, work_tables: WorkTables
) -> DataFrame:
    """Find each source's hash threshold for sampling ``wanted`` words, and the residual ``gap``."""
    candidates = sizes.filter(col("size") > 0).select("origin", "draw", "size")
    boundaries = targets.filter(col("wanted") > 0).select(
        "origin", "wanted", lit(0).alias("low"), lit(2**_DRAW_BITS).alias("high")
    )
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates_in_range = join_stored(candidates, boundaries, ["origin"]).filter(
            col("draw").between(col("low"), col("high"))
        )
        boundaries = work_tables.store(
            _find_boundary_buckets(candidates_in_range, shift)
        )
        if boundaries.filter(col("low") < col("high")).isEmpty():
            break
    include_boundary = (2 * col("wanted") > col("words")).cast("bigint")
    return boundaries.select(
        "origin",
        (col("low") + include_boundary).alias("threshold"),
        (col("wanted") - include_boundary * col("words")).alias("gap"),
    )


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Find the bucket containing each source's threshold and the words still ``wanted`` from it."""
    histogram = candidates.groupBy("origin", "wanted", shiftright("draw", shift)).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    bucket_window = Window.partitionBy("origin").orderBy("low")
    preceding_words = F.sum("words").over(bucket_window) - col("words")
    is_last = lead("low").over(bucket_window).isNull()
    remaining_words = (col("wanted") - preceding_words).alias("wanted")
    buckets = histogram.select(
        "origin", remaining_words, "low", "high", "words", is_last.alias("last")
    )
    exceeds_target_or_last = (col("wanted") < col("words")) | col("last")
    return buckets.filter((col("wanted") >= 0) & exceeds_target_or_last).drop("last")
