"""Find and remove duplicate passages in a corpus using sparse suffix arrays.

A *window* is a substring of ``length`` bytes within one text. Its *anchor* (minimizer) is the short
substring with the smallest hash, so equal windows have equal anchors at equal offsets. Adjacent
windows usually share an anchor, and together they form a *segment*.

1. Count anchors across the corpus. A segment with a unique anchor contains no duplicate window.
2. Partition the remaining segments by anchor. Each task sorts the suffixes that start at its
   anchors and the reversed prefixes that end there (``suffix_sort``). Two windows are equal if and
   only if their common prefixes are long enough in both arrays. Hashes are only used for
   partitioning; equality is checked on the bytes.
3. Join the unmatched windows back to their documents and remove the remaining candidate windows.

Word n-grams that are shorter than a window are rare, so they are grouped directly by their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from evenstep.llm.arrays import (
    GOLDEN_RATIO,
    ranges_to_mask,
    sliding_uint64,
    from_list_array,
    is_duplicated,
    owners,
    run_offsets,
    find_true_runs,
)
from evenstep.llm.counting import Corpus
from evenstep.llm.suffix_sort import sort_suffixes
from evenstep.llm.tables import (
    group_count,
    pack_columns,
    refresh_char_count,
    unpack_columns,
)
from evenstep.llm.words import TextBuffer, WordSpans, hash_ranges
from evenstep.operators.joins import join_stored
from evenstep.settings import Limit
from evenstep.sources.files import WorkTables

# Number of segments that one task sorts at a time.
SORT_SEGMENTS = Limit("spark.evenstep.llm.sortSegments", 20_000)

_MIN_WINDOW_BYTES = 16
_SCAN_BYTES = 2**15
_SEGMENTS_SCHEMA = (
    "key bigint, lead bigint, bytes binary, block bigint, starts array<bigint>"
)
_UNMATCHED_SCHEMA = "block bigint, start bigint, windows bigint"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

type _Spans = list[tuple[int, int]]


def find_duplicate_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the duplicate ``spans`` and the ``kept`` bytes for each row.

    A byte of a UTF-8 encoded text is a duplicate if it lies in a substring of ``length`` bytes that
    also occurs at another position, in the same text or another. All occurrences count, including
    the first. Spans are the maximal runs of such bytes, as zero-based, half-open ``(start, end)``.

    Null text is treated as empty. IDs are ignored, so they may be null, and identical rows count as
    duplicates of each other.
    """

    def build_report(
        block: pa.Table, texts: TextBuffer, spans: list[_Spans]
    ) -> pa.Table:
        kept = [
            b"".join(_outside(text, doc_spans)) for text, doc_spans in zip(texts, spans)
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    spans_ddl = "spans array<struct<start: bigint, end: bigint>>"
    schema = f"doc_id bigint, n_bytes bigint, {spans_ddl}, kept binary"
    return _map_blocks_with_spans(documents, _WindowShape(length), build_report, schema)


def remove_duplicate_spans(
    documents: DataFrame, length: int = 200, words: int | None = None
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from the texts, preserving all columns.

    A character that partially overlaps a span is removed too. A document is dropped if only
    whitespace remains after removal; one without spans is unchanged, even if its text is null or
    empty.

    :param words: also remove duplicate passages of this many whole words, regardless of byte length.
    """

    def remove_spans(
        block: pa.Table, texts: TextBuffer, spans: list[_Spans]
    ) -> pa.Table:
        cleaned = [
            "".join(
                piece.decode(errors="ignore") for piece in _outside(text, doc_spans)
            )
            for text, doc_spans in zip(texts, spans)
        ]
        keep_mask = [
            not doc_spans or bool(text.strip())
            for text, doc_spans in zip(cleaned, spans)
        ]
        column = pa.array(cleaned, pa.string(), mask=block["text"].is_null().to_numpy())
        return pa.table({"row": block["row"], "text": column}).filter(keep_mask)

    schema = StructType([*documents.select(pack_columns()).schema]).add(
        "text", "string"
    )
    cleaned_df = _map_blocks_with_spans(
        documents,
        _WindowShape(length),
        remove_spans,
        schema,
        whole_rows=True,
        words=words,
    )
    return refresh_char_count(unpack_columns(cleaned_df, col("text")))


@dataclass(frozen=True)
class _WindowShape:
    """Window and anchor sizes in bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.window < _MIN_WINDOW_BYTES:
            raise ValueError(
                f"length must be at least {_MIN_WINDOW_BYTES}, not {self.window}"
            )

    @property
    def anchor(self) -> int:
        return 32 if self.window >= 100 else 16 if self.window >= 50 else 8

    @property
    def offsets(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.window - self.anchor + 1


def _map_blocks_with_spans(
    documents: DataFrame,
    shape: _WindowShape,
    transform: Callable[[pa.Table, TextBuffer, list[_Spans]], pa.Table],
    schema: StructType | str,
    whole_rows: bool = False,
    words: int | None = None,
) -> DataFrame:
    """Call ``transform`` with each block of documents, its texts and their duplicate spans."""

    def find_candidates(
        block: pa.Table, segments: _Segments, counts: np.ndarray
    ) -> pa.Table:
        shared = _find_shared_segments(block, segments, counts)
        return (
            pa.concat_tables((shared, _find_short_passages(block, shape, words)))
            if words
            else shared
        )

    corpus = Corpus(documents)
    with WorkTables(documents.sparkSession, "repeats") as work_tables:
        shared = corpus.with_own_counts(
            partial(_Segments, shape=shape),
            find_candidates,
            _SEGMENTS_SCHEMA,
            shape.offsets // 2,
        )
        segments = candidates = work_tables.store(shared)
        if words:
            segments, passages = candidates.filter(col("lead") >= 0), candidates.filter(
                col("lead") < 0
            )
            passage_counts = passages.groupBy("bytes").agg(
                F.sum(F.size("starts")).alias("count")
            )
            duplicates = work_tables.store(
                passage_counts.filter(col("count") > 1).select("bytes")
            )
            candidates = segments.unionByName(
                join_stored(passages, duplicates, ["bytes"], "left_semi")
            )
        num_windows = (
            (F.length("bytes") - (shape.window - 1)).cast("bigint").alias("windows")
        )
        candidate_runs = candidates.select(
            "block", "starts", num_windows, lit(False).alias("cleared")
        )
        unmatched_runs = _find_unmatched_windows(segments, shape, work_tables).select(
            "block",
            array("start").alias("starts"),
            "windows",
            lit(True).alias("cleared"),
        )
        window_runs = work_tables.keep(
            work_tables.store(candidate_runs.unionByName(unmatched_runs))
        )

    def process_block(block: pa.Table, block_runs: pa.Table) -> pa.Table:
        texts = TextBuffer.of(block["text"])
        return transform(block, texts, _build_duplicate_spans(texts, block_runs, shape))

    return corpus.meet(window_runs, process_block, schema, whole_rows)


class _Segments:
    """The start, end, anchor position and anchor hash key of each segment in a batch of texts."""

    def __init__(self, texts: TextBuffer, shape: _WindowShape) -> None:
        changes, anchors = _find_anchor_changes(texts.data, shape)
        window_ends = np.maximum(
            texts.offsets[1:] - shape.window + 1, texts.offsets[:-1]
        )
        bounds = np.unique(np.concatenate((changes, texts.offsets, window_ends)))
        within_text = (
            bounds[:-1]
            < window_ends[texts.offsets.searchsorted(bounds[:-1], "right") - 1]
        )
        self.data = texts.data
        self.starts = bounds[:-1][within_text]
        self.ends = bounds[1:][within_text] + shape.window - 1
        self.anchors = anchors[changes.searchsorted(self.starts, "right") - 1]
        self.keys = hash_ranges(texts.data, self.anchors, self.anchors + shape.anchor)


def _find_anchor_changes(
    data: bytes, shape: _WindowShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions at which the anchor changes, and the new anchors' positions."""
    uint64_values = sliding_uint64(data)
    positions = np.arange(_SCAN_BYTES + shape.window, dtype=np.uint64)
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for start in range(0, len(data) - shape.window + 1, _SCAN_BYTES):
        end = min(start + _SCAN_BYTES + shape.window - 1, len(data))
        ranks = uint64_values[start : end - 7] * GOLDEN_RATIO
        hash_width = 8
        while hash_width < shape.anchor:
            ranks ^= ranks >> 32
            ranks = ranks[:-hash_width] * GOLDEN_RATIO + ranks[hash_width:]
            hash_width = 2 * hash_width
        # Pack the position into the low 32 bits so the leftmost minimum hash has the lowest rank.
        ranks = (ranks >> 32 << 32) | positions[: len(ranks)]
        covered = 1
        while covered < shape.offsets:
            step = min(covered, shape.offsets - covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered = covered + step
        change_offsets = run_offsets(ranks)[:-1]
        changes.append(start + change_offsets)
        anchors.append(start + ranks[change_offsets].astype(np.uint32).astype(np.int64))
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    run_starts = run_offsets(anchors)[:-1]
    return changes[run_starts], anchors[run_starts]


def _find_shared_segments(
    block: pa.Table, segments: _Segments, counts: np.ndarray
) -> pa.Table:
    """Return the distinct segments with a non-unique anchor; ``lead`` is the anchor's offset."""
    columns = (
        segments.keys.view(np.int64),
        segments.anchors,
        segments.starts,
        segments.ends,
    )
    occurrences: dict[tuple[int, int, bytes], list[int]] = {}
    for key, anchor, start, end in zip(
        *(column[counts > 1].data for column in columns)
    ):
        occurrences.setdefault(
            (key, anchor - start, segments.data[start:end]), []
        ).append(start)
    return _build_segment_table(block, occurrences)


def _find_short_passages(block: pa.Table, shape: _WindowShape, size: int) -> pa.Table:
    """Return the distinct ``size``-word passages shorter than a window, with ``lead`` set to -1."""
    words = WordSpans(TextBuffer.of(block["text"]))
    ends = words.ends[size - 1 :]
    starts = words.starts[: len(ends)]
    is_short = (ends - starts < shape.window) & (
        words.owners[: len(ends)] == words.owners[size - 1 :]
    )
    occurrences: dict[tuple[int, int, bytes], list[int]] = {}
    for start, end in zip(starts[is_short].tolist(), ends[is_short].tolist()):
        occurrences.setdefault((0, -1, words.texts.data[start:end]), []).append(start)
    return _build_segment_table(block, occurrences)


def _build_segment_table(
    block: pa.Table, occurrences: dict[tuple[int, int, bytes], list[int]]
) -> pa.Table:
    keys, leads, contents = zip(*occurrences) if occurrences else ((), (), ())
    return pa.table(
        {
            "key": pa.array(keys, pa.int64()),
            "lead": pa.array(leads, pa.int64()),
            "bytes": pa.array(contents, pa.binary()),
            "block": pa.repeat(block["block"][0], len(occurrences)),
            "starts": pa.array(occurrences.values(), pa.list_(pa.int64())),
        }
    )


def _find_unmatched_windows(
    segments: DataFrame, shape: _WindowShape, work_tables: WorkTables
) -> DataFrame:
    """Return the runs of windows that occur only once across the segments.

    A hot key (an anchor with more segments than one task should sort, such as in a boilerplate
    line) is split using progressively more of the anchor's context. After the final split, each
    key represents a single window.
    """
    spark = segments.sparkSession
    max_segments = SORT_SEGMENTS.get(spark)
    unique_start = when(F.size("starts") == 1, col("starts")[0]).alias("start")
    df = segments.select("key", "lead", "bytes", "block", unique_start)
    parts, row_count = [], df.count()
    for band_width in (math.isqrt(shape.offsets), 1):
        hot_keys = work_tables.store(
            df.groupBy("key").count().filter(col("count") > max_segments).select("key")
        )
        if hot_keys.isEmpty():
            break
        parts.append(join_stored(df, hot_keys, ["key"], "left_anti"))
        skewed_df = _merge_duplicate_segments(
            join_stored(df, hot_keys, ["key"], "left_semi")
        )
        df = work_tables.store(
            _merge_duplicate_segments(_split_by_band(skewed_df, band_width, shape))
        )
        row_count += df.count()
    bucket = pmod("key", lit(group_count(spark, row_count, max_segments)))
    grouped = (
        reduce(DataFrame.unionByName, parts, df)
        .withColumn("key", bucket)
        .groupBy("key")
    )
    return grouped.applyInArrow(
        lambda group: _compare_windows(group, shape), _UNMATCHED_SCHEMA
    )


def _merge_duplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments. Merged rows get a null ``start``, as all their windows are duplicates."""
    start = when(count("*") == 1, F.min("start")).alias("start")
    return segments.groupBy("key", "lead", "bytes").agg(
        F.min("block").alias("block"), start
    )


def _split_by_band(
    segments: DataFrame, band_width: int, shape: _WindowShape
) -> DataFrame:
    """Split segments into anchor offset bands, keyed by the bytes all windows in a band share."""
    lead, band_start = col("lead"), col("low")
    min_offset = lead - (F.length("bytes") - shape.window)
    bands = sequence(min_offset - min_offset % band_width, lead, lit(band_width))
    first_offset = least(lead, band_start + (band_width - 1))
    last_offset = greatest(min_offset, band_start)
    shared_bytes = substring(
        "bytes", (lead - band_start + 1).cast("int"), shape.window - band_width + 1
    )
    size = (first_offset - last_offset + shape.window).cast("int")
    return segments.withColumn("low", explode(bands)).select(
        xxhash64(band_start, shared_bytes).alias("key"),
        first_offset.alias("lead"),
        substring("bytes", (lead - first_offset + 1).cast("int"), size).alias("bytes"),
        "block",
        (col("start") + lead - first_offset).alias("start"),
    )


def _compare_windows(segments: pa.Table, shape: _WindowShape) -> pa.Table:
    """Return the runs of windows that are unique within these segments."""
    contents = TextBuffer.of(segments["bytes"])
    leads = segments["lead"].to_numpy()
    # A suffix may extend into another segment; only windows within a segment are compared.
    padded = np.frombuffer(
        bytes(shape.window) + contents.data + bytes(shape.window), np.uint8
    )
    windows = sliding_window_view(padded, shape.window)
    anchors = contents.offsets[:-1] + leads
    order, forward_lcp = sort_suffixes(windows[anchors + shape.window])
    reverse_order, reverse_lcp = sort_suffixes(
        windows[anchors[order], : -shape.offsets : -1]
    )
    reverse_rank = np.argsort(reverse_order)

    leads = leads[order]
    min_offsets = leads - (np.diff(contents.offsets)[order] - shape.window)
    unmatched = np.zeros((len(leads), shape.offsets), bool)
    for offset in range(shape.offsets):
        active_rows = np.flatnonzero((min_offsets <= offset) & (offset <= leads))
        suffix_ids = np.cumsum(forward_lcp < shape.window - offset)[active_rows]
        prefix_ids = np.cumsum(reverse_lcp < offset)[reverse_rank[active_rows]]
        unmatched[active_rows, offset] = ~is_duplicated(
            suffix_ids << 32 | prefix_ids, kind="stable"
        )

    locations = segments.select(["block", "start"]).take(order)
    unmatched[locations["start"].is_null().to_numpy()] = False
    run_starts, run_ends = find_true_runs(
        unmatched.ravel(), np.arange(len(leads) + 1) * shape.offsets
    )
    rows, max_offsets = np.divmod(run_ends - 1, shape.offsets)
    locations = locations.take(rows)
    starts = locations["start"].to_numpy() + leads[rows] - max_offsets
    return pa.table(
        {"block": locations["block"], "start": starts, "windows": run_ends - run_starts}
    )


def _build_duplicate_spans(
    texts: TextBuffer, runs: pa.Table, shape: _WindowShape
) -> list[_Spans]:
    """Return each text's maximal byte spans covered by candidate windows that are not ``cleared``.

    A run with ``windows`` below 1 is a duplicate passage ``1 - windows`` bytes shorter than a window.
    """
    size = len(texts.data)
    starts, offsets = from_list_array(runs["starts"])
    run_indices = owners(offsets)
    ends = starts + runs["windows"].to_numpy()[run_indices]
    is_unique = runs["cleared"].to_numpy()[run_indices]
    is_short = ends <= starts
    duplicate_mask = ranges_to_mask(size, starts[~is_short], ends[~is_short])
    duplicate_mask &= ~ranges_to_mask(size, starts[is_unique], ends[is_unique])
    starts, ends = np.hstack(
        (
            find_true_runs(duplicate_mask, texts.offsets),
            (starts[is_short], ends[is_short]),
        )
    )
    starts, ends = find_true_runs(
        ranges_to_mask(size, starts, ends + shape.window - 1), texts.offsets
    )
    text_indices = texts.offsets.searchsorted(starts, "right") - 1
    starts = starts - texts.offsets[text_indices]
    ends = ends - texts.offsets[text_indices]
    spans: list[_Spans] = [[] for _ in range(len(texts))]
    for text_index, start, end in zip(
        text_indices.tolist(), starts.tolist(), ends.tolist()
    ):
        spans[text_index].append((start, end))
    return spans


def _outside(text: bytes, spans: _Spans) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
