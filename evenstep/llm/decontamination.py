"""Find benchmark passages in training documents, and remove the passages or the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
A *window* is a word n-gram from a benchmark item, or the whole item if it has fewer than n words.
The window hashes are broadcast and every document n-gram is looked up in them. Each hit is then
verified against the actual words, so the result is exact, and the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.functions import col

from evenstep.llm.arrays import (
    ranges_to_mask,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    to_list_array,
)
from evenstep.llm.tables import pack_columns, refresh_char_count, unpack_columns
from evenstep.llm.words import TextBuffer, WordSpans, byte_class, make_text_udf
from evenstep.settings import BROADCAST_BYTES
from evenstep.sources.files import WorkTables

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_WINDOWS_SCHEMA = "windows array<struct<size: int, hash: bigint, phrase: binary>>"
_HITS_SCHEMA = "n_words bigint, hit_words array<bigint>, item_ids array<string>"
_ENTRY_BYTES = 32
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class Benchmark:
    """Test items ``(item_id, text)`` that training documents must not contain.

    A document word is a *hit* if it is part of an n-gram that matches a window. A document is
    *contaminated* if it has hits and they make up at least ``percent`` of its words.

    A null text has no words. Duplicate items count once, and an item with a null id produces hits
    but is omitted from ``item_ids``. Each document row is evaluated independently, regardless of id.
    """

    items: DataFrame
    window_words: int = 13
    percent: int = 5

    def find(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` per row.

        ``hit_words`` holds zero-based word indices and ``item_ids`` holds strings; both are sorted.
        """
        return self._scan(documents, struct("doc_id")).select(
            "row.doc_id", "hits.*", self._is_contaminated().alias("contaminated")
        )

    def drop_documents(self, documents: DataFrame) -> DataFrame:
        """Drop contaminated rows, preserving all columns."""
        hits_df = self._scan(documents, pack_columns())
        return unpack_columns(hits_df.filter(~self._is_contaminated()), col("text"))

    def cut_spans(self, documents: DataFrame) -> DataFrame:
        """Remove every span of matched words from the text, preserving all rows and columns."""
        hits_df = self._scan(documents, pack_columns())
        cleaned_text = arrow_udf(_remove_words, "string")("text", "hits.hit_words")
        return refresh_char_count(unpack_columns(hits_df, cleaned_text))

    def _is_contaminated(self) -> Column:
        n_hits = F.size("hits.hit_words").cast("bigint")
        return (n_hits > 0) & (100 * n_hits >= self.percent * col("hits.n_words"))

    def _scan(self, documents: DataFrame, row_struct: Column) -> DataFrame:
        """Return ``(row, text, hits)``, in several passes if the windows exceed the broadcast limit."""
        spark = documents.sparkSession
        df = documents.select(row_struct.alias("row"), col("text").cast("string"))
        with WorkTables(spark, "benchmark") as work_tables:
            windows = work_tables.store(self._windows())
            entry_bytes = (
                length("phrase") + zeroifnull(octet_length("item_id")) + _ENTRY_BYTES
            )
            total_bytes = windows.agg(F.sum(entry_bytes)).first()[0] or 1
            n_passes = math.ceil(total_bytes / BROADCAST_BYTES.get(spark))

            def find_hits(pass_index: int) -> Column:
                return _build_matcher(
                    windows.filter(pmod("hash", lit(n_passes)) == pass_index)
                )(col("text"))

            df, checkpoints = df.withColumn("hits", find_hits(0)), []
            for pass_index in range(1, n_passes):
                checkpoints.append(work_tables.store(df))
                df = checkpoints[-1].withColumn(
                    "hits", _merge_hits(col("hits"), find_hits(pass_index))
                )
                if len(checkpoints) > 1:
                    work_tables.release(checkpoints.pop(0))
            for checkpoint in checkpoints:
                work_tables.keep(checkpoint)
        return df

    def _windows(self) -> DataFrame:
        max_words = self.window_words
        if max_words < 1:
            raise ValueError(f"window_words must be positive, not {max_words}")

        def extract_windows(text: bytes) -> list[tuple[int, int, bytes]]:
            words = _tokenize(TextBuffer.joining([text]))
            size = max(1, min(max_words, len(words)))
            starts, hashes = words.ngrams(size)
            ngrams = zip(starts.tolist(), hashes.view(np.int64).tolist())
            return [
                (size, ngram_hash, words.phrase(start, size))
                for start, ngram_hash in ngrams
            ]

        windows_udf = make_text_udf(
            lambda texts: {"windows": list(map(extract_windows, texts))},
            _WINDOWS_SCHEMA,
        )
        item_id = col("item_id").cast("string")
        return self.items.select(
            item_id, inline(windows_udf(col("text"))["windows"])
        ).distinct()


def _tokenize(texts: TextBuffer) -> WordSpans:
    return WordSpans(texts.lowered(), _WORD_BYTES)


def _build_matcher(windows: DataFrame) -> Callable[[Column], Column]:
    """Broadcast the windows, already sized by the caller, and return a UDF mapping text to hits."""
    table = windows.toArrow()
    window_hashes = np.sort(table["hash"].to_numpy().view(np.uint64))
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[window_hashes >> (64 - _PREFILTER_BITS)] = True
    item_ids_by_phrase: dict[bytes, list[str | None]] = {}
    for phrase, item_id in zip(
        table["phrase"].to_pylist(), table["item_id"].to_pylist()
    ):
        item_ids_by_phrase.setdefault(phrase, []).append(item_id)
    window_sizes = table["size"].unique().to_pylist()
    broadcast_lookup = windows.sparkSession.sparkContext.broadcast(
        (prefilter, window_hashes, item_ids_by_phrase)
    )

    def match(texts: TextBuffer) -> dict[str, object]:
        words = _tokenize(texts)
        starts = []
        ends = []
        matched_item_ids = [set() for _ in range(len(texts))]
        for size in window_sizes:
            for start, item_ids in _find_matches(words, size, *broadcast_lookup.value):
                starts.append(start)
                ends.append(start + size)
                matched_item_ids[words.owners[start]].update(item_ids)
        is_hit = ranges_to_mask(
            len(words), np.array(starts, np.int64), np.array(ends, np.int64)
        )
        word_indices = np.flatnonzero(is_hit) - words.offsets[words.owners[is_hit]]
        return {
            "n_words": np.diff(words.offsets),
            "hit_words": to_list_array(
                word_indices, lengths_to_offsets(row_sums(is_hit, words.offsets))
            ),
            "item_ids": [sorted(item_ids - {None}) for item_ids in matched_item_ids],
        }

    return make_text_udf(match, _HITS_SCHEMA)


def _find_matches(
    words: WordSpans,
    size: int,
    prefilter: np.ndarray,
    window_hashes: np.ndarray,
    item_ids_by_phrase: dict[bytes, list],
) -> Iterator[tuple[int, list]]:
    """Yield the start index and item ids of each n-gram of ``size`` words that matches a window."""
    starts, ngram_hashes = words.ngrams(size)
    is_candidate = prefilter[(ngram_hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
    starts = starts[is_candidate]
    ngram_hashes = ngram_hashes[is_candidate]
    is_hash_match = (
        window_hashes.take(window_hashes.searchsorted(ngram_hashes), mode="clip")
        == ngram_hashes
    )
    for start in starts[is_hash_match].tolist():
        if item_ids := item_ids_by_phrase.get(words.phrase(start, size)):
            yield start, item_ids


def _merge_hits(hits: Column, new_hits: Column) -> Column:
    field_names = ("hit_words", "item_ids")
    merged_fields = (
        sort_array(array_union(hits[name], new_hits[name])).alias(name)
        for name in field_names
    )
    return struct(hits["n_words"].alias("n_words"), *merged_fields)


def _remove_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    def remove_spans(text: str | None, word_indices: list[int]) -> str | None:
        if not word_indices:
            return text
        data = text.encode()
        hit_indices = np.array(word_indices)
        words = _tokenize(TextBuffer.joining([data]))
        segments, position = [], 0
        for start, end in pairwise(
            run_offsets(hit_indices - np.arange(len(hit_indices)))
        ):
            segments.append(data[position : words.starts[hit_indices[start]]])
            position = words.ends[hit_indices[end - 1]]
        return b"".join([*segments, data[position:]]).decode()

    return pa.array(
        map(remove_spans, texts.to_pylist(), hit_words.to_pylist()), pa.string()
    )
