"""Array representations of texts and words, for vectorizing NumPy operations across documents."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenstep.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    lengths_to_offsets,
    owners,
    run_offsets,
    mix64,
    find_true_runs,
)

# Bytes of text processed per chunk. The derived arrays are tens of times larger.
CHUNK_BYTES = 2**20

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte matching a single-character pattern, else 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class TextBuffer:
    """Texts concatenated into one UTF-8 buffer. Null text is treated as empty."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        return cls.joining(
            [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        )

    @classmethod
    def joining(cls, texts: list[bytes]) -> TextBuffer:
        return cls(
            b"".join(texts), lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def lowered(self) -> TextBuffer:
        """Return the texts with ASCII letters lowercased."""
        return TextBuffer(self.data.lower(), self.offsets)

    def mask(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class`` lookup table."""
        return np.frombuffer(self.data.translate(table), bool)


class WordSpans:
    """Word boundaries in a batch of texts, where a word is a maximal run of one byte class.

    ``starts`` and ``ends`` are positions in ``texts.data``; ``offsets`` delimits each text's words.
    """

    def __init__(self, texts: TextBuffer, word_bytes: bytes = NOT_SPACE) -> None:
        self.texts = texts
        self.starts, self.ends = find_true_runs(texts.mask(word_bytes), texts.offsets)
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return owners(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, covering all of its bytes."""
        return hash_ranges(self.texts.data, self.starts, self.ends)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every ``size``-word n-gram within a text."""
        count = max(0, len(self) - size + 1)
        hashes = self.hashes[:count].copy()
        for step in range(1, size):
            hashes *= GOLDEN_RATIO
            hashes += self.hashes[step : step + count]
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        return start_indices, mix64(hashes[start_indices])

    def phrase(self, start_index: int, size: int) -> bytes:
        """Return ``size`` consecutive words from ``start_index``, joined by single spaces."""
        word_slice = slice(start_index, start_index + size)
        ranges = zip(self.starts[word_slice].tolist(), self.ends[word_slice].tolist())
        return b" ".join([self.texts.data[start:end] for start, end in ranges])


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range. Optimized for many short ranges."""
    uint64_values = sliding_uint64(data)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO
    pending = np.arange(len(starts))
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            uint64_values[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for index in pending.tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def chunks(
    column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
) -> Iterator[TextBuffer]:
    """Yield a column's texts in order, in chunks of about ``size`` bytes, never splitting a text."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(lengths)[:-1] // size).tolist()
    ):
        yield TextBuffer.of(column[start:end])


def make_text_udf(
    compute: Callable[[TextBuffer], Mapping[str, object]], fields: str
) -> Callable[[Column], Column]:
    """Create a UDF that maps text to a struct of ``fields``, which ``compute`` returns by name."""
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def process_chunks(column: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(compute(texts), schema)
            for texts in chunks(column)
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    return lambda text: process_chunks(text.cast("string"))
