"""Tokenize text into single-script words and hash their features for language identification."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenstep.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    owners,
    mix64,
    find_true_runs,
)
from evenstep.llm.words import TextBuffer

FEATURE_BITS = 18

# The Unicode ranges of each script. Letters outside these ranges share a single "other" script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids: 0 for non-letters, 1 for letters of unlisted scripts, then the scripts above.
N_SCRIPTS = 2 + len(SCRIPT_RANGES)


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    table = np.ones(sys.maxunicode + 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table * np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))


class LetterWords:
    """The lowercased words of a batch of valid UTF-8 texts, featurized once per distinct word.

    For each word occurrence, ``starts`` and ``ends`` hold its code point offsets within its text,
    and ``kinds`` holds its vocabulary index; ``offsets`` splits these arrays by text. For each
    distinct word, ``scripts`` holds its script id, and ``features``, split by ``feature_offsets``,
    holds hashes of the whole word and its character trigrams.
    """

    def __init__(self, texts: TextBuffer, script_lookup: np.ndarray) -> None:
        lowercased = pc.utf8_lower(pa.array(list(texts), pa.large_string())).to_pylist()
        text_offsets = lengths_to_offsets([len(text) for text in lowercased])
        code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), np.uint32)
        scripts = script_lookup[code_points]
        script_boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        starts, ends = find_true_runs(
            scripts > 0, np.concatenate((text_offsets, script_boundaries))
        )
        self.offsets = starts.searchsorted(text_offsets)
        text_starts = text_offsets[owners(self.offsets)]
        self.starts = starts - text_starts
        self.ends = ends - text_starts

        buffers = [
            None,
            *map(
                pa.py_buffer,
                (4 * lengths_to_offsets(ends - starts), code_points[scripts > 0]),
            ),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        encoded_words = words.dictionary_encode()
        self.kinds = encoded_words.indices.to_numpy()
        unique_indices = np.zeros(len(encoded_words.dictionary), np.int64)
        unique_indices[self.kinds] = np.arange(len(starts))
        self.scripts = scripts[starts[unique_indices]]
        self.features, self.feature_offsets = _hash_features(
            code_points, starts[unique_indices], ends[unique_indices]
        )


def _hash_features(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(ends - starts)
    packed_starts = offsets[:-1]
    letters = code_points[
        np.arange(offsets[-1]) + (starts - packed_starts)[owners(offsets)]
    ].astype(np.uint64)
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    prev_letters[packed_starts] = next_letters[offsets[1:] - 1] = 0
    trigrams = mix64(prev_letters << 42 | letters << 21 | next_letters)
    hashes = np.insert(
        trigrams, packed_starts, np.add.reduceat(trigrams, packed_starts) * GOLDEN_RATIO
    )
    return (hashes >> (64 - FEATURE_BITS)).view(np.int64), offsets + np.arange(
        len(offsets)
    )
