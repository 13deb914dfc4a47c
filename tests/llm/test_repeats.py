"""Check suffix sorting against ``sorted``, and duplicate spans against sliding-window counts."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from evenstep.llm.counting import BLOCK_BYTES
from evenstep.llm.queries import repeated_passages
from evenstep.llm.repeats import (
    SORT_SEGMENTS,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from evenstep.llm.suffix_sort import sort_suffixes
from evenstep.session import configured
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_mixed_texts,
    generate_prose,
    table,
)


def reference_repeats(texts, length):
    """Yield each text's duplicate spans and the bytes that remain after removing them."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )


@pytest.mark.parametrize("count, width", [(1, 70), (300, 9), (300, 64), (2_000, 200)])
def test_suffixes_with_long_common_prefixes_are_sorted(count, width):
    rng = np.random.default_rng(0)
    suffixes = (rng.random((count, width)) < 2 / width) * rng.choice(
        [1, 255], (count, width)
    )
    order, lcp_lengths = sort_suffixes(suffixes.astype(np.uint8))
    expected = sorted(suffixes.tolist())
    assert sorted(order) == list(range(count)) and suffixes[order].tolist() == expected
    assert lcp_lengths[1:].tolist() == [
        len(os.path.commonprefix(p)) for p in pairwise(expected)
    ]


def test_repeated_passages_removes_exactly_the_duplicate_windows(spark, folder_of):
    rng = random.Random(5)
    below_limit, at_limit, to_split = (
        generate_prose(rng, 90)[:size] for size in (199, 200, 300)
    )
    texts = [
        f"1{below_limit}2",
        f"3{below_limit}4",
        f"5{at_limit}6",
        at_limit,
        to_split,
        to_split[:150],
        to_split[150:],
    ]
    texts += ["q" * 200, "r" * 201, *generate_mixed_texts()]
    actual = collect_sorted_by_id(
        repeated_passages(spark, folder_of(documents=documents(spark, texts)))
    )
    assert [row.n_removed for row in actual[:9]] == [0, 0, 200, 200, 0, 0, 0, 0, 201]
    for row, text, (spans, retained) in zip(
        actual, texts, reference_repeats(texts, 200), strict=True
    ):
        size = len((text or "").encode())
        assert row[1:] == (
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )


@pytest.mark.parametrize("length", [20, 120])
def test_splitting_skewed_anchors_preserves_spans(spark, length):
    rng = random.Random(length)
    shared_text = generate_prose(rng, 40)[: length - 6]

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, length)))

    texts = [generate_noise() + shared_text + generate_noise() for _ in range(150)]
    with configured(spark, {SORT_SEGMENTS.key: 25, BLOCK_BYTES.key: 2_000}):
        actual = collect_sorted_by_id(
            find_duplicate_spans(documents(spark, texts), length)
        )
    assert [(row.spans, row.kept) for row in actual] == list(
        reference_repeats(texts, length)
    )


def test_span_removal_preserves_columns_and_utf8_boundaries_and_drops_emptied_rows(
    spark,
):
    passage = generate_prose(random.Random(0), 50)
    rows = [
        (1, f"a {passage}é b", 0),
        (None, f"c{passage}è d", 0),
        (2, None, 9),
        (3, "", None),
    ]
    input_df = table(
        spark,
        "doc_id bigint, text string, n_chars bigint",
        rows + [(4, passage, 0)] * 2,
    )
    deduplicated_df = remove_duplicate_spans(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(1, "a  b", 4), (2, None, None), (3, "", 0), (None, "c d", 3)]
    assert [row[:3] for row in collect_sorted_by_id(deduplicated_df)] == expected


def test_empty_input_returns_no_spans(spark):
    assert find_duplicate_spans(documents(spark, [])).collect() == []
