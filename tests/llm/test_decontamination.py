"""Test benchmark overlap against a brute-force n-gram search. All benchmark items are synthetic."""

import hashlib
import random
import re

import pytest

from evenstep.llm.decontamination import Benchmark
from evenstep.llm.queries import benchmark_overlap
from evenstep.session import configured
from evenstep.settings import BROADCAST_BYTES
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    lower_ascii,
    generate_mixed_texts,
    generate_prose,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_overlap(texts, items):
    ngram_index = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield len(words), len(matched_positions), len(matched_ids), digest, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 3_000])
def test_query_finds_all_benchmark_matches(spark, folder_of, broadcast_bytes):
    rng = random.Random(2)
    long_item = generate_prose(rng, 40, "de")
    ngram = generate_prose(rng, 13)
    items = [
        (10, long_item),
        (9, long_item),
        (2, ngram),
        (2, ngram),
        (3, "Tiny, É item"),
        (4, None),
    ]
    items += [(5, "?!"), (None, "two words")]
    texts = [
        f"{generate_prose(rng, 247)} {ngram}",
        f"{generate_prose(rng, 248)} {ngram}",
        ngram.replace(" ", " -\n"),
    ]
    texts += [
        ngram.upper(),
        *ngram.split(" ", 1),
        f"TINY É item; {long_item[30:]}",
        *generate_mixed_texts(),
    ]
    data_dir = folder_of(
        documents=documents(spark, texts), benchmark=table(spark, ITEMS_SCHEMA, items)
    )
    with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        actual = collect_sorted_by_id(benchmark_overlap(spark, data_dir))
    assert [row.contaminated for row in actual[:7]] == [
        True,
        False,
        True,
        True,
        False,
        False,
        True,
    ]
    assert [row[1:] for row in actual] == list(reference_overlap(texts, items))


def test_removes_only_contaminated_documents_or_spans(spark):
    benchmark = Benchmark(table(spark, ITEMS_SCHEMA, [(1, "what is two plus two")]))
    rows = [
        (1, "é, WHAT is two-plus two? Four.", 30),
        (2, None, None),
        (None, "clean", 5),
    ]
    input_df = table(
        spark, "doc_id bigint, text string, n_chars bigint", rows + rows[2:]
    )
    filtered_df = benchmark.drop_documents(input_df)
    redacted_df = benchmark.cut_spans(input_df)
    assert filtered_df.columns == redacted_df.columns == input_df.columns
    assert (
        collect_sorted_by_id(filtered_df)
        == collect_sorted_by_id(input_df)[1:]
        == collect_sorted_by_id(redacted_df)[1:]
    )
    assert collect_sorted_by_id(redacted_df)[0][:3] == (1, "é, ? Four.", 10)


def test_empty_tables(spark):
    empty_benchmark = Benchmark(table(spark, ITEMS_SCHEMA, []))
    assert empty_benchmark.find(documents(spark, ["some words"])).first()[1:] == (
        2,
        [],
        [],
        False,
    )
    assert empty_benchmark.find(documents(spark, [])).collect() == []
