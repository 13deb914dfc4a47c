"""Test the trie-based Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from evenstep.llm.arrays import lengths_to_offsets
from evenstep.llm.components import find_connected_components
from evenstep.llm.counting import BLOCK_BYTES
from evenstep.llm.jaccard import (
    SLICE_SHINGLES,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from evenstep.llm.queries import jaccard_join
from evenstep.llm.set_trie import SetTrie
from evenstep.session import configured
from evenstep.sources.files import WorkTables
from tests.llm.corpus import (
    WORD_PATTERN,
    collect_sorted_by_id,
    documents,
    make_near_duplicate,
    lower_ascii,
    generate_mixed_texts,
    generate_prose,
    table,
)


def reference_similar_pairs(sets, percent):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        sizes = sorted((len(left), len(right)))
        if sizes[0] and 100 * sizes[0] >= percent * sizes[1]:
            intersection_size = len(left & right)
            if 100 * intersection_size >= percent * (sum(sizes) - intersection_size):
                yield i, j


def reference_clusters(sets, percent):
    labels = list(range(len(sets)))
    for i, j in reference_similar_pairs(sets, percent):
        merged = {labels[i], labels[j]}
        labels = [min(merged) if label in merged else label for label in labels]
    return labels


def reference_shingle_sets(texts, size):
    sets = []
    for words in (WORD_PATTERN.findall(lower_ascii(text)) for text in texts):
        starts = range(max(1, len(words) - size + 1) if words else 0)
        sets.append({tuple(words[start : start + size]) for start in starts})
    return sets


def reference_result(texts, size, percent):
    sets = reference_shingle_sets(texts, size)
    return list(
        zip(range(len(sets)), map(len, sets), reference_clusters(sets, percent))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=14),
    st.sampled_from([1, 23]),
    st.integers(30, 100),
)
def test_trie_clusters_and_edges_match_brute_force(base_sets, scale, percent):
    sets = [
        {scale * value + offset for value in base_set for offset in range(scale)}
        for base_set in base_sets
    ]
    sizes = np.array([len(elements) for elements in sets])
    trie = SetTrie(
        np.concatenate([sorted(elements) for elements in sets]),
        lengths_to_offsets(sizes),
        sizes,
    )
    assert trie.classes(np.arange(len(sets)), percent).tolist() == reference_clusters(
        sets, percent
    )
    edges = [
        (min(i, j), max(i, j))
        for i, neighbors in trie.links(percent)
        for j in neighbors
    ]
    assert sorted(edges) == list(reference_similar_pairs(sets, percent))


def test_query_matches_brute_force_including_at_threshold(spark, folder_of, sample):
    words = [f"w{i}" for i in range(12)]
    boundary_texts = [
        " ".join(words),
        " ".join(words[:-1]).upper(),
        " ".join(words[:-2]),
    ]
    texts = (
        boundary_texts
        + generate_mixed_texts()
        + [row["text"] for row in sample("documents")]
    )
    actual = collect_sorted_by_id(
        jaccard_join(spark, folder_of(documents=documents(spark, texts)))
    )
    assert [row.component_id for row in actual[:3]] == [0, 0, 2]
    assert list(map(tuple, actual)) == reference_result(texts, 3, 90)


def test_sliced_join_of_skewed_group_preserves_all_edges(spark):
    rng = random.Random(3)
    base_text = generate_prose(rng, 100)
    texts = [make_near_duplicate(rng, base_text, rng.randint(1, 4)) for _ in range(120)]
    texts += [make_near_duplicate(rng, rng.choice(texts), 2) for _ in range(40)] + [
        texts[5]
    ] * 50
    with configured(spark, {SLICE_SHINGLES.key: 12_000, BLOCK_BYTES.key: 20_000}):
        actual = collect_sorted_by_id(
            cluster_near_duplicates(documents(spark, texts), count_links=True)
        )
    assert [row[:3] for row in actual] == reference_result(texts, 5, 80)
    degrees = Counter(
        node
        for edge in reference_similar_pairs(reference_shingle_sets(texts, 5), 80)
        for node in edge
    )
    assert [row.n_links for row in actual] == [degrees[row.doc_id] for row in actual]


def test_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(51, 50)]
    with WorkTables(spark, "chain") as work_tables:
        roots = find_connected_components(
            spark.createDataFrame(edges, "node bigint, root bigint"), work_tables
        )
        assert dict(roots.collect()) == dict.fromkeys(range(1, 40), 0) | {51: 50}


def test_drop_near_duplicates_handles_duplicate_and_null_ids(spark):
    text = generate_prose(random.Random(0), 50)
    rows = [
        (7, text),
        (3, text),
        (3, text),
        (None, text),
        (4, None),
        (5, ""),
        (6, "other"),
    ]
    input_df = table(spark, "doc_id bigint, text string", rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        3,
        4,
        5,
        6,
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
