"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Count shingles across the corpus and sort each document's set by ascending frequency. Two
   similar sets must share an item in their short prefixes (prefix filtering), so a document whose
   prefix items occur nowhere else is pruned.
2. Represent identical sets by the document with the minimum id.
3. Group the remaining sets by the *leader* of each prefix item, the minimum document id with that
   item. Near-duplicates share most leaders, so a set is shuffled a few times, not once per item.
4. Self-join each leader's sets in a prefix tree (``set_trie``), which emits at most one edge per
   set. A group too large for one task is salted into slices; members left outside its largest
   component are then compared against every slice.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    collect_list,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.functions import col

from evenstep.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    owners,
    to_list_array,
)
from evenstep.llm.components import find_connected_components
from evenstep.llm.counting import Corpus
from evenstep.llm.set_trie import SetTrie
from evenstep.llm.tables import with_group_totals
from evenstep.llm.words import TextBuffer, WordSpans
from evenstep.operators.joins import join_salted, join_stored
from evenstep.settings import Limit
from evenstep.sources.files import WorkTables

# Target number of shingles per slice (salt bucket) of a candidate group.
SLICE_SHINGLES = Limit("spark.evenstep.llm.sliceShingles", 2**20)

# Minimum weight of a set when sizing slices, which bounds the number of sets per slice.
_LEAST_WEIGHT = 1_024

# One in this many members is replicated to a second slice so that components merge across slices.
_VISITOR_EVERY = 8

# An item packs a shingle's hash into the low bits and the bit length of its count into the high
# bits, so rare shingles sort first.
_HASH_BITS = 57

_SETS = """doc_id bigint, n_shingles bigint, fingerprint binary, n_items bigint,
    prefix array<bigint>, items array<bigint>"""


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's minimum id) per row.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set contains its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if that is shorter. Two
    documents match if their intersection is at least ``percent`` percent of their union. Shingles
    are compared by hash; otherwise the join is exact.

    A text that is null or has no words has an empty set and matches nothing. Rows that share an id
    are treated as one document, with the matches of all its texts. A null id matches nothing and
    has no component.

    :param count_links: add ``n_links``, the number of other documents that each document matches.
        If an id has several different texts, only one is used. Pairs are never materialized, but
        unlike clustering, this takes time quadratic in the number of distinct near-duplicates in
        a group.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    with WorkTables(documents.sparkSession, "jaccard") as work_tables:
        sorted_sets = Corpus(documents).with_own_counts(
            partial(_Shingles, size=shingle_words),
            partial(_order_sets, percent=percent),
            _SETS,
        )
        sets = work_tables.store(sorted_sets)
        candidate_sets = _deduplicate_sets(
            sets.dropna(subset=["doc_id", "fingerprint"]), work_tables
        )
        roots = _find_component_roots(candidate_sets, percent, work_tables)
        clusters = _with_component_id(sets.select("doc_id", "n_shingles"), roots)
        if count_links:
            link_counts = _count_links(candidate_sets, percent, work_tables)
            clusters = clusters.join(link_counts, "doc_id", "left").fillna(
                {"n_links": 0}
            )
        return work_tables.keep(work_tables.store(clusters))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the minimum-id row of each ``cluster_near_duplicates`` cluster, with all columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(documents, shingle_words, percent).dropna(
        subset="doc_id"
    )
    is_root = col("doc_id") == col("component_id")
    root_counts = clusters.filter(is_root).groupBy("doc_id").count()
    duplicate_ids = root_counts.filter(col("count") > 1).select("doc_id")
    packed_df = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    deduplicated_df = join_stored(
        packed_df, clusters.filter(~is_root).select("doc_id"), ["doc_id"], "left_anti"
    )
    if not duplicate_ids.isEmpty():
        first_row = min_by("row", struct("row.text")).alias("row")
        first_rows_df = (
            deduplicated_df.join(duplicate_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
        deduplicated_df = deduplicated_df.join(
            duplicate_ids, "doc_id", "left_anti"
        ).unionByName(first_rows_df)
    return deduplicated_df.select("row.*")


class _Shingles:
    """The distinct shingle hashes of each text in a batch."""

    def __init__(self, texts: TextBuffer, size: int) -> None:
        words = WordSpans(texts.lowered())
        ngram_starts, hashes = words.ngrams(size)
        sets = [
            np.sort(doc_hashes)
            for doc_hashes in np.split(
                hashes, ngram_starts.searchsorted(words.offsets[1:-1])
            )
        ]
        sets = [
            np.append(doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]])
            for doc_hashes in sets
        ]
        word_counts = np.diff(words.offsets)
        for doc_index in np.flatnonzero((word_counts > 0) & (word_counts < size)):
            full_text = words.phrase(words.offsets[doc_index], word_counts[doc_index])
            sets[doc_index] = np.array([xxhash.xxh3_64_intdigest(full_text)], np.uint64)
        self.keys = np.concatenate(sets)
        self.offsets = lengths_to_offsets([len(doc_hashes) for doc_hashes in sets])


def _order_sets(
    block: pa.Table, shingles: _Shingles, counts: np.ndarray, percent: int
) -> pa.Table:
    """Return each set's shared items in global sort order, or no items if it cannot match."""
    bit_lengths = np.frexp(counts)[1].astype(np.int64)
    items = bit_lengths << _HASH_BITS | (shingles.keys >> (64 - _HASH_BITS)).astype(
        np.int64
    )
    split_indices = shingles.offsets[1:-1]
    sets, prefixes = [], []
    for doc_items, doc_counts in zip(
        np.split(items, split_indices), np.split(counts, split_indices)
    ):
        shared_items = doc_items[doc_counts > 1]
        overlap_slack = len(shared_items) - (len(doc_items) * percent + 99) // 100
        sets.append(np.sort(shared_items) if overlap_slack >= 0 else shared_items[:0])
        prefixes.append(sets[-1][: overlap_slack + 1])
    fingerprints = [
        xxhash.xxh3_128_digest(doc_items) if len(doc_items) else None
        for doc_items in sets
    ]
    n_items = np.array([len(doc_items) for doc_items in sets])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": np.diff(shingles.offsets),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "n_items": n_items,
            "prefix": to_list_array(
                np.concatenate(prefixes), lengths_to_offsets([len(p) for p in prefixes])
            ),
            "items": to_list_array(np.concatenate(sets), lengths_to_offsets(n_items)),
        }
    )


def _deduplicate_sets(sets: DataFrame, work_tables: WorkTables) -> DataFrame:
    """Drop duplicate rows, shuffling the item arrays only if duplicates exist."""
    dedup_keys = ["doc_id", "fingerprint", "n_shingles"]
    if sets.groupBy(dedup_keys).count().filter(col("count") > 1).isEmpty():
        return sets
    return work_tables.store(sets.dropDuplicates(dedup_keys))


def _grouped(sets: DataFrame, work_tables: WorkTables) -> tuple[DataFrame, DataFrame]:
    """Return each set's ``root`` (minimum id of identical sets) and the roots' candidate groups."""
    # Sets with the same shared items are identical only if neither has a unique item.
    discriminator = when(col("n_items") < col("n_shingles"), col("doc_id"))
    set_keys = sets.select(
        "doc_id", struct("fingerprint", discriminator.alias("private")).alias("set")
    )
    set_roots = work_tables.store(
        with_group_totals(set_keys, "set", "doc_id", root=(F.min, "doc_id"))
    )
    distinct_sets = sets.join(
        set_roots.filter(col("doc_id") == col("root")), "doc_id", "left_semi"
    )
    return set_roots, work_tables.store(
        _with_salt(_build_candidate_groups(distinct_sets), "slice")
    )


def _find_component_roots(
    sets: DataFrame, percent: int, work_tables: WorkTables
) -> DataFrame:
    """Return ``(node, root)`` for each document connected to one with a smaller id."""
    set_roots, members = _grouped(sets, work_tables)
    duplicate_edges = set_roots.filter(col("doc_id") != col("root")).select(
        col("doc_id").alias("node"), "root"
    )
    is_replicated = pmod(xxhash64("doc_id", lit("visitor")), lit(_VISITOR_EVERY)) == 0
    replica_slice = when(is_replicated, _hash_salt("visited", col("slices"))).otherwise(
        col("slice")
    )
    cell_ids = explode(array_distinct(array("slice", replica_slice))).alias("cell")
    cells = members.select(
        "leader", cell_ids, "doc_id", col("doc_id").alias("component_id")
    )
    roots = find_connected_components(
        _join_cells(cells, sets, percent).unionByName(duplicate_edges), work_tables
    )

    salted_members = members.filter(col("slices") > 1)
    if salted_members.isEmpty():
        return roots
    cells = _build_outlier_cells(
        work_tables.store(_with_component_id(salted_members, roots)), work_tables
    )
    missed_edges = work_tables.store(_join_cells(cells, sets, percent))
    return (
        roots
        if missed_edges.isEmpty()
        else find_connected_components(roots.unionByName(missed_edges), work_tables)
    )


def _build_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return ``(leader, doc_id, weight)``, where sets with a common prefix item share a leader."""
    weight = greatest("n_items", lit(_LEAST_WEIGHT)).alias("weight")
    postings = sets.select("doc_id", weight, explode("prefix").alias("item"))
    postings_with_leader = with_group_totals(
        postings, "item", "doc_id", leader=(F.min, "doc_id"), last=(F.max, "doc_id")
    )
    shared_postings = postings_with_leader.filter(col("leader") != col("last"))
    return shared_postings.groupBy("leader", "doc_id").agg(
        F.max("weight").alias("weight")
    )


def _with_salt(members: DataFrame, name: str) -> DataFrame:
    """Add each member's salt as column ``name`` and its group's bucket count as ``{name}s``."""
    members_with_load = with_group_totals(
        members, "leader", "doc_id", load=(F.sum, "weight")
    )
    n_buckets = ceil(col("load") / SLICE_SHINGLES.get(members.sparkSession))
    return members_with_load.withColumns(
        {name: _hash_salt(name, n_buckets), f"{name}s": n_buckets}
    ).drop("load")


def _hash_salt(seed: str, count: Column) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), count)


def _explode_salts(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _build_outlier_cells(members: DataFrame, work_tables: WorkTables) -> DataFrame:
    """Build cells that pair members outside a group's largest component with the whole group."""
    component_sizes = members.groupBy("leader", "component_id").count()
    largest_component = max_by("component_id", struct("count", "component_id")).alias(
        "main"
    )
    main_components = work_tables.store(
        component_sizes.groupBy("leader").agg(largest_component)
    )
    outliers = join_stored(members, main_components, ["leader"]).filter(
        col("component_id") != col("main")
    )
    salted_outliers = work_tables.store(_with_salt(outliers, "band"))
    band_counts = work_tables.store(
        salted_outliers.select("leader", "bands").distinct()
    )
    replicated_members = join_stored(members, band_counts, ["leader"]).withColumn(
        "band", _explode_salts("bands")
    )
    replicated_outliers = salted_outliers.withColumn("slice", _explode_salts("slices"))
    cell_id = (col("slice") * col("bands") + col("band")).alias("cell")
    assignments = replicated_members.unionByName(
        replicated_outliers, allowMissingColumns=True
    )
    return assignments.select("leader", cell_id, "doc_id", "component_id").distinct()


def _join_cells(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(node, root)`` edges that span the components within each ``(leader, cell)``."""

    def find_edges(cell: pa.Table) -> pa.Table:
        old_ids = cell["component_id"].to_numpy()
        new_ids = _build_trie(cell).classes(old_ids, percent)
        return pa.table(
            {"node": old_ids[new_ids != old_ids], "root": new_ids[new_ids != old_ids]}
        )

    cells_with_items = cells.join(
        sets.select("doc_id", "n_shingles", "items"), "doc_id"
    )
    return cells_with_items.groupBy("leader", "cell").applyInArrow(
        find_edges, "node bigint, root bigint"
    )


def _count_links(sets: DataFrame, percent: int, work_tables: WorkTables) -> DataFrame:
    """Return ``(doc_id, n_links)``, counting matches in one cell per pair of a group's slices."""
    first_set = min_by(struct("*"), struct("fingerprint", "n_shingles")).alias("set")
    sets = work_tables.store(sets.groupBy("doc_id").agg(first_set).select("set.*"))
    set_roots, members = _grouped(sets, work_tables)
    copy_counts = work_tables.store(
        set_roots.groupBy("root").agg(F.count("*").alias("copies"))
    )
    leaders = members.groupBy("doc_id").agg(collect_list("leader").alias("leaders"))
    enriched_sets = sets.join(leaders, "doc_id").join(
        copy_counts, col("doc_id") == col("root")
    )
    cells = members.withColumn("other", _explode_salts("slices")).join(
        enriched_sets, "doc_id"
    )
    match_counts = (
        cells.withColumn("cell", sort_array(array("slice", "other")))
        .groupBy("leader", "cell")
        .applyInArrow(
            lambda cell: _count_cell_matches(cell, percent),
            "root bigint, partners bigint",
        )
        .groupBy("root")
        .agg(F.sum("partners").alias("partners"))
    )
    n_links = (col("copies") - 1 + zeroifnull("partners")).alias("n_links")
    links_per_root = work_tables.store(
        copy_counts.join(match_counts, "root", "left").select("root", n_links)
    )
    return join_salted(set_roots, links_per_root, ["root"]).select("doc_id", "n_links")


def _count_cell_matches(cell: pa.Table, percent: int) -> pa.Table:
    """Count the documents that match each set, excluding pairs counted in another cell.

    A pair is excluded if it also shares a smaller leader, or if the cell covers two slices and
    both sets are in the same one.
    """
    (leaders, offsets), slices = (
        from_list_array(cell["leaders"]),
        cell["slice"].to_numpy(),
    )
    is_smaller = leaders < cell["leader"][0].as_py()
    smaller_leaders, leader_indices = np.unique(
        leaders[is_smaller], return_inverse=True
    )
    membership = np.zeros((len(smaller_leaders), len(cell)), bool)
    membership[leader_indices, owners(offsets)[is_smaller]] = True

    copy_counts = cell["copies"].to_numpy()
    match_counts = np.zeros(len(cell), np.int64)
    for set_index, matches in _build_trie(cell).links(percent):
        counted_elsewhere = membership[membership[:, set_index]].any(axis=0)
        counted_elsewhere |= (slices == slices[set_index]) & (np.ptp(slices) > 0)
        local_matches = matches[~counted_elsewhere[matches]]
        match_counts[set_index] += copy_counts[local_matches].sum()
        match_counts[local_matches] += copy_counts[set_index]
    return pa.table({"root": cell["root"], "partners": match_counts})


def _build_trie(cell: pa.Table) -> SetTrie:
    return SetTrie(*from_list_array(cell["items"]), cell["n_shingles"].to_numpy())


def _with_component_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = df.join(
        roots.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left"
    )
    return joined_df.withColumn("component_id", coalesce("root", "doc_id")).drop("root")
