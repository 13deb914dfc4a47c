"""Test skew handling: copies of a heavily duplicated synthetic row must not all go to one task."""

import random

import pyarrow as pa
import pytest

from evenstep.llm import jaccard
from evenstep.llm.class_model import ClassModel
from evenstep.llm.counting import BLOCK_BYTES, Corpus
from evenstep.llm.repeats import remove_duplicate_spans
from evenstep.session import configured
from tests.llm.corpus import generate_prose, table

ROW_SCHEMA = "doc_id bigint, text string, place bigint"
NUM_COPIES = 600

_rng = random.Random(0)
HOT, *OTHERS = (generate_prose(_rng, 60) for _ in range(41))


@pytest.fixture(params=[7_000, None])
def hot_id(request):
    return request.param


@pytest.fixture
def crowded(spark, hot_id):
    """Yield a DataFrame skewed towards ``hot_id``.

    It contains distinct texts, a near-duplicate of the hot text, many copies of the hot row,
    and short texts that share its ID.
    """
    rows = [*enumerate(OTHERS), (99, f"{HOT} more")]
    rows += [(hot_id, HOT)] * NUM_COPIES + [(hot_id, "short")] * 3
    with configured(spark, {BLOCK_BYTES.key: 20_000}):
        yield table(
            spark, ROW_SCHEMA, [(*row, index) for index, row in enumerate(rows)]
        )


def test_duplicate_rows_are_distributed_across_blocks(spark, crowded):
    empty_df = spark.range(0).toDF("block")
    sizes = Corpus(crowded).meet(
        empty_df, lambda block, _: pa.table({"n": [len(block)]}), "n long"
    )
    sizes = [row.n for row in sizes.collect()]
    assert sum(sizes) == crowded.count() and max(sizes) < NUM_COPIES / 5


def test_span_removal_is_consistent_across_blocks_and_preserves_columns(
    crowded, hot_id
):
    expected = [(index, text, index) for index, text in enumerate(OTHERS)] + [
        (99, " more", 40)
    ]
    expected += [(hot_id, "short", 41 + NUM_COPIES + offset) for offset in range(3)]
    assert [
        row[:3] for row in remove_duplicate_spans(crowded).orderBy("place").collect()
    ] == expected


def test_duplicate_rows_get_equal_scores_across_blocks(crowded):
    scores = (
        ClassModel.fit(crowded.select("text"), n_classes=4).score(crowded).collect()
    )
    hot_scores = [
        row.score
        for row in scores
        if row.doc_id not in range(100) and row.n_tokens == 61
    ]
    assert hot_scores == pytest.approx([hot_scores[0]] * NUM_COPIES)


def test_rows_are_deduplicated_before_prefix_tree_join(crowded, hot_id, monkeypatch):
    join_cells, input_counts = jaccard._join_cells, []

    def join_cells_spy(cells, sets, percent):
        input_counts.append(sets.count())
        return join_cells(cells, sets, percent)

    monkeypatch.setattr(jaccard, "_join_cells", join_cells_spy)
    clustered_rows = jaccard.cluster_near_duplicates(crowded).collect()
    component_ids = [row.component_id for row in clustered_rows if row.doc_id == hot_id]
    assert component_ids == [99 if hot_id else None] * (NUM_COPIES + 3)
    assert max(input_counts) <= 3
