"""Test the pipeline end to end on a corpus with one injected defect per stage."""

import random

import corpus_pipeline
from tests.llm.corpus import make_near_duplicate, generate_prose, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEMS_SCHEMA = "item_id bigint, text string"


def test_applies_every_stage_and_keeps_clean_documents(spark, folder_of):
    rng = random.Random(0)
    clean = [generate_prose(rng, 120) for _ in range(20)] + [
        generate_prose(rng, 30_000)
    ]
    passage, item, prefix, suffix = (
        generate_prose(rng, size) for size in (60, 20, 70, 70)
    )
    defective = [
        None,
        "",
        "1234 ...",
        clean[0],
        make_near_duplicate(rng, clean[1], 1),
        f"{generate_prose(rng, 40)} {item}",
    ]
    texts = [*clean, f"{prefix}:{passage}", f"{passage};{suffix}", *defective]
    rows = [(i, text, "en", "small", None) for i, text in enumerate(texts)]
    rows += [rows[2], (None, generate_prose(rng, 90_000), None, None, None)]
    input_df = table(spark, DOCUMENTS_SCHEMA, rows)

    data_dir = folder_of(
        documents=input_df, benchmark=table(spark, ITEMS_SCHEMA, [(0, item)])
    )
    mix_df = corpus_pipeline.run(spark, data_dir)
    assert mix_df.columns == [*input_df.columns, "epoch"]
    actual = (
        mix_df.filter("source = 'small'")
        .select("doc_id", "text", "n_chars", "epoch")
        .collect()
    )
    expected_docs = enumerate([*clean, f"{prefix}:", f";{suffix}"])
    assert sorted(actual) == [
        (i, text, len(text), n) for i, text in expected_docs for n in (0, 1)
    ]


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(spark):
    # Synthetic passages of one-letter words: 51 words take only 101 bytes.
    rng = random.Random(1)
    over_limit, longer, at_limit, unique = (
        " ".join(rng.choices("abcdefgh", k=k)) for k in (51, 90, 50, 60)
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit} four",
        longer,
        f"{longer} five",
    ]
    unchanged = [f"six {at_limit}", f"seven {at_limit}", unique, None]
    input_df = table(
        spark, "doc_id bigint, text string", list(enumerate(texts + unchanged))
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, input_df, "")
    actual = dict(deduplicated_df.select("doc_id", "text").collect())
    assert actual == {0: "one  two", 1: "three  four", 3: " five"} | dict(
        enumerate(unchanged, start=4)
    )


def test_empty_corpus_returns_no_rows(spark, folder_of):
    data_dir = folder_of(
        documents=table(spark, DOCUMENTS_SCHEMA, []),
        benchmark=table(spark, ITEMS_SCHEMA, []),
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
