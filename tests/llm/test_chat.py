"""Round-trip tests for formatting and parsing chat transcripts. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from evenstep.llm.chat import audit_chats, format_chats, parse_turns
from evenstep.session import configured
from tests.llm.corpus import collect_sorted_by_id, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    "\n",
    *r"<turn> </turn> <say> <\say> <\\/turn> \ < é😀 say> $1".split(),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 2, "assistant", "a </turn>"),
        (1, 0, "user", "é?"),
        (1, 1, "assistant", "yes"),
    ]
    (chat,) = format_chats(table(spark, TURNS_SCHEMA, rows)).collect()
    assert (
        chat.text
        == "<turn>user<say>é?</turn>\n<turn>assistant<say>yes<say>a <\\/turn></turn>\n"
    )
    loss_texts = [
        chat.text[start : start + length] for start, length in chat.loss_spans
    ]
    assert loss_texts == ["yes", "a <\\/turn>"]


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_round_trips_adversarial_text_nulls_ties_and_duplicates(spark, turns_per_part):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "<say>", None]
    texts = [None, "", "w" * 200_000] + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=6)) for _ in range(90)
    ]
    rows = [
        (rng.choice([None, *range(20)]), rng.choice([None, *range(-3, 9)]), role, text)
        for role, text in zip(rng.choices(roles, k=279), texts * 3)
    ]
    rows += rows[:10]

    sorted_rows = sorted(
        (
            99 if conv_id is None else conv_id,
            99 if turn is None else turn,
            role or "",
            text or "",
        )
        for conv_id, turn, role, text in rows
    )
    expected = []
    for _, conv_rows in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [row[2:] for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append((len(turns), digest(lines), len(loss_text), digest(loss_text)))

    chats = format_chats(
        table(spark, TURNS_SCHEMA, rows), turns_per_part=turns_per_part
    )
    assert [
        tuple(row[1:5]) for row in collect_sorted_by_id(audit_chats(chats))
    ] == expected


def test_splits_large_conversation_into_bounded_parts_without_python_udfs(spark):
    turns = spark.range(3_000).selectExpr(
        "1 conv_id", "id turn", "'user' role", "'hi' text"
    )
    chats = format_chats(turns).select(parse_turns(col("text")))
    assert sorted(len(row[0]) for row in chats.collect()) == [184] + [256] * 11
    assert "Python" not in chats._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("turns_per_part", [1, 3, 20])
def test_concatenated_parts_match_unsplit_transcript_and_loss_spans(
    spark, turns_per_part
):
    rng = random.Random(2)
    roles = rng.choices(["assistant", "assistant", "<say>", None], k=60)
    rows = [
        (1, turn, role, "".join(rng.choices(TEXT_FRAGMENTS, k=3)))
        for turn, role in enumerate(roles)
    ]
    turns = table(spark, TURNS_SCHEMA, rows)
    (unsplit,) = format_chats(turns).collect()
    text, spans = "", []
    for part in (
        format_chats(turns, turns_per_part=turns_per_part).orderBy("part").collect()
    ):
        spans += [(len(text) + start, length) for start, length in part.loss_spans]
        text += part.text
    assert (text, spans) == (unsplit.text, unsplit.loss_spans)


def test_turn_number_gaps_do_not_split_conversation_or_prevent_merging(spark):
    rows = [(1, -900, "user", "a"), (1, 10**12, "user", "b"), (1, None, "user", "c")]
    (chat,) = format_chats(table(spark, TURNS_SCHEMA, rows)).collect()
    assert (chat.part, chat.text) == (0, "<turn>user<say>a<say>b<say>c</turn>\n")


@pytest.mark.parametrize("number", ["bigint(NULL)", "id * id"])
def test_part_sizes_are_independent_of_turn_numbering(spark, number, tiny_limits):
    columns = (
        "IF(id < 900, NULL, 1) conv_id",
        f"{number} turn",
        "'user' role",
        "1000 + id text",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chats = format_chats(spark.range(910).selectExpr(*columns), turns_per_part=100)
    parts = chats.orderBy("conv_id", "part").select(
        "part", parse_turns(col("text"))["text"]
    )
    texts = [str(1000 + i) for i in range(910)]
    assert parts.collect() == [(n % 9, texts[100 * n :][:100]) for n in range(10)]


def test_empty_input_returns_no_conversations(spark):
    assert audit_chats(format_chats(table(spark, TURNS_SCHEMA, []))).collect() == []
