"""End-to-end tests for each text CLI command, using small synthetic tables."""

import random
from itertools import count

import pytest

from evenstep.llm import cli
from evenstep.llm.warc import read_archives
from tests.llm.corpus import collect_sorted_by_id, generate_prose, table

RNG = random.Random(0)
FIRST = generate_prose(RNG, 100)
SECOND = generate_prose(RNG, 100, "ru")
ITEM = generate_prose(RNG, 13, "ru")
TEXTS = [FIRST, FIRST, f"{SECOND} {ITEM}", "to the"]
BENCHMARK_ARGS = "--benchmark ~/items.parquet"


@pytest.fixture
def run(spark, folder_of):
    """Run a command on a table and read its output; ``~`` expands to the data directory."""
    documents = [*zip(range(4), TEXTS, ["en", "en", "ru", "en"], "aabb")]
    data_dir = folder_of(
        documents=table(
            spark, "doc_id bigint, text string, lang string, source string", documents
        ),
        items=table(spark, "item_id bigint, text string", [(0, ITEM)]),
        pages=spark.sql(
            "SELECT 1L page_id, 'u' url, '<nav>Home</nav><article>Hello' html"
        ),
        turns=spark.sql("SELECT 1L conv_id, 0 turn, 'tutor' role, 'Hello' text"),
    )
    run_ids = count()

    def run_command(command, table_name, options="", subfolder=""):
        output_dir = f"{data_dir}/output-{next(run_ids)}"
        args = [arg.replace("~", data_dir) for arg in options.split()]
        cli.main([command, f"{data_dir}/{table_name}.parquet", output_dir, *args])
        return spark.read.parquet(f"{output_dir}/{subfolder}")

    return run_command


@pytest.mark.parametrize(
    ("command", "options", "texts"),
    [
        ("filter", "", TEXTS[:3]),
        ("deduplicate", "--percent 90", TEXTS[1:]),
        ("cut-repeats", "--bytes 100", TEXTS[2:]),
        ("decontaminate", BENCHMARK_ARGS, [FIRST, FIRST, TEXTS[3]]),
        (
            "decontaminate",
            f"{BENCHMARK_ARGS} --cut",
            [FIRST, FIRST, f"{SECOND} ", TEXTS[3]],
        ),
        ("mix", "--weight a=1 --others 0 --budget 2 --epochs 2", [FIRST] * 4),
    ],
    ids=["filter", "deduplicate", "cut-repeats", "drop items", "cut items", "mix"],
)
def test_command_outputs_expected_texts(run, command, options, texts):
    assert [
        row.text for row in collect_sorted_by_id(run(command, "documents", options))
    ] == texts


def test_models_train_on_input_or_separate_table(run):
    predictions = collect_sorted_by_id(run("languages", "documents"))
    assert [row.prediction.lang for row in predictions] == [
        row.lang for row in predictions
    ]
    scores = collect_sorted_by_id(run("score", "documents", "--train ~/items.parquet"))
    assert [row.n_known > 1 for row in scores] == [False, False, True, False]


def test_extract_archive_and_chats_commands(run):
    assert run("extract", "pages").first().text == "Hello"
    record = read_archives(run("archive", "pages", subfolder="index")).first()
    assert record.payload.endswith(b"<article>Hello")
    assert run("chats", "turns", "--trained-role tutor").first().loss_spans == [(16, 5)]


def test_rejects_existing_output_path(spark, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["filter", f"{tmp_path}/missing", str(tmp_path)])
