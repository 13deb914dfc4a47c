"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import os
import signal
import time
from threading import Thread

import pyarrow.parquet as pq
import pytest

from evenstep import cli, resample
from evenstep.plans.streams_sql import (
    END_TO_END_JOB,
    STREAM_DQ_MONITOR,
    STREAM_LATEST_VALUE,
)
from tests.support import assert_results_equal, run_sql, collect_sorted_rows
from tests.tables import RECENT_US, SECOND, breakpoints, reading

EVENTS_ARGS = "~/events --columns user_id value ts"


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    """Return a CLI runner that expands ``~`` to a temp directory seeded with edge-case tables."""
    for name in ("ticks", "breakpoints", "stored_windows", "saved_state", "events"):
        (tmp_path / name).mkdir()
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        pq.write_table(table, tmp_path / name / "rows.parquet")

    def run_command(command, status=0):
        assert (
            cli.main([arg.replace("~", str(tmp_path)) for arg in command.split()])
            == status
        )

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_pipeline_from_ticks_to_validated_table_and_chart(
    run, read, tmp_path, awkward_dir, capsys
):
    run("write --ticks ~/ticks --breakpoints ~/raw --once")
    run("process --breakpoints ~/raw --windows ~/even --once --series 2")
    assert_results_equal(
        read("even").drop("info"), run_sql(END_TO_END_JOB, awkward_dir)
    )
    run("check --windows ~/even")
    run("state --windows ~/even --output ~/held")
    assert collect_sorted_rows(read("held").select("id")) == [("A",), ("B",)]
    run(
        "inspect --breakpoints ~/raw --windows ~/even --id B --chart ~/marks --html ~/chart.html"
    )
    assert read("marks").select("layer").distinct().count() == 4
    assert "<svg" in (tmp_path / "chart.html").read_text()
    run("compact --source ~/even --into ~/compacted")
    assert_results_equal(read("compacted").drop("date"), read("even"))
    stdout = capsys.readouterr().out
    assert all(
        f"Schema of the {component}" in stdout
        for component in ("writer", "processor", "window")
    )


def test_system_command_runs_full_pipeline(run, read, awkward_dir):
    run("system --ticks ~/ticks --breakpoints ~/raw --windows ~/even --seconds 0")
    assert_results_equal(
        read("even").drop("info"), run_sql(END_TO_END_JOB, awkward_dir)
    )


def test_sigterm_stops_stream_gracefully(spark, run, read, tmp_path):
    original_handler = signal.getsignal(signal.SIGTERM)
    commit_path = tmp_path / "raw.checkpoint/commits/0"

    def terminate_after_first_commit():
        while (
            signal.getsignal(signal.SIGTERM) == original_handler
            or not commit_path.exists()
        ):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    Thread(target=terminate_after_first_commit, daemon=True).start()
    run("write --ticks ~/ticks --breakpoints ~/raw")
    assert not spark.streams.active and read("raw").count() == read("ticks").count()


def test_corrupt_table_fails_check_until_rebuilt(run):
    run("check --windows ~/stored_windows", status=1)
    run("rebuild --breakpoints ~/breakpoints --windows ~/stored_windows")
    run("check --windows ~/stored_windows")
    run("repair --windows ~/stored_windows --into ~/mended --quarantine ~/rejected")
    run("check --windows ~/mended")


def test_streaming_and_incremental_resampling_match_for_custom_schema(run, read):
    source_args = f"--breakpoints {EVENTS_ARGS} --window-ms 600000"
    run(f"process {source_args} --windows ~/streamed --once --series 9")
    run(f"increment {source_args} --windows ~/batched --state ~/state --number 1")
    assert not read("streamed").isEmpty()
    assert_results_equal(read("streamed").drop("info"), read("batched").drop("append"))


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (f"import --source {EVENTS_ARGS} --breakpoints ~/t --quarantine ~/q", "t"),
        (
            "rollup --breakpoints ~/breakpoints --into ~/t --once --series 20 --batch-rows 999",
            "t",
        ),
        (
            "alerts --breakpoints ~/breakpoints --into ~/t --once --series 20 --batch-rows 999",
            "t",
        ),
        ("route --breakpoints ~/breakpoints --into ~/t --once", "t/clean"),
        (
            "changes --breakpoints ~/breakpoints --into ~/t --once --series 20 --batch-rows 999",
            "t",
        ),
    ],
)
def test_command_populates_output_table(run, read, command, written):
    run(command)
    assert not read(written).isEmpty()


@pytest.mark.parametrize(
    ("keeping", "reporting", "sql"),
    [
        ("latest --breakpoints ~/breakpoints", "current", STREAM_LATEST_VALUE),
        (
            "monitor --windows ~/stored_windows --series 20",
            "verdicts",
            STREAM_DQ_MONITOR,
        ),
    ],
    ids=["latest", "monitor"],
)
def test_upserted_table_report_matches_reference_sql(
    run, read, awkward_dir, keeping, reporting, sql
):
    run(f"{keeping} --into ~/kept --once")
    run(f"{reporting} --source ~/kept --output ~/report")
    assert_results_equal(read("report"), run_sql(sql, awkward_dir))


def test_batch_jobs_use_new_format_after_migration(spark, run, tmp_path):
    table_args = (
        "--breakpoints ~/breakpoints --windows ~/stored_windows --state ~/saved_state"
    )
    commands = [
        f"migrate {table_args} --into @",
        f"import --source {EVENTS_ARGS} --source-format parquet --breakpoints @/new --quarantine @/odd",
        "takeover --breakpoints @/breakpoints --windows @/stored_windows",
        "repair --windows @/stored_windows --into @/mended --quarantine @/rejected",
        "expire --breakpoints @/breakpoints --before 2024-03-10",
        "increment --breakpoints @/breakpoints --windows @/steps --state @/state --number 1",
        "compact --source @/mended --into @/compacted",
        "rebuild --breakpoints @/breakpoints --windows @/stored_windows --camel-case",
        "check --windows @/stored_windows",
    ]
    for command in commands:
        run(f"{command.replace('@', '~/orc')} --format orc")
    assert {path.suffix for path in (tmp_path / "orc").rglob("part-*")} == {".orc"}
    assert "windowStart" in spark.read.orc(f"{tmp_path}/orc/stored_windows").columns


def test_stream_resumes_from_incremental_state_with_camel_case_columns(
    spark, run, read, tmp_path
):
    later_df = breakpoints(spark, [reading("A", 900, 1)])
    later_df.write.parquet(f"{tmp_path}/later")
    run(
        "increment --breakpoints ~/breakpoints --windows ~/first --state ~/state --number 1"
    )
    options = "--once --series 20 --saved-state ~/state --camel-case"
    run(f"process --breakpoints ~/later --windows ~/rest {options}")
    assert read("rest").columns == ["id", "value", "windowStart", "windowSize", "info"]
    resampled_df = resample(read("breakpoints").union(later_df))
    finalized_df = resampled_df.filter(
        f"unix_micros(window_start) <= {RECENT_US + 840 * SECOND}"
    )
    assert_results_equal(
        read("first").drop("append").union(read("rest").drop("info")), finalized_df
    )


def test_increment_rejects_nested_state_schema(run, read, tmp_path):
    read("saved_state").write.parquet(f"{tmp_path}/state/version=1")
    with pytest.raises(ValueError, match="has no column"):
        run(
            "increment --breakpoints ~/breakpoints --windows ~/even --state ~/state --number 2"
        )


def test_builtin_query_prints_results(run, awkward_dir, capsys):
    run(f"query sanity_check_job --data {awkward_dir}")
    assert "duplicate" in capsys.readouterr().out


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(f"\n{name}\n    " in stdout for name in cli.get_builtin_queries())
