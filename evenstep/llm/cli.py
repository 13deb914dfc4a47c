"""Apply one text operator to a Parquet table and write the result to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from evenstep.llm.chat import format_chats
from evenstep.llm.class_model import ClassModel
from evenstep.llm.decontamination import Benchmark
from evenstep.llm.jaccard import drop_near_duplicates
from evenstep.llm.language import LanguageModel
from evenstep.llm.main_text import extract_text
from evenstep.llm.mixing import DataMixture, named_weights
from evenstep.llm.quality import FilterCascade
from evenstep.llm.repeats import remove_duplicate_spans
from evenstep.llm.warc import write_archives
from evenstep.session import build_session
from evenstep.sources.files import FileSystem, work_scope

# A command returns the DataFrame to write, or None if it writes its own output.
type _Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, failing before any processing if the output path already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session("evenstep.llm")
    if FileSystem(spark, args.output).exists(args.output):
        parser.error(f"{args.output} exists already")
    with work_scope(spark):
        result = args.run(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.output)


def _archive(pages: DataFrame, args: Namespace) -> None:
    """Store pages as compressed WARC files with an index."""
    write_archives(pages, args.output)


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of each page."""
    return extract_text(pages)


def _languages(documents: DataFrame, args: Namespace) -> DataFrame:
    """Add a prediction column with each text's language, score and spans."""
    model = LanguageModel.fit(_load_training_data(documents, args))
    return documents.withColumn("prediction", model.identify(col("text")))


def _filter(documents: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return FilterCascade().tuned(documents).filter(documents)


def _deduplicate(documents: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(documents, args.shingle_words, args.percent)


def _cut_repeats(documents: DataFrame, args: Namespace) -> DataFrame:
    """Remove text spans that occur more than once."""
    return remove_duplicate_spans(documents, args.bytes)


def _decontaminate(documents: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain benchmark items, or remove only the matching spans."""
    benchmark = Benchmark(documents.sparkSession.read.parquet(args.benchmark))
    return (
        benchmark.cut_spans(documents)
        if args.cut
        else benchmark.drop_documents(documents)
    )


def _score(documents: DataFrame, args: Namespace) -> DataFrame:
    """Compute each document's perplexity under a class-based language model."""
    return ClassModel.fit(_load_training_data(documents, args)).score(documents)


def _mix(documents: DataFrame, args: Namespace) -> DataFrame:
    """Upsample or downsample documents so that each source gets its target share of words."""
    weights = named_weights(dict(args.weight), args.others)
    mix = DataMixture.plan(
        documents, weights, args.budget, args.epochs, most_corrections=args.corrections
    )
    return mix.rows()


def _chats(turns: DataFrame, args: Namespace) -> DataFrame:
    """Format conversations as transcripts with a loss mask."""
    return format_chats(turns, args.trained_role)


def _load_training_data(documents: DataFrame, args: Namespace) -> DataFrame:
    return documents.sparkSession.read.parquet(args.train) if args.train else documents


def _parse_weight(word: str) -> tuple[str, float]:
    source, weight = word.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m evenstep.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: _Command) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="Parquet table")
        subparser.add_argument("output", help="new folder")
        return subparser.add_argument

    add_command("archive", _archive)
    add_command("extract", _extract)
    add_command("filter", _filter)
    for add_option in (
        add_command("languages", _languages),
        add_command("score", _score),
    ):
        add_option(
            "--train", metavar="PATH", help="table to learn from, if not the input"
        )

    add_option = add_command("deduplicate", _deduplicate)
    add_option("--shingle-words", type=int, default=5, help="words in a shingle")
    add_option(
        "--percent",
        type=int,
        default=80,
        help="least Jaccard similarity of near copies",
    )

    add_option = add_command("cut-repeats", _cut_repeats)
    add_option("--bytes", type=int, default=200, help="least length of a passage")

    add_option = add_command("decontaminate", _decontaminate)
    add_option(
        "--benchmark", required=True, metavar="PATH", help="table of item_id and text"
    )
    add_option(
        "--cut", action="store_true", help="keep the documents, without the passages"
    )

    add_option = add_command("mix", _mix)
    add_option(
        "--weight",
        type=_parse_weight,
        action="append",
        default=[],
        metavar="SOURCE=WEIGHT",
    )
    add_option(
        "--others",
        type=float,
        default=1.0,
        help="weight of each source that is not named",
    )
    add_option(
        "--budget",
        type=float,
        default=1.0,
        help="words to take, as a multiple of the input's",
    )
    add_option("--epochs", type=int, default=1, help="most copies of a document")
    add_option(
        "--corrections", type=int, default=0, help="most passes to mend a missed target"
    )

    add_option = add_command("chats", _chats)
    add_option(
        "--trained-role",
        default="assistant",
        help="role whose texts are under the mask",
    )
    return parser
