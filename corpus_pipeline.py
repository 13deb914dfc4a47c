"""Five-stage pipeline that turns raw documents into a training data mixture.

Every stage takes ``(spark, docs, sf_dir)``, reads the previous stage's output and preserves all
input columns; the last stage adds ``epoch``. Empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from evenstep.llm.decontamination import Benchmark
from evenstep.llm.jaccard import drop_near_duplicates
from evenstep.llm.language import LanguageModel
from evenstep.llm.queries import read, build_standard_mixture
from evenstep.llm.repeats import remove_duplicate_spans
from evenstep.session import build_session
from evenstep.sources.files import WorkTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled rows and drop documents in unknown languages.

    Documents whose text is null or has no letters are dropped. A null ``lang`` only excludes a row
    from training; if no row is labelled, no language is known and all rows are dropped.
    """
    return LanguageModel.fit(docs).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents match if the Jaccard similarity of their five-word shingles is at least 80%. Duplicate
    rows are reduced to one. Documents with no words or a null id never match, so they are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated span of at least 200 bytes or more than 50 words.

    Documents that become empty are dropped; those already null or empty pass through unchanged.
    ``n_chars`` is recomputed.
    """
    return remove_duplicate_spans(docs, length=200, words=51)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in spans from the benchmark in ``sf_dir``.

    Rows are evaluated independently, and those with null or empty text are kept.
    """
    return Benchmark(read(spark, sf_dir, "benchmark")).drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source gets its target share of the words.

    Null counts as a separate source, documents with no words are dropped, and duplicate rows are
    sampled identically.
    """
    return build_standard_mixture(docs).rows()


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to Parquet in shared storage."""
    docs = read(spark, sf_dir, "documents")
    with WorkTables(spark, "corpus") as work:
        for stage_index, (_, stage) in enumerate(STAGES):
            previous_docs, docs = docs, work.store(stage(spark, docs, sf_dir))
            if stage_index:
                work.release(previous_docs)
        return work.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
