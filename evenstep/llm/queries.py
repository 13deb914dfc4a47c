"""Predefined queries that run each text operator over a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, length, lit, sha2, size
from pyspark.sql.functions import col

from evenstep.llm.class_model import ClassModel
from evenstep.llm.decontamination import Benchmark
from evenstep.llm.jaccard import cluster_near_duplicates
from evenstep.llm.language import LanguageModel
from evenstep.llm.main_text import extract_text
from evenstep.llm.mixing import DataMixture, cyclic_weights
from evenstep.llm.quality import REPETITIVE, TOO_SHORT, FilterCascade
from evenstep.llm.repeats import find_duplicate_spans
from evenstep.llm.warc import read_archives, write_archives
from evenstep.sources.files import work_folder


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def build_standard_mixture(documents: DataFrame) -> DataMixture:
    """Plan a mixture 1.5 times the corpus size, with cyclic weights 3, 1, 2 and up to two epochs."""
    weights = cyclic_weights(3, 1, 2)
    return DataMixture.plan(
        documents, weights, budget=1.5, most_epochs=2, most_corrections=3
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the filter cascade.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    documents = read(spark, sf_dir, "documents")
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    filter_result = (
        FilterCascade(reported=metric_names).tuned(documents).judge(col("text"))
    )
    evaluated_docs = documents.select("doc_id", filter_result.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    base_failed = TOO_SHORT.rejects(evaluated_docs) | REPETITIVE.rejects(evaluated_docs)
    return evaluated_docs.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and read the records back."""
    index = write_archives(read(spark, sf_dir, "pages"), work_folder(spark, "archives"))
    return read_archives(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have at least 90% Jaccard similarity."""
    return cluster_near_duplicates(
        read(spark, sf_dir, "documents"), shingle_words=3, percent=90
    )


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class-based language model on a 90% training split and score all documents."""
    documents = read(spark, sf_dir, "documents")
    held_out = _is_in_fold(0, of=10)
    model = ClassModel.fit(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matching item ids."""
    matches = Benchmark(read(spark, sf_dir, "benchmark")).find(
        read(spark, sf_dir, "documents")
    )
    return matches.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and hash each document's remaining content."""
    return find_duplicate_spans(read(spark, sf_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled per document by ``build_standard_mixture``, including repeats."""
    allocations = build_standard_mixture(read(spark, sf_dir, "documents")).accounts()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_text(read(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a language classifier on a 75% training split and predict every document's language."""
    documents = read(spark, sf_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    prediction = LanguageModel.fit(documents.filter(~held_out)).identify(col("text"))
    return documents.select("doc_id", prediction.alias("prediction")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
        size("prediction.spans").cast("bigint").alias("n_spans"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
