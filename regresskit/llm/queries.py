"""The corpus operators applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regresskit.llm import (
    decontaminate,
    exact_dedup,
    jaccard_join,
    mixture,
    quality,
    repeats,
    secret_scan,
    token_counts,
    toxicity,
    warc,
)
from regresskit.llm.filter_audit import audit_filters
from regresskit.session import scratch_path
from regresskit.sources.tables import read_table


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.label_copies(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mixed = mixture.mix_sources(read_table(spark, data_dir, "documents"))
    source = F.when(F.exists("sources", lambda s: s.isNotNull()), F.array_join("sources", ",")).alias("source")
    return mixed.select(*[c for c in mixed.columns if c != "sources"], source)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """The number of tokens of every document; by default under the 50k byte-level vocabulary in TOKENIZER_DIR."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary_file)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents leak."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_archives(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages as WARC records, by default in a new shared scratch folder, and read them back."""
    folder = folder or scratch_path(spark, "archives")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are removed."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the standard filters removes from the documents of a language, in every order."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
