"""Loading the input tables of a data folder, with the derived inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headline_analytics.operators import profile
from headline_analytics.session import load_table, spread
from headline_analytics.sources.corpus import corpus, read_labeled_csv


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed headline records, spread over the cluster for decoding and scoring."""
    return spread(load_table(spark, data_dir, "headline_messages"))


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scorer_weights")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed responses, spread over the cluster for JSON parsing."""
    return spread(load_table(spark, data_dir, "feed_responses"))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_registry")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All parsed corpus records (``doc_id, label, text``), every label kept."""
    return read_labeled_csv(load_table(spark, data_dir, "corpus_lines"))


def corpus_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable corpus: exact class labels and non-null text."""
    return corpus(documents(spark, data_dir))


def tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.tokenize_corpus(corpus_docs(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.clean_corpus(tokenized(spark, data_dir))


def lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.word_counts(cleaned(spark, data_dir))
