"""From raw documents to training sequences: quality, repeated lines, near duplicates, benchmark leaks, packing.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on, with
the columns of the ``documents`` table; the last returns packed pieces.  Every stage is
written as a Parquet table in the shared folder and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm.benchmark_leaks import benchmark_leaks
from headline_analytics.llm.near_duplicates import near_duplicates
from headline_analytics.llm.packing import pack, piece_digests
from headline_analytics.llm.quality import GOOD, score_quality, train_quality_model
from headline_analytics.llm.repeated_lines import remove_repeated_lines
from headline_analytics.llm.storage import materialize
from headline_analytics.llm.token_files import id_type
from headline_analytics.llm.tokens import vocabulary_path
from headline_analytics.session import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on ``labels``, rejects."""
    model = train_quality_model(docs, load_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= GOOD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document or line has; a document of nothing else goes."""
    cut = remove_repeated_lines(docs).where((F.size("repeated") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    others = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    leaks = benchmark_leaks(docs, load_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens, each source by its share."""
    vocabulary = vocabulary_path()
    return piece_digests(pack(docs, vocabulary), id_type(vocabulary))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
