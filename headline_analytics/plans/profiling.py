"""The whole corpus profiling job: parse once, tokenize once, write every profile table.

The parsed and tokenized corpus is written to the output folder first and
every profile is computed from that table, so the CSV parsing and the
regular-expression tokenizer run once however many profiles follow, and a
lost executor re-reads written files instead of re-running the parse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.functions.text import alphabetic
from headline_analytics.operators import profile
from headline_analytics.sources import corpus as corpus_src

PROFILE_TABLES = (
    "class_counts",
    "class_summary",
    "word_frequencies",
    "top_words",
    "vocabulary_growth",
    "length_histogram",
    "length_box_stats",
)


def run_profile(spark: SparkSession, lines: DataFrame, out_dir: str, hop: int = 100, k: int = 50, bins: int = 10) -> DataFrame:
    """Write the quarantine and each profile table under ``out_dir``; return the class summary.

    ``lines`` are the landed corpus records (``line_no, raw``).
    """
    parsed = corpus_src.parse_records(lines)
    parsed.where(~F.col("valid")).select(F.col("doc_id").alias("line_no"), "record").write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine")
    )
    docs = corpus_src.corpus(parsed.where("valid").select("doc_id", "label", "text"))
    tokens_path = os.path.join(out_dir, "tokens")
    docs.join(profile.tokenize_corpus(docs), ["doc_id", "label"]).write.mode("overwrite").parquet(tokens_path)

    base = spark.read.parquet(tokens_path)
    texts = base.select("doc_id", "label", "text", "tokens")
    tokenized = base.select("doc_id", "label", "tokens")
    cleaned = profile.clean_corpus(tokenized)
    lengths = profile.word_counts(cleaned)

    def write(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    write("class_counts", profile.class_counts(texts))
    summary = write("class_summary", profile.class_summary(texts.withColumn("words", alphabetic("tokens"))))
    write("word_frequencies", profile.word_frequencies(cleaned))
    write("top_words", profile.top_words(cleaned, k))
    row = summary.agg(F.min("unique_words").alias("l")).first()
    smallest = int(row["l"]) if row and row["l"] is not None else 0
    write("vocabulary_growth", profile.vocabulary_growth(tokenized, smallest, hop))
    write("length_histogram", profile.length_histogram(lengths, bins))
    write("length_box_stats", profile.length_box_stats(lengths))
    return summary
