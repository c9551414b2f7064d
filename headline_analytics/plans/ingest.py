"""The feed ingest job: validate landed responses, flatten, filter and publish.

One pass over the responses yields both outputs: the headline messages of
accepted responses and the reject table (every response that is not ``ok``
with its outcome), so a failed poll is reported instead of lost and one bad
feed never stops the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.operators import feeds
from headline_analytics.operators.scoring import WeightScorer
from headline_analytics.plans.serving import sentiment_balance
from headline_analytics.session import spread
from headline_analytics.sources.messages import encode_message_value


def headline_messages(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """``feed, response_id, pos, headline, msg_value`` of every accepted headline."""
    merged = feeds.merge_feeds(responses, registry)
    return merged.withColumn("msg_value", encode_message_value("headline"))


def rejects(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """``response_id, feed, fetched_at, outcome, error`` of every response that is not ok."""
    checked = feeds.validate_responses(responses, registry, keep=("error",))
    return checked.where(F.col("outcome") != "ok")


def write_ingest(headlines: DataFrame, rejected: DataFrame, out_dir: str, part: str = "") -> None:
    """Land the headline table, its keyless topic messages and the reject table under ``out_dir``.

    ``part`` names a sub-folder of each table (a stream writes one per
    micro-batch); the write replaces only that folder.  The messages are
    derived from the written headline table, so the bodies are parsed once.
    """
    headlines_path = os.path.join(out_dir, "headlines", part)
    headlines.write.mode("overwrite").parquet(headlines_path)
    written = headlines.sparkSession.read.parquet(headlines_path)
    written.select(F.lit(None).cast("binary").alias("key"), F.col("msg_value").alias("value")).write.mode(
        "overwrite"
    ).parquet(os.path.join(out_dir, "messages", part))
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects", part))


def run_ingest(spark: SparkSession, responses_path: str, registry: DataFrame, out_dir: str) -> DataFrame:
    """Read landed responses with an explicit schema, ingest them, and return the written headlines."""
    responses = spread(spark.read.schema(feeds.RESPONSE_SCHEMA).parquet(responses_path))
    write_ingest(headline_messages(responses, registry), rejects(responses, registry), out_dir)
    return spark.read.parquet(os.path.join(out_dir, "headlines"))


def feed_sentiment_trend(responses: DataFrame, registry: DataFrame, scorer: WeightScorer) -> DataFrame:
    """``feed, day, headlines, negative_n, neutral_n, positive_n, balance`` of each feed's new headlines.

    A headline is new on the UTC day of the earliest poll that brought it; later polls with the
    same text change nothing.  Texts are compared exactly, within their feed.  Repeats are combined
    before the shuffle, and each text is scored once.
    """
    merged = feeds.merge_feeds(responses, registry, keep=("fetched_at",))
    first_seen = merged.groupBy("feed", "headline").agg(F.min("fetched_at").alias("first_at"))
    scored = scorer.score(first_seen, text_col="headline")
    return sentiment_balance(scored, ["feed", F.to_date("first_at").alias("day")], "headlines")
