"""Streaming jobs: restarts neither lose nor double rows, and streams agree with batch jobs."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable

import pyarrow.parquet as pq

from conftest import assert_same_rows
from headline_analytics.plans import jobs, tables
from headline_analytics.streaming import ingest as ingest_stream


def _land_in_two_files(src: str, folder: str) -> Callable[[], None]:
    """Land the first half of a table now; the returned call lands the rest."""
    table = pq.read_table(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    return lambda: pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))


def test_ingest_stream_resumes_exactly_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="ingest-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    land_rest = _land_in_two_files(os.path.join(data_dir, "feed_responses.parquet"), landing)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    registry = tables.registry(spark, data_dir)

    ingest_stream.start_ingest_stream(spark, landing, registry, out, ckpt, available_now=True).awaitTermination()
    land_rest()
    ingest_stream.start_ingest_stream(spark, landing, registry, out, ckpt, available_now=True).awaitTermination()
    # A third start finds nothing new and must not repeat a batch.
    ingest_stream.start_ingest_stream(spark, landing, registry, out, ckpt, available_now=True).awaitTermination()

    streamed = ingest_stream.read_ingest_output(spark, out, "headlines").select("feed", "response_id", "pos", "headline")
    batch = jobs.merge_feeds(spark, data_dir)
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
    rejects = ingest_stream.read_ingest_output(spark, out, "rejects")
    expected = jobs.validate_responses(spark, data_dir).where("outcome != 'ok'").select("response_id")
    assert sorted(r[0] for r in rejects.select("response_id").collect()) == sorted(r[0] for r in expected.collect())


def test_scoring_stream_matches_batch_scores(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="score-stream-")
    out = jobs.stream_sentiment(spark, data_dir, out_dir=work)
    batch = jobs.score_sentiment(spark, data_dir)
    assert_same_rows(
        [tuple(r) for r in out.select("news_text", "prediction_result").collect()],
        [tuple(r) for r in batch.select("news_text", "prediction_result").collect()],
    )


def test_daily_counts_stream_matches_batch_counts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="counts-stream-")
    streamed = jobs.stream_sentiment_counts(spark, data_dir, out_dir=work)
    batch = jobs.daily_sentiment_counts(spark, data_dir)
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])


def test_latest_start_keeps_what_lands_during_a_stop(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="latest-")
    landing = os.path.join(work, "headline_messages.parquet")
    os.makedirs(landing)
    land_rest = _land_in_two_files(os.path.join(data_dir, "headline_messages.parquet"), landing)
    out = os.path.join(work, "out")
    assert jobs.read_headline_stream(spark, work, out_dir=out, starting="latest").count() == 0
    land_rest()
    resumed = jobs.read_headline_stream(spark, work, out_dir=out, starting="latest")
    second = pq.read_table(os.path.join(landing, "part-1.parquet"), columns=["msg_offset"])
    assert sorted(r[0] for r in resumed.select("msg_offset").collect()) == sorted(second["msg_offset"].to_pylist())


def test_jdbc_sink_holds_every_scored_row(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="jdbc-")
    out = jobs.write_jdbc(spark, data_dir, out_dir=work)
    batch = jobs.score_sentiment(spark, data_dir)
    assert "batch_id" in out.columns
    assert_same_rows(
        [tuple(r) for r in out.select("news_text", "prediction_result").collect()],
        [tuple(r) for r in batch.select("news_text", "prediction_result").collect()],
    )
