"""Streaming feed ingest: landed responses in, headline messages and rejects out.

Each micro-batch runs the batch ingest on the responses it received and
writes both outputs into folders named by its batch id.  A batch replayed
after a stop overwrites its own folders, and the checkpoint records which
files were consumed, so across any number of stops and restarts every
response is published exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headline_analytics.operators import feeds
from headline_analytics.plans import ingest
from headline_analytics.session import stream_parquet

DEFAULT_TRIGGER_SECONDS = 10


def start_ingest_stream(
    spark: SparkSession,
    responses_path: str,
    registry: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream over the response files landing in ``responses_path``."""
    reader = spark.readStream.schema(feeds.RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = stream_parquet(reader, responses_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            headlines = ingest.headline_messages(batch, registry)
            rejected = ingest.rejects(batch, registry)
            ingest.write_ingest(headlines, rejected, out_dir, f"batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_ingest_output(spark: SparkSession, out_dir: str, table: str = "headlines") -> DataFrame:
    """One output table (headlines, messages or rejects) over all committed batches."""
    return spark.read.parquet(os.path.join(out_dir, table)).drop("batch_id")
