"""Headline messages: decoding, publishing and reading the topic as a stream.

A headline message is a keyless record whose value is the UTF-8 bytes of a
JSON string literal.  The same functions apply to a batch table of landed
records and to a streaming DataFrame from the Kafka source or a file replay.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headline_analytics.functions.text import decode_json_string
from headline_analytics.session import stream_parquet

# Columns of a landed topic record, as the Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("produced_at", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)


def decode_messages(messages: DataFrame, raw: bool = False) -> DataFrame:
    """``msg_offset, produced_at, news_text`` for every message row, repeats kept.

    By default the value's JSON string literal is decoded (escapes resolved,
    the literal ``null`` becomes null, other text passes unchanged).  With
    ``raw=True`` the value is only read as UTF-8, keeping quotes and escapes,
    which is what a consumer that merely casts the value stores.
    """
    text = F.col("msg_value").cast("string")
    news_text = text if raw else decode_json_string(text)
    return messages.select("msg_offset", "produced_at", news_text.alias("news_text"))


def headline_repeat_counts(decoded: DataFrame) -> DataFrame:
    """How often each exact headline text was published, with first and last time.

    A plain ``groupBy`` with map-side partial aggregation: a hot headline
    collapses to one partial row per task before the shuffle.  The null
    text group is dropped by its zero count after the aggregation; a filter
    on the text before it would be pushed below the decoding projection and
    decode every value twice.
    """
    return (
        decoded.groupBy("news_text")
        .agg(
            F.count("news_text").alias("n"),
            F.min("produced_at").alias("first_at"),
            F.max("produced_at").alias("last_at"),
        )
        .where(F.col("n") > 0)
    )


def encode_message_value(headline_col: str = "headline") -> F.Column:
    """UTF-8 bytes of the headline as a JSON string literal (null stays JSON ``null``)."""
    json_text = F.coalesce(F.to_json(F.col(headline_col).cast("variant")), F.lit("null"))
    return F.encode(json_text, "UTF-8")


def write_to_topic(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write encoded messages to Kafka (needs the Kafka connector on the classpath)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def land_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Land encoded messages as Parquet files, a replayable stand-in for the topic."""
    messages.write.mode(mode).parquet(path)


def read_headline_stream(
    spark: SparkSession,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "headlines",
    starting: str = "earliest",
    max_records_per_trigger: int = 10_000,
    max_files_per_trigger: int | None = None,
    start_time_path: str | None = None,
) -> DataFrame:
    """Stream raw records from the topic, or replay landed record files.

    Columns: ``msg_offset, msg_partition, produced_at, msg_value``.

    ``starting`` is ``earliest`` or ``latest``.  The stream's checkpoint keeps
    the consumed offsets (or file list), so a restarted query resumes without
    losing or doubling records.  Each trigger takes at most
    ``max_records_per_trigger`` records of the topic, or ``max_files_per_trigger``
    landed files.

    For landed files ``latest`` means files that came after the first start.  That time
    is kept at ``start_time_path``; a restart with the same path also reads the
    files that landed while the query was down.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if bootstrap_servers:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("maxOffsetsPerTrigger", str(max_records_per_trigger))
            .load()
        )
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("produced_at"),
            F.col("value").alias("msg_value"),
        )
    if path is None:
        raise ValueError("give either bootstrap_servers or a path of landed records")
    if starting == "latest" and start_time_path is None:
        raise ValueError("starting at the latest landed file needs a start_time_path")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = stream_parquet(reader, path)
    if starting == "latest":
        # The time is written by the first start only; later ones leave it as it is.
        spark.createDataFrame([(time.time_ns() // 1000,)], "started long").write.mode("ignore").parquet(start_time_path)
        started = spark.read.parquet(start_time_path).first()["started"]
        stream = stream.where(F.unix_micros("_metadata.file_modification_time") > started)
    return stream.select("msg_offset", "msg_partition", "produced_at", "msg_value")


# Reference SQL (DuckDB dialect) over the landed ``headline_messages`` table,
# stating the two decodings independently of the DataFrame code above.

DECODE_MESSAGES_RAW_SQL = """
SELECT msg_offset, produced_at, decode(msg_value) AS news_text FROM headline_messages
"""

DECODE_MESSAGES_SQL = """
SELECT msg_offset, produced_at,
       CASE WHEN v IS NULL OR v = 'null' THEN NULL
            WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"') AND json_valid(v)
                 THEN json_extract_string(v, '$')
            ELSE v END AS news_text
FROM (SELECT msg_offset, produced_at, decode(msg_value) AS v FROM headline_messages)
"""

HEADLINE_REPEAT_COUNTS_SQL = """
SELECT news_text, count(*) AS n, min(produced_at) AS first_at, max(produced_at) AS last_at
FROM (""" + DECODE_MESSAGES_SQL + """)
WHERE news_text IS NOT NULL
GROUP BY news_text
"""

FILTER_CLEAN_TEXT_SQL = r"""
SELECT msg_offset, news_text
FROM (""" + DECODE_MESSAGES_SQL + r""")
WHERE regexp_full_match(news_text, '[A-Za-z0-9\t-\r\x1c-\x1f\x{85}\p{Z}.,!?''"()\-]*')
"""

STAMP_PROCESSING_TIME_SQL = """
SELECT msg_offset, news_text, date_trunc('second', produced_at) AS timestamp
FROM (""" + DECODE_MESSAGES_SQL + """)
"""
