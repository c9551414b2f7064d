"""Packing documents into training sequences with a controlled mixture of sources.

Every source is a queue of documents, and windows of about a million tokens are
filled from all queues in turn, by deficit round-robin: in each window a source
may spend its target share of the tokens, plus what it was left owing or owed.
A source that has spent ``x`` tokens of a share ``s`` has used up ``x / (s *
window)`` windows; serving pieces in the order of that number is the round-robin,
and its deficit is always carried on.  The number follows from running totals, so
windows need no common loop and the totals carry over from partition to partition.

The served pieces are then laid end to end and cut every 1024 tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headline_analytics.llm.storage import materialize
from headline_analytics.llm.token_files import id_type
from headline_analytics.llm.tokens import encoder, vocabulary_path
from headline_analytics.session import load_table, spread

SEQUENCE_TOKENS = 1024
WINDOW_TOKENS = 1 << 20
#: Longer documents take several turns, so that none overruns its source's share by more.
TURN_TOKENS = 4096
SEPARATOR_ID = 0


def running_total(df: DataFrame, value: str, queue: list[str], blocks: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same ``queue`` as ``name``.

    ``blocks`` number nested ranges of the order, the coarsest first.  Each level is
    summed by itself, so no task sees more than one block's rows or totals.
    """
    keys, total = [*queue], F.lit(0)
    for block in blocks:
        sums = df.groupBy(*keys, block).agg(F.sum(value).alias("_sum"))
        earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn(f"_before_{block}", F.sum("_sum").over(earlier)).drop("_sum")
        df = df.join(sums, [*keys, block])
        total = total + F.coalesce(f"_before_{block}", F.lit(0))
        keys.append(block)
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(name, total + F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    return df.drop(*(f"_before_{block}" for block in blocks))


def pack(
    docs: DataFrame,
    vocabulary: str,
    shares: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pack all of ``docs`` into sequences of 1024 tokens; returns a row for each piece.

    Each document is its token ids and a separator.  ``shares`` gives the target
    token share of each source; without it every source has the share that it has
    of the whole corpus, so that all queues end together.  A source that ``shares``
    leaves out gets its own corpus share.  When a queue is empty the others fill up.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence), ``source``,
    ``window`` and ``ids`` (16- or 32-bit little-endian).  Only the last sequence is short.

    Null texts are packed as their separator.  Documents without a source form a
    source of their own.  Repeated rows are packed as often as they occur.  An
    empty table gives no pieces.
    """
    kind = id_type(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(vocabulary, np.dtype(kind)), np.array([SEPARATOR_ID], kind).tobytes()
        for batch in batches:
            ids = [x + end for x in words.encode(x.as_py() for x in batch.column(2))]
            yield pa.record_batch(
                {"doc_id": batch.column(0), "source": batch.column(1), "doc_tokens": pa.array([len(x) // len(end) for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    encoded = texts.mapInArrow(encode, "doc_id long, source string, doc_tokens long, ids binary")
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")

    turns = encoded.select(
        "row",
        F.coalesce("source", F.lit("")).alias("queue"),
        F.shiftright("row", 33).alias("part"),
        "doc_tokens",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(TURN_TOKENS).cast("long"))).alias("begin"),
    ).withColumn("tokens", F.least(F.lit(TURN_TOKENS), F.col("doc_tokens") - F.col("begin")))
    turns = running_total(turns, "tokens", ["queue"], ["part"], ["row", "begin"], "spent")
    turns = turns.join(_targets(encoded, shares), "queue").withColumn("due", F.col("spent") / (F.col("share") * WINDOW_TOKENS))
    turns = turns.withColumn("window", F.floor("due")).withColumn("era", F.floor(F.col("window") / 4096))
    turns = running_total(turns, "tokens", [], ["era", "window"], ["due", "queue", "row", "begin"], "place")

    last = F.col("place") + F.col("tokens") - 1
    cut = turns.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("place") / SEQUENCE_TOKENS), F.floor(last / SEQUENCE_TOKENS))))
    begin = F.greatest("place", F.col("sequence_id") * SEQUENCE_TOKENS)
    end = F.least(last + 1, (F.col("sequence_id") + 1) * SEQUENCE_TOKENS)
    piece = F.struct(
        (F.col("begin") + begin - F.col("place")).alias("start"),
        (end - begin).alias("length"),
        "sequence_id",
        (begin - F.col("sequence_id") * SEQUENCE_TOKENS).alias("offset"),
        "window",
    )
    pieces = cut.groupBy("row").agg(F.collect_list(piece).alias("pieces"))
    width = np.dtype(kind).itemsize
    return (
        encoded.join(pieces, "row")
        .select("doc_id", "source", "doc_tokens", "ids", F.inline("pieces"))
        .select(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            "source",
            "window",
            F.substring("ids", (F.col("start") * width + 1).cast("int"), (F.col("length") * width).cast("int")).alias("ids"),
        )
    )


def _targets(encoded: DataFrame, shares: dict[str, float] | None) -> DataFrame:
    """Each queue's share of a window: ``queue, share``."""
    sums = encoded.groupBy(F.coalesce("source", F.lit("")).alias("queue")).agg(F.sum("doc_tokens").alias("sum"))
    own = F.col("sum") / F.lit(encoded.agg(F.sum("doc_tokens")).first()[0])
    if not shares:
        return sums.select("queue", own.alias("share"))
    wanted = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
    return sums.select("queue", F.coalesce(wanted[F.col("queue")], own).alias("share"))


def piece_digests(pieces: DataFrame, kind: str) -> DataFrame:
    """Pieces with the CRC-32 of their ids, as 32-bit integers, in place of the ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = [zlib.crc32(np.frombuffer(x.as_py(), kind).astype("<u4").tobytes()) for x in batch.column("ids")]
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(crc, pa.int64()))

    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "source", "window", "ids"]
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, source string, window long, ids_crc32 long"
    return pieces.select(*columns).mapInArrow(digest, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table, each source by its share of the corpus."""
    vocabulary = vocabulary_path()
    return piece_digests(pack(spread(load_table(spark, data_dir, "documents")), vocabulary), id_type(vocabulary))
