"""Corpora as flat binary token files that a training job can map into memory.

A shard holds consecutive documents and is three files: ``.ids`` has the token
ids of its documents, one after another, as little-endian unsigned integers of
16 bits (32 for larger vocabularies); ``.offsets`` has the documents' first
places in it, plus its end, as 64-bit integers; ``.docs`` has their ids.  The
shards' bases, prefix sums of their lengths, place them in the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headline_analytics.llm.storage import materialize
from headline_analytics.llm.tokens import encoder, vocabulary_path
from headline_analytics.session import load_table, output_dir, spread

END_ID = 2
#: Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min
READ_DOCS = 10_000


def id_type(vocabulary: str) -> str:
    """The narrowest of the two id types that holds every id of a vocabulary."""
    return "<u2" if encoder(vocabulary, np.dtype("<u2")).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _open(path: str):
    """An input file with ``read_at``: mapped into memory if it is on a file system, else remote."""
    files, inner = pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)
    return pa.memory_map(inner) if isinstance(files, pafs.LocalFileSystem) else files.open_input_file(inner)


def _create(path: str):
    files, inner = pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)
    files.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return files.open_output_stream(inner)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` in ascending id order as token shards and return their list.

    Every document ends with ``end_id``.  Ranges of ids become shards, so the
    order holds across them.  Each attempt of a task writes files of its own,
    and the list names those of the attempt that succeeded.  Columns: ``shard``,
    ``path`` (without suffix), ``id_type``, ``docs``, ``tokens`` and ``base``,
    the number of ids in all earlier shards.

    Null texts are written as empty.  Null ids come first.  Repeated ids lie side
    by side.  An empty table has no shards.
    """
    kind = id_type(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        path = f"{folder}/{context.partitionId():06d}-{context.taskAttemptId()}"
        words, end = encoder(vocabulary, np.dtype(kind)), np.array([end_id], kind).tobytes()
        offsets, out = [0], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out = {k: _create(f"{path}.{k}") for k in ("ids", "docs", "offsets")}
            out["docs"].write(batch.column(0).fill_null(int(NO_ID)).to_numpy().astype("<i8").tobytes())
            for ids in words.encode(x.as_py() for x in batch.column(1)):
                out["ids"].write(ids + end)
                offsets.append(offsets[-1] + len(ids) // len(end) + 1)
        if out is not None:
            out["offsets"].write(np.array(offsets, "<i8").tobytes())
            for file in out.values():
                file.close()
            yield pa.record_batch({"shard": [context.partitionId()], "path": [path], "id_type": [kind], "docs": [len(offsets) - 1], "tokens": [offsets[-1]]})

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = materialize(ordered.mapInArrow(write, "shard long, path string, id_type string, docs long, tokens long"), "token-shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            ids, docs, offsets = (_open(f"{shard['path']}.{k}") for k in ("ids", "docs", "offsets"))
            width = np.dtype(shard["id_type"]).itemsize
            for first in range(0, shard["docs"], READ_DOCS):
                count = min(READ_DOCS, shard["docs"] - first)
                names = np.frombuffer(docs.read_at(8 * count, 8 * first), "<i8")
                places = np.frombuffer(offsets.read_at(8 * count + 8, 8 * first), "<i8")
                texts = [ids.read_at((b - a) * width, a * width) for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(names, mask=names == NO_ID),
                        "start": pa.array(places[:-1] + shard["base"]),
                        "ids": pa.array([np.frombuffer(x, shard["id_type"]).astype("<u4").tobytes() for x in texts], pa.binary()),
                    }
                )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read(batches):
        ids = [x.as_py() for x in batch.column(2)]
        yield pa.record_batch(
            {
                "doc_id": batch.column(0),
                "start": batch.column(1),
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
            }
        )


def read_token_files(shards: DataFrame) -> DataFrame:
    """The documents of the listed shards: ``doc_id``, ``start`` and ``ids`` (32-bit, little-endian)."""
    return shards.repartition(_readers(shards)).mapInArrow(_read, "doc_id long, start long, ids binary")


def token_file_digests(shards: DataFrame) -> DataFrame:
    """The place, length and CRC-32 of every document, read from the listed shards."""
    return shards.repartition(_readers(shards)).mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _readers(shards: DataFrame) -> int:
    """A task for each shard."""
    return max(1, shards.count())


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and report what they hold."""
    docs = spread(load_table(spark, data_dir, "documents"))
    return token_file_digests(write_token_files(docs, output_dir(spark, "token-files"), vocabulary_path()))
