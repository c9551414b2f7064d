"""Removal of word passages that occur more than once in a corpus.

A window is 35 consecutive words.  A window whose words also start anywhere
else, in the same document or another, is repeated, and every word that a
repeated window covers is removed.  All windows are judged on the input.

Windows are counted in super-k-mers.  The minimiser of a window is its eight-word
seed with the least hash, the first of equals.  Consecutive windows that share
one minimiser travel together, as one packed string, to the bucket of its hash,
so equal windows always meet.  In a bucket the strings lie sorted by seed and
text, and the windows around each seed are counted as exact strings.

Most seeds occur once, and their windows cannot repeat.  A first pass counts
the seed hashes alone, and only windows around repeated seeds are sent.  Equal
strings within a task's batch are settled there: one of them travels as evidence
for other batches.

The strings around one seed still differ by each document's neighbouring words, so
a passage in a third of all documents would send a third of them to one bucket.
Windows around such common seeds therefore travel one by one, each as a 128-bit
digest to a bucket of its own.  There, equal digests lie side by side and are
counted as they pass, at most one from each batch.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm.storage import materialize
from headline_analytics.llm.words import gram_hashes, texts_of, word_hashes
from headline_analytics.session import load_table, spread

WINDOW_WORDS = 35
SEED_WORDS = 8
#: The windows around a seed that occurs more often are counted one by one.
COMMON_SEED = 1000
SAME_TEXT = "t.text_key = w.text_key AND t.doc_id <=> w.doc_id"


def minimisers(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minimisers of a text's windows, in order.

    Returns each one's hash, its word position and the first window that it
    serves; it serves all windows up to the next one's first.
    """
    seeds = gram_hashes(word_hashes(words), SEED_WORDS).view(np.int64)
    span = WINDOW_WORDS - SEED_WORDS + 1
    if len(seeds) < span:
        none = np.zeros(0, np.int64)
        return none, none, none
    at = np.lib.stride_tricks.sliding_window_view(seeds, span).argmin(axis=1) + np.arange(len(seeds) - span + 1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return seeds[at[first]], at[first], first


def _document_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seeds = [minimisers(text.split())[0] for text in texts_of(batch.column(2))]
        yield pa.record_batch([*batch.select([0, 1]).columns, pa.array(seeds, pa.list_(pa.int64()))], ["doc_id", "text_key", "seeds"])


def _kept_text(words: list[bytes], removed: np.ndarray) -> str:
    kept = words if not removed.any() else [w for w, gone in zip(words, removed, strict=True) if not gone]
    return b" ".join(kept).decode("utf-8", "replace")


_PACKED = pa.schema(
    [
        ("seed", pa.int64()),
        ("packed", pa.binary()),
        ("copies", pa.int64()),
        ("doc_id", pa.int64()),
        ("text_key", pa.int64()),
        ("start", pa.int64()),
        ("windows", pa.int64()),
        ("seed_at", pa.int64()),
    ]
)
_PACKED_DDL = "seed long, packed binary, copies long, doc_id long, text_key long, start long, windows long, seed_at long"


def _super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the windows around repeated seeds; equal strings of a batch are settled at once.

    A row without a string reports windows already known to be repeated.  Windows around
    common seeds have a row each, with their digest as seed and string and no ``seed_at``.
    """
    for batch in batches:
        rows: list[list] = []
        known: dict[tuple[bytes, int | None], int] = {}

        def add(row: list) -> None:
            earlier = known.setdefault((row[1], row[7]), len(rows))
            if earlier < len(rows):
                rows[earlier][2] += 1
                row[0], row[1] = row[4], None
                last = rows[-1]
                if last[1] is None and last[3:5] == row[3:5] and last[5] + last[6] == row[5]:
                    last[6] += row[6]
                    return
            rows.append(row)

        for doc_id, text_key, repeated, common, text in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3, 4)), texts_of(batch.column(2)), strict=True):
            words = text.split()
            seeds, at, first = minimisers(words)
            until = np.append(first[1:], len(words) - WINDOW_WORDS + 1)
            for k in np.flatnonzero(np.isin(seeds, repeated)).tolist():
                start, windows = int(first[k]), int(until[k] - first[k])
                packed, seed_at = b" ".join(words[start : start + windows + WINDOW_WORDS - 1]), int(at[k]) - start
                add([int(seeds[k]), packed, 1, doc_id, text_key, start, windows, seed_at])
            for k in np.flatnonzero(np.isin(seeds, common)).tolist():
                for start in range(int(first[k]), int(until[k])):
                    digest = hashlib.blake2b(b" ".join(words[start : start + WINDOW_WORDS]), digest_size=16).digest()
                    add([int.from_bytes(digest[:8], "little", signed=True), digest, 1, doc_id, text_key, start, 1, None])
        yield pa.record_batch([pa.array([row[k] for row in rows], field.type) for k, field in enumerate(_PACKED)], schema=_PACKED)


def _cut_windows(packed: bytes, windows: int) -> list[bytes]:
    words = packed.split(b" ")
    return [b" ".join(words[k : k + WINDOW_WORDS]) for k in range(windows)]


def _repeated_in_seed(rows: list[tuple]) -> Iterator[tuple]:
    """Word ranges covered by repeated windows, for the rows of one seed.

    Equal windows hold the seed at the same place, since it is the first least
    one of either, so comparing whole strings of windows is enough.
    """
    copies: Counter = Counter()
    for _, packed, n, *_, windows, _ in rows:
        copies[packed, windows] += n
    if len(copies) == 1 and sum(copies.values()) == 1:
        return
    seen: Counter = Counter()
    if len(copies) > 1:
        for (packed, windows), n in copies.items():
            for window in _cut_windows(packed, windows):
                seen[window] += n
    for _, packed, _, doc_id, text_key, start, windows, _ in rows:
        if copies[packed, windows] > 1:
            yield doc_id, text_key, start, start + windows + WINDOW_WORDS - 1
        else:
            repeated = np.array([False, *(seen[x] > 1 for x in _cut_windows(packed, windows)), False])
            edges = np.flatnonzero(repeated[1:] != repeated[:-1]).tolist()
            for begin, end in zip(edges[::2], edges[1::2], strict=True):
                yield doc_id, text_key, start + begin, start + end + WINDOW_WORDS - 1


_RANGES = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through rows sorted by seed and count the windows of one seed after another.

    Of the single windows only the last one is held, since equal ones follow each other.
    """

    def ranges(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in range(4)], schema=_RANGES)

    group: list[tuple] = []
    single, reported = None, False
    for batch in batches:
        found = []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[1] is None:
                found.append((row[3], row[4], row[5], row[5] + row[6] + WINDOW_WORDS - 1))
                continue
            if row[7] is None:
                again = single is not None and single[1] == row[1]
                if again and not reported:
                    found.append((*single[3:6], single[5] + WINDOW_WORDS))
                single, reported = row, again or row[2] > 1
                if reported:
                    found.append((*row[3:6], row[5] + WINDOW_WORDS))
                continue
            if group and group[0][0] != row[0]:
                found += _repeated_in_seed(group)
                group = []
            group.append(row)
        yield ranges(found)
    yield ranges(list(_repeated_in_seed(group)) if group else [])


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, ranges in zip(texts_of(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            words = text.split()
            removed = np.zeros(len(words), bool)
            for r in ranges or ():
                removed[r["start"] : r["stop"]] = True
            n_words.append(len(words))
            n_removed.append(int(removed.sum()))
            kept.append(_kept_text(words, removed))
        yield pa.record_batch(
            {"doc_id": batch.column(0), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.string())}
        )


def _windows_to_count(texts: DataFrame) -> DataFrame:
    """The windows around repeated seeds, packed as :func:`_super_kmers` says."""
    seeds = materialize(texts.mapInArrow(_document_seeds, "doc_id long, text_key long, seeds array<long>"), "seeds")
    each = seeds.select("doc_id", "text_key", F.explode("seeds").alias("seed"))
    repeated = each.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")
    few, many = (F.collect_set(F.when(x, F.col("seed"))) for x in (F.col("n") <= COMMON_SEED, F.col("n") > COMMON_SEED))
    wanted = each.join(repeated, "seed").groupBy("doc_id", "text_key").agg(few.alias("seeds"), many.alias("common"))

    chosen = texts.alias("t").join(wanted.alias("w"), F.expr(SAME_TEXT)).select("t.doc_id", "t.text_key", "text", "seeds", "common")
    return chosen.mapInArrow(_super_kmers, _PACKED_DDL)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that a repeated window of 35 words covers.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the other
    words, unchanged, joined by single spaces) for every row of ``docs``.  Null
    and blank texts have no words.  Texts of fewer than 35 words have no window
    and stay whole.  Repeated rows repeat each other, so their windows go from
    both.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    packed = _windows_to_count(texts)
    ranges = packed.repartition("seed").sortWithinPartitions("seed", "packed").mapInArrow(_count_windows, "doc_id long, text_key long, start long, stop long")
    ranges = ranges.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    cut = texts.alias("t").join(ranges.alias("w"), F.expr(SAME_TEXT), "left").select("t.doc_id", "text", "ranges")
    return cut.mapInArrow(_cut_texts, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text of ``documents``: counts and the SHA-256 of the kept words."""
    cut = remove_repeated_passages(spread(load_table(spark, data_dir, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
