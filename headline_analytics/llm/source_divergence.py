"""How far the sources of each language differ from one another in their words.

Arrow compute functions lower-case the documents, split them at all that isn't a letter,
give the terms dictionary codes and count them with a hash group-by.  Spark merges the
counts of all tasks into one row for each language and term.  These rows, read as columns,
give the divergences.

Shares are whole billionths, so results are exact and don't depend on the order of sums.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headline_analytics.llm.storage import materialize
from headline_analytics.session import load_table, spread

#: What lies between terms: ASCII other than letters.
NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that a term must occur in.
LEAST_DOCS = 3
#: Terms that the report lists for a source.
TOP_TERMS = 200
#: Bytes of text that are split at once.
SLICE_BYTES = 8_000_000
#: Rows of counts that a task merges before it sends them on.
HELD_COUNTS = 1_000_000
#: Shares (terms times sources) that are compared at once.
SHARES_AT_ONCE = 2_000_000

_KEYS = ["lang", "source", "term"]


class Sources(NamedTuple):
    """A language's sources in order, the kept terms' occurrences in each, and the number of kept terms."""

    names: list[str]
    words: np.ndarray
    terms: int


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text each; a longer text is in a part with others at most once."""
    part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for first, last in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(first, last - first)


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences ``n`` of each term and its documents, by language and source; the term '' counts all documents."""
    lang, source = (batch.column(k).dictionary_encode() for k in ("lang", "source"))
    group = pc.add(pc.multiply(lang.indices.cast("int64"), len(source.dictionary)), source.indices.cast("int64"))
    split = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), pattern=NO_TERM)
    term = pc.list_flatten(split).dictionary_encode()
    found = pa.table({"doc": pc.list_parent_indices(split), "code": term.indices})
    in_doc = found.group_by(["doc", "code"], use_threads=False).aggregate([([], "count_all")])
    in_doc = in_doc.append_column("group", group.take(in_doc["doc"].combine_chunks()))
    counts = in_doc.group_by(["group", "code"], use_threads=False).aggregate([("count_all", "sum"), ("count_all", "count")])
    counts = counts.append_column("term", term.dictionary.take(counts["code"].combine_chunks()))
    counts = counts.filter(pc.not_equal(counts["term"], ""))
    docs = pa.table({"group": group}).group_by("group", use_threads=False).aggregate([([], "count_all")])

    def named(groups: pa.ChunkedArray, *columns: pa.ChunkedArray) -> pa.Table:
        langs, sources = np.divmod(groups.to_numpy(), len(source.dictionary))
        return pa.table([lang.dictionary.take(pa.array(langs)), source.dictionary.take(pa.array(sources)), *columns], names=[*_KEYS, "n", "docs"])

    blank = pa.chunked_array([pa.array([""] * len(docs), pa.string())])
    return pa.concat_tables(
        [
            named(docs["group"], blank, docs["count_all"], docs["count_all"]),
            named(counts["group"], counts["term"], counts["count_all_sum"], counts["count_all_count"]),
        ]
    )


def _merged(tables: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(tables).group_by(_KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return total.select([*_KEYS, "n_sum", "docs_sum"]).rename_columns([*_KEYS, "n", "docs"])


def _task_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        for part in _slices(batch) if batch.num_rows else ():
            held.append(_count_terms(part))
            rows += len(held[-1])
            if rows > HELD_COUNTS:
                held = [_merged(held)]
                rows = len(held[0])
                if rows > HELD_COUNTS // 2:
                    yield from held[0].combine_chunks().to_batches()
                    held, rows = [], 0
    if held:
        yield from _merged(held).combine_chunks().to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """Merged counts, one row for each language and term in at least ``LEAST_DOCS`` of its documents.

    ``docs`` has ``text``, ``lang`` and ``source``, read as '' where null.  Columns: ``lang``, ``term``
    and ``counts``, an array of ``source`` and ``n``.  The term '' counts the documents of each source.
    """
    texts = docs.select(*(F.coalesce(k, F.lit("")).alias(k) for k in ("text", "lang", "source")))
    counts = texts.mapInArrow(_task_counts, "lang string, source string, term string, n long, docs long")
    # Both aggregations use this one shuffle.
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    merged = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return merged.where((F.col("term") == "") | (F.col("docs") >= LEAST_DOCS)).select("lang", "term", "counts")


def billionths(counts: np.ndarray, words: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / (words + terms))`` by long division in three steps, which stays in 64 bits."""
    total = np.asarray(words, np.int64) + terms
    share, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digit
    return share + 1


def distance(share: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (share - other) ** 2 // other


def _matrices(batches: Iterator[pa.RecordBatch], languages: dict[str, Sources]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """The terms of one language at a time, with their counts in each of its sources."""
    for batch in batches:
        langs, counts = batch.column("lang").to_pylist(), batch.column("counts")
        places = {lang: np.array([x == lang for x in langs]) for lang in dict.fromkeys(langs)}
        for lang, here in places.items():
            names, rows = languages[lang].names, np.flatnonzero(here)
            step = max(1, SHARES_AT_ONCE // len(names))
            for first in range(0, len(rows), step):
                some = pa.array(rows[first : first + step])
                part = counts.take(some)
                pairs = pc.list_flatten(part)
                matrix = np.zeros((len(some), len(names)), np.int64)
                columns = pc.index_in(pairs.field("source"), pa.array(names, pa.string())).to_numpy()
                matrix[pc.list_parent_indices(part).to_numpy(), columns] = pairs.field("n").to_numpy()
                yield lang, batch.column("term").take(some), matrix


def _pair_values(batches: Iterator[pa.RecordBatch], languages: dict[str, Sources]) -> Iterator[pa.RecordBatch]:
    """This task's part of the divergence of each source from each other one."""
    total = defaultdict(int)
    for lang, _, counts in _matrices(batches, languages):
        shares = billionths(counts, languages[lang].words, languages[lang].terms)
        total[lang] += np.stack([distance(shares, other[:, None]).sum(axis=0) for other in shares.T])
    for lang, values in total.items():
        names = np.array(languages[lang].names, object)
        other, own = np.nonzero(~np.eye(len(names), dtype=bool))
        yield pa.record_batch({"lang": [lang] * len(own), "source": names[own], "item": names[other], "value": values[other, own]})


def _term_values(batches: Iterator[pa.RecordBatch], languages: dict[str, Sources]) -> Iterator[pa.RecordBatch]:
    """Terms that a source uses more than its language does."""
    for lang, terms, counts in _matrices(batches, languages):
        names, words, kept = languages[lang]
        shares, usual = billionths(counts, words, kept), billionths(counts.sum(axis=1), words.sum(), kept)[:, None]
        row, own = np.nonzero((counts > 0) & (shares > usual))
        values = distance(shares, usual)[row, own]
        yield pa.record_batch({"lang": pa.array([lang] * len(own), pa.string()), "source": pa.array(np.array(names, object)[own], pa.string()), "item": terms.take(pa.array(row)), "value": values})


def source_divergences(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare each source of a language with the others and with the whole language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls are read as ''.  Rows of part ``pair``
    have the divergence from each other source (``item``); those of part ``term`` the source's
    ``top_terms`` most telling words.  ``rank`` counts from 1 for each source and part, ties by
    item.  Shares are smoothed by one occurrence of each term.

    A language without terms in ``LEAST_DOCS`` documents gives pairs of value 0.  A language's
    only source has no pairs.  Equal rows count as documents of their own.  An empty table gives
    an empty result.  The driver holds one row for each source of each language, which is less
    than the result has.
    """
    spark = docs.sparkSession
    merged = materialize(term_counts(docs), "term-counts")
    n_kept = {r["lang"]: r["count"] for r in merged.where("term <> ''").groupBy("lang").count().collect()}
    n = F.when(F.col("term") != "", F.col("x.n")).otherwise(0)
    sizes = merged.select("lang", "term", F.explode("counts").alias("x")).groupBy("lang", "x.source").agg(F.sum(n).alias("n"))
    of_lang = defaultdict(dict)
    for r in sizes.collect():
        of_lang[r["lang"]][r["source"]] = r["n"]
    languages = {k: Sources(sorted(v), np.array([v[s] for s in sorted(v)], np.int64), n_kept.get(k, 0)) for k, v in of_lang.items()}

    kept, schema = merged.where("term <> ''"), "lang string, source string, item string, value long"
    groups = spark.createDataFrame([(k, s) for k, v in languages.items() for s in v.names], "lang string, source string")
    none = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = kept.mapInArrow(partial(_pair_values, languages=languages), schema).unionByName(none)
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = kept.mapInArrow(partial(_term_values, languages=languages), schema)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs, terms = pairs.withColumn("rank", rank), terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(terms.withColumn("part", F.lit("term")).select(columns))


def document_source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of the whole ``documents`` table."""
    return source_divergences(spread(load_table(spark, data_dir, "documents")))
