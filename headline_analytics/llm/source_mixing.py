"""Mixing overlapping sources to target weights by a min-cost flow.

A document may belong to several sources.  Documents with the same sources form one
pattern, and a small network routes words from the patterns to the sources' quotas.
The first copy of a document costs nothing and every further one more than the last,
so a pattern repeats only where its sources can't be filled otherwise.  Within a
pattern, the routed words are taken from its documents in a seeded random order.

The driver sees one row for each pattern, never documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headline_analytics.llm.storage import materialize
from headline_analytics.session import load_table, spread

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]++"
#: Copies of a document that a mix may hold.
MOST_COPIES = 3
#: Weights of the sources in order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Bits of a document's random number that name its place.  A pattern's documents are
#: put in order within each of its places, so no task sorts a whole pattern.
PLACE_BITS = 12

Source = str | None


def word_count(text: Column | str) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_order(sources: Iterable[Source]) -> list[Source]:
    """Sources by code point, null last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def target_words(sizes: Mapping[Source, int], weights: Mapping[Source, int], most_copies: int = MOST_COPIES) -> dict[Source, float]:
    """Share the words of all sources among them by weight.

    No source gets more than ``most_copies`` times its size; what it can't take is
    shared again by weight among the others.
    """
    targets, rest, left = {}, list(sizes), sum(sizes.values())
    while rest:
        weight = sum(weights[s] for s in rest)
        full = [s for s in rest if left * weights[s] > most_copies * sizes[s] * weight]
        if not full:
            return targets | {s: left * weights[s] / weight for s in rest}
        targets |= {s: float(most_copies * sizes[s]) for s in full}
        left -= sum(most_copies * sizes[s] for s in full)
        rest = [s for s in rest if s not in targets]
    return targets


def route(patterns: Mapping[tuple, int], quotas: Mapping[Source, int], most_copies: int = MOST_COPIES) -> dict[tuple, dict[Source, int]]:
    """Words that each pattern sends to each of its sources at the least cost.

    Only the arcs into the patterns cost anything, and a copy costs more than the one
    before.  So the cheapest flow comes from opening the copies one after another and
    sending all that still fits, by detours through sources filled earlier if need be.
    """
    flow = {p: {s: 0 for s in p if s in quotas} for p in patterns}
    open_quota = dict(quotas)
    members: dict[Source, list[tuple]] = {s: [] for s in quotas}
    for p, arcs in flow.items():
        for s in arcs:
            members[s].append(p)
    for _ in range(most_copies):
        for start, size in patterns.items():
            while size and (path := _detour(start, flow, members, open_quota)):
                # The path goes on from a source through a pattern that gives up some of its words there.
                given_up = [flow[p][s] for (_, s), (p, _) in zip(path, path[1:], strict=False)]
                words = min(size, open_quota[path[-1][1]], *given_up)
                for p, s in path:
                    flow[p][s] += words
                for (_, s), (p, _) in zip(path, path[1:], strict=False):
                    flow[p][s] -= words
                open_quota[path[-1][1]] -= words
                size -= words
    return flow


def _detour(start: tuple, flow: dict, members: dict, open_quota: dict) -> list[tuple[tuple, Source]]:
    """The shortest way from a pattern to a source with room, as (pattern, source) arcs; empty if there is none."""
    came_from: dict[Source, tuple[tuple, Source]] = {}
    seen, reached = {start}, [(start, None)]
    for p, before in reached:
        for s in flow[p]:
            if s in came_from:
                continue
            came_from[s] = (p, before)
            if open_quota[s] > 0:
                path, at = [], s
                while True:
                    p, before = came_from[at]
                    path.append((p, at))
                    if p == start:
                        return path[::-1]
                    at = before
            for other in members[s]:
                if other not in seen and flow[other][s] > 0:
                    seen.add(other)
                    reached.append((other, s))
    return []


def mix_sources(docs: DataFrame, quotas: Mapping[Source, int], most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Choose documents so that each source gets its quota of words.

    ``docs`` has ``doc_id``, ``size`` (words) and ``sources`` (array of names, of which
    one may be null).  Every row comes back with ``takes``: an array of ``source`` and
    ``words``, its words that the mix takes for that source, repeats counted.  A document
    is taken whole, but for the last one of each quota, which is cut to meet it.

    Documents without words or without a source that has a quota take no part, and their
    ``takes`` is empty.  Quotas that the documents can't meet are filled as far as they
    go.  Equal rows are documents of their own.  An empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    known = F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))
    rows = docs.select("doc_id", F.col("size").cast("long"), F.array_sort(known).alias("sources"), order.alias("order"))
    rows = materialize(rows.withColumn("place", F.shiftrightunsigned("order", 64 - PLACE_BITS)), "mixed-sizes")

    sizes = rows.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    patterns = {tuple(r["sources"]): r["size"] for r in sizes}
    patterns = {p: patterns[p] for p in sorted(patterns, key=lambda p: [(s is None, s or "") for s in p])}
    routes = []
    for pattern, arcs in route(patterns, quotas, most_copies).items():
        first, spans = 0, []
        for source, words in arcs.items():
            spans.append((source, first, first := first + words))
        routes.append((list(pattern), patterns[pattern], spans))
    schema = "sources array<string>, pattern_size long, spans array<struct<source string, first long, last long>>"
    routes = docs.sparkSession.createDataFrame(routes, schema)

    # A document's words lie behind those of earlier places and of earlier documents in its own place.
    earlier = Window.partitionBy("sources").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    places = rows.groupBy("sources", "place").agg(F.sum("size").alias("words"))
    places = places.select("sources", "place", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("place_first"))
    ahead = Window.partitionBy("sources", "place").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    placed = placed.join(places, ["sources", "place"]).join(routes, "sources")

    def words_for(span: Column) -> Column:
        total = F.lit(0).cast("long")
        for copy in range(most_copies):
            first = F.col("pattern_size") * copy + F.col("place_first") + F.col("ahead")
            shared = F.least(span["last"], first + F.col("size")) - F.greatest(span["first"], first)
            total += F.greatest(shared, F.lit(0).cast("long"))
        return total

    takes = F.transform("spans", lambda s: F.struct(s["source"].alias("source"), words_for(s).alias("words")))
    return placed.select("doc_id", "size", "sources", F.filter(takes, lambda t: t["words"] > 0).alias("takes"))


def mixed_documents(spark: SparkSession, data_dir: str, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """Mix the whole ``documents`` table: how much of each document goes into a mix as large as the table."""
    docs = spread(load_table(spark, data_dir, "documents"))
    sized = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sizes = {s: sizes[s] for s in in_order(sizes)}
    targets = target_words(sizes, dict(zip(sizes, cycle(weights), strict=False)))
    quotas = {s: round(x) for s, x in targets.items()}
    mixed = mix_sources(sized.select("doc_id", "size", F.array("source").alias("sources")), quotas)
    table = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, t: total + t["words"])
    mixed = mixed.select("doc_id", "size", F.col("sources")[0].alias("only_source"), taken.alias("taken"))
    return mixed.join(table, F.col("only_source").eqNullSafe(F.col("source"))).select("doc_id", "size", "source_size", "target", "taken")
