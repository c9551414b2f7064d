"""Approximate nearest neighbours from robust-pruned directed graphs.

Distinct vectors are dealt to shards of a few thousand.  A task builds each
shard's graph: greedy searches propose neighbours for every vector, and relaxed
distance pruning keeps a near one only if no kept one is much nearer to it, so
the edges point in different directions.  Queries run a beam search in every
shard and the best of all shards are merged.  Searches go through numpy for
hundreds of vectors at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headline_analytics.llm.storage import materialize
from headline_analytics.session import load_table, spread

NEIGHBOURS = 10
SHARD_VECTORS = 4_000
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 160
#: Vertices that a search opens at each step.
OPENED = 4
RELAXED = 1.2
BATCH = 512
#: Queries that are sent to all shards at once.
QUERY_BLOCK = 20_000


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of matching rows: ``a`` is (n, d) and ``b`` is (n, m, d)."""
    gap = b - a[:, None, :]
    return np.einsum("nmd,nmd->nm", gap, gap)


def wanted_distances(origins: np.ndarray, vectors: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Squared distances from row i of ``origins`` to each vertex in row i of ``ends``, infinite where not ``wanted``."""
    far = np.full(ends.shape, np.inf, np.float32)
    row, column = np.nonzero(wanted)
    gap = vectors.take(ends[row, column], axis=0)
    gap -= origins.take(row, axis=0)
    far[row, column] = np.einsum("nd,nd->n", gap, gap)
    return far


def beam_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ``beam`` vertices that greedy searches find, with squared distances.

    ``graph`` has a row of neighbours for each vertex, padded with the vertex itself.
    Missing finds are -1 at an infinite distance.
    """
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    found = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, np.float32)
    opened = np.ones((len(queries), beam), bool)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    new = np.broadcast_to(np.linspace(0, n - 1, min(n, OPENED)).astype(int), (len(queries), min(n, OPENED)))
    while True:
        new = np.sort(new, axis=1)
        fresh = ~seen[rows, new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, new] = True
        distance = wanted_distances(queries, vectors, new, fresh)
        pool = np.concatenate([far, distance], axis=1)
        best = np.argsort(pool, axis=1, kind="stable")[:, :beam]
        far = pool[rows, best]
        found = np.where(np.isinf(far), -1, np.concatenate([found, new], axis=1)[rows, best])
        opened = np.concatenate([opened, ~fresh], axis=1)[rows, best] | (found < 0)
        if opened.all():
            return found, far
        nearest = np.argsort(opened, axis=1, kind="stable")[:, :OPENED]
        usable = ~opened[rows, nearest]
        opened[rows, nearest] = True
        new = np.where(usable[:, :, None], graph[found[rows, nearest]], n).reshape(len(queries), -1)


def robust_prune(vectors: np.ndarray, owners: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Choose up to DEGREE diverse neighbours for each owner from its pool (-1: none)."""
    rows = np.arange(len(owners))
    pool = np.sort(pool, axis=1)
    unfit = (pool < 0) | (pool == owners[:, None])
    unfit[:, 1:] |= pool[:, 1:] == pool[:, :-1]
    near = wanted_distances(vectors[owners], vectors, pool, ~unfit)
    order = np.argsort(near, axis=1)
    pool, near = np.take_along_axis(pool, order, 1), np.take_along_axis(near, order, 1)
    alive = np.isfinite(near)
    chosen = np.repeat(owners[:, None], DEGREE, axis=1)
    for k in range(DEGREE):
        first = alive.argmax(axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        chosen[some, k] = pool[rows, first][some]
        between = wanted_distances(vectors[pool[rows, first]], vectors, pool, alive)
        alive &= ~(some[:, None] & (RELAXED**2 * between <= near))
        alive[rows, first] = False
    return chosen


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of every vector; two rounds over all of them from a random graph."""
    n, draw = len(vectors), np.random.default_rng(1)
    graph = draw.integers(0, n, (n, DEGREE))
    for _ in range(2):
        for batch in np.array_split(draw.permutation(n), -(-n // BATCH)):
            found, _ = beam_search(vectors, graph, vectors[batch], BUILD_BEAM)
            graph[batch] = robust_prune(vectors, batch, np.concatenate([found, graph[batch]], axis=1))
            # Offer each edge's reverse to its end.  Vertices with many offers take them in several turns.
            ends, starts = graph[batch].ravel(), np.repeat(batch, DEGREE)
            order = np.argsort(ends, kind="stable")
            ends, starts = ends[order], starts[order]
            turn = np.arange(len(ends)) - np.searchsorted(ends, ends)
            for low in range(0, int(turn.max()) + 1, DEGREE):
                part = (turn >= low) & (turn < low + DEGREE)
                owners, row = np.unique(ends[part], return_inverse=True)
                offers = np.full((len(owners), DEGREE), -1)
                offers[row, turn[part] - low] = starts[part]
                for some in np.array_split(np.arange(len(owners)), -(-len(owners) // BATCH)):
                    graph[owners[some]] = robust_prune(vectors, owners[some], np.concatenate([offers[some], graph[owners[some]]], axis=1))
    return graph


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the shards of a partition, which come one after another, and build each one's graph."""

    def built(rows: list[tuple]) -> pa.RecordBatch:
        vectors = np.array([x for _, x, _ in rows], np.float64)
        graph = build_graph(vectors.astype(np.float32)).astype(np.int32)
        return pa.record_batch({"vectors": [vectors.tobytes()], "graph": [graph.tobytes()], "ids": pa.array([[x for _, _, x in rows]], pa.list_(pa.list_(pa.int64())))})

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if rows and rows[0][0] != row[0]:
                yield built(rows)
                rows = []
            rows.append(row)
    if rows:
        yield built(rows)


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows as ``vec_id, vector`` in double precision, without vectors that have no distance.

    Left out are null ids, null, empty and all-zero vectors, those with a null or
    non-finite component, and those not of the commonest length.
    """
    vectors = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return vectors.where(F.size("vector") == (length["length"] if length else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Search ``vectors(vec_id, vector)`` for each of ``queries``, which has the same columns.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance in double precision, nearest first and ties by id.  A query's own id
    is no candidate.  Equal vectors are one vertex that keeps its ``k + 1`` least ids,
    more than any result can show.  Rows that are repeated count once.  With fewer than ``k`` candidates all are returned;
    without queries or vectors nothing is.
    """
    spark = vectors.sparkSession
    least = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = vectors.withColumn("n", least).where(F.col("n") <= k + 1)
    distinct = materialize(distinct.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vertices")
    shards = max(1, round(distinct.count() / SHARD_VECTORS))
    dealt = distinct.select(F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).alias("shard"), "vector", "ids")
    dealt = dealt.repartition(shards, "shard").sortWithinPartitions("shard", F.col("ids")[0])
    index = materialize(dealt.mapInArrow(_build, "vectors binary, graph binary, ids array<array<long>>"), "graphs").repartition(shards)

    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    block: list = []

    def searched(rows: list) -> DataFrame:
        names = np.array([r["vec_id"] for r in rows])
        shared = spark.sparkContext.broadcast((names, np.array([r["vector"] for r in rows], np.float64)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, targets = shared.value
            for batch in batches:
                for shard in batch.to_pylist():
                    points = np.frombuffer(shard["vectors"]).reshape(len(shard["ids"]), -1)
                    graph = np.frombuffer(shard["graph"], np.int32).reshape(len(points), -1)
                    for low in range(0, len(names), BATCH):
                        own = targets[low : low + BATCH]
                        near, _ = beam_search(points.astype(np.float32), graph, own.astype(np.float32), SEARCH_BEAM)
                        yield _best(names[low : low + BATCH], own, near, points, shard["ids"], k)

        return index.mapInArrow(search, "query_id long, vec_id long, score double")

    for row in queries.distinct().toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            found, block = found.union(searched(block)), []
    if block:
        found = found.union(searched(block))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(names: np.ndarray, targets: np.ndarray, near: np.ndarray, points: np.ndarray, ids: list[list[int]], k: int) -> pa.RecordBatch:
    """The best ``k`` ids that one shard has for each query, by exact distance."""
    exact = np.where(near < 0, np.inf, np.sqrt(squared_distances(targets, points[near])))
    out = []
    for name, row, distance in zip(names.tolist(), near.tolist(), exact.tolist(), strict=True):
        pairs = [(d, i) for d, v in zip(distance, row, strict=True) if v >= 0 for i in ids[v] if i != name]
        out += [(name, i, d) for d, i in sorted(pairs)[:k]]
    return pa.record_batch({"query_id": pa.array([x[0] for x in out], pa.int64()), "vec_id": pa.array([x[1] for x in out], pa.int64()), "score": pa.array([x[2] for x in out], pa.float64())})


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every hundredth id."""
    vectors = usable_vectors(spread(load_table(spark, data_dir, "embeddings")))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
