"""Connected components of a link table, found without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_analytics.llm.storage import materialize


def _union_find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of links by a forest that joins the same nodes."""
    for links in parts:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := parent.setdefault(node, node)) != node:
                parent[node] = parent[up]
                node = up
            return node

        for a, b in zip(links["node"].tolist(), links["parent"].tolist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        forest = [(node, root(node)) for node in parent]
        yield pd.DataFrame([x for x in forest if x[0] != x[1]], columns=["node", "parent"], dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links(a long, b long)`` with their component's least node.

    Union-find shrinks every batch of links to a forest.  The forests are then
    joined by alternating two steps until nothing changes: every node passes
    its least neighbour to its greater neighbours, then to its lesser ones.
    Both are joins on a node with a pre-aggregated minimum, so a node with very
    many links is split like any skewed join key.  Returns ``node, component``
    for every node that has a link to another node; nothing for no links.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).where("node <> parent")
    edges = materialize(edges.mapInPandas(_union_find, "node long, parent long"), "links")
    before = None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if digest == before:
            return edges.withColumnRenamed("parent", "component")
        before = digest
        both = edges.union(edges.select("parent", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        up = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("parent")).distinct()
        up = materialize(up, "links")
        least = up.groupBy("node").agg(F.min("parent").alias("least"))
        down = up.join(least, "node").where("parent <> least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        edges = materialize(down.union(least).distinct(), "links")
