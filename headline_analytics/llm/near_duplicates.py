"""Near-duplicate documents, found with SuperMinHash signatures.

1. Every text becomes its set of lower-cased five-word shingles and a
   SuperMinHash signature of 160 slots.  Equal sets are one node from here on,
   so a group of exact copies costs as much as one document.
2. Signatures are cut into 32 bands of 5 slots.  Nodes that share a band are
   compared; a pair at the threshold is missed with a chance of about 0.0002.
3. In each band group every member is compared with one hub, the member with most
   company in all groups.  Members of groups that still span several components are
   grouped anew, by their rarest shingles: similar sets must share one of them, while
   texts that merely have a common passage do not meet.  There, those outside a group's
   largest component are compared with the other components' members.  That covers
   every pair that is not connected already.  What follows a shared shingle bounds the
   overlap from above, and one bit of each slot tells most unlike members apart, both
   within the join.
4. A comparison counts the two full shingle sets.  The links are grouped by
   union-find (see ``components``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm.components import connected_components
from headline_analytics.llm.storage import materialize
from headline_analytics.llm.words import MULTIPLIER, mix, shingles, texts_of
from headline_analytics.session import load_table, spread

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
BAND_SLOTS = 5
SLOTS = BANDS * BAND_SLOTS
SLOT_SEEDS = np.arange(1, SLOTS + 1, dtype=np.uint64) * MULTIPLIER
#: Shingles that are signed at once; bounds the memory of a task.
BATCH_SHINGLES = 200_000
#: Slots whose last bits may differ.  At the threshold 20 of 160 do, with a deviation of 4.
DIFFERENT_BITS = 40


def super_minhash(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of ``sets`` sets; ``owner`` tells each element's set.

    Every element walks the slots in a random order of its own and offers the
    value (step, random) to the slot it visits; a slot keeps the least offer.
    A set is finished as soon as its slots all hold values of steps already
    taken, since later offers can only be greater.  Large sets stop after the
    first step.
    """
    signature = np.full((sets, slots), np.iinfo(np.uint64).max, np.uint64)
    flat, base = signature.reshape(-1), owner.astype(np.int64) * slots
    order = None
    for step in range(slots):
        draw = mix(elements + SLOT_SEEDS[step])
        pick = step + (draw % np.uint64(slots - step)).astype(np.int64)
        if step == 0:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, step]
        np.minimum.at(flat, base + slot, (np.uint64(step) << np.uint64(56)) | (mix(draw) >> np.uint64(8)))
        open_sets = signature.max(axis=1) >= np.uint64(step + 1) << np.uint64(56)
        live = open_sets[base // slots]
        if not live.any():
            break
        if step == 0:
            order = np.tile(np.arange(slots, dtype=np.uint16), (int(live.sum()), 1))
            order[np.arange(len(order)), pick[live]] = 0
        else:
            order = order[live]
        elements, base = elements[live], base[live]
    return signature


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = MULTIPLIER ** np.arange(BAND_SLOTS, dtype=np.uint64)

    def signed(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        signature = super_minhash(np.concatenate(sets), owner, len(sets))
        bands = (signature.reshape(len(sets), BANDS, BAND_SLOTS) * powers).sum(axis=2, dtype=np.uint64)
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        bits = np.zeros((len(sets), 24), np.uint8)
        bits[:, : SLOTS // 8] = np.packbits((signature & np.uint64(1)).astype(np.uint8), axis=1)
        full = [len(x) > 0 for x in sets]
        return pa.record_batch(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "set_key": pa.array([set_key(x) if len(x) else None for x in sets], pa.binary()),
                "bands": pa.array([b if ok else None for b, ok in zip(bands, full, strict=True)], pa.list_(pa.int64())),
                "bits": pa.array(list(bits.view(np.int64)), pa.list_(pa.int64())),
            }
        )

    for batch in batches:
        ids, sets, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
            ids.append(doc_id)
            sets.append(shingles(text, SHINGLE_WORDS))
            size += len(sets[-1])
            if size >= BATCH_SHINGLES:
                yield signed(ids, sets)
                ids, sets, size = [], [], 0
        if ids:
            yield signed(ids, sets)


def set_key(elements: np.ndarray) -> bytes:
    """A 128-bit name of a shingle set."""
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest()


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the texts that stand for a node; other texts of the same id are left out."""
    for batch in batches:
        for node, key, text in zip(batch.column(0), batch.column(1), texts_of(batch.column(2)), strict=True):
            elements = shingles(text, SHINGLE_WORDS)
            if set_key(elements) == key.as_py():
                yield pa.record_batch({"node": pa.array([node.as_py()], pa.int64()), "elements": pa.array([elements.tobytes()], pa.binary())})


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, elements in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            shingle = np.frombuffer(elements.as_py(), np.int64)
            yield pa.record_batch({"node": np.full(len(shingle), node), "shingle": shingle})


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share the given percentage of their union."""
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= SIMILARITY_PERCENT * (len(a) + len(b) - shared)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [[np.frombuffer(x.as_py(), np.uint64) for x in batch.column(k)] for k in (2, 3)]
        linked = pa.array([similar(a, b) for a, b in zip(*sides, strict=True)], pa.bool_())
        yield batch.select([0, 1]).filter(linked)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near-duplicate documents; returns every document with its group.

    Two documents are linked if their shingle sets share 75 % of their union;
    linked documents are in one component, however long the chain.  Columns:
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (least id of
    the component) and ``kept`` (whether the document has that id).

    Null and blank texts have an empty set and are linked with nothing.  A
    null id stays null and is never kept when its component holds another id.
    Repeated rows each get a row.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = materialize(
        texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, bands array<long>, bits array<long>"), "sketches"
    )
    distinct = (
        sketches.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "nodes")
    groups = nodes.select("node", "n", "bits", F.explode("bands").alias("band"))
    sizes = groups.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(groups.join(sizes, "band"), "members")
    company = members.groupBy("node").agg(F.sum("size").alias("company"))

    wanted = nodes.join(company, "node", "left_semi").select("node", "set_key", "first_id")
    own_text = F.expr("first_id <=> doc_id")
    sets = texts.join(wanted, own_text).select("node", "set_key", "text").mapInArrow(_full_sets, "node long, elements binary")
    sets = materialize(sets.dropDuplicates(["node"]), "sets")

    links = _verified_links(members, company, sets)
    components = connected_components(links)
    first = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.join(least, "component").select("set_key", "component_id")
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.col("component_id").isNull()).alias("kept"),
    )


def _verified_links(members: DataFrame, company: DataFrame, sets: DataFrame) -> DataFrame:
    """All links that the band groups need; ``members`` has ``band, node, n, bits``."""
    alone = members.select("band", "node", "n", F.col("n").alias("common"), "bits", F.col("node").alias("component"))
    most = F.struct("company", "node")
    hubs = alone.join(company, "node").groupBy("band").agg(F.max(F.struct(most.alias("most"), "n", "common", "bits", "component")).alias("hub"))
    hubs = hubs.select("band", F.col("hub.most.node").alias("node"), "hub.n", "hub.common", "hub.bits", "hub.component")
    found = _compared(alone, hubs, sets)

    labelled = alone.drop("component").join(connected_components(found), "node", "left")
    labelled = materialize(labelled.withColumn("component", F.coalesce("component", "node")), "labelled")
    apart = _in_several_components(labelled).select("node", "n", "bits", "component").dropDuplicates(["node"])
    by_shingle = materialize(_by_rare_shingle(apart, sets), "rare-shingles")
    split = materialize(_in_several_components(by_shingle), "split-groups")
    return found.union(_compared(split, split.where("component <> largest"), sets))


def _in_several_components(members: DataFrame) -> DataFrame:
    """Members of the groups that still span several components, with their group's ``largest``."""
    parts = members.groupBy("band", "component").agg(F.count("*").alias("size"))
    largest = parts.groupBy("band").agg(F.max(F.struct("size", "component"))["component"].alias("largest"), F.count("*").alias("parts"))
    return members.join(largest.where("parts > 1"), "band")


def _by_rare_shingle(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Group nodes anew, by each of their rarest shingles, which takes the place of ``band``.

    Shingles are ordered by how many of the nodes have them.  The first one that two
    sets share has everything else they share behind it, so ``common`` counts what
    follows, without shingles that no other node has.  A set's later shingles leave too
    few for the threshold and get no row.
    """
    compared = sets.join(nodes.select("node"), "node").mapInArrow(_elements, "node long, shingle long")
    owners = compared.groupBy("shingle").agg(F.count("*").alias("owners")).where("owners > 1")
    shared = compared.join(owners, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("owners", "shingle"))).alias("shared"))
    rows = nodes.join(shared, "node").select("*", F.posexplode("shared").alias("at", "rare"))
    rows = rows.withColumn("common", F.size("shared") - F.col("at")).where(100 * F.col("common") >= SIMILARITY_PERCENT * F.col("n"))
    return rows.select(F.col("rare.shingle").alias("band"), "node", "n", "common", "bits", "component")


def _compared(members: DataFrame, others: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members and others of the same group but different components.

    ``common`` is the most shingles that a node can share with any other.
    """
    different = sum(F.bit_count(F.col("m.bits")[k].bitwiseXOR(F.col("o.bits")[k])) for k in range(3))
    likely = (
        (F.col("m.band") == F.col("o.band"))
        & (F.col("m.component") != F.col("o.component"))
        & ((100 + SIMILARITY_PERCENT) * F.least("m.common", "o.common") >= SIMILARITY_PERCENT * (F.col("m.n") + F.col("o.n")))
        & (different <= DIFFERENT_BITS)
    )
    pairs = members.alias("m").join(others.alias("o"), likely)
    pairs = pairs.select(F.least("m.node", "o.node").alias("a"), F.greatest("m.node", "o.node").alias("b")).distinct()
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    return materialize(both.select("a", "b", "a_set", "b_set").mapInArrow(_links, "a long, b long"), "found")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spread(load_table(spark, data_dir, "documents")))
