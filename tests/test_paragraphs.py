"""Learned word and paragraph vectors.  The documents are made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from headline_analytics.operators.features import vectors_of_blocks, word_means
from headline_analytics.plans import jobs

SCHEMA = "doc_id long, label string, words array<string>, split string"


@pytest.fixture(scope="module")
def topics(spark):
    """Documents of three topics, which share a few common words."""
    draw = random.Random(6)
    own = [[f"{c}{k}" for k in range(40)] for c in "abc"]
    rows = []
    for i in range(600):
        words = [draw.choice(own[i % 3]) if draw.random() < 0.7 else f"common{draw.randrange(10)}" for _ in range(draw.randint(5, 25))]
        rows.append((i, "abc"[i % 3], words, "test" if i % 5 == 0 else "train"))
    rows += [(900, "a", [], "train"), (901, "a", None, "train"), (902, "a", ["unseen"], "test"), (903, "a", ["alone"], "train")]
    return spark.createDataFrame(rows, SCHEMA)


def same_topic(vectors, topics):
    """The share of vectors whose nearest other one, by cosine, has their topic; a third by chance."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    return (topics[near.argmax(axis=1)] == topics).mean()


def test_every_document_gets_one_vector(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = {r["doc_id"] for r in jobs.split_train_test(spark, data_dir).collect()}
    rows = jobs.paragraph_vectors(spark, data_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    assert all(len(r["vector"]) == 100 and all(np.isfinite(r["vector"])) for r in rows)


def test_word_means_send_few_vectors(spark):
    """The mean of known words, with repeats, while a vector is shuffled for a block and not for each word."""
    docs = [(1, "a", ["x", "y", "x", "none"]), (2, "b", []), (3, "c", None), (4, "a", ["none"]), (5, "b", ["y"])]
    table = spark.createDataFrame([("x", [1.0, 0.0]), ("y", [0.0, 3.0]), ("unused", [9.0, 9.0])], "token string, vector array<float>")
    documents = spark.createDataFrame(docs, "doc_id long, label string, words array<string>")
    found = word_means(documents, table, 2)
    got = {r["doc_id"]: (r["label"], r["vector"], r["n_known"]) for r in found.collect()}
    none = [0.0, 0.0]
    assert got == {1: ("a", [pytest.approx(2 / 3), 1.0], 3), 2: ("b", none, 0), 3: ("c", none, 0), 4: ("a", none, 0), 5: ("b", [0.0, 3.0], 1)}
    assert {tuple(r["vector"]) for r in word_means(documents, table.limit(0), 2).collect()} == {(0.0, 0.0)}
    many = documents.where("doc_id = 1").crossJoin(spark.range(2_000)).select("id", "label", "words").withColumnRenamed("id", "doc_id")
    used = vectors_of_blocks(many.withColumn("_block", F.lit(0)), table)
    assert sorted(r["token"] for r in used.collect()) == ["x", "y"]
