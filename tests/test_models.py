"""Model jobs: persisted and exported models reproduce the trained model, the
baseline predicts the majority, and the approximate statistics keep their bounds."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from headline_analytics.operators import scoring
from headline_analytics.plans import jobs, tables
from test_corpus import CLASSES, load_corpus, words


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def trained_predictions(spark, small):
    return {r["doc_id"]: r["prediction"] for r in jobs.train_classifier(spark, small).collect()}


def test_reloaded_model_predicts_the_same(spark, small, trained_predictions):
    reloaded = {r["doc_id"]: r["prediction"] for r in jobs.persist_model(spark, small).collect()}
    assert reloaded == trained_predictions


def test_exported_weight_table_reproduces_the_model(spark, small, trained_predictions):
    table = jobs.export_weight_table(spark, small, name="exported")
    assert set(table.columns) == {"model", "term", "class_index", "weight"}
    scorer = scoring.WeightScorer(table, "exported")
    docs = tables.corpus_docs(spark, small).where(F.col("doc_id").isin(list(trained_predictions)))
    scored = {r["doc_id"]: r["prediction_result"] for r in scorer.score(docs, text_col="text").collect()}
    assert scored == trained_predictions


def test_majority_baseline_predicts_the_commonest_train_label(spark, small):
    split = {r["doc_id"]: (r["label"], r["split"]) for r in jobs.split_train_test(spark, small).collect()}
    counts = Counter(label for label, s in split.values() if s == "train")
    top = min(counts, key=lambda c: (-counts[c], c))
    rows = jobs.majority_baseline(spark, small).collect()
    assert {r["doc_id"] for r in rows} == {d for d, (_, s) in split.items() if s == "test"}
    assert {r["prediction"] for r in rows} == {top}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_statistics_keep_their_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lengths = defaultdict(list)
    vocab = defaultdict(set)
    for _, label, text in load_corpus(data_dir):
        if label in CLASSES and text is not None:
            ws = words(text)
            lengths[label].append(len(ws))
            vocab[label] |= set(ws)
    for r in jobs.approx_length_box_stats(spark, data_dir).collect():
        ns = np.sort(lengths[r["label"]])
        assert r["sample_n"] == len(ns)
        for q, value in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            exact_rank = q * (len(ns) - 1)
            ranks = np.nonzero(ns == value)[0]
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - exact_rank)) <= 0.01 * len(ns) + 1
    for r in jobs.approx_unique_words(spark, data_dir).collect():
        exact = len(vocab[r["label"]])
        assert abs(r["unique_words_est"] - exact) <= 0.05 * exact
