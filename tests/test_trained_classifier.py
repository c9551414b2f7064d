"""Serving, tuning and extending the trained classifiers."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from headline_analytics.functions.labels import CLASS_NAMES
from headline_analytics.operators import models, scoring
from headline_analytics.plans import jobs, modeling, tables
from headline_analytics.sources.messages import decode_messages
from pyspark.sql import functions as F


def small_folder(spark, data_root, folder, names):
    for name in names:
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_served_labels_equal_a_batch_and_a_restart_repeats_nothing(spark, data_root, tmp_path):
    data, out = small_folder(spark, data_root, tmp_path / "data", ["corpus_lines"]), str(tmp_path / "out")
    messages = tables.messages(spark, os.path.join(data_root, "sf0.001")).repartition(4)
    landed = os.path.join(data, "headline_messages.parquet")
    messages.write.parquet(landed)

    def rows(df):
        kept = df.select("msg_offset", "news_text", "prediction_result", F.transform("probabilities", lambda p: F.round(p, 9)).alias("p"))
        return Counter(map(str, kept.collect()))

    def batch():
        pipeline, _ = models.load_classifier(spark, os.path.join(out, "model"))
        return rows(scoring.ModelScorer(pipeline).score(decode_messages(spark.read.parquet(landed))))

    first = jobs.serve_trained_classifier(spark, data, out, max_files_per_trigger=1)
    assert rows(first) == batch() and sum(batch().values()) == messages.count()
    assert first.select("timestamp").distinct().count() > 1
    assert first.where("(news_text IS NULL) <> (prediction_result IS NULL)").isEmpty()
    assert first.where("abs(aggregate(probabilities, 0D, (a, x) -> a + x) - 1) > 1e-9").isEmpty()
    assert rows(jobs.serve_trained_classifier(spark, data, out)) == batch()
    messages.limit(50).write.mode("append").parquet(landed)
    again = rows(jobs.serve_trained_classifier(spark, data, out))
    assert again == batch() and sum(again.values()) == messages.count() + 50


def test_head_goes_on_from_its_saved_weights(spark, tmp_path):
    # Vectors made up for this test: each class has its own direction.
    draw = np.random.default_rng(5)
    docs, vectors = [], []
    for k in range(300):
        label = k % 3
        docs.append((k, CLASS_NAMES[label], "train" if k % 5 else "test"))
        vectors.append((k, (draw.standard_normal(8) + 3 * np.eye(8)[label]).tolist() if k % 50 else None))
    split = spark.createDataFrame(docs, "doc_id long, label string, split string")
    encoder = spark.createDataFrame([*vectors, (999, [0.0] * 8)], "line_no long, vector array<float>")
    first = modeling.train_classifier_head(split, encoder, str(tmp_path), rounds=2, hidden=4, passes=3).orderBy("round").collect()
    more = modeling.train_classifier_head(split, encoder, str(tmp_path), rounds=5, hidden=4, passes=3).orderBy("round").collect()
    assert [r["round"] for r in more] == [1, 2, 3, 4, 5] and more[:2] == first
    losses = [r["train_loss"] for r in more]
    assert losses == sorted(losses, reverse=True) and losses[2] < losses[1] and more[-1]["accuracy"] > 0.8


def fit(x, y, penalty):
    """Multinomial logistic regression by Newton steps; the last column of ``x`` is the unpenalised intercept."""
    n_terms, w = x.shape[1], np.zeros((3, x.shape[1]))
    ridge = np.full((3, n_terms), penalty)
    ridge[:, -1] = 1e-9
    for _ in range(60):
        p = np.exp(x @ w.T - (x @ w.T).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        gradient = ((p - np.eye(3)[y]).T @ x + ridge * w).ravel()
        if np.abs(gradient).max() < 1e-10:
            break
        blocks = [[(x * (p[:, [a]] * ((a == b) - p[:, [b]]))).T @ x for b in range(3)] for a in range(3)]
        w -= np.linalg.solve(np.block(blocks) + np.diag(ridge.ravel()), gradient).reshape(3, -1)
    return w


def test_tuning_equals_plain_fits(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    docs = [(r["doc_id"], CLASS_NAMES.index(r["label"]), r["terms"], r["split"]) for r in jobs._prepared(spark, data).collect()]
    train = [(int(hashlib.md5(f"fold:{i}".encode()).hexdigest()[:8], 16) % 5, y, t) for i, y, t, s in docs if s == "train"]

    def probabilities(learn, ask, c):
        place = {t: k for k, t in enumerate(sorted({t for _, terms in learn for t in terms}))}

        def counts(rows):
            x = np.zeros((len(rows), len(place) + 1))
            x[:, -1] = 1
            for k, (_, terms) in enumerate(rows):
                for t in terms:
                    if t in place:
                        x[k, place[t]] += 1
            return x

        logits = counts(ask) @ fit(counts(learn), np.array([y for y, _ in learn]), 1 / c).T
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    expected = {}
    for c in (0.01, 0.1, 1.0, 10.0):
        losses, right = [], []
        for fold in range(5):
            ask = [(y, t) for f, y, t in train if f == fold]
            p = probabilities([(y, t) for f, y, t in train if f != fold], ask, c)
            losses += [-math.log(row[y]) for row, (y, _) in zip(p, ask, strict=True)]
            right += [row.argmax() == y for row, (y, _) in zip(p, ask, strict=True)]
        expected[c] = (np.mean(losses), np.mean(right))
    best = min(expected, key=lambda c: (expected[c][0], c))
    test = [(y, t) for _, y, t, s in docs if s == "test"]
    p = probabilities([(y, t) for _, y, t in train], test, best)
    accuracy = np.mean([row.argmax() == y for row, (y, _) in zip(p, test, strict=True)])
    rows = jobs.tune_classifier(spark, data, str(tmp_path)).collect()
    assert [r["c"] for r in rows if r["chosen"]] == [best] and len(rows) == 4
    for r in rows:
        assert (r["log_loss"], r["accuracy"]) == pytest.approx(expected[r["c"]], abs=1e-5)
        assert r["test_accuracy"] == (pytest.approx(accuracy) if r["chosen"] else None)
    assert models.load_classifier(spark, str(tmp_path))[1]["c"] == best


def test_encoder_logreg_reports_held_out_metrics(spark, data_root):
    (row,) = jobs.train_encoder_logreg(spark, os.path.join(data_root, "sf0.001")).collect()
    assert 0 <= row["accuracy"] <= 1 and 0 <= row["f1"] <= 1
