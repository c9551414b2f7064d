"""Labels, words, vectors, cells and the classifier's optimum against plain-Python versions."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from conftest import assert_same_rows
from headline_analytics.plans import jobs
from test_corpus import CLASSES, TOKEN, load_corpus, words

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def corpus(data_dir: str) -> list[tuple]:
    return sorted(d for d in load_corpus(data_dir) if d[1] in CLASSES and d[2] is not None)


def collected(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_labels_and_first_rows(spark, data_dir):
    docs = load_corpus(data_dir)
    codes = {name: (k - 1, k) for k, name in enumerate(CLASSES)}
    assert_same_rows(collected(jobs.encode_labels(spark, data_dir)), [(i, label, *codes.get(label, (None, None))) for i, label, _ in docs])
    assert_same_rows(collected(jobs.distinct_labels(spark, data_dir)), [(x,) for x in {label for _, label, _ in docs if label is not None}])
    ids = sorted(i for i, _, _ in docs)[:5]
    shown = collected(jobs.preview_rows(spark, data_dir))
    assert [r[0] for r in shown] == ids and set(shown) <= set(docs)


def test_tokens_and_words(spark, data_dir):
    docs = corpus(data_dir)
    assert_same_rows(collected(jobs.tokenize_corpus(spark, data_dir)), [(i, label, TOKEN.findall(text.lower())) for i, label, text in docs])
    assert_same_rows(collected(jobs.clean_corpus(spark, data_dir)), [(i, label, words(text), " ".join(words(text))) for i, label, text in docs])
    assert_same_rows(collected(jobs.word_counts(spark, data_dir)), [(i, label, len(words(text))) for i, label, text in docs])
    symbol = regex.compile(r"[\p{N}/=+._\-]")
    plain = Counter((label, t) for _, label, text in docs for t in TOKEN.findall(text.lower()) if not symbol.search(t))
    assert_same_rows(collected(jobs.drop_symbol_tokens(spark, data_dir)), [(*key, n) for key, n in plain.items()])


def test_length_outliers(spark, data_dir):
    lengths = [(i, label, len(words(text))) for i, label, text in corpus(data_dir)]
    expected = []
    for name in CLASSES:
        own = [n for _, label, n in lengths if label == name]
        if own:
            q1, q3 = np.quantile(own, 0.25), np.quantile(own, 0.75)
            expected += [r for r in lengths if r[1] == name and not q1 - 1.5 * (q3 - q1) <= r[2] <= q3 + 1.5 * (q3 - q1)]
    assert_same_rows(collected(jobs.length_outliers(spark, data_dir)), expected)


def test_mean_document_vectors(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(data_dir, "word_vectors.parquet")).to_pylist()
    known = {r["token"]: np.array(r["vector"], float) for r in table}
    got = {r["doc_id"]: r["vector"] for r in jobs.mean_document_vectors(spark, data_dir).collect()}
    docs = corpus(data_dir)
    assert len(got) == len(docs)
    for doc_id, _, text in docs:
        own = [known[w] for w in words(text) if w in known]
        assert np.allclose(got[doc_id], np.mean(own, axis=0) if own else np.zeros(100), atol=1e-9)


def test_hexbin_density(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    points = defaultdict(list)
    for r in pq.read_table(os.path.join(data_dir, "embeddings.parquet")).to_pylist():
        points[CLASSES[r["label"] % 3]].append(r["embedding"][:2])
    cells = Counter()
    for label, own in points.items():
        (x0, y0), (x1, y1) = np.min(own, axis=0).tolist(), np.max(own, axis=0).tolist()
        for x, y in own:
            u = 20 * (x - x0) / (x1 - x0) if x1 > x0 else 0.0
            v = 11 * (y - y0) / (y1 - y0) if y1 > y0 else 0.0
            whole, half = (round(u), round(v)), (math.floor(u) + 0.5, math.floor(v) + 0.5)
            far = [(u - cx) ** 2 + 3 * (v - cy) ** 2 for cx, cy in (whole, half)]
            cells[(label, *map(float, whole if far[0] < far[1] else half))] += 1
    assert_same_rows(collected(jobs.hexbin_density(spark, data_dir)), [(*key, n) for key, n in cells.items()])


def test_latest_scored_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    columns = ["msg_offset", "news_text", "prediction_result", "timestamp"]
    backlog = collected(jobs.score_message_backlog(spark, data_dir).select(columns))
    newest = sorted(backlog, key=lambda r: (r[3], r[0]), reverse=True)[:20]
    assert_same_rows(collected(jobs.latest_scored_rows(spark, data_dir).select(columns)), newest)


def test_classifier_reaches_the_optimum(spark, data_root):
    """Newton's method on the same objective gives the same probabilities."""
    data_dir = os.path.join(data_root, "sf0.001")
    split = {r["doc_id"]: r["split"] for r in jobs.split_train_test(spark, data_dir).collect()}
    labels = {i: CLASSES.index(label) for i, label, _ in corpus(data_dir)}
    terms = defaultdict(dict)
    for r in jobs.count_vectors(spark, data_dir).collect():
        terms[r[0]][r[1]] = r[2]
    places = {t: k for k, t in enumerate(sorted({t for own in terms.values() for t in own}))}

    def matrix(ids):
        x = np.zeros((len(ids), len(places)))
        for row, i in enumerate(ids):
            for t, n in terms[i].items():
                x[row, places[t]] = n
        return x

    train, test = ([i for i in sorted(split) if split[i] == part] for part in ("train", "test"))
    x, y = matrix(train), np.eye(3)[[labels[i] for i in train]]
    # The optimal weights are sums of train rows, so one weight for each row and class is enough.
    kernel, n = x @ x.T, len(train)
    a, b = np.zeros((n, 3)), np.zeros(3)

    def probabilities(scores):
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    for _ in range(50):
        p = probabilities(kernel @ a + b)
        # At the optimum a = y - p and the intercepts' gradient is zero; solve both, linearised.
        big = np.zeros((3 * n + 3, 3 * n + 3))
        for j in range(3):
            for k in range(3):
                w = p[:, j] * ((j == k) - p[:, k])
                big[j * n : j * n + n, k * n : k * n + n] = w[:, None] * kernel + (j == k) * np.eye(n)
                big[j * n : j * n + n, 3 * n + k] = w
                big[3 * n + j, k * n : k * n + n] = w @ kernel
                big[3 * n + j, 3 * n + k] = w.sum()
        gap = np.concatenate([(y - p - a).T.ravel(), (y - p).sum(axis=0)])
        step = np.linalg.lstsq(big, gap, rcond=None)[0]
        a, b = a + step[: 3 * n].reshape(3, n).T, b + step[3 * n :]
        if np.abs(step).max() < 1e-10:
            break
    expected = probabilities(matrix(test) @ x.T @ a + b)
    got = {r["doc_id"]: r["probabilities"] for r in jobs.train_classifier(spark, data_dir).collect()}
    assert sorted(got) == test
    assert np.abs(np.array([got[i] for i in test]) - expected).max() < 1e-3
