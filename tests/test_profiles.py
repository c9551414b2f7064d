"""Class profiles and term features against plain-Python versions over the corpus."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import assert_same_rows
from headline_analytics.plans import jobs
from test_corpus import CLASSES, TOKEN, load_corpus, words

FOLDERS = ["sf0.01", "odd"]


def corpus(data_dir: str):
    return sorted(d for d in load_corpus(data_dir) if d[1] in CLASSES and d[2] is not None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_class_summary(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    by_class = defaultdict(list)
    for _, label, text in corpus(data_dir):
        by_class[label].append(text)
    expected = []
    for label, texts in by_class.items():
        ws = [w for t in texts for w in words(t)]
        expected.append((label, len(texts), len(" ".join(texts)), len(ws), len(set(ws))))
    assert_same_rows([tuple(r) for r in jobs.class_summary(spark, data_dir).collect()], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_vocabulary_growth(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = corpus(data_dir)
    streams = defaultdict(list)
    uniques = defaultdict(set)
    for _, label, text in docs:
        streams[label] += TOKEN.findall(text.lower())
        uniques[label] |= set(words(text))
    smallest = min(len(u) for u in uniques.values())
    last = -(-smallest // 100)
    expected = [(label, k, len(set(stream[: k * 100]))) for label, stream in streams.items() for k in range(last + 1)]
    assert_same_rows([tuple(r) for r in jobs.vocabulary_growth(spark, data_dir).collect()], expected)


def _word_counts(data_dir):
    return [(label, len(words(text))) for _, label, text in corpus(data_dir)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_length_box_stats(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    by_class = defaultdict(list)
    for label, n in _word_counts(data_dir):
        by_class[label].append(n)
    expected = []
    for label, ns in by_class.items():
        q1, med, q3 = (float(np.quantile(ns, q)) for q in (0.25, 0.5, 0.75))
        iqr = q3 - q1
        lo = min(n for n in ns if n >= q1 - 1.5 * iqr)
        hi = max(n for n in ns if n <= q3 + 1.5 * iqr)
        expected.append((label, q1, med, q3, float(lo), float(hi)))
    assert_same_rows([tuple(r) for r in jobs.length_box_stats(spark, data_dir).collect()], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_length_histogram(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    counts = _word_counts(data_dir)
    lo = min(n for _, n in counts)
    hi = max(n for _, n in counts)
    edges_lo, width = (lo - 0.5, 1.0) if lo == hi else (lo, (hi - lo) / 10)
    bins = 1 if lo == hi else 10
    per_class = Counter(label for label, _ in counts)
    cells = Counter()
    for label, n in counts:
        b = min(int((n - edges_lo) // width), bins - 1)
        cells[(label, b)] += 1
    rows = jobs.length_histogram(spark, data_dir).collect()
    first_bin = min(r["bin"] for r in rows)
    got = {(r["label"], r["bin"] - first_bin): r for r in rows}
    assert len(got) == len(rows) == len(per_class) * bins
    for label in per_class:
        for b in range(bins):
            r = got[(label, b)]
            n = cells[(label, b)]
            assert r["bin_lo"] == pytest.approx(edges_lo + b * width)
            assert r["bin_hi"] == pytest.approx(edges_lo + (b + 1) * width)
            assert r["n"] == n
            assert r["density"] == pytest.approx(n / (per_class[label] * width))
            assert sum(got[(label, i)]["n"] for i in range(bins)) == per_class[label]


def test_count_and_tfidf_vectors(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    docs = corpus(data_dir)

    def is_test(doc_id):
        return int(hashlib.md5(f"0:{doc_id}".encode()).hexdigest()[:8], 16) < 0.2 * 2**32

    terms = {doc_id: [w for w in words(text) if len(w) >= 2] for doc_id, _, text in docs}
    train = [d for d in terms if not is_test(d)]
    vocab = {t for d in train for t in terms[d]}
    df = Counter(t for d in train for t in set(terms[d]))
    n_train = len(train)
    counts = []
    weights = []
    for doc_id, ts in terms.items():
        tf = Counter(t for t in ts if t in vocab)
        counts += [(doc_id, t, n) for t, n in tf.items()]
        raw = {t: n * (math.log((1 + n_train) / (1 + df[t])) + 1) for t, n in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        weights += [(doc_id, t, v / norm) for t, v in raw.items()]
    assert_same_rows([tuple(r) for r in jobs.count_vectors(spark, data_dir).collect()], counts)
    assert_same_rows([tuple(r) for r in jobs.tfidf_vectors(spark, data_dir).collect()], weights)
