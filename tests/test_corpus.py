"""Corpus parsing, profiling and the seeded split against plain-Python versions.

The Python versions follow the rules record by record (a small CSV state
machine, the token pattern via the ``regex`` module, MD5 from ``hashlib``)
and run over the whole small tables and the odd tables.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from conftest import assert_same_rows
from headline_analytics.plans import jobs

CLASSES = ("negative", "neutral", "positive")
TOKEN = regex.compile(r"[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+)*|[^\p{L}\p{N}_\p{Z}\t-\r]")
LETTERS = regex.compile(r"\p{L}+")
SYMBOL = regex.compile(r"[0-9/=+._\-]")


def parse_record(raw: bytes):
    """Two CSV fields of a Latin-1 record, or None when it does not parse."""
    text = raw.decode("latin-1")
    fields, cur, i, n = [], [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                cur.append(text[i])
                i += 1
            if i < n and text[i] != ",":
                return None
        else:
            while i < n and text[i] != ",":
                if text[i] == '"':
                    return None
                cur.append(text[i])
                i += 1
        fields.append("".join(cur))
        cur = []
        if i >= n:
            break
        i += 1
    if len(fields) != 2:
        return None
    return fields[0], (fields[1] if fields[1] != "" else None)


def load_corpus(data_dir: str):
    t = pq.read_table(os.path.join(data_dir, "corpus_lines.parquet")).to_pylist()
    docs = []
    for r in t:
        parsed = parse_record(r["raw"])
        if parsed is not None:
            docs.append((r["line_no"], parsed[0], parsed[1]))
    return docs


def words(text: str) -> list[str]:
    return [t for t in TOKEN.findall(text.lower()) if LETTERS.fullmatch(t)]


FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_labeled_csv(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    actual = jobs.read_labeled_csv(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in actual], load_corpus(data_dir))


def test_quarantine_holds_the_rest(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    lines = pq.read_table(os.path.join(data_dir, "corpus_lines.parquet")).to_pylist()
    bad = {r["line_no"] for r in lines if parse_record(r["raw"]) is None}
    got = {r["line_no"] for r in jobs.corpus_quarantine(spark, data_dir).collect()}
    assert got == bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_class_counts_and_word_frequencies(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = [d for d in load_corpus(data_dir) if d[1] in CLASSES and d[2] is not None]
    counts = Counter(d[1] for d in docs)
    assert_same_rows([tuple(r) for r in jobs.class_counts(spark, data_dir).collect()], counts.items())
    freq = Counter()
    for _, label, text in docs:
        for w in words(text):
            freq[(label, w)] += 1
    expected = [(label, w, n) for (label, w), n in freq.items()]
    assert_same_rows([tuple(r) for r in jobs.word_frequencies(spark, data_dir).collect()], expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_words_ties_by_first_occurrence(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = sorted(d for d in load_corpus(data_dir) if d[1] in CLASSES and d[2] is not None)
    n = defaultdict(Counter)
    first = defaultdict(dict)
    for doc_id, label, text in docs:
        for pos, w in enumerate(words(text)):
            if SYMBOL.search(w):
                continue
            n[label][w] += 1
            first[label].setdefault(w, (doc_id, pos))
    expected = []
    for label in n:
        ranked = sorted(n[label], key=lambda w: (-n[label][w], first[label][w]))[:50]
        expected += [(label, i + 1, w, n[label][w]) for i, w in enumerate(ranked)]
    assert_same_rows([tuple(r) for r in jobs.top_words(spark, data_dir).collect()], expected)


def test_split_is_seeded_md5_and_independent_of_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    docs = [d for d in load_corpus(data_dir) if d[1] in CLASSES and d[2] is not None]

    def split(doc_id: int) -> str:
        h = int(hashlib.md5(f"0:{doc_id}".encode()).hexdigest()[:8], 16)
        return "test" if h < 0.2 * 2**32 else "train"

    expected = [(doc_id, label, split(doc_id)) for doc_id, label, _ in docs]
    actual = jobs.split_train_test(spark, data_dir)
    assert_same_rows([tuple(r) for r in actual.collect()], expected)
    assert_same_rows([tuple(r) for r in actual.repartition(7).collect()], expected)
    share = sum(1 for e in expected if e[2] == "test") / len(expected)
    assert 0.15 < share < 0.25


def test_profile_job_writes_every_table_equal_to_its_query(spark, data_root):
    import tempfile

    from headline_analytics.plans import profiling

    data_dir = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="profile-")
    summary = jobs.profile_corpus(spark, data_dir, out_dir=out)
    assert_same_rows([tuple(r) for r in summary.collect()], [tuple(r) for r in jobs.class_summary(spark, data_dir).collect()])
    for name in profiling.PROFILE_TABLES:
        written = spark.read.parquet(os.path.join(out, name))
        expected = getattr(jobs, name)(spark, data_dir)
        assert_same_rows([tuple(r) for r in written.select(*expected.columns).collect()], [tuple(r) for r in expected.collect()])
    quarantined = {r["line_no"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert quarantined == {r["line_no"] for r in jobs.corpus_quarantine(spark, data_dir).collect()}
