"""WordPiece encoding against a plain-Python encoder over the corpus and made-up texts."""

from __future__ import annotations

import os
import unicodedata

import pyarrow.parquet as pq
import pytest

from headline_analytics.operators import subwords
from headline_analytics.plans import jobs
from test_corpus import CLASSES, load_corpus

CLASS_INDEX = {c: i for i, c in enumerate(CLASSES)}


def split_words(text: str) -> list[str]:
    out, cur = [], []
    for ch in text.lower():
        cat = unicodedata.category(ch)
        if ch.isspace() or cat.startswith("Z"):
            if cur:
                out.append("".join(cur))
                cur = []
        elif cat[0] in "PS":
            if cur:
                out.append("".join(cur))
                cur = []
            out.append(ch)
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def pieces(word: str, vocab: dict[str, int]) -> list[int]:
    if len(word) > 100:
        return [vocab["[UNK]"]]
    ids, i = [], 0
    while i < len(word):
        for j in range(len(word), i, -1):
            cand = word[i:j] if i == 0 else "##" + word[i:j]
            if cand in vocab:
                ids.append(vocab[cand])
                i = j
                break
        else:
            return [vocab["[UNK]"]]
    return ids


def encode(text: str, vocab: dict[str, int], max_length: int) -> tuple[list[int], list[int]]:
    body = [p for w in split_words(text) for p in pieces(w, vocab)][: max_length - 2]
    ids = [vocab["[CLS]"], *body, vocab["[SEP]"]]
    mask = [1] * len(ids) + [0] * (max_length - len(ids))
    return ids + [vocab["[PAD]"]] * (max_length - len(ids)), mask


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_encoding_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    vocab = {r["token"]: r["token_id"] for r in pq.read_table(os.path.join(data_dir, "wordpiece_vocab.parquet")).to_pylist()}
    expected = {}
    for doc_id, label, text in load_corpus(data_dir):
        if label in CLASSES and text is not None:
            ids, mask = encode(text, vocab, 50)
            expected[doc_id] = (ids, mask, CLASS_INDEX[label])
    got = {r["doc_id"]: (list(r["input_ids"]), list(r["attention_mask"]), r["class_index"]) for r in jobs.encode_subwords(spark, data_dir).collect()}
    assert got == expected


def test_made_up_words(spark):
    # A made-up vocabulary and texts: splitting, ## pieces, [UNK], truncation.
    vocab = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "un": 4, "##able": 5, "##ab": 6, "shares": 7, "!": 8, "café": 9, "x": 10}
    table = spark.createDataFrame(list(vocab.items()), "token string, token_id int")
    docs = spark.createDataFrame(
        [(1, "Unable shares!"), (2, "CAFÉ zzz"), (3, "x " * 10), (4, "x" * 101)], "doc_id long, text string"
    )
    out = {r["doc_id"]: r for r in subwords.encode_subwords(docs, table, max_length=6).collect()}
    assert list(out[1]["input_ids"]) == [2, 4, 5, 7, 8, 3]
    assert list(out[2]["input_ids"]) == [2, 9, 1, 3, 0, 0]
    assert list(out[2]["attention_mask"]) == [1, 1, 1, 1, 0, 0]
    assert list(out[3]["input_ids"]) == [2, 10, 10, 10, 10, 3]
    assert list(out[4]["input_ids"]) == [2, 1, 3, 0, 0, 0]
