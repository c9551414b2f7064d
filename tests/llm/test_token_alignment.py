"""Token groups of two vocabularies against a direct search for shared offsets.  The texts are made up for this test."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from headline_analytics.llm import token_alignment
from headline_analytics.llm.token_alignment import align_tokens, alignment_digests, shared_cuts
from tokenizers import Tokenizer

TEXTS = [
    None, "", " ", "\n", "Plain words, then more words.", "Plain words, then more words.", "  two  blanks \n\n and lines \n", "tab\tand\r\nreturn x",
    "unbelievably internationalised Übermütigkeit", "今天下午我们在河边 😀👩‍👩‍👧 é é", "<s> </s> <unk> <0x0A> <|endoftext|>", "block ▁ sign", "\0", "odd\x1c \x85 \u2028\n space \u3000\xa0 x\v\f ", "a" * 5000, "long word " * 3000,
]


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def direct(vocabularies):
    """Each text's tokens and groups, from whole encodings and the offsets that both sides share."""
    a_side, b_side = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    a_side.encode_special_tokens = True
    a_bytes, rows = token_alignment._byte_tokens(a_side), []
    for text in TEXTS:
        a, b = (a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        pieces = [b_side.id_to_piece(i) for i in b]
        b_parts = [bytes.fromhex(p[3:5]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode() for p in pieces]
        a_parts = [a_bytes[i] for i in a]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            rows.append(([], [], []))
            continue
        a_ends, b_ends = (list(accumulate(map(len, x))) for x in (a_parts, b_parts))
        rows.append((a, b, [(a_ends.index(x) + 1, b_ends.index(x) + 1) for x in sorted(set(a_ends) & set(b_ends))]))
    return rows


def test_alignment(spark, vocabularies):
    docs = spark.createDataFrame([(k, "clash", t) for k, t in enumerate(TEXTS)], "doc_id long, a_ids string, text string").repartition(3)
    rows = direct(vocabularies)
    assert not rows[TEXTS.index("block ▁ sign")][0] and rows[TEXTS.index("\0")][0]
    aligned = align_tokens(docs, *vocabularies)
    for r in aligned.collect():
        a, b, cuts = rows[r["doc_id"]]
        assert (r["a_ids"], r["b_ids"]) == (a, b)
        assert list(zip(accumulate(r["a_sizes"]), accumulate(r["b_sizes"]), strict=True)) == cuts

    links = [[(a[i - 1], b[j - 1]) for i, j in cuts] for a, b, cuts in rows]
    counts, best = Counter(x for row in links for x in row), defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = set()
    for k, (a, b, cuts) in enumerate(rows):
        groups = [f"{','.join(map(str, a[i:i2]))}|{','.join(map(str, b[j:j2]))}" for (i, j), (i2, j2) in zip([(0, 0), *cuts], cuts, strict=False)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if cuts else ""
        n = [counts[x] for x in links[k]]
        expected.add((k, len(a), len(b), len(cuts), len(cuts), sum(x == best[b] for x, (_, b) in zip(n, links[k], strict=True)), sum(n), digest))
    assert {tuple(r) for r in alignment_digests(docs, *vocabularies).collect()} == expected
    assert alignment_digests(docs.limit(0), *vocabularies).count() == 0


def test_shared_cuts():
    draw = random.Random(2)
    for _ in range(300):
        a, b = (sorted({50, *draw.sample(range(1, 50), draw.randint(0, 30))}) for _ in "ab")
        got = shared_cuts(np.array(a), np.array(b))
        assert list(zip(*got, strict=True)) == [(a.index(x) + 1, b.index(x) + 1) for x in sorted(set(a) & set(b))]
