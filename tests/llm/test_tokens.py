"""Word by word encoding gives the ids of the whole text."""

from __future__ import annotations

import random

import numpy as np
from headline_analytics.llm import tokens
from tokenizers import Tokenizer

PIECES = [*"abZé中œ×÷ñ09_'’\"-.,;&#/\n\t ", "  ", "\n\n", "it's", "'re", "'ll", "Œuvre", "ｱ", "²", "ⅷ", "é", "🙂", "ß", "DON'T", " 12,5 ", "\xa0", " ", "<|endoftext|>"]


def test_ids_equal_those_of_whole_texts(monkeypatch):
    draw = random.Random(4)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(20_000)] + [None, "", "a," * 300_000]
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 2000)
    monkeypatch.setattr(tokens, "BATCH_CHARS", 50_000)
    path = tokens.vocabulary_path()
    whole = Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)
    got = tokens.WordEncoder(path).encode(texts)
    for text, ids, expected in zip(texts, got, whole, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, text
