"""Leaked benchmark items against a search of every item in every text; all texts are made up for the test."""

from __future__ import annotations

import random

from headline_analytics.llm.benchmark_leaks import benchmark_leaks

QUESTION = "Which river runs through the old harbour town below the northern hills?"
ANSWER = "The green Amper river."


def _found(spark, texts, items):
    docs = spark.createDataFrame([(k, text, 0.5) for k, text in enumerate(texts)], "doc_id long, text string, score double")
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return sorted((r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, rows).collect())


def test_short_answer_with_a_changed_word(spark):
    other = "some words about boats and nets on the quay " * 5
    texts = [
        f"{other} {QUESTION} {ANSWER} {other}",
        f"{other} {QUESTION} The blue Amper river. {other}",
        f"{other} {QUESTION} Nobody has ever told us. {other}",
        f"{other} {ANSWER} {other}",
        f"{other} {QUESTION}",
    ]
    assert _found(spark, texts, [f"{QUESTION} {ANSWER}"]) == [(0, 0), (1, 0)]


def test_every_copied_item_is_found(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(400)]

    def sentence(n):
        return " ".join(draw.choices(words, k=n))

    items = [f"{sentence(draw.randint(8, 30))}? {sentence(draw.randint(1, 12))}." for _ in range(60)]
    texts = []
    for _ in range(150):
        parts = [sentence(draw.randint(0, 60)) for _ in range(3)]
        for _ in range(draw.randint(0, 2)):
            parts.insert(1, draw.choice(items).upper())
        texts.append("\n".join(parts))
    texts.append(sentence(60_000) + " " + items[3])
    expected = sorted((d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if item.lower() in text.lower())
    assert expected and _found(spark, texts, items) == expected
