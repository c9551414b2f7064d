"""The weight scorer and the class decision on small made-up rows.

Both physical strategies (the inlined weight map and the join for large
tables) must give the label a plain-Python scorer gives.
"""

from __future__ import annotations

import contextlib
import io
import math
import re

import pytest
import regex
from pyspark.sql import functions as F

from headline_analytics.functions.labels import softmax
from headline_analytics.operators import scoring

TOKEN = regex.compile(r"[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+)*|[^\p{L}\p{N}_\p{Z}\t-\r]")
LETTERS = regex.compile(r"\p{L}+")
NAMES = ["negative", "neutral", "positive"]

# A made-up three-class weight table.
WEIGHTS = [
    ("m", None, 0, -0.5),
    ("m", None, 1, 0.4),
    ("m", None, 2, 0.1),
    ("m", "falls", 0, 1.5),
    ("m", "falls", 2, -0.7),
    ("m", "rises", 2, 1.2),
    ("m", "rises", 0, -0.3),
    ("m", "profit", 2, 0.6),
    ("m", "loss", 0, 0.9),
    ("m", "café", 1, 2.0),
    ("other", "rises", 0, 9.0),
]

# Made-up headlines, odd ones included: null, empty, digits only, case,
# punctuation, accents, repeated words and a tie between two classes.
TEXTS = [
    "Shares rise as profit RISES",
    "Profit falls; loss widens",
    None,
    "",
    "12 34 5.6",
    "CAFÉ chain opens",
    "rises rises rises falls",
    "u.s. falls-back",
    "loss\nprofit",
    "falls rises",
]


def brute(text):
    if text is None:
        return None
    logits = [0.0, 0.0, 0.0]
    for m, term, c, w in WEIGHTS:
        if m == "m" and term is None:
            logits[c] += w
    table = {}
    for m, term, c, w in WEIGHTS:
        if m == "m" and term is not None:
            table.setdefault(term, [0.0, 0.0, 0.0])[c] += w
    for tok in TOKEN.findall(text.lower()):
        if LETTERS.fullmatch(tok) and tok in table:
            logits = [a + b for a, b in zip(logits, table[tok])]
    top = max(logits)
    exps = [math.exp(x - top) for x in logits]
    probs = [e / sum(exps) for e in exps]
    return NAMES[probs.index(max(probs))]


def test_scorer_matches_python(spark):
    weights = spark.createDataFrame(WEIGHTS, "model string, term string, class_index int, weight double")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id long, news_text string")
    scorer = scoring.WeightScorer(weights, "m")
    got = {r["id"]: r["prediction_result"] for r in scorer.score(docs).collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}


def test_decide_class_is_overflow_safe_and_breaks_ties_low(spark):
    rows = [(1, [1000.0, 0.0, 1001.0]), (2, [0.0, 0.0, 0.0]), (3, None), (4, [2.5, 2.5, -1.0]), (5, [-750.0, -748.5, -760.0])]
    df = spark.createDataFrame(rows, "logit_id long, logits array<double>")
    out = {r["logit_id"]: r for r in scoring.decide_class(df).collect()}
    assert out[1]["prediction_result"] == "positive"
    assert out[1]["confidence"] == pytest.approx(0.7310585786, rel=1e-9)
    assert out[2]["prediction_result"] == "negative"
    assert out[2]["confidence"] == pytest.approx(1 / 3)
    assert out[3]["prediction_result"] is None and out[3]["probabilities"] is None and out[3]["confidence"] is None
    assert out[4]["prediction_result"] == "negative"
    assert out[5]["prediction_result"] == "neutral"
    probs = scoring.class_probabilities(scoring.decide_class(df))
    sums = probs.groupBy("logit_id").agg(F.sum("probability").alias("s"), F.count("*").alias("n")).collect()
    assert {r["logit_id"] for r in sums} == {1, 2, 4, 5}
    assert all(r["n"] == 3 and r["s"] == pytest.approx(1.0) for r in sums)


def test_scoring_fits_into_compiled_methods(spark):
    weights = spark.createDataFrame(WEIGHTS, "model string, term string, class_index int, weight double")
    texts = spark.range(3).selectExpr("id", "cast(id as string) as news_text")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        scoring.WeightScorer(weights, "m").score(texts).explain("codegen")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    assert sizes and max(sizes) < 8_000  # the JVM interprets longer methods


def test_softmax_of_a_known_size(spark):
    rows = [([1.0, 0.0, 2.0],), ([1000.0, 0.0, 1001.0],), ([0.5, 0.5, 0.5],), ([math.nan, 0.0, 1.0],), ([None, 0.0, 1.0],), (None,)]
    both = spark.createDataFrame(rows, "s array<double>").select(softmax("s", 3).alias("a"), softmax("s").alias("b"))
    # Spark's own comparison takes NaN as equal to itself.
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert both.where("a is null").count() == 1
