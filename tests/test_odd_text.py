"""Unusual input that the text, feed and scoring code must take; all values are made up for these tests."""

import datetime

from headline_analytics.functions import text
from headline_analytics.operators import feeds, scoring
from headline_analytics.sources.feeds import fetch
from pyspark.sql import functions as F

NOW = datetime.datetime(2024, 1, 1)


def test_token_of_thousands_of_joined_parts(spark):
    long = "-".join("a" * 20_000)
    assert spark.createDataFrame([(long,)], ["t"]).select(F.size(text.tokens("t"))).first()[0] == 1


def test_quoted_text_that_is_no_literal_passes_unchanged(spark):
    values = ['"Buy" or "sell"', '"a\\u00e9\\n"', '"bad \\x"', '"plain"', "null"]
    rows = spark.createDataFrame([(v,) for v in values], ["t"]).select(text.decode_json_string("t")).collect()
    assert [r[0] for r in rows] == ['"Buy" or "sell"', "aé\n", '"bad \\x"', "plain", None]


def test_tokens_with_any_numeric_character_have_a_symbol(spark):
    rows = spark.createDataFrame([("½",), ("m²",), ("word",)], ["t"]).select(text.has_symbol("t")).collect()
    assert [r[0] for r in rows] == [True, True, False]


def _feeds(spark, shape, bodies):
    responses = [(k, "f", NOW, b, None) for k, b in enumerate(bodies)]
    registry = spark.createDataFrame([("f", shape, True)], "feed string, shape string, text_filter boolean")
    return spark.createDataFrame(responses, feeds.RESPONSE_SCHEMA), registry


def test_body_must_wholly_be_one_object(spark):
    bodies = ['\n {"status": "success"}', '{"status": "success"} <html>oops', "[1]", '{"a": 1}, {"b": 2}', '{"a"']
    rows = feeds.validate_responses(*_feeds(spark, "results", bodies)).orderBy("response_id").collect()
    assert [r["outcome"] for r in rows] == ["ok"] + ["malformed"] * 4


def test_keyed_members_that_are_strings_have_no_title(spark):
    body = '{"a": "{\\"title\\": \\"fake\\"}", "b": {"title": "real"}, "c": 3}'
    rows = feeds.flatten_shape(*_feeds(spark, "keyed_items", [body]), "keyed_items").collect()
    assert [(r["pos"], r["headline"]) for r in rows] == [(1, "real")]


def test_results_keep_titles_outside_the_clean_characters(spark):
    body = '{"status": "success", "results": [{"title": "Profit: up 5%"}]}'
    responses, registry = _feeds(spark, "results", [body])
    assert [r["headline"] for r in feeds.flatten_shape(responses, registry, "results").collect()] == ["Profit: up 5%"]
    assert feeds.merge_feeds(responses, registry).count() == 0


def test_malformed_address_is_an_error_of_its_own_feed():
    body, error = fetch("http://x.test/a b", timeout=1)
    assert body is None and error


def test_scorer_of_a_hundred_thousand_terms(spark):
    weights = [("m", None, 1, 0.1)] + [("m", "w" + "".join(chr(97 + int(c)) for c in str(k)), k % 3, 1.0) for k in range(100_000)]
    table = spark.createDataFrame(weights, "model string, term string, class_index int, weight double")
    texts = spark.createDataFrame([("wd wg wd",), ("wb wc we",), ("none",), (None,)], ["news_text"])
    labels = [r["prediction_result"] for r in scoring.WeightScorer(table, "m").score(texts).collect()]
    assert labels == ["negative", "neutral", "neutral", None]
