"""Second runs into one folder, repeated JSON members and the final sigma.  The bodies are made up for these tests."""

import os

from headline_analytics.functions.text import words
from headline_analytics.operators import feeds
from headline_analytics.plans import jobs
from pyspark.sql import functions as F

REGISTRY = "feed string, shape string, text_filter boolean"


def test_later_member_of_one_name_counts(spark):
    bodies = [
        '{"status":"success","a":1,"a":2,"results":[{"title":"first","title":"second"}]}',
        '{"status":"error","status":"success","results":[{"title":"third"}]}',
        '{"status":"success","results":[]} x',
    ]
    rows = [(k, "f", None, b, None) for k, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, feeds.RESPONSE_SCHEMA)
    registry = spark.createDataFrame([("f", "results", False)], REGISTRY)
    outcomes = {r["response_id"]: r["outcome"] for r in feeds.validate_responses(responses, registry).collect()}
    assert outcomes == {0: "ok", 1: "ok", 2: "malformed"}
    assert sorted(r["headline"] for r in feeds.merge_feeds(responses, registry).collect()) == ["second", "third"]


def test_words_are_lower_cased_by_character(spark):
    text = "ΟΔΟΣ ΣΑΣ İX ẞ"
    (row,) = spark.createDataFrame([(text,)], "text string").select(words("text").alias("words")).collect()
    assert row["words"][:2] == ["οδοσ", "σασ"]


def test_second_runs_change_nothing(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    for job in (jobs.publish_headlines, jobs.validate_responses, jobs.read_labeled_csv):
        out = str(tmp_path / job.__name__)
        first = sorted(map(str, job(spark, data, out).collect()))
        assert first
        assert first == sorted(map(str, job(spark, data, out).collect()))
    merged = jobs.merge_feeds(spark, data).select("response_id", "pos", "headline")
    published = spark.read.parquet(str(tmp_path / "publish_headlines" / "messages"))
    decoded = published.select("response_id", "pos", F.from_json(F.concat(F.lit('{"h":'), F.col("msg_value").cast("string"), F.lit("}")), "h string").h)
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, merged.collect()))


def test_monthly_table_is_sorted_and_whole(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    table = jobs.write_monthly_table(spark, data, out_dir=str(tmp_path))
    scored = jobs._scored_messages(spark, data).select(table.columns)
    assert table.exceptAll(scored).isEmpty() and scored.exceptAll(table).isEmpty()
    files = table.select(F.input_file_name().alias("file"), "month", "timestamp").collect()
    for month in {r["month"] for r in files}:
        assert all(month in r["file"] for r in files if r["month"] == month)
        spans = {}
        for r in files:
            if r["month"] == month:
                spans.setdefault(r["file"], []).append(r["timestamp"])
        in_order = [t for name in sorted(spans) for t in spans[name]]
        assert in_order == sorted(in_order)
