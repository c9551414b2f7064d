"""Watched names and feed trends against plain Python."""

import datetime
import os
from collections import Counter, defaultdict

import regex
from headline_analytics.functions.text import TOKEN_PATTERN, decode_json_string
from headline_analytics.operators import feeds, scoring
from headline_analytics.plans import ingest, jobs, tables, watchlist
from headline_analytics.sources.messages import MESSAGE_SCHEMA, encode_message_value
from pyspark.sql import functions as F


def cut(text):
    return regex.findall(TOKEN_PATTERN.replace("++", "+").replace("*+", "*"), text.lower())


def holds(text, name):
    found, sought = cut(text), cut(name)
    return bool(sought) and any(found[k : k + len(sought)] == sought for k in range(len(found)))


def balances(groups):
    """Rows of (key, label) counted as the jobs do."""
    count = defaultdict(Counter)
    for key, label in groups:
        count[key][label] += 1
    return {(*k, sum(c.values()), c["negative"], c["neutral"], c["positive"], round((c["positive"] - c["negative"]) / sum(c.values()), 9)) for k, c in count.items()}


def rounded(df):
    return {(*r[:-1], round(r[-1], 9)) for r in df.collect()}


def test_watchlist(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    real = tables.messages(spark, data).select(MESSAGE_SCHEMA.names)
    # Headlines made up for this test.
    texts = ["MÉRANE   rises, Mérane falls", "Merane rises", "Dorvane Group and Kølby", "Dorvane Groups", "Group Dorvane", "x-Årvik", "Årvik.", "", None]
    texts += ["U.S. profit", "u.s", "Mérane " * 3000]
    at = datetime.datetime(2024, 3, 3, 23, 59, 59, tzinfo=datetime.timezone.utc)
    rows = [(900_000 + k, "t", 7, at + datetime.timedelta(seconds=k), t) for k, t in enumerate(texts)]
    rows += [rows[0], (900_000, "t", 8, at, texts[0])]
    made = spark.createDataFrame(rows, "msg_offset long, topic string, msg_partition int, produced_at timestamp, headline string")
    made = made.withColumn("msg_value", encode_message_value()).withColumn("msg_key", F.lit(None).cast("binary")).select(MESSAGE_SCHEMA.names)
    messages = real.union(made)
    names = (*watchlist.NAMES, "U.S.", "", "Mérane", "Group")
    scorer = scoring.WeightScorer(tables.weights(spark, data))
    decoded = messages.dropDuplicates(["topic", "msg_partition", "msg_offset"])
    decoded = decoded.select("produced_at", decode_json_string(F.col("msg_value").cast("string")).alias("news_text"))
    expected = []
    for r in scorer.score(decoded).where("news_text IS NOT NULL").collect():
        day = r["produced_at"].astimezone(datetime.timezone.utc).date()
        week = day - datetime.timedelta(days=day.weekday())
        expected += [((n, week), r["prediction_result"]) for n in set(names) if holds(r["news_text"], n)]
    got = watchlist.watchlist_sentiment(messages, tables.weights(spark, data), names)
    assert rounded(got) == balances(expected) and len(balances(expected)) > 20
    assert watchlist.watchlist_sentiment(messages, tables.weights(spark, data), ("",)).count() == 0
    assert watchlist.watchlist_sentiment(messages.limit(0), tables.weights(spark, data)).count() == 0


def test_feed_trend(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    responses, registry = tables.responses(spark, data), tables.registry(spark, data)
    scorer = scoring.WeightScorer(tables.weights(spark, data))
    first = {}
    for r in feeds.merge_feeds(responses, registry, keep=("fetched_at",)).collect():
        key = r["feed"], r["headline"]
        first[key] = min(first.get(key, r["fetched_at"]), r["fetched_at"])
    texts = spark.createDataFrame([(t,) for t in {t for _, t in first}], "news_text string")
    label = {r["news_text"]: r["prediction_result"] for r in scorer.score(texts).collect()}
    expected = balances(((feed, at.astimezone(datetime.timezone.utc).date()), label[text]) for (feed, text), at in first.items())
    assert rounded(jobs.feed_sentiment_trend(spark, data)) == expected
    later = responses.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 3 DAYS")).withColumn("response_id", -F.col("response_id"))
    assert rounded(ingest.feed_sentiment_trend(responses.union(later), registry, scorer)) == expected
    assert ingest.feed_sentiment_trend(responses.limit(0), registry, scorer).count() == 0


def test_headlines_are_not_shuffled_to_find_names(spark):
    headlines = spark.createDataFrame([("Mérane wins",), ("Nothing here",)], "news_text string")
    found = watchlist.named_headlines(headlines, ("Mérane", "Kølby"))
    assert [tuple(r) for r in found.collect()] == [("Mérane wins", "Mérane")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_names_are_compared_only_where_their_rarest_token_stands(spark):
    # Headlines and names made up for this test.
    texts = ["Kølby Bank and Kølby Bank", "Kølby, Bank", "Bank Kølby", "kølby  BANK's Kølby", "Kølby Banks", "", None]
    headlines = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "id long, news_text string")
    found = watchlist.named_headlines(headlines, ("Kølby Bank", "KØLBY bank", "Kølby", "Bank Kølby Bank", " ", "Kølby Bank"))
    assert found.columns == ["id", "news_text", "name"]
    both = ["KØLBY bank", "Kølby Bank"]
    expected = {0: [*both, "Kølby"], 1: ["Kølby"], 2: ["Kølby"], 3: [*both, "Kølby"], 4: ["Kølby"], 7: [*both, "Kølby"]}
    assert sorted((r["id"], r["name"]) for r in found.collect()) == sorted((k, n) for k, v in expected.items() for n in v)
    # No sequence of tokens is built for each place in a headline.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "slice(" not in plan and "transform(" not in plan
