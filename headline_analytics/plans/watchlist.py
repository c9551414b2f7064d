"""Sentiment of the news about watched companies and places.

A name is found where its tokens stand side by side among a headline's tokens.  All names are
searched for at once: each name is looked up by the one of its tokens that the fewest names share,
and only the names found so are compared in full.  So the work hardly grows with the number of names.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_analytics.functions.labels import index_to_name, name_to_index
from headline_analytics.functions.text import decode_json_string, tokens
from headline_analytics.operators.scoring import WeightScorer
from headline_analytics.plans.serving import sentiment_balance

NAMES = ("Dorvane Group", "Mérane", "Kølby", "Årvik")
#: Stands around each token of a sequence; no token holds it.
GAP = " "


def named_headlines(headlines: DataFrame, names: tuple[str, ...], text_col: str = "news_text") -> DataFrame:
    """One row for each headline and watched name that it holds, with ``name`` added.

    Case and white space don't matter, accents do, and parts of words don't match.  Names
    without tokens match nothing.  Null text holds no name.
    """
    spark = headlines.sparkSession
    table = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string").withColumn("cut", tokens("name"))
    known = table.where(F.size("cut") > 0).collect()
    holders = Counter(t for r in known for t in set(r["cut"]))
    rarest = [(r["name"], min(r["cut"], key=holders.get), GAP + GAP.join(r["cut"]) + GAP) for r in known]
    lookup = spark.createDataFrame(rarest, "name string, _token string, _sequence string")

    cut = headlines.withColumn("_tokens", tokens(text_col))
    held = cut.withColumn("_token", F.explode(F.array_distinct("_tokens")))
    text = F.concat(F.lit(GAP), F.array_join("_tokens", GAP), F.lit(GAP))
    # The names come from the driver, so every task can hold them; headlines stay where they are.
    named = held.join(F.broadcast(lookup), "_token").where(F.contains(text, F.col("_sequence")))
    return named.drop("_tokens", "_token", "_sequence")


def watchlist_sentiment(messages: DataFrame, weights: DataFrame, names: tuple[str, ...] = NAMES, model: str = "lexicon_v1") -> DataFrame:
    """``name, week, n, negative_n, neutral_n, positive_n, balance`` of the headlines that name each watched name.

    Copies of one record (equal topic, partition and offset) count once; the same text published
    again counts again.  Weeks start on Monday, UTC.  Only headlines that hold a name are scored.
    """
    record = ["topic", "msg_partition", "msg_offset"]
    decoded = messages.select(*record, "produced_at", decode_json_string(F.col("msg_value").cast("string")).alias("news_text"))
    week = F.to_date(F.date_trunc("week", "produced_at"))
    scored = WeightScorer(weights, model).score(named_headlines(decoded, names))
    # Copies agree in all columns.  Only numbers go with a record's key, not its text.
    once = scored.groupBy("name", *record).agg(F.min(week).alias("week"), F.min(name_to_index("prediction_result")).alias("label"))
    return sentiment_balance(once.withColumn("prediction_result", index_to_name("label")), ["name", "week"], "n")
