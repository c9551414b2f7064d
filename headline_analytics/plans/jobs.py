"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls; each composes the
operators over the folder's tables (``<data_dir>/<table>.parquet``).
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from headline_analytics.functions.labels import index_to_name, name_to_index
from headline_analytics.functions.text import alphabetic, is_clean_text, tokens
from headline_analytics.operators import evaluation, features, feeds, models, paragraphs, profile, projection, scoring, subwords, vectors, word_vectors
from headline_analytics.plans import ingest, modeling, profiling, serving, tables, watchlist
from headline_analytics.session import load_table, output_dir, read_written, write_table
from headline_analytics.sources import corpus as corpus_src
from headline_analytics.sources import feeds as feed_src
from headline_analytics.sources import messages as msg
from headline_analytics.streaming import ingest as ingest_stream
from headline_analytics.streaming import serving as stream_serving


# ---------------------------------------------------------------- serving path


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each headline message's decoded text."""
    return msg.decode_messages(tables.messages(spark, data_dir))


def decode_messages_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message value as UTF-8 text, quotes and escapes untouched."""
    return msg.decode_messages(tables.messages(spark, data_dir), raw=True)


def filter_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages whose text passes the ingest character filter."""
    d = msg.decode_messages(tables.messages(spark, data_dir))
    return d.where(is_clean_text("news_text")).select("msg_offset", "news_text")


def headline_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exact headline text was published."""
    return msg.headline_repeat_counts(msg.decode_messages(tables.messages(spark, data_dir)))


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages stamped with their record time, to the second, as the scoring clock."""
    d = msg.decode_messages(tables.messages(spark, data_dir))
    return serving.stamp_processing_time(d, "produced_at").select("msg_offset", "news_text", "timestamp")


def score_sentiment(spark: SparkSession, data_dir: str, model: str = "lexicon_v1") -> DataFrame:
    """Every decoded message labelled by the weight-table scorer."""
    d = msg.decode_messages(tables.messages(spark, data_dir))
    scored = scoring.score_sentiment(d, tables.weights(spark, data_dir), model)
    return scored.select("msg_offset", "news_text", "prediction_result")


def _scored_messages(spark: SparkSession, data_dir: str, model: str = "lexicon_v1", in_ranges: bool = False) -> DataFrame:
    """Scored rows of every landed message, with record time as the clock and its month.

    ``in_ranges`` parts the records by time before they are scored, as a sorted table needs them.
    """
    if in_ranges:
        messages = load_table(spark, data_dir, "headline_messages").repartitionByRange("produced_at")
    else:
        messages = tables.messages(spark, data_dir)
    return serving.score_messages(messages, tables.weights(spark, data_dir), model)


def score_message_backlog(spark: SparkSession, data_dir: str, model: str = "lexicon_v1", out_dir: str | None = None) -> DataFrame:
    """Every landed message scored into the month-partitioned table; a rerun replaces its months."""
    path = out_dir or output_dir(spark, "backlog")
    serving.write_monthly_table(_scored_messages(spark, data_dir, model, in_ranges=True), path, in_ranges=True)
    return serving.read_monthly_table(spark, path)


def daily_sentiment_counts(spark: SparkSession, data_dir: str, model: str = "lexicon_v1") -> DataFrame:
    """Headlines per UTC day and sentiment."""
    scored = _scored_messages(spark, data_dir, model)
    return serving.daily_sentiment_counts(scored)


def sentiment_by_period(spark: SparkSession, data_dir: str, period: str = "day") -> DataFrame:
    """Headlines per period and sentiment, with each label's share of its period."""
    return serving.sentiment_by_period(_scored_messages(spark, data_dir), period)


def watchlist_sentiment(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = watchlist.NAMES, model: str = "lexicon_v1"
) -> DataFrame:
    """Weekly sentiment of the headlines that name a watched company or place."""
    return watchlist.watchlist_sentiment(tables.messages(spark, data_dir), tables.weights(spark, data_dir), names, model)


def latest_scored_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The newest headlines, scored.  Only these are decoded and scored."""
    records = serving.stamp_processing_time(load_table(spark, data_dir, "headline_messages"), "produced_at")
    newest = serving.latest_scored_rows(records, n)
    scored = serving.score_messages(newest, tables.weights(spark, data_dir))
    return serving.latest_scored_rows(scored.select("msg_offset", "news_text", "prediction_result", "timestamp"), n)


def decide_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities, label and confidence from an exported model's logits."""
    logits = load_table(spark, data_dir, "model_logits")
    return scoring.decide_class(logits).select("logit_id", "line_no", "probabilities", "prediction_result", "confidence")


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class's probability for each row of model logits."""
    logits = load_table(spark, data_dir, "model_logits")
    return scoring.class_probabilities(scoring.decide_class(logits))


# ---------------------------------------------------------------- corpus profiling


def read_labeled_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed corpus records with their stable document id; the others go to a ``quarantine`` table."""
    path = out_dir or output_dir(spark, "corpus")
    corpus_quarantine(spark, data_dir).write.mode("overwrite").parquet(os.path.join(path, "quarantine"))
    return tables.documents(spark, data_dir)


def corpus_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus records that do not parse."""
    return corpus_src.quarantine(load_table(spark, data_dir, "corpus_lines"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label names with their polarity and class index."""
    return corpus_src.encode_labels(tables.documents(spark, data_dir))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels present in the corpus, as written."""
    return profile.distinct_labels(tables.documents(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first corpus rows in document order."""
    return serving.preview_rows(tables.documents(spark, data_dir), ["doc_id"], n)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per class."""
    return profile.class_counts(tables.corpus_docs(spark, data_dir))


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, characters, words and distinct words per class."""
    docs = tables.corpus_docs(spark, data_dir)
    return profile.class_summary(docs.withColumn("words", alphabetic(tokens("text"))))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and punctuation tokens of each corpus document."""
    return tables.tokenized(spark, data_dir)


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetic words of each corpus document and their rejoined text."""
    return tables.cleaned(spark, data_dir)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per corpus document."""
    return tables.lengths(spark, data_dir)


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per class."""
    return profile.word_frequencies(tables.cleaned(spark, data_dir))


def drop_symbol_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class token frequencies without tokens holding digits or / = + . _ -."""
    return profile.drop_symbol_tokens(profile.token_frequencies(tables.tokenized(spark, data_dir)))


def top_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The commonest words of each class."""
    return profile.top_words(tables.cleaned(spark, data_dir), k)


def vocabulary_growth(spark: SparkSession, data_dir: str, hop: int = 100) -> DataFrame:
    """Distinct tokens seen per class after each ``hop`` tokens."""
    tokenized = write_table(tables.tokenized(spark, data_dir), "tokens")
    words = tokenized.select("label", F.explode_outer(alphabetic("tokens")).alias("word"))
    row = words.groupBy("label").agg(F.countDistinct("word").alias("unique_words")).agg(F.min("unique_words").alias("l")).first()
    return profile.vocabulary_growth(tokenized, int(row["l"] or 0), hop)


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per-class density histogram of document word counts."""
    return profile.length_histogram(tables.lengths(spark, data_dir), bins)


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of document word counts per class."""
    return profile.length_box_stats(tables.lengths(spark, data_dir))


def length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents beyond their class's whiskers."""
    lengths = write_table(tables.lengths(spark, data_dir), "lengths")
    return profile.length_outliers(lengths, profile.length_box_stats(lengths))


def approx_length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate word-count quartiles per class (1% rank error)."""
    return profile.approx_length_box_stats(tables.lengths(spark, data_dir))


def approx_unique_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per class."""
    return profile.approx_unique_words(tables.cleaned(spark, data_dir))


def profile_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole profiling job: every class profile table written once; returns the class summary."""
    path = out_dir or output_dir(spark, "profile")
    return profiling.run_profile(spark, load_table(spark, data_dir, "corpus_lines"), path)


# ---------------------------------------------------------------- feed ingest


def validate_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every landed feed response; those that are not ok also go to a ``rejects`` table."""
    path = out_dir or output_dir(spark, "validation")
    checked = feeds.validate_responses(tables.responses(spark, data_dir), tables.registry(spark, data_dir), keep=("error",))
    checked.write.mode("overwrite").parquet(os.path.join(path, "outcomes"))
    outcomes = spark.read.schema(checked.schema).parquet(os.path.join(path, "outcomes"))
    outcomes.where("outcome <> 'ok'").write.mode("overwrite").parquet(os.path.join(path, "rejects"))
    return outcomes.drop("error")


def _flatten(shape: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return feeds.flatten_shape(tables.responses(spark, data_dir), tables.registry(spark, data_dir), shape)

    job.__doc__ = f"Headlines of accepted {shape}-shaped responses."
    job.__name__ = f"flatten_{shape}"
    return job


flatten_sources = _flatten("sources")
flatten_typed_items = _flatten("typed_items")
flatten_results = _flatten("results")
flatten_keyed_items = _flatten("keyed_items")
flatten_stock_news = _flatten("stock_news")
flatten_articles = _flatten("articles")


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines of every shape in one table."""
    return feeds.merge_feeds(tables.responses(spark, data_dir), tables.registry(spark, data_dir))


def publish_headlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, bootstrap_servers: str | None = None, topic: str = "headlines"
) -> DataFrame:
    """Publish every merged headline as a keyless UTF-8 JSON string message, and return the messages.

    They are written to a folder and, if a broker is given, from there to its topic.  A later run
    with the same ``out_dir`` publishes only headlines that no earlier one has.
    """
    path = os.path.join(out_dir or output_dir(spark, "published"), "messages")
    merged = merge_feeds(spark, data_dir)
    messages = merged.select(
        "feed",
        "response_id",
        "pos",
        F.lit(None).cast("binary").alias("msg_key"),
        msg.encode_message_value("headline").alias("msg_value"),
    )
    schema = StructType([*messages.schema, StructField("run", StringType())])
    run = uuid.uuid4().hex
    earlier = read_written(spark, path, schema).select("response_id", "pos")
    msg.land_messages(messages.join(earlier, ["response_id", "pos"], "left_anti").select(*messages.columns), os.path.join(path, f"run={run}"))
    landed = read_written(spark, path, schema)
    if bootstrap_servers:
        records = landed.where(F.col("run") == run).select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), F.lit(topic).alias("topic"))
        msg.write_to_topic(records, bootstrap_servers)
    return landed.drop("run")


def feed_sentiment_trend(spark: SparkSession, data_dir: str, model: str = "lexicon_v1") -> DataFrame:
    """Daily sentiment of each feed's new headlines, each counted once however often polls repeat it."""
    scorer = scoring.WeightScorer(tables.weights(spark, data_dir), model)
    return ingest.feed_sentiment_trend(tables.responses(spark, data_dir), tables.registry(spark, data_dir), scorer)


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses by outcome and headlines yielded, per feed and poll day."""
    return feeds.feed_health_report(tables.responses(spark, data_dir), tables.registry(spark, data_dir))


# ---------------------------------------------------------------- evaluation of stored predictions


def _stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "eval_predictions").select("model", "label", "prediction")


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of each stored model's hold-out predictions."""
    return evaluation.summary_metrics(_stored_predictions(spark, data_dir), ["model"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model confusion counts and rates, all nine cells."""
    return evaluation.confusion_matrix(_stored_predictions(spark, data_dir), ["model"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model, per-class precision, recall, F1, support, plus macro and weighted rows."""
    return evaluation.classification_report(_stored_predictions(spark, data_dir), ["model"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored models ranked by held-out accuracy."""
    m = summary_metrics(spark, data_dir).select("model", "accuracy", "f1")
    return evaluation.rank_by_accuracy(m)


def evaluate_weight_scorer(spark: SparkSession, data_dir: str, model: str = "lexicon_v1") -> DataFrame:
    """The weight-table scorer's report against the corpus's hand labels."""
    docs = tables.corpus_docs(spark, data_dir)
    scored = scoring.WeightScorer(tables.weights(spark, data_dir), model).score(docs, text_col="text")
    pairs = scored.select("label", F.col("prediction_result").alias("prediction"))
    return evaluation.classification_report(pairs, [], with_accuracy=True)


def evaluate_encoder_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class decisions from an exported encoder's logits, reported against the corpus labels."""
    decided = scoring.decide_class(load_table(spark, data_dir, "model_logits"))
    docs = tables.corpus_docs(spark, data_dir).select(F.col("doc_id").alias("line_no"), "label")
    pairs = decided.where(F.col("logits").isNotNull()).join(docs, "line_no").select(
        "label", F.col("prediction_result").alias("prediction")
    )
    return evaluation.classification_report(pairs, [], with_accuracy=True)


# ---------------------------------------------------------------- features and models


def _prepared(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    return modeling.prepare(tables.corpus_docs(spark, data_dir), seed)


def split_train_test(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train / test assignment of every corpus document by a seeded hash of its id."""
    return features.split_train_test(tables.corpus_docs(spark, data_dir), seed).select("doc_id", "label", "split")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest train label predicted for every test document."""
    return models.majority_baseline(split_train_test(spark, data_dir))


def majority_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and weighted F1 of the majority baseline."""
    return evaluation.summary_metrics(majority_baseline(spark, data_dir), [])


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per document over the train vocabulary, in long form."""
    return features.count_vectors(_prepared(spark, data_dir))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weights per document, in long form."""
    return features.tfidf_vectors(write_table(_prepared(spark, data_dir).select("doc_id", "split", "terms"), "terms"))


def mean_document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pretrained word vector of every corpus document."""
    cleaned = tables.cleaned(spark, data_dir)
    return features.mean_document_vectors(cleaned, load_table(spark, data_dir, "word_vectors"))


def _trained(spark: SparkSession, data_dir: str, kind: str) -> modeling.Trained:
    prepared = _prepared(spark, data_dir)
    if kind == "count_vectors":
        return modeling.train_count_logreg(prepared)
    if kind == "tfidf_vectors":
        return modeling.train_tfidf_logreg(prepared)
    if kind == "mean_document_vectors":
        return modeling.train_mean_vector_logreg(prepared, load_table(spark, data_dir, "word_vectors"))
    if kind == "learned_word_vectors":
        return modeling.train_word2vec_logreg(prepared)
    if kind == "paragraph_vectors":
        return modeling.train_doc2vec_logreg(prepared)
    raise ValueError(f"unknown feature table {kind!r}")


def train_classifier(spark: SparkSession, data_dir: str, features_name: str = "count_vectors", out_dir: str | None = None) -> DataFrame:
    """Logistic regression fitted on train rows, predicting the test documents; the model is saved."""
    trained = _trained(spark, data_dir, features_name)
    path = out_dir or output_dir(spark, "classifier")
    models.save_classifier(trained.pipeline, path, {"features": features_name, "n_train": trained.n_train})
    return trained.predictions


def train_count_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and weighted F1 of term counts plus logistic regression."""
    return modeling.held_out_metrics(_trained(spark, data_dir, "count_vectors").predictions)


def train_tfidf_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and weighted F1 of TF-IDF plus logistic regression."""
    return modeling.held_out_metrics(_trained(spark, data_dir, "tfidf_vectors").predictions)


def train_mean_vector_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and weighted F1 of mean word vectors plus logistic regression."""
    return modeling.held_out_metrics(_trained(spark, data_dir, "mean_document_vectors").predictions)


def encode_subwords(spark: SparkSession, data_dir: str, max_length: int = subwords.MAX_LENGTH) -> DataFrame:
    """WordPiece ids and attention mask of every corpus text, with its class index."""
    docs = tables.corpus_docs(spark, data_dir).withColumn("class_index", name_to_index("label").cast("int"))
    encoded = subwords.encode_subwords(docs, load_table(spark, data_dir, "wordpiece_vocab"), max_length)
    return encoded.select("doc_id", "input_ids", "attention_mask", "class_index")


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-dimensional word vectors (window 5) learned from the train documents' words."""
    return word_vectors.train_word_vectors(_prepared(spark, data_dir))


def train_word2vec_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and weighted F1 of learned word vectors, averaged per document, plus logistic regression."""
    return modeling.held_out_metrics(_trained(spark, data_dir, "learned_word_vectors").predictions)


def paragraph_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 100-dimensional learned vector per corpus document (window 2), in the manner of Paragraph Vector."""
    return paragraphs.paragraph_vectors(_prepared(spark, data_dir))


def train_doc2vec_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and weighted F1 of paragraph vectors plus logistic regression."""
    return modeling.held_out_metrics(_trained(spark, data_dir, "paragraph_vectors").predictions)


def train_encoder_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and weighted F1 of frozen encoder vectors plus logistic regression."""
    trained = modeling.train_encoder_logreg(split_train_test(spark, data_dir), load_table(spark, data_dir, "encoder_vectors"))
    return modeling.held_out_metrics(trained.predictions)


def train_classifier_head(spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 5) -> DataFrame:
    """A neural head on frozen encoder vectors: its train loss and held-out metrics after each round."""
    path = out_dir or output_dir(spark, "classifier-head")
    return modeling.train_classifier_head(split_train_test(spark, data_dir), load_table(spark, data_dir, "encoder_vectors"), path, rounds)


def tune_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The classifier's regularisation chosen by cross-validation; the refitted model is tested and saved."""
    return modeling.tune_classifier(_prepared(spark, data_dir), out_dir or output_dir(spark, "tuned-classifier"))


def persist_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the term-count classifier, reload it in a new session and score the test rows."""
    trained = _trained(spark, data_dir, "count_vectors")
    path = out_dir or output_dir(spark, "classifier")
    longest = _prepared(spark, data_dir).where("split = 'train'").agg(F.max(F.size("words"))).first()[0]
    settings = {"features": "count_vectors", "max_length": longest, "n_train": trained.n_train}
    models.save_classifier(trained.pipeline, path, settings)
    fresh = spark.newSession()
    pipeline, _ = models.load_classifier(fresh, path)
    test = _prepared(fresh, data_dir).where(F.col("split") == "test")
    return models.predict(pipeline, test)


def export_weight_table(spark: SparkSession, data_dir: str, name: str = "count_logreg", out_dir: str | None = None) -> DataFrame:
    """The term-count classifier as a weight table for the weight scorer, written and read back."""
    trained = _trained(spark, data_dir, "count_vectors")
    vectorizer, lr = trained.pipeline.stages
    table = models.export_weight_table(spark, vectorizer, lr, name)
    path = out_dir or output_dir(spark, "weights")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def study_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every classical model fitted on one split and ranked by held-out accuracy."""
    path = out_dir or output_dir(spark, "model-study")
    return modeling.study_models(spark, tables.corpus_docs(spark, data_dir), load_table(spark, data_dir, "word_vectors"), path)


# ---------------------------------------------------------------- document vectors


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with every dimension scaled to [0, 1]."""
    return vectors.minmax_scale(load_table(spark, data_dir, "embeddings"))


def project_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings laid out in two dimensions, cosine neighbours close together."""
    return projection.project_2d(load_table(spark, data_dir, "embeddings")).select("vec_id", "label", "x", "y")


def umap_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class hexagonal cell counts of the two-dimensional layout."""
    label = index_to_name(F.pmod("label", F.lit(3)))
    return vectors.hexbin_density(project_2d(spark, data_dir).withColumn("label", label))


def hexbin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class hexagonal cell counts of the first two embedding dimensions."""
    return vectors.hexbin_density(vectors.embedding_points(load_table(spark, data_dir, "embeddings")))


# ---------------------------------------------------------------- ingest and streaming


def _table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def fetch_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None, poll_id: int | None = None, timeout: float = 5.0) -> DataFrame:
    """One poll of every enabled feed request, landed with its fetch time and any transport error.

    Without a ``poll_id`` the poll is named by its start in milliseconds, so polls share no response ids.
    """
    poll_id = time.time_ns() // 1_000_000 if poll_id is None else poll_id
    path = out_dir or output_dir(spark, "responses")
    return feed_src.poll_feeds(spark, tables.registry(spark, data_dir), path, poll_id, timeout)


def ingest_feed_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest job: validated, flattened, filtered headlines published as messages; rejects written."""
    path = out_dir or output_dir(spark, "ingest")
    return ingest.run_ingest(spark, _table_path(data_dir, "feed_responses"), tables.registry(spark, data_dir), path)


def stream_ingest_feed_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ingest job as a checkpointed stream over landed responses, run until caught up."""
    path = out_dir or output_dir(spark, "ingest-stream")
    query = ingest_stream.start_ingest_stream(
        spark,
        _table_path(data_dir, "feed_responses"),
        tables.registry(spark, data_dir),
        path,
        os.path.join(path, "_checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    return ingest_stream.read_ingest_output(spark, path, "headlines")


def _records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.read_headline_stream(spark, path=_table_path(data_dir, "headline_messages"))


def read_headline_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "headlines",
    max_records_per_trigger: int = 10_000,
) -> DataFrame:
    """Headline records streamed up to the newest one, landed and read back.

    They come from the topic if ``bootstrap_servers`` is given, else from the landed
    table.  A later run with the same ``out_dir`` goes on where this one ended.
    """
    path = out_dir or output_dir(spark, "records")
    records = msg.read_headline_stream(
        spark,
        path=None if bootstrap_servers else _table_path(data_dir, "headline_messages"),
        bootstrap_servers=bootstrap_servers,
        topic=topic,
        starting=starting,
        max_records_per_trigger=max_records_per_trigger,
        max_files_per_trigger=max_files_per_trigger,
        start_time_path=os.path.join(path, "_start_time"),
    )
    query = (
        records
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(path, "_checkpoint"))
        .trigger(availableNow=True)
        .start(os.path.join(path, "table"))
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(path, "table"))


def stream_sentiment(spark: SparkSession, data_dir: str, model: str = "lexicon_v1", out_dir: str | None = None) -> DataFrame:
    """The serving stream run to the end of the landed records: scored rows appended to a table."""
    path = out_dir or output_dir(spark, "scored-stream")
    scorer = scoring.WeightScorer(tables.weights(spark, data_dir), model)
    query = stream_serving.start_scoring_stream(
        _records_stream(spark, data_dir), scorer, os.path.join(path, "table"), os.path.join(path, "_checkpoint"), available_now=True
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(path, "table"))


def serve_trained_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "headlines",
    max_records_per_trigger: int = 10_000,
) -> DataFrame:
    """Fit the term-count classifier, save it, and let a stream label every headline message with the saved model.

    Messages come from the topic if ``bootstrap_servers`` is given, else from the landed table.
    A later run with the same ``out_dir`` uses the model saved there and goes on where the stream ended.
    """
    path = out_dir or output_dir(spark, "served-classifier")
    model_path = os.path.join(path, "model")
    if not models.is_saved(spark, model_path):
        trained = _trained(spark, data_dir, "count_vectors")
        models.save_classifier(trained.pipeline, model_path, {"features": "count_vectors", "n_train": trained.n_train})
    pipeline, _ = models.load_classifier(spark, model_path)
    records = msg.read_headline_stream(
        spark,
        path=None if bootstrap_servers else _table_path(data_dir, "headline_messages"),
        bootstrap_servers=bootstrap_servers,
        topic=topic,
        starting=starting,
        max_records_per_trigger=max_records_per_trigger,
        max_files_per_trigger=max_files_per_trigger,
        start_time_path=os.path.join(path, "_start_time"),
    )
    table = os.path.join(path, "table")
    query = stream_serving.start_classifier_stream(
        records, scoring.ModelScorer(pipeline), table, os.path.join(path, "_checkpoint"), available_now=True
    )
    query.awaitTermination()
    return spark.read.parquet(table)


def stream_sentiment_counts(spark: SparkSession, data_dir: str, model: str = "lexicon_v1", out_dir: str | None = None) -> DataFrame:
    """Per-day sentiment counts kept as streaming state (3-day lateness bound), read when caught up."""
    path = out_dir or output_dir(spark, "daily-counts-stream")
    scorer = scoring.WeightScorer(tables.weights(spark, data_dir), model)
    query = stream_serving.start_daily_counts_stream(
        _records_stream(spark, data_dir), scorer, os.path.join(path, "table"), os.path.join(path, "_checkpoint"), available_now=True
    )
    query.awaitTermination()
    return stream_serving.read_daily_counts(spark, os.path.join(path, "table"))


def write_jdbc(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "scored_headlines",
    properties: dict | None = None,
    model: str = "lexicon_v1",
    out_dir: str | None = None,
) -> DataFrame:
    """Scored micro-batches appended to a database table with their batch id, then read back.

    Without a ``url`` the rows go to an embedded Derby database in the job's
    output folder (no server), which is how the job is checked locally.
    """
    path = out_dir or output_dir(spark, "jdbc")
    if url is None:
        url = f"jdbc:derby:{os.path.join(path, 'db')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", **(properties or {})} if url.startswith("jdbc:derby:") else dict(properties or {})
    scorer = scoring.WeightScorer(tables.weights(spark, data_dir), model)
    query = stream_serving.start_jdbc_stream(
        _records_stream(spark, data_dir), scorer, url, table, os.path.join(path, "_checkpoint"), props, available_now=True
    )
    query.awaitTermination()
    return spark.read.jdbc(url, table, properties=props)


def write_monthly_table(spark: SparkSession, data_dir: str, model: str = "lexicon_v1", out_dir: str | None = None) -> DataFrame:
    """The scored backlog stored partitioned by month, time-sorted within a month, and read back."""
    path = out_dir or output_dir(spark, "monthly")
    scored = _scored_messages(spark, data_dir, model, in_ranges=True).select("news_text", "prediction_result", "timestamp", "month")
    serving.write_monthly_table(scored, path, in_ranges=True)
    return serving.read_monthly_table(spark, path)
