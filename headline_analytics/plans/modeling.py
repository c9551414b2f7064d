"""Model study: one shared split, features fitted on train rows, classifiers, metrics.

Each trainer returns the fitted pipeline (features and classifier) and the
predictions of the held-out documents, so the same objects serve the
metrics, the persisted model and the exported weight table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from headline_analytics.functions.labels import CLASS_NAMES, name_to_index
from headline_analytics.operators import evaluation, features, models, paragraphs, profile
from headline_analytics.operators.word_vectors import train_word_vectors
from headline_analytics.session import cut_lineage, write_table


@dataclass
class Trained:
    """A fitted feature-and-classifier pipeline and its held-out predictions."""

    pipeline: PipelineModel
    predictions: DataFrame
    n_train: int


def prepare(corpus: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, label, words, clean_text, split, terms`` of the corpus."""
    cleaned = profile.clean_corpus(profile.tokenize_corpus(corpus))
    return features.terms(features.split_train_test(cleaned, seed))


def _train_rows(prepared: DataFrame) -> tuple[DataFrame, int]:
    train = prepared.where(F.col("split") == "train")
    return train, train.count()


def train_count_logreg(prepared: DataFrame, strength: float = 1.0) -> Trained:
    """Term counts (vocabulary of train rows) plus logistic regression, its penalty divided by ``strength``."""
    vectorizer = features.fit_count_vectorizer(prepared)
    vectors = vectorizer.transform(prepared)
    train, n_train = _train_rows(vectors)
    lr = models.fit_logistic_regression(train, "features", n_train, strength)
    pipeline = PipelineModel(stages=[vectorizer, lr])
    test = prepared.where(F.col("split") == "test")
    return Trained(pipeline, models.predict(pipeline, test), n_train)


def train_tfidf_logreg(prepared: DataFrame) -> Trained:
    """Smoothed TF-IDF (fitted on train rows), L2-normalised, plus logistic regression."""
    vectorizer = features.fit_count_vectorizer(prepared, output_col="counts")
    counted = vectorizer.transform(prepared)
    scale, norm = features.tfidf_stages(counted, "counts", "features")
    vectors = norm.transform(scale.transform(counted))
    train, n_train = _train_rows(vectors)
    lr = models.fit_logistic_regression(train, "features", n_train)
    pipeline = PipelineModel(stages=[vectorizer, scale, norm, lr])
    test = prepared.where(F.col("split") == "test")
    return Trained(pipeline, models.predict(pipeline, test), n_train)


#: Columns that go with a document's vector through training.
SPLIT_COLUMNS = ("doc_id", "label", "split")
ENCODED_ROWS_A_TASK = 20_000


def train_vector_logreg(doc_vectors: DataFrame) -> Trained:
    """Logistic regression on dense per-document vectors (``doc_id, label, split, vector``)."""
    rows = doc_vectors.withColumn("features", array_to_vector(F.col("vector")))
    train, n_train = _train_rows(rows)
    lr = models.fit_logistic_regression(train, "features", n_train)
    pipeline = PipelineModel(stages=[lr])
    test = rows.where(F.col("split") == "test")
    return Trained(pipeline, models.predict(pipeline, test), n_train)


def train_mean_vector_logreg(prepared: DataFrame, word_vectors: DataFrame) -> Trained:
    """Mean pretrained word vectors plus logistic regression."""
    vectors = features.mean_document_vectors(prepared, word_vectors, keep=SPLIT_COLUMNS)
    return train_vector_logreg(write_table(vectors, "document-vectors"))


def train_word2vec_logreg(prepared: DataFrame) -> Trained:
    """Word vectors learned on train documents, averaged per document, plus logistic regression."""
    return train_mean_vector_logreg(prepared, write_table(train_word_vectors(prepared), "word-vectors"))


def train_doc2vec_logreg(prepared: DataFrame) -> Trained:
    """Paragraph vectors (word vectors learned on train documents, held fixed) plus logistic regression."""
    return train_vector_logreg(write_table(paragraphs.paragraph_vectors(prepared, keep=SPLIT_COLUMNS), "paragraph-vectors"))


def train_encoder_logreg(split: DataFrame, encoder_vectors: DataFrame) -> Trained:
    """Logistic regression on frozen encoder vectors (``line_no, vector``); documents without a vector take no part."""
    # Encoder vectors are long, so tasks grow in number and not in size.
    tasks = split.count() // ENCODED_ROWS_A_TASK + 1
    rows = split.select(*SPLIT_COLUMNS).repartition(tasks, "doc_id")
    return train_vector_logreg(rows.join(encoder_rows(encoder_vectors).repartition(tasks, "doc_id"), "doc_id"))


def encoder_rows(encoder_vectors: DataFrame) -> DataFrame:
    return encoder_vectors.where("vector IS NOT NULL").select(F.col("line_no").alias("doc_id"), "vector")


def train_classifier_head(
    split: DataFrame, encoder_vectors: DataFrame, out_dir: str, rounds: int = 5, hidden: int = 32, passes: int = 5, seed: int = 0
) -> DataFrame:
    """A small neural head on frozen encoder vectors, trained in rounds of ``passes`` steps.

    Each round starts from the weights of the last, saves its own under ``out_dir`` and
    adds a row ``round, train_loss, accuracy, f1`` to the table there; accuracy and F1 are
    those of the test documents.  A later call with the same folder goes on
    from its last complete round until there are ``rounds`` of them.  Documents without
    a vector take no part.
    """
    spark = split.sparkSession
    rows = split.select("doc_id", "label", "split").join(encoder_rows(encoder_vectors), "doc_id")
    rows = write_table(rows.select("doc_id", "label", "split", array_to_vector("vector").alias("features")), "head-rows")
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    indexed = train.withColumn("class_index", name_to_index("label").cast("double"))
    metrics_path, schema = os.path.join(out_dir, "metrics"), "train_loss double, accuracy double, f1 double, round int"

    def done() -> DataFrame:
        # Rounds are folders, so a round that is repeated after a failure replaces its row.
        return spark.read.schema(schema).option("basePath", metrics_path).parquet(metrics_path)

    spark.createDataFrame([], schema).write.mode("append").partitionBy("round").parquet(metrics_path)
    last = done().agg(F.max("round")).first()[0] or 0
    weights = MultilayerPerceptronClassificationModel.load(os.path.join(out_dir, "heads", str(last))).weights if last else None
    for number in range(last + 1, rounds + 1):
        head = MultilayerPerceptronClassifier(
            layers=[rows.first()["features"].size, hidden, len(CLASS_NAMES)], labelCol="class_index", maxIter=passes, seed=seed, tol=1e-9
        )
        if weights is not None:
            head.setInitialWeights(weights)
        model = head.fit(indexed)
        weights = model.weights
        model.write().overwrite().save(os.path.join(out_dir, "heads", str(number)))
        loss = models.log_losses(models.predict(model, train)).agg(F.avg("log_loss").alias("train_loss"))
        round_metrics = loss.crossJoin(held_out_metrics(models.predict(model, test)))
        round_metrics.write.mode("overwrite").parquet(os.path.join(metrics_path, f"round={number}"))
    return done().select("round", "train_loss", "accuracy", "f1")


FOLDS = 5
STRENGTHS = (0.01, 0.1, 1.0, 10.0)


def tune_classifier(
    prepared: DataFrame, out_dir: str, strengths: tuple[float, ...] = STRENGTHS, folds: int = FOLDS, parallel_fits: int = 8
) -> DataFrame:
    """Choose the term-count classifier's regularisation by cross-validation and save the refitted model.

    A train document's fold comes from a hash of its id.  Each fold is scored by models that
    were fitted, vocabulary included, on the other folds.  The strength with the lowest mean log loss
    (the smaller on ties) is fitted again on all train documents and tested on the test documents.

    Returns ``c, log_loss, accuracy, chosen, test_accuracy``.  Fits are independent Spark jobs, of
    which ``parallel_fits`` run at a time; the driver holds one row of sums for each.
    """
    fold = F.conv(F.substring(F.md5(F.concat(F.lit("fold:"), F.col("doc_id").cast("string"))), 1, 8), 16, 10).cast("long") % folds
    rows = write_table(prepared.select("doc_id", "label", "terms", "split", fold.alias("fold")), "tuning-rows")
    train = rows.where(F.col("split") == "train")

    def vectorized(fold: int) -> tuple[DataFrame, int]:
        vectorizer = features.fit_count_vectorizer(train.where(F.col("fold") != fold))
        counted = write_table(vectorizer.transform(train), "tuning-vectors")
        return counted, counted.where(F.col("fold") != fold).count()

    def scored(job: tuple[int, float]) -> tuple[float, Row]:
        fold, c = job
        counted, n_train = ready[fold]
        model = models.fit_logistic_regression(counted.where(F.col("fold") != fold), n_train=n_train, strength=c)
        found = models.log_losses(models.predict(model, counted.where(F.col("fold") == fold)))
        right = F.count_if(F.col("prediction") == F.col("label"))
        return c, found.agg(F.sum("log_loss").alias("loss"), right.alias("right"), F.count("label").alias("n")).first()

    with ThreadPoolExecutor(parallel_fits) as pool:
        ready = list(pool.map(inheritable_thread_target(train.sparkSession)(vectorized), range(folds)))
        sums = list(pool.map(inheritable_thread_target(train.sparkSession)(scored), product(range(folds), strengths)))
    results = []
    for c in sorted(strengths):
        of_c = [r for strength, r in sums if strength == c and r["n"]]
        n = sum(r["n"] for r in of_c)
        results.append((c, sum(r["loss"] for r in of_c) / n, sum(r["right"] for r in of_c) / n) if n else (c, None, None))
    chosen = min(results, key=lambda r: (float("inf") if r[1] is None else r[1], r[0]))[0]

    final = train_count_logreg(rows, chosen)
    models.save_classifier(final.pipeline, out_dir, {"features": "count_vectors", "c": chosen, "n_train": final.n_train})
    tested = final.predictions.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    table = [(*r, r[0] == chosen, tested if r[0] == chosen else None) for r in results]
    return train.sparkSession.createDataFrame(table, "c double, log_loss double, accuracy double, chosen boolean, test_accuracy double")


def held_out_metrics(predictions: DataFrame) -> DataFrame:
    """``accuracy, f1`` of one model's held-out predictions."""
    return evaluation.summary_metrics(predictions, []).select("accuracy", "f1")


def study_models(spark: SparkSession, corpus: DataFrame, word_vectors: DataFrame, out_dir: str, seed: int = 0) -> DataFrame:
    """Fit every classical model on one shared split and rank them by held-out accuracy.

    The parsed corpus (with its stable ``doc_id``) is written once before
    splitting, so every model reads the same rows; each model is saved and
    all predictions and metrics are written under ``out_dir``.
    """
    docs_path = os.path.join(out_dir, "corpus")
    corpus.select("doc_id", "label", "text").write.mode("overwrite").parquet(docs_path)
    prepared = cut_lineage(prepare(spark.read.parquet(docs_path), seed))

    trained = {
        "count_logreg": train_count_logreg(prepared),
        "tfidf_logreg": train_tfidf_logreg(prepared),
        "mean_vector_logreg": train_mean_vector_logreg(prepared, word_vectors),
    }
    preds = [t.predictions.select(F.lit(name).alias("model"), "doc_id", "label", "prediction") for name, t in trained.items()]
    preds.append(models.majority_baseline(prepared).select(F.lit("majority").alias("model"), "doc_id", "label", "prediction"))
    all_preds = preds[0]
    for p in preds[1:]:
        all_preds = all_preds.unionByName(p)
    pred_path = os.path.join(out_dir, "predictions")
    all_preds.write.mode("overwrite").partitionBy("model").parquet(pred_path)
    for name, t in trained.items():
        models.save_classifier(t.pipeline, os.path.join(out_dir, "models", name), {"model": name, "seed": seed, "n_train": t.n_train})

    metrics = evaluation.rank_by_accuracy(
        evaluation.summary_metrics(spark.read.parquet(pred_path), ["model"]).select("model", "accuracy", "f1")
    )
    metrics_path = os.path.join(out_dir, "metrics")
    metrics.write.mode("overwrite").parquet(metrics_path)
    return spark.read.parquet(metrics_path)
