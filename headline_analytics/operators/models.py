"""Classifiers: regularised multinomial logistic regression and the majority baseline.

The logistic regression is MLlib's: it minimises the summed cross-entropy of
the train rows plus half the squared L2 norm of the coefficients, with
unpenalised intercepts and unscaled features.  MLlib minimises the *mean*
loss plus ``regParam / 2 * ||W||^2``, so ``regParam = 1 / n_train`` gives the
same optimum.  Training runs as distributed gradient aggregations over the
partitions; only the 3 x features coefficient matrix lives on the driver.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from headline_analytics.functions.labels import CLASS_NAMES, argmax_index, index_to_name, name_to_index
from headline_analytics.session import read_written

# The optimum is unique, so the fit runs until it converges; the iteration limit
# only stops a fit that never would.  Each iteration is one pass over the train rows.
MAX_ITER = 10_000
TOLERANCE = 1e-9


def fit_logistic_regression(
    train: DataFrame, features_col: str = "features", n_train: int | None = None, strength: float = 1.0
) -> LogisticRegressionModel:
    """Fit on ``train`` rows (``label`` as a class name, ``features`` a vector).

    The penalty on the coefficients is divided by ``strength``.
    """
    if n_train is None:
        n_train = train.count()
    data = train.withColumn("_y", name_to_index("label").cast("double"))
    lr = LogisticRegression(
        featuresCol=features_col,
        labelCol="_y",
        family="multinomial",
        regParam=1.0 / (max(n_train, 1) * strength),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=MAX_ITER,
        tol=TOLERANCE,
    )
    return lr.fit(data)


def predict(model, rows: DataFrame, keep: tuple[str, ...] = ("doc_id", "label")) -> DataFrame:
    """``*keep, prediction, probabilities``: the most probable class, lowest index on ties."""
    out = model.transform(rows).withColumn("probabilities", vector_to_array(F.col("probability")))
    return out.select(*keep, index_to_name(argmax_index("probabilities")).alias("prediction"), "probabilities")


def log_losses(predictions: DataFrame) -> DataFrame:
    """Add ``log_loss``, minus the logarithm of the true class's probability, to ``label, probabilities`` rows."""
    return predictions.withColumn("log_loss", -F.log(F.try_element_at("probabilities", name_to_index("label") + 1)))


def majority_label(train: DataFrame) -> DataFrame:
    """One row, ``majority``: the label with most train rows, the alphabetically first on ties."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.min_by(F.col("label"), F.struct((-F.col("n")).alias("neg_n"), F.col("label"))).alias("majority"))
    return best


def majority_baseline(split: DataFrame) -> DataFrame:
    """``doc_id, label, prediction``: the majority train label for every test document.

    The majority is a one-row aggregate (partial counts per task, one row
    per label after the shuffle); its single value is set on the test rows.
    """
    best = majority_label(split.where(F.col("split") == "train")).first()
    majority = best["majority"] if best is not None else None
    test = split.where(F.col("split") == "test").select("doc_id", "label")
    return test.withColumn("prediction", F.lit(majority).cast("string"))


def export_weight_table(
    spark: SparkSession,
    vectorizer: CountVectorizerModel,
    lr_model: LogisticRegressionModel,
    name: str,
) -> DataFrame:
    """``model, term, class_index, weight`` of a term-count logistic regression.

    One intercept row per class (term null) and one row per vocabulary term
    and class.  Applied by the weight scorer (intercept plus the weight of
    every word occurrence, then softmax) it reproduces the model's
    probabilities, because the model's logits are exactly that sum.  The
    table is built from the model that is already on the driver; its size
    is that of the coefficient matrix.
    """
    vocab = vectorizer.vocabulary
    coef = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    rows = [(name, None, c, float(intercepts[c])) for c in range(len(CLASS_NAMES))]
    for j, term in enumerate(vocab):
        for c in range(len(CLASS_NAMES)):
            rows.append((name, term, c, float(coef[c, j])))
    return spark.createDataFrame(rows, "model string, term string, class_index int, weight double")


def save_classifier(pipeline: PipelineModel, path: str, settings: dict) -> None:
    """Write a fitted pipeline (vocabulary and classifier) and its settings to ``path``."""
    pipeline.write().overwrite().save(os.path.join(path, "pipeline"))
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "settings string").coalesce(1).write.mode(
        "overwrite"
    ).json(os.path.join(path, "settings"))


def load_classifier(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Read back a pipeline and its settings saved by :func:`save_classifier`."""
    pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
    row = spark.read.json(os.path.join(path, "settings")).first()
    return pipeline, json.loads(row["settings"]) if row else {}


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether :func:`save_classifier` has finished at ``path``; it writes the settings last."""
    schema = StructType([StructField("settings", StringType())])
    return not read_written(spark, os.path.join(path, "settings"), schema, "json").isEmpty()
