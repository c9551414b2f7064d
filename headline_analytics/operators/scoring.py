"""Sentiment scoring with a linear weight table, and class decisions.

A weight table has columns ``model, term, class_index, weight``; the row with
a null ``term`` is the class intercept.  A text's class score is

    logit[c] = intercept[c] + sum over every word occurrence of weight[word, c]

and the label is the arg-max of the softmax, the lowest class index on ties.

The words of a text are looked up by hash in the table's vocabulary and counted,
and the counts are multiplied with each class's weights.  The cost of a row does
not depend on the size of the table, nothing is shuffled, and the plan is the same
on batch and streaming input.  The table is held by the driver and every executor,
like the coefficients of the model that it comes from.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_analytics.functions.labels import CLASS_NAMES, argmax_index, index_to_name, softmax
from headline_analytics.functions.text import words
from headline_analytics.operators.features import terms

N_CLASSES = len(CLASS_NAMES)


class WeightScorer:
    """A linear scorer over a weight table for one model."""

    def __init__(self, weights: DataFrame, model: str = "lexicon_v1"):
        self.model = model
        known = F.col("class_index").between(0, N_CLASSES - 1) & F.col("weight").isNotNull()
        rows = weights.where((F.col("model") == model) & known).select("term", "class_index", "weight").collect()
        vectors: dict[str | None, list[float]] = {None: [0.0] * N_CLASSES}
        for r in rows:
            vectors.setdefault(r["term"], [0.0] * N_CLASSES)[r["class_index"]] += float(r["weight"])
        self.intercepts = vectors.pop(None)
        terms = list(vectors) or [""]  # no word is empty
        self._vectorizer = CountVectorizerModel.from_vocabulary(terms, inputCol="_words", outputCol="_counts")
        self._weights = [
            ElementwiseProduct(
                scalingVec=Vectors.dense([vectors[t][c] if t in vectors else 0.0 for t in terms]),
                inputCol="_counts",
                outputCol=f"_weighted_{c}",
            )
            for c in range(N_CLASSES)
        ]

    def _logits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``_logits``, null for null text."""
        counted = self._vectorizer.transform(df.withColumn("_words", F.coalesce(words(F.col(text_col)), F.array().cast("array<string>"))))
        for weights in self._weights:
            counted = weights.transform(counted)
        scores = [
            F.aggregate(F.unwrap_udt(f"_weighted_{c}")["values"], F.lit(float(self.intercepts[c])), lambda total, x: total + x)
            for c in range(N_CLASSES)
        ]
        scored = counted.withColumn("_logits", F.when(F.col(text_col).isNotNull(), F.array(*scores)))
        return scored.drop("_words", "_counts", *(f"_weighted_{c}" for c in range(N_CLASSES)))

    def score(self, df: DataFrame, text_col: str = "news_text", keep_logits: bool = False) -> DataFrame:
        """Add ``prediction_result`` (and optionally ``logits``) to ``df``.

        Null text gives a null label; text with no known word gets the
        intercepts' label.
        """
        scored = self._logits(df, text_col).withColumn("_probs", softmax("_logits", N_CLASSES))
        scored = scored.withColumn("prediction_result", index_to_name(argmax_index("_probs")))
        if keep_logits:
            return scored.withColumnRenamed("_logits", "logits").withColumnRenamed("_probs", "probabilities")
        return scored.drop("_logits", "_probs")


class ModelScorer:
    """A trained term-count classifier as a scorer, for batch and streaming input alike."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    def score(self, df: DataFrame, text_col: str = "news_text") -> DataFrame:
        """Add ``prediction_result`` and ``probabilities`` (in class-index order) to ``df``.

        Null text gives null in both; text without known terms gets the intercepts' probabilities.
        """
        scored = self.pipeline.transform(terms(df.withColumn("words", words(text_col))))
        known = F.when(F.col(text_col).isNotNull(), vector_to_array("probability"))
        scored = scored.select(*df.columns, known.alias("probabilities"))
        return scored.withColumn("prediction_result", index_to_name(argmax_index("probabilities")))


def score_sentiment(decoded: DataFrame, weights: DataFrame, model: str = "lexicon_v1", text_col: str = "news_text") -> DataFrame:
    """Label each decoded headline negative, neutral or positive with a weight table."""
    return WeightScorer(weights, model).score(decoded, text_col)


def decide_class(logits: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Softmax probabilities, label and confidence from three class scores.

    Null scores give null in all three columns; the lowest class index wins ties.
    """
    probs = logits.withColumn("probabilities", softmax(logits_col))
    idx = argmax_index("probabilities")
    return probs.withColumn("prediction_result", index_to_name(idx)).withColumn(
        "confidence", F.try_element_at(F.col("probabilities"), idx + 1)
    )


def class_probabilities(decided: DataFrame, key: str = "logit_id") -> DataFrame:
    """One row per class of every scored row: ``key, label, probability, percent``."""
    exploded = decided.where(F.col("probabilities").isNotNull()).select(
        key, F.posexplode("probabilities").alias("class_index", "probability")
    )
    return exploded.select(
        key,
        index_to_name("class_index").alias("label"),
        "probability",
        (F.col("probability") * 100.0).alias("percent"),
    )


# Reference SQL (DuckDB dialect) over the exported ``model_logits`` table:
# the overflow-safe softmax, the first highest class and its probability.

DECIDE_CLASS_SQL = """
WITH p AS (
    SELECT logit_id, line_no,
           list_transform(logits, lambda x: exp(x - list_max(logits))
               / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) AS probabilities
    FROM model_logits
)
SELECT logit_id, line_no, probabilities,
       ['negative', 'neutral', 'positive'][list_position(probabilities, list_max(probabilities))] AS prediction_result,
       list_max(probabilities) AS confidence
FROM p
"""

CLASS_PROBABILITIES_SQL = """
WITH d AS (""" + DECIDE_CLASS_SQL + """)
SELECT logit_id, ['negative', 'neutral', 'positive'][i] AS label,
       probabilities[i] AS probability, 100 * probabilities[i] AS percent
FROM d CROSS JOIN generate_series(1, 3) t(i)
WHERE probabilities IS NOT NULL
"""
