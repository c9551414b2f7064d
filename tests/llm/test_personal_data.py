"""Learning which proposals are personal.  The features are made up for these tests."""

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from headline_analytics.llm.personal_data import FEATURES, train_span_model


def test_trees_learn_from_every_proposal(spark):
    """Three personal proposals among 400,000 are enough for a model that tells them apart."""
    personal = F.col("id").isin(1_000, 200_000, 399_000)
    columns = [F.when(personal, 40.0).otherwise(F.col("id") % 3).cast("double").alias(name) for name in FEATURES]
    rows = spark.range(400_000).select(F.col("id").alias("row"), F.lit(0).alias("start"), F.lit(4).alias("kind"), personal.cast("double").alias("label"), *columns)
    trained = train_span_model(rows)
    assert trained is not None
    assert trained[0].predict(Vectors.dense([40.0] * len(FEATURES))) == 1 and trained[0].predict(Vectors.dense([1.0] * len(FEATURES))) == 0
