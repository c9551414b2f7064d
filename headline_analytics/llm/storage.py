"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headline_analytics.session import output_dir

DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation and nondeterministic ids stay as written.
    The shuffle files behind the table are of no more use and go at once.
    """
    spark = df.sparkSession
    path = output_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLE_FILES)
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)
