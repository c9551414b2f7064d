"""Session and table helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_session(app_name: str = "headline-analytics", master: str | None = None) -> SparkSession:
    """Return the active session, or build one with settings suited to these jobs.

    On a cluster the session normally exists already (spark-submit); the
    builder only fills in what is unset.  AQE stays on so shuffle partition
    counts and skewed joins are re-planned at run time.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy row work at least ``min_partitions`` tasks.

    A table held in a few large files scans as a few tasks; when the scan has
    fewer partitions than the cluster's parallelism (the default), its rows
    are dealt round-robin over that many.  A large table already scans as
    many splits and is returned unchanged, so no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def stream_parquet(reader, path: str) -> DataFrame:
    """Open a Parquet file stream on ``path``.

    A landing folder is streamed as it is.  A path naming one Parquet file (a
    table kept as a single file) is streamed as its folder narrowed to that
    file name, since a file stream source must watch a folder.  Spark's own
    file systems are asked, so any store that it reads will do.
    """
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(files.makeQualified(place).getParent().toString())
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    Only a local-mode session without one (a test or a laptop run) gets a
    fresh temporary folder, recorded in the session so later calls reuse
    it; on a cluster an unset folder is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    base = tempfile.mkdtemp(prefix="headline-analytics-")
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def checkpoint_dir(spark: SparkSession) -> str:
    """A fresh folder under the shared folder (see :func:`shared_dir`)."""
    return shared_dir(spark) + "/headline-analytics-" + uuid.uuid4().hex


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one job run writes, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (to the shared checkpoint dir) and cut its lineage."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Steps that use it several times then start from files that every executor can
    read, so nothing is computed twice and a lost executor costs no earlier step.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty one if no run has written it yet."""
    try:
        return spark.read.schema(schema).format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
