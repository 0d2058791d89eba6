"""Running totals read back from the checkpoint of a stopped stream."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.dictionaries import Topics
from tidings.session import run_folder
from tidings.sources.feed import path_exists
from tidings.streaming.jobs import latest_snapshot_rows

VERSION = re.compile(r"(\d+)\.(?:delta|snapshot|zip|changelog)")
TOTALS = "topic string, polarity_sum bigint, n_posts bigint"


def _folder(spark: SparkSession, path: str):
    """A folder and its file system, as Hadoop objects."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), root


def latest_stored_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The last batch whose totals every state partition has stored, whether it was published or not."""
    system, root = _folder(spark, f"{checkpoint}/state/0")
    if not system.exists(root):
        return None
    versions = []
    for partition in system.listStatus(root):
        if partition.getPath().getName().isdigit():
            names = [VERSION.fullmatch(file.getPath().getName()) for file in system.listStatus(partition.getPath())]
            versions.append(max((int(name[1]) for name in names if name), default=0))
    # Version n is the state after batch n - 1.
    return min(versions) - 1 if versions and min(versions) else None


def _as_finished(spark: SparkSession, checkpoint: str, batch: int) -> str:
    """A copy of ``checkpoint`` in which ``batch`` counts as finished; Spark reads the state of finished batches only.

    The state has one row per topic, so the copy is small.
    """
    copy = run_folder(spark, "stored-state")
    system, source = _folder(spark, checkpoint)
    _, target = _folder(spark, copy)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
        system, source, system, target, False, spark.sparkContext._jsc.hadoopConfiguration())
    _, commit = _folder(spark, f"{copy}/commits/{batch}")
    written = system.create(commit)
    written.write(bytearray(b'v1\n{"nextBatchWatermarkMs":0}'))
    written.close()
    return copy


def stored_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``topic``, ``polarity_sum`` and ``n_posts`` as a national stream keeps them in its checkpoint."""
    batch = latest_stored_batch(spark, checkpoint)
    if batch is None:
        return spark.createDataFrame([], TOTALS)
    if not path_exists(spark, f"{checkpoint}/commits/{batch}"):
        checkpoint = _as_finished(spark, checkpoint, batch)
    spark.streams.active  # the session's stream manager, which the state reader asks, exists from its first use on
    state = spark.read.format("statestore").option("batchId", batch).load(checkpoint)
    return state.select("key.topic", F.col("value.sum").alias("polarity_sum"), F.col("value.count").alias("n_posts"))


def state_report(spark: SparkSession, checkpoint: str, snapshot_path: str, topics: Topics) -> DataFrame:
    """Each listed topic's stored totals beside those last published, and whether they agree.

    A stream that broke off after storing a batch's totals and before publishing
    them is out of step for the topics of that batch.  Reading changes neither
    side, so the stream can be started again afterwards.
    """
    published = latest_snapshot_rows(spark, snapshot_path) if path_exists(spark, snapshot_path) else spark.createDataFrame([], TOTALS)
    published = published.select("topic", F.col("polarity_sum").alias("published_polarity_sum"), F.col("n_posts").alias("published_n_posts"))
    figures = ["polarity_sum", "n_posts", "published_polarity_sum", "published_n_posts"]
    both = topics.topic_frame().select("topic").join(stored_totals(spark, checkpoint), "topic", "left").join(published, "topic", "left")
    return both.select("topic", *[F.coalesce(c, F.expr("0L")).alias(c) for c in figures]).withColumn(
        "in_step", F.expr("polarity_sum = published_polarity_sum AND n_posts = published_n_posts"))
