"""Running totals over a stream and their publication as snapshots.

Totals are a plain streaming aggregation in complete mode, with no watermark:
every arriving row counts, late ones included, and keys are never evicted.
The key space is bounded by the dictionaries (topics, or regions x topics),
so the state stays small however long the stream runs.

After each micro-batch with at least one key, the report built from the
current totals is written to a snapshot table partitioned by ``batch_id``.
The write replaces only that batch's partition, so a batch replayed after a
failure overwrites its own snapshot instead of adding a second one.  A
delivery callback then receives the payload text; its failures are logged and
the stream goes on, while a failed table write fails the batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.operators.aggregates import polarity_totals

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = {"processingTime": "2 seconds"}
STATE_PARTITIONS = 4
UNTIL_CAUGHT_UP = {"availableNow": True}
#: One micro-batch after the other without a pause, for :func:`run_all_batches`.
AT_ONCE = {"processingTime": "0 seconds"}

Report = Callable[[DataFrame], DataFrame]
Payload = Callable[[DataFrame], str]
Delivery = Callable[[int, str], None]


def publish_batch(report: Report, snapshot_path: str, payload: Payload | None = None, deliver: Delivery | None = None,
                  written: Callable[[str], None] | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that writes one snapshot per non-empty batch and delivers it.

    ``written`` is called with the snapshot's own folder before the delivery.
    """

    def handle(totals: DataFrame, batch_id: int) -> None:
        # The batch is read several times below; persisting it runs the
        # micro-batch (scan, scoring, state update) once.
        totals = totals.persist()
        try:
            if totals.isEmpty():
                return
            snapshot = report(totals).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
            try:
                (snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(snapshot_path))
                if written is not None:
                    written(f"{snapshot_path}/batch_id={batch_id}")
                if deliver is not None and payload is not None:
                    try:
                        deliver(batch_id, payload(snapshot.drop("batch_id")))
                    except Exception:
                        log.exception("delivery of snapshot %s failed; the stream goes on", batch_id)
            finally:
                snapshot.unpersist()
        finally:
            totals.unpersist()

    return handle


def start_totals_stream(scored: DataFrame, keys: Sequence[str], *, checkpoint: str, snapshot_path: str,
                        report: Report, payload: Payload | None = None, deliver: Delivery | None = None,
                        trigger: dict | None = None, query_name: str | None = None,
                        state_partitions: int = STATE_PARTITIONS,
                        written: Callable[[str], None] | None = None) -> StreamingQuery:
    """Start all-time polarity totals over ``scored`` (a stream with a ``polarity`` column).

    The totals state has at most regions x topics keys, so it is kept in a
    few partitions; the count is fixed by the first run of a checkpoint.
    """
    totals = polarity_totals(scored, keys)
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish_batch(report, snapshot_path, payload, deliver, written))
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if query_name:
        writer = writer.queryName(query_name)
    return start_with_partitions(writer, scored.sparkSession, state_partitions)


def start_with_partitions(writer, spark: SparkSession, partitions: int) -> StreamingQuery:
    """Start a query whose stateful shuffles use ``partitions`` partitions.

    A query takes its own copy of the session settings when it starts, so the
    session's value is restored right after.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_snapshots(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The snapshot table; ``batch_id`` comes back from the partition folders as BIGINT."""
    return spark.read.parquet(snapshot_path).withColumn("batch_id", F.col("batch_id").cast("bigint"))


def latest_snapshot_rows(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Rows of the snapshot with the greatest batch id."""
    snapshots = read_snapshots(spark, snapshot_path)
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(F.broadcast(newest), "batch_id", "left_semi")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def run_all_batches(query: StreamingQuery) -> None:
    """Let a query read everything that is there now, in as many micro-batches as its source deals, and stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
