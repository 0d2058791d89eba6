from tidings.session import run_folder, shared_root
from tidings.streaming.jobs import start_with_partitions


def test_run_folders_are_fresh_and_below_the_shared_folder(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/tidings/job-") and b.startswith(root + "/tidings/job-")


def test_stream_start_restores_the_session_partitions(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    df = spark.readStream.format("rate").option("rowsPerSecond", "1").load().groupBy().count()
    writer = (df.writeStream.outputMode("complete").format("noop")
              .option("checkpointLocation", str(tmp_path / "cp")).trigger(once=True))
    query = start_with_partitions(writer, spark, 3)
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert query.exception() is None
