"""File stream sources over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.sources.tables import SCHEMAS, spread, stream_source


def file_stream(spark: SparkSession, folder: str, schema: str, glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the files of ``folder`` (optionally only those matching ``glob``), oldest first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One stored table read as a stream, with its declared schema.

    Like batch input, it keeps its splits unless the session asks for more partitions.
    """
    folder, glob = stream_source(spark, tables_dir, name)
    return spread(file_stream(spark, folder, SCHEMAS[name], glob=glob, max_files_per_trigger=max_files_per_trigger))
