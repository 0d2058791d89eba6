"""Cleaning a document collection into packed training sequences, stage by stage.

Each stage works on everything the one before it kept.  Its result is written
to the cluster's shared folder and read back, so a stage is never computed
twice and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.llm import decontamination, jaccard_join, packing, quality_rules, secrets
from tidings.llm.frames import documents, stored


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.keep_sound_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: those that share 80 percent of their 5-word runs."""
    return jaccard_join.keep_one_per_component(docs, shingle=5, similarity=80)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.drop_leaking_documents(docs, items)


def secret_masks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the text; every document stays."""
    return secrets.mask_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("secret scans", secret_masks),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
