"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so neither
    a lost executor nor a second use computes the rows again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


#: Most rows of a narrow table that a join may send to every executor.
BROADCAST_ROWS = 2_000_000


def sent_if_small(keys: DataFrame) -> DataFrame:
    """A stored table of one or two numbers a row, marked for broadcast when it is small enough.

    A larger one takes part in an ordinary shuffled join.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
