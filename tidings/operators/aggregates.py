"""Totals, means, filled grids, pivots and leaders.

Totals are one hash aggregation with a partial (map-side) stage, so the three
topic keys never concentrate rows in one task: each task pre-aggregates its
posts and only a handful of partial sums are shuffled.  Everything after the
totals works on at most regions x topics rows, a size fixed by the
dictionaries rather than the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidings.operators.dictionaries import Regions, Topics

TOTAL_COLUMNS = ("polarity_sum", "n_posts")


def polarity_totals(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of polarities and number of posts per key; neutral posts count."""
    return scored.groupBy(*keys).agg(
        F.sum("polarity").cast("bigint").alias("polarity_sum"),
        F.count(F.lit(1)).cast("bigint").alias("n_posts"),
    )


def mean_of(polarity_sum: Column, n_posts: Column) -> Column:
    """The polarity sum over the count as a double; null without posts."""
    return F.try_divide(polarity_sum.cast("double"), n_posts.cast("double"))


def with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("sentiment", mean_of(F.col("polarity_sum"), F.col("n_posts")))



def fill_topics(totals: DataFrame, topics: Topics) -> DataFrame:
    """Every listed topic with its totals and mean; 0 and 0.0 for an unseen topic."""
    grid = topics.topic_frame().select("topic", "priority")
    joined = grid.join(totals.select("topic", *TOTAL_COLUMNS), "topic", "left")
    return joined.select(
        "topic",
        F.coalesce(F.col("polarity_sum"), F.lit(0).cast("bigint")).alias("polarity_sum"),
        F.coalesce(F.col("n_posts"), F.lit(0).cast("bigint")).alias("n_posts"),
        F.coalesce(mean_of(F.col("polarity_sum"), F.col("n_posts")), F.lit(0.0)).alias("sentiment"),
        "priority",
    )


def region_topic_grid(regions: Regions, topics: Topics) -> DataFrame:
    """Every region of the dictionary paired with every topic, built by expanding a literal."""
    return regions.region_frame().select(
        "region", F.col("priority").alias("region_priority"), F.explode(topics.topic_array()).alias("t")
    ).select("region", "region_priority", F.col("t.topic").alias("topic"), F.col("t.priority").alias("priority"),
             F.col("t.tie_rank").alias("tie_rank"), F.col("t.leader_code").alias("leader_code"))


def fill_region_grid(totals: DataFrame, regions: Regions, topics: Topics) -> DataFrame:
    """All region x topic cells with totals and mean, zeros for gaps; other keys are dropped."""
    grid = region_topic_grid(regions, topics)
    joined = grid.join(totals.select("region", "topic", *TOTAL_COLUMNS), ["region", "topic"], "left")
    return joined.select(
        "region", "topic",
        F.coalesce(F.col("polarity_sum"), F.lit(0).cast("bigint")).alias("polarity_sum"),
        F.coalesce(F.col("n_posts"), F.lit(0).cast("bigint")).alias("n_posts"),
        F.coalesce(mean_of(F.col("polarity_sum"), F.col("n_posts")), F.lit(0.0)).alias("sentiment"),
        "region_priority", "priority", "tie_rank", "leader_code",
    )


def leader_choice(sentiment: Column, tie_rank: Column, topic: Column, leader_code: Column) -> Column:
    """Orderable struct: the greatest one is the leader candidate (highest mean, then smallest tie rank)."""
    return F.struct(sentiment.alias("s"), (-tie_rank).alias("r"), topic.alias("t"), leader_code.alias("c"))


def leader_columns(best: Column, no_leader_code: int = 3) -> list[Column]:
    """``leader`` and ``leader_code`` from the greatest :func:`leader_choice` of a region."""
    leads = best.getField("s") > 0
    return [
        F.when(leads, best.getField("t")).alias("leader"),
        F.when(leads, best.getField("c")).otherwise(F.lit(no_leader_code)).alias("leader_code"),
    ]


def region_leaders(grid: DataFrame, topics: Topics) -> DataFrame:
    """One row per region: the topic with the highest mean above 0, else null and the no-leader code."""
    best = grid.groupBy("region").agg(
        F.max(leader_choice(F.col("sentiment"), F.col("tie_rank"), F.col("topic"), F.col("leader_code"))).alias("best")
    )
    return best.select("region", *leader_columns(F.col("best"), topics.no_leader_code))



def pivot_by_topic(grid: DataFrame, topics: Topics, value: str = "sentiment") -> DataFrame:
    """One row per region with one column per topic, named by the topic."""
    return grid.groupBy("region").pivot("topic", topics.names).agg(F.first(value))


def composite_label(region: Column, topic: Column) -> Column:
    """Display label ``CODE_Topic``."""
    return F.concat(region, F.lit("_"), topic)


def ordered_by_label(totals: DataFrame) -> DataFrame:
    """Region and topic means numbered in ascending label order (code point order).

    The input holds one row per region and topic, a size fixed by the
    dictionaries, so numbering it in one ordered window is cheap.
    """
    labelled = totals.select(
        composite_label(F.col("region"), F.col("topic")).alias("label"),
        mean_of(F.col("polarity_sum"), F.col("n_posts")).alias("sentiment"),
    )
    return labelled.withColumn("position", F.row_number().over(Window.orderBy("label")))
