"""Cumulative means at every tick of event time.

A tick is an interval ``[start, end)`` aligned to the Unix epoch and labelled
by its end, so a post counts from the first tick whose label is after it.

The work is arranged so that nothing gathers in one task:

1. posts are pre-aggregated per tick (and key) with partial aggregation;
2. running totals over the ticks that have posts are a two-level prefix sum: a
   running window inside blocks of consecutive ticks, plus the exclusive running
   total of whole blocks;
3. each total is repeated up to the tick before the next one.

So idle ticks are neither joined nor sorted; they appear in the last step only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.aggregates import leader_choice, leader_columns
from tidings.operators.dictionaries import Regions, Topics
from tidings.session import run_folder

TICKS_PER_BLOCK = 4096


def tick_micros(ts: Column, tick_seconds: int) -> Column:
    """End of the tick holding ``ts``, in epoch microseconds."""
    step = tick_seconds * 1_000_000
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(step)) + F.lit(step)


def _sum_name(topic_index: int) -> str:
    return f"_s{topic_index}"


def _count_name(topic_index: int) -> str:
    return f"_n{topic_index}"


def per_tick_totals(scored: DataFrame, topics: Topics, tick_seconds: int, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, tick) holding a polarity sum and count per topic.

    The result is written as a table in a fresh folder below the shared
    folder and read back: both the tick bounds and the running totals read it,
    the posts are scored once, and the lineage is cut there.  It has at most
    one row per tick and key, however many posts there are.
    """
    ticked = scored.withColumn("tick_us", tick_micros(F.col("ts"), tick_seconds))
    aggs = []
    for i, t in enumerate(topics.topics):
        is_topic = F.col("topic") == t.topic
        aggs.append(F.sum(F.when(is_topic, F.col("polarity")).otherwise(F.lit(0))).cast("bigint").alias(_sum_name(i)))
        aggs.append(F.sum(F.when(is_topic, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(_count_name(i)))
    path = run_folder(scored.sparkSession, "tick_totals")
    ticked.groupBy(*keys, "tick_us").agg(*aggs).write.mode("errorifexists").parquet(path)
    return scored.sparkSession.read.parquet(path)


def tick_bounds(per_tick: DataFrame) -> tuple[int, int] | None:
    """First and last tick with posts (two numbers reach the driver)."""
    row = per_tick.agg(F.min("tick_us").alias("lo"), F.max("tick_us").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def running_totals(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str],
                   block_rows: int, step: int, carry: Sequence[str] = (), following: str | None = None) -> DataFrame:
    """Running sums of ``value_cols`` over ``order_col`` within ``keys``, as a two-level prefix sum.

    Columns named in ``carry`` are passed through.  ``following`` names a column
    for the next row's ``order_col``, null in the last row.
    """
    block = F.floor(F.col(order_col) / F.lit(step * block_rows)).cast("bigint")
    blocked = df.withColumn("_block", block)
    inner = Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    running = [F.sum(c).over(inner).alias(c) for c in value_cols]
    first, before = [], Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off{c}") for c in value_cols]
    totals = [(F.col(c) + F.col(f"_off{c}")).alias(c) for c in value_cols]
    if following:
        running.append(F.lead(order_col).over(Window.partitionBy(*keys, "_block").orderBy(order_col)).alias("_next"))
        first.append(F.min(order_col).alias("_first"))
        offsets.append(F.lead("_first").over(Window.partitionBy(*keys).orderBy("_block")).alias("_next_first"))
        totals.append(F.coalesce("_next", "_next_first").alias(following))
    local = blocked.select(*keys, order_col, "_block", *carry, *running)
    block_sums = blocked.groupBy(*keys, "_block").agg(*[F.sum(c).alias(c) for c in value_cols], *first)
    joined = local.join(block_sums.select(*keys, "_block", *offsets), [*keys, "_block"], "left")
    return joined.select(*keys, order_col, *carry, *totals)


def cumulative_ticks(per_tick: DataFrame, bounds: tuple[int, int] | None, topics: Topics, tick_seconds: int,
                     regions: Sequence[str] = ()) -> DataFrame:
    """Totals so far at every tick between the bounds, for each of ``regions`` if there are any.

    Every series starts with an empty total before the first tick, so that it
    covers ticks before its own first post.
    """
    spark, step, keys = per_tick.sparkSession, tick_seconds * 1_000_000, ["region"] if regions else []
    lo, hi = bounds or (0, -step)
    value_cols = [name for i in range(len(topics.topics)) for name in (_sum_name(i), _count_name(i))]
    starts = spark.createDataFrame([(r, lo - step) for r in regions or [None]], "region string, tick_us bigint")
    starts = starts.select(*keys, "tick_us", *[F.expr("0L").alias(c) for c in value_cols])
    series = per_tick.select(*keys, "tick_us", *value_cols).unionAll(starts)
    totals = running_totals(series, keys, "tick_us", value_cols, TICKS_PER_BLOCK, step, following="_until")
    parts = max(1, min(spark.sparkContext.defaultParallelism * 4, ((hi - lo) // step + 1) // TICKS_PER_BLOCK + 1))
    ends = totals.withColumn("_from", F.greatest("tick_us", F.lit(lo))).withColumn("_to", F.coalesce("_until", F.lit(hi + step)) - step)
    repeated = ends.where("_from <= _to").repartition(parts, *keys, "tick_us")
    return repeated.select(*keys, F.explode(F.sequence("_from", "_to", F.lit(step))).alias("tick_us"), *value_cols)


def _topic_cells(topics: Topics) -> Column:
    return F.array(*[
        F.struct(F.lit(t.topic).alias("topic"),
                 F.coalesce(F.try_divide(F.col(_sum_name(i)).cast("double"), F.col(_count_name(i)).cast("double")),
                            F.lit(0.0)).alias("sentiment"))
        for i, t in enumerate(topics.topics)])


def topic_timeline(scored: DataFrame, topics: Topics, tick_seconds: int) -> DataFrame:
    """(tick, topic, sentiment): each topic's cumulative mean at every tick."""
    per_tick = per_tick_totals(scored, topics, tick_seconds)
    cumulative = cumulative_ticks(per_tick, tick_bounds(per_tick), topics, tick_seconds)
    return cumulative.select(F.timestamp_micros("tick_us").alias("tick"), F.inline(_topic_cells(topics)))


def topic_shares(posts: DataFrame, topics: Topics, tick_seconds: int) -> DataFrame:
    """(tick, topic, n_posts, share): each topic's posts so far and their share of all, at every tick."""
    per_tick = per_tick_totals(posts.withColumn("polarity", F.lit(0)), topics, tick_seconds)
    cumulative = cumulative_ticks(per_tick, tick_bounds(per_tick), topics, tick_seconds)
    counts = [F.col(_count_name(i)) for i in range(len(topics.topics))]
    total = sum(counts[1:], counts[0]).cast("double")
    cells = F.array(*[F.struct(F.lit(t.topic).alias("topic"), n.alias("n_posts"), (n / total).alias("share"))
                      for t, n in zip(topics.topics, counts)])
    return cumulative.select(F.timestamp_micros("tick_us").alias("tick"), F.inline(cells))


def region_topic_timeline(scored: DataFrame, topics: Topics, region: str, tick_seconds: int) -> DataFrame:
    """(tick, region, topic, sentiment) for one region; ticks span the posts of all regions."""
    per_tick_all = per_tick_totals(scored, topics, tick_seconds, keys=["region"])
    per_tick = per_tick_all.filter(F.col("region") == F.lit(region))
    cumulative = cumulative_ticks(per_tick, tick_bounds(per_tick_all), topics, tick_seconds, [region])
    return cumulative.select(F.timestamp_micros("tick_us").alias("tick"), "region",
                             F.inline(_topic_cells(topics)))


def leader_timeline(scored: DataFrame, topics: Topics, regions: Regions, tick_seconds: int) -> DataFrame:
    """(tick, region, leader, leader_code) from cumulative cell means at every tick."""
    per_tick = per_tick_totals(scored, topics, tick_seconds, keys=["region"])
    cumulative = cumulative_ticks(per_tick, tick_bounds(per_tick), topics, tick_seconds, regions.codes)
    choices = F.array(*[
        leader_choice(F.coalesce(F.try_divide(F.col(_sum_name(i)).cast("double"),
                                              F.col(_count_name(i)).cast("double")), F.lit(0.0)),
                      F.lit(t.tie_rank), F.lit(t.topic), F.lit(t.leader_code))
        for i, t in enumerate(topics.topics)])
    return cumulative.select(F.timestamp_micros("tick_us").alias("tick"), "region",
                             *leader_columns(F.array_max(choices), topics.no_leader_code))
