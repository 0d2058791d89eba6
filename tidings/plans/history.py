"""Totals by calendar day, kept as posts arrive, and a check of the means that were published."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.aggregates import mean_of, polarity_totals
from tidings.operators.posts import scored_posts
from tidings.operators.timelines import running_totals
from tidings.plans.dashboard import DECODE_PAYLOAD_SQL
from tidings.plans.quality import utc_day
from tidings.plans.sql_common import SCORED_POSTS_SQL, scored_over
from tidings.session import run_folder
from tidings.sources.snapshots import decode_payload
from tidings.sources.tables import POST_LOG_SCHEMA, TableSet

#: Arrival days that a backfill loads side by side.
LOADS_AT_ONCE = 4
DAILY_SCHEMA = "day date, region string, topic string, polarity_sum bigint, n_posts bigint, arrival_day date"


def store_by_arrival_day(posts: DataFrame, path: str) -> DataFrame:
    """``posts`` in one folder for each UTC day of arrival, read back with the column ``arrival_day``."""
    dated = posts.repartitionByRange("received_at").withColumn("arrival_day", utc_day(F.col("received_at")))
    dated.write.partitionBy("arrival_day").parquet(path)
    return posts.sparkSession.read.schema(f"{POST_LOG_SCHEMA}, arrival_day date").parquet(path)


def load_arrival_day(tables: TableSet, arrival_day: dt.date | None, path: str, by_day: DataFrame | None = None) -> None:
    """Add the posts received on one UTC day to the daily totals below ``path``.

    The table keeps what each arrival day contributes to the days its posts
    were written on, in a partition of its own.  Loading a day again replaces
    its partition, so totals do not change, and days may be loaded in any order.
    Without a day, posts of unknown arrival are loaded.  With ``by_day``, posts
    as :func:`store_by_arrival_day` keeps them, only the day's own folder is read.
    """
    received = F.col("received_at")
    if by_day is not None:
        posts = by_day.where(F.col("arrival_day").isNull() if arrival_day is None else F.col("arrival_day") == F.lit(arrival_day))
    elif arrival_day is None:
        posts = tables.post_log.where(received.isNull())
    else:
        start = (arrival_day - dt.date(1970, 1, 1)).days * 86400
        posts = tables.post_log.where((received >= F.timestamp_seconds(F.lit(start))) & (received < F.timestamp_seconds(F.lit(start + 86400))))
    scored = scored_posts(posts, tables.topics, tables.lexicon, regions=tables.regions, keep=("ts",))
    totals = polarity_totals(scored.withColumn("day", utc_day(F.col("ts"))), ["day", "region", "topic"])
    (totals.withColumn("arrival_day", F.lit(arrival_day).cast("date")).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(path))


def daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """Totals and mean per day, region and topic over all loaded arrival days."""
    loaded = spark.read.schema(DAILY_SCHEMA).parquet(path)
    totals = loaded.groupBy("day", "region", "topic").agg(F.sum("polarity_sum").alias("polarity_sum"), F.sum("n_posts").alias("n_posts"))
    return totals.withColumn("sentiment", mean_of(F.col("polarity_sum"), F.col("n_posts")))


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per region and topic after loading every arrival day of the post log."""
    tables = TableSet(spark, tables_dir)
    folder = run_folder(spark, "daily_sentiment")
    path = f"{folder}/totals"
    by_day = store_by_arrival_day(tables.post_log, f"{folder}/posts")
    days = [row["arrival_day"] for row in by_day.select("arrival_day").distinct().collect()] or [None]
    with ThreadPoolExecutor(max_workers=LOADS_AT_ONCE) as pool:
        # Each load writes a partition of its own, so several can run side by side.
        list(pool.map(lambda day: load_arrival_day(tables, day, path, by_day), days))
    return daily_totals(spark, path)


#: Seconds of arrivals that one task sums up in time order.
AUDIT_BLOCK_SECONDS = 60


def audited_snapshots(published: DataFrame, scored: DataFrame) -> DataFrame:
    """Every published mean beside the one that the posts received before it give.

    ``published`` has decoded payload rows, ``scored`` located and other
    classified posts with ``received_at``.  Both are laid on one time line per
    topic, for all posts and for each region, and summed up along it; a payload
    comes before the posts received at the same moment.  The time line is
    written once, so posts are scored and payloads decoded a single time.
    """
    carried = ["batch_id", "published_at", "region", "published"]
    place = lambda region: F.when(region.isNull(), "all").otherwise(F.concat(F.lit("in "), region))
    moment = lambda ts, after: F.unix_micros(ts) * 2 + F.lit(after)
    region = F.col("region")
    posts = scored.where("received_at is not null").select(
        F.explode(F.array_compact(F.array(F.lit("all"), F.when(region.isNotNull(), place(region))))).alias("place"), "topic",
        moment(F.col("received_at"), 1).alias("at"), F.col("polarity").cast("bigint").alias("polarity_sum"))
    posts = posts.groupBy("place", "topic", "at").agg(F.sum("polarity_sum").alias("polarity_sum"), F.count(F.lit(1)).alias("n_posts"))
    zero = F.lit(0).cast("bigint")
    rows = published.select(place(region).alias("place"), "topic", moment(F.col("published_at"), 0).alias("at"), zero.alias("polarity_sum"),
                            zero.alias("n_posts"), "batch_id", "published_at", "region", F.col("sentiment").alias("published"),
                            F.lit(True).alias("is_payload"))
    path = run_folder(scored.sparkSession, "snapshot_audit")
    posts.unionByName(rows, allowMissingColumns=True).write.parquet(path)
    line = scored.sparkSession.read.parquet(path)
    summed = running_totals(line, ["place", "topic"], "at", ["polarity_sum", "n_posts"], AUDIT_BLOCK_SECONDS, 2_000_000,
                            carry=[*carried, "is_payload"]).where("is_payload")
    # A payload without a time has no posts before it.
    return summed.select("batch_id", "published_at", "region", "topic", "published",
                         F.coalesce(mean_of(F.col("polarity_sum"), F.col("n_posts")), F.lit(0.0)).alias("recomputed"),
                         F.coalesce("n_posts", zero).alias("n_posts"))


def snapshot_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mean in the stored snapshots beside the mean of the posts received before its publication."""
    tables = TableSet(spark, tables_dir)
    scored = scored_posts(tables.post_log, tables.topics, tables.lexicon, regions=tables.regions, keep=("received_at",))
    return audited_snapshots(decode_payload(tables.snapshots, tables.topics), scored)


# Relational statements of the reports, in DuckDB SQL.
DAILY_SENTIMENT_SQL = SCORED_POSTS_SQL + """
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, region, topic, sum(polarity)::BIGINT AS polarity_sum,
       count(*)::BIGINT AS n_posts, sum(polarity)::DOUBLE / count(*) AS sentiment
FROM enriched GROUP BY ALL
"""

SNAPSHOT_AUDIT_SQL = scored_over(
    "SELECT post_id, received_at AS ts, text, lang, user_location, CAST(NULL AS VARCHAR) AS tag FROM post_log") + f"""
, decoded AS ({DECODE_PAYLOAD_SQL}),
numbered AS (SELECT row_number() OVER () AS id, * FROM decoded)
SELECT any_value(d.batch_id), any_value(d.published_at), any_value(d.region), any_value(d.topic), any_value(d.sentiment),
       coalesce(sum(e.polarity)::DOUBLE / nullif(count(e.rid), 0), 0.0), count(e.rid)::BIGINT
FROM numbered d LEFT JOIN enriched e ON e.topic = d.topic AND e.ts < d.published_at AND (d.region IS NULL OR e.region = d.region)
GROUP BY d.id
"""
