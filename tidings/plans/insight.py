"""Reports that explain the means: redelivered posts, telling words and locations without a region."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import clean_text, normalize_location, tokenize
from tidings.operators.aggregates import fill_topics, mean_of, polarity_totals
from tidings.operators.posts import region_column, scored_posts
from tidings.operators.sentiment import Scorer, polarity, valence_scorer
from tidings.plans.sql_common import FEED_DECODED, SCORED_POSTS_SQL, scored_over
from tidings.sources.feed import decode_feed
from tidings.sources.tables import TableSet


def redelivery_dedup_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National means with each post counted once, beside those over all arrivals.

    Arrivals with the same id, time and text are one post.
    """
    tables = TableSet(spark, tables_dir)
    scored = scored_posts(tables.post_log, tables.topics, tables.lexicon, keep=("post_id", "ts", "text"))
    posts = scored.groupBy("topic", "polarity", "post_id", "ts", "text").agg(F.count(F.lit(1)).alias("arrivals"))
    totals = posts.groupBy("topic").agg(
        F.sum("polarity").alias("polarity_sum"), F.count(F.lit(1)).alias("n_posts"),
        F.sum("arrivals").alias("n_arrivals"), F.sum(F.col("polarity") * F.col("arrivals")).alias("arrival_sum"))
    zero = F.lit(0).cast("bigint")
    return tables.topics.topic_frame().select("topic").join(totals, "topic", "left").select(
        "topic", F.coalesce("polarity_sum", zero).alias("polarity_sum"), F.coalesce("n_posts", zero).alias("n_posts"),
        F.coalesce(mean_of(F.col("polarity_sum"), F.col("n_posts")), F.lit(0.0)).alias("sentiment"),
        F.coalesce("n_arrivals", zero).alias("n_arrivals"),
        F.coalesce(mean_of(F.col("arrival_sum"), F.col("n_arrivals")), F.lit(0.0)).alias("arrival_sentiment"))


def author_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National means over authors, each with one voice per topic, beside the means over posts.

    An author is the feed's screen name, whatever the case of its ASCII letters;
    posts without one are left out.  Posts are added up per author first, so a
    busy account costs no more than others afterwards.
    """
    tables = TableSet(spark, tables_dir)
    posts = decode_feed(tables.feed_json.dropDuplicates(["seq"]), more={"name": "user.screen_name"}).where("accepted AND name != ''")
    named = posts.select("text", "lang", F.translate("name", string.ascii_uppercase, string.ascii_lowercase).alias("author"))
    by_author = polarity_totals(scored_posts(named, tables.topics, tables.lexicon, keep=("author",)), ["topic", "author"])
    totals = by_author.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_authors"), F.avg(mean_of(F.col("polarity_sum"), F.col("n_posts"))).alias("author_sentiment"),
        F.sum("polarity_sum").alias("polarity_sum"), F.sum("n_posts").alias("n_posts"))
    means = totals.withColumn("sentiment", mean_of(F.col("polarity_sum"), F.col("n_posts"))).drop("polarity_sum")
    columns = ["topic", "n_authors", "n_posts", "author_sentiment", "sentiment"]
    return tables.topics.topic_frame().select("topic").join(means, "topic", "left").na.fill(0, columns[1:]).select(columns)


def hourly_shifts(scored: DataFrame, hours_before: int = 24, limit: float = 3.0) -> DataFrame:
    """Mean polarity per topic and hour beside that of the hours before, with their difference in standard errors.

    ``scored`` has ``ts``, ``topic`` and ``polarity``.  ``alert`` marks hours that
    lie further than ``limit`` from the baseline.  The baseline is added up from
    hourly totals, so no post is compared with another.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600) * 3600
    hourly = scored.groupBy("topic", hour.alias("at")).agg(
        F.sum("polarity").alias("s"), F.sum(F.col("polarity") * F.col("polarity")).alias("squares"), F.count(F.lit(1)).alias("n_posts"))
    before = Window.partitionBy("topic").orderBy("at").rangeBetween(-3600 * hours_before, -3600)
    based = hourly.select("*", F.sum("s").over(before).alias("s0"), F.sum("squares").over(before).alias("squares0"),
                          F.sum("n_posts").over(before).alias("m"))
    sentiment, baseline = mean_of(F.col("s"), F.col("n_posts")), mean_of(F.col("s0"), F.col("m"))
    # m^2 times the variance, a whole number: 0 exactly when all polarities are equal.
    spread = F.col("m") * F.col("squares0") - F.col("s0") * F.col("s0")
    error = F.sqrt(spread.cast("double")) / F.col("m") * F.sqrt(1 / F.col("n_posts") + 1 / F.col("m"))
    shifts = based.select(F.timestamp_seconds("at").alias("hour"), "topic", "n_posts", sentiment.alias("sentiment"),
                          baseline.alias("baseline"), F.when(spread > 0, (sentiment - baseline) / error).alias("z"))
    return shifts.withColumn("alert", F.coalesce(F.abs("z") > limit, F.lit(False)))


def sentiment_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which opinion on a topic broke away from the day before, among all hours with posts."""
    tables = TableSet(spark, tables_dir)
    return hourly_shifts(scored_posts(tables.post_log, tables.topics, tables.lexicon, keep=("ts",)))


def scorer_comparison(spark: SparkSession, tables_dir: str, candidate: Scorer | None = None) -> DataFrame:
    """Counted posts per topic, present polarity and the polarity that another scorer would give them.

    ``candidate`` scores a post's cleaned, lower-cased text; by default it adds
    up the valences of the words without regard to context.
    """
    tables = TableSet(spark, tables_dir)
    candidate = candidate or valence_scorer(tables.lexicon)
    scored = scored_posts(tables.post_log, tables.topics, tables.lexicon, keep=("text",))
    texts = scored.select("topic", "polarity", F.lower(clean_text("text")).alias("cleaned"))
    both = texts.withColumn("new_compound", candidate(F.col("cleaned")).cast("double"))
    return both.groupBy("topic", "polarity", polarity(F.col("new_compound")).alias("new_polarity")).agg(
        F.count(F.lit(1)).alias("n_posts"))


def topic_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and word: posts with the word, their mean polarity, and that of the topic's other posts.

    A post counts once for a word.  The topic totals have one row per listed
    topic, so joining them moves no words.
    """
    tables = TableSet(spark, tables_dir)
    scored = scored_posts(tables.post_log, tables.topics, tables.lexicon, keep=("text",))
    words = scored.select("topic", "polarity", F.explode(F.array_distinct(tokenize("text"))).alias("word"))
    totals = fill_topics(polarity_totals(scored, ["topic"]), tables.topics).select(
        "topic", F.col("polarity_sum").alias("all_sum"), F.col("n_posts").alias("all_posts"))
    return polarity_totals(words, ["topic", "word"]).join(F.broadcast(totals), "topic").select(
        "topic", "word", "n_posts", mean_of(F.col("polarity_sum"), F.col("n_posts")).alias("sentiment"),
        mean_of(F.col("all_sum") - F.col("polarity_sum"), F.col("all_posts") - F.col("n_posts")).alias("other_sentiment"))


def unresolved_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations of counted posts that resolve to no region, with the region they have without the gate."""
    tables = TableSet(spark, tables_dir)
    posts = tables.post_log.where("user_location is not null")
    counted = scored_posts(posts, tables.topics, tables.lexicon, regions=tables.regions, keep=("user_location",))
    lost = counted.where("region is null").groupBy(normalize_location("user_location").alias("location")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    return lost.select("location", region_column(F.col("location"), tables.regions, gated=False).alias("corrected_region"), "n_posts")


# Relational statements of the reports, in DuckDB SQL.
REDELIVERY_DEDUP_SENTIMENT_SQL = SCORED_POSTS_SQL + """
, arrivals AS (SELECT e.topic, e.polarity, b.post_id, b.ts, b.text FROM enriched e JOIN base b ON e.rid = b.rid),
posts AS (SELECT DISTINCT * FROM arrivals),
once AS (SELECT topic, sum(polarity) AS s, count(*) AS n FROM posts GROUP BY topic),
every AS (SELECT topic, sum(polarity) AS s, count(*) AS n FROM arrivals GROUP BY topic)
SELECT t.topic, coalesce(o.s, 0)::BIGINT, coalesce(o.n, 0)::BIGINT, coalesce(o.s::DOUBLE / o.n, 0.0),
       coalesce(e.n, 0)::BIGINT, coalesce(e.s::DOUBLE / e.n, 0.0)
FROM topic_list t LEFT JOIN once o ON t.topic = o.topic LEFT JOIN every e ON t.topic = e.topic
"""

TOPIC_WORDS_SQL = SCORED_POSTS_SQL + """
, words AS (SELECT DISTINCT e.rid, e.topic, e.polarity, t.tok FROM enriched e JOIN tokens t ON e.rid = t.rid),
totals AS (SELECT topic, sum(polarity) AS s, count(*) AS n FROM enriched GROUP BY topic)
SELECT w.topic, w.tok AS word, count(*)::BIGINT AS n_posts, avg(w.polarity) AS sentiment,
       (any_value(t.s) - sum(w.polarity))::DOUBLE / nullif(any_value(t.n) - count(*), 0) AS other_sentiment
FROM words w JOIN totals t ON w.topic = t.topic GROUP BY w.topic, w.tok
"""

UNRESOLVED_LOCATIONS_SQL = SCORED_POSTS_SQL + """
SELECT b.location_norm AS location, any_value(u.region) AS corrected_region, count(*)::BIGINT AS n_posts
FROM enriched e JOIN base b ON e.rid = b.rid LEFT JOIN post_region_ungated u ON e.rid = u.rid
WHERE b.user_location IS NOT NULL AND e.region IS NULL
GROUP BY b.location_norm
"""

SCORER_COMPARISON_SQL = SCORED_POSTS_SQL + """
, plain_sums AS (SELECT e.rid, coalesce(sum(l.valence), 0.0) AS s
           FROM (SELECT rid, unnest(string_split(lower(clean), ' ')) AS tok FROM base) e
           LEFT JOIN lexicon l ON l.term = e.tok AND l.kind = 'word' GROUP BY e.rid),
plain AS (SELECT rid, round(s / sqrt(s * s + 15), 4) AS compound FROM plain_sums)
SELECT e.topic, e.polarity, CASE WHEN p.compound > 0.2 THEN 1 WHEN p.compound < -0.1 THEN -1 ELSE 0 END AS new_polarity,
       count(*)::BIGINT AS n_posts
FROM enriched e JOIN plain p ON p.rid = e.rid GROUP BY ALL
"""

_AUTHORED = f"""SELECT seq AS post_id, received_at AS ts, text, lang, CAST(NULL AS VARCHAR) AS user_location,
    CASE WHEN json_valid(value) AND json_type(value, '$.user.screen_name') = 'VARCHAR'
         THEN translate(json_extract_string(value, '$.user.screen_name'), '{string.ascii_uppercase}', '{string.ascii_lowercase}') END AS tag
    FROM (SELECT DISTINCT * FROM ({FEED_DECODED})) WHERE accepted"""

AUTHOR_SENTIMENT_SQL = scored_over(_AUTHORED) + """
, authors AS (SELECT topic, tag, count(*) AS n, sum(polarity) AS s, avg(polarity) AS mean FROM enriched WHERE tag <> '' GROUP BY ALL),
means AS (SELECT topic, count(*) AS n_authors, sum(n) AS n_posts, avg(mean) AS author_sentiment, sum(s) / sum(n) AS sentiment
          FROM authors GROUP BY topic)
SELECT tl.topic, coalesce(n_authors, 0)::BIGINT AS n_authors, coalesce(n_posts, 0)::BIGINT AS n_posts,
       coalesce(author_sentiment, 0.0) AS author_sentiment, coalesce(sentiment, 0.0)::DOUBLE AS sentiment
FROM topic_list tl LEFT JOIN means m ON m.topic = tl.topic
"""

SENTIMENT_SHIFTS_SQL = SCORED_POSTS_SQL + """
, hours AS (SELECT date_trunc('hour', ts) AS hour, topic, count(*)::BIGINT AS n_posts, avg(polarity) AS sentiment FROM enriched GROUP BY ALL),
based AS (SELECT h.hour, h.topic, h.n_posts, h.sentiment, avg(p.polarity) AS baseline, count(p.polarity) AS m, stddev_pop(p.polarity) AS sd
          FROM hours h LEFT JOIN enriched p ON p.topic = h.topic AND p.ts >= h.hour - INTERVAL 24 HOUR AND p.ts < h.hour GROUP BY ALL),
shifts AS (SELECT hour, topic, n_posts, sentiment, baseline,
                  CASE WHEN m > 0 AND sd > 0 THEN (sentiment - baseline) / (sd * sqrt(1.0 / n_posts + 1.0 / m)) END AS z FROM based)
SELECT *, coalesce(abs(z) > 3, false) AS alert FROM shifts
"""
