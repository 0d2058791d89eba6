"""Per-post views over the post log: cleaning, tokens, topics, regions and scores.

Each returns one row per qualifying ``post_log`` row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import clean_text as clean_column
from tidings.functions.text import normalize_location as normalize_column
from tidings.functions.text import tokenize as tokenize_column
from tidings.operators import posts as ops
from tidings.operators.sentiment import polarity as polarity_column
from tidings.operators.sentiment import with_compound
from tidings.plans.sql_common import SCORED_POSTS_SQL
from tidings.session import run_folder
from tidings.sources.tables import TableSet


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text stripped to ASCII letters, ``#``, ``[`` and single spaces."""
    return TableSet(spark, tables_dir).post_log.select("post_id", clean_column("text").alias("clean"))


def normalize_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile locations normalised for region matching."""
    return TableSet(spark, tables_dir).post_log.select(
        "post_id", normalize_column("user_location").alias("location_norm"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case tokens of each post's cleaned text."""
    return TableSet(spark, tables_dir).post_log.select("post_id", tokenize_column("text").alias("tokens"))


def language_filter(spark: SparkSession, tables_dir: str, languages=ops.DEFAULT_LANGUAGES) -> DataFrame:
    """English posts only (exact, case-sensitive language codes)."""
    posts = TableSet(spark, tables_dir).post_log
    return ops.language_filter(posts, languages).select("post_id", "ts", "text", "lang")


def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with a dictionary term equal to a whole token."""
    tables = TableSet(spark, tables_dir)
    return ops.keyword_filter(tables.post_log.filter(F.col("text").isNotNull()), tables.topics).select("post_id", "text")


def track_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning any tracked term or phrase, as the feed subscription matches them."""
    tables = TableSet(spark, tables_dir)
    return ops.track_filter(tables.post_log, tables.topics.term_list()).select("post_id", "text")


def _classify(spark: SparkSession, tables_dir: str, corrected: bool) -> DataFrame:
    tables = TableSet(spark, tables_dir)
    return tables.post_log.select(
        "post_id", tables.topics.topic_of(tokenize_column("text"), corrected=corrected).alias("topic"))


def classify_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One topic per post: the matching term whose topic comes first in priority order."""
    return _classify(spark, tables_dir, corrected=False)


def corrected_classify_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic assignment where multi-word entries match as adjacent tokens."""
    return _classify(spark, tables_dir, corrected=True)


def region_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations whose normalised form contains a gate fragment."""
    tables = TableSet(spark, tables_dir)
    return ops.region_gate(tables.post_log, tables.regions).select(
        "post_id", normalize_column("user_location").alias("location_norm"))


def _resolve(spark: SparkSession, tables_dir: str, gated: bool) -> DataFrame:
    tables = TableSet(spark, tables_dir)
    return tables.post_log.select(
        "post_id", ops.region_column(F.col("user_location"), tables.regions, gated=gated).alias("region"))


def resolve_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region of each profile location: gate first, then the first region with an alias token."""
    return _resolve(spark, tables_dir, gated=True)


def corrected_resolve_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region resolution without the substring gate."""
    return _resolve(spark, tables_dir, gated=False)


def located_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose location resolves to a region."""
    return resolve_region(spark, tables_dir).filter(F.col("region").isNotNull())


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound lexicon score of every post (null for null text)."""
    tables = TableSet(spark, tables_dir)
    df = tables.post_log.select("post_id", tokenize_column("text").alias("tokens"))
    return with_compound(df, "tokens", tables.lexicon).select("post_id", "compound")


def polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound score and its polarity bucket for every post with text."""
    tables = TableSet(spark, tables_dir)
    df = tables.post_log.filter(F.col("text").isNotNull()).select("post_id", tokenize_column("text").alias("tokens"))
    scored = with_compound(df, "tokens", tables.lexicon)
    return scored.select("post_id", "compound", polarity_column(F.col("compound")).alias("polarity"))


def enriched_posts(tables: TableSet, corrected: bool = False) -> DataFrame:
    """English classified posts with topic, region (or null), compound and polarity."""
    return ops.scored_posts(tables.post_log, tables.topics, tables.lexicon, regions=tables.regions,
                            corrected=corrected, gated=not corrected, keep=("post_id", "ts"))


def write_enriched(tables: TableSet, path: str) -> DataFrame:
    """Write the scored posts as a Parquet table at ``path`` and return the stored table.

    Reports then read the table instead of re-scoring; a fresh ``path`` per run
    keeps the write free of deletes.
    """
    enriched_posts(tables).write.mode("errorifexists").parquet(path)
    return tables.spark.read.parquet(path)


def enrich_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored per-post table, written below the shared folder and read back."""
    tables = TableSet(spark, tables_dir)
    stored = write_enriched(tables, run_folder(spark, "enriched_posts"))
    return stored.select("post_id", "ts", "topic", "region", "compound", "polarity")


# Relational statements of the per-post views, in DuckDB SQL over the data set's tables.
CLEAN_TEXT_SQL = SCORED_POSTS_SQL + "SELECT post_id, clean FROM base"

NORMALIZE_LOCATION_SQL = SCORED_POSTS_SQL + "SELECT post_id, location_norm FROM base"

TOKENIZE_SQL = SCORED_POSTS_SQL + """
SELECT b.post_id, CASE WHEN b.clean IS NULL THEN NULL ELSE coalesce(t.toks, []::VARCHAR[]) END AS tokens
FROM base b LEFT JOIN token_lists t ON b.rid = t.rid
"""

LANGUAGE_FILTER_SQL = "SELECT post_id, ts, text, lang FROM post_log WHERE lang = 'en'"

KEYWORD_FILTER_SQL = SCORED_POSTS_SQL + """
SELECT b.post_id, b.text FROM base b WHERE b.text IS NOT NULL AND b.rid IN (SELECT rid FROM word_match)
"""

CLASSIFY_TOPIC_SQL = SCORED_POSTS_SQL + "SELECT b.post_id, t.topic FROM base b LEFT JOIN post_topic t ON b.rid = t.rid"

CORRECTED_CLASSIFY_TOPIC_SQL = SCORED_POSTS_SQL + """
SELECT b.post_id, t.topic FROM base b LEFT JOIN post_topic_corrected t ON b.rid = t.rid
"""

REGION_GATE_SQL = SCORED_POSTS_SQL + """
SELECT post_id, location_norm FROM base
WHERE location_norm IS NOT NULL
  AND EXISTS (SELECT 1 FROM gate_fragments g WHERE position(g.fragment IN base.location_norm) > 0)
"""

RESOLVE_REGION_SQL = SCORED_POSTS_SQL + "SELECT b.post_id, r.region FROM base b LEFT JOIN post_region r ON b.rid = r.rid"

CORRECTED_RESOLVE_REGION_SQL = SCORED_POSTS_SQL + """
SELECT b.post_id, r.region FROM base b LEFT JOIN post_region_ungated r ON b.rid = r.rid
"""

LOCATED_FILTER_SQL = SCORED_POSTS_SQL + "SELECT b.post_id, r.region FROM base b JOIN post_region r ON b.rid = r.rid"

SCORE_SENTIMENT_SQL = SCORED_POSTS_SQL + "SELECT post_id, compound FROM scored"

POLARITY_SQL = SCORED_POSTS_SQL + "SELECT post_id, compound, polarity FROM polarized WHERE text IS NOT NULL"

ENRICH_POSTS_SQL = SCORED_POSTS_SQL + "SELECT post_id, ts, topic, region, compound, polarity FROM enriched"

TRACK_FILTER_SQL = """
WITH entries AS (
    SELECT DISTINCT regexp_extract_all(lower(term), '#?[a-z0-9_]+') AS words FROM topic_terms
),
posts AS (
    SELECT row_number() OVER () AS rid, post_id, text,
           regexp_extract_all(lower(text), '#?[a-z0-9_]+') AS words,
           list_transform(regexp_extract_all(lower(text), '#?[a-z0-9_]+'), lambda w: regexp_replace(w, '^#', '')) AS bare
    FROM post_log WHERE text IS NOT NULL
)
SELECT p.post_id, p.text FROM posts p
WHERE EXISTS (
    SELECT 1 FROM entries e
    WHERE len(e.words) > 0
      AND list_bool_and(list_transform(e.words, lambda w:
              CASE WHEN starts_with(w, '#') THEN list_contains(p.words, w) ELSE list_contains(p.bare, w) END))
)
"""
