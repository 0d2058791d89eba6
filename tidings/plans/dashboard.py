"""Dashboard reads over published snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import time_label as time_label_column
from tidings.plans.sql_common import NUMBER_RE
from tidings.sources import snapshots as snap
from tidings.sources.tables import TableSet


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published payloads turned back into numbers, one row per topic or region and topic."""
    tables = TableSet(spark, tables_dir)
    return snap.decode_payload(tables.snapshots, tables.topics).select(
        "batch_id", "published_at", "variant", "region", "topic", "sentiment")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows of the newest snapshot of each variant."""
    tables = TableSet(spark, tables_dir)
    return snap.latest_snapshot(tables.snapshots, tables.topics)


def national_dashboard_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mean per topic from the newest accepted national snapshot."""
    tables = TableSet(spark, tables_dir)
    return snap.national_dashboard(tables.snapshots, tables.topics)


def regional_dashboard_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map table of each region's leader from the newest accepted regional snapshot."""
    tables = TableSet(spark, tables_dir)
    return snap.regional_dashboard(tables.snapshots, tables.topics, tables.regions)


def time_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpadded ``H:m:s`` chart label of each snapshot's publication time (UTC)."""
    snapshots = TableSet(spark, tables_dir).snapshots
    return snapshots.select("batch_id", "variant", "published_at",
                            time_label_column(F.col("published_at")).alias("label"))


# Relational statements of the dashboard reads, in DuckDB SQL.
_DECODED = """
WITH national_fields AS (
    SELECT s.batch_id, s.published_at, s.variant, s.payload, f.part
    FROM snapshots s, LATERAL (SELECT unnest(string_split(s.payload, '&')) AS part) f
    WHERE s.variant = 'national' AND s.payload <> ''
),
national AS (
    SELECT n.batch_id, n.published_at, n.variant, n.payload, CAST(NULL AS VARCHAR) AS region, tl.topic,
           CASE WHEN position('=' IN n.part) > 0 AND regexp_matches(substr(n.part, position('=' IN n.part) + 1), '__NUM__')
                THEN TRY_CAST(substr(n.part, position('=' IN n.part) + 1) AS DOUBLE) END AS sentiment
    FROM national_fields n
    JOIN topic_list tl ON tl.field = CASE WHEN position('=' IN n.part) > 0 THEN substr(n.part, 1, position('=' IN n.part) - 1) ELSE n.part END
),
regional_outer AS (
    SELECT s.batch_id, s.published_at, s.variant, s.payload, k.region
    FROM snapshots s, LATERAL (SELECT unnest(json_keys(s.payload)) AS region) k
    WHERE s.variant = 'regional' AND json_valid(s.payload) AND json_type(s.payload) = 'OBJECT'
),
regional_inner AS (
    SELECT o.*, json_extract(o.payload, '$."' || o.region || '"') AS inner_json
    FROM regional_outer o
),
regional AS (
    SELECT i.batch_id, i.published_at, i.variant, i.payload, i.region, k.topic,
           CASE json_type(i.inner_json, '$."' || k.topic || '"')
                WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(i.inner_json, '$."' || k.topic || '"'), '__NUM__')
                                         THEN TRY_CAST(json_extract_string(i.inner_json, '$."' || k.topic || '"') AS DOUBLE) END
                WHEN 'DOUBLE' THEN TRY_CAST(json_extract(i.inner_json, '$."' || k.topic || '"') AS DOUBLE)
                WHEN 'BIGINT' THEN TRY_CAST(json_extract(i.inner_json, '$."' || k.topic || '"') AS DOUBLE)
                WHEN 'UBIGINT' THEN TRY_CAST(json_extract(i.inner_json, '$."' || k.topic || '"') AS DOUBLE)
           END AS sentiment
    FROM regional_inner i, LATERAL (SELECT unnest(json_keys(i.inner_json)) AS topic) k
    WHERE json_type(i.inner_json) = 'OBJECT'
),
decoded AS (SELECT * FROM national UNION ALL SELECT * FROM regional)
""".replace("__NUM__", NUMBER_RE)

DECODE_PAYLOAD_SQL = _DECODED + "SELECT batch_id, published_at, variant, region, topic, sentiment FROM decoded"

LATEST_SNAPSHOT_SQL = _DECODED + """
, newest AS (
    SELECT variant, max(batch_id) AS batch_id FROM decoded GROUP BY variant
),
newest_time AS (
    SELECT d.variant, d.batch_id, max(d.published_at) AS published_at
    FROM decoded d JOIN newest n ON d.variant = n.variant AND d.batch_id = n.batch_id GROUP BY ALL
),
chosen AS (
    SELECT d.variant, min(d.payload) AS payload
    FROM decoded d JOIN newest_time n ON d.variant = n.variant AND d.batch_id = n.batch_id AND d.published_at = n.published_at
    GROUP BY d.variant
)
SELECT DISTINCT d.batch_id, d.variant, d.region, d.topic, d.sentiment
FROM decoded d JOIN newest_time n ON d.variant = n.variant AND d.batch_id = n.batch_id AND d.published_at = n.published_at
JOIN chosen c ON c.variant = d.variant AND c.payload = d.payload
"""

NATIONAL_DASHBOARD_VIEW_SQL = """
WITH fields AS (
    SELECT s.batch_id, s.published_at, s.payload, f.part, f.idx
    FROM snapshots s, LATERAL (SELECT unnest(string_split(s.payload, '&')) AS part,
                                      generate_subscripts(string_split(s.payload, '&'), 1) AS idx) f
    WHERE s.variant = 'national' AND s.payload <> ''
),
named AS (
    SELECT batch_id, published_at, payload, idx,
           CASE WHEN position('=' IN part) > 0 THEN substr(part, 1, position('=' IN part) - 1) ELSE part END AS name,
           CASE WHEN position('=' IN part) > 0 THEN substr(part, position('=' IN part) + 1) END AS value
    FROM fields
),
last_value AS (
    SELECT batch_id, published_at, payload, name, arg_max(value, idx) AS value FROM named GROUP BY ALL
),
per_topic AS (
    SELECT l.batch_id, l.published_at, l.payload, tl.topic,
           CASE WHEN regexp_matches(l.value, '__NUM__') THEN TRY_CAST(l.value AS DOUBLE) END AS sentiment
    FROM last_value l JOIN topic_list tl ON tl.field = l.name
),
accepted AS (
    SELECT batch_id, published_at, payload FROM per_topic
    GROUP BY ALL HAVING count(sentiment) = (SELECT count(*) FROM topic_list)
),
chosen AS (SELECT * FROM accepted ORDER BY batch_id DESC, published_at DESC, payload LIMIT 1)
SELECT p.topic, p.sentiment, p.batch_id FROM per_topic p
JOIN chosen c ON p.batch_id = c.batch_id AND p.published_at = c.published_at AND p.payload = c.payload
""".replace("__NUM__", NUMBER_RE)

REGIONAL_DASHBOARD_VIEW_SQL = """
WITH accepted AS (
    SELECT batch_id, published_at, payload FROM snapshots
    WHERE variant = 'regional' AND json_valid(payload) AND json_type(payload) = 'OBJECT' AND len(json_keys(payload)) > 0
),
chosen AS (SELECT * FROM accepted ORDER BY batch_id DESC, published_at DESC, payload LIMIT 1),
cells AS (
    SELECT rn.region, rn.name, tl.topic, tl.tie_rank, tl.leader_code,
           json_extract(c.payload, '$."' || rn.region || '"') AS inner_json
    FROM chosen c CROSS JOIN region_names rn CROSS JOIN topic_list tl
),
valued AS (
    SELECT region, name, topic, tie_rank, leader_code,
           coalesce(CASE WHEN json_type(inner_json) = 'OBJECT' THEN
               CASE json_type(inner_json, '$."' || topic || '"')
                    WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(inner_json, '$."' || topic || '"'), '__NUM__')
                                             THEN TRY_CAST(json_extract_string(inner_json, '$."' || topic || '"') AS DOUBLE) END
                    WHEN 'DOUBLE' THEN TRY_CAST(json_extract(inner_json, '$."' || topic || '"') AS DOUBLE)
                    WHEN 'BIGINT' THEN TRY_CAST(json_extract(inner_json, '$."' || topic || '"') AS DOUBLE)
                    WHEN 'UBIGINT' THEN TRY_CAST(json_extract(inner_json, '$."' || topic || '"') AS DOUBLE)
               END END, 0.0) AS sentiment
    FROM cells
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY sentiment DESC, tie_rank) AS rk FROM valued)
SELECT region, name, CASE WHEN sentiment > 0 THEN topic END AS leader,
       CASE WHEN sentiment > 0 THEN leader_code ELSE 3 END AS leader_code
FROM ranked WHERE rk = 1
""".replace("__NUM__", NUMBER_RE)

TIME_LABEL_SQL = """
SELECT batch_id, variant, published_at,
       (((epoch_us(published_at) // 1000000) % 86400) // 3600)::VARCHAR || ':' ||
       ((((epoch_us(published_at) // 1000000) % 86400) % 3600) // 60)::VARCHAR || ':' ||
       (((epoch_us(published_at) // 1000000) % 86400) % 60)::VARCHAR AS label
FROM snapshots
"""
