"""Relational statements of what the queries return, in DuckDB SQL.

They restate each query independently of the Spark plans - tokens unnested
and joined to the dictionaries, window functions for the scoring rules - so
that tests can compare the two.  Table names are those of the data set.
"""

from __future__ import annotations

from pathlib import Path

SCORED_POSTS_TEMPLATE = Path(__file__).with_name("scored_posts.sql").read_text()

POST_LOG_SOURCE = "SELECT post_id, ts, text, lang, user_location, CAST(NULL AS VARCHAR) AS tag FROM post_log"

# Number spelling accepted in payloads: decimal or scientific.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted feed records: a JSON object whose text is a JSON string.
FEED_DECODED = """
    SELECT seq, received_at, value,
           coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR', false) AS accepted,
           CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS post_id,
           CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
           CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
           CASE WHEN json_type(j, '$.user.location') = 'VARCHAR' THEN json_extract_string(j, '$.user.location') END AS user_location
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_json)
"""


def scored_over(source: str) -> str:
    return SCORED_POSTS_TEMPLATE.replace("__POSTS__", source)


SCORED_POSTS_SQL = scored_over(POST_LOG_SOURCE)

FEED_POSTS_SOURCE = ("SELECT post_id, received_at AS ts, text, lang, user_location, CAST(NULL AS VARCHAR) AS tag "
                     "FROM (" + FEED_DECODED + ") WHERE accepted")

TAG_RE = r"(?s)^(.*) \[([A-Z]+)\]\z"

RELAY_SOURCE = ("SELECT line_id AS post_id, received_at AS ts, "
                "CASE WHEN regexp_matches(value, '" + TAG_RE + "') THEN regexp_extract(value, '" + TAG_RE + "', 1) ELSE value END AS text, "
                "'en' AS lang, CAST(NULL AS VARCHAR) AS user_location, "
                "CASE WHEN regexp_matches(value, '" + TAG_RE + "') THEN regexp_extract(value, '" + TAG_RE + "', 2) END AS tag "
                "FROM relay_lines")

# Full grid of totals filled with zeros and each region's leader; {cells} is a
# query of (region, topic, polarity) rows.
GRID_TEMPLATE = """
, cells AS ({cells}),
totals AS (SELECT region, topic, sum(polarity)::BIGINT AS polarity_sum, count(*)::BIGINT AS n_posts FROM cells GROUP BY ALL),
grid AS (
    SELECT rn.region, tl.topic, tl.tie_rank, tl.leader_code,
           coalesce(t.polarity_sum, 0)::BIGINT AS polarity_sum, coalesce(t.n_posts, 0)::BIGINT AS n_posts,
           coalesce(t.polarity_sum::DOUBLE / t.n_posts, 0.0) AS sentiment
    FROM region_names rn CROSS JOIN topic_list tl
    LEFT JOIN totals t ON t.region = rn.region AND t.topic = tl.topic
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY sentiment DESC, tie_rank ASC) AS rk FROM grid
),
leaders AS (
    SELECT region, CASE WHEN sentiment > 0 THEN topic END AS leader,
           CASE WHEN sentiment > 0 THEN leader_code ELSE 3 END AS leader_code
    FROM ranked WHERE rk = 1
)
"""

NATIONAL_TEMPLATE = """
, totals AS (SELECT topic, sum(polarity)::BIGINT AS polarity_sum, count(*)::BIGINT AS n_posts FROM {rows} GROUP BY topic)
SELECT tl.topic, coalesce(t.polarity_sum, 0)::BIGINT AS polarity_sum, coalesce(t.n_posts, 0)::BIGINT AS n_posts,
       coalesce(t.polarity_sum::DOUBLE / t.n_posts, 0.0) AS sentiment
FROM topic_list tl LEFT JOIN totals t ON t.topic = tl.topic
"""
