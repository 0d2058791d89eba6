"""Every query against its relational statement in DuckDB, on the smallest data set and the odd tables."""

import os

import duckdb
import pytest

from tidings.plans import dashboard, feed, history, insight, national, posts, quality, regional, relay, replays, streams, timelines

from helpers import as_bag

PAIRS = [
    (national.topic_totals, national.TOPIC_TOTALS_SQL),
    (national.mean_sentiment, national.MEAN_SENTIMENT_SQL),
    (national.fill_topics_report, national.FILL_TOPICS_SQL),
    (national.national_sentiment, national.NATIONAL_SENTIMENT_SQL),
    (national.corrected_national_sentiment, national.CORRECTED_NATIONAL_SENTIMENT_SQL),
    (national.national_payload, national.NATIONAL_PAYLOAD_SQL),
    (regional.region_topic_totals, regional.REGION_TOPIC_TOTALS_SQL),
    (regional.regional_sentiment, regional.REGIONAL_SENTIMENT_SQL),
    (regional.corrected_regional_sentiment, regional.CORRECTED_REGIONAL_SENTIMENT_SQL),
    (regional.pivot_topics, regional.PIVOT_TOPICS_SQL),
    (regional.region_leader, regional.REGION_LEADER_SQL),
    (regional.region_map_table, regional.REGION_MAP_TABLE_SQL),
    (regional.composite_key, regional.COMPOSITE_KEY_SQL),
    (regional.ordered_report, regional.ORDERED_REPORT_SQL),
    (regional.lookup_sentiment, regional.LOOKUP_SENTIMENT_SQL),
    (posts.clean_text, posts.CLEAN_TEXT_SQL),
    (posts.normalize_location, posts.NORMALIZE_LOCATION_SQL),
    (posts.tokenize, posts.TOKENIZE_SQL),
    (posts.language_filter, posts.LANGUAGE_FILTER_SQL),
    (posts.keyword_filter, posts.KEYWORD_FILTER_SQL),
    (posts.track_filter, posts.TRACK_FILTER_SQL),
    (posts.classify_topic, posts.CLASSIFY_TOPIC_SQL),
    (posts.corrected_classify_topic, posts.CORRECTED_CLASSIFY_TOPIC_SQL),
    (posts.region_gate, posts.REGION_GATE_SQL),
    (posts.resolve_region, posts.RESOLVE_REGION_SQL),
    (posts.corrected_resolve_region, posts.CORRECTED_RESOLVE_REGION_SQL),
    (posts.located_filter, posts.LOCATED_FILTER_SQL),
    (posts.score_sentiment, posts.SCORE_SENTIMENT_SQL),
    (posts.polarity, posts.POLARITY_SQL),
    (posts.enrich_posts, posts.ENRICH_POSTS_SQL),
    (feed.parse_posts, feed.PARSE_POSTS_SQL),
    (feed.drop_malformed, feed.DROP_MALFORMED_SQL),
    (feed.feed_ingest, feed.FEED_INGEST_SQL),
    (feed.national_feed_relay, feed.NATIONAL_FEED_RELAY_SQL),
    (feed.regional_feed_relay, feed.REGIONAL_FEED_RELAY_SQL),
    (relay.encode_lines, relay.ENCODE_LINES_SQL),
    (relay.decode_region_tag, relay.DECODE_REGION_TAG_SQL),
    (relay.fill_region_grid_report, relay.FILL_REGION_GRID_SQL),
    (dashboard.decode_payload, dashboard.DECODE_PAYLOAD_SQL),
    (dashboard.latest_snapshot, dashboard.LATEST_SNAPSHOT_SQL),
    (dashboard.national_dashboard_view, dashboard.NATIONAL_DASHBOARD_VIEW_SQL),
    (dashboard.regional_dashboard_view, dashboard.REGIONAL_DASHBOARD_VIEW_SQL),
    (dashboard.time_label, dashboard.TIME_LABEL_SQL),
    (streams.regional_line_sentiment, relay.REGIONAL_LINE_SENTIMENT_SQL),
    (streams.stream_region_totals, streams.STREAM_REGION_TOTALS_SQL),
    (streams.stream_lines, streams.STREAM_LINES_SQL),
    (streams.feed_ingest_stream, streams.FEED_INGEST_STREAM_SQL),
    (streams.feed_national_sentiment, streams.FEED_NATIONAL_SENTIMENT_SQL),
    (streams.feed_regional_sentiment, streams.FEED_REGIONAL_SENTIMENT_SQL),
    (timelines.region_timeline, timelines.REGION_TIMELINE_SQL),
    (streams.stream_micro_batches, streams.STREAM_MICRO_BATCHES_SQL),
    (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (quality.repost_share, quality.REPOST_SHARE_SQL),
    (quality.region_volume, quality.REGION_VOLUME_SQL),
    (insight.redelivery_dedup_sentiment, insight.REDELIVERY_DEDUP_SENTIMENT_SQL),
    (insight.topic_words, insight.TOPIC_WORDS_SQL),
    (insight.unresolved_locations, insight.UNRESOLVED_LOCATIONS_SQL),
    (history.daily_sentiment, history.DAILY_SENTIMENT_SQL),
    (history.snapshot_audit, history.SNAPSHOT_AUDIT_SQL),
    (streams.national_line_stream, streams.NATIONAL_LINE_STREAM_SQL),
    (streams.top_hashtags, streams.TOP_HASHTAGS_SQL),
    (timelines.topic_share_timeline, timelines.TOPIC_SHARE_TIMELINE_SQL),
    (insight.author_sentiment, insight.AUTHOR_SENTIMENT_SQL),
    (insight.sentiment_shifts, insight.SENTIMENT_SHIFTS_SQL),
    (insight.scorer_comparison, insight.SCORER_COMPARISON_SQL),
    (replays.backfilled_sentiment_stream, replays.BACKFILLED_SENTIMENT_STREAM_SQL),
    (replays.replay_snapshots, replays.REPLAY_SNAPSHOTS_SQL),
    (replays.stored_state_report, replays.STORED_STATE_REPORT_SQL),
]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_its_statement(spark, data_root, folder_name, query, sql):
    folder = os.path.join(data_root, folder_name)
    got = as_bag(query(spark, folder).collect())
    want = as_bag(duck(folder).execute(sql).fetchall())
    assert got == want


def test_ordered_outputs_keep_their_order(spark, sf001):
    rows = national.sql_view(spark, sf001).collect()
    assert [r["topic"] for r in rows] == sorted(r["topic"] for r in rows)
    report = regional.ordered_report(spark, sf001).orderBy("position").collect()
    assert [r["label"] for r in report] == sorted(r["label"] for r in report)
    assert [r["position"] for r in report] == list(range(1, len(report) + 1))
