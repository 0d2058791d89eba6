"""Physical plan checks: per-post work stays in the JVM and filters reach the scan."""

from tidings.plans.national import national_totals
from tidings.plans.regional import regional_totals
from tidings.sources.tables import TableSet


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_pipelines(spark, sf001):
    tables = TableSet(spark, sf001)
    for df in (national_totals(tables), regional_totals(tables)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_language_filter_is_pushed_and_columns_pruned(spark, sf001):
    tables = TableSet(spark, sf001)
    plan = plan_text(national_totals(tables))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)" in plan
    assert "ReadSchema: struct<text:string,lang:string>" in plan


def test_totals_use_partial_aggregation(spark, sf001):
    tables = TableSet(spark, sf001)
    plan = plan_text(national_totals(tables))
    assert "partial_sum" in plan and "partial_count" in plan


def test_regional_grid_scans_the_posts_once(spark, sf001):
    from tidings.plans.regional import regional_sentiment

    plan = plan_text(regional_sentiment(spark, sf001))
    assert plan.count("post_log.parquet") == 1


def test_national_grid_scans_the_posts_once(spark, sf001):
    from tidings.plans.national import national_sentiment

    plan = plan_text(national_sentiment(spark, sf001))
    assert plan.count("post_log.parquet") == 1


def test_each_feed_record_is_parsed_once(spark, sf001):
    from tidings.sources.feed import decode_feed

    assert plan_text(decode_feed(TableSet(spark, sf001).feed_json)).count("parseJson(") == 1


def test_the_latest_snapshot_explodes_chosen_payloads_only(spark, sf001):
    """Above the choice of one payload per variant (an aggregate), below it none."""
    from tidings.sources.snapshots import latest_snapshot

    tables = TableSet(spark, sf001)
    below = plan_text(latest_snapshot(tables.snapshots, tables.topics)).split("partial_max")[1:]
    assert below and not any("Generate explode(_object" in part.split("FileScan")[0] for part in below)


def test_timelines_join_ticks_with_posts_only(spark):
    from tidings.operators.timelines import cumulative_ticks, per_tick_totals

    from helpers import make_topics

    scored = spark.sql("SELECT timestamp_seconds(id * 1000000) AS ts, 'Alpha' AS topic, 1 AS polarity FROM range(3)")
    totals = cumulative_ticks(per_tick_totals(scored, make_topics(spark), 5), (5_000_000, 2_000_005_000_000), make_topics(spark), 5)
    plan = plan_text(totals)
    assert plan.index("sequence(") < plan.index("Join") and plan.index("sequence(") < plan.index("Window")
