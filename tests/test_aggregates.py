from tidings.operators.aggregates import fill_region_grid, fill_topics, ordered_by_label, region_leaders

from helpers import make_regions, make_topics


def totals(spark, rows, regional=True):
    schema = ("region string, " if regional else "") + "topic string, polarity_sum bigint, n_posts bigint"
    return spark.createDataFrame(rows, schema)


def test_fill_topics_reports_every_topic(spark):
    out = fill_topics(totals(spark, [("Beta", -1, 4)], regional=False), make_topics(spark)).collect()
    assert sorted((r["topic"], r["polarity_sum"], r["n_posts"], r["sentiment"]) for r in out) == [
        ("Alpha", 0, 0, 0.0), ("Beta", -1, 4, -0.25), ("Gamma", 0, 0, 0.0)]


def test_grid_drops_unknown_keys_and_fills_gaps(spark):
    grid = fill_region_grid(totals(spark, [("NO", "Alpha", 2, 4), ("ZZ", "Alpha", 9, 9)]),
                            make_regions(spark), make_topics(spark))
    rows = {(r["region"], r["topic"]): r["sentiment"] for r in grid.collect()}
    assert len(rows) == 9 and rows[("NO", "Alpha")] == 0.5 and rows[("EA", "Gamma")] == 0.0
    assert not any(region == "ZZ" for region, _ in rows)


def test_leader_ties_and_no_leader(spark):
    rows = [("NO", "Alpha", 1, 2), ("NO", "Beta", 1, 2), ("NO", "Gamma", 1, 2),
            ("SO", "Alpha", 1, 10), ("SO", "Beta", 0, 3), ("SO", "Gamma", 5, 10),
            ("EA", "Alpha", -1, 5), ("EA", "Beta", 0, 1)]
    grid = fill_region_grid(totals(spark, rows), make_regions(spark), make_topics(spark))
    leaders = {r["region"]: (r["leader"], r["leader_code"]) for r in region_leaders(grid, make_topics(spark)).collect()}
    assert leaders == {"NO": ("Beta", 1), "SO": ("Gamma", 2), "EA": (None, 3)}


def test_ordered_report_positions(spark):
    rows = [("SO", "beta", 1, 1), ("NO", "Alpha", 1, 2), ("NO", "Zeta", 0, 1), ("NO", "alpha", -1, 1)]
    out = ordered_by_label(totals(spark, rows)).orderBy("position").collect()
    assert [(r["label"], r["position"]) for r in out] == [
        ("NO_Alpha", 1), ("NO_Zeta", 2), ("NO_alpha", 3), ("SO_beta", 4)]
