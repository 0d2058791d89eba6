import datetime as dt
import json

from pyspark.sql import functions as F

from tidings.operators.aggregates import fill_region_grid
from tidings.plans.regional import regional_payload_frame
from tidings.sources.snapshots import decode_payload, latest_snapshot, national_dashboard, regional_dashboard

from helpers import make_regions, make_topics

T0 = dt.datetime(2026, 9, 7, tzinfo=dt.timezone.utc)


def snapshots(spark, rows):
    return spark.createDataFrame([(b, T0 + dt.timedelta(minutes=m), v, p) for b, m, v, p in rows],
                                 "batch_id bigint, published_at timestamp, variant string, payload string")


REGIONAL = json.dumps({"NO": {"Alpha": "0.5", "Beta": "6.2E-02", "Gamma": "1"}, "SO": {"Alpha": "x"},
                       "junk": "notanobject", "ZZ": {"Beta": 0.25}})


def test_decode_payload(spark):
    df = snapshots(spark, [(0, 0, "national", "alpha=0.25&beta=-1&gamma=&other=3&beta2"),
                           (2, 1, "national", ""),
                           (6, 1, "national", "alpha=1\n"),
                           (1, 2, "regional", REGIONAL),
                           (3, 3, "regional", '{"NO": {"Alpha": "0.5"'),
                           (5, 4, "regional", "[]")])
    rows = sorted((r["batch_id"], r["region"] or "", r["topic"], r["sentiment"])
                  for r in decode_payload(df, make_topics(spark)).collect())
    assert rows == [(0, "", "Alpha", 0.25), (0, "", "Beta", -1.0), (0, "", "Gamma", None),
                    (1, "NO", "Alpha", 0.5), (1, "NO", "Beta", 0.062), (1, "NO", "Gamma", 1.0),
                    (1, "SO", "Alpha", None), (1, "ZZ", "Beta", 0.25), (6, "", "Alpha", None)]


def test_latest_snapshot_last_write_wins(spark):
    df = snapshots(spark, [(4, 0, "national", "alpha=0.1&beta=0.2&gamma=0.3"),
                           (4, 5, "national", "alpha=0.4&beta=0.5&gamma=0.6"),
                           (4, 5, "national", "alpha=0.4&beta=0.5&gamma=0.6"),
                           (6, 9, "national", ""),
                           (2, 99, "national", "alpha=9"),
                           (3, 1, "regional", json.dumps({"NO": {"Alpha": "0.5"}})),
                           (5, 1, "regional", '{"NO": {}, "SO": 1}'),
                           (8, 9, "national", "alphabet=1&other=2"),
                           (7, 2, "regional", "{}")])
    rows = sorted((r["variant"], r["batch_id"], r["topic"], r["sentiment"])
                  for r in latest_snapshot(df, make_topics(spark)).collect())
    assert rows == [("national", 4, "Alpha", 0.4), ("national", 4, "Beta", 0.5), ("national", 4, "Gamma", 0.6),
                    ("regional", 3, "Alpha", 0.5)]


def test_national_dashboard_requires_every_field(spark):
    df = snapshots(spark, [(2, 0, "national", "alpha=0.1&beta=0.2&gamma=0.3"),
                           (8, 1, "national", "alpha=0.1&beta=&gamma=0.3"),
                           (6, 2, "national", "alpha=1&beta=-1&gamma=6.2E-02"),
                           (9, 3, "regional", "{}")])
    rows = sorted(tuple(r) for r in national_dashboard(df, make_topics(spark)).collect())
    assert rows == [("Alpha", 1.0, 6), ("Beta", -1.0, 6), ("Gamma", 0.062, 6)]


def test_regional_dashboard_leaders(spark):
    payload = json.dumps({"NO": {"Alpha": "0.5", "Beta": "0.5", "Gamma": "0.5"},
                          "SO": {"Alpha": "-0.2", "Beta": "0.0", "Gamma": "-0.1"},
                          "EA": {"Alpha": "0.1", "Beta": "bad", "Gamma": "0.3"}, "junk": {"Alpha": "1"}})
    df = snapshots(spark, [(1, 0, "regional", payload), (3, 1, "regional", "{}"), (5, 2, "regional", "{oops")])
    rows = {r["region"]: (r["name"], r["leader"], r["leader_code"])
            for r in regional_dashboard(df, make_topics(spark), make_regions(spark)).collect()}
    # Ties go to the smallest tie rank: Beta (1), then Alpha (2), then Gamma (3).
    assert rows == {"NO": ("Northland", "Beta", 1), "SO": ("Southmark", None, 3), "EA": ("East Vale", "Gamma", 2)}


def test_regional_payload_round_trips(spark):
    topics, regions = make_topics(spark), make_regions(spark)
    totals = spark.createDataFrame([("NO", "Alpha", 1, 3), ("SO", "Beta", -1, 20000), ("ZZ", "Gamma", 1, 1)],
                                   "region string, topic string, polarity_sum bigint, n_posts bigint")
    grid = fill_region_grid(totals, regions, topics)
    payload = regional_payload_frame(grid).select(F.to_json("payload").alias("j")).first()["j"]
    decoded = json.loads(payload)
    assert sorted(decoded) == ["EA", "NO", "SO"]
    assert all(sorted(v) == ["Alpha", "Beta", "Gamma"] for v in decoded.values())
    assert float(decoded["NO"]["Alpha"]) == 1 / 3
    assert decoded["SO"]["Beta"] == "-5e-05" and decoded["EA"]["Gamma"] == "0.0"
    back = snapshots(spark, [(1, 0, "regional", payload)])
    values = {(r["region"], r["topic"]): r["sentiment"] for r in decode_payload(back, topics).collect()}
    cells = {(r["region"], r["topic"]): r["sentiment"] for r in grid.collect()}
    assert values == cells
