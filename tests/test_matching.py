import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidings.functions.lookup import LiteralLookup
from tidings.functions.text import tokenize
from tidings.operators.posts import keyword_filter, region_column, track_filter

from tidings.operators.dictionaries import Topics

from helpers import TEST_TERMS, TEST_TOPICS, make_regions, make_topics


def topic_of(spark, text, corrected=False):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(make_topics(spark).topic_of(tokenize(F.col("text")), corrected=corrected).alias("t")).first()["t"]


@pytest.mark.parametrize("text, topic", [
    ("#ALPHA rocks", "Alpha"),
    ("gamma vs beta vs alpha", "Alpha"),       # dictionary order, not text order
    ("beta beta beta gamma", "Beta"),
    ("#shared news", "Alpha"),                 # a term listed twice gives the higher priority
    ("alpha's plan", None),                    # the apostrophe joins the word
    ("#debate#alpha", None),                   # joined hashtags are one token
    ("big beta wins", "Beta"),
    ("the alpha party", "Alpha"),
    ("gamma league of all", "Gamma"),
    ("nothing here", None),
    (None, None),
])
def test_classify_as_written(spark, text, topic):
    assert topic_of(spark, text) == topic


def test_phrases_only_when_corrected(spark):
    assert topic_of(spark, "a blue wave crowd") is None
    assert topic_of(spark, "a BLUE, wave crowd", corrected=True) == "Gamma"
    assert topic_of(spark, "wave blue", corrected=True) is None               # words must be adjacent, in order
    assert topic_of(spark, "blue wave and beta", corrected=True) == "Beta"    # priority still decides
    assert topic_of(spark, "blue wave then red tide", corrected=True) == "Alpha"
    assert topic_of(spark, "blue waves", corrected=True) is None
    assert topic_of(spark, "ALPHA", corrected=True) == "Alpha"


def region_of(spark, location, gated=True):
    df = spark.createDataFrame([(location,)], "loc string")
    return df.select(region_column(F.col("loc"), make_regions(spark), gated=gated).alias("r")).first()["r"]


@pytest.mark.parametrize("location, region", [
    ("Town, Northland", "NO"),
    ("Town, SO", "SO"),
    ("Vale of East", "EA"),
    ("Southmark and Northland", "NO"),          # priority, not position
    ("living so well", "SO"),                   # ordinary words equal to an alias count
    ("Town,SO", None),                          # becomes 'townso'
    ("Riverbend", None),                        # no gate fragment
    ("", None),
    (None, None),
])
def test_resolve_gated(spark, location, region):
    assert region_of(spark, location) == region


def test_gate_and_ungated(spark):
    # 'vale' alone is an alias but fails the gate ('east vale' is the fragment, 'ea' is not inside 'vale').
    assert region_of(spark, "Vale") is None
    assert region_of(spark, "Vale", gated=False) == "EA"


def test_keyword_filter_and_track_filter(spark):
    rows = [(1, "ALPHA is here"), (2, "#beta!"), (3, "#debate#alpha"), (4, None), (5, "big beta"),
            (6, "the gamma league of all"), (7, "league gamma of all")]
    df = spark.createDataFrame(rows, "post_id bigint, text string")
    topics = make_topics(spark)
    kept = sorted(r["post_id"] for r in keyword_filter(df.filter(F.col("text").isNotNull()), topics).collect())
    assert kept == [1, 2, 5, 6, 7]
    tracked = sorted(r["post_id"] for r in track_filter(df, topics.term_list()).collect())
    # Post 3 holds the words '#debate' and '#alpha'; the plain entry 'alpha' matches '#alpha'.
    assert tracked == [1, 2, 3, 5, 6, 7]


def test_filters_use_terms_of_unlisted_topics(spark):
    topics = Topics(spark, TEST_TOPICS, [*TEST_TERMS, ("delta", "Unlisted")])
    df = spark.createDataFrame([(1, "Delta news"), (2, "other news")], "post_id bigint, text string")
    assert [r["post_id"] for r in keyword_filter(df, topics).collect()] == [1]
    tracked = track_filter(df, topics.term_list())
    assert [r["post_id"] for r in tracked.collect()] == [1]
    assert df.select(topics.topic_of(tokenize(F.col("text"))).alias("t")).where("t is not null").count() == 0
    assert tracked._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.text(alphabet="ab#'\\[", min_size=1, max_size=6), st.integers(0, 100), max_size=60),
       st.lists(st.text(alphabet="ab#'\\[", min_size=0, max_size=6), max_size=20))
def test_literal_lookup_agrees_with_a_dict(spark, mapping, probes):
    lookup = LiteralLookup(spark, sorted(mapping.items()), "int")
    keys = probes + list(mapping)
    df = spark.createDataFrame([(k,) for k in keys] or [("",)], "k string")
    got = {r["k"]: r["v"] for r in df.select("k", lookup.get(F.col("k")).alias("v")).collect()}
    for k in keys:
        assert got[k] == mapping.get(k)

