import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidings.functions.numbers import read_number, shortest_decimal
from tidings.functions.text import clean_text, location_tokens, normalize_location, time_label, tokenize

WHITESPACE_29 = [chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                   0x2028, 0x2029, 0x202F, 0x205F, 0x3000]]


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw, expected", [
    ("Osterholt's plan", "Osterholts plan"),
    ("@handle is GREAT!!!", "handle is GREAT"),
    ("Vénlo", "Vnlo"),
    ("see https://t.co/Ab1 now", "see httpstcoAb now"),
    ("[video] Osterholt", "[video Osterholt"),
    ("a\n\xa0b", "a b"),
    ("2019 !!!", " "),
    ("  lead and trail  ", " lead and trail "),
    ("#debate#meadow", "#debate#meadow"),
    ("", ""),
    (None, None),
])
def test_clean_text_cases(spark, raw, expected):
    assert one(spark, clean_text, raw) == expected


def test_all_29_whitespace_characters_collapse(spark):
    text = "a" + "".join(WHITESPACE_29) + "b"
    assert len(WHITESPACE_29) == 29
    assert one(spark, clean_text, text) == "a b"
    # Characters outside the 29 are deleted rather than treated as spaces.
    assert one(spark, clean_text, "a" + chr(0x200B) + "b") == "ab"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ#[]'@\u00e9 1\t\n\xa0\u3000!x")), max_size=30),
                min_size=1, max_size=200))
def test_cleaning_is_idempotent_and_never_grows(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    out = df.select("v", clean_text(F.col("v")).alias("once")).select(
        "v", "once", clean_text(F.col("once")).alias("twice")).collect()
    for r in out:
        assert r["twice"] == r["once"]
        assert len(r["once"]) <= len(r["v"])


@pytest.mark.parametrize("raw, expected", [
    ("Port Calder, Atherland", "port calder atherland"),
    ("Calder,AT", "calderat"),
    ("Moïra, #Morrow 9", "mora morrow "),
    ("", ""),
    (None, None),
])
def test_normalize_location(spark, raw, expected):
    assert one(spark, normalize_location, raw) == expected


def test_tokens(spark):
    assert one(spark, tokenize, " #GNP, is  NOT good ") == ["#gnp", "is", "not", "good"]
    assert one(spark, tokenize, "2019 !!!") == []
    assert one(spark, tokenize, None) is None
    assert one(spark, location_tokens, "Living at Sea") == ["living", "at", "sea"]


def test_time_label(spark):
    import datetime as dt

    rows = [(dt.datetime(2026, 9, 7, 9, 5, 7, 900000, tzinfo=dt.timezone.utc),),
            (dt.datetime(2026, 9, 7, 0, 0, 0, tzinfo=dt.timezone.utc),),
            (dt.datetime(2026, 9, 7, 23, 59, 59, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp").select(time_label(F.col("ts")).alias("l"))
    assert [r["l"] for r in df.collect()] == ["9:5:7", "0:0:0", "23:59:59"]


SPECIAL = [0.0, 0.5, -1.0, 1.0, 0.0005, 0.0001, 9.99e-05, 1e-05, 3.5e-05, 123.0, 1e15, 9999999999999998.0,
           1e16, 1.5e16, -0.3333333333333333, 2e-3, 0.1 + 0.2]


def test_shortest_decimal_matches_python_spelling(spark):
    values = SPECIAL + [p / q for q in range(1, 400, 7) for p in range(-q, q + 1, max(1, q // 9))]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", shortest_decimal(F.col("x")).alias("s")).collect()
    for row in got:
        assert row["s"] == repr(row["x"]), row
        assert float(row["s"]) == row["x"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-50000, 50000), st.integers(1, 60000)), min_size=1, max_size=300))
def test_shortest_decimal_of_means(spark, pairs):
    df = spark.createDataFrame([(p / q,) for p, q in pairs], "x double")
    for r in df.select("x", shortest_decimal(F.col("x")).alias("s")).collect():
        assert r["s"] == repr(r["x"])


@pytest.mark.parametrize("text, expected", [
    ("0.25", 0.25), ("-0.071", -0.071), ("6.2E-02", 0.062), ("1", 1.0), ("+.5", 0.5), ("3.", 3.0),
    ("", None), ("abc", None), ("NaN", None), ("1e", None), (" 1", None), (None, None),
])
def test_read_number(spark, text, expected):
    got = one(spark, read_number, text)
    assert (got is None and expected is None) or math.isclose(got, expected)
