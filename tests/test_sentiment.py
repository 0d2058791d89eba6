
from itertools import islice, product

import pytest
from pyspark.sql import functions as F

from tidings.functions.text import tokenize
from tidings.operators.dictionaries import Lexicon
from tidings.operators.sentiment import polarity, with_compound

from helpers import TEST_LEXICON, brute_compound, make_lexicon


def scores(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    df = df.select("i", tokenize(F.col("text")).alias("tokens"))
    out = with_compound(df, "tokens", make_lexicon(spark)).orderBy("i").collect()
    return [r["compound"] for r in out]


@pytest.mark.parametrize("text, compound", [
    ("is good", 0.4588),
    ("is GREAT!!!", 0.6124),
    ("is very good", 0.5095),
    ("is not good", -0.3570),
    ("is bad", -0.4588),
    ("isn't bad", 0.3570),
    ("is good but terrible", -0.6705),
    ("speaks at 7pm https://t.co/Ab1", 0.0),
    ("is okay", 0.1779),
    ("is meh", -0.1280),
    ("", 0.0),
    ("zero very zero", 0.0),
])
def test_literal_scores(spark, text, compound):
    assert scores(spark, [text])[0] == pytest.approx(compound, abs=1e-12)


def test_null_text_scores_null(spark):
    assert scores(spark, [None]) == [None]


def test_rules_by_distance(spark):
    got = scores(spark, ["very good", "very x good", "very x y good", "very x y z good",
                         "slightly good", "not x y bad", "not x y z bad", "not never bad",
                         "good but good", "but good", "good but", "good but bad but good"])
    expected = [round(brute_compound(t.split()), 4) for t in
                ["very good", "very x good", "very x y good", "very x y z good",
                 "slightly good", "not x y bad", "not x y z bad", "not never bad",
                 "good but good", "but good", "good but", "good but bad but good"]]
    assert got == pytest.approx(expected, abs=1e-4)
    # A booster four tokens away, or a negator four away, changes nothing.
    assert got[3] == scores(spark, ["good"])[0]
    assert got[6] == scores(spark, ["bad"])[0]


WORDS = [t for t, _, _ in TEST_LEXICON] + ["but", "x", "y"]


def test_scorer_equals_brute_force(spark):
    import random

    rng = random.Random(7)
    cases = [[rng.choice(WORDS) for _ in range(rng.randint(0, 25))] for _ in range(800)]
    got = scores(spark, [" ".join(c) for c in cases])
    for tokens, g in zip(cases, got):
        assert abs(g - brute_compound(tokens)) <= 0.5e-4 + 1e-12, tokens
        assert -1 < g < 1


def test_polarity_thresholds(spark):
    df = spark.createDataFrame([(0.2001,), (0.2,), (-0.1,), (-0.1001,), (None,)], "c double")
    got = [r["p"] for r in df.select(polarity(F.col("c")).alias("p")).collect()]
    assert got == [1, 0, 0, -1, None]


def test_large_lexicon_scores_alike_in_batch_and_on_a_stream(spark, tmp_path):
    # Invented words that no text holds.
    lexicon = Lexicon(spark, TEST_LEXICON + [("".join(w), 1.0, "word") for w in islice(product("qxjzkvw", repeat=6), 60_000)])
    texts = ["is very good", "not good but bad", None, "", "zero", "is very good", "x y z", "good " * 40, "qqqqqx"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    df.write.parquet(f"{tmp_path}/texts")
    scored = lambda frame, words: with_compound(frame.select("i", tokenize(F.col("text")).alias("tokens")), "tokens", words).select("i", "compound")
    batch = {r["i"]: r["compound"] for r in scored(df, lexicon).collect()}
    small = {r["i"]: r["compound"] for r in scored(df, make_lexicon(spark)).collect()}
    assert batch.pop(8) > 0 and small.pop(8) == 0 and batch == small
    stream = scored(spark.readStream.schema(df.schema).parquet(f"{tmp_path}/texts"), lexicon)
    stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/cp").trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert {r["i"]: r["compound"] for r in spark.read.parquet(f"{tmp_path}/out").where("i < 8").collect()} == batch
