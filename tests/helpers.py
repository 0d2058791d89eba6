"""Shared helpers for the tests: small dictionaries and row comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from tidings.operators.dictionaries import Lexicon, Region, Regions, Topic, Topics

# A made-up lexicon for the tests (values are invented, not from any published lexicon).
TEST_LEXICON = [
    ("good", 2.0, "word"), ("great", 3.0, "word"), ("okay", 0.7, "word"), ("meh", -0.5, "word"),
    ("bad", -2.0, "word"), ("terrible", -3.0, "word"), ("best", 3.0, "word"), ("zero", 0.0, "word"),
    ("very", None, "booster"), ("really", None, "booster"), ("slightly", None, "dampener"),
    ("not", None, "negator"), ("no", None, "negator"), ("never", None, "negator"), ("isnt", None, "negator"),
]

# Made-up parties and places for the tests.
TEST_TOPICS = [Topic("Alpha", 1, 2, 0, "alpha"), Topic("Beta", 2, 1, 1, "beta"), Topic("Gamma", 3, 3, 2, "gamma")]
TEST_TERMS = [("alpha", "Alpha"), ("#alpha", "Alpha"), ("#shared", "Alpha"), ("alpha party", "Alpha"),
              ("beta", "Beta"), ("#beta", "Beta"), ("#shared", "Beta"), ("big beta", "Beta"),
              ("gamma", "Gamma"), ("gamma league of all", "Gamma"), ("blue wave", "Gamma"), ("red  tide", "Alpha")]
TEST_REGIONS = [Region("NO", "Northland", 1), Region("SO", "Southmark", 2), Region("EA", "East Vale", 3)]
TEST_ALIASES = [("northland", "NO"), ("no", "NO"), ("southmark", "SO"), ("so", "SO"), ("east", "EA"), ("vale", "EA")]
TEST_FRAGMENTS = ["northland", "no", "southmark", "so", "east vale", "ea"]


def make_topics(spark) -> Topics:
    return Topics(spark, TEST_TOPICS, TEST_TERMS)


def make_regions(spark) -> Regions:
    return Regions(spark, TEST_REGIONS, TEST_ALIASES, TEST_FRAGMENTS)


def make_lexicon(spark) -> Lexicon:
    return Lexicon(spark, TEST_LEXICON)


def brute_compound(tokens, entries=TEST_LEXICON):
    """Straightforward per-token evaluation of the scoring rules."""
    lex = {t: (k, v) for t, v, k in entries}
    kind = lambda j: lex.get(tokens[j], (None, None))[0] if 0 <= j < len(tokens) else None
    contrast = tokens.index("but") if "but" in tokens else None
    s = 0.0
    for i, tok in enumerate(tokens):
        k, v = lex.get(tok, (None, None))
        if k != "word":
            s += 0.0
            continue
        boost = 0.0
        for d, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if kind(i - d) == "booster":
                boost += 0.293 * scale
            elif kind(i - d) == "dampener":
                boost += -0.293 * scale
            else:
                boost += 0.0
        sign = (v > 0) - (v < 0)
        value = v + sign * boost
        for d in (1, 2, 3):
            value *= -0.74 if kind(i - d) == "negator" else 1.0
        if contrast is None or i == contrast:
            value *= 1.0
        elif i < contrast:
            value *= 0.5
        else:
            value *= 1.5
        s += value
    return s / math.sqrt(s * s + 15)


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows):
    return Counter(tuple(normalize(v) for v in row) for row in rows)
