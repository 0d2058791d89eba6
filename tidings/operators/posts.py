"""Per-post operators: filters, topic and region assignment, scoring.

All of them are projections or filters over columns, so Catalyst keeps them in
the scan's stage, pushes the language filter into the Parquet reader and
prunes unused columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.lookup import LiteralLookup
from tidings.functions.text import (TRACK_WORD, clean_text, location_tokens, normalize_location, split_tokens, tokenize,
                                    track_words)
from tidings.operators.dictionaries import Lexicon, Regions, Topics
from tidings.operators.sentiment import (DEFAULT_RULES, NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD, Scorer, ScoringRules,
                                         polarity, with_compound)

DEFAULT_LANGUAGES = ("en",)


def language_filter(df: DataFrame, languages: Sequence[str] = DEFAULT_LANGUAGES, lang_col: str = "lang") -> DataFrame:
    """Rows whose language code equals one of ``languages`` exactly (case-sensitive)."""
    return df.filter(F.col(lang_col).isin(list(languages)))


def keyword_filter(df: DataFrame, topics: Topics, text_col: str = "text") -> DataFrame:
    """Rows with some dictionary term equal to a whole token."""
    return df.filter(F.arrays_overlap(tokenize(F.col(text_col)), topics.term_array()))


def track_index(spark: SparkSession, entries: Sequence[str]) -> LiteralLookup:
    """Tracked entries by the one of their words that fewest entries have, each with its other words."""
    wanted = {tuple(sorted(set(re.findall(TRACK_WORD, entry.lower())))) for entry in entries} - {()}
    uses = Counter(word for words in wanted for word in words)
    index: dict[str, list[list[str]]] = {}
    for words in sorted(wanted):
        rarest = min(words, key=lambda w: (uses[w], -len(w), w))
        index.setdefault(rarest, []).append([w for w in words if w != rarest])
    return LiteralLookup(spark, sorted(index.items()), "array<array<string>>")


def track_filter(df: DataFrame, entries: Sequence[str], text_col: str = "text") -> DataFrame:
    """Rows mentioning a tracked term or phrase, as a feed subscription would match them.

    Words are runs of ``#?[a-z0-9_]+`` in lower case.  A plain entry word also
    matches its hashtag; an entry matches when each of its words matches some
    word of the post, in any order.  The words of a post are extracted once,
    and each leads to the few entries indexed under it.
    """
    index = track_index(df.sparkSession, entries)

    def mentioned(words: Column) -> Column:
        complete = lambda others: F.forall(others, lambda w: F.array_contains(words, w))
        return F.exists(words, lambda word: F.coalesce(F.exists(index.get(word), complete), F.lit(False)))

    words = track_words(F.col(text_col))
    with_bare = F.transform(F.array(words), lambda ws: F.concat(ws, F.transform(ws, lambda w: F.ltrim(w, F.lit("#")))))
    return df.filter(F.col(text_col).isNotNull() & F.exists(with_bare, mentioned))


def region_column(location: Column, regions: Regions, gated: bool = True) -> Column:
    """Region code of a free-text location: first region, by priority, with an alias token.

    With ``gated`` the normalised location must first contain a gate fragment.
    """
    norm = normalize_location(location)
    region = regions.region_of_tokens(location_tokens(location))
    if gated:
        region = F.when(regions.passes_gate(norm), region)
    return F.when(location.isNotNull() & (location != ""), region)


def region_gate(df: DataFrame, regions: Regions, location_col: str = "user_location") -> DataFrame:
    """Rows whose normalised location contains a gate fragment; null and empty locations fail."""
    norm = normalize_location(F.col(location_col))
    return df.filter(norm.isNotNull() & regions.passes_gate(norm))



def scored_posts(posts: DataFrame, topics: Topics, lexicon: Lexicon, *, regions: Regions | None = None,
                 languages: Sequence[str] | None = DEFAULT_LANGUAGES, corrected: bool = False,
                 gated: bool = True, rules: ScoringRules = DEFAULT_RULES,
                 positive: float = POSITIVE_THRESHOLD, negative: float = NEGATIVE_THRESHOLD,
                 keep: Sequence[str] = ("post_id", "ts"), require_region: bool = False,
                 scorer: Scorer | None = None) -> DataFrame:
    """Classified posts with ``topic``, optional ``region``, ``compound`` and ``polarity``.

    ``scorer`` replaces the lexicon rules; it gets the cleaned, lower-cased text.

    Filters run before scoring: language, non-null text, a topic, and (with
    ``require_region``) a region.  Every remaining row counts, repeats included.
    Posts without a topic or region drop out by exploding their zero-or-one
    match list, not by a filter: a filter would be copied below the
    projection that computes the tokens, tokenizing each post twice.
    """
    df = posts
    if languages is not None:
        df = language_filter(df, languages)
    df = df.filter(F.col("text").isNotNull())
    cols = [F.col(c) for c in keep]
    if scorer is None:
        cols.append(tokenize(F.col("text")).alias("tokens"))
    else:
        cols.append(F.lower(clean_text(F.col("text"))).alias("cleaned"))
    if regions is not None:
        cols.append(region_column(F.col("user_location"), regions, gated=gated).alias("region"))
    df = df.select(*cols)
    if scorer is not None:
        df = df.withColumn("tokens", split_tokens(F.col("cleaned")))
    df = df.select("*", F.explode(topics.topic_matches(F.col("tokens"), corrected)).alias("topic"))
    if require_region:
        others = [c for c in df.columns if c != "region"]
        df = df.select(*others, F.explode(F.array_compact(F.array(F.col("region")))).alias("region"))
    if scorer is None:
        df = with_compound(df, "tokens", lexicon, rules=rules)
    else:
        df = df.withColumn("compound", scorer(F.col("cleaned")).cast("double"))
    df = df.withColumn("polarity", polarity(F.col("compound"), positive, negative))
    out = list(keep) + ["topic"] + (["region"] if regions is not None else []) + ["compound", "polarity"]
    return df.select(*out)
