"""Caller-supplied dictionaries: topics, regions and the sentiment lexicon.

Dictionaries are curated by people and do not grow with the posts.  They are
read once and turned into literal expressions, so per-post matching is a pure
projection: no join, no shuffle, and the same plan for batch and streams,
whatever the size of a dictionary.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.lookup import LiteralLookup, literal_array

# Lexicon kinds and their codes in the lookup table.
KIND_CODES = {"word": 0, "booster": 1, "dampener": 2, "negator": 3}


@dataclass(frozen=True)
class Topic:
    topic: str
    priority: int
    tie_rank: int
    leader_code: int
    field: str


class Topics:
    """Topic list plus the terms that select each topic.

    Classification picks the matching term whose topic has the smallest
    priority; leader ties go to the smallest ``tie_rank``.  Terms of a topic
    that is not listed select no topic, but the keyword and track filters use them.
    """

    def __init__(self, spark: SparkSession, topics: list[Topic], terms: list[tuple[str, str]], no_leader_code: int = 3):
        self.spark = spark
        self.topics = sorted(topics, key=lambda t: t.priority)
        self.no_leader_code = no_leader_code
        by_name = {t.topic: t for t in self.topics}
        self.terms = [term for term, _ in terms]
        best: dict[str, Topic] = {}
        phrases: dict[tuple[str, ...], Topic] = {}
        for term, topic in terms:
            t = by_name.get(topic)
            if t is None:
                continue
            if " " in term:
                words = tuple(w for w in term.split(" ") if w)
                if words and (words not in phrases or t.priority < phrases[words].priority):
                    phrases[words] = t
            elif term and (term not in best or t.priority < best[term].priority):
                best[term] = t
        self.word_terms = best
        self.phrase_terms = phrases
        self._word_lookup = LiteralLookup(
            spark,
            [(term, {"p": t.priority, "t": t.topic}) for term, t in sorted(best.items())],
            "struct<p:int,t:string>",
        )

        self._phrase_lookup = LiteralLookup(
            spark,
            [(" ".join(words), {"p": t.priority, "t": t.topic}) for words, t in sorted(phrases.items())],
            "struct<p:int,t:string>",
        )
        lengths: dict[str, set[int]] = {}
        for words in phrases:
            lengths.setdefault(words[0], set()).add(len(words))
        self._phrase_lengths = LiteralLookup(spark, [(word, sorted(ns)) for word, ns in sorted(lengths.items())], "array<int>")

    @property
    def names(self) -> list[str]:
        return [t.topic for t in self.topics]

    @property
    def fields(self) -> list[str]:
        return [t.field for t in self.topics]

    def term_list(self) -> list[str]:
        return sorted(set(self.terms))

    def term_array(self) -> Column:
        return literal_array(self.term_list(), "string")

    def best_word_match(self, tokens: Column) -> Column:
        """struct(p, t) of the best topic among tokens equal to a single-word term."""
        return F.array_min(F.transform(tokens, lambda tok: self._word_lookup.get(tok)))

    def best_phrase_match(self, tokens: Column) -> Column:
        """struct(p, t) of the best topic among multi-word terms found as adjacent tokens."""
        if not self.phrase_terms:
            return F.lit(None).cast("struct<p:int,t:string>")

        def matches_from(tok: Column, i: Column) -> Column:
            """The phrases that start at a token; most tokens start none and build no text."""
            return F.transform(self._phrase_lengths.get(tok), lambda n: self._phrase_lookup.get(F.array_join(F.slice(tokens, i + 1, n), " ")))

        return F.array_min(F.transform(tokens, lambda tok, i: F.array_min(matches_from(tok, i))))

    def topic_matches(self, tokens: Column, corrected: bool = False) -> Column:
        """The post's topic as an array of zero or one elements.

        Exploding it keeps classified posts only, without a filter that the
        optimizer would copy below the projection computing the tokens.
        """
        return F.array_compact(F.array(self.topic_of(tokens, corrected)))

    def topic_of(self, tokens: Column, corrected: bool = False) -> Column:
        """The one topic of a post, null when nothing matches or tokens are null."""
        best = self.best_word_match(tokens)
        if corrected:
            best = F.least(best, self.best_phrase_match(tokens))
        return best.getField("t")

    def topic_frame(self) -> DataFrame:
        """The topic list as a small DataFrame, in priority order."""
        return self.spark.createDataFrame(
            [(t.topic, t.priority, t.tie_rank, t.leader_code, t.field) for t in self.topics],
            "topic string, priority int, tie_rank int, leader_code int, field string",
        )

    def topic_array(self) -> Column:
        """Literal array of topic structs, for expanding a grid without a join."""
        return F.array(*[
            F.struct(F.lit(t.topic).alias("topic"), F.lit(t.priority).alias("priority"),
                     F.lit(t.tie_rank).alias("tie_rank"), F.lit(t.leader_code).alias("leader_code"),
                     F.lit(t.field).alias("field"))
            for t in self.topics
        ])


@dataclass(frozen=True)
class Region:
    region: str
    name: str
    priority: int


class Regions:
    """Region names, the alias tokens that select them and the substring gate."""

    def __init__(self, spark: SparkSession, regions: list[Region], aliases: list[tuple[str, str]], fragments: list[str]):
        self.spark = spark
        self.regions = sorted(regions, key=lambda r: r.priority)
        by_code = {r.region: r for r in self.regions}
        best: dict[str, Region] = {}
        for alias, code in aliases:
            r = by_code.get(code)
            if r is None or not alias:
                continue
            if alias not in best or r.priority < best[alias].priority:
                best[alias] = r
        self.aliases = best
        self.fragments = [f for f in fragments if f is not None]
        self._alias_lookup = LiteralLookup(
            spark,
            [(a, {"p": r.priority, "r": r.region}) for a, r in sorted(best.items())],
            "struct<p:int,r:string>",
        )

    @property
    def codes(self) -> list[str]:
        return [r.region for r in self.regions]

    def passes_gate(self, location_norm: Column) -> Column:
        """True when the normalised location contains some fragment as a substring."""
        if not self.fragments:
            return F.lit(False)
        frags = F.array(*[F.lit(f) for f in self.fragments])
        return F.exists(frags, lambda f: F.contains(location_norm, f))

    def region_of_tokens(self, tokens: Column) -> Column:
        return F.array_min(F.transform(tokens, lambda tok: self._alias_lookup.get(tok))).getField("r")

    def region_array(self) -> Column:
        return F.array(*[
            F.struct(F.lit(r.region).alias("region"), F.lit(r.name).alias("name"), F.lit(r.priority).alias("priority"))
            for r in self.regions
        ])

    def region_frame(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(r.region, r.name, r.priority) for r in self.regions], "region string, name string, priority int"
        )


class Lexicon:
    """Sentiment lexicon: words with a valence, plus boosters, dampeners and negators.

    It is embedded as a literal lookup.
    """

    def __init__(self, spark: SparkSession, entries: list[tuple[str, float | None, str]]):
        rows = []
        for term, valence, kind in entries:
            code = KIND_CODES.get(kind)
            if code is None or term is None:
                continue
            if code == 0 and valence is None:
                continue
            rows.append((term, {"k": code, "v": float(valence) if code == 0 else None}))
        self.size = len(rows)
        self._lookup = LiteralLookup(spark, sorted(rows), "struct<k:int,v:double>")

    def entry(self, token: Column) -> Column:
        return self._lookup.get(token)


def collect_all(*tables: DataFrame) -> list[list]:
    """The rows of several dictionary tables, read concurrently."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return list(pool.map(lambda table: table.collect(), tables))


def load_topics(spark: SparkSession, topic_list: DataFrame, topic_terms: DataFrame) -> Topics:
    topic_rows, term_rows = collect_all(
        topic_list.select("topic", "priority", "tie_rank", "leader_code", "field"), topic_terms.select("term", "topic"))
    topics = [Topic(r["topic"], r["priority"], r["tie_rank"], r["leader_code"], r["field"]) for r in topic_rows]
    return Topics(spark, topics, [(r["term"], r["topic"]) for r in term_rows])


def load_regions(spark: SparkSession, region_names: DataFrame, region_aliases: DataFrame,
                 gate_fragments: DataFrame | None) -> Regions:
    jobs = [region_names.select("region", "name", "priority"), region_aliases.select("alias", "region")]
    if gate_fragments is not None:
        jobs.append(gate_fragments.select("fragment", "position"))
    region_rows, alias_rows, *rest = collect_all(*jobs)
    fragments = []
    if rest:
        fragments = [r["fragment"] for r in sorted(rest[0], key=lambda r: (r["position"], r["fragment"]))]
    regions = [Region(r["region"], r["name"], r["priority"]) for r in region_rows]
    return Regions(spark, regions, [(r["alias"], r["region"]) for r in alias_rows], fragments)


def load_lexicon(spark: SparkSession, lexicon: DataFrame) -> Lexicon:
    rows = lexicon.select("term", "valence", "kind").collect()
    return Lexicon(spark, [(r["term"], r["valence"], r["kind"]) for r in rows])
