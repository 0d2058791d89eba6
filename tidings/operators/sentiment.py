"""Lexicon-based compound sentiment and its polarity bucket.

The scorer follows the word-level rules of VADER-style sentiment analysis:

1. a token with a lexicon valence ``v`` contributes ``v``; other tokens add 0;
2. each booster 1, 2 or 3 tokens earlier adds ``sign(v) * 0.293 * (1, 0.95, 0.9)``,
   a dampener the same with ``-0.293``;
3. each negator among the three preceding tokens multiplies by ``-0.74``;
4. when a ``but`` occurs, tokens before the first one count half and tokens
   after it count one and a half;
5. with ``s`` the sum, ``compound = s / sqrt(s^2 + 15)`` rounded to 4 places.

Everything is a higher-order expression over the token array, so scoring is a
map-side projection that never leaves the executor JVM.  Any other function from
a text column to a score can take its place (:data:`Scorer`), a pandas UDF too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import split_tokens
from tidings.operators.dictionaries import Lexicon


@dataclass(frozen=True)
class ScoringRules:
    booster_weight: float = 0.293
    distance_scale: tuple[float, float, float] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    normalization_alpha: float = 15.0
    digits: int = 4


DEFAULT_RULES = ScoringRules()

# Polarity thresholds: strictly above POSITIVE is +1, strictly below NEGATIVE is -1.
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = -0.1


#: A sentiment scorer: the compound score in (-1, 1) of a post's cleaned, lower-cased text.
Scorer = Callable[[Column], Column]


def compound_of(total: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Compound score of a sum of valences."""
    return F.round(total / F.sqrt(total * total + F.lit(rules.normalization_alpha)), rules.digits)


def _total(entries: Column, contrast_at: Column, rules: ScoringRules) -> Column:
    """Sum of the valences of a post's lexicon entries; ``contrast_at`` is 1-based, 0 without a contrast word."""
    def kind_at(i: Column) -> Column:
        return F.get(entries, i).getField("k")

    def token_value(entry: Column, i: Column) -> Column:
        v = entry.getField("v")
        boost = F.lit(0.0)
        for distance, scale in zip((1, 2, 3), rules.distance_scale):
            k = kind_at(i - distance)
            step = (F.when(k == 1, F.lit(rules.booster_weight * scale))
                    .when(k == 2, F.lit(-rules.booster_weight * scale))
                    .otherwise(F.lit(0.0)))
            boost = boost + step
        value = v + F.signum(v) * boost
        for distance in (1, 2, 3):
            value = value * F.when(kind_at(i - distance) == 3, F.lit(rules.negation_factor)).otherwise(F.lit(1.0))
        position = i + 1
        contrast = (F.when(contrast_at == 0, F.lit(1.0))
                    .when(position < contrast_at, F.lit(rules.before_contrast))
                    .when(position > contrast_at, F.lit(rules.after_contrast))
                    .otherwise(F.lit(1.0)))
        return F.when(entry.getField("k") == 0, value * contrast).otherwise(F.lit(0.0))

    return F.aggregate(F.transform(entries, token_value), F.lit(0.0), lambda acc, x: acc + x)


def with_compound(df: DataFrame, tokens_col: str, lexicon: Lexicon, out: str = "compound",
                  rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add the compound score in (-1, 1) of a token array column; 0.0 for no tokens, null for null.

    The lexicon entries and the position of the contrast word are projected
    once per post; the per-token rules then read them by index.
    """
    entries_col, contrast_col = f"_{out}_entries", f"_{out}_contrast"
    staged = df.withColumn(entries_col, F.transform(F.col(tokens_col), lambda tok: lexicon.entry(tok)))
    staged = staged.withColumn(contrast_col, F.array_position(F.col(tokens_col), rules.contrast_word))
    compound = compound_of(_total(F.col(entries_col), F.col(contrast_col), rules), rules)
    scored = staged.withColumn(out, F.when(F.col(tokens_col).isNotNull(), compound))
    return scored.drop(entries_col, contrast_col)


def lexicon_scorer(lexicon: Lexicon, rules: ScoringRules = DEFAULT_RULES) -> Scorer:
    """The rules of :func:`with_compound` as a scorer of text."""
    def score(text: Column) -> Column:
        tokens = F.array(split_tokens(text))
        read = F.transform(tokens, lambda ts: F.struct(F.transform(ts, lambda tok: lexicon.entry(tok)).alias("entries"),
                                                       F.array_position(ts, rules.contrast_word).alias("contrast")))
        totals = F.transform(read, lambda r: _total(r.getField("entries"), r.getField("contrast"), rules))
        return F.when(text.isNotNull(), F.get(F.transform(totals, lambda total: compound_of(total, rules)), F.lit(0)))

    return score


def valence_scorer(lexicon: Lexicon, rules: ScoringRules = DEFAULT_RULES) -> Scorer:
    """A scorer that ignores context: the valences of all words, added up."""
    def valence(entry: Column) -> Column:
        return F.when(entry.getField("k") == 0, entry.getField("v")).otherwise(F.lit(0.0))

    def score(text: Column) -> Column:
        values = F.transform(F.transform(split_tokens(text), lambda tok: lexicon.entry(tok)), valence)
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x, lambda total: compound_of(total, rules))

    return score


def polarity(compound: Column, positive: float = POSITIVE_THRESHOLD, negative: float = NEGATIVE_THRESHOLD) -> Column:
    """+1 above ``positive``, -1 below ``negative``, 0 otherwise (the thresholds themselves are 0)."""
    return (F.when(compound.isNull(), F.lit(None).cast("int"))
            .when(compound > positive, F.lit(1))
            .when(compound < negative, F.lit(-1))
            .otherwise(F.lit(0)))
