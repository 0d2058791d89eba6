"""Quality rules whose thresholds follow the data.

Each text gets a few counts.  A text with too few words, or mostly repeated
ones, fails outright.  The other rules compare ratios of the counts with what
is usual for the text's language and source: mergeable quantile sketches (KLL)
give the quartiles of each ratio per group, and a text is rejected when a ratio
lies far outside them.  The fewer texts a group has, the more its thresholds
lean on those of its language, and these on the whole corpus's, whose sketches
are merged from the groups'.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import documents, free_name, let, stored

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Parameters of the rules.

    ``fence`` is the distance from the nearer quartile, in interquartile
    ranges, beyond which a ratio is unusual; ``slack`` is the least distance of
    each ratio, so that a group of nearly equal texts does not reject the rest.
    The thresholds of the larger group weigh as much as ``lean`` texts of the
    smaller one.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 4.0
    lean: int = 200
    sketch_k: int = 800


#: ratio: (numerator, denominator, least distance from the quartiles, whether low values count as unusual too)
RATIOS = {
    "word_length": ("word_chars", "n_words", 2.0, True),
    "symbols_per_word": ("n_symbols", "n_words", 0.2, False),
    "dup_lines_per_word": ("n_dup_lines", "n_words", 0.05, False),
    "repeat_share": ("n_repeat_words", "n_words", 0.25, False),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _paired(hashes: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` places later; the last ``step`` elements mean nothing."""
    return let(hashes, lambda h: F.zip_with(
        h, F.slice(h, F.lit(step + 1), F.greatest(F.size(h) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b)))


def _covered(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from the hash of the window at each word."""
    def count(w: Column) -> Column:
        by_hash = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, j: (F.get(s, j - 1)["h"] == e["h"]) | (F.get(s, j + 1)["h"] == e["h"])),
            lambda e: e["i"])))
        steps = let(starts, lambda p: F.transform(p, lambda at, j: F.least(F.lit(WINDOW), F.get(p, j + 1) - at)))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            F.aggregate(steps, F.lit(0), lambda total, x: total + x))
    return let(windows, count)


def text_counts(text: Column) -> Column:
    """Struct of the counts of one text (all 0 for a null or blank text).

    ``n_words``: runs of characters other than ASCII white space;
    ``word_chars``: code points in them; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words inside 8-word windows that occur at least twice
    (windows are compared by 64-bit hash).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.btrim(text, F.lit(BLANKS)), "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))

    def counts(w: Column) -> Column:
        n = F.size(w)
        windows = F.slice(_paired(_paired(_paired(w, 1), 2), 4), F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(0)))
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _covered(windows).cast("long").alias("n_repeat_words"))

    return let(words, counts)


def _base_failed(counts: Column, rules: QualityRules) -> Column:
    return (counts["n_words"] < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"])


def thresholds(counted: DataFrame, rules: QualityRules) -> DataFrame:
    """One row per language and source with the accepted range of every ratio.

    ``counted`` has ``lang``, ``source`` (no nulls) and the struct ``counts``.
    Texts that fail outright do not shape the thresholds.
    """
    sound = counted.where(~_base_failed(F.col("counts"), rules))
    ratio = {name: F.try_divide(F.col("counts")[top], F.col("counts")[bottom]) for name, (top, bottom, _, _) in RATIOS.items()}
    groups = stored(sound.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(value, rules.sketch_k).alias(name) for name, value in ratio.items()]), "sketches")

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(name, rules.sketch_k).alias(name) for name in RATIOS])

    def ranges(df: DataFrame, alias: str) -> DataFrame:
        bounds = []
        for name, (_, _, slack, low_too) in RATIOS.items():
            q1, q3 = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
            far = F.greatest(F.lit(slack), rules.fence * (q3 - q1))
            bounds += [(q1 - far if low_too else F.lit(float("-inf"))).alias(f"{name}_from"), (q3 + far).alias(f"{name}_to")]
        keys = [c for c in ("lang", "source") if c in df.columns]
        return df.select(*keys, F.struct("n", *bounds).alias(alias))

    def leaning(own: Column, larger: Column) -> Column:
        """Bounds of a group, drawn towards those of the larger group around it; the latter's where the group has no sound text."""
        n = F.coalesce(own["n"], F.lit(0))
        return F.struct(*[((n * F.coalesce(own[c], larger[c]) + rules.lean * larger[c]) / (n + rules.lean)).alias(c)
                          for name in RATIOS for c in (f"{name}_from", f"{name}_to")])

    everywhere = counted.select("lang", "source").distinct()
    return (everywhere.join(ranges(groups, "own"), ["lang", "source"], "left")
            .join(ranges(merged("lang"), "of_lang"), "lang", "left")
            .join(ranges(merged(), "of_all"), how="left")
            .withColumn("of_lang", leaning(F.col("of_lang"), F.col("of_all")))
            .select("lang", "source", leaning(F.col("own"), F.col("of_lang")).alias("ranges")))


def judged(docs: DataFrame, rules: QualityRules = QualityRules(), keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """``docs`` (all columns, or those in ``keep``) with one struct column of counts and verdict; returns its name too.

    The struct has the counts of :func:`text_counts`, ``base_failed`` and
    ``kept``.  A null language or source is a group of its own together with
    the empty one.  Rows are judged one by one, so repeated rows and ids stay.
    """
    name = free_name(docs, "quality")
    key = F.struct(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
    kept_columns = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]
    counted = stored(docs.select(*kept_columns, F.struct(key.alias("key"), text_counts(F.col("text")).alias("counts")).alias(name)),
                     "text-counts")
    limits = stored(thresholds(counted.select(f"{name}.key.*", f"{name}.counts"), rules), "thresholds")
    # The stored thresholds have a known size, so Spark broadcasts them only below its own limit.
    limits = limits.select(F.struct("lang", "source").alias(free_name(docs, "quality_key")), F.col("ranges").alias(free_name(docs, "quality_ranges")))
    match, ranges = (F.col(c) for c in limits.columns)
    counts = F.col(name)["counts"]
    usual = F.lit(True)
    for ratio, (top, bottom, _, _) in RATIOS.items():
        usual &= F.coalesce(F.try_divide(counts[top], counts[bottom]).between(ranges[f"{ratio}_from"], ranges[f"{ratio}_to"]), F.lit(True))
    failed = _base_failed(counts, rules)
    verdict = F.struct(*[counts[c].alias(c) for c in COUNTS], failed.alias("base_failed"), (~failed & usual).alias("kept"))
    joined = counted.join(limits, F.col(name)["key"] == match, "left")
    return joined.select(*[F.col(f"`{c}`") for c in counted.columns if c != name], verdict.alias(name)), name


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: doc_id, its counts, ``base_failed`` and ``kept``."""
    rows, name = judged(docs.select("doc_id", "text", "lang", "source"), rules, keep=["doc_id"])
    return rows.select("doc_id", f"{name}.*")


def keep_sound_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    rows, name = judged(docs, rules)
    return rows.where(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    return quality_report(documents(spark, tables_dir))
