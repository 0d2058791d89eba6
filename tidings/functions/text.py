"""Text normalisation as JVM-side column expressions.

Cleaning deletes characters rather than replacing them, so ``Osterholt's``
becomes ``Osterholts`` and ``@handle`` becomes ``handle``.  ``[`` survives
cleaning while ``]`` does not, which is why relayed lines can hold ``[`` in
their text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace characters of Python's str.split(), in Java regex syntax:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Runs of the characters that survive cleaning.  Deleting every other
# character is the same as concatenating these runs, and extracting them is
# several times faster in the JVM than replacing a negated class.
_POST_RUN = "[A-Za-z#\\[" + WHITESPACE_CLASS + "]+"
_LOCATION_RUN = "[A-Za-z\\[" + WHITESPACE_CLASS + "]+"
_WHITESPACE_RUN = "[" + WHITESPACE_CLASS + "]+"

# A tracked word: an optional hash followed by letters, digits or underscores.
TRACK_WORD = "#?[a-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _kept(text: Column, run_pattern: str) -> Column:
    """The text with every character outside the run pattern's class deleted."""
    return F.array_join(F.regexp_extract_all(text, F.lit(run_pattern), 0), "")


def clean_text(text: Column | str) -> Column:
    """Keep ASCII letters, ``#``, ``[`` and whitespace; collapse whitespace runs to one space.

    Case is kept and the result is not trimmed.  Null stays null.
    """
    return F.regexp_replace(_kept(_col(text), _POST_RUN), _WHITESPACE_RUN, " ")


def normalize_location(location: Column | str) -> Column:
    """Like :func:`clean_text` but also deletes ``#`` and lower-cases."""
    return F.lower(F.regexp_replace(_kept(_col(location), _LOCATION_RUN), _WHITESPACE_RUN, " "))


def split_tokens(cleaned: Column | str) -> Column:
    """Lower-case a cleaned string and split it at spaces, dropping empty tokens."""
    return F.array_remove(F.split(F.lower(_col(cleaned)), " "), "")


def whitespace_tokens(line: Column | str) -> Column:
    """Lower-case a line as it is, without cleaning, and split it at any whitespace."""
    return F.array_remove(F.split(F.lower(_col(line)), _WHITESPACE_RUN), "")


def hashtags(text: Column | str) -> Column:
    """The different hashtags of a raw post: ``#`` and the letters after it, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_kept(_col(text), _POST_RUN)), F.lit("#[a-z]+"), 0))


def tokenize(text: Column | str) -> Column:
    """Tokens of a raw post: :func:`clean_text`, lower-cased, split at spaces.

    Splitting the kept characters at whitespace runs gives the same tokens
    without first collapsing the runs.
    """
    return F.array_remove(F.split(F.lower(_kept(_col(text), _POST_RUN)), _WHITESPACE_RUN), "")


def location_tokens(location: Column | str) -> Column:
    """Tokens of a free-text profile location after :func:`normalize_location`."""
    return F.array_remove(F.split(normalize_location(location), " "), "")


def track_words(text: Column | str) -> Column:
    """Maximal runs of ``#?[a-z0-9_]+`` in the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TRACK_WORD), 0)


def time_label(ts: Column | str) -> Column:
    """Unpadded ``H:m:s`` of a timestamp in UTC; fractions of a second are dropped.

    Computed from epoch seconds so the session time zone does not matter.
    """
    day_seconds = F.pmod(F.unix_seconds(_col(ts)), F.lit(86400))
    hours = F.floor(day_seconds / 3600).cast("int")
    minutes = F.floor(F.pmod(day_seconds, F.lit(3600)) / 60).cast("int")
    seconds = F.pmod(day_seconds, F.lit(60)).cast("int")
    return F.concat_ws(":", hours.cast("string"), minutes.cast("string"), seconds.cast("string"))
