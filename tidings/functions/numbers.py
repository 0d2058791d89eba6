"""Spelling doubles for payloads and reading numbers back from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(text: Column | str) -> Column:
    """The double a decimal or scientific spelling stands for; null for anything else."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def shortest_decimal(value: Column | str) -> Column:
    """Spell a double as the shortest decimal that reads back to it.

    Positional with at least one digit after the point when the value is zero
    or ``1e-4 <= |x| < 1e16`` (``0.5``, ``-1.0``, ``0.0005``); otherwise a
    mantissa, ``e``, a sign and at least two exponent digits (``1e-05``).
    The digits come from the JVM's own shortest rendering of the double.
    """
    s = _col(value).cast("string")
    negative = s.startswith("-")
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.when(body.contains("E"), F.substring_index(body, "E", -1).cast("int")).otherwise(F.lit(0))
    int_part = F.substring_index(mantissa, ".", 1)
    frac_part = F.when(mantissa.contains("."), F.substring_index(mantissa, ".", -1)).otherwise(F.lit(""))
    all_digits = F.concat(int_part, frac_part)
    no_lead = F.regexp_replace(all_digits, "^0+", "")
    leading = F.length(all_digits) - F.length(no_lead)
    digits = F.regexp_replace(no_lead, "0+$", "")
    # value = 0.<digits> x 10^point
    point = F.length(int_part) + exponent - leading
    n = F.length(digits)

    positional = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point < n, F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
        .otherwise(F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
    )
    exp10 = point - 1
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.when(n > 1, F.concat(F.lit("."), F.substring(digits, F.lit(2), n))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp10 < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp10).cast("string"), 2, "0"),
    )
    magnitude = (
        F.when(digits == "", F.lit("0.0"))
        .when((point >= -3) & (point <= 16), positional)
        .otherwise(scientific)
    )
    spelled = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), magnitude)
    return F.when(_col(value).isNotNull(), spelled)
