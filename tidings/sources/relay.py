"""Relay lines: cleaned post text, optionally tagged with a region code.

A line is ``clean(text)`` or ``clean(text) [CODE]``.  Cleaning deletes ``]``,
so the text part can never end in a tag, while ``[`` may still occur inside it;
decoding therefore anchors on a tag that ends the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import clean_text

# A tag: one space, '[', upper-case ASCII letters, ']' at the very end of the value.
TAG_PATTERN = r"(?s)^(.*) \[([A-Z]+)\]\z"


def encode_line(text: Column, region: Column) -> Column:
    """``clean(text)``, followed by `` [CODE]`` when the region is known."""
    cleaned = clean_text(text)
    return F.when(region.isNotNull(), F.concat(cleaned, F.lit(" ["), region, F.lit("]"))).otherwise(cleaned)


def tag_region(value: Column) -> Column:
    """Region code of a tagged line, null without a trailing tag."""
    return F.when(value.rlike(TAG_PATTERN), F.regexp_extract(value, TAG_PATTERN, 2))


def tag_text(value: Column) -> Column:
    """Text before the tag, or the whole value when there is no tag."""
    return F.when(value.rlike(TAG_PATTERN), F.regexp_extract(value, TAG_PATTERN, 1)).otherwise(value)


def decode_region_tag(lines: DataFrame, value_col: str = "value") -> DataFrame:
    value = F.col(value_col)
    return lines.withColumn("text", tag_text(value)).withColumn("region", tag_region(value))


def write_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one line per row to a text folder (lines never hold a newline)."""
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)
