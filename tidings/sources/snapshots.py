"""Dashboard payloads: decoding, the newest snapshot, and the dashboard reads.

National payloads are form bodies ``field=value&...``; regional payloads are
JSON objects ``region -> topic -> value``.  Values are read as decimal or
scientific numbers.  Reads never change the snapshot table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.numbers import read_number
from tidings.operators.aggregates import leader_choice, leader_columns
from tidings.operators.dictionaries import Regions, Topics
from tidings.sources.feed import with_json

NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def form_fields(payload: Column) -> Column:
    """array<struct<name, value>>: fields split at '&', name and value at the first '='."""
    parts = F.split(payload, "&", -1)
    return F.transform(parts, lambda p: F.struct(
        F.when(F.instr(p, "=") > 0, F.substring_index(p, "=", 1)).otherwise(p).alias("name"),
        F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("value")))


def variant_number(value: Column) -> Column:
    """A JSON value read as a double: numbers directly, strings by their spelling, else null."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", read_number(F.try_variant_get(value, "$", "string")))
            .when(kind.isin(NUMERIC_TYPES) | kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "double")))


def with_json_object(snapshots: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the payload as map<string, variant>, null when it is not a JSON object."""
    parsed = with_json(snapshots, "payload", "_json")
    return parsed.withColumn(out, F.try_variant_get("_json", "$[0]", "map<string,variant>")).drop("_json")


def inner_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def decode_payload(snapshots: DataFrame, topics: Topics) -> DataFrame:
    """One row per topic (national) or per region and topic (regional) of every payload.

    Empty national payloads and regional payloads that are not JSON objects give
    no rows; unknown national fields are ignored; regional keys are kept as written.
    """
    meta = ["batch_id", "published_at", "variant"]
    field_topic = None
    for t in topics.topics:
        cond = F.col("f.name") == t.field
        field_topic = F.when(cond, F.lit(t.topic)) if field_topic is None else field_topic.when(cond, F.lit(t.topic))
    national = (snapshots.filter((F.col("variant") == "national") & (F.col("payload") != ""))
                .select(*meta, F.explode(form_fields(F.col("payload"))).alias("f"))
                .filter(F.col("f.name").isin(topics.fields))
                .select(*meta, F.lit(None).cast("string").alias("region"), field_topic.alias("topic"),
                        read_number(F.col("f.value")).alias("sentiment")))
    regional = (with_json_object(snapshots.filter(F.col("variant") == "regional"), "_object")
                .select(*meta, F.explode("_object").alias("region", "inner"))
                .select(*meta, "region", F.explode(inner_object(F.col("inner"))).alias("topic", "v"))
                .select(*meta, "region", "topic", variant_number(F.col("v")).alias("sentiment")))
    return national.unionByName(regional)


def latest_snapshot(snapshots: DataFrame, topics: Topics) -> DataFrame:
    """Decoded rows of the newest decodable snapshot of each variant; the last write wins.

    Payloads are only tested for a topic field or a region with topics.  One
    payload of each variant is chosen and decoded.
    """
    named = "(?:^|&)(?:" + "|".join(re.escape(field) for field in topics.fields) + r")(?:[=&]|\z)"
    national = snapshots.filter((F.col("variant") == "national") & F.col("payload").rlike(named))
    regional = with_json_object(snapshots.filter(F.col("variant") == "regional"), "_object")
    regional = regional.filter(F.exists(F.map_values("_object"), lambda inner: F.size(inner_object(inner)) > 0))
    chosen = _newest(national).withColumn("variant", F.lit("national")).unionAll(_newest(regional).withColumn("variant", F.lit("regional")))
    return decode_payload(chosen, topics).select("batch_id", "variant", "region", "topic", "sentiment")


def _newest(accepted: DataFrame) -> DataFrame:
    """The accepted row with the largest batch id, then the latest publication time."""
    best = accepted.agg(F.max(F.struct("batch_id", "published_at", "payload")).alias("best"))
    return best.select("best.batch_id", "best.published_at", "best.payload").filter(F.col("batch_id").isNotNull())


def national_dashboard(snapshots: DataFrame, topics: Topics) -> DataFrame:
    """Means of the newest national payload holding a number for every topic field."""
    fields = form_fields(F.col("payload"))

    def value_of(field: str) -> Column:
        return read_number(F.try_element_at(F.filter(fields, lambda f: f.getField("name") == field), F.lit(-1)).getField("value"))

    national = snapshots.filter((F.col("variant") == "national") & (F.col("payload") != ""))
    ok = None
    for field in topics.fields:
        cond = value_of(field).isNotNull()
        ok = cond if ok is None else ok & cond
    newest = _newest(national.filter(ok))
    cells = F.array(*[F.struct(F.lit(t.topic).alias("topic"), F.lit(t.priority).alias("priority"),
                               value_of(t.field).alias("sentiment")) for t in topics.topics])
    return newest.select("batch_id", F.inline(cells)).select("topic", "sentiment", "batch_id")


def regional_dashboard(snapshots: DataFrame, topics: Topics, regions: Regions) -> DataFrame:
    """Map table of each region's leader from the newest non-empty regional JSON payload."""
    regional = with_json_object(snapshots.filter(F.col("variant") == "regional"), "_object")
    newest = _newest(regional.filter(F.size("_object") > 0))
    per_region = with_json_object(newest, "_object").select("_object", F.explode(regions.region_array()).alias("r"))
    inner = inner_object(F.try_element_at(F.col("_object"), F.col("r.region")))
    choices = F.array(*[
        leader_choice(F.coalesce(variant_number(F.try_element_at(inner, F.lit(t.topic))), F.lit(0.0)),
                      F.lit(t.tie_rank), F.lit(t.topic), F.lit(t.leader_code))
        for t in topics.topics])
    best = F.array_max(choices)
    return per_region.select(F.col("r.region").alias("region"), F.col("r.name").alias("name"),
                             *leader_columns(best, topics.no_leader_code))
