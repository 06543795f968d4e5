"""Every field that devices send, to notice new or misspelled ones that the fixed reading schema drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.line_checks import blank_line, is_json_name
from sensorlake.schemas import PING_SCHEMA
from sensorlake.sources.landing import JSON_PARSE_OPTIONS, json_object

#: JSON numbers, the literals for infinity and not-a-number included.
NUMBER_TEXT = r"^(-?\d.*|NaN|[+-]?INF|[+-]?Infinity)$"


def _variant_type(value: Column) -> Column:
    """The JSON type of a variant."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def _text_type(value: Column) -> Column:
    """The JSON type that a value's text reads as."""
    return (F.when(value.isNull(), "null").when(value.startswith("{"), "object").when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean").when(value.rlike(NUMBER_TEXT), "number").otherwise("string"))


def field_types(line: Column) -> Column:
    """``array<struct<field, type>>``: the top-level keys of a JSON object and the types of their values.

    A line in which a nested object repeats a key can't be read with types; there
    a quoted value counts as what its text reads as.
    """
    typed = F.from_json(line, "map<string,variant>", JSON_PARSE_OPTIONS)

    def pairs(values: Column, kind) -> Column:
        return F.transform(F.map_entries(values), lambda e: F.struct(e.key.alias("field"), kind(e.value).alias("type")))

    return F.when(json_object(line).isNotNull(), F.coalesce(pairs(typed, _variant_type), pairs(json_object(line), _text_type)))


def field_inventory(lines: DataFrame) -> DataFrame:
    """One row per distinct top-level key of the landing lines, exactly as spelled.

    Counts the lines and files that hold it and lists its values' JSON types.  Only lines
    of ``*.json`` files that are exactly one JSON object count.
    """
    pairs = lines.where(is_json_name() & ~blank_line()).select("file_name", field_types(F.col("line")).alias("pairs"))
    field = F.explode(F.array_distinct("pairs.field"))
    held = pairs.select("file_name", "pairs", field.alias("field")).select(
        "file_name", "field", F.array_distinct(F.filter("pairs", lambda p: p.field == F.col("field")).type).alias("types"))

    # There are six types, so the sets stay small.
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_set("types"))))
    by_file = held.groupBy("field", "file_name").agg(F.count("*").alias("lines"), types.alias("types"))
    return by_file.groupBy("field").agg(
        F.sum("lines").alias("line_count"), F.count("*").alias("file_count"), types.alias("value_types"),
        F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
    ).select("field", F.col("field").isin(PING_SCHEMA.fieldNames()).alias("in_schema"), "line_count", "file_count",
             "value_types", "first_file", "last_file")
