"""Infer the observed schema of raw JSON documents from a full scan."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.json_values import with_parsed_json
from assayer.session import register_module_by_value

register_module_by_value(__name__)

# In valid JSON, the _NEXT_* patterns advance from the previous match to the next number or string value.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)[0-9.eE+-]++'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}'
)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_fields(objects: DataFrame) -> DataFrame:
    """Return the valid document count and landing time range for each field path and JSON type, at any depth.

    Replacing string and number values with placeholders reduces a document to its structure, or *outline*.
    Outlines have low cardinality, so they are aggregated first and only the distinct ones are traversed.
    """
    outline = F.regexp_replace(
        F.regexp_replace("body", _NEXT_STRING_VALUE_PATTERN, '$1""'),
        _NEXT_NUMBER_PATTERN,
        "$1 0",
    )
    outlines = (
        with_parsed_json(objects, "body", "document")
        .where(F.isnotnull("document"))
        .groupBy(outline.alias("outline"))
        .agg(
            F.count("*").alias("objects"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )
    extract_fields_udf = F.pandas_udf(
        _extract_fields_batch, "array<struct<field_path: string, json_type: string>>"
    )
    return (
        outlines.select(
            "objects", "first", "last", F.inline_outer(extract_fields_udf("outline"))
        )
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("objects").alias("object_count"),
            F.min("first").alias("first_landed"),
            F.max("last").alias("last_landed"),
        )
    )


def _extract_fields_batch(outlines: pd.Series) -> pd.Series:
    return outlines.map(_extract_fields)


def _extract_fields(outline: str) -> list[dict[str, str]]:
    fields = set()
    stack = [("$", json.loads(outline))]
    while stack:
        path, value = stack.pop()
        fields.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
    return [
        {"field_path": path.encode(errors="replace").decode(), "json_type": json_type}
        for path, json_type in fields
    ]
