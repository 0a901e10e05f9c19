"""Strict JSON parsing based on Spark's variant type.

``from_json`` and ``get_json_object`` accept single quotes and trailing text, and do not reliably distinguish
quoted from unquoted values. Audits need strict syntax and exact types, so documents are parsed to variants.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The number grammar of RFC 8259.
_NUMBER_PATTERN = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_LONG_NUMBER_PATTERN = (
    r"[0-9](?:[eE][+-]?[0-9]{3}|(?<![0-9.].)(?:[0-9.]{16,}+[eE]|[0-9.]{38}))"
)

# Randomly generated per process to avoid collisions with document content.
_END_SENTINEL = secrets.token_hex(8)

# Session config key. When "true", documents that exceed the parser limits are treated as invalid.
SKIP_OVERSIZED = "spark.assayer.json.skipOversized"

# Spark's parser limits: nesting depth, digits per number, field name length and total size in bytes.
_MAX_DEPTH = 999
_MAX_DIGITS = 1_000
_MAX_NAME = 50_000
_MAX_BYTES = 16 << 20
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NESTING_LEVELS_STRIPPED = 6


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines projection expressions into every downstream filter, but not generator expressions.
    It does not prune generator expressions either, so add only the columns that will be used.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct([value.alias(name) for name, value in columns.items()]))
        ),
    )


def with_parsed_json(
    df: DataFrame, text_col: Column | str, output_col: str
) -> DataFrame:
    """Parse ``text_col`` into the variant ``output_col``, which is null unless the text is exactly one JSON value.

    The parser stops after the first value, so the text is wrapped as ``[text, sentinel]``, where any trailing
    content displaces the sentinel. Potentially valid text that exceeds the parser limits fails the job rather
    than being silently treated as invalid, unless ``SKIP_OVERSIZED`` is enabled.
    """
    text_df = df.withColumn(
        "json_text", F.col(text_col) if isinstance(text_col, str) else text_col
    )
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "json_text", F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_value = F.try_variant_get("framed", "$[1]", "string") == _END_SENTINEL
    value = F.when(is_single_value, F.try_variant_get("framed", "$[0]", "variant"))
    if df.sparkSession.conf.get(SKIP_OVERSIZED, "false") != "true":
        value = value.when(
            F.isnull("framed"), F.expr(_raise_if_oversized_sql("json_text"))
        )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(text_df, {"framed": wrapped}), {output_col: value}
    ).drop("framed", "json_text")


def get_field(value: Column | str, path: str) -> Column:
    """Return the variant at a dotted path: SQL null if it is missing, a variant null if it is JSON null.

    This copies the field. Pass ``path`` directly to the other helpers that accept it to avoid the copy.
    """
    return _get(value, path, "variant")


def get_fields(value: Column | str, path: str = "") -> Column:
    """Return an object's fields as a map of variants, or null for any other value."""
    return _get(value, path, "map<string, variant>")


def get_elements(value: Column | str, path: str = "") -> Column:
    """Return an array's elements as variants, or null for any other value."""
    return _get(value, path, "array<variant>")


def is_object(value: Column | str, path: str = "") -> Column:
    """Check whether the value is a JSON object. Never returns null."""
    return _get(value, path, "struct<>").isNotNull()


def has_value(value: Column | str, path: str = "") -> Column:
    """Check whether the value is present and not JSON null. Never returns null."""
    return _get(value, path, "string").isNotNull()


def string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def boolean(value: Column) -> Column:
    """Return a JSON ``true`` or ``false`` as a boolean, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def number(value: Column) -> Column:
    """Return an unquoted JSON number as a double, or null for any other value."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def number_or_quoted(value: Column | str, path: str = "") -> Column:
    """Return a JSON number, quoted or not, as a double. ``"n/a"``, ``"NaN"``, ``"1,204"`` and ``true`` yield null."""
    numeric_text = F.regexp_substr(_get(value, path, "string"), F.lit(_NUMBER_PATTERN))
    # The fallback is only for numbers that overflow a double, which no longer match the pattern after parsing.
    return F.coalesce(numeric_text.cast("double"), number(get_field(value, path)))


def to_lossless_json(value: Column | str, path: str, text_col: str) -> Column:
    """Serialize a field to JSON with full numeric precision. ``value`` must have been parsed from ``text_col``.

    Variants round numbers that fit neither a double nor a decimal. The rare documents containing one are
    reparsed with their numbers quoted as strings, which are unquoted after serialization.
    """
    quoted_json = F.regexp_replace(
        text_col,
        rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)([-0-9][-+.eE0-9]*+)',
        f'$1"{_END_SENTINEL}$2"',
    )
    unquoted_json = F.regexp_replace(
        F.to_json(get_field(F.parse_json(quoted_json), path)),
        f'"{_END_SENTINEL}([^"]*)"',
        "$1",
    )
    return F.when(F.col(text_col).rlike(_LONG_NUMBER_PATTERN), unquoted_json).otherwise(
        F.to_json(get_field(value, path))
    )


def _raise_if_oversized_sql(text_col: str) -> str:
    """Build SQL that raises if rejected text has balanced brackets and exceeds a parser limit, else yields null."""
    without_strings = f"regexp_replace({text_col}, r'{_STRING_PATTERN}', '')"
    brackets = f"translate(regexp_replace({without_strings}, r'[^\\[\\]{{}}]+', ''), '{{}}', '[]')"
    remaining_brackets = brackets
    for _ in range(_NESTING_LEVELS_STRIPPED):
        remaining_brackets = f"replace({remaining_brackets}, '[]', '')"
    long_name_pattern = rf'\A(?:[^"]*+"(?:[^"\\]|\\.){{0,{_MAX_NAME}}}+"|[^"]*+{_STRING_PATTERN}(?!\s*:))*+[^"]*+{_STRING_PATTERN}\s*:'
    return f"""CASE WHEN octet_length({text_col}) > {_MAX_DIGITS}
        AND {without_strings} RLIKE r'\\A[-+.,:\\[\\]{{}}\\s0-9Etruefalsn]*\\z'
        AND 2 * length(replace({brackets}, ']', '')) = length({brackets})
        AND (octet_length({text_col}) > {_MAX_BYTES} OR {without_strings} RLIKE '[-+.eE0-9]{{{_MAX_DIGITS + 1}}}'
             OR length({remaining_brackets}) > {2 * (_MAX_DEPTH - _NESTING_LEVELS_STRIPPED)} OR {text_col} RLIKE r'{long_name_pattern}')
        THEN raise_error('A JSON document exceeds the limits of the parser. Set {SKIP_OVERSIZED} to true to count '
            || 'such documents as invalid. It begins: ' || left({text_col}, 200)) END"""


def _get(value: Column | str, path: str, target_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", target_type)
