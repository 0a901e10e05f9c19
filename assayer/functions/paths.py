"""Build bronze and silver paths and parse their partition keys. Coin IDs are not escaped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path templates for each layer. The two placeholders are the coin ID and the ISO date.
_BRONZE_OBJECT_TEMPLATE = "bronze/market/coin=%s/date=%s/raw.json"
_SILVER_PARTITION_TEMPLATE = "silver/history/coin=%s/as_of_date=%s/"
_SILVER_FILE_TEMPLATE = _SILVER_PARTITION_TEMPLATE + "data.parquet"

# Exclude the invalid year 0000, which Spark's cast would accept.
_ISO_DATE_PATTERN = "((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"


def bronze_object_path() -> Column:
    """Build the bronze object path from a row's ``coin_id`` and ``as_of_date``."""
    return _format_key_path(_BRONZE_OBJECT_TEMPLATE)


def silver_file_path() -> Column:
    """Build the silver file path from a row's ``coin_id`` and ``as_of_date``."""
    return _format_key_path(_SILVER_FILE_TEMPLATE)


def extract_coin_from_path(path_col: str) -> Column:
    """Extract the coin ID between the first ``coin=`` and the next slash, or null if missing or empty."""
    return F.nullif(F.regexp_extract(path_col, "coin=([^/]*)", 1), F.lit(""))


def extract_date_from_path(path_col: str, partition_key: str) -> Column:
    """Extract the ISO date after ``<partition_key>=``, ignoring any suffix, or null if missing or invalid."""
    return F.regexp_extract(
        path_col, f"{partition_key}={_ISO_DATE_PATTERN}", 1
    ).try_cast("date")


def parse_bronze_key(path_col: str) -> tuple[Column, Column]:
    """Parse the coin ID and date from a canonical bronze path. The date is null for any other path, such as a copy."""
    return _parse_key(path_col, _BRONZE_OBJECT_TEMPLATE.replace(".", r"\.") + r"\z")


def parse_silver_key(path_col: str) -> tuple[Column, Column]:
    """Parse the coin ID and date from a silver path. The date is null outside a canonical partition directory."""
    return _parse_key(path_col, _SILVER_PARTITION_TEMPLATE)


def rebase_to_bronze_root(path_col: str) -> Column:
    """Replace everything before ``coin=`` in an external path with the bronze root."""
    return _rebase_path(_BRONZE_OBJECT_TEMPLATE, path_col)


def rebase_to_silver_root(path_col: str) -> Column:
    """Replace everything before ``coin=`` in an external path with the silver root."""
    return _rebase_path(_SILVER_PARTITION_TEMPLATE, path_col)


def _rebase_path(template: str, path_col: str) -> Column:
    return F.regexp_replace(path_col, "(?s)^(.*?/)??coin=", template.partition("%s")[0])


def _format_key_path(template: str) -> Column:
    prefix, separator, suffix = (F.lit(part) for part in template.split("%s"))
    return F.concat(
        prefix, "coin_id", separator, F.col("as_of_date").cast("string"), suffix
    )


def _parse_key(path_col: str, template: str) -> tuple[Column, Column]:
    pattern = "(?s)^" + template % ("(.*?)", _ISO_DATE_PATTERN)
    return F.regexp_extract(path_col, pattern, 1), F.regexp_extract(
        path_col, pattern, 2
    ).try_cast("date")
