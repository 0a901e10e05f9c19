"""Read YAML contract files from project directories and convert them to JSON documents for auditing."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.session import register_module_by_value
from assayer.sources.file_trees import read_documents

try:
    import yaml
except ImportError:
    yaml = None

register_module_by_value(__name__)

# Match schema.yml or schema.yaml at any depth under a models directory.
_CONTRACT_PATH_PATTERN = r"(?s)(^|/)models/(.*/)?schema\.ya?ml\z"

# Limits on the alias expansion factor and nesting depth. Files that exceed either are reported as unreadable.
_MAX_GROWTH, _MAX_DEPTH = 100, 900
_MIN_BASE_SIZE = 10_000


def read_contract_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``doc_path`` and JSON ``body`` of every contract file under ``root``. Requires PyYAML.

    Empty files get an empty body. Files that fail to load, including those with excessive alias expansion, are
    encoded as JSON strings so that the audit reports them as unreadable and still processes the other files.
    """
    if yaml is None:
        raise ImportError("Reading YAML contracts needs PyYAML: install assayer[yaml].")
    files = read_documents(spark, root, _CONTRACT_PATH_PATTERN)
    return files.select(
        F.col("path").alias("doc_path"),
        F.pandas_udf(_yaml_to_json_batch, "string")("body").alias("body"),
    )


def _yaml_to_json_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_yaml_to_json)


def _yaml_to_json(text: str) -> str:
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    try:
        _validate_yaml_limits(
            yaml.parse(text, loader), max(len(text), _MIN_BASE_SIZE) * _MAX_GROWTH
        )
        content = yaml.load(text, loader)
        return "" if content is None else json.dumps(_to_json_compatible(content))
    except Exception:
        # Catch broadly: PyYAML's constructors propagate arbitrary conversion errors for malformed tagged values.
        return json.dumps(text)


def _validate_yaml_limits(events: Iterable[yaml.Event], max_size: int) -> None:
    """Raise ``ValueError`` on excessive alias expansion or nesting depth, before the document is constructed."""
    expanded_size = 0
    node_stack = []
    anchor_sizes = {}
    for event in events:
        if isinstance(event, (yaml.CollectionStartEvent, yaml.ScalarEvent)):
            node_stack.append((event.anchor, expanded_size))
            expanded_size += 1 + len(getattr(event, "value", ""))
        if isinstance(event, (yaml.CollectionEndEvent, yaml.ScalarEvent)):
            anchor, start_size = node_stack.pop()
            anchor_sizes[anchor] = expanded_size - start_size
        if isinstance(event, yaml.AliasEvent):
            expanded_size += anchor_sizes.get(event.anchor, math.inf)
        if expanded_size > max_size or len(node_stack) > _MAX_DEPTH:
            raise ValueError("The file expands without measure.")


def _to_json_compatible(value: object) -> object:
    """Recursively stringify values that JSON cannot represent, such as dates, infinities and non-string keys."""
    if isinstance(value, dict):
        return {str(key): _to_json_compatible(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_to_json_compatible(element) for element in value]
    is_json_scalar = (
        value is None
        or isinstance(value, (str, int))
        or isinstance(value, float)
        and math.isfinite(value)
    )
    return value if is_json_scalar else str(value)
