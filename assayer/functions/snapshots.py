"""Field extraction and validation rules for snapshot documents."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayer.functions import json_values as J
from assayer.functions.predicates import any_null
from assayer.model import METRIC_FIELDS, METRICS

# JSON path of each metric, relative to market_data.
USD_PATHS = {metric: f"{field}.usd" for metric, field in METRIC_FIELDS.items()}


@cache
def snapshot_fields(body: str, document: str) -> dict[str, Column]:
    """Return expressions for a snapshot's fields, given its raw ``body`` and parsed ``document`` columns.

    - the three metrics, each null unless numeric;
    - ``payload``, the full ``market_data`` as JSON, and ``has_payload``, which is cheaper to compute;
    - ``valid_json``, and ``readable``, which is true for a valid JSON object;
    - ``metrics_given``, the number of metrics with a non-null value of any type.
    """
    paths = {metric: f"market_data.{path}" for metric, path in USD_PATHS.items()}
    has_payload = J.is_object(document, "market_data") | J.has_value(
        J.get_field(document, "market_data")
    )
    return {
        **{
            metric: J.number_or_quoted(document, path) for metric, path in paths.items()
        },
        "payload": F.when(
            has_payload, J.to_lossless_json(document, "market_data", body)
        ),
        "has_payload": has_payload,
        "valid_json": F.isnotnull(document),
        "readable": J.is_object(document),
        "metrics_given": sum(
            J.has_value(document, path).cast("int") for path in paths.values()
        ),
    }


def is_malformed() -> Column:
    """Check whether a flattened document was not a valid JSON object or had a non-numeric metric."""
    numeric_count = sum(F.isnotnull(metric).cast("int") for metric in METRICS)
    return ~F.col("readable") | (F.col("metrics_given") > numeric_count)


def metric_rejection_reason() -> Column:
    """Return the reason a row is rejected from gold (``null_metric`` or ``negative_price``), or null if valid."""
    return F.when(any_null(METRICS), "null_metric").when(
        F.col("price_usd") < 0, "negative_price"
    )
