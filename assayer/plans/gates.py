"""Data quality gates between layers that abort the whole load if any stored row is invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assayer.operators.checks import require_checks_passed
from assayer.quality.layers import audit_bronze, audit_gold, audit_silver
from assayer.sources.lake import Lake

LAYER_AUDITS = {"bronze": audit_bronze, "silver": audit_silver, "gold": audit_gold}


def record_audit(lake: Lake, layer: str, df: DataFrame) -> DataFrame:
    """Run all of a layer's checks on ``df`` and save the results to ``reports/<layer>_audit``."""
    return lake.save(f"reports/{layer}_audit", LAYER_AUDITS[layer](df))


def require_layer_audit_passed(lake: Lake, layer: str, df: DataFrame) -> None:
    """Audit a layer, save the results, and raise ``AuditFailed`` if any check failed."""
    require_checks_passed(record_audit(lake, layer, df), f"The {layer} audit")
