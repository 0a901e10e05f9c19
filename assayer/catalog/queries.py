"""Contract audit queries that run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.catalog import audit, documents, drift, lineage
from assayer.quality.rules import apply_rules
from assayer.sources.tables import read_validation_tables, read_table


def contract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a searchable catalog of the columns declared in the current contracts."""
    return documents.build_column_catalog(_read_current_contracts(spark, data_dir))


def contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all structure, required key and semantic type violations in the current contracts."""
    return audit.violations(_read_current_contracts(spark, data_dir))


def contract_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass/fail contract audit result for each project."""
    return audit.summarize_audit_by_project(_read_current_contracts(spark, data_dir))


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass/fail audit result for the whole catalog. An empty catalog fails."""
    return audit.summarize_catalog_audit(_read_current_contracts(spark, data_dir))


def contract_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which required metadata keys are missing from each team's models and columns."""
    return audit.compute_key_coverage(_read_current_contracts(spark, data_dir))


def contract_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the semantic types in use, flagging any that are not in the allowed set."""
    return audit.summarize_semantic_types(_read_current_contracts(spark, data_dir))


def contract_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate tables against the nullability and minimum value constraints in their contracts."""
    tables = read_validation_tables(spark, data_dir)
    rules = documents.extract_declared_rules(
        _read_current_contracts(spark, data_dir)
    ).where(F.col("target_table").isin(*tables))
    return apply_rules(rules, tables, finite_bounds=False).select(
        "doc_path",
        F.col("target_table").alias("model_name"),
        F.col("target_columns")[0].alias("column_name"),
        F.col("rule_kind").alias("check_name"),
        "failures",
        "verdict",
    )


def contract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added, removed or modified between consecutive revisions of each contract."""
    return drift.detect_column_changes(read_table(spark, data_dir, "contract_docs"))


def lineage_edge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lineage edges, flagging those that are declared by only one endpoint or reference undefined models."""
    return lineage.audit_edges(
        lineage.definitions(_read_current_contracts(spark, data_dir))
    )


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downstream models that a change or audit failure in each model would affect."""
    return lineage.compute_downstream_impact(
        lineage.definitions(_read_current_contracts(spark, data_dir))
    )


def lineage_refresh_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign models to refresh waves in dependency order, flagging those blocked by cycles."""
    return lineage.assign_refresh_waves(
        lineage.definitions(_read_current_contracts(spark, data_dir))
    )


def lineage_pii_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models that are downstream of a PII model but not flagged as PII."""
    return lineage.find_pii_exposure(
        lineage.definitions(_read_current_contracts(spark, data_dir))
    )


def _read_current_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.get_latest_revisions(read_table(spark, data_dir, "contract_docs"))
