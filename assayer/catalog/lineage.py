"""Analyze the model lineage graph that contracts declare in ``upstream_models`` and ``downstream_models``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.catalog.documents import models, get_string_at_path
from assayer.functions import json_values as J
from assayer.operators import graph
from assayer.session import materialize


def definitions(documents: DataFrame) -> DataFrame:
    """Materialize one row per named model definition: ``node``, ``pii``, ``upstream`` and ``downstream``."""

    def extract_model_names(field: str) -> Column:
        model_names = F.transform(
            J.get_elements("model", f"meta.{field}"), lambda name: J.string(name)
        )
        return F.coalesce(F.array_compact(model_names), F.array())

    model_defs = models(documents).select(
        get_string_at_path("model", "name").alias("node"),
        J.boolean(J.get_field("model", "meta.pii")).eqNullSafe(True).alias("pii"),
        extract_model_names("upstream_models").alias("upstream"),
        extract_model_names("downstream_models").alias("downstream"),
    )
    return materialize(model_defs.dropna(subset="node"))


def audit_edges(model_defs: DataFrame) -> DataFrame:
    """Report which endpoints declare each lineage edge and whether each endpoint is a defined model."""
    declared_by = F.when(F.min("side") == F.max("side"), F.min("side")).otherwise(
        "both"
    )
    edges = (
        _extract_edge_declarations(model_defs)
        .groupBy("source", "target")
        .agg(declared_by.alias("declared_by"))
    )
    defined_nodes = model_defs.select("node", F.lit(True)).distinct()
    return (
        edges.join(defined_nodes.toDF("source", "upstream_defined"), "source", "left")
        .join(defined_nodes.toDF("target", "downstream_defined"), "target", "left")
        .select(
            *_endpoint_columns(),
            "declared_by",
            "upstream_defined",
            "downstream_defined",
        )
        .fillna(False)
    )


def compute_downstream_impact(model_defs: DataFrame) -> DataFrame:
    """Return every direct or transitive upstream/downstream model pair with its shortest path length in hops."""
    return graph.shortest_paths(_get_distinct_edges(model_defs)).select(
        *_endpoint_columns(), "hops"
    )


def assign_refresh_waves(model_defs: DataFrame) -> DataFrame:
    """Assign each model a refresh wave (topological level), unless it is in or downstream of a cycle."""
    nodes = model_defs.select(
        F.explode(F.concat(F.array("node"), "upstream", "downstream")).alias("node")
    ).distinct()
    readiness = (
        F.when(F.col("cyclic"), "cyclic")
        .when(F.isnull("depth"), "blocked")
        .otherwise("ready")
    )
    return graph.compute_topological_levels(
        nodes, _get_distinct_edges(model_defs)
    ).select(
        F.col("node").alias("model_name"),
        readiness.alias("readiness"),
        F.col("depth").alias("wave"),
    )


def find_pii_exposure(model_defs: DataFrame) -> DataFrame:
    """Find models that are downstream of a PII model but not flagged as PII, with the nearest PII source."""
    reachable = graph.find_nearest_origins(
        model_defs.where("pii").select("node").distinct(),
        _get_distinct_edges(model_defs),
    )
    exposed = reachable.where(F.col("hops") > 0).join(
        model_defs.select("node").distinct(), "node", "left_semi"
    )
    return exposed.select(
        F.col("node").alias("model_name"),
        F.col("origin").alias("nearest_source"),
        "hops",
    )


def _extract_edge_declarations(model_defs: DataFrame) -> DataFrame:
    outgoing_edges = model_defs.select(
        "node", F.explode("downstream"), F.lit("upstream")
    )
    incoming_edges = model_defs.select(
        F.explode("upstream"), "node", F.lit("downstream")
    )
    return outgoing_edges.union(incoming_edges).toDF("source", "target", "side")


def _get_distinct_edges(model_defs: DataFrame) -> DataFrame:
    return _extract_edge_declarations(model_defs).select("source", "target").distinct()


def _endpoint_columns() -> list[Column]:
    return [
        F.col("source").alias("upstream_model"),
        F.col("target").alias("downstream_model"),
    ]
