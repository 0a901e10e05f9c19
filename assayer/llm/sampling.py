"""Deterministic, size-limited document sampling for model training. Only the sampled texts are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import text_or_empty
from assayer.session import materialize

SAMPLE_DOCUMENTS = 10_000


def sample_texts(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct ``text`` values by lowest hash. The hash is returned as ``key``."""
    keyed_df = docs.select(F.xxhash64("text").alias("key"), "text")
    max_key = (
        keyed_df.select("key")
        .distinct()
        .orderBy("key")
        .limit(limit)
        .agg(F.max("key"))
        .first()[0]
    )
    return _deduplicate_by_key(keyed_df.where(F.col("key") <= F.lit(max_key)))


def sample_labelled(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled documents and return their ``key``, ``label`` and ``text``.

    ``labels`` has the columns ``doc_id`` and ``label`` (0 or 1). Rows with a null in either column are ignored,
    as are documents with conflicting labels.
    """
    valid_labels = (
        labels.where(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .where(F.col("label").isin(0.0, 1.0))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = materialize(
        valid_labels.withColumn("key", F.xxhash64("doc_id")).orderBy("key").limit(limit)
    )
    return _deduplicate_by_key(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        "label",
    )


def _deduplicate_by_key(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy("key", *extra_keys).agg(F.max(text_or_empty()).alias("text"))
