"""Holdout splits and readers for the corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HoldoutSplit:
    """A hash-based split that excludes ``label`` from training where ``crc32(doc_id) % folds == remainder``."""

    label: str
    folds: int
    remainder: int

    def holds(self) -> Column:
        """Return whether a row's ``doc_id`` is in the holdout set. Null ids are never held out."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )


TOXIC_HOLDOUT = HoldoutSplit("toxic", folds=5, remainder=0)
QUALITY_HOLDOUT = HoldoutSplit("quality", folds=3, remainder=1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``item_id`` and ``text`` of the benchmark items."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, holdout: HoldoutSplit
) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the documents outside the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.where(~holdout.holds()).select(
        "doc_id", F.col(holdout.label).alias("label")
    )
