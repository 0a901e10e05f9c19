"""Corpus pipeline: toxicity filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes the session, the previous stage's output documents, and the input table directory.
All stages but the last preserve the input schema, including any extra columns. Null and empty texts pass the
filters but are dropped during mixing because they have no tokens. Duplicate rows are deduplicated, long texts
are not truncated, and empty input produces empty output.

Stages that run Python workers first trigger executor GC to release unused heap left by earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.decontamination import drop_contaminated
from assayer.llm.mixing import MixtureConfig, mix_documents
from assayer.llm.near_duplicates import drop_near_duplicates
from assayer.llm.tables import (
    TOXIC_HOLDOUT,
    read_benchmark,
    read_documents,
    read_training_labels,
)
from assayer.llm.token_files import read_token_files, write_token_files
from assayer.llm.tokenizing import load_default_encoder
from assayer.llm.toxicity import drop_toxic, fit_toxicity
from assayer.session import (
    materialize_result,
    release_materialized,
    trigger_executor_gc,
    new_scratch_path,
)

# No upsampling, which would reintroduce duplicates. The largest sources are downsampled to drop 10% of all tokens.
MIXTURE = MixtureConfig(target_entropy=1.0, max_epochs=1.0, budget=0.9)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a weakly supervised classifier on the documents and drop those it flags as toxic."""
    trigger_executor_gc(spark)
    return drop_toxic(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir, TOXIC_HOLDOUT))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    trigger_executor_gc(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including variants with different numbers, names or units."""
    trigger_executor_gc(spark)
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources as evenly as ``MIXTURE`` allows."""
    return mix_documents(docs, MIXTURE)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's start offset, length, checksum and output ``folder``."""
    trigger_executor_gc(spark)
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(docs, output_dir, load_default_encoder())
    return read_token_files(spark, output_dir, with_ids=False).withColumn(
        "folder", F.lit(output_dir)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    A stage's scratch tables and materialized input are released when it finishes, so the shared directory holds
    at most two stages' documents at a time. Only the token files and their index remain at the end.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_result(stage, spark, docs, sf_dir)
        release_materialized(stage_input)
    return docs
