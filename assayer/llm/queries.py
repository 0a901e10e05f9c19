"""Queries that apply the corpus operators to a directory of tables. Each processes the full text of every document."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.decontamination import mark_contaminated
from assayer.llm.licenses import scan_licenses
from assayer.llm.mixing import plan_mixture
from assayer.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from assayer.llm.pseudonyms import pseudonymize
from assayer.llm.quality import fit_quality, score_quality
from assayer.llm.sampling import SAMPLE_DOCUMENTS, sample_labelled
from assayer.llm.secret_scan import RULES, scan_secrets
from assayer.llm.tables import (
    QUALITY_HOLDOUT,
    TOXIC_HOLDOUT,
    HoldoutSplit,
    read_benchmark,
    read_documents,
    read_training_labels,
)
from assayer.llm.token_files import read_token_files, write_token_files
from assayer.llm.tokenizing import load_default_encoder
from assayer.llm.toxicity import fit_toxicity, score_toxicity
from assayer.session import materialize, new_scratch_path

PSEUDONYM_KEY_ENV_VAR = "ASSAYER_PSEUDONYM_KEY"

_INSECURE_DEMO_KEY = "a public key for trials, which protects nothing"


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license a document declares, with the location and coverage of its notice."""
    return scan_licenses(read_documents(spark, data_dir))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in ``ASSAYER_PSEUDONYM_KEY``."""
    key = os.environ.get(PSEUDONYM_KEY_ENV_VAR)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reverse these pseudonyms.",
            PSEUDONYM_KEY_ENV_VAR,
        )
    return pseudonymize(
        read_documents(spark, data_dir), (key or _INSECURE_DEMO_KEY).encode()
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read back each document's start offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), output_dir, load_default_encoder()
    )
    return read_token_files(spark, output_dir, with_ids=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, TOXIC_HOLDOUT))
    return _build_predictions(score_toxicity(docs, model), TOXIC_HOLDOUT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    return mark_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without negative labels."""
    docs = read_documents(spark, data_dir)
    positive_labels = read_training_labels(spark, data_dir, QUALITY_HOLDOUT).where(
        "label = 1"
    )
    model = fit_quality(
        materialize(sample_labelled(docs, positive_labels, SAMPLE_DOCUMENTS)), docs
    )
    return _build_predictions(score_quality(docs, model), QUALITY_HOLDOUT)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the rule-matched spans, and all ``spans``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mixture with near-uniform source weights, capped at four epochs per source."""
    return plan_mixture(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% Jaccard similarity on four-word shingles and flag the document kept per group."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def _build_predictions(scores: DataFrame, holdout: HoldoutSplit) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        holdout.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
