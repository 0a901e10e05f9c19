"""Tests for the built-in queries and pipeline on Parquet tables. Injected toxic text and questions are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assayer.llm import queries, sql
from assayer.llm.tables import QUALITY_HOLDOUT, TOXIC_HOLDOUT, read_documents
from assayer.llm.token_files import read_token_files
from assayer.session import materialize
from tests.comparison import assert_matches_sql
from tests.helpers import make_df, collect_sorted_rows, list_scratch_tables
from tests.llm.corpora import documents, mutate_text, generate_text

CLASSIFIERS = [
    (queries.toxicity_scores, TOXIC_HOLDOUT),
    (queries.quality_scores, QUALITY_HOLDOUT),
]


def write_corpus(spark, data_dir, rows, labels=(), benchmark=()):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, benchmark, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def read_texts(data_dir, table):
    return [
        tuple(row.values())[:2]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def test_near_duplicate_groups_match_exact_join(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_dir),
        sql.NEAR_DUPLICATE_GROUPS,
        medium_dir,
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    benchmark_items = [text for _, text in read_texts(medium_dir, "benchmark")]
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in read_texts(medium_dir, "documents")
    ]
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
    ) == sorted(expected)


def test_replaces_all_pii_and_leaves_other_documents_unchanged(spark, medium_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    pseudonymized = dict(
        collect_sorted_rows(
            queries.pseudonymized_documents(spark, medium_dir), "doc_id", "text"
        )
    )
    for doc_id, text in read_texts(medium_dir, "documents"):
        pii_values = pii_pattern.findall(text)
        assert not any(value in pseudonymized[doc_id] for value in pii_values) and bool(
            pii_values
        ) == (pseudonymized[doc_id] != text)


@pytest.mark.parametrize(("query", "held_out"), CLASSIFIERS, ids=["toxic", "quality"])
def test_classifiers_have_high_holdout_recall_for_both_classes(
    spark, large_dir, query, held_out
):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    accuracy = F.avg((F.col("predicted") == F.col(held_out.label)).cast("int"))
    predictions_df = query(spark, large_dir).where("held_out").join(labels_df, "doc_id")
    recalls = collect_sorted_rows(predictions_df.groupBy(held_out.label).agg(accuracy))
    assert len(recalls) == 2 and min(recall for _, recall in recalls) > 0.85


@pytest.mark.parametrize(("query", "held_out"), CLASSIFIERS, ids=["toxic", "quality"])
def test_scores_are_independent_of_holdout_labels_extra_columns_and_partitioning(
    spark, small_dir, tmp_path, query, held_out
):
    label = F.col(held_out.label)
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        held_out.label, F.when(held_out.holds(), 1 - label).otherwise(label)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    projected_df = read_documents(spark, small_dir).select("doc_id", "text")
    projected_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, small_dir)
    )


def test_each_pipeline_stage_removes_only_expected_rows(spark, tmp_path):
    benchmark_item = generate_text("item", 30)
    clean = [
        (
            doc_id,
            generate_text(doc_id, 60),
            ["web", "web", "web", "books", None][doc_id % 5],
        )
        for doc_id in range(200)
    ]
    edge_cases = [
        (300, None, "web"),
        (301, "", "web"),
        (302, generate_text(302, 9_000), "long"),
        (None, generate_text(303, 60), "books"),
    ]
    toxic = [
        (doc_id, f"{generate_text(doc_id, 60)} you stupid vile idiot", "web")
        for doc_id in range(400, 430)
    ]
    duplicates = [
        (500 + doc_id, mutate_text(text, doc_id, doc_id % 2), "web")
        for doc_id, text, _ in clean[:20]
    ]
    contaminated = [
        (doc_id, f"{generate_text(doc_id, 60)} {benchmark_item}", "web")
        for doc_id in range(600, 610)
    ]
    labels = [(row[0], 1, int(row in toxic)) for row in clean[:90] + toxic[:15]]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + clean[:1] + edge_cases + toxic + duplicates + contaminated,
        labels,
        [(0, benchmark_item)],
    )

    docs_df = read_documents(spark, data_dir)
    expected_by_stage = [
        clean + clean[:1] + edge_cases + duplicates + contaminated,
        clean + edge_cases + contaminated,
        clean + edge_cases,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert collect_sorted_rows(docs_df) == collect_sorted_rows(
            documents(spark, expected)
        )

    mixed_df = materialize(corpus_pipeline.mix_sources(spark, docs_df, data_dir))
    counts = dict(collect_sorted_rows(mixed_df.groupBy("source").count()))
    assert (
        mixed_df.columns == docs_df.columns
        and counts[None] == 40
        and counts["books"] > 30
        and counts["web"] < 120
    )
    tables_before = list_scratch_tables(spark)
    index_df = corpus_pipeline.run(spark, data_dir)
    assert (
        len(list_scratch_tables(spark) - tables_before) == 1
        and not read_documents(spark, data_dir).isEmpty()
    )
    assert collect_sorted_rows(
        read_token_files(spark, index_df.first().folder), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
