"""Evaluate the models on holdout data and check for data leakage."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayer.catalog.documents import get_latest_revisions
from assayer.catalog.standard import SEMANTIC_TYPES
from assayer.learning import faults, queries, type_hints, volume
from assayer.learning.segments import FEATURES
from assayer.model import KEY, METRICS
from assayer.sources.tables import read_table, read_tables
from assayer.sql_parts import usable
from tests.comparison import assert_matches_sql, run_sql
from tests.helpers import make_df, collect_sorted_rows

NEW_YEAR = date(2026, 1, 1)


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def test_fault_classifier_holdout_auc(spark, large_dir):
    scores_df = queries.bad_snapshot_classifier(spark, large_dir)
    holdout_labels = run_sql(
        "SELECT coin_id, as_of_date, arg_max(is_bad, review_id) AS bad FROM snapshot_reviews "
        f"WHERE is_bad IS NOT NULL AND as_of_date >= '{NEW_YEAR}' GROUP BY ALL",
        large_dir,
    )
    labeled_pdf = scores_df.toArrow().to_pandas().merge(holdout_labels.to_pandas())
    positive_scores = labeled_pdf.bad_score[labeled_pdf.bad].to_numpy()
    negative_scores = labeled_pdf.bad_score[~labeled_pdf.bad].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.93
    evaluation_df = faults.evaluate_holdout(
        scores_df, read_table(spark, large_dir, "snapshot_reviews"), NEW_YEAR
    )
    assert collect_sorted_rows(evaluation_df) == [
        (len(labeled_pdf), len(positive_scores), pytest.approx(auc))
    ]


def test_fault_model_is_deterministic_and_ignores_holdout_labels(spark, medium_dir):
    gold_df, reviews_df = read_tables(
        spark, medium_dir, "gold_metrics", "snapshot_reviews"
    )
    flipped_df = reviews_df.withColumn(
        "is_bad", F.col("is_bad") != (F.col("as_of_date") >= NEW_YEAR)
    )
    baseline_model = faults.train(faults.build_features(gold_df), reviews_df, NEW_YEAR)
    assert collect_sorted_rows(baseline_model) == collect_sorted_rows(
        faults.train(
            faults.build_features(gold_df).repartition(5), flipped_df, NEW_YEAR
        )
    )


def test_fault_classifier_scores_every_edge_case_row(spark, odd_dir):
    scores_df = queries.bad_snapshot_classifier(spark, odd_dir).where(
        "bad_score BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        scores_df.select(KEY), "SELECT coin_id, as_of_date FROM gold_metrics", odd_dir
    )


def test_forecast_outperforms_naive_baseline(spark, large_dir):
    forecast_pdf = (
        queries.volume_forecast(spark, large_dir)
        .where("volume_usd > 0")
        .toArrow()
        .to_pandas()
    )
    forecast_error, naive_error = (
        np.log(
            forecast_pdf[["forecast_volume", "naive_volume"]].div(
                forecast_pdf.volume_usd, axis=0
            )
        )
        .abs()
        .mean()
    )
    assert forecast_error < 0.8 * naive_error


def test_forecast_does_not_leak_same_day_or_future_data(spark, medium_dir):
    def collect_forecasts(gold_df):
        features_df = volume.evidence(gold_df)
        return collect_sorted_rows(
            volume.forecast(features_df, volume.train(features_df)),
            "as_of_date",
            "coin_id",
            "forecast_volume",
        )

    gold_df = read_table(spark, medium_dir, "gold_metrics")
    cutoff_date = gold_df.agg(F.max("as_of_date")).first()[0] - timedelta(days=14)
    perturbed_df = gold_df.withColumns(
        {
            name: F.col(name)
            * F.when(gold_df.as_of_date >= cutoff_date, 3).otherwise(1)
            for name in METRICS
        }
    )
    pairs = zip(
        collect_forecasts(gold_df), collect_forecasts(perturbed_df), strict=True
    )
    changed_dates = [before[0] for before, after in pairs if before != after]
    assert min(changed_dates) == cutoff_date + timedelta(days=1)


def test_edge_case_rows_with_prior_volume_get_finite_positive_forecasts(spark, odd_dir):
    expected_sql = f"""
        SELECT g.coin_id, g.as_of_date, g.volume_usd, e.volume_usd AS naive_volume
        FROM gold_metrics g ASOF JOIN (FROM gold_metrics WHERE {usable("volume_usd")}) e
          ON e.coin_id = g.coin_id AND g.as_of_date > e.as_of_date
        WHERE g.as_of_date > (SELECT max(as_of_date) - 28 FROM gold_metrics)
    """
    result_df = queries.volume_forecast(spark, odd_dir).where(
        "forecast_volume > 0 AND forecast_volume < double('inf')"
    )
    assert_matches_sql(result_df.drop("forecast_volume"), expected_sql, odd_dir)


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_segments_are_compact_and_converged(spark, request, size):
    coins_pdf = (
        queries.coin_segments(spark, request.getfixturevalue(size))
        .toArrow()
        .to_pandas()
    )
    scaled_features = (coins_pdf[FEATURES] - coins_pdf[FEATURES].mean()) / coins_pdf[
        FEATURES
    ].std()
    centroids = scaled_features.groupby(coins_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == coins_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[coins_pdf.index, coins_pdf.segment].sum()
        <= 0.65 * (scaled_features**2).to_numpy().sum()
    )


def test_segment_features_use_exact_medians_on_edge_case_data(spark, odd_dir):
    expected_sql = f"""
        WITH sound AS (FROM gold_metrics WHERE {" AND ".join(map(usable, METRICS))})
        SELECT s.coin_id, median(abs(ln(s.price_usd / e.price_usd))) AS typical_move,
               ln(median(s.market_cap_usd)) AS log_cap, ln(median(s.volume_usd / s.market_cap_usd)) AS log_turnover
        FROM sound s LEFT JOIN sound e ON e.coin_id = s.coin_id AND e.as_of_date = s.as_of_date - 1
        GROUP BY ALL HAVING count(e.coin_id) >= 20
    """
    result_df = queries.coin_segments(spark, odd_dir).where("segment BETWEEN 0 AND 3")
    assert_matches_sql(result_df.drop("segment"), expected_sql, odd_dir)


def test_type_suggestions_match_holdout_labels(spark, large_dir):
    columns_df = type_hints.extract_named_columns(
        get_latest_revisions(read_table(spark, large_dir, "contract_docs"))
    )
    holdout_df = columns_df.where(
        F.col("committed_at") >= datetime(2025, 12, 1, tzinfo=timezone.utc)
    ).dropna(subset="label")
    suggestions_df = queries.semantic_type_suggestions(spark, large_dir)
    pairs = collect_sorted_rows(
        holdout_df.join(suggestions_df, ["doc_path", "model_pos", "column_pos"]),
        "label",
        "suggested_type",
    )
    assert len(pairs) == holdout_df.count() > 200
    assert sum(label == suggestion for label, suggestion in pairs) / len(pairs) > 0.85


def test_type_suggestions_are_case_insensitive_and_handle_unseen_and_unusual_names(
    spark,
):
    labels = {
        "fee_usd": "currency_usd",
        "is_live": "boolean",
        "desk_id": "identifier",
        "x_id": "identifier",
    }
    training_rows = list(labels.items()) * 5
    model = type_hints.train(
        make_df(spark, training_rows, "column_name string, label string")
    )
    names_df = make_df(
        spark, [("",), ("IS_NEW",), ("Tax_USD",), ("币\n",)], "column_name string"
    )
    suggested_types = [
        semantic_type
        for _, semantic_type in collect_sorted_rows(
            type_hints.suggest_types(names_df, model)
        )
    ]
    assert suggested_types == ["identifier", "boolean", "currency_usd", "identifier"]
    assert all(
        semantic_type in SEMANTIC_TYPES
        for _, semantic_type in collect_sorted_rows(
            type_hints.suggest_types(names_df, model.limit(0))
        )
    )


@pytest.mark.parametrize(
    "query",
    [queries.bad_snapshot_classifier, queries.volume_forecast, queries.coin_segments],
)
def test_model_without_training_data_is_logged_as_untrained(
    spark, empty_dir, caplog, query
):
    with caplog.at_level("INFO", "assayer"):
        query(spark, empty_dir)
    assert "'trained': False" in caplog.text and "defaults" in caplog.text
