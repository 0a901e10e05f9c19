"""Cluster coins by size, liquidity and volatility, for use in reports and audit thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from assayer.functions.days import previous_day_value
from assayer.functions.predicates import all_of, is_usable
from assayer.model import METRICS
from assayer.session import create_single_row_df

FEATURES = ["typical_move", "log_cap", "log_turnover"]


def build_coin_features(gold_df: DataFrame, min_daily_returns: int = 20) -> DataFrame:
    """Build features for each coin with enough daily returns, using exact medians for robustness to outliers."""
    return (
        gold_df.where(all_of(map(is_usable, METRICS)))
        .withColumn(
            "move", F.abs(F.log(F.col("price_usd") / previous_day_value("price_usd")))
        )
        .groupBy("coin_id")
        .agg(
            F.count("move").alias("moves"),
            F.median("move").alias("typical_move"),
            F.log(F.median("market_cap_usd")).alias("log_cap"),
            F.log(F.median(F.col("volume_usd") / F.col("market_cap_usd"))).alias(
                "log_turnover"
            ),
        )
        .where(F.col("moves") >= min_daily_returns)
        .drop("moves")
    )


def train(traits: DataFrame, segment_count: int = 4, seed: int = 1) -> DataFrame:
    """Fit k-means on the standardised features. Return one row with means, scales, ``centres`` and a ``trained`` flag."""
    scaling_stats = traits.agg(
        F.count("*").alias("coin_count"),
        F.array([F.zeroifnull(F.avg(feature)) for feature in FEATURES]).alias("means"),
        F.array([_feature_stddev(feature) for feature in FEATURES]).alias("scales"),
    ).first()
    centroids = [[0.0] * len(FEATURES)]
    if scaling_stats.coin_count:
        vectors_df = traits.select(
            array_to_vector(F.array(_standardise_features(scaling_stats))).alias(
                "features"
            )
        )
        kmeans_model = KMeans(k=segment_count, seed=seed, maxIter=50, tol=1e-3).fit(
            vectors_df
        )
        centroids = sorted(
            centroid.tolist() for centroid in kmeans_model.clusterCenters()
        )
    model_params = {
        "traits": FEATURES,
        "means": scaling_stats.means,
        "scales": scaling_stats.scales,
        "centres": centroids,
    }
    return create_single_row_df(
        traits.sparkSession, trained=scaling_stats.coin_count > 0, **model_params
    )


def assign(traits: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``segment``, the index of the centroid nearest to each coin."""
    model_row = model_df.first()
    scaled_features = _standardise_features(model_row)
    distances = F.array(
        [
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in model_row.centres
        ]
    )
    return traits.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _feature_stddev(feature: str) -> Column:
    # Floating-point error can give a constant feature a tiny nonzero standard deviation.
    return F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)).otherwise(0.0)


def _standardise_features(scaling_stats: Row) -> list[Column]:
    return [
        (F.col(feature) - mean) / scale if scale else F.lit(0.0)
        for feature, mean, scale in zip(
            FEATURES, scaling_stats.means, scaling_stats.scales
        )
    ]
