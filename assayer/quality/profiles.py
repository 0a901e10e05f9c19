"""Low-cost approximate data profiling, for use between full audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import is_finite
from assayer.model import METRICS
from assayer.operators.staging import with_snapshot_fields

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def daily_quantiles(gold_df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute exact counts and approximate quantiles of the finite values per day and metric.

    The relative rank error is at most ``1 / accuracy``.
    """
    finite_value = F.when(is_finite("value"), F.col("value"))
    quantiles = F.percentile_approx(finite_value, list(_QUANTILES.values()), accuracy)
    return (
        gold_df.unpivot("as_of_date", METRICS, "metric", "value")
        .groupBy("as_of_date", "metric")
        .agg(
            F.count(finite_value).alias("value_count"),
            F.count_if(finite_value.isNull()).alias("skipped_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def sample_objects(
    objects_df: DataFrame, object_count: int, target_size: int = 11_000, seed: int = 0
) -> DataFrame:
    """Return paths and metrics for a uniform sample of about ``target_size`` objects, or all if there are no more.

    Sampling is based on a hash of the path, so it is deterministic across reruns and task retries, and only
    sampled objects are parsed. The sample size varies by about ``sqrt(target_size)``.
    """
    if object_count > target_size:
        normalized_hash = (
            F.shiftrightunsigned(F.xxhash64("object_path", F.lit(seed)), 1) / 2.0**63
        )
        objects_df = objects_df.where(normalized_hash < target_size / object_count)
    return with_snapshot_fields(objects_df, METRICS).select("object_path", *METRICS)


def compute_null_rates(sample_df: DataFrame, object_count: int) -> DataFrame:
    """Compute the null rate of each metric in the sample."""
    metric_stats = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(object_count).cast("long").alias("object_count"),
            F.count("*").alias("sample_size"),
            F.avg(F.isnull(metric).cast("double")).alias("null_share"),
        )
        for metric in METRICS
    ]
    return sample_df.agg(F.array(metric_stats).alias("shares")).select(
        F.inline("shares")
    )
