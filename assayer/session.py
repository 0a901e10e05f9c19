"""Spark session configuration and shared scratch storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Required for correct results: RFC 8259 allows duplicate JSON keys, and the last value is used.
_REQUIRED = {"spark.sql.variant.allowDuplicateKeys": "true"}

_AT_STARTUP = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A load runs many short jobs, so skip per-column call site capture and enlarge the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_TUNING = {
    # The planner estimates size from compressed files and ignores explode. Keep the static threshold low
    # so that larger join sides are broadcast only after AQE has measured their actual size.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Split skewed join partitions even if the downstream operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because streaming state outgrows the heap when late rows cannot be dropped.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings to pass to build_session for tables of up to a few gigabytes. They do not affect results.
SMALL_TABLES = {
    "spark.sql.shuffle.partitions": "8",
    # Listing a few years of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
    # Keep small shuffles parallel across cores, which matters when writing many daily files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Parsing a megabyte of compressed documents costs far more than opening a file.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "4m",
    # Lower the skew thresholds: with so few partitions, a skewed one is neither large nor many times the median.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Storage path of each DataFrame materialized by this process. Only these paths are deleted on release.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's tuning. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("assayer").config(
        map={**_AT_STARTUP, **(settings or {})}
    )
    return _apply_default_config(
        (builder.master(master) if master else builder).getOrCreate(),
        _REQUIRED | _TUNING,
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the config required for correct results, unless it is already set. No tuning is applied."""
    return _apply_default_config(spark, _REQUIRED)


@contextmanager
def at_most(spark: SparkSession, setting: str, limit: int) -> Iterator[None]:
    """Cap a numeric setting at ``limit`` for jobs started in the block. A configured value <= 0 means unlimited."""
    original_value = int(spark.conf.get(setting))
    spark.conf.set(setting, original_value if 0 < original_value < limit else limit)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit short-lived streams started in the block to at most one state store partition per core.

    Unlike batch partitions, state partitions are never coalesced, and each commits files in every micro-batch.
    """
    return at_most(
        spark, "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request garbage collection on the executors to return unused heap memory to the OS.

    The JVM retains heap allocated for earlier jobs, and Python workers share the same container memory limit.
    This launches one short task per core, so it may miss some executors on a busy cluster.
    """
    num_cores = spark.sparkContext.defaultParallelism
    gc_call = F.reflect(F.lit("java.lang.System"), F.lit("gc"))
    spark.range(0, num_cores, numPartitions=num_cores).select(gc_call).write.format(
        "noop"
    ).mode("append").save()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder in this application's part of ``spark.checkpoint.dir``, which every executor can reach."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = (checkpoint_dir or _ensure_checkpoint_dir(spark)).rstrip("/")
    return f"{root}/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    ``options`` are passed to the Parquet writer.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**(options or {})).parquet(scratch_dir)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)
    _materialized_paths[materialized_df] = scratch_dir
    _intermediates.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metric(
    rows: DataFrame, metric: Column, replacing: DataFrame | None = None
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric computed in the same pass.

    Iterative jobs can pass their previous state as ``replacing`` to release it once the new state is written.
    """
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    if replacing is not None:
        release_materialized(replacing)
    return materialized_df, observation.get.get("measure")


def materialize_result(compute: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize ``compute(*args)`` and release its materialized intermediates, even on failure."""
    intermediates, result_df = [], None
    token = _intermediates.set(intermediates)
    try:
        result_df = materialize(compute(*args))
    finally:
        _intermediates.reset(token)
        release_materialized(*(df for df in intermediates if df is not result_df))
    _intermediates.get([]).append(result_df)
    return result_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored.

    Released DataFrames and any plans derived from them can no longer be read.
    """
    for df in dfs:
        if scratch_dir := _materialized_paths.pop(df, None):
            spark = df.sparkSession
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage. Unlike :func:`materialize`, this preserves partitions and their order."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = new_scratch_path(rows.sparkSession, "checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literal values."""
    return spark.range(0, 1, numPartitions=1).select(
        [F.lit(value).alias(name) for name, value in values.items()]
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _apply_default_config(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="assayer-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()
