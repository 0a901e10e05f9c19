"""Parquet file stream sources, and replay of input tables through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayer.session import limit_state_partitions, new_scratch_path
from assayer.sources.files import HadoopFileStore
from assayer.sources.schemas import SCHEMAS
from assayer.sources.tables import read_table
from assayer.streaming.sinks import run_available_now


def read_input_stream(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using an input table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", "true")
        .parquet(input_dir)
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: list[str],
    job: Callable[..., DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay recorded tables through a streaming job, with one input stream per table.

    Each table's rows are distributed unchanged across the batches regardless of event time, so every batch
    contains late data. The job stops after each batch and resumes from its checkpoint.
    """
    store = HadoopFileStore(spark, new_scratch_path(spark, "replay"))
    for table in tables:
        df = read_table(spark, data_dir, table).withColumn(
            "delivery", F.monotonically_increasing_id() % num_batches
        )
        df.write.partitionBy("delivery").parquet(f"{store.root}/due/{table}")
        store.make_folder(f"inbox/{table}")

    writer = job(
        *[
            read_input_stream(spark, f"{store.root}/inbox/{table}", table)
            for table in tables
        ]
    )
    for batch_index in range(num_batches):
        for table in tables:
            if store.exists(pending_dir := f"due/{table}/delivery={batch_index}"):
                store.move(pending_dir, f"inbox/{table}/{batch_index}")
        with limit_state_partitions(spark):
            run_available_now(writer)
