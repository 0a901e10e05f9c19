"""Shared sink utilities for streaming jobs: checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from assayer.session import cached
from assayer.sources.lake import Lake
from assayer.sources.versioned import Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of a named streaming job, with its rows cached for reuse."""

    job: str
    query_id: str
    number: int
    rows: DataFrame

    def apply_once(self, table: Table, update_fn: Callable[[Table], Table]) -> Table:
        """Publish ``update_fn(table)`` unless this batch is already committed, and return the current table.

        Spark replays a batch after a crash. The batch id is committed together with the data, so each table
        can detect a replay independently. A new checkpoint has a new query id and restarts the batch ids.
        """
        last_query_id, last_batch_id = table.notes.get(self.job, (None, -1))
        if last_query_id == self.query_id and last_batch_id >= self.number:
            return table
        return update_fn(table).publish(**{self.job: (self.query_id, self.number)})


def build_lake_writer(
    stream_df: DataFrame,
    lake: Lake,
    job_name: str,
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``process_batch`` and checkpoints to the lake.

    The caller sets the trigger and starts the query.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        view_name = f"batch_{uuid.uuid4().hex}"
        # This coalesce merges no partitions. It hides the batch's sort order, which prevents Spark from caching it.
        with cached(batch_df.coalesce(2**31 - 1)) as cached_df:
            # State is committed only after the whole batch is read, so force a read even if no table needs the rows.
            cached_df.count()
            # The stream's session may have AQE disabled, so pass the rows to the lake's session through a view.
            cached_df.createGlobalTempView(view_name)
            try:
                process_batch(
                    MicroBatch(
                        job_name,
                        query_id,
                        batch_id,
                        lake.spark.table(f"global_temp.{view_name}"),
                    )
                )
            finally:
                lake.spark.catalog.dropGlobalTempView(view_name)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    return writer.option("checkpointLocation", f"{lake.root}/checkpoints/{job_name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
