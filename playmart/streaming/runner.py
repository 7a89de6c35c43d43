"""Helpers for starting streaming jobs and replaying staged events through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.scratch import new_folder, temporary_results
from playmart.session import TABLE_COMPRESSION
from playmart.sources.dataset import DATED_EVENTS_SCHEMA, split_deliveries
from playmart.sources.warehouse import Warehouse

StreamJob = Callable[[DataFrame, Warehouse], StreamingQuery]


def event_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream typed events, including `file_date`, from the Parquet files in `landing_dir`."""
    return spark.readStream.schema(DATED_EVENTS_SCHEMA).parquet(landing_dir)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` at trigger interval `every` or, if unset, over all available input.

    The checkpoint is stored in the warehouse under `name` to keep batch ids and tables in sync.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(warehouse.spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_and_clean_up
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{warehouse.location}/_streams/{name}")


def replay(
    events: DataFrame, warehouse: Warehouse, job: StreamJob, batches: int = 3
) -> None:
    """Replay staged events in delivery order through a job that has not run in `warehouse` yet.

    The job stops after each batch and resumes from its checkpoint, as it would under a scheduler.
    """
    landing_dir = new_folder(warehouse.spark, "landing")
    for batch_df in split_deliveries(events, batches):
        batch_df.write.mode("append").parquet(
            landing_dir, compression=TABLE_COMPRESSION
        )
        job(event_stream(warehouse.spark, landing_dir), warehouse).awaitTermination()
