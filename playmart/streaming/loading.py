"""Streaming ingestion of landing files into staging and the star schema, and events into facts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.relational import union_batches, union_labelled
from playmart.plans.incremental import DAILY_SONGPLAYS, STAR_UPDATES, merge_songplays
from playmart.schemas import STAGING_EVENTS
from playmart.scratch import temporary_results
from playmart.sources.commits import Commit
from playmart.sources.hidden_files import list_hidden_files, read_hidden_files
from playmart.sources.json_files import stream_lines
from playmart.sources.staging import LOADED_FILES, Source, staging_new_files
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import start
from playmart.tables import Partitioning, TableSpec, fields

DAILY_EVENTS = TableSpec(
    "daily_events", STAGING_EVENTS.fields, partitioning=Partitioning.by_day("ts")
)

_STORED_BATCHES = TableSpec("daily_events_batches", fields(batch_id="bigint"))


def stream_load_event_log(
    log_source: Source,
    warehouse: Warehouse,
    every: str | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Stage each log file once on arrival, quarantining bad records with their file and line."""
    return _start_ingest_stream(
        "staging", [log_source], warehouse, {}, every, max_bytes
    )


def stream_deliveries(
    sources: Sequence[Source],
    warehouse: Warehouse,
    every: str | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Stage each log or catalog file in `sources` once on arrival and update the star schema.

    Writes to the same tables as the batch loads and skips files they have already staged.
    A play that arrives before its song is added to the fact table once the song arrives.
    """
    return _start_ingest_stream(
        "star", sources, warehouse, STAR_UPDATES, every, max_bytes
    )


def stream_songplays(
    events: DataFrame,
    warehouse: Warehouse,
    catalog: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Merge plays into `daily_songplays`, ignoring duplicates however late they arrive."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_songplays(warehouse, batch_df, catalog)

    return start(events, warehouse, DAILY_SONGPLAYS.name, merge_batch, every)


def stream_events_and_songplays(
    events: DataFrame,
    warehouse: Warehouse,
    catalog: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Merge plays like `stream_songplays` and append each batch to `daily_events` exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Commit(warehouse) as commit:
            if (
                warehouse.read(_STORED_BATCHES)
                .filter(F.col("batch_id") == batch_id)
                .isEmpty()
            ):
                merge_songplays(warehouse, batch_df, catalog)
                commit.append(DAILY_EVENTS, batch_df)
                batch_id_df = warehouse.spark.range(
                    batch_id, batch_id + 1, numPartitions=1
                )
                commit.append(_STORED_BATCHES, batch_id_df.toDF("batch_id"))

    return start(events, warehouse, DAILY_EVENTS.name, write_batch, every)


def _start_ingest_stream(
    name_prefix: str,
    sources: Sequence[Source],
    warehouse: Warehouse,
    update_handlers: Mapping[TableSpec, Callable[[Warehouse, DataFrame], object]],
    every: str | None,
    max_bytes: int | None,
) -> StreamingQuery:
    spark = warehouse.spark

    def ingest_source(source: Source, *streamed_lines: DataFrame) -> None:
        loaded = warehouse.read(LOADED_FILES, [source.name])
        pending_files = list_hidden_files(spark, source.root).join(
            loaded, "file_path", "left_anti"
        )
        lines = union_batches(
            [read_hidden_files(pending_files, source.root), *streamed_lines]
        )
        if not lines.isEmpty():
            with staging_new_files(warehouse, source, lines) as records:
                if handler := update_handlers.get(source.spec):
                    handler(warehouse, records)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        for source in sources:
            ingest_source(
                source, batch_df.filter(F.col("source") == source.name).drop("source")
            )

    # Spark's file source ignores hidden files, so they would never trigger a batch on their own.
    streams = {
        source.name: stream_lines(spark, source.root, max_bytes) for source in sources
    }
    streams["clock"] = spark.readStream.format("rate").load().select()
    if not every:
        with temporary_results(spark):
            for source in sources:
                ingest_source(source)
    name = "_".join([name_prefix, *(source.name for source in sources)])
    return start(
        union_labelled(streams, "source"), warehouse, name, ingest_batch, every
    )
