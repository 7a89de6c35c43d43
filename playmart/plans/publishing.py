"""Publishing the star schema to consumers: validated, denormalized, or bucketed for joins."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import scratch
from playmart.functions.times import calendar_parts
from playmart.operators.constraints import first_invalid_column
from playmart.operators.joins import KeyDistribution, star_join
from playmart.operators.profiling import value_counts
from playmart.operators.relational import count_by, distinct_rows
from playmart.operators.text_codes import DictionaryEncoder
from playmart.plans import star
from playmart.plans.dimensions import min_per_key
from playmart.schemas import FACT_COLUMNS, FACT_FIELDS, STAR_TABLES
from playmart.session import (
    TABLE_COMPRESSION,
    estimated_bytes,
    fits_broadcast,
    tasks_for,
)
from playmart.sources.layout import grouped_for_writing
from playmart.sources.warehouse import Warehouse, reset_tables
from playmart.tables import TableSpec, fields

PUBLISHED_SONGPLAYS = TableSpec("published_songplays", FACT_FIELDS)
REJECTED_SONGPLAYS = TableSpec(
    "rejected_songplays", FACT_FIELDS + fields(broken_column="string")
)

_MIN_BUCKETS = 8
_LOG_BYTES_PER_BUCKET = 128 * 2**20


def publish_checked_songplays(warehouse: Warehouse, facts: DataFrame) -> None:
    """Publish the facts that satisfy the schema constraints, and quarantine the rest unchanged."""
    invalid_column = first_invalid_column(FACT_FIELDS)
    checked = scratch.materialize(facts.withColumn("broken_column", invalid_column))
    warehouse.overwrite(
        REJECTED_SONGPLAYS, checked.filter(F.isnotnull("broken_column"))
    )
    publish(warehouse, PUBLISHED_SONGPLAYS, checked.filter(F.isnull("broken_column")))
    scratch.release(checked)


def publish(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> None:
    """Atomically publish `df` under the name of `spec`.

    The rows are written to a new release table, and the view that readers query is repointed to it
    in one durable step. Earlier releases are retained for in-flight queries and rollback.
    """
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
    release_spec = replace(spec, name=f"{spec.name}_{timestamp}")
    warehouse.overwrite(release_spec, df)
    warehouse.show_as(spec, release_spec)


def build_wide_songplays(
    facts: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return exactly one row per fact, with its title, artist name, gender and calendar fields.

    Dimension keys are not unique, so each attribute takes its minimum value per key. Title and
    artist name are looked up per distinct (`song_id`, `artist_id`) pair in the facts, so adding
    both shuffles the facts at most once.
    """
    facts = scratch.materialize(facts.select(*FACT_COLUMNS), TABLE_COMPRESSION)
    id_columns = ["song_id", "artist_id"]

    def pack_ids(df: DataFrame) -> DataFrame:
        """Pack the id columns into a struct, which makes the join key null-safe."""
        return df.withColumn("_ids", F.struct(*id_columns)).drop(*id_columns)

    artist_names = artists.withColumnRenamed("name", "artist_name")
    lookups = [
        (min_per_key(songs, "song_id", "title"), ["song_id"], "left"),
        (min_per_key(artist_names, "artist_id", "artist_name"), ["artist_id"], "left"),
    ]
    song_lookup = scratch.materialize(
        pack_ids(star_join(distinct_rows(facts, id_columns), lookups, costly=True))
    )
    gender_lookup = scratch.materialize(min_per_key(users, "user_id", "gender"))

    encoder = DictionaryEncoder(facts, star.DICTIONARY_ENCODED_COLUMNS)
    wide = KeyDistribution(facts, ["user_id"]).join(
        gender_lookup, "left", derived=pack_ids(encoder.shorten(facts))
    )
    song_distribution = KeyDistribution(pack_ids(facts), ["_ids"], tasks_for(facts))
    if fits_broadcast(song_lookup):
        wide = song_distribution.join(song_lookup, derived=wide)
    else:
        wide = song_distribution.gather(
            song_lookup, ["user_id", "start_time"], "_salt", derived=wide
        )
    wide = encoder.restore(wide).select("*", "_ids.*")
    date_parts = calendar_parts("start_time")
    return wide.select(*FACT_COLUMNS, "title", "artist_name", "gender").withColumns(
        {name: date_parts[name] for name in ("year", "month", "hour", "weekday")}
    )


def export_by_month(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory partitioned by `year` and `month`, and read it back."""
    partition_columns = ["year", "month"]
    with scratch.temporary_results(df.sparkSession):
        # A materialized copy is much smaller than a shuffle, and can mostly be written without one.
        materialized = scratch.materialize(df, TABLE_COMPRESSION)
        with grouped_for_writing(
            materialized.withColumn("_split", F.struct(*partition_columns)), "_split"
        ) as grouped:
            writer = grouped.drop("_split").write.partitionBy(*partition_columns)
            writer.parquet(path, compression=TABLE_COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_keyed_layout(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    buckets: int | None = None,
) -> dict[TableSpec, DataFrame]:
    """Rebuild the star schema, bucketed by its distribution keys and sorted by its sort keys.

    All tables use the same bucket count, which by default scales with the log size, so facts join
    songs without a shuffle. A skewed bucket is written by several tasks as sorted files, but a
    bucketed join reads it in a single task: check `key_skew` before choosing this layout.
    """
    default_buckets = max(
        _MIN_BUCKETS, estimated_bytes(events) // _LOG_BYTES_PER_BUCKET
    )
    max_buckets = int(
        warehouse.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    buckets = buckets or min(default_buckets, max_buckets)
    bucketed_specs = {
        spec: replace(spec, buckets=buckets, partitioning=None) for spec in STAR_TABLES
    }
    reset_tables(warehouse, list(bucketed_specs.values()))
    return star.build_star(
        events, catalog, lambda spec, df: warehouse.store(bucketed_specs[spec], df)
    )


def rows_per_song(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count rows per song id in both tables. Bucketed tables shuffle only partial counts."""
    # Grouping directly by the bucket column would make one task read a hot key's entire bucket.
    fact_counts = count_by(songplays, [F.struct("song_id").alias("key")], "fact_rows")
    return fact_counts.select("key.song_id", "fact_rows").join(
        value_counts(songs, "song_id", "song_rows").hint("merge"), "song_id"
    )
