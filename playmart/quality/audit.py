"""Source data audit used to choose the star schema's data types, column lengths and keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.operators import profiling
from playmart.operators.relational import sort_by_count, union_labelled
from playmart.plays import filter_plays
from playmart.quality import lenient
from playmart.quality.raw_fields import profile_sources
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.scratch import materialize
from playmart.sources.json_files import load_json_auto, load_json_paths, read_lines
from playmart.sources.warehouse import Warehouse
from playmart.tables import TableSpec, fields

# Maps each report section to the column that is summed in the summary.
SECTION_TOTALS = {
    "profile_sources": "missing",
    "page_counts": "events",
    "key_frequencies": "row_count",
    "busiest_timestamps": "plays",
    "profile_lenient_songplays": "missing",
    "most_repeated_songplays": "copies",
}


def page_counts(events: DataFrame) -> DataFrame:
    """Count events per page, to help identify which pages are song plays."""
    return profiling.value_counts(events, "page", "events")


def key_frequencies(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows per value of the three candidate dimension keys, most frequent first."""
    sources_by_key = {
        "userid": filter_plays(events),
        "song_id": catalog,
        "artist_id": catalog,
    }
    counts = {
        key: profiling.value_counts(df, key).select(
            F.col(key).cast("string").alias("key_value"), "row_count"
        )
        for key, df in sources_by_key.items()
    }
    return sort_by_count(
        union_labelled(counts, "key_name"), "row_count", ["key_name", "key_value"]
    )


def busiest_timestamps(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` timestamps with the most plays, to show that `ts` is not a unique key."""
    return profiling.key_frequencies(filter_plays(events), ["ts"], "plays").limit(k)


def run_source_audit(
    warehouse: Warehouse, log_root: str, json_paths: Sequence[str], catalog_root: str
) -> dict[str, DataFrame]:
    """Audit both source directories, write each section to `audit_<section>` and return them."""
    spark = warehouse.spark
    events = materialize(
        load_json_paths(spark, log_root, STAGING_EVENTS, json_paths, strict=False)
    )
    catalog = materialize(
        load_json_auto(spark, catalog_root, STAGING_SONGS, strict=False)
    )
    candidate_facts = materialize(lenient.build_songplays_lenient(events, catalog))
    sections = {
        "profile_sources": profile_sources(
            read_lines(spark, log_root), read_lines(spark, catalog_root)
        ),
        "page_counts": page_counts(events),
        "key_frequencies": key_frequencies(events, catalog),
        "busiest_timestamps": busiest_timestamps(events),
        "profile_lenient_songplays": lenient.profile_lenient_songplays(candidate_facts),
        "most_repeated_songplays": lenient.most_repeated_songplays(candidate_facts),
    }
    return {
        name: warehouse.store(TableSpec(f"audit_{name}", fields(**dict(df.dtypes))), df)
        for name, df in sections.items()
    }


def audit_summary(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Return each section's row count and the sum of its main metric."""
    summaries = {
        name: df.agg(
            F.count("*").alias("row_count"), total(SECTION_TOTALS[name]).alias("total")
        )
        for name, df in sections.items()
    }
    return union_labelled(summaries, "section")
