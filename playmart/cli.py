"""Run the warehouse's jobs and reports from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.matching import gaps
from playmart.operators.constraints import check_constraints
from playmart.paths import has_content
from playmart.plans import (
    compaction,
    corrections,
    erasure,
    etl,
    incremental,
    publishing,
)
from playmart.quality import audit, deliveries
from playmart.registry import all_queries
from playmart.reports import audience, charts, sessions
from playmart.schemas import (
    ARTISTS,
    FACT_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    USERS,
)
from playmart.scratch import remove_run_folder
from playmart.session import build_session
from playmart.sources.evolution import add_new_staging_columns
from playmart.sources.json_files import read_json_paths
from playmart.sources.json_records import RecordFormat
from playmart.sources.staging import Source
from playmart.sources.warehouse import Warehouse
from playmart.streaming.loading import stream_deliveries

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

# Maps each report name to its function and the warehouse tables it reads.
REPORTS = {
    report.__name__: (report, tables)
    for report, *tables in (
        (charts.top_songs, SONGPLAYS, SONGS),
        (charts.top_songs_by_gender, SONGPLAYS, USERS, SONGS),
        (charts.top_songs_within_gender, SONGPLAYS, USERS),
        (charts.top_artists, SONGPLAYS, ARTISTS),
        (charts.weekly_song_chart, SONGPLAYS),
        (charts.plays_cube, SONGPLAYS),
        (charts.catalog_reach_by_decade, SONGPLAYS, SONGS),
        (audience.active_listeners, STAGING_EVENTS),
        (audience.cohort_retention, STAGING_EVENTS),
        (audience.upgrade_funnel, STAGING_EVENTS),
        (audience.listener_recap, STAGING_EVENTS),
        (sessions.session_summary, STAGING_EVENTS),
        (sessions.song_skip_rates, STAGING_EVENTS),
        (sessions.next_song_transitions, STAGING_EVENTS),
        (sessions.peak_concurrent_plays, STAGING_EVENTS),
        (gaps.unmatched_plays, *STAGING_TABLES),
        (gaps.ambiguous_catalog_entries, *STAGING_TABLES),
        (deliveries.reconcile_plays_to_facts, *STAGING_TABLES),
    )
}


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _get_loaded_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    if not has_content(spark, args.warehouse):
        raise FileNotFoundError(f"there is no warehouse at {args.warehouse}")
    return _warehouse(spark, args)


def _reset(spark: SparkSession, args: Arguments) -> DataFrame:
    """Drop the seven tables and their data, then recreate them empty."""
    warehouse = _warehouse(spark, args)
    etl.reset_warehouse(warehouse)
    return etl.describe_tables(warehouse)


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the log and catalog JSON files through staging into the star schema."""
    warehouse = _warehouse(spark, args)
    etl.run_etl(
        warehouse,
        args.log,
        read_json_paths(spark, args.mapping),
        args.catalog,
        args.mode,
    )
    return etl.load_summary(warehouse)


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save a report on nulls, types, widths and duplicates in the log and catalog JSON files."""
    json_paths = read_json_paths(spark, args.mapping)
    sections = audit.run_source_audit(
        _warehouse(spark, args), args.log, json_paths, args.catalog
    )
    return audit.audit_summary(sections)


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Ingest newly landed files into staging and the star schema, once or at an interval."""
    sources = [Source.catalog(args.catalog)] if args.catalog else []
    sources.append(Source.log(args.log, read_json_paths(spark, args.mapping)))
    stream_deliveries(sources, _warehouse(spark, args), args.every).awaitTermination()


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage a late catalog delivery, load its songs and artists, and backfill matching facts."""
    delivery = Source.catalog(args.catalog)
    return incremental.backfill_late_catalog(
        _get_loaded_warehouse(spark, args), delivery
    )


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage a log delivery and append only new rows to the star schema."""
    delivery = Source.log(args.log, read_json_paths(spark, args.mapping))
    warehouse = _get_loaded_warehouse(spark, args)
    if args.widen:
        add_new_staging_columns(warehouse, delivery)
    return incremental.merge_log(warehouse, delivery)


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load repaired lines to replace quarantined records."""
    warehouse = _get_loaded_warehouse(spark, args)
    formats = {
        "catalog": RecordFormat.by_name(STAGING_SONGS),
        "log": RecordFormat.by_paths(
            STAGING_EVENTS, read_json_paths(spark, args.mapping)
        ),
    }
    corrections.reload_quarantined_records(
        warehouse, spark.read.parquet(args.repairs), formats
    )
    return etl.load_summary(warehouse)


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the small files of a partitioned table."""
    warehouse = _get_loaded_warehouse(spark, args)
    if not (spec := warehouse.definition(args.table)):
        raise FileNotFoundError(f"there is no table {args.table} in {args.warehouse}")
    compaction.compact_table(warehouse, spec)
    return compaction.partition_file_stats(warehouse, spec).orderBy("partition")


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rows that violate each star schema constraint."""
    warehouse = _get_loaded_warehouse(spark, args)
    tables = {spec: warehouse.read(spec) for spec in STAR_TABLES}
    return check_constraints(tables).orderBy(F.desc("violations"))


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the fact rows that pass constraint checks, and quarantine the rest."""
    warehouse = _get_loaded_warehouse(spark, args)
    publishing.publish_checked_songplays(
        warehouse, warehouse.read(SONGPLAYS).select(*FACT_COLUMNS)
    )
    output_specs = (publishing.PUBLISHED_SONGPLAYS, publishing.REJECTED_SONGPLAYS)
    return etl.row_counts(warehouse, specs=output_specs)


def _erase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Delete the rows of closed accounts from every stored table."""
    warehouse = _get_loaded_warehouse(spark, args)
    erasure.erase_closed_accounts(warehouse)
    return etl.row_counts(
        warehouse, specs=list(erasure.find_user_data_tables(warehouse))
    )


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report on the stored tables."""
    report, tables = REPORTS[args.name]
    return report(*map(_get_loaded_warehouse(spark, args).read, tables))


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL query on the stored tables."""
    warehouse = _get_loaded_warehouse(spark, args)
    for spec in warehouse.tables(views=True):
        if spec.name in args.statement.lower():
            warehouse.read(spec).createOrReplaceTempView(spec.name)
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a data folder."""
    return all_queries()[args.name](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    path_help = {
        "warehouse": "folder of the warehouse's tables",
        "log": "folder tree of the activity log's JSON-lines files",
        "mapping": "file with the log's JSON path for each staging column",
        "catalog": "folder tree of the song catalog's JSON-lines files",
    }

    def add_command(
        name: str, command: Command, *required_paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path in required_paths:
            subparser.add_argument(f"--{path}", required=True, help=path_help[path])
        if "warehouse" in required_paths:
            subparser.add_argument(
                "--database", help="the warehouse's name in Spark's catalog"
            )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=60, help="rows to show without --output"
        )
        return subparser

    add_command("reset", _reset, "warehouse")
    add_command("load", _load, *path_help).add_argument(
        "--mode", choices=etl.MODES, default="overwrite"
    )
    add_command("audit", _audit, *path_help)
    follow = add_command("follow", _follow, "warehouse", "log", "mapping")
    follow.add_argument("--catalog", help=path_help["catalog"])
    follow.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    merge = add_command("merge", _merge, "warehouse", "log", "mapping")
    merge.add_argument(
        "--widen", action="store_true", help="add staging columns for new keys"
    )
    repair = add_command("repair", _repair, "warehouse", "mapping")
    repair.add_argument(
        "repairs", help="Parquet: repair_id, source, file_path, line_no, line"
    )
    add_command("compact", _compact, "warehouse").add_argument("table")
    add_command("backfill", _backfill, "warehouse", "catalog")
    add_command("check", _check, "warehouse")
    add_command("publish", _publish, "warehouse")
    add_command("erase", _erase, "warehouse")
    add_command("report", _report, "warehouse").add_argument("name", choices=REPORTS)
    add_command("sql", _sql, "warehouse").add_argument("statement")
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir")
    return parser


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command, and show or write its result."""
    result = args.command(spark, args)
    if result is None:
        return
    if args.output:
        writer = result.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args)
    except (FileNotFoundError, PermissionError) as error:
        raise SystemExit(str(error)) from error
    finally:
        remove_run_folder(spark)
        spark.stop()
