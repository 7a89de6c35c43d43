"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from playmart.scratch import new_folder
from playmart.sources.warehouse import Warehouse
from playmart.sql_definitions import sql_definition

INPUT_TABLES = (
    "staging_events staging_songs log_lines song_lines log_paths repaired_lines".split()
)

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Force large-scale plans on small inputs by disabling auto broadcast and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    connection = duckdb.connect()
    try:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.execute(statement).fetchall()
    finally:
        connection.close()


def run_sql_definition(data_dir: str, name: str) -> list[tuple]:
    return run_sql(data_dir, sql_definition(name))


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return (
        non_floats,
        [math.inf if math.isnan(value) else value for value in floats],
        repr(row),
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the SQL result."""
    sql_schema = run_sql(data_dir, f"DESCRIBE {statement}")
    expected_dtypes = [
        (name, SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows_equal(df, run_sql(data_dir, statement))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return its total shuffle write size in bytes."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        tracker.getStageInfo, {stage for info in jobs for stage in info.stageIds}
    )
    return sum(store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages)


def stored_files(table: DataFrame) -> set[str]:
    """Return the paths of the files containing the table's rows. Rewrites produce new file names."""
    return {
        name for (name,) in table.selectExpr("input_file_name()").distinct().collect()
    }


def count_materialized_results(spark: SparkSession) -> int:
    """Count the materialized results in this run's scratch directory."""
    return len(
        list(
            Path(new_folder(spark, "rows").removeprefix("file:")).parent.glob("rows-*")
        )
    )


# Inherited by a query's worker threads so their writes are attributed to that query.
running_query: ContextVar[str | None] = ContextVar("running_query", default=None)


@contextmanager
def written_plans() -> Iterator[list[tuple[str | None, str]]]:
    """Capture the `running_query` and physical plan of each write inside the `with` block."""
    plans = []

    def record_plan(df: DataFrame) -> None:
        plans.append(
            (running_query.get(), df._jdf.queryExecution().sparkPlan().toString())
        )

    def wrap_write(method: Callable, get_df: Callable) -> Callable:
        def write(*args, **kwargs):
            record_plan(get_df(*args))
            return method(*args, **kwargs)

        return write

    write_methods = [
        (DataFrameWriter, "parquet", lambda writer, *_: writer._df),
        (DataFrameWriter, "insertInto", lambda writer, *_: writer._df),
        (Warehouse, "overwrite_partition", lambda *args: args[-1]),
    ]
    with ExitStack() as patches:
        for cls, name, get_df in write_methods:
            patches.enter_context(
                patch.object(cls, name, wrap_write(getattr(cls, name), get_df))
            )
        yield plans
