"""Tests for warehouse table storage and recovery from partial job failures."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import DEFAULT, Mock, patch
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from playmart import scratch
from playmart.plans.publishing import publish
from playmart.sources import commits, updates
from playmart.sources.commits import Commit
from playmart.sources.notes import MetadataStore
from playmart.sources.updates import TableUpdate
from playmart.sources.warehouse import Warehouse, insert_select
from playmart.tables import BY_VERSION, Partitioning, TableSpec, fields
from tests.support import SimulatedCrash, assert_rows_equal, stored_files

UNPARTITIONED_SPEC = TableSpec("counts", fields(day="date", n="bigint"))
DAY_PARTITIONED_SPEC = replace(
    UNPARTITIONED_SPEC, partitioning=Partitioning("day", "date")
)
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), UNPARTITIONED_SPEC.schema)


def with_failing_column(df):
    return df.withColumn("n", F.raise_error(F.lit("lost")).cast("bigint"))


def test_insert_select_is_positional_and_fills_unlisted_columns_with_null(
    spark, warehouse
):
    warehouse.create(UNPARTITIONED_SPEC)
    table_name = warehouse.name(UNPARTITIONED_SPEC)
    insert_select(
        spark.createDataFrame([(1, MONDAY)], "day bigint, n date"),
        table_name,
        ["n", "day"],
    )
    insert_select(spark.range(2, 3), table_name, ["n"])
    assert_rows_equal(warehouse.read(UNPARTITIONED_SPEC), [(MONDAY, 1), (None, 2)])
    with pytest.raises(ValueError, match="no column m"):
        insert_select(spark.range(1), table_name, ["m"])


def test_read_filters_by_partition_including_null(warehouse, counts):
    warehouse.append(DAY_PARTITIONED_SPEC, counts((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    assert_rows_equal(
        warehouse.read(DAY_PARTITIONED_SPEC, [MONDAY, None]), [(MONDAY, 1), (None, 3)]
    )
    assert_rows_equal(
        warehouse.read(DAY_PARTITIONED_SPEC, since=TUESDAY), [(TUESDAY, 2)]
    )
    assert_rows_equal(warehouse.read(DAY_PARTITIONED_SPEC, []), [])


def reopen_warehouse(warehouse):
    """Reopen the warehouse with an empty catalog database to simulate a new process."""
    return Warehouse(warehouse.spark, warehouse.location, f"reopened_{uuid4().hex}")


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, DAY_PARTITIONED_SPEC], ids=["plain", "partitioned"]
)
def test_reopened_warehouse_can_append_swap_and_drop(spark, tmp_path, counts, spec):
    original = Warehouse(spark, str(tmp_path / "it's here"))
    original.append(spec, counts((MONDAY, 1)))
    reopen_warehouse(original).append(spec, counts((TUESDAY, 2)))
    reopened = reopen_warehouse(original)
    assert reopened.tables() == [spec]
    assert_rows_equal(reopened.read(spec), [(MONDAY, 1), (TUESDAY, 2)])

    reopened.swap_in(spec, reopened.read(spec).filter("n > 1"))
    assert_rows_equal(reopen_warehouse(original).read(spec), [(TUESDAY, 2)])
    files = stored_files(reopened.read(spec))
    reopen_warehouse(original).drop(spec)
    assert not any(Path(unquote(urlparse(uri).path)).exists() for uri in files)
    assert_rows_equal(reopen_warehouse(original).read(DAY_PARTITIONED_SPEC), [])


def test_externally_created_table_directory_is_read_only(spark, tmp_path, counts):
    counts((MONDAY, 1)).write.parquet(str(tmp_path / UNPARTITIONED_SPEC.name))
    warehouse = Warehouse(spark, str(tmp_path))
    for operation in (
        warehouse.overwrite,
        warehouse.swap_in,
        lambda spec, _: warehouse.drop(spec),
    ):
        with pytest.raises(PermissionError):
            operation(UNPARTITIONED_SPEC, counts())
    assert_rows_equal(warehouse.read(UNPARTITIONED_SPEC), [(MONDAY, 1)])


def test_commit_is_atomic_across_tables(warehouse, counts):
    specs = (UNPARTITIONED_SPEC, replace(DAY_PARTITIONED_SPEC, name="daily"))

    def append_to_both(value, before_commit=lambda: None):
        with Commit(reopen_warehouse(warehouse)) as commit:
            for spec in specs:
                commit.append(spec, counts((MONDAY, value)))
            before_commit()

    with pytest.raises(SimulatedCrash):
        append_to_both(1, before_commit=Mock(side_effect=SimulatedCrash))
    crash_on_second_move = Mock(
        wraps=commits._move_files, side_effect=[DEFAULT, SimulatedCrash]
    )
    with patch.object(commits, "_move_files", crash_on_second_move), pytest.raises(
        SimulatedCrash
    ):
        append_to_both(2)
    append_to_both(3)
    for spec in specs:
        assert_rows_equal(
            reopen_warehouse(warehouse).read(spec), [(MONDAY, 2), (MONDAY, 3)]
        )


def test_metadata_store_ignores_partial_writes(spark, tmp_path):
    store = MetadataStore(spark, str(tmp_path))
    store.put("key", [1])
    (tmp_path / "key" / "1.json").write_text('{"value": [')
    assert store.get("key") == [1]
    store.put("key", [3])
    assert store.get("key") == [3] and store.get("other") is None


def test_metadata_store_finds_latest_value_in_few_filesystem_calls(spark, tmp_path):
    store = MetadataStore(spark, str(tmp_path))
    for value in range(70):
        store.put("key", value)
        assert store.get("key") == value
    with patch.object(
        store, "_filesystem", Mock(wraps=store._filesystem)
    ) as filesystem:
        assert store.get("key") == 69
    assert len(filesystem.method_calls) < 20 and not filesystem.listStatus.called


def test_upsert_periodically_compacts_versions(warehouse, counts, monkeypatch):
    monkeypatch.setattr(updates, "_MAX_VERSIONS", 2)
    spec = replace(UNPARTITIONED_SPEC, primary_key="day", partitioning=BY_VERSION)
    for row in ((MONDAY, 1), (TUESDAY, 2), (MONDAY, 3), (TUESDAY, 4)):
        updates.upsert(warehouse, spec, counts(row))
    assert_rows_equal(warehouse.read(spec), [(MONDAY, 3), (TUESDAY, 4)])
    assert warehouse.spark.table(warehouse.name(spec)).count() == 3


def test_opening_database_at_different_location_raises(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="lies at"):
        Warehouse(spark, str(tmp_path), warehouse.database)


def test_failed_swap_leaves_table_unchanged(warehouse, counts):
    stored_df = warehouse.store(UNPARTITIONED_SPEC, counts((MONDAY, 1), (TUESDAY, 2)))
    with pytest.raises(Exception, match="lost"):
        warehouse.swap_in(UNPARTITIONED_SPEC, with_failing_column(stored_df))
    warehouse.swap_in(
        UNPARTITIONED_SPEC, warehouse.read(UNPARTITIONED_SPEC).filter("n > 1")
    )
    assert_rows_equal(warehouse.read(UNPARTITIONED_SPEC), [(TUESDAY, 2)])


@pytest.mark.parametrize("in_new_process", [False, True])
def test_swap_interrupted_before_rename_completes_on_next_access(
    warehouse, counts, in_new_process
):
    warehouse.overwrite(UNPARTITIONED_SPEC, counts((MONDAY, 1)))
    original_drop_rows = warehouse._drop_rows

    def drop_and_crash(spec):
        original_drop_rows(spec)
        raise SimulatedCrash

    with patch.object(warehouse, "_drop_rows", drop_and_crash), pytest.raises(
        SimulatedCrash
    ):
        warehouse.swap_in(UNPARTITIONED_SPEC, counts((TUESDAY, 2)))
    assert_rows_equal(
        (reopen_warehouse(warehouse) if in_new_process else warehouse).read(
            UNPARTITIONED_SPEC
        ),
        [(TUESDAY, 2)],
    )


def test_update_rewrites_only_affected_partitions_and_is_idempotent(warehouse, counts):
    TableUpdate(warehouse, DAY_PARTITIONED_SPEC, "first").add_counts(
        counts((MONDAY, 1), (None, 1)), ["day"]
    )
    monday_files = stored_files(warehouse.read(DAY_PARTITIONED_SPEC, [MONDAY]))
    for change_id in ("second", "second", "first"):
        TableUpdate(warehouse, DAY_PARTITIONED_SPEC, change_id).add_counts(
            counts((None, 5)), ["day"]
        )
    assert_rows_equal(warehouse.read(DAY_PARTITIONED_SPEC), [(MONDAY, 1), (None, 6)])
    assert stored_files(warehouse.read(DAY_PARTITIONED_SPEC, [MONDAY])) == monday_files


def test_update_clears_partitions_with_no_remaining_rows(warehouse, counts):
    warehouse.append(DAY_PARTITIONED_SPEC, counts((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    TableUpdate(warehouse, DAY_PARTITIONED_SPEC).write(
        [MONDAY, TUESDAY, None], counts((TUESDAY, 6))
    )
    assert_rows_equal(warehouse.read(DAY_PARTITIONED_SPEC), [(TUESDAY, 6)])


@pytest.mark.parametrize("stops_in", ["counts_pending", "counts"])
def test_interrupted_update_is_applied_exactly_once(warehouse, counts, stops_in):
    warehouse.append(DAY_PARTITIONED_SPEC, counts((MONDAY, 1)))
    original_overwrite = warehouse.overwrite

    def corrupt_and_crash(spec, rows, files=None):
        original_overwrite(
            spec, counts((MONDAY, -99)) if spec.name == stops_in else rows
        )
        if spec.name == stops_in:
            raise SimulatedCrash

    with patch.object(warehouse, "overwrite", corrupt_and_crash), pytest.raises(
        SimulatedCrash
    ):
        TableUpdate(warehouse, DAY_PARTITIONED_SPEC, "ten").add_counts(
            counts((MONDAY, 10)), ["day"]
        )
    TableUpdate(warehouse, DAY_PARTITIONED_SPEC, "hundred").add_counts(
        counts((MONDAY, 100)), ["day"]
    )
    TableUpdate(warehouse, DAY_PARTITIONED_SPEC, "ten").add_counts(
        counts((MONDAY, 10)), ["day"]
    )
    assert_rows_equal(warehouse.read(DAY_PARTITIONED_SPEC), [(MONDAY, 111)])


def test_publish_is_atomic_and_does_not_affect_running_queries(warehouse, counts):
    publish(warehouse, UNPARTITIONED_SPEC, counts((MONDAY, 1)))
    with pytest.raises(Exception, match="lost"):
        publish(warehouse, UNPARTITIONED_SPEC, with_failing_column(counts((MONDAY, 2))))
    snapshot_df = warehouse.read(UNPARTITIONED_SPEC)

    publish(warehouse, UNPARTITIONED_SPEC, counts((MONDAY, 3)))
    assert_rows_equal(snapshot_df, [(MONDAY, 1)])
    assert_rows_equal(warehouse.read(UNPARTITIONED_SPEC), [(MONDAY, 3)])
    assert_rows_equal(
        reopen_warehouse(warehouse).read(UNPARTITIONED_SPEC), [(MONDAY, 3)]
    )


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_uses_configured_checkpoint_dir():
    scratch_dir = scratch.new_folder(make_session("yarn", "hdfs:///shared/"), "rows")
    assert scratch_dir.startswith("hdfs:///shared/playmart-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(make_session(master, None), "rows")


def test_cleanup_removes_only_current_run_folder(spark):
    retained_df = scratch.materialize(spark.range(3))
    with patch.object(scratch, "_RUN_FOLDER", f"{scratch._RUN_FOLDER}-other"):
        files = scratch.materialize(spark.range(3)).inputFiles()
        scratch.remove_run_folder(spark)
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in files)
    assert retained_df.count() == 3


def test_temporary_results_removes_only_files_created_in_context(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_results(spark):
        files = scratch.materialize(retained_df).inputFiles()
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in files)
    assert retained_df.count() == 3


def test_replace_materialized_deletes_only_scratch_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    first_df = scratch.replace_materialized(input_df, input_df)
    files = first_df.inputFiles()
    second_df = scratch.replace_materialized(first_df, first_df)
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in files)
    assert input_df.count() == second_df.count() == 3
