"""Tests that results stay correct when simulated executor loss removes shuffle output mid-job."""

import threading
from contextlib import contextmanager

import pytest

from playmart.registry import all_queries
from tests.support import assert_rows_equal, run_sql_definition, collect_rows


@contextmanager
def losing_shuffle_output(spark, times=3, every_seconds=1.0):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=remove_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(
    "name", ["surrogate_key", "next_song_transitions", "load_files_strict"]
)
def test_lost_shuffle_output_is_recomputed_to_the_same_result(spark, small_dir, name):
    with losing_shuffle_output(spark):
        rows = collect_rows(all_queries()[name](spark, small_dir))
    assert_rows_equal(rows, run_sql_definition(small_dir, name))
