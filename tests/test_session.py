"""Tests for running Spark jobs concurrently."""

import time
from threading import Barrier

import pytest

from playmart.session import run_concurrently
from tests.support import SimulatedCrash


def test_jobs_run_concurrently_and_return_results_in_order(spark):
    start_barrier = Barrier(2, timeout=60)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]
    assert run_concurrently(spark) == []


def test_exception_is_raised_only_after_all_jobs_finish(spark):
    completed = []

    def fail():
        raise SimulatedCrash

    def complete_after_delay():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, complete_after_delay)
    assert completed


def test_jobs_inherit_caller_tags_for_cancellation(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly-load")
    try:
        (tags,) = run_concurrently(spark, sc.getJobTags)
    finally:
        sc.removeJobTag("nightly-load")
    assert "nightly-load" in tags
