"""Tests for context inheritance and error propagation in concurrent actions."""

import time

import pytest

from callmetry.concurrency import run_concurrently
from callmetry.sources.filesystem import HadoopPath
from callmetry.sources.scratch import create_scratch_dir, scratch_scope


def test_actions_inherit_caller_local_properties_and_scratch_scope(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "billing")
    with scratch_scope():
        team, scratch_dir = run_concurrently(
            spark,
            lambda: sc.getLocalProperty("team"),
            lambda: create_scratch_dir(spark),
        )
    sc.setLocalProperty("team", None)
    assert team == "billing" and not HadoopPath(spark, scratch_dir).exists()


def test_exception_is_raised_only_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
