"""Test scratch storage, temporary Spark settings and concurrent step execution."""

from pathlib import Path
from threading import Barrier

import pytest

from tillhouse import scratch, session


def test_scratch_tables_are_removed_from_checkpoint_dir_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        session.run_concurrently(
            spark, *[lambda: scratch.materialize(spark.range(5))] * 2
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_default_settings_preserve_user_values_and_reset_on_exit(
    spark, settings_for_test
):
    settings_for_test({"example.chosen": "user"})
    with session.default_settings(
        spark, {"example.chosen": "job", "example.open": "job"}
    ):
        assert (spark.conf.get("example.chosen"), spark.conf.get("example.open")) == (
            "user",
            "job",
        )
    assert spark.conf.get("example.open", None) is None


def test_steps_run_concurrently_and_finish_before_error_propagates(spark):
    barrier, results = Barrier(2, timeout=30), []

    def failing_step():
        barrier.wait()
        raise ValueError("stop")

    def slow_step():
        barrier.wait()
        results.append(spark.range(10).count())

    with pytest.raises(ValueError, match="stop"):
        session.run_concurrently(spark, failing_step, slow_step)
    assert results == [10]
