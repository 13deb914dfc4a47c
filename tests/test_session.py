"""Tests for the Spark session helpers."""

import pytest

from evenstep.session import configured, parallelism, run_concurrently
from evenstep.settings import BLOCK_WINDOWS

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def test_config_is_restored_after_exception(spark):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    options = {SHUFFLE_PARTITIONS: 3, BLOCK_WINDOWS.key: 0}
    with pytest.raises(ValueError, match="must be positive"), configured(
        spark, options
    ):
        BLOCK_WINDOWS.get(spark)
    assert spark.conf.get(SHUFFLE_PARTITIONS) == original_partitions
    assert BLOCK_WINDOWS.get(spark) == BLOCK_WINDOWS.default


def test_parallelism_uses_shuffle_partitions_on_cluster(spark, monkeypatch):
    with configured(spark, {SHUFFLE_PARTITIONS: 5_000}):
        assert parallelism(spark) == spark.sparkContext.defaultParallelism
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        assert parallelism(spark) == 5_000


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
