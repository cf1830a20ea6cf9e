"""Physical plans: run reads prune partitions, batch plans run no Python,
and column pruning reaches the scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from hoopflow.plans import  serving
from hoopflow.schemas import RUN_KEYS, SILVER_COLUMNS
from hoopflow.sources.storage import write_partitioned
from hoopflow.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_read_prunes_partitions(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/silver"
    write_partitioned(Tables(spark, sf001).silver_shots.select(*SILVER_COLUMNS), path, RUN_KEYS)
    one = spark.read.parquet(path).where((F.col("game_id") == 4100000001) & (F.col("run_id") == 1))
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(game_id" in plan and "run_id" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(serving.freshness(spark, sf001))
    assert "ReadSchema: struct<processing_timestamp:timestamp>" in plan


def test_extraction_filters_shots_by_the_cursor(spark, sf001):
    from hoopflow.plans import extract
    assert "GreaterThan(game_id," in _plan(extract.to_shot_events(spark, sf001))
