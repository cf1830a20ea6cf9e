"""Run replacement, schema growth and compaction on partitioned tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from hoopflow.plans.common import read_silver_table
from hoopflow.schemas import RUN_KEYS, SILVER_COLUMNS
from hoopflow.sources import storage
from hoopflow.sources.storage import (append_partitions, compact_partitions, partition_files, replace_partitions,
                                      write_partitioned)
from hoopflow.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_is_idempotent_and_local(spark, sf001, scratch_dir):
    silver = Tables(spark, sf001).silver_shots.select(*SILVER_COLUMNS)
    path = f"{scratch_dir}/silver"
    write_partitioned(silver, path, RUN_KEYS)
    before = _rows(read_silver_table(spark, path))
    one_run = silver.where(F.col("run_id") == 1)
    replace_partitions(one_run, path, RUN_KEYS)
    replace_partitions(one_run, path, RUN_KEYS)
    assert _rows(read_silver_table(spark, path)) == before


def test_replacing_adds_new_folders_and_clears_lost_ones(spark, scratch_dir, monkeypatch):
    path, layout = f"{scratch_dir}/t", ["game_id", "run_id", "player_id"]
    table = "game_id long, run_id long, player_id long, x int"
    write_partitioned(spark.createDataFrame([(1, 1, 7, 0), (1, 1, 8, 0), (1, 1, None, 0), (2, 2, 7, 0)], table), path, layout)
    modes, write = [], storage.write_folders
    monkeypatch.setattr(storage, "write_folders", lambda df, *a: (modes.append((a[-1], df.count())), write(df, *a)))
    rerun = spark.createDataFrame([(1, 1, 7, 1), (1, 1, None, 1), (1, 1, 9, 1), (1, 3, 7, 1), (1, 3, 7, 1), (3, 4, None, 1)], table)
    expected = sorted([*map(tuple, rerun.collect()), (2, 2, 7, 0)], key=str)
    for parts in ([(False, 2), (True, 4)], [(False, 6)]):  # the second time every folder is there
        modes.clear()
        written = []
        replace_partitions(rerun, path, layout, scope=rerun, scope_cols=RUN_KEYS, written=written)
        assert modes == parts and sum(w.get["rows"] for w in written) == 6
        stored = spark.read.schema(rerun.schema).parquet(path).select(*rerun.columns)
        assert sorted(map(tuple, stored.collect()), key=str) == expected
    assert glob.glob(f"{path}/**/*.parquet", recursive=True) and not glob.glob(f"{path}/game_id=3/**/.*.crc", recursive=True)


@pytest.mark.parametrize("listed", [1000, 1])
def test_only_runs_with_listed_ids_and_with_a_range(spark, monkeypatch, listed):
    monkeypatch.setattr(storage, "LISTED_RUNS", listed)
    table = spark.createDataFrame([(g, r) for r in (1, 2, 3, 4, 5, None) for g in (1, 2)], "game_id long, run_id long")
    runs = spark.createDataFrame([(1, 2), (1, 2), (2, 4), (1, None)], "game_id long, run_id long")
    assert _rows(storage.only_runs(table, runs)) == [(1, 2), (2, 4)]
    assert _rows(storage.only_runs(table, runs, ["run_id"]).select("game_id", "run_id")) == [(1, 2), (1, 4), (2, 2), (2, 4)]
    assert _rows(storage.only_runs(table, runs.limit(0))) == []


@pytest.mark.parametrize("listed", [1000, 1])
def test_replacing_many_runs_keeps_those_between(spark, sf001, scratch_dir, monkeypatch, listed):
    monkeypatch.setattr(storage, "LISTED_RUNS", listed)
    silver = Tables(spark, sf001).silver_shots.select("game_id", "run_id", "event_id", "x")
    path = f"{scratch_dir}/silver"
    write_partitioned(silver, path, RUN_KEYS)
    ids = sorted(r[0] for r in silver.select("run_id").distinct().collect())
    first, gone, last = ids[0], ids[len(ids) // 2], ids[-1]
    scope = silver.where(F.col("run_id").isin(first, gone, last)).select(*RUN_KEYS).distinct()
    rerun = silver.where(F.col("run_id").isin(first, last)).withColumn("x", F.lit(1.0))
    replace_partitions(rerun, path, RUN_KEYS, scope=scope)
    expected = silver.where(~F.col("run_id").isin(first, gone, last)).unionByName(rerun)
    stored = spark.read.parquet(path).select(*[F.col(c).cast(t) for c, t in silver.dtypes])
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_rerun_that_loses_a_player_or_is_empty(spark, sf001, scratch_dir):
    chart = Tables(spark, sf001).silver_shots.select("game_id", "run_id", "player_id", "event_id", "x")
    path = f"{scratch_dir}/chart"
    keys = ["game_id", "run_id", "player_id"]
    write_partitioned(chart, path, keys)
    run1 = chart.where(F.col("run_id") == 1)
    lost = run1.select("player_id").where(F.col("player_id").isNotNull()).first()[0]
    rerun = run1.where(F.col("player_id") != lost)
    scope = run1.select(*RUN_KEYS).distinct()
    replace_partitions(rerun, path, keys, scope=scope, scope_cols=RUN_KEYS)
    after = spark.read.parquet(path)
    assert after.where((F.col("run_id") == 1) & (F.col("player_id") == lost)).count() == 0
    assert after.where(F.col("run_id") == 1).count() == rerun.count()
    assert after.where(F.col("run_id") != 1).count() == chart.where(F.col("run_id") != 1).count()
    replace_partitions(rerun.limit(0), path, keys, scope=scope, scope_cols=RUN_KEYS)
    after = spark.read.parquet(path)
    assert after.where(F.col("run_id") == 1).count() == 0
    assert after.where(F.col("run_id") != 1).count() == chart.where(F.col("run_id") != 1).count()


def test_added_column_reads_null_for_older_rows(spark, sf001, scratch_dir):
    silver = Tables(spark, sf001).silver_shots.select(*SILVER_COLUMNS)
    path = f"{scratch_dir}/silver"
    write_partitioned(silver.where(F.col("run_id") == 1), path, RUN_KEYS)
    newer = silver.where(F.col("run_id") == 2).withColumn("shot_clock", F.lit(12.5))
    append_partitions(newer, path, RUN_KEYS)
    t = spark.read.option("mergeSchema", "true").parquet(path)
    assert t.where(F.col("run_id") == 1).where(F.col("shot_clock").isNotNull()).count() == 0
    assert t.where(F.col("run_id") == 2).where(F.col("shot_clock") == 12.5).count() == newer.count()


def test_compaction_keeps_rows_and_merges_files(spark, sf001, scratch_dir):
    silver = Tables(spark, sf001).silver_shots.select(*SILVER_COLUMNS)
    path = f"{scratch_dir}/silver"
    silver.repartition(6).write.partitionBy(*RUN_KEYS).parquet(path)
    before = _rows(read_silver_table(spark, path))
    files_before = len(glob.glob(f"{path}/*/*/*.parquet"))
    n = compact_partitions(spark, path, RUN_KEYS, f"{scratch_dir}/staging")
    assert n > 0
    assert _rows(read_silver_table(spark, path)) == before
    runs = len(glob.glob(f"{path}/*/*"))
    assert len(glob.glob(f"{path}/*/*/*.parquet")) == runs < files_before
    assert compact_partitions(spark, path, RUN_KEYS, f"{scratch_dir}/staging2") == 0
    assert os.path.isdir(path)


def test_hot_run_is_written_by_several_tasks(spark, scratch_dir):
    from hoopflow.sources.storage import rebalanced
    # One made-up run holds 90% of the rows.
    df = spark.range(0, 10000).select(
        F.lit(1).cast("long").alias("game_id"),
        F.when(F.col("id") % 10 == 0, F.col("id") % 7 + 2).otherwise(F.lit(1)).cast("long").alias("run_id"),
        F.col("id").alias("event_id"))
    out = rebalanced(df, RUN_KEYS, rows_per_file=1000)
    per_task = (out.select(F.spark_partition_id().alias("task"), "run_id")
                   .where(F.col("run_id") == 1).groupBy("task").count().collect())
    assert len(per_task) >= 5
    assert max(r["count"] for r in per_task) < 9000
    path = f"{scratch_dir}/hot"
    write_partitioned(df, path, RUN_KEYS, rows_per_file=1000)
    assert len(glob.glob(f"{path}/game_id=1/run_id=1/*.parquet")) >= 5
    assert spark.read.parquet(path).count() == 10000


def test_a_large_partition_gets_the_fewest_files_that_fit(spark, scratch_dir):
    path = f"{scratch_dir}/large"
    rows = spark.range(1050).select(F.when(F.col("id") < 1000, 1).otherwise(2).alias("game_id"), F.lit(1).alias("run_id"), "id")
    rows.repartition(7).write.partitionBy(*RUN_KEYS).parquet(path)
    assert compact_partitions(spark, path, RUN_KEYS, f"{scratch_dir}/staging", rows_per_file=300) == 2
    files = {r.game_id: (r.files, r.rows) for r in partition_files(spark, path, RUN_KEYS).collect()}
    assert files == {1: (4, 1000), 2: (1, 50)}
    sizes = spark.read.parquet(path).groupBy("_metadata.file_path").count()
    assert sizes.agg(F.max("count")).first()[0] <= 300
    assert compact_partitions(spark, path, RUN_KEYS, f"{scratch_dir}/again", rows_per_file=300) == 0


def test_folders_of_one_run_are_written_by_one_task(spark):
    # Made-up shots: 20 runs with 12 players each, one run far larger than the rest.
    rows = spark.range(2400).select(
        F.lit(1).cast("long").alias("game_id"), (F.col("id") % 20).alias("run_id"), (F.col("id") % 240).alias("player_id"), "id")
    rows = rows.unionByName(rows.where("run_id = 3").withColumn("id", F.explode(F.sequence(F.lit(1), F.lit(20)))))
    keys = [*RUN_KEYS, "player_id"]
    dealt = storage.rebalanced(rows, keys, rows_per_file=300).select("*", F.spark_partition_id().alias("task"))
    tasks = {r.run_id: r.tasks for r in dealt.groupBy("run_id").agg(F.count_distinct("task").alias("tasks")).collect()}
    assert tasks.pop(3) > 1 and set(tasks.values()) == {1}
    assert dealt.groupBy(*keys).agg(F.count_distinct("task").alias("n")).agg(F.max("n")).first()[0] == 1
    assert dealt.drop("task").exceptAll(rows).isEmpty() and dealt.count() == rows.count()


def test_many_leftover_folders_are_emptied_and_others_kept(spark, scratch_dir):
    path, keys = f"{scratch_dir}/chart", [*RUN_KEYS, "player_id"]
    rows = spark.range(60).select(F.lit(1).alias("game_id"), (F.col("id") % 2).alias("run_id"), F.col("id").alias("player_id"), "id")
    replace_partitions(rows, path, keys)
    assert len(glob.glob(f"{path}/*/*/*/*.parquet")) == 60
    scope = rows.where("run_id = 1").select(*RUN_KEYS).distinct()
    replace_partitions(rows.where("id = 1"), path, keys, scope=scope, scope_cols=RUN_KEYS)
    left = {r.id for r in spark.read.parquet(path).collect()}
    assert left == {1, *range(0, 60, 2)}


def test_rows_summed_up_per_run_are_written_by_several_tasks(spark, scratch_dir):
    runs = spark.range(400).selectExpr("id % 40 AS game_id", "id % 40 AS run_id", "id AS player_id").groupBy(*RUN_KEYS).agg(
        F.count("*").alias("shots"), F.count_distinct("player_id").alias("players"))
    replace_partitions(runs, f"{scratch_dir}/stats", RUN_KEYS)
    files = glob.glob(f"{scratch_dir}/stats/*/*/part-*")
    assert len(files) == 40
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1


def test_listing_many_folders_takes_few_tasks(spark, scratch_dir):
    write_partitioned(spark.range(400).selectExpr("id AS game_id", "id AS run_id", "id AS x"), f"{scratch_dir}/t", RUN_KEYS)
    spark.sparkContext.setJobGroup("listing", "made for this test")
    storage.read_partitioned(spark, f"{scratch_dir}/t", merge_schema=False)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < max(status.getStageInfo(s).numTasks for s in stages) <= 64
