"""Helpers shared by the jobs: snapshot tables, de-duplicated shots, clock."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.silver import latest_copies, newest_run_per_game
from ..schemas import SILVER_COLUMNS, SILVER_SCHEMA, RUN_KEYS
from ..session import new_workspace, resolve_clock
from ..sources.storage import reader, write_partitioned
from ..sources.tables import Tables


#: Columns each family of jobs reads from the refined table.
BOX_SCORE_COLUMNS = ["player_id", "period", "shot_made", "points_scored", "shot_distance",
                     "shot_type", "shot_zone", "processing_timestamp"]
CHART_COLUMNS = ["player_id", "period", "x", "y", "shot_distance", "shot_angle_degrees",
                 "shot_zone", "shot_made", "shot_type", "points_scored", "time"]
QUALITY_COLUMNS = ["is_valid_coordinates", "is_valid_shot_type", "shot_type", "shot_made"]


def shots(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Refined shots with each (game_id, run_id, event_id) once: the copy
    with the latest processing_timestamp.  ``columns`` narrows what is read."""
    return latest_copies(Tables(spark, tables_dir).silver_shots, columns)


def newest_shots(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """:func:`shots` of each game's newest run only, so that replays count
    once.  The runs are chosen first: copies within older runs are never ranked."""
    return latest_copies(newest_run_per_game(Tables(spark, tables_dir).silver_shots), columns)


def clock(spark: SparkSession, now: _dt.datetime | str | None) -> _dt.datetime:
    return resolve_clock(spark, now)


def read_silver_table(spark: SparkSession, path: str, extra_schema=None) -> DataFrame:
    """A partitioned silver table, columns in table order, ids typed as long."""
    extra = list(extra_schema.fields) if extra_schema is not None else []
    schema = T.StructType(list(SILVER_SCHEMA.fields) + extra)
    df = reader(spark).schema(schema).option("mergeSchema", "true").parquet(path)
    return df.select(*SILVER_COLUMNS, *[f.name for f in (extra_schema.fields if extra_schema else [])])


def working_silver_table(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Copy the snapshot's refined table into a fresh workspace folder,
    partitioned by run, and return its path.

    Jobs that replace runs operate on this copy; the snapshot is read-only.
    """
    path = f"{new_workspace(spark, job)}/silver_shots"
    silver = Tables(spark, tables_dir).silver_shots.select(*SILVER_COLUMNS)
    write_partitioned(silver, path, RUN_KEYS)
    return path




def read_run(spark: SparkSession, path: str, game_id: int, run_id: int) -> DataFrame:
    """One run of a partitioned refined table; the literal filters prune the
    scan to that run's folder."""
    return read_silver_table(spark, path).where(
        (F.col("game_id") == F.lit(game_id)) & (F.col("run_id") == F.lit(run_id)))
