"""Dashboard jobs: the queries behind the game, player and shot-chart pages,
computed for every run at once from the refined table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators import gold, serving
from ..sources.storage import reader
from ..sources.tables import Tables
from .common import BOX_SCORE_COLUMNS, CHART_COLUMNS, shots
from .sql_common import DISTINCT_SHOTS_SQL


def run_page(spark: SparkSession, gold_root: str, run_id: int | None = None) -> DataFrame:
    """One run's dashboard page from the gold tables stored at ``gold_root``:
    shots, points and accuracy per game, period, zone and player.

    By default the newest run.  The run id is a literal filter on a partition
    column, so only that run's files are read.
    """
    def table(name: str) -> DataFrame:
        return reader(spark).parquet(f"{gold_root.rstrip('/')}/{name}")

    if run_id is None:
        run_id = table("game_stats").agg(F.max("run_id")).first()[0]

    def section(name: str, source: str, item: Column, shots: str, points: str, made: Column) -> DataFrame:
        rows = table(source).where(F.col("run_id") == F.lit(run_id))
        sums = rows.groupBy("game_id", item.cast("string").alias("item")).agg(
            F.sum(shots).alias("shots"), F.sum(points).alias("points"), F.sum(made).alias("made"))
        return sums.select(F.lit(name).alias("section"), F.col("game_id").cast("long").alias("game_id"), "item",
                           "shots", "points", (F.col("made") / F.col("shots")).alias("fg_fraction"))

    made_in_period = F.round(F.col("shooting_percentage") * F.col("shots_count"))
    sections = [
        section("game", "game_stats", F.lit(None), "total_shots", "total_points", F.col("total_made")),
        section("period", "temporal_trends", F.col("period"), "shots_count", "total_points", made_in_period),
        section("zone", "shot_zone_analysis", F.col("shot_zone"), "attempts", "points", F.col("made")),
        section("player", "player_stats", F.col("player_id"), "total_shots", "total_points", F.col("made_shots"))]
    return reduce(DataFrame.unionByName, sections)


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest refresh time of the game table.

    The greatest ``last_updated`` over game_stats equals the greatest
    processing_timestamp of any stored copy (de-duplication keeps each key's
    newest copy), so this is one column scan with no shuffle.
    """
    silver = Tables(spark, tables_dir).silver_shots
    return silver.agg(F.max("processing_timestamp").alias("latest_ts"))


def list_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct run ids, newest first (de-duplication keeps every run)."""
    return serving.list_runs(Tables(spark, tables_dir).silver_shots)


def run_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.run_kpis(gold.game_stats(shots(spark, tables_dir, BOX_SCORE_COLUMNS)))


def top_games(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return serving.top_games(gold.game_stats(shots(spark, tables_dir, BOX_SCORE_COLUMNS)), k)


def list_game_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.list_game_runs(Tables(spark, tables_dir).silver_shots)


def top_scorers(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return serving.top_scorers(gold.player_stats(shots(spark, tables_dir, BOX_SCORE_COLUMNS)), k)


def career_leaderboard(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return serving.career_leaderboard(gold.player_performance_summary(shots(spark, tables_dir, BOX_SCORE_COLUMNS)), k)


def chart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.shot_chart_data(shots(spark, tables_dir, CHART_COLUMNS))


def list_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.list_players(chart_rows(spark, tables_dir))


def player_shots(spark: SparkSession, tables_dir: str, limit: int = 5000) -> DataFrame:
    return serving.player_shots(chart_rows(spark, tables_dir), limit)


def filter_outcome(spark: SparkSession, tables_dir: str, made_only: bool = False,
                   missed_only: bool = True) -> DataFrame:
    """Charted shots with ``is_made``; by default only the misses are kept."""
    return serving.filter_outcome(player_shots(spark, tables_dir), made_only, missed_only)


def shot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.shot_summary(player_shots(spark, tables_dir))


def period_top_scorers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return serving.period_top_scorers(shots(spark, tables_dir, BOX_SCORE_COLUMNS), k)


# Reference SQL (DuckDB) for the dashboard jobs, used as test oracles.

_GAME_STATS_CTE = DISTINCT_SHOTS_SQL + """,
game_stats AS (
  SELECT game_id, run_id, CAST(count(*) AS BIGINT) AS total_shots,
         CAST(sum(points_scored) AS BIGINT) AS total_points,
         avg(shot_made) AS overall_shooting_percentage, avg(shot_distance) AS avg_shot_distance,
         CAST(count(DISTINCT player_id) AS BIGINT) AS unique_players,
         max(processing_timestamp) AS last_updated
  FROM shots GROUP BY game_id, run_id)"""

_PLAYER_SHOTS_CTE = DISTINCT_SHOTS_SQL + """,
player_shots AS (
  SELECT game_id, run_id, player_id, event_id, x, y,
         CASE WHEN shot_made = 1 THEN 'made' ELSE 'missed' END AS shot_outcome,
         shot_type, shot_distance, points_scored
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, run_id, player_id ORDER BY event_id) AS n
        FROM shots WHERE player_id IS NOT NULL)
  WHERE n <= 5000)"""

FRESHNESS_SQL = "WITH " + _GAME_STATS_CTE + "\nSELECT max(last_updated) AS latest_ts FROM game_stats"

LIST_RUNS_SQL = "WITH " + _GAME_STATS_CTE + "\nSELECT DISTINCT run_id FROM game_stats"

RUN_KPIS_SQL = "WITH " + _GAME_STATS_CTE + """
SELECT run_id, CAST(count(DISTINCT game_id) AS BIGINT) AS games,
       CAST(coalesce(sum(total_points), 0) AS BIGINT) AS points,
       CAST(coalesce(sum(total_shots), 0) AS BIGINT) AS shots,
       coalesce(round(avg(overall_shooting_percentage) * 100, 1), 0) AS fg_pct
FROM game_stats GROUP BY run_id"""

TOP_GAMES_SQL = "WITH " + _GAME_STATS_CTE + """
SELECT run_id, CAST(rank AS INTEGER) AS rank, game_id, total_points, total_shots,
       overall_shooting_percentage, avg_shot_distance, unique_players, last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY total_points DESC, game_id) AS rank
      FROM game_stats) WHERE rank <= 100"""

LIST_GAME_RUNS_SQL = """
SELECT DISTINCT game_id, run_id, 'Game ' || game_id || ' / Run ' || run_id AS label FROM silver_shots"""

TOP_SCORERS_SQL = "WITH " + DISTINCT_SHOTS_SQL + """,
pts AS (SELECT game_id, run_id, player_id, CAST(sum(points_scored) AS BIGINT) AS points
        FROM shots WHERE player_id IS NOT NULL GROUP BY ALL)
SELECT game_id, run_id, CAST(rank AS INTEGER) AS rank, player_id, points FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, run_id ORDER BY points DESC, player_id) AS rank
  FROM pts) WHERE rank <= 15"""

CAREER_LEADERBOARD_SQL = "WITH " + DISTINCT_SHOTS_SQL + """,
summary AS (
  SELECT player_id, game_id, run_id, 1 AS games_played,
    CAST(count(*) AS BIGINT) AS career_shots, CAST(sum(shot_made) AS BIGINT) AS career_made,
    avg(shot_made) AS career_fg_pct, CAST(sum(points_scored) AS BIGINT) AS career_points,
    avg(shot_distance) AS avg_career_distance, max(points_scored) AS best_single_shot_value,
    max(processing_timestamp) AS last_updated,
    count(*) / 1.0e0 AS shots_per_game, sum(points_scored) / 1.0e0 AS points_per_game
  FROM shots GROUP BY player_id, game_id, run_id)
SELECT CAST(rank AS INTEGER) AS rank, * EXCLUDE (rank) FROM (
  SELECT *, row_number() OVER (ORDER BY career_points DESC, player_id NULLS LAST, game_id, run_id) AS rank
  FROM summary) WHERE rank <= 50"""

LIST_PLAYERS_SQL = "WITH " + DISTINCT_SHOTS_SQL + """
SELECT DISTINCT game_id, run_id, player_id FROM shots WHERE player_id IS NOT NULL"""

PLAYER_SHOTS_SQL = "WITH " + _PLAYER_SHOTS_CTE + "\nSELECT * FROM player_shots"

FILTER_OUTCOME_SQL = "WITH " + _PLAYER_SHOTS_CTE + """
SELECT game_id, run_id, player_id, event_id, x, y, shot_type, shot_distance, points_scored,
       coalesce(lower(shot_outcome) IN ('made', 'make', 'scored'), false) AS is_made
FROM player_shots
WHERE NOT coalesce(lower(shot_outcome) IN ('made', 'make', 'scored'), false)"""

SHOT_SUMMARY_SQL = "WITH " + _PLAYER_SHOTS_CTE + """
SELECT game_id, run_id, player_id, CAST(count(*) AS BIGINT) AS shots,
  CAST(count(*) FILTER (WHERE coalesce(lower(shot_outcome) IN ('made', 'make', 'scored'), false)) AS BIGINT) AS made,
  coalesce(round(100.0e0 * count(*) FILTER (WHERE coalesce(lower(shot_outcome) IN ('made', 'make', 'scored'), false))
                 / count(*), 1), 0) AS fg_pct,
  CAST(sum(points_scored) AS BIGINT) AS points
FROM player_shots GROUP BY ALL"""

PERIOD_TOP_SCORERS_SQL = "WITH " + DISTINCT_SHOTS_SQL + """,
pts AS (SELECT game_id, run_id, period, player_id, CAST(sum(points_scored) AS BIGINT) AS points
        FROM shots WHERE player_id IS NOT NULL GROUP BY ALL)
SELECT game_id, run_id, period, CAST(rank AS INTEGER) AS rank, player_id, points FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, run_id, period ORDER BY points DESC, player_id) AS rank
  FROM pts) WHERE rank <= 3"""
