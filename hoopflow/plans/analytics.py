"""Analytics jobs across runs and games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from ..operators import analytics, extract
from ..sources.tables import Tables
from .common import newest_shots, shots
from .messages import DECODED_MESSAGES_SQL
from .refine import EVOLVED_SILVER_SQL
from .sql_common import DISTINCT_SHOTS_SQL, PARSED_LINES_SQL


def replay_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.replay_changes(shots(spark, tables_dir, ["shot_made"]))


def source_to_topic_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.source_to_topic_lineage(extract.run_status(t.run_ledger), t.shots,
                                             t.shot_messages, t.bronze_lines, t.silver_shots)


def approx_unique_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_unique_players(shots(spark, tables_dir, ["player_id"]))


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distance_quantiles(shots(spark, tables_dir, ["shot_zone", "shot_distance"]))


def make_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["x", "y", "shot_type", "shot_made", "is_valid_coordinates"]
    train = analytics.make_probability_training_rows(newest_shots(spark, tables_dir, cols))
    return analytics.make_probability(train).select("game_id", "run_id", "event_id", "p_make")


def season_player_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and player: games, shots, makes and points over every
    game's newest run."""
    t = Tables(spark, tables_dir)
    cols = ["player_id", "shot_made", "points_scored"]
    return analytics.season_player_totals(newest_shots(spark, tables_dir, cols), t.games)


def hot_hand_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's make rate right after a make and right after a miss."""
    return analytics.hot_hand_splits(newest_shots(spark, tables_dir, ["player_id", "shot_made"]))


def shot_clock_pressure(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Make rate by seconds left on the shot clock, from the landed lines of
    runs whose producer sends the clock (refined with the widened schema)."""
    from ..operators.silver import to_silver
    from .common import clock
    lines = Tables(spark, tables_dir).bronze_lines
    refined = to_silver(lines, clock(spark, now), extra_fields=[("shot_clock", DoubleType())])
    return analytics.shot_clock_pressure(refined)


# Reference SQL (DuckDB) for the analytics jobs with exact answers.

REPLAY_CHANGES_SQL = "WITH " + DISTINCT_SHOTS_SQL + """,
runs AS (SELECT DISTINCT game_id, run_id FROM shots),
ranked AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY run_id DESC) AS r FROM runs),
pairs AS (SELECT game_id, max(run_id) FILTER (WHERE r = 1) AS newest_run_id,
                 max(run_id) FILTER (WHERE r = 2) AS previous_run_id
          FROM ranked GROUP BY game_id HAVING count(*) FILTER (WHERE r <= 2) = 2),
n AS (SELECT s.game_id, s.event_id, s.shot_made FROM shots s JOIN pairs p
        ON s.game_id = p.game_id AND s.run_id = p.newest_run_id),
o AS (SELECT s.game_id, s.event_id, s.shot_made FROM shots s JOIN pairs p
        ON s.game_id = p.game_id AND s.run_id = p.previous_run_id)
SELECT p.game_id, p.newest_run_id, p.previous_run_id,
  CAST((SELECT count(*) FROM n WHERE n.game_id = p.game_id AND NOT EXISTS
        (SELECT 1 FROM o WHERE o.game_id = n.game_id AND o.event_id = n.event_id)) AS BIGINT) AS shots_added,
  CAST((SELECT count(*) FROM o WHERE o.game_id = p.game_id AND NOT EXISTS
        (SELECT 1 FROM n WHERE n.game_id = o.game_id AND n.event_id = o.event_id)) AS BIGINT) AS shots_removed,
  CAST((SELECT count(*) FROM n JOIN o ON n.game_id = o.game_id AND n.event_id = o.event_id
        WHERE n.game_id = p.game_id AND n.shot_made <> o.shot_made) AS BIGINT) AS results_changed
FROM pairs p"""

SOURCE_TO_TOPIC_LINEAGE_SQL = "WITH " + DECODED_MESSAGES_SQL + ", " + PARSED_LINES_SQL + """,
ledger AS (SELECT DISTINCT * FROM run_ledger),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY
      CASE WHEN status IN ('SUCCESS', 'ERROR') THEN 3 WHEN status = 'SKIPPED' THEN 2
           WHEN status = 'STARTED' THEN 1 ELSE 0 END DESC,
      finished_at DESC NULLS LAST, (status = 'ERROR') DESC, error_message DESC NULLS LAST, status DESC) AS rn
  FROM ledger),
ok AS (SELECT r.run_id, g.game_id FROM ranked r
       JOIN (SELECT run_id, max(game_id) AS game_id FROM ledger GROUP BY run_id) g ON r.run_id = g.run_id
       WHERE r.rn = 1 AND r.status = 'SUCCESS' AND g.game_id IS NOT NULL),
landed AS (
  SELECT run_id, CASE WHEN json_type(j, '$.event_id') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(json_extract(j, '$.event_id') AS BIGINT) END AS event_id
  FROM parsed_lines
  WHERE j IS NOT NULL AND (json_type(j, '$.type') IS NULL OR json_type(j, '$.type') = 'NULL'
                           OR (json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'SHOT')))
SELECT ok.run_id, ok.game_id,
  CAST((SELECT count(*) FROM shots s WHERE s.game_id = ok.game_id) AS BIGINT) AS source_shots,
  CAST((SELECT count(DISTINCT event_id) FROM decoded d WHERE d.msg_type = 'SHOT' AND d.run_id = ok.run_id) AS BIGINT) AS topic_events,
  CAST((SELECT count(DISTINCT event_id) FROM landed l WHERE l.run_id = ok.run_id) AS BIGINT) AS landed_events,
  CAST((SELECT count(DISTINCT event_id) FROM silver_shots v WHERE v.run_id = ok.run_id) AS BIGINT) AS refined_events
FROM ok"""

_NEWEST_SHOTS = DISTINCT_SHOTS_SQL + """,
newest_shots AS (
  SELECT s.* FROM shots s
  JOIN (SELECT game_id, max(run_id) AS run_id FROM shots GROUP BY game_id) n
    ON s.game_id = n.game_id AND s.run_id = n.run_id
  WHERE s.player_id IS NOT NULL)"""

SEASON_PLAYER_TOTALS_SQL = "WITH " + _NEWEST_SHOTS + """
SELECT g.season, s.player_id, CAST(count(DISTINCT s.game_id) AS BIGINT) AS games,
  CAST(count(*) AS BIGINT) AS shots, CAST(sum(s.shot_made) AS BIGINT) AS made,
  CAST(sum(s.points_scored) AS BIGINT) AS points,
  sum(s.shot_made) / count(*)::DOUBLE AS fg_fraction,
  sum(s.points_scored) / count(DISTINCT s.game_id)::DOUBLE AS points_per_game
FROM newest_shots s LEFT JOIN games g ON g.id = s.game_id
GROUP BY g.season, s.player_id"""

HOT_HAND_SPLITS_SQL = "WITH " + _NEWEST_SHOTS + """,
seq AS (
  SELECT player_id, shot_made = 1 AS made,
         lag(shot_made) OVER (PARTITION BY game_id, run_id, player_id ORDER BY event_id) = 1 AS after_make
  FROM newest_shots)
SELECT player_id,
  CAST(count(*) FILTER (WHERE after_make) AS BIGINT) AS shots_after_make,
  CAST(count(*) FILTER (WHERE after_make AND made) AS BIGINT) AS made_after_make,
  (count(*) FILTER (WHERE after_make AND made)) / nullif(count(*) FILTER (WHERE after_make), 0)::DOUBLE AS fg_after_make,
  CAST(count(*) FILTER (WHERE NOT after_make) AS BIGINT) AS shots_after_miss,
  CAST(count(*) FILTER (WHERE NOT after_make AND made) AS BIGINT) AS made_after_miss,
  (count(*) FILTER (WHERE NOT after_make AND made)) / nullif(count(*) FILTER (WHERE NOT after_make), 0)::DOUBLE AS fg_after_miss
FROM seq WHERE after_make IS NOT NULL GROUP BY player_id"""

SHOT_CLOCK_PRESSURE_SQL = "WITH " + EVOLVED_SILVER_SQL + """
SELECT floor(shot_clock / 4.0e0) * 4.0e0 AS band_start, shot_zone,
  CAST(count(*) AS BIGINT) AS attempts, CAST(count(*) FILTER (WHERE shot_made = 1) AS BIGINT) AS made,
  count(*) FILTER (WHERE shot_made = 1) / count(*)::DOUBLE AS fg_fraction
FROM refined WHERE shot_clock IS NOT NULL
GROUP BY ALL"""
