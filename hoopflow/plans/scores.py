"""Jobs over the scores in the shot log, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit, ratings, scores
from ..operators.silver import to_silver
from ..schemas import RUN_KEYS, SILVER_COLUMNS
from ..sources.tables import Tables
from .common import clock, newest_shots, shots
from .sql_common import REFINED_SQL


def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scores.season_standings(t.games, t.shots)


def lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.lead_changes(shots(spark, tables_dir, ["period", "time", "score_diff_after"]))


def double_entered_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.double_entered_shots(Tables(spark, tables_dir).shots)


def season_team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating of every team by season, corrected for the opponents it met."""
    t = Tables(spark, tables_dir)
    return ratings.team_ratings(scores.team_results(scores.played_games(t.games, t.shots)))


def home_win_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of a home win after every shot of each game's newest run."""
    t = Tables(spark, tables_dir)
    refined = newest_shots(spark, tables_dir, ["period", "time", "score_diff_after"])
    return ratings.win_probability(refined, scores.played_games(t.games, t.shots))


def audit_lake_against_source(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Differences between the source's shots and the refined table with every landed run in it."""
    t = Tables(spark, tables_dir)
    stored = t.silver_shots.select(*SILVER_COLUMNS).join(t.bronze_lines.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_anti")
    refined = to_silver(t.bronze_lines, clock(spark, now)).select(*SILVER_COLUMNS).unionByName(stored)
    return audit.audit_shots(t.shots, refined)


SEASON_STANDINGS_SQL = r"""
WITH score AS (
  SELECT game_id, max(split_part(score_after_shot, '-', 1)::BIGINT) AS h, max(split_part(score_after_shot, '-', 2)::BIGINT) AS a
  FROM shots WHERE regexp_full_match(score_after_shot, '[0-9]+-[0-9]+') GROUP BY game_id),
game AS (SELECT season, upper(trim(home_team)) AS home, upper(trim(away_team)) AS away, h, a
         FROM games JOIN score ON games.id = score.game_id),
result AS (
  SELECT season, home AS team, h AS own, a AS other FROM game WHERE home != '' AND away != ''
  UNION ALL SELECT season, away, a, h FROM game WHERE home != '' AND away != '')
SELECT season, team, count(*) AS games, count(*) FILTER (own > other) AS wins, count(*) FILTER (own < other) AS losses,
       count(*) FILTER (own = other) AS ties, sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against
FROM result GROUP BY season, team"""

LEAD_CHANGES_SQL = r"""
WITH copy AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, run_id, event_id ORDER BY processing_timestamp DESC) AS k FROM silver_shots),
clock AS (
  SELECT game_id, run_id, event_id, period, sign(score_diff_after) AS side,
         list_reduce([x::BIGINT FOR x IN string_split(time, ':')], lambda a, b: a * 60 + b) AS seconds
  FROM copy WHERE k = 1 AND regexp_full_match(time, '([0-9]{1,2}:)?[0-9]{1,2}:[0-9]{1,2}')),
lead AS (
  SELECT game_id, run_id, side, lag(side) OVER (PARTITION BY game_id, run_id ORDER BY period, seconds DESC, event_id) AS before
  FROM clock WHERE side != 0 AND period IS NOT NULL)
SELECT r.game_id, r.run_id, count(*) FILTER (side != before) AS lead_changes
FROM (SELECT DISTINCT game_id, run_id FROM silver_shots) r LEFT JOIN lead USING (game_id, run_id) GROUP BY ALL"""

DOUBLE_ENTERED_SHOTS_SQL = """
SELECT id AS shot_id, original_id, game_id FROM (
  SELECT id, game_id, min(id) OVER (PARTITION BY game_id, player_id, result, x, y, shot_type, period, time, score_after_shot,
         score_differential_after_shot, score_differential_before_shot) AS original_id FROM shots) WHERE id > original_id"""

AUDIT_LAKE_AGAINST_SOURCE_SQL = f"""
WITH {REFINED_SQL},
lake AS (SELECT * FROM refined UNION ALL
         SELECT s.* FROM silver_shots s ANTI JOIN bronze_lines b ON s.game_id = b.game_id AND s.run_id = b.run_id),
newest AS (SELECT * FROM lake QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run_id DESC, processing_timestamp DESC) = 1)
""" + " UNION ALL ".join(f"""
SELECT s.id AS event_id, '{a}' AS field, 'changed' AS issue, s.game_id FROM shots s JOIN newest n ON s.id = n.event_id
WHERE s.{a} IS DISTINCT FROM n.{b}""" for a, b in audit.COMPARED.items()) + """
UNION ALL SELECT id, NULL, 'missing', game_id FROM shots
WHERE result IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND game_id IN (SELECT game_id FROM lake) AND id NOT IN (SELECT event_id FROM lake)
UNION ALL SELECT event_id, NULL, 'extra', game_id FROM newest WHERE event_id NOT IN (SELECT id FROM shots)"""
