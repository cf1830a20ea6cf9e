"""Shot-chart geometry jobs over the refined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.geometry import CORNER_LINE_END, DEFAULT_PEAK, DEFAULT_STEPS
from ..operators import geometry, serving
from .common import CHART_COLUMNS, newest_shots
from .serving import chart_rows
from .sql_common import DISTINCT_SHOTS_SQL


def describe_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.describe_shots(chart_rows(spark, tables_dir))


def fit_arcs(spark: SparkSession, tables_dir: str, peak: float = DEFAULT_PEAK) -> DataFrame:
    return geometry.fit_arcs(chart_rows(spark, tables_dir), peak)


def shot_trajectories(spark: SparkSession, tables_dir: str, peak: float = DEFAULT_PEAK,
                      steps: int = DEFAULT_STEPS) -> DataFrame:
    return geometry.shot_trajectories(chart_rows(spark, tables_dir), peak, steps)


def shot_statistics(spark: SparkSession, tables_dir: str, peak: float = DEFAULT_PEAK) -> DataFrame:
    return geometry.shot_statistics(chart_rows(spark, tables_dir), peak)


def tag_court_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.tag_court_regions(chart_rows(spark, tables_dir))


def shot_chart_trajectories(spark: SparkSession, tables_dir: str, peak: float = DEFAULT_PEAK,
                            steps: int = DEFAULT_STEPS) -> DataFrame:
    """Every player's charted shots (first 5000 per game run by event id),
    expanded into arcs and carrying the player id."""
    charted = serving.player_shots(chart_rows(spark, tables_dir))
    return geometry.shot_trajectories(charted, peak, steps, carry=("player_id",))


def court_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.court_region_summary(newest_shots(spark, tables_dir, CHART_COLUMNS))


def shot_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.shot_density_grid(newest_shots(spark, tables_dir, CHART_COLUMNS))


# Reference SQL (DuckDB) for the geometry jobs, used as test oracles.  The
# description rounds half away from zero on the decimal text of the distance.

_DESCRIPTION = ("coalesce(shot_type, 'None') || ' - ' || "
                "printf('%.1f', round(CAST(CAST(shot_distance AS VARCHAR) AS DECIMAL(38, 12)), 1)) || 'ft'")

DESCRIBE_SHOTS_SQL = "WITH " + DISTINCT_SHOTS_SQL + f"""
SELECT game_id, run_id, event_id, {_DESCRIPTION} AS description FROM shots"""

FIT_ARCS_SQL = "WITH " + DISTINCT_SHOTS_SQL + """
SELECT game_id, run_id, event_id,
  CASE WHEN x = 25 THEN 25.0e0 ELSE x + (25.0e0 - x) * sqrt(10.0e0) / (sqrt(10.0e0) + sqrt(7.0e0)) END AS h,
  CASE WHEN x = 25 THEN -0.1e0 ELSE -(((sqrt(10.0e0) + sqrt(7.0e0)) / (25.0e0 - x)) ^ 2) END AS a
FROM shots"""

_TRAJECTORY_POINTS = f"""
SELECT s.game_id, s.run_id, s.event_id, CAST(i AS INTEGER) AS shot_coord_index,
  CASE WHEN i = 0 THEN s.x ELSE s.x + (25.0e0 - s.x) * ((i - 1) / 100.0e0) END AS x,
  CASE WHEN i = 0 THEN s.y ELSE s.y + (4.25e0 - s.y) * ((i - 1) / 100.0e0) END AS y,
  CASE WHEN i = 0 THEN 0.0e0
       ELSE 17.0e0 - ((sqrt(10.0e0) + sqrt(7.0e0)) * ((i - 1) / 100.0e0) - sqrt(10.0e0)) ^ 2 END AS z,
  'shot_' || s.event_id AS line_id,
  {_DESCRIPTION.replace('shot_type', 's.shot_type').replace('shot_distance', 's.shot_distance')} AS description,
  CASE WHEN s.shot_made = 1 THEN 'made' ELSE 'missed' END AS shot_result"""

SHOT_TRAJECTORIES_SQL = "WITH " + DISTINCT_SHOTS_SQL + _TRAJECTORY_POINTS + """
FROM shots s, range(0, 102) r(i)"""

SHOT_CHART_TRAJECTORIES_SQL = "WITH " + DISTINCT_SHOTS_SQL + """,
charted AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, run_id, player_id ORDER BY event_id) AS n
                 FROM shots WHERE player_id IS NOT NULL) WHERE n <= 5000)""" + _TRAJECTORY_POINTS + """,
  s.player_id
FROM charted s, range(0, 102) r(i)"""

SHOT_STATISTICS_SQL = "WITH " + DISTINCT_SHOTS_SQL + f"""
SELECT game_id, run_id, event_id AS shot_id, sqrt((x - 25.0e0) * (x - 25.0e0) + (y - 4.25e0) * (y - 4.25e0)) AS distance,
  17.0e0 AS peak_height, shot_made = 1 AS made, {_DESCRIPTION} AS description
FROM shots"""

_REGION = f"""CASE
    WHEN x < 0 OR x > 50 OR y < 0 OR y > 94 THEN 'out_of_bounds'
    WHEN x BETWEEN 17 AND 33 AND least(y, 94 - y) <= 19 THEN 'key'
    WHEN least(y, 94 - y) <= {CORNER_LINE_END!r}e0 AND abs(x - 25) > 21.65e0 THEN 'corner_three'
    WHEN sqrt((x - 25) * (x - 25) + (least(y, 94 - y) - 4.25e0) * (least(y, 94 - y) - 4.25e0)) > 22.15e0 THEN 'arc_three'
    WHEN sqrt((x - 25) * (x - 25) + (least(y, 94 - y) - 19) * (least(y, 94 - y) - 19)) <= 6 THEN 'free_throw_circle'
    ELSE 'inside_arc' END"""

TAG_COURT_REGIONS_SQL = "WITH " + DISTINCT_SHOTS_SQL + f"""
SELECT game_id, run_id, event_id,
  CASE WHEN x < 0 OR x > 50 OR y < 0 OR y > 94 THEN NULL WHEN y <= 47 THEN 'near' ELSE 'far' END AS half,
  {_REGION} AS region
FROM shots"""

_NEWEST = DISTINCT_SHOTS_SQL + """,
newest_shots AS (
  SELECT s.* FROM shots s
  JOIN (SELECT game_id, max(run_id) AS run_id FROM shots GROUP BY game_id) n
    ON s.game_id = n.game_id AND s.run_id = n.run_id
  WHERE s.player_id IS NOT NULL)"""

COURT_REGION_SUMMARY_SQL = "WITH " + _NEWEST + f"""
SELECT player_id, {_REGION} AS region, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE shot_made = 1) AS BIGINT) AS made,
  count(*) FILTER (WHERE shot_made = 1) / count(*)::DOUBLE AS fg_fraction
FROM newest_shots GROUP BY ALL"""

SHOT_DENSITY_GRID_SQL = "WITH " + _NEWEST + """
SELECT player_id, CAST(floor(x / 2) AS INTEGER) AS cell_x, CAST(floor(least(y, 94 - y) / 2) AS INTEGER) AS cell_y,
  CAST(count(*) AS BIGINT) AS attempts, CAST(count(*) FILTER (WHERE shot_made = 1) AS BIGINT) AS made
FROM newest_shots WHERE x BETWEEN 0 AND 50 AND y BETWEEN 0 AND 94 GROUP BY ALL"""
