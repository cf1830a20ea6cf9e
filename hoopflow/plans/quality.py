"""Data-quality jobs over landed lines and the refined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import quality
from ..sources.tables import Tables
from .common import QUALITY_COLUMNS, shots
from .sql_common import DISTINCT_SHOTS_SQL, PARSED_LINES_SQL, REFINED_SQL


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_report(Tables(spark, tables_dir).bronze_lines)


def validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validity_report(shots(spark, tables_dir, QUALITY_COLUMNS))


def shot_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shot_type_distribution(shots(spark, tables_dir, QUALITY_COLUMNS))


def runs_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.runs_present(Tables(spark, tables_dir).bronze_lines)


def verify_silver_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows the refinement should write (from the landed lines)
    against rows the refined table holds (repeats counted)."""
    t = Tables(spark, tables_dir)
    expected = quality.refined_counts(t.bronze_lines).select(
        "game_id", "run_id", F.col("kept").alias("expected"))
    found = quality.run_row_counts(t.silver_shots, "found")
    return quality.verify_counts(expected, found)


def bronze_corrupt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bronze_corrupt_lines(Tables(spark, tables_dir).bronze_lines)


def payload_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payload_field_drift(Tables(spark, tables_dir).bronze_lines)


def silver_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.silver_duplicate_rows(Tables(spark, tables_dir).silver_shots)


def pending_refinement_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.pending_refinement_runs(t.bronze_lines, t.silver_shots)


# Reference SQL (DuckDB) for the quality jobs, used as test oracles.

CLEANING_REPORT_SQL = "WITH " + REFINED_SQL + """,
kept AS (SELECT game_id, run_id, count(*) AS kept FROM refined GROUP BY ALL),
lines AS (SELECT game_id, run_id, CAST(count(*) AS BIGINT) AS lines,
                 CAST(count(*) FILTER (WHERE type = 'SHOT') AS BIGINT) AS shot_rows
          FROM typed_lines GROUP BY ALL)
SELECT l.game_id, l.run_id, l.lines, l.shot_rows, CAST(coalesce(k.kept, 0) AS BIGINT) AS kept,
  CAST(l.shot_rows - coalesce(k.kept, 0) AS BIGINT) AS removed,
  100.0e0 * (l.shot_rows - coalesce(k.kept, 0)) / nullif(l.shot_rows, 0) AS removed_pct
FROM lines l LEFT JOIN kept k ON l.game_id = k.game_id AND l.run_id = k.run_id"""

VALIDITY_REPORT_SQL = "WITH " + DISTINCT_SHOTS_SQL + """
SELECT game_id, run_id, CAST(count(*) AS BIGINT) AS shots,
  CAST(count(*) FILTER (WHERE NOT is_valid_coordinates) AS BIGINT) AS invalid_coordinates,
  CAST(count(*) FILTER (WHERE NOT is_valid_shot_type) AS BIGINT) AS invalid_shot_types
FROM shots GROUP BY ALL"""

SHOT_TYPE_DISTRIBUTION_SQL = "WITH " + DISTINCT_SHOTS_SQL + """
SELECT shot_type, shot_made, CAST(count(*) AS BIGINT) AS shots FROM shots GROUP BY ALL"""

RUNS_PRESENT_SQL = """
SELECT run_id, game_id, CAST(count(DISTINCT date) AS BIGINT) AS dates, CAST(count(*) AS BIGINT) AS lines
FROM bronze_lines GROUP BY ALL"""

VERIFY_SILVER_COUNTS_SQL = "WITH " + REFINED_SQL + """,
e AS (SELECT game_id, run_id, count(*) AS n FROM refined GROUP BY ALL),
f AS (SELECT game_id, run_id, count(*) AS n FROM silver_shots GROUP BY ALL),
keys AS (SELECT game_id, run_id FROM e UNION SELECT game_id, run_id FROM f UNION
         SELECT DISTINCT game_id, run_id FROM bronze_lines)
SELECT k.game_id, k.run_id, CAST(coalesce(e.n, 0) AS BIGINT) AS expected,
  CAST(coalesce(f.n, 0) AS BIGINT) AS found, coalesce(e.n, 0) = coalesce(f.n, 0) AS matches
FROM keys k LEFT JOIN e ON k.game_id = e.game_id AND k.run_id = e.run_id
LEFT JOIN f ON k.game_id = f.game_id AND k.run_id = f.run_id"""

_MEMBER_CHECKS = [
    ("event_id", "int"), ("game_id", "int"), ("period", "int"), ("player_id", "int"),
    ("result", "int"), ("run_id", "int"), ("score_after_shot", "text"), ("score_diff_after", "int"),
    ("score_diff_before", "int"), ("shot_type", "text"), ("time", "text"), ("type", "text"),
    ("x", "num"), ("y", "num"), ("emitted_at", "text"),
]
_ALLOWED = {"int": "('BIGINT', 'UBIGINT')", "num": "('BIGINT', 'UBIGINT', 'DOUBLE')", "text": "('VARCHAR')"}
_BAD_LIST = ", ".join(
    f"CASE WHEN json_type(j, '$.{n}') NOT IN ('NULL') AND (json_type(j, '$.{n}') NOT IN {_ALLOWED[k]}"
    + (f" OR TRY_CAST(json_extract(j, '$.{n}') AS BIGINT) IS NULL" if k == "int" else "")
    + f") THEN '{n}' END" for n, k in _MEMBER_CHECKS)

BRONZE_CORRUPT_LINES_SQL = "WITH " + PARSED_LINES_SQL + f""",
checked AS (
  SELECT game_id, run_id, date, value, j,
    list_sort(list_filter([{_BAD_LIST}], lambda v: v IS NOT NULL)) AS bad FROM parsed_lines)
SELECT game_id, run_id, date, value,
  CASE WHEN j IS NULL THEN 'unparseable' ELSE 'mistyped' END AS reason,
  CASE WHEN j IS NULL THEN NULL ELSE array_to_string(bad, ',') END AS bad_fields
FROM checked WHERE j IS NULL OR len(bad) > 0"""

PAYLOAD_FIELD_DRIFT_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT game_id, run_id, field, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT game_id, run_id, unnest(list_distinct(json_keys(j))) AS field FROM parsed_lines WHERE j IS NOT NULL)
WHERE field NOT IN ('type', 'run_id', 'event_id', 'game_id', 'period', 'player_id', 'result',
  'score_after_shot', 'score_diff_after', 'score_diff_before', 'shot_type', 'time', 'x', 'y', 'emitted_at')
GROUP BY ALL"""

SILVER_DUPLICATE_ROWS_SQL = """
SELECT game_id, run_id, event_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT processing_timestamp) AS BIGINT) AS write_times
FROM silver_shots GROUP BY ALL HAVING count(*) > 1"""

PENDING_REFINEMENT_RUNS_SQL = """
SELECT game_id, run_id, CAST(count(*) AS BIGINT) AS lines, min(date) AS first_date
FROM bronze_lines b
WHERE NOT EXISTS (SELECT 1 FROM silver_shots s WHERE s.game_id = b.game_id AND s.run_id = b.run_id)
GROUP BY ALL"""
