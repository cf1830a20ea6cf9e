"""DuckDB SQL fragments that state, independently of the Spark code, how raw
lines and stored shots are read.  The per-query reference SQL constants beside
each job are built from these and serve as its test oracle."""

#: Bronze lines decoded with strict JSON member typing (DuckDB dialect):
#: integers must be JSON integers within 64 bits, coordinates any number,
#: text members JSON strings; a line that is not one JSON object is all NULL.
PARSED_LINES_SQL = """
parsed_lines AS (
  SELECT game_id, run_id, date, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM bronze_lines
),
typed_lines AS (
  SELECT
    CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
    run_id,
    CASE WHEN json_type(j, '$.event_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_id') AS BIGINT) END AS event_id,
    game_id,
    CASE WHEN json_type(j, '$.period') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.period') AS BIGINT) END AS period,
    CASE WHEN json_type(j, '$.player_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.player_id') AS BIGINT) END AS player_id,
    CASE WHEN json_type(j, '$.result') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.result') AS BIGINT) END AS result,
    CASE WHEN json_type(j, '$.score_after_shot') = 'VARCHAR' THEN json_extract_string(j, '$.score_after_shot') END AS score_after_shot,
    CASE WHEN json_type(j, '$.score_diff_after') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.score_diff_after') AS BIGINT) END AS score_diff_after,
    CASE WHEN json_type(j, '$.score_diff_before') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.score_diff_before') AS BIGINT) END AS score_diff_before,
    CASE WHEN json_type(j, '$.shot_type') = 'VARCHAR' THEN json_extract_string(j, '$.shot_type') END AS shot_type,
    CASE WHEN json_type(j, '$.time') = 'VARCHAR' THEN json_extract_string(j, '$.time') END AS time,
    CASE WHEN json_type(j, '$.x') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.x') AS DOUBLE) END AS x,
    CASE WHEN json_type(j, '$.y') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.y') AS DOUBLE) END AS y,
    CASE WHEN json_type(j, '$.emitted_at') = 'VARCHAR' THEN json_extract_string(j, '$.emitted_at') END AS emitted_at,
    date, value, j
  FROM parsed_lines
)"""

#: Refined rows of every landed run, as the refinement must produce them.
REFINED_SQL = PARSED_LINES_SQL + """,
kept_lines AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, run_id, event_id
                               ORDER BY emitted_at NULLS LAST, date NULLS LAST, value NULLS LAST) AS copy_no
  FROM typed_lines
  WHERE type = 'SHOT' AND result IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    AND event_id IS NOT NULL AND game_id IS NOT NULL
),
refined AS (
  SELECT type, run_id, event_id, game_id, period, player_id, result, score_after_shot,
         score_diff_after, score_diff_before, shot_type, time, x, y, emitted_at, date,
         sqrt(x * x + y * y) AS shot_distance,
         CAST(CASE WHEN shot_type = '3pt' THEN 1 ELSE 0 END AS INTEGER) AS is_three_pointer,
         atan2(y, x) * 180.0e0 / 3.14159265359e0 AS shot_angle_degrees,
         CAST(result AS INTEGER) AS shot_made,
         CAST(CASE WHEN shot_type = '3pt' THEN 3 ELSE 2 END AS INTEGER) AS shot_value,
         CAST(result AS INTEGER) * CAST(CASE WHEN shot_type = '3pt' THEN 3 ELSE 2 END AS INTEGER) AS points_scored,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processing_timestamp,
         CASE WHEN sqrt(x * x + y * y) < 10 THEN 'paint'
              WHEN sqrt(x * x + y * y) < 23.75 THEN 'mid_range'
              ELSE 'three_point' END AS shot_zone,
         period AS quarter,
         (x BETWEEN 0 AND 100) AND (y BETWEEN 0 AND 100) AS is_valid_coordinates,
         shot_type IN ('2pt', '3pt') AS is_valid_shot_type
  FROM kept_lines WHERE copy_no = 1
)"""

#: Stored shots with each (game_id, run_id, event_id) once: the latest write.
DISTINCT_SHOTS_SQL = """
shots AS (
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id, run_id, event_id
      ORDER BY processing_timestamp DESC NULLS LAST, type, period, player_id, result,
               score_after_shot, score_diff_after, score_diff_before, shot_type, time,
               x, y, emitted_at, date) AS copy_no
    FROM silver_shots) WHERE copy_no = 1
)"""
