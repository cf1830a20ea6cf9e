"""Jobs over the event topic as retained (batch view of the stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import messages
from ..sources.tables import Tables


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_messages(Tables(spark, tables_dir).shot_messages)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decoded_view(Tables(spark, tables_dir).shot_messages)


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.quarantine_messages(Tables(spark, tables_dir).shot_messages)


def complete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.complete_runs(_decoded(spark, tables_dir))


def run_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.run_conflicts(_decoded(spark, tables_dir))


def reconcile_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.reconcile_runs(_decoded(spark, tables_dir))


def late_shots_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.late_shots_per_run(_decoded(spark, tables_dir))


# Reference SQL (DuckDB) for the topic jobs, used as test oracles.

DECODED_MESSAGES_SQL = """
texts AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM shot_messages),
objects AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM texts),
decoded AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN json_type(j, '$.type') IS NULL OR json_type(j, '$.type') = 'NULL' THEN 'SHOT'
         WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS msg_type,
    CASE WHEN json_type(j, '$.run_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.run_id') AS BIGINT) END AS run_id,
    CASE WHEN json_type(j, '$.game_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.game_id') AS BIGINT) END AS game_id,
    CASE WHEN json_type(j, '$.event_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.event_id') AS BIGINT) END AS event_id,
    CASE WHEN json_type(j, '$.shots_sent') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.shots_sent') AS BIGINT) END AS shots_sent,
    CASE WHEN json_type(j, '$.emitted_at') = 'VARCHAR' THEN json_extract_string(j, '$.emitted_at') END AS emitted_at,
    txt AS raw
  FROM objects WHERE j IS NOT NULL),
msgs AS (SELECT * FROM decoded WHERE msg_type IN ('SHOT', 'RUN_END')),
first_marker AS (
  SELECT run_id, game_id, shots_sent, "partition" AS mp, "offset" AS mo, "timestamp" AS mt FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "partition", "offset") AS rn
    FROM msgs WHERE msg_type = 'RUN_END' AND run_id IS NOT NULL) WHERE rn = 1)"""

DECODE_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", msg_type, run_id, game_id, event_id, shots_sent, emitted_at, raw FROM msgs"""

QUARANTINE_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", "timestamp", CASE WHEN txt IS NULL THEN 'encoding' ELSE 'json' END AS reason
FROM objects WHERE j IS NULL"""

COMPLETE_RUNS_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT f.run_id, f.game_id,
  CAST((SELECT count(*) FROM msgs s WHERE s.msg_type = 'SHOT' AND s.run_id = f.run_id) AS BIGINT) AS shots_landed
FROM first_marker f"""

RUN_CONFLICTS_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT run_id, CAST(count(DISTINCT game_id) AS BIGINT) AS game_count,
  CAST(count(*) FILTER (WHERE msg_type = 'RUN_END') AS BIGINT) AS marker_count
FROM msgs WHERE run_id IS NOT NULL GROUP BY run_id
HAVING count(DISTINCT game_id) > 1 OR count(*) FILTER (WHERE msg_type = 'RUN_END') > 1"""

RECONCILE_RUNS_SQL = "WITH " + DECODED_MESSAGES_SQL + """,
per_run AS (
  SELECT run_id, CAST(count(*) FILTER (WHERE msg_type = 'SHOT') AS BIGINT) AS landed,
    CAST(count(DISTINCT event_id) FILTER (WHERE msg_type = 'SHOT') AS BIGINT) AS distinct_events
  FROM msgs WHERE run_id IS NOT NULL GROUP BY run_id)
SELECT p.run_id, CASE WHEN f.run_id IS NULL THEN NULL ELSE coalesce(f.shots_sent, -1) END AS expected,
  p.landed, p.distinct_events,
  p.distinct_events < CASE WHEN f.run_id IS NULL THEN NULL ELSE coalesce(f.shots_sent, -1) END AS is_short
FROM per_run p LEFT JOIN first_marker f ON p.run_id = f.run_id"""

LATE_SHOTS_PER_RUN_SQL = "WITH " + DECODED_MESSAGES_SQL + """
SELECT f.run_id, CAST(count(*) AS BIGINT) AS late_shots,
  (epoch_us(max(s."timestamp")) - epoch_us(any_value(f.mt))) / 1e6 AS max_delay_seconds
FROM first_marker f JOIN msgs s
  ON s.run_id = f.run_id AND s.msg_type = 'SHOT' AND s."partition" = f.mp AND s."offset" > f.mo
GROUP BY f.run_id"""
