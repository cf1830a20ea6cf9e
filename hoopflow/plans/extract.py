"""Extraction jobs: from the source tables to keyed messages, with the run
ledger and the send cursor kept consistent.

The snapshot is read-only, so jobs that append to the ledger or move the
cursor work on copies in a fresh workspace unless table paths are passed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import extract
from ..operators.messages import decode_messages
from ..operators.ranking import consecutive_number
from ..session import checkpointed, new_workspace
from ..sources import topic
from ..sources.storage import table_exists
from ..sources.tables import Tables
from .common import clock


def _pending(t: Tables) -> DataFrame:
    return extract.pending_games(t.games, extract.read_cursor(t.extract_state))


def read_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.read_cursor(Tables(spark, tables_dir).extract_state)


def pending_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pending(Tables(spark, tables_dir))


def extract_game_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract.extract_shots(_pending_shots(t), _pending(t))


def _runs(t: Tables) -> DataFrame:
    return extract.assign_runs(_pending(t), t.run_ledger)


def _pending_shots(t: Tables) -> DataFrame:
    """Shots of games above the cursor; the bound reaches the scan of the shots."""
    last = extract.scalar(extract.read_cursor(t.extract_state))
    return t.shots.where(F.col("game_id") > F.lit(last)).join(t.games.select(F.col("id").alias("game_id")), "game_id", "left_semi")


def to_shot_events(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract.to_shot_events(_pending_shots(t), _runs(t), clock(spark, now))


def encode_messages(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    return extract.encode_messages(to_shot_events(spark, tables_dir, now))


def run_end_markers(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract.run_end_markers(_pending_shots(t), _runs(t), clock(spark, now))


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.run_status(Tables(spark, tables_dir).run_ledger)


def replayed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.replayed_games(extract.run_status(Tables(spark, tables_dir).run_ledger))


def stuck_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract.stuck_runs(extract.run_status(t.run_ledger), t.shot_messages)


class Workspace:
    """Writable copies of the ledger, the cursor and the topic for one run of
    an extraction job (or the given table paths)."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str,
                 ledger_path: str | None = None, state_path: str | None = None,
                 topic_path: str | None = None):
        self.spark = spark
        t = Tables(spark, tables_dir)
        root = None
        if not (ledger_path and state_path and topic_path):
            root = new_workspace(spark, job)
        self.ledger_path = ledger_path or f"{root}/run_ledger"
        self.state_path = state_path or f"{root}/extract_state"
        self.topic_path = topic_path or f"{root}/topic"
        if not ledger_path:
            t.run_ledger.write.parquet(self.ledger_path)
        if not state_path:
            t.extract_state.write.parquet(self.state_path)

    @property
    def ledger(self) -> DataFrame:
        return self.spark.read.parquet(self.ledger_path)

    @property
    def state(self) -> DataFrame:
        return self.spark.read.parquet(self.state_path)

    def append_ledger(self, rows: DataFrame) -> None:
        rows.select("run_id", "game_id", "status", "finished_at", "error_message") \
            .write.mode("append").parquet(self.ledger_path)

    def write_state(self, moved: DataFrame) -> None:
        """Add the new cursor value.  The greatest value is the cursor, so older rows do no harm,
        and a stop while writing leaves them in place."""
        state = moved.select(F.lit(1).cast("int").alias("id"), "last_processed_game_id")
        checkpointed(state).write.mode("append").parquet(self.state_path)


def open_runs(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Open one run per pending game (or record one SKIPPED attempt): the rows appended to the ledger
    at ``ledger_path``, by default a working copy."""
    ws = Workspace(spark, tables_dir, "open-runs", ledger_path)
    rows = checkpointed(extract.open_runs(_pending(Tables(spark, tables_dir)), ws.ledger))
    ws.append_ledger(rows)
    return rows


def advance_cursor(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Move the cursor at ``state_path``, by default a working copy, past the games sent successfully."""
    t = Tables(spark, tables_dir)
    ws = Workspace(spark, tables_dir, "advance-cursor", state_path=state_path)
    cursor = extract.read_cursor(ws.state)
    moved = extract.advance_cursor(cursor, extract.pending_games(t.games, cursor), extract.run_status(t.run_ledger))
    ws.write_state(moved)
    return moved


MESSAGE_COLUMNS = ["key", "msg_type", "run_id", "game_id", "seq", "event_id", "player_id", "result",
                   "x", "y", "shot_type", "period", "time", "score_after_shot", "score_diff_before",
                   "score_diff_after", "shots_sent", "emitted_at"]


def message_table(shots: DataFrame, runs: DataFrame, now: _dt.datetime) -> DataFrame:
    """Every message of the given runs: SHOTs numbered in send order, then
    one RUN_END carrying the SHOT count, all keyed by run id."""
    events = extract.to_shot_events(shots, runs, now)
    order = [F.col("period").asc_nulls_first(), F.col("time").asc_nulls_first(),
             F.col("event_id").asc_nulls_first()]
    numbered = consecutive_number(events, ["run_id"], order, "seq")
    shot_msgs = numbered.select(
        F.col("run_id").cast("string").alias("key"), F.lit("SHOT").alias("msg_type"), "run_id", "game_id",
        "seq", "event_id", "player_id", "result", "x", "y", "shot_type", "period", "time",
        "score_after_shot", "score_diff_before", "score_diff_after",
        F.lit(None).cast("long").alias("shots_sent"), "emitted_at")
    markers = extract.run_end_markers(shots, runs, now)
    nulls = {c: F.lit(None).cast(t) for c, t in [
        ("event_id", "long"), ("player_id", "long"), ("result", "long"), ("x", "double"),
        ("y", "double"), ("shot_type", "string"), ("period", "long"), ("time", "string"),
        ("score_after_shot", "string"), ("score_diff_before", "long"), ("score_diff_after", "long")]}
    end_msgs = markers.select(
        F.col("run_id").cast("string").alias("key"), F.lit("RUN_END").alias("msg_type"), "run_id",
        "game_id", (F.col("shots_sent") + 1).alias("seq"),
        *[v.alias(k) for k, v in nulls.items()], "shots_sent", "emitted_at")
    return shot_msgs.unionByName(end_msgs).select(*MESSAGE_COLUMNS)


def encode_message_table(messages: DataFrame) -> DataFrame:
    """(key, value) records: SHOTs carry the fifteen event members, markers
    their five."""
    shot_value = F.to_json(F.struct(
        F.col("msg_type").alias("type"), "event_id", "run_id", "game_id", "player_id", "result", "x", "y",
        "shot_type", "period", "time", "score_after_shot", "score_diff_before", "score_diff_after",
        "emitted_at"), {"ignoreNullFields": "false"})
    end_value = F.to_json(F.struct(F.col("msg_type").alias("type"), "run_id", "game_id", "shots_sent",
                                   "emitted_at"), {"ignoreNullFields": "false"})
    value = F.when(F.col("msg_type") == F.lit("SHOT"), shot_value).otherwise(end_value)
    return messages.select("key", value.alias("value"), "run_id", "seq")


def send_runs(ws: Workspace, shots: DataFrame, runs: DataFrame, now: _dt.datetime, fmt: str = "parquet",
              options: dict[str, str] | None = None) -> DataFrame:
    """Send the messages of ``runs`` and record in the ledger that each run
    started and how it ended.  Returns the messages."""
    def record(status: str, error: str | None = None) -> None:
        finished = None if status == "STARTED" else now
        ws.append_ledger(runs.select("run_id", "game_id", F.lit(status).alias("status"),
                                     F.lit(finished).cast("timestamp").alias("finished_at"),
                                     F.lit(error).cast("string").alias("error_message")))

    record("STARTED")
    messages = message_table(shots.join(runs.select("game_id"), "game_id", "left_semi"), runs, now)
    try:
        topic.publish(encode_message_table(messages), ws.topic_path, fmt, options, now=now,
                      order=["run_id", "seq"])
    except Exception as err:
        record("ERROR", str(err))
        raise
    record("SUCCESS")
    return messages


def settle_stopped_runs(ws: Workspace, now: _dt.datetime) -> None:
    """Record SUCCESS for runs that a stop left as STARTED although the topic
    holds their closing marker: everything before it was sent."""
    if not table_exists(ws.spark, ws.topic_path):
        return
    started = extract.run_status(ws.ledger).where("status = 'STARTED'").select("run_id", "game_id")
    keys = started.select(F.col("run_id").cast("string").cast("binary").alias("key"))
    markers = decode_messages(topic.read_topic(ws.spark, ws.topic_path).join(keys, "key", "left_semi"))
    sent = started.join(markers.where("msg_type = 'RUN_END'").select("run_id", "game_id"),
                        ["run_id", "game_id"], "left_semi")
    ws.append_ledger(checkpointed(sent).select(
        "run_id", "game_id", F.lit("SUCCESS").alias("status"), F.lit(now).cast("timestamp").alias("finished_at"),
        F.lit(None).cast("string").alias("error_message")))


def publish_runs(ws: Workspace, t: Tables, now: _dt.datetime, fmt: str = "parquet",
                 options: dict[str, str] | None = None, limit: int | None = None) -> DataFrame:
    """Open a run per pending game, send its messages, record the outcome
    and advance the cursor.  Returns the message table of the runs sent.

    Games above the cursor that already have a successful run are not sent
    again, so a job stopped at any step can simply be started anew.  ``limit``
    sends only that many games, lowest ids first.
    """
    cursor = extract.read_cursor(ws.state)
    pending = checkpointed(extract.pending_games(t.games, cursor))
    if fmt == "parquet":
        settle_stopped_runs(ws, now)
    unsent = extract.ranked(pending.join(extract.sent_games(extract.run_status(ws.ledger)), "game_id", "left_anti"))
    if limit is not None:
        unsent = unsent.where(F.col("rank") <= F.lit(limit))
    runs = checkpointed(extract.assign_runs(unsent, ws.ledger))  # fixed before the ledger grows
    shots = t.shots.where(F.col("game_id") > F.lit(extract.scalar(cursor)))
    messages = message_table(shots.limit(0), runs, now) if runs.isEmpty() else send_runs(ws, shots, runs, now, fmt, options)
    moved = extract.advance_cursor(cursor, pending, extract.run_status(ws.ledger))
    ws.write_state(moved)
    return messages


def publish_pending_games(spark: SparkSession, tables_dir: str, now=None, fmt: str = "parquet",
                          ledger_path: str | None = None, state_path: str | None = None,
                          topic_path: str | None = None, limit: int | None = None) -> DataFrame:
    """Send every game above the cursor as its own run (see :func:`publish_runs`)."""
    t = Tables(spark, tables_dir)
    ws = Workspace(spark, tables_dir, "publish", ledger_path, state_path, topic_path)
    return publish_runs(ws, t, clock(spark, now), fmt, limit=limit)


def resend_lost_games(spark: SparkSession, tables_dir: str, now=None, fmt: str = "parquet",
                      ledger_path: str | None = None, state_path: str | None = None,
                      topic_path: str | None = None) -> DataFrame:
    """Send again every game the cursor has passed although no run of it
    succeeded, so that failed sends leave no holes.  The cursor stays."""
    now, t = clock(spark, now), Tables(spark, tables_dir)
    ws = Workspace(spark, tables_dir, "resend", ledger_path, state_path, topic_path)
    if fmt == "parquet":
        settle_stopped_runs(ws, now)
    lost = checkpointed(extract.lost_games(t.games, extract.read_cursor(ws.state), ws.ledger))
    runs = checkpointed(extract.assign_runs(lost, ws.ledger))
    if not runs.isEmpty():
        send_runs(ws, t.shots, runs, now, fmt)
    sent = extract.run_end_markers(t.shots.join(runs, "game_id", "left_semi"), runs, now)
    return sent.join(lost, "game_id").select("game_id", "run_id", "earlier_runs", "shots_sent")


def drain_pending_games(spark: SparkSession, tables_dir: str, now=None, fmt: str = "parquet",
                        ledger_path: str | None = None, state_path: str | None = None,
                        topic_path: str | None = None) -> DataFrame:
    """Send games one run each until none is above the cursor, then record
    one SKIPPED attempt; returns one row per iteration, as the ledger has it.

    The iterations are computed in one pass (iteration k sends the k-th
    pending game as run max + k) rather than one job per game, and leave the
    same ledger, cursor and topic as repeated one-game invocations.
    """
    now = clock(spark, now)
    ws = Workspace(spark, tables_dir, "drain", ledger_path, state_path, topic_path)
    top = extract.scalar(extract.max_run_id(ws.ledger))
    publish_runs(ws, Tables(spark, tables_dir), now, fmt)
    last = extract.scalar(extract.max_run_id(ws.ledger))
    ws.append_ledger(spark.createDataFrame([(last + 1, None, "SKIPPED", None, None)],
                                           "run_id bigint, game_id bigint, status string, "
                                           "finished_at timestamp, error_message string"))
    return extract.run_status(ws.ledger).where(F.col("run_id") > F.lit(top)).select(
        (F.col("run_id") - F.lit(top)).alias("iteration"), "run_id", "game_id", "status")


# Reference SQL (DuckDB) for the extraction jobs, used as test oracles.

_CURSOR_CTE = """cursor AS (
  SELECT CAST(coalesce(max(last_processed_game_id), 0) AS BIGINT) AS c FROM extract_state WHERE id = 1),
pending AS (
  SELECT g.id AS game_id, CAST(row_number() OVER (ORDER BY g.id) AS BIGINT) AS rank
  FROM games g, cursor WHERE g.id > cursor.c),
runs AS (
  SELECT p.game_id, m.max_run_id + p.rank AS run_id, p.rank
  FROM pending p, (SELECT CAST(coalesce(max(run_id), 0) AS BIGINT) AS max_run_id FROM run_ledger) m)"""

_EVENTS_CTE = _CURSOR_CTE + """,
events AS (
  SELECT 'SHOT' AS type, r.run_id, s.id AS event_id, s.game_id, s.player_id, s.result, s.x, s.y,
         s.shot_type, s.period, s.time, s.score_after_shot,
         s.score_differential_before_shot AS score_diff_before,
         s.score_differential_after_shot AS score_diff_after,
         '2025-01-01T00:00:00+00:00' AS emitted_at
  FROM shots s JOIN runs r ON s.game_id = r.game_id)"""

READ_CURSOR_SQL = """
SELECT CAST(coalesce(max(last_processed_game_id), 0) AS BIGINT) AS last_processed_game_id
FROM extract_state WHERE id = 1"""

PENDING_GAMES_SQL = "WITH " + _CURSOR_CTE + "\nSELECT game_id, rank FROM pending"

EXTRACT_GAME_SHOTS_SQL = "WITH " + _CURSOR_CTE + """
SELECT s.*, CAST(row_number() OVER (PARTITION BY s.game_id
         ORDER BY s.period NULLS FIRST, s.time NULLS FIRST, s.id NULLS FIRST) AS BIGINT) AS seq
FROM shots s JOIN pending p ON s.game_id = p.game_id"""

TO_SHOT_EVENTS_SQL = "WITH " + _EVENTS_CTE + "\nSELECT * FROM events"

ENCODE_MESSAGES_SQL = "WITH " + _EVENTS_CTE + """
SELECT run_id, event_id, CAST(run_id AS VARCHAR) AS key,
  CAST(json_object('type', type, 'event_id', event_id, 'run_id', run_id, 'game_id', game_id,
    'player_id', player_id, 'result', result, 'x', x, 'y', y, 'shot_type', shot_type,
    'period', period, 'time', time, 'score_after_shot', score_after_shot,
    'score_diff_before', score_diff_before, 'score_diff_after', score_diff_after,
    'emitted_at', emitted_at) AS VARCHAR) AS value
FROM events"""

RUN_END_MARKERS_SQL = "WITH " + _CURSOR_CTE + """
SELECT 'RUN_END' AS type, r.run_id, r.game_id,
  CAST((SELECT count(*) FROM shots s WHERE s.game_id = r.game_id) AS BIGINT) AS shots_sent,
  '2025-01-01T00:00:00+00:00' AS emitted_at
FROM runs r"""

OPEN_RUNS_SQL = "WITH " + _CURSOR_CTE + """
SELECT run_id, game_id, 'STARTED' AS status, CAST(NULL AS TIMESTAMPTZ) AS finished_at,
       CAST(NULL AS VARCHAR) AS error_message FROM runs
UNION ALL
SELECT CAST(coalesce(max(run_id), 0) AS BIGINT) + 1, CAST(NULL AS BIGINT), 'SKIPPED', NULL, NULL
FROM run_ledger HAVING NOT EXISTS (SELECT 1 FROM pending)"""

_STATUS_CTE = """ledger AS (SELECT DISTINCT * FROM run_ledger),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY
      CASE WHEN status IN ('SUCCESS', 'ERROR') THEN 3 WHEN status = 'SKIPPED' THEN 2
           WHEN status = 'STARTED' THEN 1 ELSE 0 END DESC,
      finished_at DESC NULLS LAST, (status = 'ERROR') DESC, error_message DESC NULLS LAST,
      status DESC) AS rn
  FROM ledger),
status AS (
  SELECT r.run_id, g.game_id, r.status, r.finished_at, r.error_message,
         r.status IN ('SUCCESS', 'ERROR') AS is_finished
  FROM ranked r JOIN (SELECT run_id, max(game_id) AS game_id FROM ledger GROUP BY run_id) g
    ON r.run_id = g.run_id
  WHERE r.rn = 1)"""

RUN_STATUS_SQL = "WITH " + _STATUS_CTE + "\nSELECT * FROM status"

ADVANCE_CURSOR_SQL = "WITH " + _CURSOR_CTE + ", " + _STATUS_CTE + """,
sent AS (SELECT DISTINCT game_id FROM status WHERE status = 'SUCCESS' AND game_id IS NOT NULL),
flagged AS (SELECT p.game_id, s.game_id IS NOT NULL AS sent FROM pending p LEFT JOIN sent s ON p.game_id = s.game_id),
first_unsent AS (SELECT min(game_id) FILTER (WHERE NOT sent) AS u FROM flagged)
SELECT cursor.c AS previous_game_id,
  coalesce((SELECT max(f.game_id) FROM flagged f, first_unsent fu WHERE fu.u IS NULL OR f.game_id < fu.u),
           cursor.c) AS last_processed_game_id
FROM cursor"""

_MESSAGES_CTE = _EVENTS_CTE + """,
messages AS (
  SELECT CAST(run_id AS VARCHAR) AS key, 'SHOT' AS msg_type, run_id, game_id,
    CAST(row_number() OVER (PARTITION BY run_id ORDER BY period NULLS FIRST, time NULLS FIRST,
                            event_id NULLS FIRST) AS BIGINT) AS seq,
    event_id, player_id, result, x, y, shot_type, period, time, score_after_shot,
    score_diff_before, score_diff_after, CAST(NULL AS BIGINT) AS shots_sent, emitted_at
  FROM events
  UNION ALL
  SELECT CAST(r.run_id AS VARCHAR), 'RUN_END', r.run_id, r.game_id, n.shots_sent + 1,
    NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, n.shots_sent,
    '2025-01-01T00:00:00+00:00'
  FROM runs r, LATERAL (SELECT CAST(count(*) AS BIGINT) AS shots_sent FROM shots s
                        WHERE s.game_id = r.game_id) n)"""

PUBLISH_PENDING_GAMES_SQL = "WITH " + _MESSAGES_CTE + "\nSELECT * FROM messages"

DRAIN_PENDING_GAMES_SQL = "WITH " + _CURSOR_CTE + """
SELECT rank AS iteration, run_id, game_id, 'SUCCESS' AS status FROM runs
UNION ALL
SELECT (SELECT count(*) FROM pending) + 1,
       (SELECT CAST(coalesce(max(run_id), 0) AS BIGINT) FROM run_ledger) + (SELECT count(*) FROM pending) + 1,
       CAST(NULL AS BIGINT), 'SKIPPED'"""

REPLAYED_GAMES_SQL = "WITH " + _STATUS_CTE + """
SELECT game_id, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
  CAST(count(DISTINCT run_id) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS successful_runs,
  min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM status WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(DISTINCT run_id) > 1"""

STUCK_RUNS_SQL = "WITH " + _STATUS_CTE + """
SELECT s.run_id, s.game_id,
  CAST((SELECT count(*) FROM shot_messages m WHERE m.key = CAST(CAST(s.run_id AS VARCHAR) AS BLOB)) AS BIGINT)
    AS topic_messages
FROM status s WHERE s.status = 'STARTED'"""

RESEND_LOST_GAMES_SQL = "WITH " + _STATUS_CTE + """,
lost AS (
  SELECT g.id AS game_id, row_number() OVER (ORDER BY g.id) AS rank FROM games g
  WHERE g.id <= (SELECT coalesce(max(last_processed_game_id), 0) FROM extract_state WHERE id = 1)
    AND NOT EXISTS (SELECT 1 FROM status s WHERE s.game_id = g.id AND s.status = 'SUCCESS'))
SELECT l.game_id, CAST((SELECT coalesce(max(run_id), 0) FROM run_ledger) + l.rank AS BIGINT) AS run_id,
  CAST((SELECT count(DISTINCT run_id) FROM run_ledger r WHERE r.game_id = l.game_id) AS BIGINT) AS earlier_runs,
  CAST((SELECT count(*) FROM shots s WHERE s.game_id = l.game_id) AS BIGINT) AS shots_sent
FROM lost l"""
