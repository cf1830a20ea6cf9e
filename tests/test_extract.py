"""Cursor and ledger after success, failure and skip; skew-safe numbering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window, functions as F

from hoopflow.operators import extract
from hoopflow.operators.ranking import consecutive_number
from hoopflow.plans import extract as extract_jobs

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_missing_cursor_row_reads_zero(spark):
    state = spark.createDataFrame([(2, 99)], "id int, last_processed_game_id bigint")
    assert extract.read_cursor(state).first()[0] == 0


def test_nothing_pending_records_skipped(spark):
    games = spark.createDataFrame([(5,)], "id bigint")
    state = spark.createDataFrame([(1, 5)], "id int, last_processed_game_id bigint")
    ledger = spark.createDataFrame([(3, 5, "SUCCESS", NOW, None)],
                                   "run_id bigint, game_id bigint, status string, finished_at timestamp, error_message string")
    rows = extract.open_runs(extract.pending_games(games, extract.read_cursor(state)), ledger).collect()
    assert [(r.run_id, r.game_id, r.status) for r in rows] == [(4, None, "SKIPPED")]


def test_failed_send_records_error_and_keeps_cursor(spark, sf01, scratch_dir):
    # A topic format that cannot be written makes every send fail.
    with pytest.raises(Exception):
        extract_jobs.publish_pending_games(
            spark, sf01, fmt="no-such-format", ledger_path=None, state_path=None,
            topic_path=f"{scratch_dir}/topic")
    ws = extract_jobs.Workspace(spark, sf01, "check", None, None, f"{scratch_dir}/t2")
    before = extract.read_cursor(ws.state).first()[0]
    with pytest.raises(Exception):
        extract_jobs.publish_runs(ws, extract_jobs.Tables(spark, sf01), NOW, fmt="no-such-format")
    status = extract.run_status(ws.ledger)
    errors = status.where(F.col("status") == "ERROR").where(F.col("finished_at") == F.lit(NOW).cast("timestamp"))
    assert errors.count() == 6
    assert extract.read_cursor(ws.state).first()[0] == before


def test_publish_then_rerun_sends_nothing_new(spark, sf01, scratch_dir):
    paths = dict(ledger_path=None, state_path=None, topic_path=f"{scratch_dir}/topic")
    ws = extract_jobs.Workspace(spark, sf01, "twice", **paths)
    first = extract_jobs.publish_runs(ws, extract_jobs.Tables(spark, sf01), NOW)
    assert first.where(F.col("msg_type") == "RUN_END").count() == 6
    second = extract_jobs.publish_runs(ws, extract_jobs.Tables(spark, sf01), NOW)
    assert second.count() == 0
    topic = spark.read.parquet(ws.topic_path)
    assert topic.count() == first.count()
    assert topic.select("partition", "offset").distinct().count() == topic.count()
    status = extract.run_status(ws.ledger)
    assert status.where(F.col("status") == "SUCCESS").count() >= 6
    games = spark.read.parquet(f"{sf01}/games.parquet").agg(F.max("id")).first()[0]
    assert extract.read_cursor(ws.state).first()[0] == games


def test_limit_sends_the_lowest_games_first(spark, sf01, scratch_dir):
    ws = extract_jobs.Workspace(spark, sf01, "limited", topic_path=f"{scratch_dir}/topic")
    pending = sorted(r.game_id for r in extract_jobs.pending_games(spark, sf01).collect())
    sent = extract_jobs.publish_runs(ws, extract_jobs.Tables(spark, sf01), NOW, limit=2)
    assert sorted(r.game_id for r in sent.select("game_id").distinct().collect()) == pending[:2]
    assert extract.read_cursor(ws.state).first()[0] == pending[1]


def test_lost_games_are_sent_once_and_the_cursor_stays(spark, sf01, scratch_dir):
    ws = extract_jobs.Workspace(spark, sf01, "lost", topic_path=f"{scratch_dir}/topic")
    paths = dict(ledger_path=ws.ledger_path, state_path=ws.state_path, topic_path=ws.topic_path)
    before = extract.read_cursor(ws.state).first()[0]
    sent = extract_jobs.resend_lost_games(spark, sf01, NOW, **paths).collect()
    assert sent and spark.read.parquet(ws.topic_path).count() == sum(r.shots_sent + 1 for r in sent)
    assert extract_jobs.resend_lost_games(spark, sf01, NOW, **paths).count() == 0
    assert extract.read_cursor(ws.state).first()[0] == before


def test_advance_cursor_stops_at_first_unsent(spark):
    cursor = spark.createDataFrame([(10,)], "last_processed_game_id bigint")
    pending = spark.createDataFrame([(11, 1), (12, 2), (13, 3)], "game_id bigint, rank bigint")
    statuses = spark.createDataFrame([(1, 11, "SUCCESS"), (2, 12, "ERROR"), (3, 13, "SUCCESS")],
                                     "run_id bigint, game_id bigint, status string")
    r = extract.advance_cursor(cursor, pending, statuses).first()
    assert (r.previous_game_id, r.last_processed_game_id) == (10, 11)


def test_run_status_prefers_latest_final_row(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    ledger = spark.createDataFrame([
        (1, 5, "STARTED", None, None), (1, 5, "SUCCESS", t1, None), (1, 5, "ERROR", t2, "boom"),
        (2, 6, "STARTED", None, None), (2, 6, "SUCCESS", t1, None), (2, 6, "ERROR", t1, "tie"),
        (3, None, "SKIPPED", None, None), (4, 7, "STARTED", None, None), (4, 7, "STARTED", None, None)],
        "run_id bigint, game_id bigint, status string, finished_at timestamp, error_message string")
    got = {r.run_id: (r.status, r.error_message, r.is_finished) for r in extract.run_status(ledger).collect()}
    assert got == {1: ("ERROR", "boom", True), 2: ("ERROR", "tie", True),
                   3: ("SKIPPED", None, False), 4: ("STARTED", None, False)}


def test_consecutive_number_matches_row_number_with_a_hot_group(spark):
    # One group holds most rows, spread over many partitions.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 13).alias("g"),
        (F.col("id") * 7919 % 20011).alias("k")).repartition(16)
    got = consecutive_number(df, ["g"], [F.col("k").asc()], "seq")
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("k")).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_opened_runs_and_the_moved_cursor_are_stored(spark, sf01, scratch_dir):
    t = extract_jobs.Tables(spark, sf01)
    ws = extract_jobs.Workspace(spark, sf01, "stored", topic_path=f"{scratch_dir}/topic")
    rows = extract_jobs.open_runs(spark, sf01, ws.ledger_path)
    assert ws.ledger.exceptAll(t.run_ledger).exceptAll(rows).isEmpty() and ws.ledger.count() == t.run_ledger.count() + rows.count()
    state = spark.createDataFrame([(1, 4100000001), (2, 7)], "id int, last_processed_game_id bigint")
    state.write.parquet(f"{scratch_dir}/state")
    moved = extract_jobs.advance_cursor(spark, sf01, f"{scratch_dir}/state").first()
    assert moved.last_processed_game_id > moved.previous_game_id == 4100000001
    assert extract.read_cursor(spark.read.parquet(f"{scratch_dir}/state")).first()[0] == moved.last_processed_game_id
