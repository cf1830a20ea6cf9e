"""Incremental extraction: cursor, pending games, run ledger and messages.

The send loop of one game per invocation becomes set-based: every game above
the cursor is picked in one pass, gets its own run id, and its shots become
keyed SHOT messages followed by one RUN_END marker.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, functions as F

from ..session import iso_utc
from .ranking import consecutive_number

FINAL_STATUSES = ("SUCCESS", "ERROR")

#: SHOT event members in the order the producer writes them.
EVENT_FIELDS = ["type", "event_id", "run_id", "game_id", "player_id", "result", "x", "y",
                "shot_type", "period", "time", "score_after_shot", "score_diff_before",
                "score_diff_after", "emitted_at"]


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (one number to the driver)."""
    return df.first()[0]


def read_cursor(state: DataFrame) -> DataFrame:
    """One row: the last game sent (row id 1), or 0 when there is none."""
    return (state.where(F.col("id") == 1)
                 .agg(F.coalesce(F.max("last_processed_game_id"), F.lit(0)).cast("long")
                      .alias("last_processed_game_id")))


def pending_games(games: DataFrame, cursor: DataFrame) -> DataFrame:
    """Every game id above the cursor with its 1-based rank in id order.

    The cursor is read as one number, so ``id > cursor`` is a literal
    predicate that reaches the games scan (or the source database).
    """
    last = scalar(cursor)
    return ranked(games.where(F.col("id") > F.lit(last)).select(F.col("id").alias("game_id")))


def ranked(games: DataFrame) -> DataFrame:
    """Game ids with their 1-based rank in id order."""
    return consecutive_number(games.select("game_id"), [], [F.col("game_id").asc()], "rank")


def sent_games(statuses: DataFrame) -> DataFrame:
    """Games of which at least one run succeeded."""
    sent = statuses.where((F.col("status") == F.lit("SUCCESS")) & F.col("game_id").isNotNull())
    return sent.select("game_id").distinct()


def lost_games(games: DataFrame, cursor: DataFrame, ledger: DataFrame) -> DataFrame:
    """Games at or below the cursor that no run ever sent, ranked by id, with
    how many runs the ledger holds for each."""
    passed = games.where(F.col("id") <= F.lit(scalar(cursor))).select(F.col("id").alias("game_id"))
    runs = ledger.groupBy("game_id").agg(F.count_distinct("run_id").alias("earlier_runs"))
    lost = ranked(passed.join(sent_games(run_status(ledger)), "game_id", "left_anti"))
    return lost.join(runs, "game_id", "left").select(
        "game_id", "rank", F.coalesce("earlier_runs", F.lit(0)).cast("long").alias("earlier_runs"))


def max_run_id(ledger: DataFrame) -> DataFrame:
    """One row: the greatest run id in the ledger, 0 when empty."""
    return ledger.agg(F.coalesce(F.max("run_id"), F.lit(0)).cast("long").alias("max_run_id"))


def assign_runs(pending: DataFrame, ledger: DataFrame) -> DataFrame:
    """(game_id, run_id): run ids continue the ledger, one per pending game in
    id order.  Safe for a single writer of the ledger."""
    top = scalar(max_run_id(ledger))
    return pending.select("game_id", (F.lit(top) + F.col("rank")).alias("run_id"), "rank")


def extract_shots(shots: DataFrame, pending: DataFrame) -> DataFrame:
    """The twelve source columns of the pending games' shots, with ``seq``,
    the send order within the game (period, time as text, id; NULLs first)."""
    chosen = shots.join(pending.select("game_id"), "game_id", "left_semi")
    order = [F.col("period").asc_nulls_first(), F.col("time").asc_nulls_first(),
             F.col("id").asc_nulls_first()]
    numbered = consecutive_number(chosen, ["game_id"], order, "seq")
    return numbered.select("id", "game_id", "player_id", "result", "x", "y", "shot_type", "period",
                           "time", "score_after_shot", "score_differential_after_shot",
                           "score_differential_before_shot", "seq")


def to_shot_events(shots: DataFrame, runs: DataFrame, now: _dt.datetime) -> DataFrame:
    """SHOT events: ids renamed, NULLs passed on, run id and emission time added."""
    j = shots.join(runs.select("game_id", "run_id"), "game_id")
    return j.select(
        F.lit("SHOT").alias("type"), "run_id", F.col("id").alias("event_id"), "game_id",
        "player_id", "result", "x", "y", "shot_type", "period", "time", "score_after_shot",
        F.col("score_differential_before_shot").alias("score_diff_before"),
        F.col("score_differential_after_shot").alias("score_diff_after"),
        F.lit(iso_utc(now)).alias("emitted_at"))


def encode_messages(events: DataFrame) -> DataFrame:
    """Key = run id as text; value = the event as a JSON object with every
    member present (NULL written as null)."""
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select("run_id", "event_id", F.col("run_id").cast("string").alias("key"),
                         value.alias("value"))


def run_end_markers(shots: DataFrame, runs: DataFrame, now: _dt.datetime) -> DataFrame:
    """One RUN_END per run with the number of shots sent (0 for none)."""
    counts = shots.groupBy("game_id").agg(F.count(F.lit(1)).alias("shots_sent"))
    j = runs.join(counts, "game_id", "left")
    return j.select(F.lit("RUN_END").alias("type"), "run_id", "game_id",
                    F.coalesce("shots_sent", F.lit(0)).cast("long").alias("shots_sent"),
                    F.lit(iso_utc(now)).alias("emitted_at"))


def open_runs(pending: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows to append: STARTED per pending game, or one SKIPPED row
    (NULL game) when nothing is pending."""
    started = (assign_runs(pending, ledger)
               .select("run_id", "game_id", F.lit("STARTED").alias("status")))
    if pending.isEmpty():
        top = scalar(max_run_id(ledger))
        started = pending.sparkSession.createDataFrame(
            [(top + 1, None, "SKIPPED")], "run_id bigint, game_id bigint, status string")
    return started.select("run_id", "game_id", "status",
                          F.lit(None).cast("timestamp").alias("finished_at"),
                          F.lit(None).cast("string").alias("error_message"))


def _status_rank(status: Column) -> Column:
    return (F.when(status.isin(*FINAL_STATUSES), F.lit(3))
             .when(status == F.lit("SKIPPED"), F.lit(2))
             .when(status == F.lit("STARTED"), F.lit(1))
             .otherwise(F.lit(0)))


def run_status(ledger: DataFrame) -> DataFrame:
    """Current status per run from the append-only ledger.

    The final row wins: among SUCCESS/ERROR rows the latest finished_at, ERROR
    before SUCCESS on a tie; otherwise SKIPPED, otherwise STARTED.  Repeated
    identical rows do not matter since the pick is a maximum.
    """
    status = F.col("status")
    pick = F.struct(
        _status_rank(status).alias("rank"),
        F.coalesce(F.col("finished_at"), F.lit("0001-01-01").cast("timestamp")).alias("at"),
        (status == F.lit("ERROR")).alias("is_error"),
        F.col("error_message").alias("error_message"),
        status.alias("status"),
        F.col("finished_at").alias("finished_at"),
    )
    agg = ledger.groupBy("run_id").agg(F.max(pick).alias("p"), F.max("game_id").alias("game_id"))
    return agg.select("run_id", "game_id", F.col("p.status").alias("status"),
                      F.col("p.finished_at").alias("finished_at"),
                      F.col("p.error_message").alias("error_message"),
                      F.col("p.status").isin(*FINAL_STATUSES).alias("is_finished"))


def advance_cursor(cursor: DataFrame, pending: DataFrame, statuses: DataFrame) -> DataFrame:
    """Move the cursor past the leading run of pending games that were sent
    successfully; stop at the first game without a successful run."""
    last = scalar(cursor)
    sent = sent_games(statuses).withColumn("sent", F.lit(True))
    flagged = pending.join(sent, "game_id", "left").select(
        "game_id", F.coalesce("sent", F.lit(False)).alias("sent"))
    first_unsent = scalar(flagged.agg(F.min(F.when(~F.col("sent"), F.col("game_id")))))
    leading = flagged if first_unsent is None else flagged.where(F.col("game_id") < F.lit(first_unsent))
    moved = scalar(leading.agg(F.max("game_id")))
    spark = pending.sparkSession
    return spark.createDataFrame([(last, moved if moved is not None else last)],
                                 "previous_game_id bigint, last_processed_game_id bigint")


def replayed_games(statuses: DataFrame) -> DataFrame:
    """Games with more than one run: runs, successes, first and last run id."""
    return (statuses.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.col("status") == F.lit("SUCCESS"), F.col("run_id"))).alias("successful_runs"),
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"))
        .where(F.col("runs") > 1))


def stuck_runs(statuses: DataFrame, messages: DataFrame) -> DataFrame:
    """Runs still STARTED, with the number of topic messages keyed by them."""
    per_key = (messages.select(F.col("key").cast("string").alias("key"))
                       .groupBy("key").agg(F.count(F.lit(1)).alias("topic_messages")))
    stuck = statuses.where(F.col("status") == F.lit("STARTED")).select("run_id", "game_id")
    j = stuck.join(per_key, stuck["run_id"].cast("string") == per_key["key"], "left")
    return j.select("run_id", "game_id",
                    F.coalesce("topic_messages", F.lit(0)).cast("long").alias("topic_messages"))
