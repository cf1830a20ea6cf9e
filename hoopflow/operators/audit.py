"""Comparing refined shots with the source they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Source column -> refined column, for all that both hold besides the id.
COMPARED = {c: c for c in ("game_id", "player_id", "result", "x", "y", "shot_type", "period", "time", "score_after_shot")} | {
    "score_differential_after_shot": "score_diff_after", "score_differential_before_shot": "score_diff_before"}


def audit_shots(source: DataFrame, refined: DataFrame) -> DataFrame:
    """One row (event_id, field, issue, game_id) per difference between source rows and refined shots.

    A refined event counts through its newest run's latest copy.  'changed' names
    the differing column; 'missing' is a complete source shot that the lake lacks
    although it has others of the game; 'extra' has no source row.
    """
    age = F.struct("run_id", "processing_timestamp", F.struct(*COMPARED.values()))
    newest = refined.groupBy("event_id").agg(F.max_by(F.struct(*COMPARED.values()), age).alias("lake"))
    rows = source.select(F.col("id").alias("event_id"), F.struct(*COMPARED).alias("source"))
    games = refined.select(F.col("game_id").alias("_game")).distinct()
    both = rows.join(newest, "event_id", "full").join(games, F.col("source.game_id") == F.col("_game"), "left")
    issues = F.array(*[
        F.when(~F.col(f"source.{a}").eqNullSafe(F.col(f"lake.{b}")), F.struct(F.lit(a).alias("field"), F.lit("changed").alias("issue")))
        for a, b in COMPARED.items()])

    def whole(issue: str) -> Column:
        return F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(issue).alias("issue")))

    complete = F.col("source.result").isNotNull() & F.col("source.x").isNotNull() & F.col("source.y").isNotNull()
    found = (F.when(F.col("source").isNull(), whole("extra"))
              .when(F.col("lake").isNotNull(), F.filter(issues, lambda i: i.isNotNull()))
              .when(complete & F.col("_game").isNotNull(), whole("missing")))
    return both.select("event_id", F.coalesce("source.game_id", "lake.game_id").alias("game_id"), F.inline(found)).select(
        "event_id", "field", "issue", "game_id")
