"""The six analytical (gold) tables and cross-game career totals.

Every function takes de-duplicated shots (see ``silver.latest_copies``) and
is a single grouped aggregate: Spark computes partial aggregates before the
shuffle, so only one row per group and task crosses the network.  Fractions
are 0-1; columns named ``*_percentage`` / ``*_rate`` built with ``100 x`` are
0-100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.shots import THREE, TWO

PLAYER_RUN = ["player_id", "game_id", "run_id"]


def _pct(num: Column, den: Column) -> Column:
    """100 x num / den as double; NULL when den is 0."""
    return F.try_divide(F.lit(100.0) * num, den.cast("double"))


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def _player_run_aggregate(shots: DataFrame) -> DataFrame:
    """Per (player_id, game_id, run_id) counters shared by player_stats and
    player_performance_summary, so both come from one shuffle."""
    made1 = F.col("shot_made") == 1
    return shots.groupBy(*PLAYER_RUN).agg(
        F.count(F.lit(1)).alias("total_shots"),
        F.sum("shot_made").cast("long").alias("made_shots"),
        F.avg("shot_made").alias("field_goal_percentage"),
        F.sum("points_scored").cast("long").alias("total_points"),
        F.avg("shot_distance").alias("avg_shot_distance"),
        F.min("shot_distance").alias("min_shot_distance"),
        F.max("shot_distance").alias("max_shot_distance"),
        F.count_if(_is("shot_type", THREE)).alias("three_point_attempts"),
        F.count_if(_is("shot_type", THREE) & made1).alias("three_point_made"),
        F.count_if(_is("shot_type", TWO)).alias("two_point_attempts"),
        F.count_if(_is("shot_type", TWO) & made1).alias("two_point_made"),
        F.count_if(_is("shot_zone", "paint")).alias("shots_in_paint"),
        F.count_if(_is("shot_zone", "mid_range")).alias("shots_mid_range"),
        F.count_if(_is("shot_zone", "three_point")).alias("shots_beyond_arc"),
        F.max("processing_timestamp").alias("last_updated"),
        F.max("points_scored").alias("best_single_shot_value"),
    )


def player_stats_from(base: DataFrame) -> DataFrame:
    return base.select(
        *PLAYER_RUN, "total_shots", "made_shots", "field_goal_percentage",
        "total_points", "avg_shot_distance", "min_shot_distance", "max_shot_distance",
        "three_point_attempts", "three_point_made", "two_point_attempts",
        "two_point_made", "shots_in_paint", "shots_mid_range", "shots_beyond_arc",
        "last_updated",
        (F.col("total_shots") - F.col("made_shots")).alias("missed_shots"),
        _pct(F.col("three_point_made"), F.col("three_point_attempts")).alias("three_point_percentage"),
        _pct(F.col("two_point_made"), F.col("two_point_attempts")).alias("two_point_percentage"),
        _pct(F.col("made_shots") + F.lit(0.5) * F.col("three_point_made"),
             F.col("total_shots")).alias("effective_fg_percentage"),
    )


def performance_summary_from(base: DataFrame) -> DataFrame:
    games = F.lit(1)
    return base.select(
        *PLAYER_RUN, games.alias("games_played"),
        F.col("total_shots").alias("career_shots"),
        F.col("made_shots").alias("career_made"),
        F.col("field_goal_percentage").alias("career_fg_pct"),
        F.col("total_points").alias("career_points"),
        F.col("avg_shot_distance").alias("avg_career_distance"),
        F.col("best_single_shot_value"),
        F.col("last_updated"),
        (F.col("total_shots") / games).alias("shots_per_game"),
        (F.col("total_points") / games).alias("points_per_game"),
    )


def player_stats(shots: DataFrame) -> DataFrame:
    """Box score per (player_id, game_id, run_id); 22 columns."""
    return player_stats_from(_player_run_aggregate(shots))


def player_performance_summary(shots: DataFrame) -> DataFrame:
    """The per-run "career" line per (player_id, game_id, run_id); 13 columns.

    Figures cover one run, and ``games_played`` is always 1.  For true
    totals across games use :func:`player_totals_across_games`.
    """
    return performance_summary_from(_player_run_aggregate(shots))


def game_stats(shots: DataFrame) -> DataFrame:
    """Totals and rates per (game_id, run_id); 15 columns."""
    agg = shots.groupBy("game_id", "run_id").agg(
        F.count(F.lit(1)).alias("total_shots"),
        F.sum("shot_made").cast("long").alias("total_made"),
        F.sum("points_scored").cast("long").alias("total_points"),
        F.avg("shot_made").alias("overall_shooting_percentage"),
        F.avg("shot_distance").alias("avg_shot_distance"),
        F.count_distinct("player_id").alias("unique_players"),
        F.max("period").alias("periods_played"),
        F.count_if(_is("shot_type", THREE)).alias("three_point_attempts"),
        F.count_if(_is("shot_type", TWO)).alias("two_point_attempts"),
        F.max("processing_timestamp").alias("last_updated"),
    )
    return game_rates(agg)


def game_rates(totals: DataFrame) -> DataFrame:
    """The table's fifteen columns from the ten aggregated ones."""
    return totals.select(
        "game_id", "run_id", "total_shots", "total_made", "total_points",
        "overall_shooting_percentage", "avg_shot_distance", "unique_players",
        "periods_played", "three_point_attempts", "two_point_attempts",
        F.col("total_shots").alias("pace"), "last_updated",
        F.try_divide(F.col("total_shots").cast("double"), F.col("unique_players")).alias("shots_per_player"),
        _pct(F.col("three_point_attempts"), F.col("total_shots")).alias("three_point_rate"),
    )


def shot_chart_data(shots: DataFrame) -> DataFrame:
    """Shot-level projection for the chart, labelled 'made' or 'missed'.

    Only ``shot_made = 1`` is 'made'; a result of 2 is labelled 'missed'.
    """
    return shots.select(
        "player_id", "game_id", "run_id", "period", "x", "y", "shot_distance",
        "shot_angle_degrees", "shot_zone", "shot_made", "shot_type", "points_scored",
        "time", "event_id",
        F.when(F.col("shot_made") == 1, F.lit("made")).otherwise(F.lit("missed")).alias("shot_outcome"),
    )


def temporal_trends(shots: DataFrame) -> DataFrame:
    """Volume and accuracy per (game_id, run_id, period); empty periods have no row."""
    return shots.groupBy("game_id", "run_id", "period").agg(
        F.count(F.lit(1)).alias("shots_count"),
        F.avg("shot_made").alias("shooting_percentage"),
        F.avg("shot_distance").alias("avg_distance"),
        F.sum("points_scored").cast("long").alias("total_points"),
        F.count_if(_is("shot_type", THREE)).alias("three_point_attempts"),
    )


def shot_zone_analysis(shots: DataFrame) -> DataFrame:
    """Splits per (player_id, game_id, run_id, shot_zone)."""
    agg = shots.groupBy(*PLAYER_RUN, "shot_zone").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("shot_made").cast("long").alias("made"),
        F.avg("shot_made").alias("percentage"),
        F.sum("points_scored").cast("long").alias("points"),
        F.avg("shot_distance").alias("avg_distance"),
    )
    return agg.withColumn("missed", F.col("attempts") - F.col("made"))


def player_totals_across_games(shots: DataFrame) -> DataFrame:
    """Career totals per player, over shots of each game's newest run."""
    known = shots.where(F.col("player_id").isNotNull())
    agg = known.groupBy("player_id").agg(
        F.count_distinct("game_id").alias("games_played"),
        F.count(F.lit(1)).alias("shots"),
        F.sum("shot_made").cast("long").alias("made"),
        F.sum("points_scored").cast("long").alias("points"),
        F.avg("shot_made").alias("fg_fraction"),
    )
    return agg.withColumn("points_per_game", F.col("points") / F.col("games_played"))


GOLD_BUILDERS = {
    "player_stats": player_stats,
    "game_stats": game_stats,
    "shot_chart_data": shot_chart_data,
    "temporal_trends": temporal_trends,
    "shot_zone_analysis": shot_zone_analysis,
    "player_performance_summary": player_performance_summary,
}
