"""Dashboard queries over the gold tables: listings, KPIs and top-k.

Every top-k carries a total order (key columns ascending after the measure),
and per-group limits use ``row_number`` so Spark applies the limit inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .ranking import top_k, top_k_per_group

#: Outcome labels read as a make on the shot chart.
MADE_LABELS = ("made", "make", "scored")


def freshness(game_stats: DataFrame) -> DataFrame:
    """``latest_ts``: the newest ``last_updated``; NULL when there are no rows."""
    return game_stats.agg(F.max("last_updated").alias("latest_ts"))


def list_runs(game_stats: DataFrame) -> DataFrame:
    """Distinct run ids, newest first."""
    return game_stats.select("run_id").distinct().orderBy(F.col("run_id").desc())


def run_kpis(game_stats: DataFrame) -> DataFrame:
    """Per run: games, points, shots and the unweighted mean shooting
    percentage (0-100, one decimal).  NULL figures show as 0."""
    agg = game_stats.groupBy("run_id").agg(
        F.count_distinct("game_id").alias("games"),
        F.sum("total_points").alias("points"),
        F.sum("total_shots").alias("shots"),
        F.avg("overall_shooting_percentage").alias("_fg"),
    )
    return agg.select(
        "run_id",
        F.coalesce("games", F.lit(0)).cast("long").alias("games"),
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("shots", F.lit(0)).cast("long").alias("shots"),
        F.coalesce(F.round(F.col("_fg") * F.lit(100.0), 1), F.lit(0.0)).alias("fg_pct"),
    )


def top_games(game_stats: DataFrame, k: int = 100) -> DataFrame:
    """Highest-scoring games of each run."""
    ranked = top_k_per_group(game_stats, ["run_id"],
                             [F.col("total_points").desc(), F.col("game_id").asc()], k)
    return ranked.select("run_id", "rank", "game_id", "total_points", "total_shots",
                         "overall_shooting_percentage", "avg_shot_distance",
                         "unique_players", "last_updated")


def list_game_runs(df: DataFrame) -> DataFrame:
    """Distinct (game_id, run_id) with a label that parses back to the pair."""
    pairs = df.select("game_id", "run_id").distinct()
    label = F.format_string("Game %d / Run %d", F.col("game_id"), F.col("run_id"))
    return (pairs.select("game_id", "run_id", label.alias("label"))
                 .orderBy(F.col("game_id").desc(), F.col("run_id").desc()))


def parse_game_run_label(label) -> tuple[int, int]:
    """Inverse of the label built by :func:`list_game_runs`."""
    game, run = label.removeprefix("Game ").split(" / Run ")
    return int(game), int(run)


def label_to_ids(label_col) -> list:
    """Column expressions recovering (game_id, run_id) from a label column."""
    parts = F.regexp_extract_all(label_col, F.lit(r"(-?\d+)"), 1)
    return [parts.getItem(0).cast("long").alias("game_id"),
            parts.getItem(1).cast("long").alias("run_id")]


def top_scorers(player_stats: DataFrame, k: int = 15) -> DataFrame:
    """Top-k scorers of every game run (non-NULL players)."""
    ranked = top_k_per_group(player_stats.where(F.col("player_id").isNotNull()),
                             ["game_id", "run_id"],
                             [F.col("total_points").desc(), F.col("player_id").asc()], k)
    return ranked.select("game_id", "run_id", "rank", "player_id",
                         F.col("total_points").alias("points"))


def career_leaderboard(summary: DataFrame, k: int = 50) -> DataFrame:
    """Top-k per-run career rows by points over every run; a player may repeat."""
    order = [F.col("career_points").desc(), F.col("player_id").asc_nulls_last(),
             F.col("game_id").asc(), F.col("run_id").asc()]
    ranked = top_k(summary, order, k)
    return ranked.select("rank", *summary.columns)


def list_players(chart: DataFrame) -> DataFrame:
    """Players with shots in each game run, ascending."""
    return (chart.where(F.col("player_id").isNotNull())
                 .select("game_id", "run_id", "player_id").distinct()
                 .orderBy("game_id", "run_id", "player_id"))


def player_shots(chart: DataFrame, limit: int = 5000) -> DataFrame:
    """Each player's shots per game run, the first ``limit`` by event_id."""
    ranked = top_k_per_group(chart.where(F.col("player_id").isNotNull()),
                             ["game_id", "run_id", "player_id"], [F.col("event_id").asc()],
                             limit, rank_col="_n")
    return ranked.select("game_id", "run_id", "player_id", "event_id", "x", "y",
                         "shot_outcome", "shot_type", "shot_distance", "points_scored")


def is_made(outcome="shot_outcome"):
    col = F.col(outcome) if isinstance(outcome, str) else outcome
    return F.coalesce(F.lower(col).isin(*MADE_LABELS), F.lit(False))


def filter_outcome(shots: DataFrame, made_only: bool = False, missed_only: bool = False) -> DataFrame:
    """Add ``is_made`` and keep only makes or only misses; ``made_only`` wins."""
    out = shots.withColumn("is_made", is_made())
    if made_only:
        out = out.where(F.col("is_made"))
    elif missed_only:
        out = out.where(~F.col("is_made"))
    return out.select("game_id", "run_id", "player_id", "event_id", "x", "y", "shot_type",
                      "shot_distance", "points_scored", "is_made")


def shot_summary(shots: DataFrame) -> DataFrame:
    """Shots, makes, FG percent (one decimal, 0 without shots) and points."""
    agg = shots.withColumn("_made", is_made()).groupBy("game_id", "run_id", "player_id").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(F.col("_made")).alias("made"),
        F.sum("points_scored").cast("long").alias("points"),
    )
    pct = F.coalesce(F.round(F.try_divide(F.lit(100.0) * F.col("made"), F.col("shots").cast("double")), 1),
                     F.lit(0.0))
    return agg.select("game_id", "run_id", "player_id", "shots", "made", pct.alias("fg_pct"), "points")


def period_top_scorers(shots: DataFrame, k: int = 3) -> DataFrame:
    """The k highest scorers of each period of each game run."""
    points = (shots.where(F.col("player_id").isNotNull())
                   .groupBy("game_id", "run_id", "period", "player_id")
                   .agg(F.sum("points_scored").cast("long").alias("points")))
    ranked = top_k_per_group(points, ["game_id", "run_id", "period"],
                             [F.col("points").desc(), F.col("player_id").asc()], k)
    return ranked.select("game_id", "run_id", "period", "rank", "player_id", "points")
