"""What results say about teams and about games still going on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from .scores import seconds_left

PERIOD_SECONDS, PERIODS = 720, 4
#: Leads are told apart in so many steps, up to this size, after scaling by the time left.
STEPS_PER_POINT, LARGEST_LEAD = 20, 40


def team_ratings(results: DataFrame) -> DataFrame:
    """Rate teams so that each one's rating is its mean points margin plus its opponents' mean rating.

    ``results`` holds season, team, opponent, own and other points.  One row per
    pair of teams that met is all that the equations of a season need, so those
    reach one task, however many games were played.  Within teams linked by games
    ratings average 0, which is the least-squares solution of smallest norm.
    """
    pairs = results.groupBy("season", "team", "opponent").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("own") - F.col("other")).alias("margin"))

    def solve(met: pd.DataFrame) -> pd.DataFrame:
        teams, own = np.unique(met["team"], return_inverse=True)
        opponent = np.searchsorted(teams, met["opponent"])
        games = np.bincount(own, met["games"], len(teams))
        margin = np.bincount(own, met["margin"].astype(float), len(teams))
        equations = np.diag(games)
        np.subtract.at(equations, (own, opponent), met["games"])
        rating = np.linalg.lstsq(equations, margin, rcond=None)[0]
        return pd.DataFrame({"season": met["season"].iloc[0], "team": teams, "games": games.astype(np.int64),
                             "mean_margin": margin / games, "schedule": rating - margin / games, "rating": rating})

    return pairs.groupBy("season").applyInPandas(
        solve, "season string, team string, games long, mean_margin double, schedule double, rating double")


def scaled_lead(period: Column, seconds: Column, lead: Column) -> Column:
    """The home team's lead over the root of the minutes left, in steps: a lead weighs more as time runs out."""
    left = F.greatest(F.lit(0), PERIODS - period) * PERIOD_SECONDS + seconds
    scaled = lead / F.sqrt(left / 60 + 1)
    return F.round(F.greatest(F.lit(-LARGEST_LEAD), F.least(F.lit(LARGEST_LEAD), scaled)) * STEPS_PER_POINT).cast("int")


def never_falling(steps: list[tuple[int, int, int]]) -> list[tuple[int, float]]:
    """Share of wins for each (step, shots, wins) in order, with neighbours pooled wherever it would fall."""
    pools: list[list[int]] = []
    for _, shots, wins in steps:
        pools.append([1, shots, wins])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    shares = [wins / shots for size, shots, wins in pools for _ in range(size)]
    return [(step[0], share) for step, share in zip(steps, shares)]


def win_probability(shots: DataFrame, played: DataFrame) -> DataFrame:
    """Chance that the home team wins after each shot, learned from the shots' own games.

    Shots are counted by scaled lead, at most 2 * ``LARGEST_LEAD`` * ``STEPS_PER_POINT`` + 1 steps,
    and only these counts reach the driver.
    """
    won = played.select("game_id", (F.col("home_points") > F.col("away_points")).cast("int").alias("won"))
    known = shots.withColumn("seconds", seconds_left(F.col("time"))).where(
        "period IS NOT NULL AND score_diff_after IS NOT NULL AND seconds IS NOT NULL").join(won, "game_id")
    placed = known.select("game_id", "run_id", "event_id", "won",
                          scaled_lead(F.col("period"), F.col("seconds"), F.col("score_diff_after")).alias("step"))
    counts = placed.groupBy("step").agg(F.count(F.lit(1)).alias("shots"), F.sum("won").alias("wins")).orderBy("step")
    model = shots.sparkSession.createDataFrame(never_falling([tuple(r) for r in counts.collect()]), "step int, p_home_win double")
    return placed.join(F.broadcast(model), "step").select("game_id", "run_id", "event_id", "p_home_win")
