"""Team ratings and win probabilities: what must hold whatever the games."""

from __future__ import annotations

from collections import defaultdict

import pytest

from hoopflow.operators import ratings, scores
from hoopflow.plans import scores as jobs
from hoopflow.plans.common import newest_shots
from hoopflow.sources.tables import Tables


def test_ratings_solve_their_equations(spark, sf01):
    t = Tables(spark, sf01)
    results = scores.team_results(scores.played_games(t.games, t.shots)).collect()
    rated = {(r.season, r.team): r for r in jobs.season_team_ratings(spark, sf01).collect()}
    met = defaultdict(list)
    for r in results:
        met[r.season, r.team].append(r)
    assert rated.keys() == met.keys()
    for key, own in met.items():
        margin = sum(r.own - r.other for r in own) / len(own)
        schedule = sum(rated[key[0], r.opponent].rating for r in own) / len(own)
        assert rated[key].games == len(own) and rated[key].mean_margin == pytest.approx(margin)
        assert rated[key].schedule == pytest.approx(schedule, abs=1e-6) and rated[key].rating == pytest.approx(margin + schedule, abs=1e-6)


def test_linked_teams_average_zero(spark):
    rows = [("s", a, b, x, y) for a, b, x, y in [("A", "B", 110, 100), ("C", "D", 90, 96), ("D", "E", 80, 80)]]
    rows += [(s, b, a, y, x) for s, a, b, x, y in rows]
    found = {r.team: r.rating for r in ratings.team_ratings(
        spark.createDataFrame(rows, "season string, team string, opponent string, own long, other long")).collect()}
    assert found == pytest.approx({"A": 5, "B": -5, "C": -4, "D": 2, "E": 2})


def test_scores_beyond_64_bits_are_skipped(spark):
    shots = spark.createDataFrame([(1, "99999999999999999999-3"), (1, "7-5")], "game_id long, score_after_shot string")
    assert tuple(scores.final_scores(shots).first()) == (1, 7, 5)


def test_win_probability(spark, sf01):
    found = jobs.home_win_probability(spark, sf01).toPandas()
    t = Tables(spark, sf01)
    shots = newest_shots(spark, sf01, ["period", "time", "score_diff_after"]).toPandas()
    won = {r.game_id: r.home_points > r.away_points for r in scores.played_games(t.games, t.shots).collect()}
    assert found.p_home_win.between(0, 1).all() and not found.duplicated(["game_id", "event_id"]).any()
    outcome = found.game_id.map(won).astype(float)
    share = outcome.mean()
    assert abs(found.p_home_win.mean() - share) <= 0.02
    assert ((found.p_home_win - outcome) ** 2).mean() <= 0.7 * share * (1 - share)
    same = found.merge(shots, on=["game_id", "run_id", "event_id"]).sort_values(["period", "time", "score_diff_after"])
    assert (same.groupby(["period", "time"]).p_home_win.diff().dropna() >= 0).all()
