"""A hand-written run that hits the boundaries: distances exactly 10 and
23.75, x = 25, invalid flags, a duplicate, incomplete rows and a missing
type.  Expected values are worked out by hand from the definitions."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hoopflow.operators import geometry, gold
from hoopflow.operators.silver import to_silver

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# (type, event_id, player_id, result, x, y, shot_type, period); made up for the test.
SHOTS = [
    ("SHOT", 1, 7, 1, 3, 4, "2pt", 1),
    ("SHOT", 2, 7, 0, 6, 8, "2pt", 1),
    ("SHOT", 3, 7, 1, 0, 23.75, "3pt", 2),
    ("SHOT", 4, 9, 1, 25, 0, "2pt", 2),
    ("SHOT", 5, 9, 1, -3, 4, "ft", 4),
    ("SHOT", 6, 9, 0, 0, 100, None, 4),
    ("SHOT", 1, 7, 1, 3, 4, "2pt", 1),
    ("SHOT", 7, 7, None, 1, 1, "2pt", 1),
    ("SHOT", 8, 9, 1, None, 1, "2pt", 1),
    (None, 9, 9, 1, 1, 1, "2pt", 1),
]


def _line(t, eid, player, result, x, y, stype, period):
    doc = {"event_id": eid, "run_id": 17, "game_id": 1, "player_id": player, "result": result,
           "x": x, "y": y, "shot_type": stype, "period": period, "time": "0:10:00",
           "score_after_shot": "0-0", "score_diff_before": 0, "score_diff_after": 0,
           "emitted_at": "2024-01-01T00:00:00+00:00"}
    if t is not None:
        doc["type"] = t
    return json.dumps(doc)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(_line(*s), 1, 17, dt.date(2024, 1, 1)) for s in SHOTS]
    return spark.createDataFrame(rows, "value string, game_id bigint, run_id bigint, date date")


@pytest.fixture(scope="module")
def silver(lines):
    return to_silver(lines, NOW).cache()


def test_enrichment(silver):
    by_id = {r.event_id: r for r in silver.collect()}
    assert by_id[1].shot_distance == 5 and by_id[1].shot_zone == "paint"
    assert by_id[1].shot_angle_degrees == pytest.approx(53.130102, abs=1e-6)
    assert by_id[1].points_scored == 2
    assert by_id[2].shot_distance == 10 and by_id[2].shot_zone == "mid_range"
    assert by_id[3].shot_distance == 23.75 and by_id[3].shot_zone == "three_point"
    assert by_id[3].points_scored == 3
    assert by_id[4].shot_zone == "three_point" and by_id[4].points_scored == 2
    assert by_id[5].is_valid_coordinates is False and by_id[5].is_valid_shot_type is False
    assert by_id[5].points_scored == 2
    assert by_id[6].is_valid_coordinates is True and by_id[6].is_valid_shot_type is None


def test_game_stats(silver):
    g = gold.game_stats(silver).first()
    assert (g.total_shots, g.total_made, g.total_points, g.unique_players, g.periods_played) == (6, 4, 9, 2, 4)
    assert g.overall_shooting_percentage == pytest.approx(0.666667, abs=1e-6)
    assert g.avg_shot_distance == pytest.approx(28.125)
    assert (g.three_point_attempts, g.two_point_attempts) == (1, 3)
    assert g.shots_per_player == 3.0
    assert g.three_point_rate == pytest.approx(16.666667, abs=1e-6)


def test_temporal_trends(silver):
    got = {r.period: (r.shots_count, r.shooting_percentage, r.avg_distance, r.total_points)
           for r in gold.temporal_trends(silver).collect()}
    assert got[1] == (2, 0.5, 7.5, 2)
    assert got[2] == (2, 1.0, pytest.approx(24.375), 5)
    assert got[4][0:2] == (2, 0.5) and got[4][2] == pytest.approx(52.5) and got[4][3] == 2


def test_player_stats(silver):
    got = {r.player_id: r for r in gold.player_stats(silver).collect()}
    p7, p9 = got[7], got[9]
    assert (p7.total_shots, p7.made_shots, p7.total_points) == (3, 2, 5)
    assert p7.avg_shot_distance == pytest.approx(12.916667, abs=1e-6)
    assert (p7.shots_in_paint, p7.shots_mid_range, p7.shots_beyond_arc) == (1, 1, 1)
    assert (p7.three_point_percentage, p7.two_point_percentage) == (100.0, 50.0)
    assert p7.effective_fg_percentage == pytest.approx(83.333333, abs=1e-6)
    assert (p9.total_shots, p9.made_shots, p9.total_points) == (3, 2, 4)
    assert p9.avg_shot_distance == pytest.approx(43.333333, abs=1e-6)
    assert (p9.shots_in_paint, p9.shots_mid_range, p9.shots_beyond_arc) == (1, 0, 2)
    assert p9.three_point_percentage is None and p9.two_point_percentage == 100.0
    assert p9.effective_fg_percentage == pytest.approx(66.666667, abs=1e-6)


def test_zones_and_trajectories(silver):
    assert gold.shot_zone_analysis(silver).count() == 5
    chart = gold.shot_chart_data(silver)
    assert geometry.shot_trajectories(chart).count() == 612


@pytest.mark.parametrize("peak,expected", [
    (10, {0: 0, 1: 7, 26: 8.3125, 51: 9.25, 76: 9.8125, 101: 10}),
    (17, {0: 0, 1: 7, 26: 14.074975, 51: 16.9333, 76: 15.574975, 101: 10}),
    (20, {0: 0, 1: 7, 26: 16.338158, 51: 19.950877, 76: 17.838158, 101: 10}),
])
def test_arc_heights(silver, peak, expected):
    chart = gold.shot_chart_data(silver)
    pts = geometry.shot_trajectories(chart, peak=peak).where(F.col("shot_coord_index").isin(*expected))
    for r in pts.collect():
        assert r.z == pytest.approx(expected[r.shot_coord_index], abs=1e-4)
