"""Approximate answers within their error bounds; the make-probability model
is calibrated per zone and ranks held-out shots better than chance."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from hoopflow.operators import analytics
from hoopflow.plans import analytics as jobs
from hoopflow.plans.common import newest_shots, shots


def test_approx_unique_players_within_5_percent(spark, sf01):
    got = jobs.approx_unique_players(spark, sf01)
    exact = shots(spark, sf01).groupBy("game_id", "run_id").agg(F.count_distinct("player_id").alias("n"))
    for r in got.join(exact, ["game_id", "run_id"]).collect():
        if r.n == 0:
            assert r.approx_players == 0
        else:
            assert abs(r.approx_players - r.n) <= 0.05 * r.n


def test_quantile_ranks_within_1_percent(spark, sf01):
    q = jobs.approx_distance_quantiles(spark, sf01).collect()
    d = shots(spark, sf01).select("shot_zone", "shot_distance").toPandas()
    for r in q:
        vals = d[d.shot_zone == r.shot_zone].shot_distance.sort_values().reset_index(drop=True)
        assert r.shots == len(vals)
        for frac, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            lo = (vals < v).sum()
            hi = (vals <= v).sum()
            target = frac * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def _auc(p: pd.Series, y: pd.Series) -> float:
    r = p.rank()
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (r[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_model_is_calibrated_per_zone(spark, sf01):
    p = jobs.make_probability_model(spark, sf01)
    s = shots(spark, sf01).select("game_id", "run_id", "event_id", "shot_made", "shot_zone")
    m = p.join(s, ["game_id", "run_id", "event_id"]).toPandas()
    assert m.p_make.between(0, 1).all()
    g = m.groupby("shot_zone").agg(p=("p_make", "mean"), y=("shot_made", "mean"))
    assert ((g.p - g.y).abs() <= 0.03).all()
    assert _auc(m.p_make, m.shot_made) >= 0.55


def test_model_ranks_held_out_shots(spark, sf01):
    train = analytics.make_probability_training_rows(newest_shots(spark, sf01))
    fit_rows = train.where(F.col("event_id") % 5 != 0)
    held = train.where(F.col("event_id") % 5 == 0)
    # Score held-out shots with cells learned from the other shots only.
    scored = analytics.make_probability(fit_rows.unionByName(held.withColumn("shot_made", F.lit(None).cast("int"))))
    preds = scored.join(held.select("game_id", "run_id", "event_id", F.col("shot_made").alias("label")),
                        ["game_id", "run_id", "event_id"]).toPandas()
    preds = preds.dropna(subset=["p_make"])
    assert len(preds) > 100
    assert _auc(preds.p_make, preds.label) >= 0.55
