"""Shot geometry over DataFrames: labels, arcs, trajectories, court regions.

All of it is column arithmetic; the trajectory expands each shot with
``explode(sequence(...))`` inside the same stage, so no shuffle or Python
runs per point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import geometry as G

SHOT_ID = ["game_id", "run_id", "event_id"]


def describe_shots(chart: DataFrame) -> DataFrame:
    return chart.select(*SHOT_ID, G.describe(F.col("shot_type"), F.col("shot_distance")).alias("description"))


def fit_arcs(chart: DataFrame, peak: float = G.DEFAULT_PEAK) -> DataFrame:
    """Vertex position ``h`` and curvature ``a`` of every shot's arc."""
    x0 = F.col("x")
    return chart.select(*SHOT_ID, G.arc_vertex(x0, peak).alias("h"), G.arc_curvature(x0, peak).alias("a"))


def shot_trajectories(chart: DataFrame, peak: float = G.DEFAULT_PEAK,
                      steps: int = G.DEFAULT_STEPS, carry: tuple[str, ...] = ()) -> DataFrame:
    """``steps + 2`` points per shot, from the floor to the hoop.

    Per-shot values (label, line id) are computed before the expansion so
    they are formatted once per shot, not once per point.
    """
    G.check_peak(peak)
    if steps < 1:
        raise ValueError("steps must be at least 1")
    base = chart.select(
        *SHOT_ID, "x", "y",
        F.concat(F.lit("shot_"), F.col("event_id").cast("string")).alias("line_id"),
        G.describe(F.col("shot_type"), F.col("shot_distance")).alias("description"),
        F.col("shot_outcome").alias("shot_result"), *carry)
    exploded = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps + 1))).alias("shot_coord_index"))
    pt = G.arc_point(F.col("x"), F.col("y"), F.col("shot_coord_index"), peak, steps)
    return exploded.select(
        *SHOT_ID, F.col("shot_coord_index").cast("int").alias("shot_coord_index"),
        pt["x"].alias("x"), pt["y"].alias("y"), pt["z"].alias("z"),
        "line_id", "description", "shot_result", *carry)


def shot_statistics(chart: DataFrame, peak: float = G.DEFAULT_PEAK) -> DataFrame:
    """Per shot: distance to the hoop, peak height, made flag and label."""
    peak = G.check_peak(peak)
    return chart.select(
        "game_id", "run_id", F.col("event_id").alias("shot_id"),
        G.hoop_distance(F.col("x"), F.col("y")).alias("distance"),
        F.lit(peak).alias("peak_height"),
        (F.col("shot_made") == 1).alias("made"),
        G.describe(F.col("shot_type"), F.col("shot_distance")).alias("description"))


def tag_court_regions(chart: DataFrame) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    return chart.select(*SHOT_ID, G.court_half(x, y).alias("half"), G.court_region(x, y).alias("region"))


def court_region_summary(shots: DataFrame) -> DataFrame:
    """Attempts, makes and accuracy per player and region, over shots of each
    game's newest run."""
    known = shots.where(F.col("player_id").isNotNull())
    tagged = known.select("player_id", G.court_region(F.col("x"), F.col("y")).alias("region"), "shot_made")
    agg = tagged.groupBy("player_id", "region").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("shot_made") == 1).alias("made"))
    return agg.withColumn("fg_fraction", F.col("made") / F.col("attempts"))


def shot_density_grid(shots: DataFrame, cell: float = 2.0) -> DataFrame:
    """Attempts and makes per player on a ``cell``-foot grid of the folded
    half court (in-bounds shots of each game's newest run)."""
    known = shots.where(F.col("player_id").isNotNull())
    x, y = F.col("x"), F.col("y")
    inb = known.where(G.in_bounds(x, y))
    cells = inb.select(
        "player_id",
        F.floor(x / F.lit(cell)).cast("int").alias("cell_x"),
        F.floor(G.folded_y(y) / F.lit(cell)).cast("int").alias("cell_y"),
        "shot_made")
    return cells.groupBy("player_id", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("shot_made") == 1).alias("made"))
