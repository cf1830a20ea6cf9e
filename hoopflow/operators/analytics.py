"""Cross-run analytics: replay diffs, lineage, approximate figures and a
shot make-probability model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.payload import payload_columns, utf8_text, with_payload
from ..functions.shots import shot_zone
from ..schemas import L


def replay_changes(shots: DataFrame) -> DataFrame:
    """For games refined more than once: shots added, removed and with a
    changed result between the newest run and the one before it."""
    runs = shots.select("game_id", "run_id").distinct()
    w = Window.partitionBy("game_id").orderBy(F.col("run_id").desc())
    top2 = (runs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
                .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("game_id")))
                .where(F.col("_n") == 2))
    pairs = top2.groupBy("game_id").agg(F.max("run_id").alias("newest_run_id"),
                                        F.min("run_id").alias("previous_run_id"))
    new = (shots.join(pairs.select("game_id", F.col("newest_run_id").alias("run_id")), ["game_id", "run_id"])
                .select("game_id", "event_id", F.col("shot_made").alias("new_made")))
    old = (shots.join(pairs.select("game_id", F.col("previous_run_id").alias("run_id")), ["game_id", "run_id"])
                .select("game_id", "event_id", F.col("shot_made").alias("old_made")))
    both = new.join(old, ["game_id", "event_id"], "full_outer")
    agg = both.groupBy("game_id").agg(
        F.count_if(F.col("old_made").isNull() & F.col("new_made").isNotNull()).alias("shots_added"),
        F.count_if(F.col("new_made").isNull() & F.col("old_made").isNotNull()).alias("shots_removed"),
        F.count_if(~F.col("new_made").eqNullSafe(F.col("old_made"))
                   & F.col("new_made").isNotNull() & F.col("old_made").isNotNull()).alias("results_changed"))
    return (pairs.join(agg, "game_id", "left")
                 .select("game_id", "newest_run_id", "previous_run_id",
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                           for c in ("shots_added", "shots_removed", "results_changed")]))


def source_to_topic_lineage(statuses: DataFrame, source_shots: DataFrame, messages: DataFrame,
                            lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Per successful run: shots in the source, and distinct SHOT event ids
    in the topic, the landed lines and the refined table."""
    ok = statuses.where((F.col("status") == F.lit("SUCCESS")) & F.col("game_id").isNotNull()) \
                 .select("run_id", "game_id")
    src = source_shots.groupBy("game_id").agg(F.count(F.lit(1)).alias("source_shots"))

    def distinct_events(df, text, keep, name):
        fields = [("event_id", L)] + ([] if keep else [("run_id", L)])
        parsed = payload_columns(F.col("_payload"), fields, with_type=True)
        events = with_payload(df, text, fields, keep, with_type=True).where(F.col("_payload").isNotNull())
        return (events.select(*keep, *parsed.values())
                      .where((F.col("msg_type") == F.lit("SHOT")) & F.col("event_id").isNotNull()
                             & F.col("run_id").isNotNull())
                      .groupBy("run_id").agg(F.count_distinct("event_id").alias(name)))

    topic = distinct_events(messages, utf8_text(F.col("value")), [], "topic_events")
    landed = distinct_events(lines, F.col("value"), ["run_id"], "landed_events")
    refined = silver.groupBy("run_id").agg(F.count_distinct("event_id").alias("refined_events"))
    out = (ok.join(src, "game_id", "left").join(topic, "run_id", "left")
             .join(landed, "run_id", "left").join(refined, "run_id", "left"))
    return out.select("run_id", "game_id",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                        ("source_shots", "topic_events", "landed_events", "refined_events")])


def approx_unique_players(shots: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct shooters per game run from HyperLogLog sketches.

    The sketches keep exact hash coupons while a group is small, so small
    games come out exact, and large groups stay within about 1% (standard
    error 1.04 / sqrt(2^lg_config_k)) in a few kilobytes per group.
    Sketches merge across tasks, so partial aggregation happens before the
    shuffle.  A group with no player id estimates 0.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_config_k))
    return shots.groupBy("game_id", "run_id").agg(
        F.coalesce(est, F.lit(0)).cast("double").alias("approx_players"))


def approx_distance_quantiles(shots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of distance per zone from mergeable
    quantile sketches (rank error about 1/accuracy of the count)."""
    q = F.percentile_approx("shot_distance", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = shots.groupBy("shot_zone").agg(F.count(F.lit(1)).alias("shots"), q.alias("_q"))
    return agg.select("shot_zone", "shots", *[F.col("_q")[i].alias(n) for i, n in
                                               enumerate(("p25", "p50", "p75", "p90"))])


#: Bin sizes of the make-probability model: distance band (feet) and the
#: number of angle sectors across the half plane.
DISTANCE_BAND = 2.0
ANGLE_SECTORS = 6
#: Bands have equal width up to this many; beyond, each reaches a quarter further
#: than the one before, so even stray coordinates make few cells.
EVEN_BANDS = 30


def distance_band(distance: Column, width: float) -> Column:
    """Number of the band a distance falls in, without an upper limit."""
    even = distance / F.lit(width)
    beyond = EVEN_BANDS + F.floor(F.log(even / EVEN_BANDS) / F.log(F.lit(1.25)))
    return F.when(even < EVEN_BANDS, F.floor(even)).otherwise(beyond).cast("long")


def _model_bins(df: DataFrame, band: float, sectors: int):
    dist = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y"))
    angle = F.atan2(F.col("y"), F.col("x"))
    kind = (F.when(F.col("shot_type") == F.lit("3pt"), F.lit("3pt"))
             .when(F.col("shot_type") == F.lit("2pt"), F.lit("2pt")).otherwise(F.lit("other")))
    sector = F.least(F.greatest(F.floor((angle + F.lit(3.141592653589793)) / F.lit(2 * 3.141592653589793)
                                        * F.lit(sectors)), F.lit(0)), F.lit(sectors - 1))
    return [shot_zone(dist).alias("_zone"), kind.alias("_kind"),
            distance_band(dist, band).alias("_band"),
            sector.cast("int").alias("_sector")]


def make_probability(train: DataFrame, band: float = DISTANCE_BAND, sectors: int = ANGLE_SECTORS,
                     prior_weight: float = 0.0) -> DataFrame:
    """Make probability of every training shot from where and what kind it is.

    The model is a calibrated histogram: the make rate of each
    (zone, type, distance band, angle sector) cell, learned by one grouped
    aggregate; ``prior_weight`` pseudo-shots at the zone rate smooth sparse
    cells.  Cells nest inside zones, so with no smoothing each zone's mean
    prediction equals its observed make rate.  Bands widen with distance, so
    3 zones x 3 kinds x some 3,200 bands x sectors bound the cell table for
    any finite coordinates, and it is broadcast back to the shots.
    """
    binned = train.select("*", *_model_bins(train, band, sectors))
    keys = ["_zone", "_kind", "_band", "_sector"]
    cells = binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                      F.sum("shot_made").alias("_made"))
    zones = binned.groupBy("_zone").agg((F.sum("shot_made") / F.count(F.lit(1))).alias("_zone_rate"))
    model = cells.join(zones, "_zone").select(
        *keys, ((F.col("_made") + F.lit(prior_weight) * F.col("_zone_rate"))
                / (F.col("_n") + F.lit(prior_weight))).alias("p_make"))
    return binned.join(F.broadcast(model), keys).drop(*keys)


def make_probability_training_rows(shots: DataFrame) -> DataFrame:
    """Of the shots of each game's newest run, those with a 0/1 outcome and
    coordinates not flagged invalid."""
    return shots.where(F.col("shot_made").isin(0, 1) & ~F.coalesce(~F.col("is_valid_coordinates"), F.lit(False)))


def season_player_totals(shots: DataFrame, games: DataFrame) -> DataFrame:
    """Per season and player: games, shots, makes, points and rates, over shots
    of each game's newest run.

    Shots are first reduced to one row per (game, player), so the join with
    the games table moves per-game totals, not shots.  Games missing from the
    games table fall in a NULL season.
    """
    known = shots.where(F.col("player_id").isNotNull())
    per_game = known.groupBy("game_id", "player_id").agg(
        F.count(F.lit(1)).alias("shots"), F.sum("shot_made").alias("made"),
        F.sum("points_scored").alias("points"))
    seasons = games.select(F.col("id").alias("game_id"), "season")
    agg = (per_game.join(seasons, "game_id", "left")
                   .groupBy("season", "player_id").agg(
                       F.count_distinct("game_id").alias("games"),
                       F.sum("shots").cast("long").alias("shots"),
                       F.sum("made").cast("long").alias("made"),
                       F.sum("points").cast("long").alias("points")))
    return agg.select("season", "player_id", "games", "shots", "made", "points",
                      (F.col("made") / F.col("shots")).alias("fg_fraction"),
                      (F.col("points") / F.col("games")).alias("points_per_game"))


def hot_hand_splits(shots: DataFrame) -> DataFrame:
    """Make rate of each player's shots right after a make and right after a
    miss (the player's previous shot in the same game run, by event id),
    over shots of each game's newest run.

    The window spans one player's shots in one run, so no task holds more
    than a single player's game.
    """
    known = shots.where(F.col("player_id").isNotNull())
    w = Window.partitionBy("game_id", "run_id", "player_id").orderBy("event_id")
    prev = F.lag("shot_made").over(w)
    seq = known.select("player_id", (F.col("shot_made") == 1).alias("made"), (prev == 1).alias("after_make"))
    made_i = F.col("made").cast("int")
    agg = seq.where(F.col("after_make").isNotNull()).groupBy("player_id").agg(
        F.count_if(F.col("after_make")).alias("shots_after_make"),
        F.sum(F.when(F.col("after_make"), made_i).otherwise(0)).cast("long").alias("made_after_make"),
        F.count_if(~F.col("after_make")).alias("shots_after_miss"),
        F.sum(F.when(~F.col("after_make"), made_i).otherwise(0)).cast("long").alias("made_after_miss"))
    return agg.select(
        "player_id", "shots_after_make", "made_after_make",
        F.try_divide(F.col("made_after_make").cast("double"), F.col("shots_after_make")).alias("fg_after_make"),
        "shots_after_miss", "made_after_miss",
        F.try_divide(F.col("made_after_miss").cast("double"), F.col("shots_after_miss")).alias("fg_after_miss"))


#: Width in seconds of the shot-clock bands (a 24-second clock gives six).
SHOT_CLOCK_BAND = 4.0


def shot_clock_pressure(refined: DataFrame, band: float = SHOT_CLOCK_BAND) -> DataFrame:
    """Attempts, makes and make rate per shot-clock band and shot zone, over
    refined shots that carry a shot clock (later producers added it).

    ``band_start`` is the lower edge of the band in seconds left on the clock.
    Clocks below 0 or above 24 are faults of the producer and show as bands of
    their own.
    """
    with_clock = refined.where(F.col("shot_clock").isNotNull())
    start = F.floor(F.col("shot_clock") / F.lit(band)) * F.lit(band)
    agg = (with_clock.select(start.cast("double").alias("band_start"), "shot_zone",
                             (F.col("shot_made") == 1).alias("made"))
                     .groupBy("band_start", "shot_zone")
                     .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("made").alias("made")))
    return agg.withColumn("fg_fraction", F.col("made") / F.col("attempts"))
