"""What the scores in the shot log say: standings, lead changes, and shots entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

RUN = ["game_id", "run_id"]


def final_scores(shots: DataFrame) -> DataFrame:
    """Each game's greatest home and away score; text that isn't 'home-away' is skipped, and so are numbers beyond 64 bits."""
    score = F.col("score_after_shot")
    return (shots.where(score.rlike(r"\A[0-9]+-[0-9]+\z")).groupBy("game_id").agg(
        F.max(F.split_part(score, F.lit("-"), F.lit(1)).try_cast("long")).alias("home_points"),
        F.max(F.split_part(score, F.lit("-"), F.lit(2)).try_cast("long")).alias("away_points")))


def played_games(games: DataFrame, shots: DataFrame) -> DataFrame:
    """Games with both teams and a readable score: game_id, season, home, away, home_points, away_points.

    Team names are compared without outer spaces and in upper case.
    """
    home, away = (F.upper(F.trim(c)) for c in ("home_team", "away_team"))
    return (games.select(F.col("id").alias("game_id"), "season", home.alias("home"), away.alias("away"))
                 .where("home != '' AND away != ''").join(final_scores(shots), "game_id"))


def team_results(played: DataFrame) -> DataFrame:
    """Each game as its two teams see it: season, team, opponent, own and other points."""
    def result(team: str, opponent: str, own: str, other: str) -> Column:
        return F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"), F.col(own).alias("own"), F.col(other).alias("other"))

    both = F.array(result("home", "away", "home_points", "away_points"), result("away", "home", "away_points", "home_points"))
    return played.select("season", F.inline(both))


def season_standings(games: DataFrame, shots: DataFrame) -> DataFrame:
    """Games, wins, losses, ties and points of each team in each season, over ``played_games``."""
    return team_results(played_games(games, shots)).groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"), F.count_if(F.col("own") == F.col("other")).alias("ties"),
        F.sum("own").alias("points_for"), F.sum("other").alias("points_against"))


def seconds_left(time: Column) -> Column:
    """Game clock 'H:MM:SS' or 'M:SS' in seconds; NULL for other text."""
    parts = F.reverse(F.split(time, ":"))
    seconds = F.aggregate(F.transform(parts, lambda p, i: F.try_to_number(p, F.lit("99")).cast("long") * F.pow(F.lit(60), i).cast("long")),
                          F.lit(0).cast("long"), lambda a, b: a + b)
    return F.when(time.rlike(r"\A([0-9]{1,2}:)?[0-9]{1,2}:[0-9]{1,2}\z"), seconds)


def lead_changes(shots: DataFrame) -> DataFrame:
    """How often the lead passed between the teams in each game run of de-duplicated shots.

    Changes are counted within periods first, then between them, so a long run
    is spread over its periods.
    """
    placed = shots.select(*RUN, "period", seconds_left(F.col("time")).alias("left"), "event_id",
                          F.signum("score_diff_after").alias("leader"))
    leads = placed.where("period IS NOT NULL AND left IS NOT NULL AND leader != 0")
    order = F.struct(-F.col("left"), F.col("event_id"))
    before = F.lag("leader").over(Window.partitionBy(*RUN, "period").orderBy(F.col("left").desc(), "event_id"))
    periods = leads.withColumn("changed", before != F.col("leader")).groupBy(*RUN, "period").agg(
        F.count_if("changed").alias("changes"), F.min_by("leader", order).alias("first"), F.max_by("leader", order).alias("last"))
    before = F.lag("last").over(Window.partitionBy(*RUN).orderBy("period"))
    counts = periods.withColumn("changed", before != F.col("first")).groupBy(*RUN).agg(
        (F.sum("changes") + F.count_if("changed")).alias("lead_changes"))
    return shots.select(*RUN).distinct().join(counts, RUN, "left").select(
        *RUN, F.coalesce("lead_changes", F.lit(0)).cast("long").alias("lead_changes"))


def double_entered_shots(shots: DataFrame) -> DataFrame:
    """Shots equal to one with a smaller id in every other column, with the smallest such id."""
    same = Window.partitionBy(*[c for c in shots.columns if c != "id"])
    return (shots.select(F.col("id").alias("shot_id"), F.min("id").over(same).alias("original_id"), "game_id")
                 .where("shot_id > original_id"))
