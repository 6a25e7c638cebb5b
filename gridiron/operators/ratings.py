"""Team strength: ratings adjusted for opponents, game results, forecasts and win probability."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.operators.models import RIDGE, model_inputs
from gridiron.sources.sinks import stage

RATING_SCHEMA = ("season int, team string, plays long, epa_per_play double, plays_faced long, epa_per_play_allowed double, "
                 "offense_rating double, defense_rating double, net_rating double")

# What a play's offense knows before the snap; a missing value becomes 0 beside a 0/1 "known" flag.
WIN_FEATURES = ["lead", "lead_late", "minutes_left", "yards_to_goal", "yards_late", "down", "distance", "at_home", "overtime"]


def team_ratings(scored: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Offense and defense ratings per season and team, adjusted for the opponents faced.

    A play's EPA is modelled as the season's mean plus a value of the offense plus a value of the
    defense.  They minimize the squared error over all passes and rushes plus ``penalty`` times the
    squared values, so the ratings of either side sum to 0.  Spark reduces the plays to one
    row per pair of teams; a season's pairs (at most the square of its teams) are solved together.
    """
    pairs = (scored.filter("(is_pass = 1 or is_rush = 1) and epa is not null").groupBy("season", "offense", "defense")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("epa").alias("epa")))

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        teams, at = np.unique(np.concatenate([group["offense"], group["defense"]]).astype(str), return_inverse=True)
        k, (off, dfn) = len(teams), at.reshape(2, -1)
        n, epa = group["n"].to_numpy(dtype=float), group["epa"].to_numpy()
        faced = np.zeros((k, k))
        np.add.at(faced, (off, dfn), n)
        side = lambda by, x: np.bincount(by, x, minlength=k)
        plays, against = side(off, n), side(dfn, n)
        # Unknowns: the mean, then the offenses, then the defenses.
        left = np.block([[np.array([[n.sum()]]), plays[None], against[None]],
                         [plays[:, None], np.diag(plays + penalty), faced],
                         [against[:, None], faced.T, np.diag(against + penalty)]])
        found = np.linalg.solve(left, np.concatenate([[epa.sum()], side(off, epa), side(dfn, epa)]))
        offense, defense = found[1:k + 1], found[k + 1:]
        mean = lambda total, count: [t / c if c else None for t, c in zip(total, count)]
        return pd.DataFrame({
            "season": group["season"].iloc[0], "team": teams, "plays": plays.astype(int), "epa_per_play": mean(side(off, epa), plays),
            "plays_faced": against.astype(int), "epa_per_play_allowed": mean(side(dfn, epa), against),
            "offense_rating": offense, "defense_rating": defense, "net_rating": offense - defense})

    return pairs.groupBy("season").applyInPandas(solve, RATING_SCHEMA)


def final_scores(plays: DataFrame) -> DataFrame:
    """Per game and team the highest score it has in any of the game's plays."""
    sides = F.array(F.struct(F.col("offense").alias("team"), F.col("offense_score").alias("points")),
                    F.struct(F.col("defense").alias("team"), F.col("defense_score").alias("points")))
    return plays.select("game_id", F.inline(sides)).groupBy("game_id", "team").agg(F.max("points").alias("points"))


def win_probability(plays: DataFrame) -> DataFrame:
    """The chance, at every ingested play, that the team on offense wins the game.

    ``won`` is 1 or 0 by the final scores, null for a tie.  The estimate comes from a logistic model
    of the play's own situation (score, time, field position, down, home field), fitted to all
    plays of decided games; with its intercept, estimates average to the share of wins.
    """
    c, points = F.col, final_scores(plays)
    left = F.when(c("period") > 4, 0.0).otherwise((4 - c("period")) * 15 + c("clock_minutes") + c("clock_seconds") / 60)
    lead = (c("offense_score") - c("defense_score")).cast("double")
    yards = c("yards_to_goal").cast("double")
    # Both teams' scores in one row per game, so the plays are joined, and shuffled, once.
    games = points.groupBy("game_id").agg(F.map_from_entries(F.collect_list(F.struct("team", "points"))).alias("_points"))
    data = (plays.join(games, "game_id", "left")
            .withColumns({"_own": F.try_element_at("_points", "offense"), "_other": F.try_element_at("_points", "defense")})
            .select("play_id", "game_id", "season",
                    F.when(c("_own") > c("_other"), 1).when(c("_own") < c("_other"), 0).alias("won"),
                    lead.alias("lead"), (lead / F.sqrt(F.greatest(left, F.lit(0.0)) + 1)).alias("lead_late"), left.alias("minutes_left"),
                    yards.alias("yards_to_goal"), (yards / F.sqrt(F.greatest(left, F.lit(0.0)) + 1)).alias("yards_late"),
                    F.when(c("down").between(1, 4), c("down")).alias("down"), "distance",
                    (c("offense") == c("home")).cast("double").alias("at_home"), (c("period") > 4).cast("double").alias("overtime")))
    data, names = model_inputs(data, WIN_FEATURES)
    data = stage(data.select("play_id", "game_id", "season", "won", *names), "win_model_input")
    decided = data.filter("won is not null")
    if decided.isEmpty():  # no game has a winner: nothing favours either side
        return data.select("play_id", "game_id", "season", "won", F.lit(0.5).alias("win_probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        GeneralizedLinearRegression(family="binomial", link="logit", labelCol="won", regParam=RIDGE, tol=1e-8, maxIter=50)]).fit(decided)
    return model.transform(data).select("play_id", "game_id", "season", "won", F.col("prediction").alias("win_probability"))


def game_results(plays: DataFrame) -> DataFrame:
    """One row per game: season, week, home, away and both final scores."""
    points = final_scores(plays)
    games = (plays.groupBy("game_id").agg(F.min_by(F.struct("season", "week", "home", "away"), "play_id").alias("g"))
             .select("game_id", "g.*"))
    of = lambda side: points.select("game_id", F.col("team").alias(side), F.col("points").alias(f"{side}_points"))
    return games.join(of("home"), ["game_id", "home"], "left").join(of("away"), ["game_id", "away"], "left").select(
        "game_id", "season", "week", "home", "away", "home_points", "away_points")


def game_forecasts(plays: DataFrame, prior_games: float = 20.0, spread: float = 18.0) -> DataFrame:
    """Each game's expected margin and home win chance from earlier weeks alone.

    A team's strength is its mean margin over all earlier games, as if it had also played
    ``prior_games`` even ones.  Home advantage is the mean home margin of all earlier games, drawn
    towards 0 the same way.  ``spread`` turns a margin into a chance (a logistic curve with this standard deviation).
    """
    games = game_results(plays).withColumn("_when", F.col("season") * 100 + F.col("week"))
    margin = F.col("home_points") - F.col("away_points")
    sides = F.array(F.struct(F.col("home").alias("team"), margin.alias("margin")),
                    F.struct(F.col("away").alias("team"), (-margin).alias("margin")))
    shrunk = lambda total, n: F.coalesce(total / (n + prior_games), F.lit(0.0))

    def earlier(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Per key and week the shrunken mean margin of all weeks before it."""
        weeks = rows.groupBy(*keys, "_when").agg(F.sum("margin").alias("t"), F.count("margin").alias("n"))
        before = Window.partitionBy(*keys).orderBy("_when").rangeBetween(Window.unboundedPreceding, -1)
        return weeks.select(*keys, "_when", shrunk(F.sum("t").over(before), F.sum("n").over(before)).alias("strength"))

    teams = earlier(games.select("_when", F.inline(sides)), ["team"])
    everyone = earlier(games.select("_when", margin.alias("margin"), F.lit(1).alias("all")), ["all"])  # a row per week
    of = lambda side: teams.select(F.col("team").alias(side), "_when", F.col("strength").alias(f"_{side}"))
    expected = F.coalesce("_home", F.lit(0.0)) - F.coalesce("_away", F.lit(0.0)) + F.coalesce("strength", F.lit(0.0))
    return (games.join(of("home"), ["home", "_when"], "left").join(of("away"), ["away", "_when"], "left")
            .join(everyone.select("_when", "strength"), "_when", "left")
            .select("game_id", "season", "week", "home", "away", "home_points", "away_points", expected.alias("expected_margin"))
            .withColumn("home_win_chance", 1 / (1 + F.exp(-F.col("expected_margin") * float(np.pi / np.sqrt(3) / spread)))))
