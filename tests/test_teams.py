"""Team-season and drive rollups agree with the plays they summarize."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridiron.operators import receiving, teams
from gridiron.plans.inputs import PlayData
from helpers import assert_same, data_dir


@pytest.fixture(scope="module")
def data(spark):
    return PlayData(spark, data_dir("sf0.01"))


def test_drives_partition_the_plays(data):
    drives = teams.drive_outcomes(data.scored)
    per_game = drives.groupBy("season", "game_id").agg(
        F.sum("plays").alias("plays"), F.sum("points").alias("points"),
        F.round(F.sum("epa_total"), 6).alias("epa"))
    from_plays = data.scored.groupBy("season", "game_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.col("points_scored") * F.col("next_possession")).alias("points"),
        F.round(F.sum(F.coalesce("epa", F.lit(0.0))), 6).alias("epa"))
    assert_same(per_game, from_plays.toPandas())
    assert drives.count() == drives.select("season", "game_id", "drive_id").distinct().count()


def test_team_passing_matches_share_denominators(data):
    team = teams.team_seasons(data.charted).select(
        "season", F.col("team").alias("offense"), "pass_attempts", "air_yards")
    passes = data.charted.filter(F.col("is_pass") == 1)
    want = passes.groupBy("season", "offense").agg(
        F.count(F.lit(1)).alias("pass_attempts"),
        F.coalesce(F.sum("air_yards"), F.lit(0)).alias("air_yards"))
    assert_same(team.filter(F.col("pass_attempts") > 0), want.toPandas())
    # A receiver targeted for one team divides by exactly that team's totals.
    totals = receiving.team_totals_of_receivers(data.charted)
    one_team = (receiving.targets(data.charted).groupBy("season", "player_id")
                .agg(F.countDistinct("offense").alias("n"), F.min("offense").alias("offense"))
                .filter(F.col("n") == 1))
    joined = (one_team.join(totals, ["season", "player_id"])
              .join(team, ["season", "offense"])
              .filter((F.col("team_pass_attempts") != F.col("pass_attempts"))
                      | (F.col("team_air_yards") != F.col("air_yards"))))
    assert joined.count() == 0


def test_defense_view_covers_the_same_plays(data):
    offense = teams.team_seasons(data.charted).agg(F.sum("plays"), F.sum("pass_attempts"),
                                                   F.sum("rush_yards")).first()
    defense = teams.defense_team_seasons(data.charted).agg(
        F.sum("plays_faced"), F.sum("pass_attempts_faced"), F.sum("rush_yards_allowed")).first()
    assert tuple(offense) == tuple(defense)


def test_drive_points_are_signed_for_the_offense(spark):
    # Made-up drives: a field goal, a touchdown, a safety and a returned interception.
    plays = [("fg", 3, 1), ("td", 7, 1), ("safety", -2, 1), ("returned", 7, -1)]
    df = spark.createDataFrame(
        [(2020, 1, drive, 1, k, f"{drive}{k}", "A", "B", 50, 5, "Rush", 0, 0, 0, 0, possession if k else 1, points if k else 0, 0.0)
         for drive, points, possession in plays for k in (0, 1)],
        "season int, game_id long, drive_id string, drive_number int, play_number int, play_id string, offense string, "
        "defense string, yardline_100 int, yards_gained int, play_type string, touchdown int, fg_attempt int, "
        "punt_attempt int, safety int, next_possession int, points_scored int, epa double")
    got = {r["drive_id"]: r["points"] for r in teams.drive_outcomes(df).collect()}
    assert got == {"fg": 3, "td": 7, "safety": -2, "returned": -7}
