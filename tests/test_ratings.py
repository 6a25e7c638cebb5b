"""Team ratings against a direct solution; what forecasts, win chances, restatements and choices must obey."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridiron.operators import ratings, scores
from gridiron.plans import pipeline_jobs, team_jobs
from gridiron.plans.inputs import PlayData
from helpers import data_dir


@pytest.fixture(scope="module")
def data(spark):
    return PlayData(spark, data_dir("sf0.01"), rules="corrected")


def test_ratings_solve_the_penalized_least_squares(data):
    got = ratings.team_ratings(data.scored).toPandas()
    plays = data.scored.filter("is_pass = 1 or is_rush = 1").select("season", "offense", "defense", "epa").toPandas()
    for season, part in plays.groupby("season"):
        own = got[got["season"] == season].set_index("team")
        teams = sorted({*part["offense"], *part["defense"]})
        assert sorted(own.index) == teams
        x = np.column_stack([np.ones(len(part)), *(part["offense"] == t for t in teams), *(part["defense"] == t for t in teams)]).astype(float)
        penalty = np.diag([0.0] + [100.0] * (2 * len(teams)))
        want = np.linalg.solve(x.T @ x + penalty, x.T @ part["epa"].to_numpy())[1:]
        assert np.allclose(own.loc[teams, ["offense_rating", "defense_rating"]].to_numpy().T.ravel(), want, atol=1e-8)
        assert abs(own["offense_rating"].sum()) < 1e-8 and abs(own["defense_rating"].sum()) < 1e-8
        assert own["plays"].sum() == own["plays_faced"].sum() == len(part)


def test_a_team_seen_on_one_side_only(spark):
    rows = [(2020, "A", "B", 1, 0, 1.0), (2020, "A", "B", 0, 1, 0.0), (2020, "A", "B", 0, 0, 9.0)]
    got = {r.team: r for r in ratings.team_ratings(spark.createDataFrame(rows, "season int, offense string, defense string, is_pass int, is_rush int, epa double")).collect()}
    assert (got["A"].plays, got["A"].plays_faced, got["A"].epa_per_play, got["A"].epa_per_play_allowed) == (2, 0, 0.5, None)
    assert got["A"].defense_rating == pytest.approx(0) and got["B"].offense_rating == pytest.approx(0)


def test_win_probability_laws(data):
    got = ratings.win_probability(data.plays).toPandas()
    assert len(got) == data.plays.count() and got["win_probability"].between(0, 1).all()
    known = got[got["won"].notna()]
    assert abs(known["win_probability"].mean() - known["won"].mean()) < 0.01
    assert ((known["win_probability"] - known["won"]) ** 2).mean() < 0.25


def test_win_probability_without_clock_down_or_winner(data, spark):
    odd = data.plays.withColumns({"clock_minutes": F.lit(None).cast("int"), "down": F.lit(None).cast("int"), "yards_to_goal": F.lit(None).cast("int")})
    assert ratings.win_probability(odd).filter("win_probability between 0 and 1").count() == data.plays.count()
    tied = data.plays.limit(20).withColumns({"offense_score": F.lit(0), "defense_score": F.lit(0)})
    assert {(r.won, r.win_probability) for r in ratings.win_probability(tied).collect()} == {(None, 0.5)}


def test_forecasts_know_only_earlier_weeks(data):
    got = ratings.game_forecasts(data.plays).toPandas().set_index("game_id")
    later = (F.col("season") > 2021) | ((F.col("season") == 2021) & (F.col("week") >= 6))
    changed = data.plays.withColumn("offense_score", F.when(later, F.col("offense_score") * 3 + 7).otherwise(F.col("offense_score")))
    again = ratings.game_forecasts(changed).toPandas().set_index("game_id").loc[got.index]
    before = (got["season"] < 2021) | ((got["season"] == 2021) & (got["week"] <= 6))
    assert np.allclose(got.loc[before, "expected_margin"], again.loc[before, "expected_margin"])
    assert not np.allclose(got.loc[~before, "expected_margin"], again.loc[~before, "expected_margin"])
    assert got["home_win_chance"].between(0, 1).all() and got["expected_margin"].notna().all()


def test_fourth_down_values_follow_the_choices(data):
    got = scores.fourth_down_decisions(data.standard).toPandas()
    actual = scores.next_scores(data.standard).select("play_id", "next_points").toPandas().set_index("play_id")["next_points"]
    assert len(got) == data.standard.filter("down = 4").count()
    for choice in scores.CHOICES:
        own = got[got["choice"] == choice]
        points = actual.loc[own["play_id"]].to_numpy()
        assert np.isfinite(got[f"value_{choice}"]).all()
        assert abs(own[f"value_{choice}"].mean() - points.mean()) < 0.05
        assert ((own[f"value_{choice}"] - points) ** 2).mean() <= 1.05 * points.var()
    made = got[got["choice"].notna()]
    assert (made["points_lost"] >= 0).all() and (made.loc[made["best"] == made["choice"], "points_lost"] == 0).all()


def test_restated_seasons_equal_two_separate_builds(spark, data):
    got = team_jobs.restated_player_seasons(spark, data.root).toPandas().set_index(["season", "role", "player_id"])
    coded = PlayData(spark, data.root)
    again = {r.id for r in coded.table("plays").filter("week between 1 and 14").groupBy("id").agg(F.count_distinct("landed_at").alias("n")).filter("n > 1").collect()}
    passes = coded.scored.filter("is_pass = 1 and passer_player_id is not null").select(
        F.col("season"), F.col("passer_player_id").alias("player_id"), "play_id", "yards_gained", "epa").toPandas()
    passes["again"] = passes["play_id"].isin(again)
    want = passes.groupby(["season", "player_id"]).agg(n=("again", "sum"), plays=("epa", "size"), yards=("yards_gained", "sum"), epa=("epa", "sum"))
    want = want[want["n"] > 0]
    own = got.xs("passing", level="role").loc[want.index]
    assert len(own) == len(got.xs("passing", level="role")) and again
    assert (own["corrected_plays"] == want["n"]).all() and (own["plays_latest"] == want["plays"]).all()
    assert (own["yards_latest"] == want["yards"]).all() and np.allclose(own["epa_latest"], want["epa"])
    assert (own["yards_first"] != own["yards_latest"]).any()


def test_published_tables_keep_blanks_and_teams(spark, data, tmp_path):
    got = pipeline_jobs.publish_player_tables(spark, data.root, out=str(tmp_path)).toPandas()
    assert not got.duplicated(["table_name", "season", "player_id", "metric"]).any()
    assert set(got["table_name"]) == {"passing", "rushing", "receiving", "defense"}
    assert got["value"].isna().any() and np.allclose(np.floor(got["value"].dropna() * 10000 + 0.5) / 10000, got["value"].dropna(), atol=1e-9)
    team = got["team_id"].dropna().iloc[0]
    few = pipeline_jobs.publish_player_tables(spark, data.root, [team]).toPandas()
    pd.testing.assert_frame_equal(few.sort_values([*few.columns]).reset_index(drop=True),
                                  got[got["team_id"] == team].sort_values([*few.columns]).reset_index(drop=True))
