"""Game logs add up to the season tables built from the same plays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridiron.operators import gamelogs, passing, receiving, rushing
from gridiron.plans.inputs import PlayData
from helpers import assert_same, data_dir

# Game-log column -> (season table builder, season column).
SEASON_TOTALS = {
    "pass_attempts": (passing.passer_seasons, "pass_attempts"),
    "pass_yards": (passing.passer_seasons, "pass_yards"),
    "pass_td": (passing.passer_seasons, "pass_td"),
    "interceptions": (passing.passer_seasons, "interceptions"),
    "sacks": (passing.passer_seasons, "sacks_taken"),
    "epa_pass": (passing.passer_seasons, "epa_total_pass"),
    "rush_att": (rushing.rusher_seasons, "rush_att"),
    "rush_yards": (rushing.rusher_seasons, "rush_yards"),
    "epa_rush": (rushing.rusher_seasons, "epa_total_rush"),
    "targets": (receiving.receiver_seasons, "targets"),
    "receptions": (receiving.receiver_seasons, "receptions"),
    "rec_yards": (receiving.receiver_seasons, "rec_yards"),
    "epa_recv": (receiving.receiver_seasons, "epa_total_recv"),
}


@pytest.fixture(scope="module")
def plays(spark):
    return PlayData(spark, data_dir("sf0.01")).charted


@pytest.mark.parametrize("column", sorted(SEASON_TOTALS))
def test_game_rows_sum_to_season_totals(plays, column):
    build, season_column = SEASON_TOTALS[column]
    log = gamelogs.player_game_log(plays)
    summed = (log.groupBy("season", "player_id").agg(F.sum(column).alias("v"))
              .filter(F.col("v") != 0))
    season = (build(plays).select("season", "player_id", F.col(season_column).alias("v"))
              .filter(F.col("v") != 0))
    assert_same(summed, season.toPandas())


def test_one_row_per_player_and_game(plays):
    log = gamelogs.player_game_log(plays)
    assert log.count() == log.select("season", "game_id", "player_id").distinct().count()
    credited = F.col("pass_attempts") + F.col("rush_att") + F.col("targets")
    assert log.filter(credited == 0).count() == 0
