"""Twelve worked plays: next state, EP, EPA and the passer and rusher totals built on them.

The plays, stat lines and athletes below are made up for the test; their
expected values follow from the formulas of the standard-play rules.
"""

from __future__ import annotations

import datetime as dt

import pytest

from gridiron.operators import attribution, ingest, passing, rushing, standard
from gridiron.operators.charting import charted_plays
from gridiron.sources.schemas import CHARTING, PLAY_STATS, RAW_PLAYS

# (playType, down, distance, yardsToGoal, gain, stat lines as (type, athlete, stat))
PLAYS = [
    ("Pass Reception", 1, 10, 75, 25, [("Completion", "P1", 1), ("Reception", "R1", 25)]),
    ("Pass Incompletion", 1, 10, 50, 0, [("Incompletion", "P1", 1), ("Target", "R1", 1)]),
    ("Sack", 2, 10, 50, -7, [("Sack Taken", "P1", -7), ("Sack", "D1", 1)]),
    ("Passing Touchdown", 1, 10, 20, 20, [("Completion", "P1", 1), ("Reception", "R1", 20),
                                          ("Touchdown", "R1", 1)]),
    ("Pass Interception Return", 3, 8, 70, 0, [("Interception Thrown", "P1", 1),
                                               ("Interception", "D2", 1)]),
    ("Interception Return Touchdown", 2, 5, 60, 0, [("Interception Thrown", "P1", 1),
                                                    ("Interception", "D2", 1),
                                                    ("Touchdown", "D2", 1)]),
    ("Rush", 2, 2, 12, 5, [("Rush", "B1", 5)]),
    ("Rush", 4, 3, 40, 1, [("Rush", "B1", 1)]),
    ("Safety", 1, 10, 99, -1, []),
    ("Punt", 4, 9, 65, 0, []),
    ("Field Goal Good", 4, 5, 15, 0, []),
    ("Kickoff", 0, 0, 65, 0, []),
]

# (next_possession, next_down, next_distance, next_yardline_100, ep_before, ep_after, epa)
EXPECTED = [
    (1, 1, 10, 50, -1.708106, 0.041894, 1.750000),
    (1, 2, 10, 50, 0.041894, -0.658106, -0.700000),
    (1, 3, 17, 57, -0.658106, -2.291335, -1.633229),
    (1, None, None, None, 2.141894, 0.041894, 4.900000),
    (-1, 1, 10, 70, -2.577502, -1.358106, 3.935608),
    (-1, None, None, None, -0.812584, 0.041894, -6.229311),
    (1, 1, 7, 7, 3.171249, 3.338503, 0.167254),
    (-1, 1, 10, 39, -0.447665, 0.811894, -0.364229),
    (1, None, None, None, -3.388106, 0.041894, 1.430000),
    (1, None, None, None, -3.022327, 0.041894, 3.064221),
    (1, None, None, None, 0.937416, 0.041894, -0.895522),
    (1, 0, 0, 65, 1.150000, 1.150000, 0.000000),
]

LANDED = dt.datetime(2019, 9, 1, 12, 0, 0)


def raw_tables(spark):
    plays, stats = [], []
    seq = 0
    for i, (ptype, down, dist, ytg, gain, lines) in enumerate(PLAYS, start=1):
        plays.append({"id": f"p{i:02d}", "driveId": "d1", "gameId": 1, "season": 2019, "week": 1,
                      "driveNumber": 1, "playNumber": i, "offense": "Home U",
                      "defense": "Away St", "home": "Home U", "away": "Away St",
                      "offenseScore": 0, "defenseScore": 0, "period": 1,
                      "offenseTimeouts": 3, "defenseTimeouts": 3, "yardline": 100 - ytg,
                      "yardsToGoal": ytg, "down": down, "distance": dist, "yardsGained": gain,
                      "scoring": False, "playType": ptype, "landed_at": LANDED})
        for stat_type, athlete, stat in lines:
            seq += 1
            stats.append({"game_id": 1, "play_id": f"p{i:02d}", "stat_seq": seq,
                          "team": "Home U", "athlete_id": athlete, "athlete_name": athlete,
                          "stat_type": stat_type, "stat": stat})
    return spark.createDataFrame(plays, RAW_PLAYS), spark.createDataFrame(stats, PLAY_STATS)


@pytest.fixture(scope="module")
def scored(spark):
    plays, stats = raw_tables(spark)
    attributed = attribution.attribute_plays(ingest.ingest_plays(plays), stats)
    return standard.with_epa(standard.standardize_plays(attributed))


@pytest.fixture(scope="module")
def charted(spark, scored):
    return charted_plays(scored, spark.createDataFrame([], CHARTING))


def test_next_state_and_epa(scored):
    got = {r["play_id"]: r for r in scored.collect()}
    for i, want in enumerate(EXPECTED, start=1):
        r = got[f"p{i:02d}"]
        assert (r["next_possession"], r["next_down"], r["next_distance"],
                r["next_yardline_100"]) == want[:4], i
        for name, value in zip(["ep_before", "ep_after", "epa"], want[4:]):
            assert r[name] == pytest.approx(value, abs=1e-6), (i, name)


def test_passer_on_plays_one_to_six(charted):
    p = passing.passer_seasons(charted).collect()
    assert len(p) == 1
    r = p[0]
    assert r["player_id"] == "P1"
    assert (r["pass_attempts"], r["completions"], r["pass_yards"], r["pass_td"],
            r["interceptions"], r["sacks_taken"], r["dropbacks"]) == (6, 2, 38, 2, 2, 1, 7)
    for name, value in {"adj_yards_per_att": -2.0, "sack_rate": 0.142857,
                        "epa_total_pass": 2.023068, "epa_per_dropback": 0.289010,
                        "success_rate": 0.5, "explosive_pass_rate": 0.333333}.items():
        assert r[name] == pytest.approx(value, abs=1e-6), name


def test_passer_corrected(spark):
    plays, stats = raw_tables(spark)
    attributed = attribution.attribute_plays(ingest.ingest_plays(plays), stats)
    scored = standard.with_epa(standard.standardize_plays(attributed, "corrected"),
                               rules="corrected")
    r = passing.passer_seasons(charted_plays(scored, spark.createDataFrame([], CHARTING)),
                               "corrected").collect()[0]
    assert (r["pass_attempts"], r["pass_yards"], r["pass_td"], r["dropbacks"]) == (5, 45, 1, 6)


def test_corrected_turnover_and_touchdown(spark):
    plays, stats = raw_tables(spark)
    attributed = attribution.attribute_plays(ingest.ingest_plays(plays), stats)
    scored = standard.with_epa(standard.standardize_plays(attributed, "corrected"),
                               rules="corrected")
    got = {r["play_id"]: r for r in scored.collect()}
    assert got["p05"]["next_yardline_100"] == 30
    assert got["p05"]["next_down"] == 1 and got["p05"]["next_distance"] == 10
    assert got["p04"]["epa"] == pytest.approx(7 - 2.141894, abs=1e-6)
    assert got["p11"]["points_scored"] == 3


def test_rusher_on_plays_seven_and_eight(charted):
    r = rushing.rusher_seasons(charted).collect()
    assert len(r) == 1
    r = r[0]
    assert (r["rush_att"], r["rush_yards"], r["fumbles"]) == (2, 6, 0)
    assert r["rpo_carry_rate"] is None
    for name, value in {"epa_total_rush": -0.196976, "epa_per_rush": -0.098488,
                        "success_rate": 0.5, "epa_rush_early": 0.167254,
                        "epa_rush_short": 0.167254, "epa_rush_red_zone": 0.167254}.items():
        assert r[name] == pytest.approx(value, abs=1e-6), name


def test_attribution_flags_are_one_or_null(scored):
    got = {r["play_id"]: r for r in scored.collect()}
    assert got["p02"]["complete"] is None
    assert got["p01"]["complete"] == 1
    assert got["p03"]["sack"] == 1 and got["p03"]["sack_yards"] == -7
    assert got["p07"]["interception"] is None
