"""Edge cases of landing, attribution, rosters and transfers on small hand-built rows.

All names, ids and values below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridiron.functions.columns import full_name
from gridiron.operators import attribution, checks, ingest, rosters
from gridiron.sources.schemas import (PARTICIPATION, PLAY_STATS, RAW_PLAYS, ROSTER_ENTRIES,
                                      TEAMS)

T0 = dt.datetime(2020, 9, 5, 18, 0, 0)


def play(pid, week=1, landed=T0, gain=3, ptype="Rush", game=7):
    return {"id": pid, "driveId": "d", "gameId": game, "season": 2020, "week": week,
            "driveNumber": 1, "playNumber": 1, "offense": "A", "defense": "B", "home": "A",
            "away": "B", "offenseScore": 0, "defenseScore": 0, "period": 1,
            "offenseTimeouts": 3, "defenseTimeouts": 3, "yardline": 30, "yardsToGoal": 70,
            "down": 1, "distance": 10, "yardsGained": gain, "scoring": False, "playType": ptype,
            "landed_at": landed}


def test_ingest_keeps_latest_delivery_and_regular_weeks(spark):
    later = T0 + dt.timedelta(hours=2)
    rows = [play("a"), play("a"), play("a", landed=later, gain=9), play("b", week=15),
            play("c", week=14)]
    got = {r["play_id"]: r for r in
           ingest.ingest_plays(spark.createDataFrame(rows, RAW_PLAYS)).collect()}
    assert set(got) == {"a", "c"}
    assert got["a"]["yards_gained"] == 9
    # An older delivery arriving afterwards changes nothing.
    rows.append(play("a", landed=T0 - dt.timedelta(days=1), gain=-4))
    again = ingest.ingest_plays(spark.createDataFrame(rows, RAW_PLAYS)).collect()
    assert {r["play_id"]: r["yards_gained"] for r in again} == {"a": 9, "c": 3}


def stat(seq, stype, athlete, name="X", stat_value=1, pid="a"):
    return {"game_id": 7, "play_id": pid, "stat_seq": seq, "team": "A", "athlete_id": athlete,
            "athlete_name": name, "stat_type": stype, "stat": stat_value}


def test_attribution_last_row_wins_even_when_null(spark):
    plays = ingest.ingest_plays(spark.createDataFrame([play("a"), play("z")], RAW_PLAYS))
    stats = spark.createDataFrame([
        stat(1, "RUSH", "r1"), stat(2, "rush", None, name="TEAM"),
        stat(3, "Tackle", "t1"), stat(4, "tackle", "t2"),
        stat(5, "Fumble Recovered", "f1"), stat(6, "Fumble", "ignored"),
        stat(7, "Sack Taken", "q1", stat_value=-4), stat(8, "sack taken", "q1", stat_value=3),
        stat(9, "rush", "ghost", pid="nowhere"),
    ], PLAY_STATS)
    got = {r["play_id"]: r for r in attribution.attribute_plays(plays, stats).collect()}
    assert set(got) == {"a", "z"}
    a = got["a"]
    assert a["rusher_player_id"] is None and a["rusher_player_name"] == "TEAM"
    assert a["tackler_id"] == "t2"
    assert a["fumble"] == 1 and a["fumble_recovery_id"] == "f1"
    assert a["sack"] is None and a["sack_yards"] == 3
    assert got["z"]["rusher_player_id"] is None and got["z"]["fumble"] is None


def test_full_name_trims_spaces_not_tabs(spark):
    df = spark.createDataFrame([(" Ann ", " Lee"), (None, None), ("\tBo", None), (None, "Cy ")],
                               "first string, last string")
    names = [r[0] for r in df.select(full_name("first", "last")).collect()]
    assert names == ["Ann Lee", "", "\tBo", "Cy"]


def test_rosters_join_teams_and_merge_stints(spark):
    teams = spark.createDataFrame([(2020, "t2", "Beta", None), (2020, "t1", "Alpha", "East")],
                                  TEAMS)
    entries = spark.createDataFrame([
        (2020, "Beta", "p1", "Al", "Ray", "Edge ", 1, 2, 70, 200),
        (2020, "Alpha", "p1", "Al", "Ray", "de", 1, 2, 70, 200),
        (2020, "Gamma", "p2", "No", "Team", "CB", 2, 3, 70, 180),
    ], ROSTER_ENTRIES)
    built = rosters.build_rosters(teams, entries)
    assert built.count() == 2
    stints = rosters.merge_stints(built).collect()
    assert len(stints) == 1
    assert (stints[0]["team_id"], stints[0]["teams"], stints[0]["position"]) == ("t1", 2, "de")
    groups = {r["team_id"]: r["position_group"]
              for r in rosters.position_groups(built).collect()}
    assert groups == {"t2": "EDGE", "t1": "EDGE"}


def test_first_participation_keeps_lowest_row_seq(spark):
    parts = spark.createDataFrame([
        {"season": 2020, "player_id": "p", "row_seq": 9, "games": 5},
        {"season": 2020, "player_id": "p", "row_seq": 3, "games": None},
    ], PARTICIPATION)
    r = rosters.first_participation(parts).collect()
    assert len(r) == 1 and r[0]["row_seq"] == 3 and r[0]["games"] is None


def snap(file, name="Sam Doe", year="2023", to="State", **kw):
    base = {"snapshot_file": file, "player_name": name, "position": kw.get("position", "WR"),
            "year": year, "school_transferred_from": "Old U", "school_transferred_to": to}
    base.update({k: v for k, v in kw.items() if k != "position"})
    return base


def test_checks_count_planted_violations(spark):
    df = spark.createDataFrame([
        (2020, "a", 10, 12, 1, 2, -1200), (2020, "a", 5, 3, None, 1, 10),
        (2020, "b", 1, 1, 4, 0, 0),
    ], "season int, player_id string, pass_attempts int, completions int, "
       "pressures_faced int, sacks_taken int, pass_yards int")
    report = {r["rule"]: r["violations"] for r in checks.check_passing(df).collect()}
    assert report == {"completions_gt_attempts": 1, "pressures_lt_sacks": 1}
    keyed = checks.run_checks(df, "passing",
                              {"pass_yards_min": lambda: F.col("pass_yards") < -1000},
                              ["season", "player_id"])
    assert {r["rule"]: r["violations"] for r in keyed.collect()} == {"pass_yards_min": 1,
                                                                     "key_unique": 1}
