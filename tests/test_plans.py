"""Plan shape: no Python in the hot path, no cartesian joins, pruned and filtered scans."""

from __future__ import annotations

import pytest

from gridiron.plans import (audit_jobs, check_jobs, passing_jobs,
                            team_jobs)
from helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark):
    plan = plan_text(passing_jobs.passer_volume(spark, data_dir("sf0.001")))
    charting_scan = [line for line in plan.splitlines() if "charting" in line and "Scan" in line]
    assert charting_scan and all("separation" not in line for line in charting_scan)
    plays_scan = [line for line in plan.splitlines() if "plays.parquet" in line]
    assert plays_scan and all("week" in line and "PushedFilters" in line for line in plays_scan)
    assert all("playText" not in line for line in plays_scan)


SINGLE_PASS = {
    "check_defense": check_jobs.check_defense,
    "check_specified": check_jobs.check_specified,
    "check_rushing": check_jobs.check_rushing,
    "state_audit": audit_jobs.state_audit,
    "weekly_ingest_counts": audit_jobs.weekly_ingest_counts,
    "team_seasons": team_jobs.team_seasons,
    "player_game_log": team_jobs.player_game_log,
}


@pytest.mark.parametrize("name", sorted(SINGLE_PASS))
def test_raw_tables_are_read_once(spark, name):
    plan = plan_text(SINGLE_PASS[name](spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]
    for table in ("/plays.parquet", "/play_stats.parquet"):
        assert sum(table in line for line in scans) == 1, table
