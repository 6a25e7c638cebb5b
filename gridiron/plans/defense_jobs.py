"""Defense jobs: each takes a session and a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators import defense
from gridiron.plans.inputs import PlayData


def _defenders(spark: SparkSession, root: str) -> tuple[PlayData, DataFrame]:
    data = PlayData(spark, root)
    return data, defense.defender_seasons(data.charted)


def coverage_allowed(spark: SparkSession, root: str) -> DataFrame:
    """What each primary coverage defender allowed, with rates and passer rating."""
    _, d = _defenders(spark, root)
    return defense.coverage_allowed(d)


def pass_rush_production(spark: SparkSession, root: str) -> DataFrame:
    """Pressures as pass rusher and sacks as charted sacker."""
    _, d = _defenders(spark, root)
    return defense.pass_rush_production(d)


def tackling(spark: SparkSession, root: str) -> DataFrame:
    """Tackles, misses, tackles for loss, stops, fumbles and touchdowns of charted defenders."""
    _, d = _defenders(spark, root)
    return defense.tackling(d)


def ball_production(spark: SparkSession, root: str) -> DataFrame:
    """Interceptions and pass breakups credited in the play stats."""
    return defense.ball_production(PlayData(spark, root).standard)


def defense_epa_saved(spark: SparkSession, root: str) -> DataFrame:
    """Expected points saved in coverage, in total and per defensive snap."""
    data, d = _defenders(spark, root)
    return defense.defense_epa_saved(d, data.first_parts)


def defense_snap_rates(spark: SparkSession, root: str) -> DataFrame:
    """Pressure and win rates per pass-rush snap, stops per run-defense snap."""
    data, d = _defenders(spark, root)
    return defense.defense_snap_rates(d, data.first_parts)


def defense_table(spark: SparkSession, root: str) -> DataFrame:
    """The 38-column defender-season table."""
    data, d = _defenders(spark, root)
    return defense.defense_table(d, data.stints, data.first_parts)
