"""Receiving jobs: each takes a session and a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators import receiving
from gridiron.operators.players import KEY
from gridiron.plans.inputs import PlayData


def _receivers(spark: SparkSession, root: str, staged: bool = False
               ) -> tuple[PlayData, DataFrame]:
    data = PlayData(spark, root)
    if staged:
        data.stage_charted(receiving.PLAY_COLUMNS)
    return data, receiving.receiver_seasons(data.charted)


def receiver_volume(spark: SparkSession, root: str) -> DataFrame:
    """Targets, catches, yards, touchdowns, drops, charted depth and per-target rates."""
    _, r = _receivers(spark, root)
    return r.select(*KEY, *receiving.VOLUME_COLUMNS)


def receiver_epa_depth(spark: SparkSession, root: str) -> DataFrame:
    """EPA, success and explosive rates over targets; mean EPA deep and short."""
    _, r = _receivers(spark, root)
    return r.select(*KEY, *receiving.EPA_DEPTH_COLUMNS)


def receiver_usage(spark: SparkSession, root: str) -> DataFrame:
    """Targets and yards per route run and targets per game."""
    data, r = _receivers(spark, root)
    return receiving.receiver_usage(r, data.first_parts).select(*KEY, *receiving.USAGE_COLUMNS)


def receiver_alignment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Alignment and coverage shares, EPA against man and zone, mean separation."""
    _, r = _receivers(spark, root)
    return r.select(*KEY, *receiving.ALIGNMENT_COLUMNS)


def team_target_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of the team's pass attempts and air yards."""
    data, r = _receivers(spark, root, staged=True)
    return receiving.team_target_shares(data.charted, r)


def receiving_table(spark: SparkSession, root: str) -> DataFrame:
    """The 43-column receiver-season table."""
    data, r = _receivers(spark, root, staged=True)
    return receiving.receiving_table(data.charted, r, data.stints, data.first_parts)
