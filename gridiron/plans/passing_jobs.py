"""Passing jobs: each takes a session and a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators import passing
from gridiron.plans.inputs import PlayData

KEY = passing.KEY


def _passers(spark: SparkSession, root: str, rules: str = "coded", staged: bool = False
             ) -> tuple[PlayData, DataFrame]:
    data = PlayData(spark, root, rules)
    if staged:
        data.stage_charted(passing.PLAY_COLUMNS)
    return data, passing.passer_seasons(data.charted, rules)


def passer_volume(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, completions, yards, touchdowns, interceptions, sacks, dropbacks."""
    _, p = _passers(spark, root)
    return p.select(*KEY, *passing.VOLUME_COLUMNS)


def passer_volume_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Passer volume when sacks are not attempts and cost no passing yards."""
    _, p = _passers(spark, root, "corrected")
    return p.select(*KEY, *passing.VOLUME_COLUMNS)


def passer_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per-attempt and per-dropback rates, EPA and success of each passer-season."""
    _, p = _passers(spark, root)
    return p.select(*KEY, *passing.EFFICIENCY_COLUMNS)


def passer_charted(spark: SparkSession, root: str) -> DataFrame:
    """Charted volume (air yards, yards after catch, pressures) with games and starts."""
    data, p = _passers(spark, root)
    p = passing.with_participation(p, data.first_parts, ["games", "starts"])
    return p.select(*KEY, *passing.CHARTED_COLUMNS)


def passer_tendencies(spark: SparkSession, root: str) -> DataFrame:
    """Scramble, play-action, option, throwaway and screen rates; time to throw."""
    _, p = _passers(spark, root)
    return p.select(*KEY, *passing.TENDENCY_COLUMNS)


def passer_splits(spark: SparkSession, root: str) -> DataFrame:
    """Mean EPA per pass play split by pressure, blitz and down."""
    _, p = _passers(spark, root)
    return p.select(*KEY, *passing.SPLIT_COLUMNS)


def passer_totals_all_plays(spark: SparkSession, root: str) -> DataFrame:
    """Passer production over every play naming a passer, with roster names."""
    data = PlayData(spark, root)
    return passing.passer_totals_all_plays(data.standard, data.stints)


def efficient_passers(spark: SparkSession, root: str) -> DataFrame:
    """Each season's passers ranked by EPA per dropback, with roster names."""
    data, p = _passers(spark, root)
    return passing.efficient_passers(p, data.stints)


def season_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Each season's leader in passing yards and in passing touchdowns."""
    data, p = _passers(spark, root)
    return passing.season_leaders(p, data.stints)


def passing_table(spark: SparkSession, root: str, with_cpoe: bool = True) -> DataFrame:
    """The 48-column passer-season table with labels, participation and cpoe."""
    data, p = _passers(spark, root, staged=with_cpoe)
    cpoe = None
    if with_cpoe:
        from gridiron.operators import models
        cpoe = models.completion_over_expected(data.charted)
    return passing.passing_table(p, data.stints, data.first_parts, cpoe)
