"""Rushing jobs: each takes a session and a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators import rushing
from gridiron.operators.players import KEY
from gridiron.plans.inputs import PlayData


def _rushers(spark: SparkSession, root: str) -> tuple[PlayData, DataFrame]:
    data = PlayData(spark, root)
    return data, rushing.rusher_seasons(data.charted)


def rusher_volume(spark: SparkSession, root: str) -> DataFrame:
    """Carries, yards, touchdowns, lost fumbles, contact stats and per-carry rates."""
    data, r = _rushers(spark, root)
    return rushing.rusher_volume(r, data.first_parts)


def rusher_epa(spark: SparkSession, root: str) -> DataFrame:
    """EPA, success and explosive rates, and mean EPA early, short and in the red zone."""
    _, r = _rushers(spark, root)
    return r.select(*KEY, *rushing.EPA_COLUMNS)


def rusher_scheme_box(spark: SparkSession, root: str) -> DataFrame:
    """Option shares and light- and heavy-box carry shares."""
    _, r = _rushers(spark, root)
    return r.select(*KEY, *rushing.SCHEME_COLUMNS)


def rushing_table(spark: SparkSession, root: str, with_model: bool = True) -> DataFrame:
    """The 31-column rusher-season table, with yards over expected."""
    data = PlayData(spark, root)
    if with_model:
        # The rusher aggregate and the model both read the plays.
        data.stage_charted(rushing.PLAY_COLUMNS)
    r = rushing.rusher_seasons(data.charted)
    over = None
    if with_model:
        from gridiron.operators import models
        over = models.rush_over_expected(data.charted)
    return rushing.rushing_table(r, data.stints, data.first_parts, over)
