"""Model jobs: each takes a session and a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators import models
from gridiron.plans.inputs import PlayData


def fit_expected_points(spark: SparkSession, root: str, label: str = "drive_points",
                        pooled: bool = False) -> DataFrame:
    """EP coefficients per season by least squares on ``label``; pooled seasons share their slopes.

    The default label is the points the play's drive brought its offense, under
    the corrected rules; any numeric standard-play column may be named.
    """
    standard = PlayData(spark, root, rules="corrected").standard
    if label == "drive_points":
        standard = models.drive_points(standard)
    return models.fit_expected_points(standard, label, pooled)


def fitted_epa(spark: SparkSession, root: str) -> DataFrame:
    """Expected points and EPA of every play by the model of its own season."""
    plays = PlayData(spark, root, rules="corrected").standard
    return models.fitted_epa(plays).select("play_id", "season", "ep_before", "ep_after", "epa")


def completion_over_expected(spark: SparkSession, root: str,
                             features: list[str] = models.COMPLETION_FEATURES) -> DataFrame:
    """Completion rate over a logistic model's expectation, per passer-season."""
    return models.completion_over_expected(PlayData(spark, root).charted, features)


def rush_over_expected(spark: SparkSession, root: str,
                       features: list[str] = models.RUSH_FEATURES) -> DataFrame:
    """Rushing yards over a linear model's expectation per attempt, per rusher-season."""
    return models.rush_over_expected(PlayData(spark, root).charted, features)
