"""Fitted models against a brute-force fit of the same rows in NumPy.

Each test pulls the (small) model input of the sf0.01 tables to the test
process, solves the problem directly (least squares, or Newton's method for
the logistic model) and compares with what the Spark job returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridiron.functions.columns import is_true
from gridiron.functions.ep import ep_features
from gridiron.operators import models
from gridiron.operators.passing import pass_rows
from gridiron.operators.rushing import carries
from gridiron.plans.inputs import PlayData
from helpers import data_dir


@pytest.fixture(scope="module")
def data(spark):
    return PlayData(spark, data_dir("sf0.01"))


def _design(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    """Intercept, each feature with nulls as 0, and a known-flag per feature."""
    cols = [np.ones(len(pdf))]
    for f in features:
        v = pd.to_numeric(pdf[f], errors="coerce").astype(float)
        cols += [v.fillna(0.0).to_numpy(), v.notna().astype(float).to_numpy()]
    return np.column_stack(cols)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Maximum-likelihood logistic coefficients by plain Newton steps."""
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(x @ beta)))
        step = np.linalg.pinv(x.T @ (x * (p * (1 - p))[:, None])) @ (x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_expected_points_fit_is_least_squares(data):
    standard = models.drive_points(data.standard)
    got = models.fit_expected_points(standard, "drive_points").toPandas()
    d, k, y = ep_features("down", "distance", "yardline_100")
    rows = (standard.filter(F.col("down").between(1, 4) & F.col("distance").isNotNull()
                            & F.col("yardline_100").isNotNull())
            .select("season", d.alias("d"), k.alias("k"), y.alias("y"), "drive_points")
            .toPandas())
    assert sorted(got["season"]) == sorted(rows["season"].unique())
    for _, fit in got.iterrows():
        part = rows[rows["season"] == fit["season"]]
        x = np.column_stack([np.ones(len(part)), part["d"], part["k"], part["y"]])
        want = np.linalg.lstsq(x, part["drive_points"].to_numpy(float), rcond=None)[0]
        assert fit["n"] == len(part)
        assert np.allclose([fit["b0"], fit["b1"], fit["b2"], fit["b3"]], want, atol=1e-7)


def test_drive_points_total_each_drive(data):
    got = models.drive_points(data.standard).select(
        "play_id", "game_id", "drive_id", "points_scored", "next_possession",
        "drive_points").toPandas()
    want = (got.fillna({"points_scored": 0})
            .assign(points=lambda d: d.points_scored * d.next_possession)
            .groupby(["game_id", "drive_id"], dropna=False)["points"].transform("sum"))
    assert len(got) == data.standard.count()
    assert (got["drive_points"].to_numpy() == want.to_numpy()).all()


def test_pooled_fit_shares_slopes_between_seasons(data):
    standard = models.drive_points(data.standard)
    got = models.fit_expected_points(standard, "drive_points", pooled=True).toPandas().sort_values("season")
    d, k, y = ep_features("down", "distance", "yardline_100")
    rows = (standard.filter("down between 1 and 4 and distance is not null and yardline_100 is not null")
            .select("season", d.alias("d"), k.alias("k"), y.alias("y"), "drive_points").toPandas())
    seasons = sorted(rows["season"].unique())
    x = np.column_stack([*(rows["season"] == s for s in seasons), rows["d"], rows["k"], rows["y"]]).astype(float)
    want = np.linalg.lstsq(x, rows["drive_points"].to_numpy(float), rcond=None)[0]
    assert got["season"].tolist() == seasons and got["n"].tolist() == rows.groupby("season").size().tolist()
    assert np.allclose(got["b0"], want[:-3], atol=1e-7)
    assert np.allclose(got[["b1", "b2", "b3"]], want[-3:], atol=1e-7)


def test_fitted_epa_uses_only_the_plays_own_season(data, spark):
    scored = PlayData(spark, data.root, rules="corrected").scored.filter("season in (2020, 2021)").cache()
    got = models.fitted_epa(scored).select("play_id", "season", "ep_before", "ep_after", "epa").toPandas().set_index("play_id")
    alone = models.fitted_epa(scored.filter("season = 2021")).toPandas().set_index("play_id")
    assert len(got) == scored.count()
    assert np.allclose(got.loc[alone.index, "epa"].astype(float), alone["epa"].astype(float), atol=1e-9)
    # Two plays can't determine four coefficients: that season has no values, the other keeps its own.
    few = scored.filter("season = 2021").unionByName(scored.filter("season = 2020").orderBy("play_id").limit(2))
    sparse = models.fitted_epa(few).toPandas()
    assert sparse.loc[sparse["season"] == 2020, ["ep_before", "ep_after", "epa"]].isna().all(axis=None)
    assert np.allclose(sparse[sparse["season"] == 2021].set_index("play_id").loc[alone.index, "epa"].astype(float), alone["epa"].astype(float))
    fit = models.fit_expected_points(models.drive_points(scored), "drive_points").filter("season = 2021").first()
    play = scored.filter("season = 2021 and down = 2 and distance = 10 and yardline_100 = 50").first()
    if play is not None:
        assert got.loc[play.play_id, "ep_before"] == pytest.approx(fit.b0 + 2 * fit.b1 + np.log(11) * fit.b2 + 0.5 * fit.b3)


def test_completion_over_expected_matches_newton_fit(data):
    got = models.completion_over_expected(data.charted).toPandas()
    feats = models.COMPLETION_FEATURES
    rows = (pass_rows(data.charted)
            .filter(~is_true(F.col("sack") == 1) & F.col("receiver_player_id").isNotNull())
            .select("season", F.col("passer_player_id").alias("player_id"),
                    F.coalesce(F.col("complete"), F.lit(0)).cast("double").alias("label"),
                    *feats)
            .toPandas())
    x = _design(rows, feats)
    yv = rows["label"].to_numpy(float)
    rows["p"] = 1.0 / (1.0 + np.exp(-(x @ _logistic(x, yv))))
    want = (rows.groupby(["season", "player_id"])
            .agg(attempts=("label", "size"), completion_rate=("label", "mean"), p=("p", "mean"))
            .reset_index())
    want["cpoe"] = want["completion_rate"] - want["p"]
    merged = got.merge(want, on=["season", "player_id"], suffixes=("", "_want"))
    assert len(merged) == len(got) == len(want)
    assert (merged["attempts"] == merged["attempts_want"]).all()
    assert np.allclose(merged["cpoe"], merged["cpoe_want"], atol=1e-5)
    # With an intercept the residuals sum to zero: attempt-weighted cpoe is 0.
    assert abs((got["cpoe"] * got["attempts"]).sum()) < 1e-6 * got["attempts"].sum()


def test_rush_over_expected_matches_least_squares(data):
    got = models.rush_over_expected(data.charted).toPandas()
    feats = models.RUSH_FEATURES
    rows = carries(data.charted).select("season", "player_id", "yards_gained", *feats).toPandas()
    known = rows[rows["yards_gained"].notna()]
    beta = np.linalg.lstsq(_design(known, feats), known["yards_gained"].to_numpy(float),
                           rcond=None)[0]
    rows["expected"] = np.where(rows["yards_gained"].notna(), _design(rows, feats) @ beta, 0.0)
    want = (rows.groupby(["season", "player_id"])
            .agg(rush_att=("expected", "size"), rush_yards=("yards_gained", "sum"),
                 expected=("expected", "sum"))
            .reset_index())
    want["yoe"] = (want["rush_yards"] - want["expected"]) / want["rush_att"]
    merged = got.merge(want, on=["season", "player_id"], suffixes=("", "_want"))
    assert len(merged) == len(got) == len(want)
    assert (merged["rush_yards"] == merged["rush_yards_want"]).all()
    assert np.allclose(merged["yards_over_expected_per_att"], merged["yoe"], atol=1e-5)
