"""Models fitted on the plays: expected points, completion and rushing yards.

* ``fit_expected_points`` fits the four coefficients of the linear EP model
  by exact least squares.  One grouped aggregate per season collects the
  sufficient statistics (the 4x4 cross-product matrix and the 4-vector of
  feature-label products); the tiny systems are then solved in a
  grouped pandas function.  One pass over the plays, whatever their number,
  and only 14 numbers per season ever meet Python.
* ``completion_over_expected`` and ``rush_over_expected`` fit Spark ML
  models (a binomial GLM with the logit link, solved by iteratively
  reweighted least squares, and linear least squares, both with an
  intercept) on features the caller names, then compare each player's
  actual outcome with the summed predictions over their plays.  IRLS is
  Newton's method: each pass over the data is one distributed aggregate of
  a small weighted normal-equation system, it converges in a handful of
  passes, and it stops at the exact optimum rather than wherever a line
  search gives up.  With an intercept the residuals sum to
  zero, so the attempt-weighted mean of either metric is zero.  The model
  input is staged as a written table first, so the optimizer's passes read
  compact Parquet rather than recomputing attribution and joins each time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.functions.columns import is_true
from gridiron.functions.ep import ep_features
from gridiron.operators.passing import pass_rows
from gridiron.operators.players import KEY
from gridiron.operators.rushing import carries
from gridiron.sources.sinks import stage

EP_FEATURES = ["down", "distance", "yardline_100"]
COEFFICIENTS = ["b0", "b1", "b2", "b3"]
FIT_SCHEMA = T.StructType([T.StructField("season", T.IntegerType()),
                           *[T.StructField(b, T.DoubleType()) for b in COEFFICIENTS],
                           T.StructField("n", T.LongType())])

# A tiny ridge penalty keeps the fits well posed when missing-value flags are
# collinear.  Spark ML never penalizes the intercept, so the fitted values still
# average to the observed mean, which is what makes the "over expected"
# metrics average to zero.
RIDGE = 1e-6

# Default model inputs; a missing value becomes 0 beside a 0/1 "known" flag.
COMPLETION_FEATURES = ["down", "distance", "yardline_100", "air_yards", "pressure", "blitz",
                       "play_action_flag", "screen_pass_flag"]
RUSH_FEATURES = ["down", "distance", "yardline_100", "defenders_in_box", "rpo", "read_option"]


def drive_points(standard: DataFrame) -> DataFrame:
    """Adds ``drive_points``: the points the drive brought its offense, a label for EP fits.

    Points on plays that change possession count for the other team, so a returned
    interception is negative.  Field goals count only under the corrected rules.

    Drive totals are a grouped aggregate (combined before the shuffle) joined
    back on the drive, rather than a window: a window would sort a whole
    drive in one task, while adaptive execution can split a join partition
    that one drive makes too large.  Plays of a game without a drive id
    count as one drive, as they would in a window.
    """
    totals = (standard.groupBy(F.col("game_id").alias("_g"), F.col("drive_id").alias("_d"))
              .agg(F.sum(F.coalesce(F.col("points_scored") * F.col("next_possession"), F.lit(0))).cast("double")
                   .alias("drive_points")))
    same_drive = (F.col("game_id").eqNullSafe(F.col("_g"))
                  & F.col("drive_id").eqNullSafe(F.col("_d")))
    return standard.join(totals, same_drive, "left").drop("_g", "_d")


def fit_expected_points(standard: DataFrame, label: str, pooled: bool = False) -> DataFrame:
    """Least-squares EP coefficients per season for ``label``.

    Features are those of the EP model: the down clamped to 1..4,
    ln(1 + distance) with distance raised to at least 0, and
    (100 - yardline)/100 with the yardline clamped to 0..100.  Plays with a
    down outside 1..4 or a null feature or label are left out.

    With ``pooled``, all seasons share the three slopes and each keeps an
    intercept of its own.  Coefficients that the plays don't determine (a season
    whose plays all look alike) are null.
    """
    rows = standard.filter(F.col("down").between(1, 4)
                           & F.col("distance").isNotNull() & F.col("yardline_100").isNotNull()
                           & F.col(label).isNotNull())
    d, k, y = ep_features("down", "distance", "yardline_100")
    xs = [F.lit(1.0), d, k, y]
    feats = rows.select("season", *[x.alias(f"f{i}") for i, x in enumerate(xs)],
                        F.col(label).cast("double").alias("label"))
    sums = [F.sum(F.col(f"f{i}") * F.col(f"f{j}")).alias(f"x{i}{j}")
            for i in range(4) for j in range(i, 4)]
    sums += [F.sum(F.col(f"f{i}") * F.col("label")).alias(f"y{i}") for i in range(4)]
    stats = feats.groupBy("season").agg(F.count(F.lit(1)).alias("n"), *sums)

    # Defined here so it travels to the Python workers by value.
    def solve(group: pd.DataFrame) -> pd.DataFrame:
        # Unknowns: an intercept per season of the group, then the three slopes.
        n = len(group)
        xtx, xty = np.zeros((n + 3, n + 3)), np.zeros(n + 3)
        for s, row in enumerate(group.to_dict("records")):
            at = [s, n, n + 1, n + 2]
            for i in range(4):
                xty[at[i]] += row[f"y{i}"]
                for j in range(4):
                    xtx[at[i], at[j]] += row[f"x{min(i, j)}{max(i, j)}"]
        scale = np.sqrt(np.diag(xtx).clip(1e-300))
        known = np.linalg.matrix_rank(xtx / np.outer(scale, scale), tol=1e-9) == n + 3
        beta = np.linalg.solve(xtx, xty) if known else np.full(n + 3, np.nan)
        return pd.DataFrame({"season": group["season"].astype("Int32"), "b0": beta[:n], "b1": beta[n],
                             "b2": beta[n + 1], "b3": beta[n + 2], "n": group["n"]}).replace({np.nan: None})

    # One row per season: a pooled fit gathers these few rows in one group.
    return stats.groupBy(*([] if pooled else ["season"])).applyInPandas(solve, FIT_SCHEMA)


def fitted_epa(scored: DataFrame) -> DataFrame:
    """EPA of every play by an EP model fitted on the plays of its own season.

    ``scored`` are standard plays under the corrected rules.  The label is the
    play's ``drive_points``.  A season whose plays don't determine the model has
    null values.  The coefficients, one row per season, are joined back to the plays.
    """
    fit = fit_expected_points(drive_points(scored), "drive_points").drop("n")

    def expected(down: str, distance: str, yardline: str):
        d, k, y = ep_features(down, distance, yardline)
        return F.col("b0") + F.col("b1") * d + F.col("b2") * k + F.col("b3") * y

    before = expected("down", "distance", "yardline_100")
    after = F.when(F.col("_terminal"), F.when(F.col("b0").isNotNull(), F.lit(0.0))).otherwise(
        expected("next_down", "next_distance", "next_yardline_100"))
    return (scored.drop("ep_before", "ep_after", "epa").join(fit, "season", "left")
            .withColumn("ep_before", before).withColumn("ep_after", after)
            .withColumn("epa", F.col("next_possession") * (F.coalesce("points_scored", F.lit(0)) + F.col("ep_after"))
                        - F.col("ep_before"))
            .drop(*COEFFICIENTS))


def model_inputs(df: DataFrame, features: list[str]) -> tuple[DataFrame, list[str]]:
    """Features as doubles with nulls as 0, plus a known-flag per feature that has nulls."""
    cols, names = [], []
    for f in features:
        cols.append(F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f"_x_{f}"))
        cols.append(F.col(f).isNotNull().cast("double").alias(f"_k_{f}"))
        names += [f"_x_{f}", f"_k_{f}"]
    return df.select("*", *cols), names


def completion_over_expected(charted: DataFrame,
                             features: list[str] = COMPLETION_FEATURES) -> DataFrame:
    """Completion rate minus mean fitted completion probability per passer-season.

    Attempts are pass rows with a receiver and no sack.  The model is a
    logistic regression with an intercept (Spark ML's binomial GLM, fitted by
    IRLS to a tolerance of 1e-9).
    """
    attempts = (pass_rows(charted)
                .filter(~is_true(F.col("sack") == 1) & F.col("receiver_player_id").isNotNull())
                .withColumnRenamed("passer_player_id", "player_id")
                .withColumn("label", F.coalesce(F.col("complete"), F.lit(0)).cast("double")))
    data, names = model_inputs(attempts, features)
    data = stage(data.select(*KEY, "label", *names), "completion_model_input")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        GeneralizedLinearRegression(family="binomial", link="logit", regParam=RIDGE,
                                    tol=1e-9, maxIter=50, fitIntercept=True)])
    scored = pipeline.fit(data).transform(data)
    return (scored.select(*KEY, "label", F.col("prediction").alias("p"))
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).cast("long").alias("attempts"),
                 F.avg("label").alias("completion_rate"),
                 (F.avg("label") - F.avg("p")).alias("cpoe")))


def rush_over_expected(charted: DataFrame, features: list[str] = RUSH_FEATURES) -> DataFrame:
    """Rushing yards over a linear model's expected yards, per attempt, per rusher-season.

    The model (least squares with an intercept, Spark ML's normal-equation
    solver) is fitted on carries with a known gain; the expected yards of
    those carries are subtracted from the rusher's yards.
    """
    rows = carries(charted)
    data, names = model_inputs(rows, features)
    data = stage(data.select(*KEY, "yards_gained", *names), "rush_model_input")
    known = data.filter(F.col("yards_gained").isNotNull()).withColumn(
        "label", F.col("yards_gained").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LinearRegression(solver="normal", regParam=RIDGE, fitIntercept=True)])
    model = pipeline.fit(known)
    scored = model.transform(data)
    expected = F.when(F.col("yards_gained").isNotNull(), F.col("prediction"))
    return (scored.groupBy(*KEY)
            .agg(F.count(F.lit(1)).cast("long").alias("rush_att"),
                 F.coalesce(F.sum("yards_gained"), F.lit(0)).cast("long").alias("rush_yards"),
                 F.coalesce(F.sum(expected), F.lit(0.0)).alias("_expected"))
            .select(*KEY, "rush_att", "rush_yards",
                    F.try_divide(F.col("rush_yards") - F.col("_expected"),
                                 F.col("rush_att").cast("double"))
                    .alias("yards_over_expected_per_att")))
