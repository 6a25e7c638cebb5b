"""The score that follows a play: a target for expected points, their calibration, and fourth-down choices."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.operators.models import RIDGE, fitted_epa, model_inputs
from gridiron.operators.sqlchain import chain, sql_with
from gridiron.operators.standard import CORRECTED_SCORED_STEPS
from gridiron.sources.sinks import stage

FOURTH_DOWN_FEATURES = ["yardline_100", "distance", "yardline_squared", "log_distance", "period"]
CHOICES = ("field_goal", "punt", "go")


def next_scores(standard: DataFrame) -> DataFrame:
    """Adds the next score of the half at or after each play, seen from the play's offense.

    ``scoring_play_id`` and ``plays_until`` are null and ``next_points`` is 0 when nobody scores any
    more.  Periods 1 and 2 are a half, 3 and 4 another, and any other period stands by itself.  A
    half's plays (some hundred) are ordered by number, then id.
    """
    net = F.coalesce(F.col("next_possession") * F.col("points_scored"), F.lit(0))
    half = F.when(F.col("period").isin(1, 2), 1).when(F.col("period").isin(3, 4), 3).otherwise(F.col("period"))
    order = Window.partitionBy("game_id", "_half").orderBy("play_number", "play_id")
    score = F.when(F.col("_net") != 0, F.struct("play_id", "offense", F.col("_net").alias("net"), F.col("_place").alias("place")))
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    points = F.when(F.col("_next.offense").eqNullSafe(F.col("offense")), F.col("_next.net")).otherwise(-F.col("_next.net"))
    return (standard.withColumn("_net", net).withColumn("_half", half).withColumn("_place", F.row_number().over(order))
            .withColumn("_next", F.first(score, ignorenulls=True).over(after))
            .withColumn("scoring_play_id", F.col("_next.play_id"))
            .withColumn("next_points", F.when(F.col("_next").isNull(), 0).otherwise(points).cast("int"))
            .withColumn("plays_until", (F.col("_next.place") - F.col("_place")).cast("long"))
            .drop("_net", "_half", "_place", "_next"))


def expected_points_calibration(scored: DataFrame) -> DataFrame:
    """Mean expected points beside the mean next score, by season, model and ten yards of field.

    ``coded`` is the stock model, ``fitted`` the model of the play's own season; ``rmse`` is the root mean
    squared difference per play.  ``band`` 0 means 0 to 9 yards from the goal; an unknown yardline has a band of its own.
    """
    plays = next_scores(scored.withColumn("_coded", F.col("ep_before")))
    plays = fitted_epa(plays).filter(F.col("down").between(1, 4))
    models = F.array(*[F.struct(F.lit(name).alias("model"), F.col(ep).alias("ep")) for name, ep in (("coded", "_coded"), ("fitted", "ep_before"))])
    band = (F.floor(F.col("yardline_100") / 10) * 10).cast("int")
    return (plays.select("season", band.alias("band"), "next_points", F.inline(models)).filter("ep is not null")
            .groupBy("season", "model", "band")
            .agg(F.count(F.lit(1)).alias("plays"), F.avg("ep").alias("mean_ep"), F.avg("next_points").alias("mean_next_points"),
                 F.sqrt(F.avg(F.pow(F.col("ep") - F.col("next_points"), F.lit(2.0)))).alias("rmse")))


def fourth_down_decisions(standard: DataFrame) -> DataFrame:
    """What a field goal, a punt and going for it are worth on every fourth down, and which is best.

    The value of a choice is its expected next score, by least squares over the fourth downs on
    which it was made, from field position, distance and period.  Choices nobody made have null values.
    """
    choice = (F.when(F.col("fg_attempt") == 1, "field_goal").when(F.col("punt_attempt") == 1, "punt")
              .when((F.col("is_pass") == 1) | (F.col("is_rush") == 1), "go"))
    yards, distance = F.col("yardline_100").cast("double"), F.greatest(F.col("distance"), F.lit(0)).cast("double")
    plays = (next_scores(standard).filter("down = 4").withColumn("choice", choice)
             .withColumn("yardline_squared", yards * yards / 100).withColumn("log_distance", F.log1p(distance)))
    data, names = model_inputs(plays, FOURTH_DOWN_FEATURES)
    data = stage(data.select("play_id", "season", "choice", F.col("next_points").cast("double").alias("label"), *names), "fourth_downs")
    made = {r.choice for r in data.select("choice").distinct().collect()}  # three choices at most
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                             LinearRegression(solver="normal", regParam=RIDGE)])
    for name in CHOICES:
        value = F.lit(None).cast("double")
        if name in made:
            data = model.fit(data.filter(F.col("choice") == name)).transform(data).drop("features")
            value = F.col("prediction")
        data = data.withColumn(f"value_{name}", value).drop("prediction")
    values = [F.col(f"value_{name}") for name in CHOICES]
    top = F.greatest(*values)
    best = F.coalesce(*[F.when(v == top, name) for v, name in zip(values, CHOICES)])
    own = F.coalesce(*[F.when(F.col("choice") == name, v) for v, name in zip(values, CHOICES)])
    return data.select("play_id", "season", "choice", *[f"value_{name}" for name in CHOICES], best.alias("best"),
                       (top - own).alias("points_lost"))


# ---------------------------------------------------------------- SQL forms

NEXT_SCORE_STEPS = chain(CORRECTED_SCORED_STEPS, [("halves", """
SELECT s.*, coalesce(s.next_possession * s.points_scored, 0) AS net,
       CASE WHEN p.period IN (1, 2) THEN 1 WHEN p.period IN (3, 4) THEN 3 ELSE p.period END AS half
FROM corrected_scored_plays s JOIN ingested_plays p ON p.play_id = s.play_id
"""), ("numbered", """
SELECT *, row_number() OVER (PARTITION BY game_id, half ORDER BY play_number, play_id) AS place FROM halves
"""), ("next_scores", """
SELECT a.*, b.play_id AS scoring_play_id,
       CAST(CASE WHEN b.play_id IS NULL THEN 0 WHEN b.offense = a.offense THEN b.net ELSE -b.net END AS INTEGER) AS next_points,
       b.place - a.place AS plays_until
FROM numbered a ASOF LEFT JOIN (SELECT * FROM numbered WHERE net <> 0) b
  ON a.game_id = b.game_id AND a.half = b.half AND a.place <= b.place
""")])

NEXT_SCORE_POINTS_SQL = sql_with(NEXT_SCORE_STEPS, """
SELECT play_id, game_id, season, scoring_play_id, next_points, plays_until FROM next_scores
""")
CODED_CALIBRATION_SQL = sql_with(NEXT_SCORE_STEPS, """
SELECT season, 'coded' AS model, CAST(floor(yardline_100 / 10) * 10 AS INTEGER) AS band, count(*) AS plays,
       avg(ep_before) AS mean_ep, avg(next_points) AS mean_next_points, sqrt(avg((ep_before - next_points) ** 2)) AS rmse
FROM next_scores WHERE down BETWEEN 1 AND 4 GROUP BY season, band
""")
