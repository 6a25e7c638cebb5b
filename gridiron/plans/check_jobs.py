"""Check jobs: build (and where asked, store) a player table, then report its rule violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators import checks, defense, passing, receiving, rushing
from gridiron.operators.checks import report_sql
from gridiron.operators.sqlchain import sql_with
from gridiron.plans import passing_jobs
from gridiron.plans.inputs import PlayData
from gridiron.sources import sinks


def check_passing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the passing table, then check completions and pressures on the stored rows."""
    path = out or sinks.output_path(spark, "passing")
    table = passing_jobs.passing_table(spark, root)
    sinks.write_partitioned_parquet(table, path)
    return checks.check_passing(spark.read.parquet(path))


def check_specified(spark: SparkSession, root: str) -> DataFrame:
    """Yards floor, EPA consistency and key uniqueness of the passer-season rows."""
    data = PlayData(spark, root)
    return checks.check_specified(passing.passer_seasons(data.charted))


def check_rushing(spark: SparkSession, root: str) -> DataFrame:
    """Yards floor, EPA consistency and key uniqueness of the rusher-season rows."""
    data = PlayData(spark, root)
    return checks.check_rushing(rushing.rusher_seasons(data.charted))


def check_receiving(spark: SparkSession, root: str) -> DataFrame:
    """Receivers whose known route count is below their targets."""
    data = PlayData(spark, root)
    receivers = receiving.receiver_usage(receiving.receiver_seasons(data.charted),
                                         data.first_parts)
    return checks.check_receiving(receivers)


def check_defense(spark: SparkSession, root: str) -> DataFrame:
    """Receptions allowed above targets; tackle totals that disagree."""
    data = PlayData(spark, root)
    d = defense.defender_seasons(data.charted)
    return checks.check_defense(d, F.col("_coverage_plays") > 0, F.col("_tackle_plays") > 0)



CHECK_PASSING_SQL = sql_with(passing.PASSER_STEPS, report_sql(
    "passing", "passer_seasons", checks.PASSING_RULES_SQL))
CHECK_SPECIFIED_SQL = sql_with(passing.PASSER_STEPS, report_sql(
    "passing", "passer_seasons", checks.SPECIFIED_RULES_SQL, key=True))
CHECK_RUSHING_SQL = sql_with(rushing.RUSHER_STEPS, report_sql(
    "rushing", "rusher_seasons", checks.RUSHING_RULES_SQL, key=True))
CHECK_RECEIVING_SQL = sql_with(receiving.RECEIVER_STEPS, report_sql(
    "receiving", "receiver_seasons", checks.RECEIVING_RULES_SQL))
CHECK_DEFENSE_SQL = sql_with(defense.DEFENDER_STEPS, " UNION ALL ".join([
    report_sql("defense", "(SELECT * FROM defender_seasons WHERE in_coverage)",
               checks.COVERAGE_RULES_SQL),
    report_sql("defense", "(SELECT * FROM defender_seasons WHERE in_tackling)",
               checks.TACKLING_RULES_SQL)]))
