"""Publishing a player table: rounded rates, small-denominator rates blanked, team filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.functions.columns import round4

# Passing rate -> the count it is divided by.
PASSING_RATE_DENOMINATORS = {
    "completion_pct": "pass_attempts", "yards_per_att": "pass_attempts",
    "adj_yards_per_att": "pass_attempts", "td_rate": "pass_attempts", "int_rate": "pass_attempts",
    "yards_per_dropback": "dropbacks", "sack_rate": "dropbacks", "epa_per_dropback": "dropbacks",
    "success_rate": "pass_attempts", "explosive_pass_rate": "pass_attempts",
}


def publish(table: DataFrame, denominators: dict[str, str], team_ids: list[str] | None = None,
            columns: list[str] | None = None) -> DataFrame:
    """Rates rounded half-up to 4 decimals, null unless their denominator is at least 1.

    ``team_ids`` keeps only players whose ``team_id`` is listed; the list is
    a literal set in the plan, so the filter runs at the scan of the table.
    """
    rows = table
    if team_ids is not None:
        rows = rows.filter(F.col("team_id").isin(list(team_ids)))
    out = []
    for f in rows.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            if f.name in denominators:
                c = F.when(F.col(denominators[f.name]) >= 1, c)
            c = round4(c)
        out.append(c.alias(f.name))
    published = rows.select(*out)
    return published.select(*columns) if columns else published


def metrics(table: DataFrame, name: str) -> DataFrame:
    """The rates of a published table as rows: table_name, season, player_id, team_id, metric, value."""
    rates = [f.name for f in table.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return (table.unpivot(["season", "player_id", "team_id"], rates, "metric", "value")
            .select(F.lit(name).alias("table_name"), "season", "player_id", "team_id", "metric", "value"))
