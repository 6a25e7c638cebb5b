"""Rusher-season metrics.

A carry is a play typed as a rush that names a rusher.  Every rushing
metric is an expression in **one** grouped aggregate over carries keyed by
(season, player_id); rates come from the totals afterwards, and the
queries that need a subset select it, letting Catalyst prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import mean_where, ratio, share, total
from gridiron.operators.charting import CHARTED_STEPS
from gridiron.operators.players import (KEY, LABEL_TYPES, conform, div_sql, role_rows,
                                        with_labels, with_participation)
from gridiron.operators.rosters import PARTICIPATION_STEPS
from gridiron.operators.sqlchain import chain, sql_with

VOLUME_COLUMNS = ["games", "snaps", "rush_att", "rush_yards", "rush_td", "fumbles",
                  "yards_before_contact", "broken_tackles", "forced_missed_tackles",
                  "yards_per_carry", "td_rate", "fumble_rate"]
EPA_COLUMNS = ["epa_total_rush", "epa_per_rush", "success_rate", "explosive_rush_rate",
               "epa_rush_early", "epa_rush_short", "epa_rush_red_zone"]
SCHEME_COLUMNS = ["rpo_carry_rate", "read_option_rate", "att_light_box_rate",
                  "att_heavy_box_rate"]

RUSHING_TABLE_COLUMNS = [
    "season", "player_id", "player_name", "team_id", "team_name", "conference", "position",
    "games", "snaps", "rush_att", "rush_yards", "rush_td", "fumbles", "yards_before_contact",
    "broken_tackles", "forced_missed_tackles", "yards_per_carry", "td_rate", "fumble_rate",
    "epa_total_rush", "epa_per_rush", "success_rate", "explosive_rush_rate", "rpo_carry_rate",
    "read_option_rate", "yards_over_expected_per_att", "epa_rush_early", "epa_rush_short",
    "epa_rush_red_zone", "att_light_box_rate", "att_heavy_box_rate",
]
RUSHING_TYPES = {**LABEL_TYPES, **{c: "long" for c in [
    "games", "snaps", "rush_att", "rush_yards", "rush_td", "fumbles", "yards_before_contact",
    "broken_tackles", "forced_missed_tackles"]}}

# Charted play columns that the rushing table and its model read.
PLAY_COLUMNS = [
    "season", "down", "distance", "yardline_100", "yards_gained", "rusher_player_id", "is_rush",
    "touchdown", "epa", "rpo", "read_option", "fumble_lost", "yards_before_contact",
    "broken_tackles", "forced_missed_tackles", "defenders_in_box",
]


def carries(plays: DataFrame) -> DataFrame:
    """Plays typed as rushes that name a rusher, keyed by player_id."""
    return role_rows(plays, "rusher_player_id", F.col("is_rush") == 1)


def rusher_seasons(charted: DataFrame) -> DataFrame:
    """Every rushing total and rate per (season, player_id), before labels."""
    c = F.col
    agg = carries(charted).groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("long").alias("rush_att"),
        total("yards_gained").alias("rush_yards"),
        total("touchdown").alias("rush_td"),
        total("fumble_lost").alias("fumbles"),
        total("yards_before_contact").alias("yards_before_contact"),
        total("broken_tackles").alias("broken_tackles"),
        total("forced_missed_tackles").alias("forced_missed_tackles"),
        F.coalesce(F.sum("epa"), F.lit(0.0)).alias("epa_total_rush"),
        share(c("epa") > 0).alias("success_rate"),
        share(c("yards_gained") >= 10).alias("explosive_rush_rate"),
        mean_where(c("down").isin(1, 2), "epa").alias("epa_rush_early"),
        mean_where(c("distance") <= 2, "epa").alias("epa_rush_short"),
        mean_where(c("yardline_100") <= 20, "epa").alias("epa_rush_red_zone"),
        F.avg("rpo").alias("rpo_carry_rate"),
        F.avg("read_option").alias("read_option_rate"),
        share(c("defenders_in_box") <= 6).alias("att_light_box_rate"),
        share(c("defenders_in_box") >= 7).alias("att_heavy_box_rate"),
    )
    return agg.select(
        "*",
        ratio("rush_yards", "rush_att").alias("yards_per_carry"),
        ratio("rush_td", "rush_att").alias("td_rate"),
        ratio("fumbles", "rush_att").alias("fumble_rate"),
        ratio("epa_total_rush", "rush_att").alias("epa_per_rush"),
    )


def rusher_volume(rushers: DataFrame, first_parts: DataFrame) -> DataFrame:
    return with_participation(rushers, first_parts, ["games", "snaps"]).select(
        *KEY, *VOLUME_COLUMNS)


def rushing_table(rushers: DataFrame, stints: DataFrame, first_parts: DataFrame | None,
                  over_expected: DataFrame | None = None) -> DataFrame:
    """The 31-column rusher-season table."""
    df = with_labels(rushers, stints, ["player_name", "team_id", "team_name", "conference",
                                       "position"])
    if first_parts is not None:
        df = with_participation(df, first_parts, ["games", "snaps"])
    if over_expected is not None:
        df = df.join(over_expected.select(*KEY, "yards_over_expected_per_att"), KEY, "left")
    return conform(df, RUSHING_TABLE_COLUMNS, RUSHING_TYPES)


# ---------------------------------------------------------------- SQL forms

RUSHER_BASE_SQL = """
SELECT season, rusher_player_id AS player_id,
       count(*) AS rush_att,
       CAST(coalesce(sum(yards_gained), 0) AS BIGINT) AS rush_yards,
       CAST(coalesce(sum(touchdown), 0) AS BIGINT) AS rush_td,
       CAST(coalesce(sum(fumble_lost), 0) AS BIGINT) AS fumbles,
       CAST(coalesce(sum(yards_before_contact), 0) AS BIGINT) AS yards_before_contact,
       CAST(coalesce(sum(broken_tackles), 0) AS BIGINT) AS broken_tackles,
       CAST(coalesce(sum(forced_missed_tackles), 0) AS BIGINT) AS forced_missed_tackles,
       coalesce(sum(epa), 0.0) AS epa_total_rush,
       avg(CASE WHEN epa > 0 THEN 1.0 ELSE 0.0 END) AS success_rate,
       avg(CASE WHEN yards_gained >= 10 THEN 1.0 ELSE 0.0 END) AS explosive_rush_rate,
       avg(epa) FILTER (WHERE down IN (1, 2)) AS epa_rush_early,
       avg(epa) FILTER (WHERE distance <= 2) AS epa_rush_short,
       avg(epa) FILTER (WHERE yardline_100 <= 20) AS epa_rush_red_zone,
       avg(rpo) AS rpo_carry_rate,
       avg(read_option) AS read_option_rate,
       avg(CASE WHEN defenders_in_box <= 6 THEN 1.0 ELSE 0.0 END) AS att_light_box_rate,
       avg(CASE WHEN defenders_in_box >= 7 THEN 1.0 ELSE 0.0 END) AS att_heavy_box_rate
FROM charted_plays
WHERE is_rush = 1 AND rusher_player_id IS NOT NULL
GROUP BY season, rusher_player_id
"""

RUSHER_SEASONS_SQL = f"""
SELECT b.*, CAST(p.games AS BIGINT) AS games, CAST(p.snaps AS BIGINT) AS snaps,
       {div_sql('rush_yards', 'rush_att')} AS yards_per_carry,
       {div_sql('rush_td', 'rush_att')} AS td_rate,
       {div_sql('fumbles', 'rush_att')} AS fumble_rate,
       {div_sql('epa_total_rush', 'rush_att')} AS epa_per_rush
FROM rusher_base b
LEFT JOIN first_parts p ON p.season = b.season AND p.player_id = b.player_id
"""

RUSHER_STEPS = chain(CHARTED_STEPS, PARTICIPATION_STEPS, [
    ("rusher_base", RUSHER_BASE_SQL), ("rusher_seasons", RUSHER_SEASONS_SQL)])


def _select(cols: list[str]) -> str:
    return f"SELECT season, player_id, {', '.join(cols)} FROM rusher_seasons"


RUSHER_VOLUME_SQL = sql_with(RUSHER_STEPS, _select(VOLUME_COLUMNS))
RUSHER_EPA_SQL = sql_with(RUSHER_STEPS, _select(EPA_COLUMNS))
RUSHER_SCHEME_BOX_SQL = sql_with(RUSHER_STEPS, _select(SCHEME_COLUMNS))
