"""Receiver-season metrics.

A target is a play typed as a pass that names a receiver.  All receiving
metrics are expressions in **one** grouped aggregate over targets keyed by
(season, player_id).  Team shares need team totals per (season, offense),
a second, much smaller aggregate over every pass play; it is joined back
through the distinct offenses each receiver was targeted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import is_true, mean_where, ratio, share, total
from gridiron.operators.charting import CHARTED_STEPS
from gridiron.operators.players import (KEY, LABEL_TYPES, conform, div_sql, role_rows,
                                        with_labels, with_participation)
from gridiron.operators.rosters import PARTICIPATION_STEPS
from gridiron.operators.sqlchain import chain, sql_with

VOLUME_COLUMNS = ["targets", "receptions", "rec_yards", "rec_td", "drops", "fumbles", "air_yards",
                  "yac", "catch_pct", "drop_rate", "yds_per_target", "tds_per_target", "adot",
                  "yac_per_rec"]
EPA_DEPTH_COLUMNS = ["epa_total_recv", "epa_per_target", "success_rate", "explosive_rec_rate",
                     "epa_per_target_deep", "epa_per_target_short"]
USAGE_COLUMNS = ["games", "snaps", "routes", "tgt_per_route", "yards_per_route_run",
                 "targets_per_game"]
ALIGNMENT_COLUMNS = ["slot_rate", "wide_rate", "inline_te_rate", "man_tgt_rate", "zone_tgt_rate",
                     "epa_vs_man", "epa_vs_zone", "separation_avg_yards"]
SHARE_COLUMNS = ["targets", "team_pass_attempts", "target_share", "air_yards", "team_air_yards",
                 "air_yards_share"]

RECEIVING_TABLE_COLUMNS = [
    "season", "player_id", "player_name", "team_id", "team_name", "conference", "position",
    "games", "snaps", "routes", "targets", "receptions", "rec_yards", "rec_td", "drops", "fumbles",
    "air_yards", "yac", "tgt_per_route", "adot", "yards_per_route_run", "targets_per_game",
    "catch_pct", "drop_rate", "yds_per_target", "tds_per_target", "yac_per_rec",
    "air_yards_share", "target_share", "epa_total_recv", "epa_per_target", "success_rate",
    "explosive_rec_rate", "slot_rate", "wide_rate", "inline_te_rate", "man_tgt_rate",
    "zone_tgt_rate", "epa_vs_man", "epa_vs_zone", "separation_avg_yards", "epa_per_target_deep",
    "epa_per_target_short",
]
RECEIVING_TYPES = {**LABEL_TYPES, **{c: "long" for c in [
    "games", "snaps", "routes", "targets", "receptions", "rec_yards", "rec_td", "drops", "fumbles",
    "air_yards", "yac", "team_pass_attempts", "team_air_yards"]}}

# Charted play columns that the receiving table reads.
PLAY_COLUMNS = [
    "season", "offense", "yards_gained", "receiver_player_id", "is_pass", "complete", "touchdown",
    "epa", "fumble_lost", "drop", "slot_aligned", "wide_aligned", "inline_aligned", "vs_man",
    "vs_zone", "air_yards", "yac", "separation",
]


def targets(plays: DataFrame) -> DataFrame:
    """Plays typed as passes that name a receiver, keyed by player_id."""
    return role_rows(plays, "receiver_player_id", F.col("is_pass") == 1)


def receiver_seasons(charted: DataFrame) -> DataFrame:
    """Every receiving total and rate per (season, player_id), before labels."""
    c = F.col
    deep = is_true(c("air_yards") >= 20)
    agg = targets(charted).groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("long").alias("targets"),
        total("complete").alias("receptions"),
        total("yards_gained").alias("rec_yards"),
        total("touchdown").alias("rec_td"),
        total("drop").alias("drops"),
        total("fumble_lost").alias("fumbles"),
        total("air_yards").alias("air_yards"),
        total("yac").alias("yac"),
        F.coalesce(F.sum("epa"), F.lit(0.0)).alias("epa_total_recv"),
        share(c("epa") > 0).alias("success_rate"),
        share(c("yards_gained") >= 20).alias("explosive_rec_rate"),
        mean_where(deep, "epa").alias("epa_per_target_deep"),
        mean_where(~deep, "epa").alias("epa_per_target_short"),
        F.avg("slot_aligned").alias("slot_rate"),
        F.avg("wide_aligned").alias("wide_rate"),
        F.avg("inline_aligned").alias("inline_te_rate"),
        F.avg("vs_man").alias("man_tgt_rate"),
        F.avg("vs_zone").alias("zone_tgt_rate"),
        mean_where(c("vs_man") == 1, "epa").alias("epa_vs_man"),
        mean_where(c("vs_zone") == 1, "epa").alias("epa_vs_zone"),
        F.avg("separation").alias("separation_avg_yards"),
    )
    return agg.select(
        "*",
        ratio("receptions", "targets").alias("catch_pct"),
        ratio("drops", "targets").alias("drop_rate"),
        ratio("rec_yards", "targets").alias("yds_per_target"),
        ratio("rec_td", "targets").alias("tds_per_target"),
        ratio("air_yards", "targets").alias("adot"),
        ratio("yac", "receptions").alias("yac_per_rec"),
        ratio("epa_total_recv", "targets").alias("epa_per_target"),
    )


def receiver_usage(receivers: DataFrame, first_parts: DataFrame) -> DataFrame:
    """Targets and yards per route run and per game, from the first participation row."""
    df = with_participation(receivers, first_parts, ["games", "snaps", "routes"])
    return df.select(
        "*",
        ratio("targets", "routes").alias("tgt_per_route"),
        ratio("rec_yards", "routes").alias("yards_per_route_run"),
        ratio("targets", "games").alias("targets_per_game"),
    )


def team_totals_of_receivers(charted: DataFrame) -> DataFrame:
    """Per (season, player_id): pass attempts and air yards of the teams that targeted the player.

    Team totals are one row per (season, offense): a few hundred rows a
    season, whatever the play count, so the join back is a broadcast once
    AQE has measured them.  A player targeted for two teams in a season
    divides by the sum of both teams' totals.
    """
    passes = charted.filter(F.col("is_pass") == 1)
    team = passes.groupBy("season", "offense").agg(
        F.count(F.lit(1)).cast("long").alias("team_pass_attempts"),
        total("air_yards").alias("team_air_yards"))
    offenses = targets(charted).select(*KEY, "offense").distinct()
    return (offenses.join(team, ["season", "offense"], "inner")
            .groupBy(*KEY)
            .agg(F.sum("team_pass_attempts").cast("long").alias("team_pass_attempts"),
                 F.sum("team_air_yards").cast("long").alias("team_air_yards")))


def with_team_shares(receivers: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Adds team totals, ``target_share`` and ``air_yards_share`` to receiver rows."""
    df = receivers.join(team_totals, KEY, "left")
    return df.select(
        "*",
        ratio("targets", "team_pass_attempts").alias("target_share"),
        ratio("air_yards", "team_air_yards").alias("air_yards_share"))


def team_target_shares(charted: DataFrame, receivers: DataFrame) -> DataFrame:
    """Each receiver's share of the pass attempts and air yards of the teams that targeted them."""
    shares = with_team_shares(receivers.select(*KEY, "targets", "air_yards"),
                              team_totals_of_receivers(charted))
    return shares.select(*KEY, *SHARE_COLUMNS)


def receiving_table(charted: DataFrame, receivers: DataFrame, stints: DataFrame,
                    first_parts: DataFrame | None) -> DataFrame:
    """The 43-column receiver-season table."""
    df = receivers
    if first_parts is not None:
        df = receiver_usage(df, first_parts)
    df = with_team_shares(df, team_totals_of_receivers(charted))
    df = with_labels(df, stints, ["player_name", "team_id", "team_name", "conference",
                                  "position"])
    return conform(df, RECEIVING_TABLE_COLUMNS, RECEIVING_TYPES)


# ---------------------------------------------------------------- SQL forms

RECEIVER_BASE_SQL = """
SELECT season, receiver_player_id AS player_id,
       count(*) AS targets,
       CAST(coalesce(sum(complete), 0) AS BIGINT) AS receptions,
       CAST(coalesce(sum(yards_gained), 0) AS BIGINT) AS rec_yards,
       CAST(coalesce(sum(touchdown), 0) AS BIGINT) AS rec_td,
       CAST(coalesce(sum("drop"), 0) AS BIGINT) AS drops,
       CAST(coalesce(sum(fumble_lost), 0) AS BIGINT) AS fumbles,
       CAST(coalesce(sum(air_yards), 0) AS BIGINT) AS air_yards,
       CAST(coalesce(sum(yac), 0) AS BIGINT) AS yac,
       coalesce(sum(epa), 0.0) AS epa_total_recv,
       avg(CASE WHEN epa > 0 THEN 1.0 ELSE 0.0 END) AS success_rate,
       avg(CASE WHEN yards_gained >= 20 THEN 1.0 ELSE 0.0 END) AS explosive_rec_rate,
       avg(epa) FILTER (WHERE air_yards >= 20) AS epa_per_target_deep,
       avg(epa) FILTER (WHERE air_yards < 20 OR air_yards IS NULL) AS epa_per_target_short,
       avg(slot_aligned) AS slot_rate,
       avg(wide_aligned) AS wide_rate,
       avg(inline_aligned) AS inline_te_rate,
       avg(vs_man) AS man_tgt_rate,
       avg(vs_zone) AS zone_tgt_rate,
       avg(epa) FILTER (WHERE vs_man = 1) AS epa_vs_man,
       avg(epa) FILTER (WHERE vs_zone = 1) AS epa_vs_zone,
       avg(separation) AS separation_avg_yards
FROM charted_plays
WHERE is_pass = 1 AND receiver_player_id IS NOT NULL
GROUP BY season, receiver_player_id
"""

TEAM_PASSING_SQL = """
SELECT season, offense, count(*) AS team_pass_attempts,
       coalesce(sum(air_yards), 0) AS team_air_yards
FROM charted_plays WHERE is_pass = 1 GROUP BY season, offense
"""

RECEIVER_TEAMS_SQL = """
SELECT o.season, o.player_id, CAST(sum(t.team_pass_attempts) AS BIGINT) AS team_pass_attempts,
       CAST(sum(t.team_air_yards) AS BIGINT) AS team_air_yards
FROM (SELECT DISTINCT season, receiver_player_id AS player_id, offense FROM charted_plays
      WHERE is_pass = 1 AND receiver_player_id IS NOT NULL) o
JOIN team_passing t ON t.season = o.season AND t.offense = o.offense
GROUP BY o.season, o.player_id
"""

RECEIVER_SEASONS_SQL = f"""
SELECT b.*, CAST(p.games AS BIGINT) AS games, CAST(p.snaps AS BIGINT) AS snaps,
       CAST(p.routes AS BIGINT) AS routes,
       t.team_pass_attempts, t.team_air_yards,
       {div_sql('b.receptions', 'b.targets')} AS catch_pct,
       {div_sql('b.drops', 'b.targets')} AS drop_rate,
       {div_sql('b.rec_yards', 'b.targets')} AS yds_per_target,
       {div_sql('b.rec_td', 'b.targets')} AS tds_per_target,
       {div_sql('b.air_yards', 'b.targets')} AS adot,
       {div_sql('b.yac', 'b.receptions')} AS yac_per_rec,
       {div_sql('b.epa_total_recv', 'b.targets')} AS epa_per_target,
       {div_sql('b.targets', 'p.routes')} AS tgt_per_route,
       {div_sql('b.rec_yards', 'p.routes')} AS yards_per_route_run,
       {div_sql('b.targets', 'p.games')} AS targets_per_game,
       {div_sql('b.targets', 't.team_pass_attempts')} AS target_share,
       {div_sql('b.air_yards', 't.team_air_yards')} AS air_yards_share
FROM receiver_base b
LEFT JOIN first_parts p ON p.season = b.season AND p.player_id = b.player_id
LEFT JOIN receiver_teams t ON t.season = b.season AND t.player_id = b.player_id
"""

RECEIVER_STEPS = chain(CHARTED_STEPS, PARTICIPATION_STEPS, [
    ("receiver_base", RECEIVER_BASE_SQL), ("team_passing", TEAM_PASSING_SQL),
    ("receiver_teams", RECEIVER_TEAMS_SQL), ("receiver_seasons", RECEIVER_SEASONS_SQL)])


def _select(cols: list[str]) -> str:
    return f"SELECT season, player_id, {', '.join(cols)} FROM receiver_seasons"


RECEIVER_VOLUME_SQL = sql_with(RECEIVER_STEPS, _select(VOLUME_COLUMNS))
RECEIVER_EPA_DEPTH_SQL = sql_with(RECEIVER_STEPS, _select(EPA_DEPTH_COLUMNS))
RECEIVER_USAGE_SQL = sql_with(RECEIVER_STEPS, _select(USAGE_COLUMNS))
RECEIVER_ALIGNMENT_COVERAGE_SQL = sql_with(RECEIVER_STEPS, _select(ALIGNMENT_COLUMNS))
TEAM_TARGET_SHARES_SQL = sql_with(RECEIVER_STEPS, _select(SHARE_COLUMNS))
