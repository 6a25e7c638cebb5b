"""Passer-season metrics.

Every passing metric is an expression inside **one** grouped aggregate over
the passer's pass rows, keyed by (season, player_id); rates are computed from
the aggregated totals afterwards.  Queries that need a subset select it and
Catalyst prunes the unused aggregate expressions, so each query still scans
and aggregates only what it needs.  Partial aggregation runs before the
shuffle, so the hot placeholder athlete reaches the reducers as one row per
map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import count_where, flag, is_true, mean_where, ratio, share, total
from gridiron.operators.charting import CHARTED_STEPS, CORRECTED_CHARTED_STEPS
from gridiron.operators.rosters import PARTICIPATION_STEPS, STINT_STEPS
from gridiron.operators.sqlchain import chain, sql_with
from gridiron.operators.players import (KEY, LABEL_TYPES, conform, div_sql, with_labels,
                                        with_participation)
from gridiron.operators.standard import STANDARD_STEPS

VOLUME_COLUMNS = ["pass_attempts", "completions", "pass_yards", "pass_td", "interceptions",
                  "sacks_taken", "sacks_yards_lost", "dropbacks"]
EFFICIENCY_COLUMNS = ["completion_pct", "yards_per_att", "adj_yards_per_att", "yards_per_dropback",
                      "td_rate", "int_rate", "sack_rate", "epa_total_pass", "epa_per_dropback",
                      "success_rate", "explosive_pass_rate"]
CHARTED_COLUMNS = ["games", "starts", "air_yards", "yac", "pressures_faced", "air_yards_per_att",
                   "yac_per_comp", "pressure_rate", "adot"]
TENDENCY_COLUMNS = ["scramble_rate", "play_action_rate", "rpo_rate", "throwaway_rate",
                    "screen_rate", "time_to_throw_sec"]
SPLIT_COLUMNS = ["epa_per_db_clean", "epa_per_db_under_pressure", "epa_per_db_vs_blitz",
                 "epa_per_db_no_blitz", "epa_per_db_early", "epa_per_db_late"]

PASSING_TABLE_COLUMNS = [
    "season", "player_id", "player_name", "team_id", "team_name", "conference", "position",
    "games", "starts", "dropbacks", "pass_attempts", "sacks_taken", "pressures_faced",
    "completions", "pass_yards", "pass_td", "interceptions", "sacks_yards_lost", "air_yards", "yac",
    "completion_pct", "yards_per_att", "adj_yards_per_att", "yards_per_dropback", "td_rate",
    "int_rate", "air_yards_per_att", "yac_per_comp", "pressure_rate", "sack_rate", "scramble_rate",
    "epa_total_pass", "epa_per_dropback", "success_rate", "explosive_pass_rate", "cpoe", "adot",
    "play_action_rate", "rpo_rate", "screen_rate", "time_to_throw_sec", "throwaway_rate",
    "epa_per_db_clean", "epa_per_db_under_pressure", "epa_per_db_vs_blitz", "epa_per_db_no_blitz",
    "epa_per_db_early", "epa_per_db_late",
]

# Charted play columns that the passing table and its model read.
PLAY_COLUMNS = [
    "season", "play_type", "down", "distance", "yardline_100", "yards_gained", "passer_player_id",
    "receiver_player_id", "is_pass", "complete", "touchdown", "interception", "sack", "sack_yards",
    "next_possession", "epa", "scramble", "pressure", "blitz", "play_action_flag", "rpo",
    "screen_pass_flag", "throwaway_flag", "air_yards", "yac", "time_to_throw_seconds",
]


def pass_rows(plays: DataFrame) -> DataFrame:
    """Plays typed as passes that name a passer."""
    return plays.filter((F.col("is_pass") == 1) & F.col("passer_player_id").isNotNull())


def passer_seasons(charted: DataFrame, rules: str = "coded") -> DataFrame:
    """All passing totals and rates per (season, player_id), before labels.

    ``charted`` is scored plays with charting columns.  Under ``corrected``
    rules sacks are neither attempts nor passing yards, and a touchdown counts
    only when the offense kept the ball.
    """
    c = F.col
    sack = is_true(c("sack") == 1)
    if rules == "corrected":
        sack_play = sack | is_true(F.lower(c("play_type")).contains("sack"))
        attempts = count_where(~sack_play)
        yards = total(F.when(~sack_play, c("yards_gained")))
        tds = total(F.when(c("next_possession") == 1, c("touchdown")))
        sack_yards = total(-F.abs(c("sack_yards")))
    else:
        attempts = F.count(F.lit(1)).cast("long")
        yards, tds, sack_yards = total("yards_gained"), total("touchdown"), total("sack_yards")
    agg = (pass_rows(charted)
           .withColumnRenamed("passer_player_id", "player_id")
           .groupBy(*KEY)
           .agg(attempts.alias("pass_attempts"),
                total("complete").alias("completions"),
                yards.alias("pass_yards"),
                tds.alias("pass_td"),
                total("interception").alias("interceptions"),
                count_where(sack).alias("sacks_taken"),
                sack_yards.alias("sacks_yards_lost"),
                count_where(flag("scramble")).alias("scrambles"),
                F.coalesce(F.sum("epa"), F.lit(0.0)).alias("epa_total_pass"),
                share(c("epa") > 0).alias("success_rate"),
                share(c("yards_gained") >= 20).alias("explosive_pass_rate"),
                total("air_yards").alias("air_yards"),
                total("yac").alias("yac"),
                count_where(flag("pressure")).alias("pressures_faced"),
                count_where(c("receiver_player_id").isNotNull()).alias("targets_thrown"),
                count_where(flag("play_action_flag")).alias("play_actions"),
                count_where(flag("rpo")).alias("rpos"),
                count_where(flag("throwaway_flag")).alias("throwaways"),
                count_where(flag("screen_pass_flag")).alias("screens"),
                F.avg("time_to_throw_seconds").alias("time_to_throw_sec"),
                mean_where(c("pressure") == 0, "epa").alias("epa_per_db_clean"),
                mean_where(c("pressure") == 1, "epa").alias("epa_per_db_under_pressure"),
                mean_where(c("blitz") == 1, "epa").alias("epa_per_db_vs_blitz"),
                mean_where(c("blitz") == 0, "epa").alias("epa_per_db_no_blitz"),
                mean_where(c("down").isin(1, 2), "epa").alias("epa_per_db_early"),
                mean_where(c("down").isin(3, 4), "epa").alias("epa_per_db_late")))
    agg = agg.withColumn("dropbacks", c("pass_attempts") + c("sacks_taken") + c("scrambles"))
    return agg.select(
        "*",
        ratio("completions", "pass_attempts").alias("completion_pct"),
        ratio("pass_yards", "pass_attempts").alias("yards_per_att"),
        ratio(c("pass_yards") + 20 * c("pass_td") - 45 * c("interceptions"),
              "pass_attempts").alias("adj_yards_per_att"),
        ratio("pass_yards", "dropbacks").alias("yards_per_dropback"),
        ratio("pass_td", "pass_attempts").alias("td_rate"),
        ratio("interceptions", "pass_attempts").alias("int_rate"),
        ratio("sacks_taken", "dropbacks").alias("sack_rate"),
        ratio("epa_total_pass", "dropbacks").alias("epa_per_dropback"),
        ratio("air_yards", "pass_attempts").alias("air_yards_per_att"),
        ratio("yac", "completions").alias("yac_per_comp"),
        ratio("pressures_faced", "dropbacks").alias("pressure_rate"),
        ratio("air_yards", "targets_thrown").alias("adot"),
        ratio("scrambles", "dropbacks").alias("scramble_rate"),
        ratio("play_actions", "dropbacks").alias("play_action_rate"),
        ratio("rpos", "dropbacks").alias("rpo_rate"),
        ratio("throwaways", "dropbacks").alias("throwaway_rate"),
        ratio("screens", "pass_attempts").alias("screen_rate"),
    )


def passer_totals_all_plays(standard: DataFrame, stints: DataFrame) -> DataFrame:
    """Passer totals over every play naming a passer, whatever its type."""
    totals = (standard.filter(F.col("passer_player_id").isNotNull())
              .withColumnRenamed("passer_player_id", "player_id")
              .groupBy(*KEY)
              .agg(total("is_pass").alias("pass_attempts"), total("complete").alias("completions"),
                   total("yards_gained").alias("pass_yards"), total("touchdown").alias("pass_td"),
                   total("interception").alias("interceptions")))
    return with_labels(totals, stints, ["player_name", "team_name"]).select(
        *KEY, "player_name", "team_name", "pass_attempts", "completions", "pass_yards", "pass_td",
        "interceptions")


PASSING_TYPES = {**LABEL_TYPES, **{c: "long" for c in [
    "games", "starts", "dropbacks", "pass_attempts", "sacks_taken", "pressures_faced",
    "completions", "pass_yards", "pass_td", "interceptions", "sacks_yards_lost", "air_yards",
    "yac"]}}


def passing_table(passers: DataFrame, stints: DataFrame, first_parts: DataFrame | None,
                  cpoe: DataFrame | None = None) -> DataFrame:
    """The 48-column passer-season table."""
    df = with_labels(passers, stints, ["player_name", "team_id", "team_name", "conference",
                                       "position"])
    if first_parts is not None:
        df = with_participation(df, first_parts, ["games", "starts"])
    if cpoe is not None:
        df = df.join(cpoe.select(*KEY, "cpoe"), KEY, "left")
    return conform(df, PASSING_TABLE_COLUMNS, PASSING_TYPES)


# ---------------------------------------------------------------- SQL forms

def _passer_sql(source: str, corrected: bool) -> str:
    if corrected:
        sack_play = ("(coalesce(sack = 1, false) OR "
                     "coalesce(contains(lower(play_type), 'sack'), false))")
        att = f"sum(CASE WHEN NOT {sack_play} THEN 1 ELSE 0 END)"
        yds = f"coalesce(sum(CASE WHEN NOT {sack_play} THEN yards_gained END), 0)"
        tds = "coalesce(sum(CASE WHEN next_possession = 1 THEN touchdown END), 0)"
        sack_y = "coalesce(sum(-abs(sack_yards)), 0)"
    else:
        att, yds = "count(*)", "coalesce(sum(yards_gained), 0)"
        tds, sack_y = "coalesce(sum(touchdown), 0)", "coalesce(sum(sack_yards), 0)"
    return f"""
SELECT *, pass_attempts + sacks_taken + scrambles AS dropbacks
FROM (
  SELECT season, passer_player_id AS player_id,
         CAST({att} AS BIGINT) AS pass_attempts,
         CAST(coalesce(sum(complete), 0) AS BIGINT) AS completions,
         CAST({yds} AS BIGINT) AS pass_yards,
         CAST({tds} AS BIGINT) AS pass_td,
         CAST(coalesce(sum(interception), 0) AS BIGINT) AS interceptions,
         CAST(count(*) FILTER (WHERE sack = 1) AS BIGINT) AS sacks_taken,
         CAST({sack_y} AS BIGINT) AS sacks_yards_lost,
         CAST(count(*) FILTER (WHERE scramble = 1) AS BIGINT) AS scrambles,
         coalesce(sum(epa), 0.0) AS epa_total_pass,
         avg(CASE WHEN epa > 0 THEN 1.0 ELSE 0.0 END) AS success_rate,
         avg(CASE WHEN yards_gained >= 20 THEN 1.0 ELSE 0.0 END) AS explosive_pass_rate,
         CAST(coalesce(sum(air_yards), 0) AS BIGINT) AS air_yards,
         CAST(coalesce(sum(yac), 0) AS BIGINT) AS yac,
         CAST(count(*) FILTER (WHERE pressure = 1) AS BIGINT) AS pressures_faced,
         count(receiver_player_id) AS targets_thrown,
         count(*) FILTER (WHERE play_action_flag = 1) AS play_actions,
         count(*) FILTER (WHERE rpo = 1) AS rpos,
         count(*) FILTER (WHERE throwaway_flag = 1) AS throwaways,
         count(*) FILTER (WHERE screen_pass_flag = 1) AS screens,
         avg(time_to_throw_seconds) AS time_to_throw_sec,
         avg(epa) FILTER (WHERE pressure = 0) AS epa_per_db_clean,
         avg(epa) FILTER (WHERE pressure = 1) AS epa_per_db_under_pressure,
         avg(epa) FILTER (WHERE blitz = 1) AS epa_per_db_vs_blitz,
         avg(epa) FILTER (WHERE blitz = 0) AS epa_per_db_no_blitz,
         avg(epa) FILTER (WHERE down IN (1, 2)) AS epa_per_db_early,
         avg(epa) FILTER (WHERE down IN (3, 4)) AS epa_per_db_late
  FROM {source}
  WHERE is_pass = 1 AND passer_player_id IS NOT NULL
  GROUP BY season, passer_player_id)
"""


_div = div_sql

PASSER_RATES_SQL = f"""
SELECT *,
       {_div('completions', 'pass_attempts')} AS completion_pct,
       {_div('pass_yards', 'pass_attempts')} AS yards_per_att,
       {_div('pass_yards + 20 * pass_td - 45 * interceptions', 'pass_attempts')} AS adj_yards_per_att,
       {_div('pass_yards', 'dropbacks')} AS yards_per_dropback,
       {_div('pass_td', 'pass_attempts')} AS td_rate,
       {_div('interceptions', 'pass_attempts')} AS int_rate,
       {_div('sacks_taken', 'dropbacks')} AS sack_rate,
       {_div('epa_total_pass', 'dropbacks')} AS epa_per_dropback,
       {_div('air_yards', 'pass_attempts')} AS air_yards_per_att,
       {_div('yac', 'completions')} AS yac_per_comp,
       {_div('pressures_faced', 'dropbacks')} AS pressure_rate,
       {_div('air_yards', 'targets_thrown')} AS adot,
       {_div('scrambles', 'dropbacks')} AS scramble_rate,
       {_div('play_actions', 'dropbacks')} AS play_action_rate,
       {_div('rpos', 'dropbacks')} AS rpo_rate,
       {_div('throwaways', 'dropbacks')} AS throwaway_rate,
       {_div('screens', 'pass_attempts')} AS screen_rate
FROM passer_base
"""

PASSER_STEPS = chain(CHARTED_STEPS, [("passer_base", _passer_sql("charted_plays", False)),
                                     ("passer_seasons", PASSER_RATES_SQL)])
CORRECTED_PASSER_STEPS = chain(CORRECTED_CHARTED_STEPS, [
    ("corrected_passer_base", _passer_sql("corrected_charted_plays", True))])


def _select(cols: list[str], source: str) -> str:
    return f"SELECT season, player_id, {', '.join(cols)} FROM {source}"


PASSER_VOLUME_SQL = sql_with(PASSER_STEPS, _select(VOLUME_COLUMNS, "passer_seasons"))
PASSER_EFFICIENCY_SQL = sql_with(PASSER_STEPS, _select(EFFICIENCY_COLUMNS, "passer_seasons"))
PASSER_VOLUME_CORRECTED_SQL = sql_with(CORRECTED_PASSER_STEPS,
                                       _select(VOLUME_COLUMNS, "corrected_passer_base"))
PASSER_TENDENCIES_SQL = sql_with(PASSER_STEPS, _select(TENDENCY_COLUMNS, "passer_seasons"))
PASSER_SPLITS_SQL = sql_with(PASSER_STEPS, _select(SPLIT_COLUMNS, "passer_seasons"))
PASSER_CHARTED_SQL = sql_with(chain(PASSER_STEPS, PARTICIPATION_STEPS), """
SELECT s.season, s.player_id, CAST(p.games AS BIGINT) AS games, CAST(p.starts AS BIGINT) AS starts,
       s.air_yards, s.yac, s.pressures_faced, s.air_yards_per_att, s.yac_per_comp,
       s.pressure_rate, s.adot
FROM passer_seasons s
LEFT JOIN first_parts p ON p.season = s.season AND p.player_id = s.player_id
""")

PASSER_TOTALS_ALL_PLAYS_SQL = sql_with(chain(STANDARD_STEPS, STINT_STEPS), """
SELECT t.season, t.player_id, r.player_name, r.team_name, t.pass_attempts, t.completions,
       t.pass_yards, t.pass_td, t.interceptions
FROM (SELECT season, passer_player_id AS player_id,
             CAST(coalesce(sum(is_pass), 0) AS BIGINT) AS pass_attempts,
             CAST(coalesce(sum(complete), 0) AS BIGINT) AS completions,
             CAST(coalesce(sum(yards_gained), 0) AS BIGINT) AS pass_yards,
             CAST(coalesce(sum(touchdown), 0) AS BIGINT) AS pass_td,
             CAST(coalesce(sum(interception), 0) AS BIGINT) AS interceptions
      FROM standard_plays WHERE passer_player_id IS NOT NULL
      GROUP BY season, passer_player_id) t
LEFT JOIN player_stints r ON r.season = t.season AND r.player_id = t.player_id
""")

EFFICIENT_PASSERS_SQL = sql_with(chain(PASSER_STEPS, STINT_STEPS), """
SELECT s.season, s.player_id, r.player_name, r.team_name, s.dropbacks, s.epa_per_dropback,
       CAST(rank() OVER (PARTITION BY s.season
                         ORDER BY s.epa_per_dropback DESC, s.player_id ASC) AS INTEGER) AS rank
FROM passer_seasons s
LEFT JOIN player_stints r ON r.season = s.season AND r.player_id = s.player_id
WHERE s.epa_per_dropback IS NOT NULL
""")

SEASON_LEADERS_SQL = sql_with(chain(PASSER_STEPS, STINT_STEPS), """
SELECT l.season, l.metric, l.player_id, r.player_name, l.value
FROM (SELECT season, metric, player_id, value,
             row_number() OVER (PARTITION BY season, metric
                                ORDER BY value DESC, player_id ASC) AS pos
      FROM (SELECT season, 'pass_yards' AS metric, player_id, pass_yards AS value
            FROM passer_seasons
            UNION ALL
            SELECT season, 'pass_td' AS metric, player_id, pass_td AS value
            FROM passer_seasons)) l
LEFT JOIN player_stints r ON r.season = l.season AND r.player_id = l.player_id
WHERE l.pos = 1
""")


def efficient_passers(passers: DataFrame, stints: DataFrame) -> DataFrame:
    """Passers ranked within each season by EPA per dropback (ties: player id).

    The rank is a window over one season of the passer-season table, so a
    window group is a season's passers: bounded by rosters, not by plays.
    """
    from pyspark.sql import Window
    ranked = passers.filter(F.col("epa_per_dropback").isNotNull())
    order = Window.partitionBy("season").orderBy(F.col("epa_per_dropback").desc(),
                                                 F.col("player_id").asc())
    ranked = with_labels(ranked, stints, ["player_name", "team_name"])
    return ranked.select(*KEY, "player_name", "team_name", "dropbacks", "epa_per_dropback",
                         F.row_number().over(order).cast("int").alias("rank"))


def season_leaders(passers: DataFrame, stints: DataFrame,
                   metrics: tuple[str, ...] = ("pass_yards", "pass_td")) -> DataFrame:
    """Each season's leader per metric: highest value, ties to the smallest id.

    One grouped aggregate per season: ``min_by`` over the key
    (-value, player_id) picks the leader without sorting any season.
    """
    aggs = [F.min_by(F.struct(F.col(m).alias("value"), F.col("player_id")),
                     F.struct(-F.col(m), F.col("player_id"))).alias(m) for m in metrics]
    best = passers.groupBy("season").agg(*aggs)
    stacked = best.select("season", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}.player_id").alias("player_id"),
                 F.col(f"{m}.value").cast("long").alias("value")) for m in metrics])).alias("l"))
    leaders = stacked.select("season", "l.*")
    return with_labels(leaders, stints, ["player_name"]).select(
        "season", "metric", "player_id", "player_name", "value")
