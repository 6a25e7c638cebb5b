"""Defender-season metrics.

A defender earns credit through up to five roles on a play, each named by a
different id column: primary coverage defender (charting, on passes), pass
rusher (charting, on pressures), sacker (charting, on sacks), charted
defender (tackling) and primary pass defender (play stats, on breakups and
interceptions).  Rather than aggregating each role separately and
full-outer-joining the results, every play is exploded into one
``(player_id, role)`` row per role it credits, and **one** grouped
aggregate computes every metric with role-conditional expressions.  A
metric of a role the player never had stays null; a metric of a role the
player had sums nulls as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import is_true, ratio
from gridiron.operators.charting import CHARTED_STEPS
from gridiron.operators.players import (KEY, LABEL_TYPES, conform, div_sql, with_labels,
                                        with_participation)
from gridiron.operators.rosters import PARTICIPATION_STEPS, position_group
from gridiron.operators.sqlchain import chain, sql_with

COVERAGE, RUSH, SACK, TACKLE, BALL = "coverage", "pass_rush", "sack", "tackle", "ball"

# Role -> (id column, 0/1 flag that must be 1 for the play to credit the role).
ROLE_TESTS = {
    COVERAGE: ("primary_defender_id", "is_pass"),
    RUSH: ("pass_rusher_id", "pressure"),
    SACK: ("sacker_id", "sack"),
    TACKLE: ("defender_id", None),
    BALL: ("primary_pass_defender_id", None),
}

# Tackling output -> charting column summed over the defender's tackle-role plays.
TACKLING_SUMS = {
    "solo_tackles": "tackle_primary", "assists": "tackle_assist",
    "missed_tackles": "missed_tackle", "tackles_for_loss": "tfl", "stops": "stop",
    "forced_fumbles": "forced_fumble", "fumble_recoveries": "fumble_recovery",
    "defensive_tds": "defensive_td",
}

COVERAGE_COLUMNS = ["targets", "receptions_allowed", "yards_allowed", "td_allowed",
                    "completion_pct_allowed", "yards_per_target_allowed",
                    "coverage_success_rate_allowed", "explosive_allowed_rate",
                    "passer_rating_allowed"]
PASS_RUSH_COLUMNS = ["pressures", "sacks"]
TACKLING_COLUMNS = list(TACKLING_SUMS) + ["total_tackles", "missed_tackle_rate"]
BALL_COLUMNS = ["interceptions", "pass_breakups"]
EPA_SAVED_COLUMNS = ["def_epa_saved_total", "def_snaps", "def_epa_saved_per_snap"]
SNAP_RATE_COLUMNS = ["pass_rush_snaps", "run_defense_snaps", "pressure_rate", "win_rate",
                     "stop_rate"]

DEFENSE_TABLE_COLUMNS = [
    "season", "player_id", "player_name", "team_id", "team_name", "conference", "position_group",
    "games", "starts", "def_snaps", "total_tackles", "solo_tackles", "assists", "missed_tackles",
    "pressures", "sacks", "targets", "receptions_allowed", "yards_allowed", "td_allowed",
    "interceptions", "pass_breakups", "stops", "tackles_for_loss", "forced_fumbles",
    "fumble_recoveries", "defensive_tds", "pressure_rate", "win_rate", "completion_pct_allowed",
    "yards_per_target_allowed", "passer_rating_allowed", "missed_tackle_rate", "stop_rate",
    "def_epa_saved_total", "def_epa_saved_per_snap", "coverage_success_rate_allowed",
    "explosive_allowed_rate",
]
DEFENSE_TYPES = {**LABEL_TYPES, **{c: "long" for c in [
    "games", "starts", "def_snaps", "total_tackles", "solo_tackles", "assists", "missed_tackles",
    "pressures", "sacks", "targets", "receptions_allowed", "yards_allowed", "td_allowed",
    "interceptions", "pass_breakups", "stops", "tackles_for_loss", "forced_fumbles",
    "fumble_recoveries", "defensive_tds", "pass_rush_snaps", "run_defense_snaps"]}}

# Charted play columns that the defense table reads.
PLAY_COLUMNS = [
    "season", "yards_gained", "is_pass", "complete", "touchdown", "interception", "sack",
    "pass_breakup", "primary_pass_defender_id", "epa", "pressure", "tackle_primary",
    "tackle_assist", "missed_tackle", "tfl", "stop", "forced_fumble", "fumble_recovery",
    "defensive_td", "primary_defender_id", "pass_rusher_id", "sacker_id", "defender_id",
]


def defender_roles(charted: DataFrame) -> DataFrame:
    """One row per (play, credited player, role), with the play columns the metrics read."""
    structs = []
    for role, (id_col, flag) in ROLE_TESTS.items():
        ok = F.col(id_col).isNotNull()
        if flag is not None:
            ok = ok & is_true(F.col(flag) == 1)
        structs.append(F.when(ok, F.struct(F.col(id_col).alias("player_id"),
                                           F.lit(role).alias("role"))))
    needed = ["season", "complete", "yards_gained", "touchdown", "interception", "pass_breakup",
              "epa", *TACKLING_SUMS.values()]
    credits = F.array_compact(F.array(*structs))  # most plays credit one or two of the roles
    return charted.select(*needed, F.explode(credits).alias("credit")).select("credit.*", *needed)


def _in(role: str) -> Column:
    return F.col("role") == role


def _role_total(role: str, x: str | Column) -> Column:
    """Sum of ``x`` over the player's plays in ``role``: nulls as 0, null without the role."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(F.count_if(_in(role)) > 0,
                  F.coalesce(F.sum(F.when(_in(role), x)), F.lit(0))).cast("long")


def _role_count(role: str, test: Column | None = None) -> Column:
    """Plays in ``role`` (meeting ``test``), null without the role."""
    hit = _in(role) if test is None else _in(role) & is_true(test)
    return F.when(F.count_if(_in(role)) > 0, F.count_if(hit)).cast("long")


def _role_share(role: str, test: Column) -> Column:
    """Share of the player's ``role`` plays meeting ``test``; a null test counts as not met."""
    return F.avg(F.when(_in(role), F.when(is_true(test), 1.0).otherwise(0.0)))


def defender_seasons(charted: DataFrame) -> DataFrame:
    """Every defensive total and rate per (season, player_id), before labels."""
    c = F.col
    roles = defender_roles(charted)
    agg = roles.groupBy(*KEY).agg(
        F.count_if(_in(COVERAGE)).cast("long").alias("_coverage_plays"),
        F.count_if(_in(TACKLE)).cast("long").alias("_tackle_plays"),
        _role_count(COVERAGE).alias("targets"),
        _role_total(COVERAGE, "complete").alias("receptions_allowed"),
        _role_total(COVERAGE, "yards_gained").alias("yards_allowed"),
        _role_total(COVERAGE, "touchdown").alias("td_allowed"),
        _role_total(COVERAGE, "interception").alias("_coverage_ints"),
        _role_share(COVERAGE, c("epa") <= 0).alias("coverage_success_rate_allowed"),
        _role_share(COVERAGE, c("yards_gained") >= 20).alias("explosive_allowed_rate"),
        (-F.sum(F.when(_in(COVERAGE), c("epa")))).alias("def_epa_saved_total"),
        F.sum(F.when(_in(RUSH), 1)).cast("long").alias("pressures"),
        F.sum(F.when(_in(SACK), 1)).cast("long").alias("sacks"),
        *[_role_total(TACKLE, src).alias(out) for out, src in TACKLING_SUMS.items()],
        _role_count(BALL, c("interception") == 1).alias("interceptions"),
        _role_count(BALL, c("pass_breakup") == 1).alias("pass_breakups"),
    )
    per_target = {k: ratio(v, "targets") for k, v in {
        "c": "receptions_allowed", "y": "yards_allowed", "t": "td_allowed",
        "i": "_coverage_ints"}.items()}
    rating = (F.lit(100.0) * (5 * per_target["c"] + 0.25 * per_target["y"]
                              + 20 * per_target["t"] - 25 * per_target["i"]) / 6)
    return agg.select(
        "*",
        ratio("receptions_allowed", "targets").alias("completion_pct_allowed"),
        ratio("yards_allowed", "targets").alias("yards_per_target_allowed"),
        rating.alias("passer_rating_allowed"),
        (c("solo_tackles") + c("assists")).alias("total_tackles"),
        ratio("missed_tackles", c("solo_tackles") + c("assists") + c("missed_tackles"))
        .alias("missed_tackle_rate"),
    )


def coverage_allowed(defenders: DataFrame) -> DataFrame:
    return defenders.filter(F.col("_coverage_plays") > 0).select(*KEY, *COVERAGE_COLUMNS)


def pass_rush_production(defenders: DataFrame) -> DataFrame:
    return (defenders.filter(F.col("pressures").isNotNull() | F.col("sacks").isNotNull())
            .select(*KEY, *PASS_RUSH_COLUMNS))


def tackling(defenders: DataFrame) -> DataFrame:
    return defenders.filter(F.col("_tackle_plays") > 0).select(*KEY, *TACKLING_COLUMNS)


def ball_production(standard: DataFrame) -> DataFrame:
    """Interceptions and breakups per defender-season, which the play stats alone credit."""
    plays = standard.filter("primary_pass_defender_id is not null").withColumnRenamed("primary_pass_defender_id", "player_id")
    return plays.groupBy(*KEY).agg(F.count_if(F.col("interception") == 1).cast("long").alias("interceptions"),
                                   F.count_if(F.col("pass_breakup") == 1).cast("long").alias("pass_breakups"))


def with_snap_counts(defenders: DataFrame, first_parts: DataFrame) -> DataFrame:
    """Participation snap counts and the rates that use them."""
    df = with_participation(defenders, first_parts,
                            ["games", "starts", "def_snaps", "pass_rush_snaps",
                             "run_defense_snaps", "pass_rush_wins"])
    return df.select(
        "*",
        ratio("def_epa_saved_total", "def_snaps").alias("def_epa_saved_per_snap"),
        ratio("pressures", "pass_rush_snaps").alias("pressure_rate"),
        ratio("pass_rush_wins", "pass_rush_snaps").alias("win_rate"),
        ratio("stops", "run_defense_snaps").alias("stop_rate"),
    )


def defense_epa_saved(defenders: DataFrame, first_parts: DataFrame) -> DataFrame:
    covered = defenders.filter(F.col("_coverage_plays") > 0)
    return with_snap_counts(covered, first_parts).select(*KEY, *EPA_SAVED_COLUMNS)


def defense_snap_rates(defenders: DataFrame, first_parts: DataFrame) -> DataFrame:
    rows = defenders.filter(F.col("pressures").isNotNull() | F.col("sacks").isNotNull()
                            | (F.col("_tackle_plays") > 0))
    return with_snap_counts(rows, first_parts).select(*KEY, *SNAP_RATE_COLUMNS)


def defense_table(defenders: DataFrame, stints: DataFrame,
                  first_parts: DataFrame | None) -> DataFrame:
    """The 38-column defender-season table, every credited defender once."""
    df = defenders
    if first_parts is not None:
        df = with_snap_counts(df, first_parts)
    labels = stints.select(*KEY, "player_name", "team_id", "team_name", "conference",
                           position_group(F.col("position")).alias("position_group"))
    df = df.join(labels, KEY, "left")
    return conform(df, DEFENSE_TABLE_COLUMNS, DEFENSE_TYPES)


# ---------------------------------------------------------------- SQL forms
# Written the other way round: one aggregate per role, then full outer joins.

COVERAGE_SQL = f"""
SELECT season, primary_defender_id AS player_id, count(*) AS targets,
       CAST(coalesce(sum(complete), 0) AS BIGINT) AS receptions_allowed,
       CAST(coalesce(sum(yards_gained), 0) AS BIGINT) AS yards_allowed,
       CAST(coalesce(sum(touchdown), 0) AS BIGINT) AS td_allowed,
       coalesce(sum(interception), 0) AS ints,
       avg(CASE WHEN epa <= 0 THEN 1.0 ELSE 0.0 END) AS coverage_success_rate_allowed,
       avg(CASE WHEN yards_gained >= 20 THEN 1.0 ELSE 0.0 END) AS explosive_allowed_rate,
       -sum(epa) AS def_epa_saved_total
FROM charted_plays WHERE is_pass = 1 AND primary_defender_id IS NOT NULL
GROUP BY season, primary_defender_id
"""

COVERAGE_RATES_SQL = f"""
SELECT season, player_id, targets, receptions_allowed, yards_allowed, td_allowed,
       {div_sql('receptions_allowed', 'targets')} AS completion_pct_allowed,
       {div_sql('yards_allowed', 'targets')} AS yards_per_target_allowed,
       coverage_success_rate_allowed, explosive_allowed_rate,
       100.0 * (5 * {div_sql('receptions_allowed', 'targets')}
                + 0.25 * {div_sql('yards_allowed', 'targets')}
                + 20 * {div_sql('td_allowed', 'targets')}
                - 25 * {div_sql('ints', 'targets')}) / 6 AS passer_rating_allowed,
       def_epa_saved_total
FROM coverage_base
"""

PASS_RUSH_SQL = """
SELECT coalesce(p.season, s.season) AS season, coalesce(p.player_id, s.player_id) AS player_id,
       p.pressures, s.sacks
FROM (SELECT season, pass_rusher_id AS player_id, count(*) AS pressures FROM charted_plays
      WHERE pressure = 1 AND pass_rusher_id IS NOT NULL GROUP BY 1, 2) p
FULL OUTER JOIN (SELECT season, sacker_id AS player_id, count(*) AS sacks FROM charted_plays
                 WHERE sack = 1 AND sacker_id IS NOT NULL GROUP BY 1, 2) s
  ON p.season = s.season AND p.player_id = s.player_id
"""

TACKLING_SQL = f"""
SELECT *, solo_tackles + assists AS total_tackles,
       {div_sql('missed_tackles', 'solo_tackles + assists + missed_tackles')} AS missed_tackle_rate
FROM (SELECT season, defender_id AS player_id,
             {', '.join(f'CAST(coalesce(sum({src}), 0) AS BIGINT) AS {out}'
                        for out, src in TACKLING_SUMS.items())}
      FROM charted_plays WHERE defender_id IS NOT NULL GROUP BY season, defender_id)
"""

BALL_SQL = """
SELECT season, primary_pass_defender_id AS player_id,
       count(*) FILTER (WHERE interception = 1) AS interceptions,
       count(*) FILTER (WHERE pass_breakup = 1) AS pass_breakups
FROM charted_plays WHERE primary_pass_defender_id IS NOT NULL
GROUP BY season, primary_pass_defender_id
"""

DEFENDER_KEYS_SQL = """
SELECT season, player_id FROM coverage_rates UNION
SELECT season, player_id FROM pass_rush UNION
SELECT season, player_id FROM tackling_totals UNION
SELECT season, player_id FROM ball_totals
"""

DEFENDER_SEASONS_SQL = f"""
SELECT k.season, k.player_id, c.* EXCLUDE (season, player_id),
       r.pressures, r.sacks, t.* EXCLUDE (season, player_id),
       b.interceptions, b.pass_breakups,
       CAST(p.games AS BIGINT) AS games, CAST(p.starts AS BIGINT) AS starts,
       CAST(p.def_snaps AS BIGINT) AS def_snaps,
       CAST(p.pass_rush_snaps AS BIGINT) AS pass_rush_snaps,
       CAST(p.run_defense_snaps AS BIGINT) AS run_defense_snaps,
       {div_sql('c.def_epa_saved_total', 'p.def_snaps')} AS def_epa_saved_per_snap,
       {div_sql('r.pressures', 'p.pass_rush_snaps')} AS pressure_rate,
       {div_sql('p.pass_rush_wins', 'p.pass_rush_snaps')} AS win_rate,
       {div_sql('t.stops', 'p.run_defense_snaps')} AS stop_rate,
       c.player_id IS NOT NULL AS in_coverage, r.player_id IS NOT NULL AS in_pass_rush,
       t.player_id IS NOT NULL AS in_tackling, b.player_id IS NOT NULL AS in_ball
FROM defender_keys k
LEFT JOIN coverage_rates c ON c.season = k.season AND c.player_id = k.player_id
LEFT JOIN pass_rush r ON r.season = k.season AND r.player_id = k.player_id
LEFT JOIN tackling_totals t ON t.season = k.season AND t.player_id = k.player_id
LEFT JOIN ball_totals b ON b.season = k.season AND b.player_id = k.player_id
LEFT JOIN first_parts p ON p.season = k.season AND p.player_id = k.player_id
"""

DEFENDER_STEPS = chain(CHARTED_STEPS, PARTICIPATION_STEPS, [
    ("coverage_base", COVERAGE_SQL), ("coverage_rates", COVERAGE_RATES_SQL),
    ("pass_rush", PASS_RUSH_SQL), ("tackling_totals", TACKLING_SQL), ("ball_totals", BALL_SQL),
    ("defender_keys", DEFENDER_KEYS_SQL), ("defender_seasons", DEFENDER_SEASONS_SQL)])


def _select(cols: list[str], where: str) -> str:
    return f"SELECT season, player_id, {', '.join(cols)} FROM defender_seasons WHERE {where}"


COVERAGE_ALLOWED_SQL = sql_with(DEFENDER_STEPS, _select(COVERAGE_COLUMNS, "in_coverage"))
PASS_RUSH_PRODUCTION_SQL = sql_with(DEFENDER_STEPS, _select(PASS_RUSH_COLUMNS, "in_pass_rush"))
TACKLING_TOTALS_SQL = sql_with(DEFENDER_STEPS, _select(TACKLING_COLUMNS, "in_tackling"))
BALL_PRODUCTION_SQL = sql_with(DEFENDER_STEPS, _select(BALL_COLUMNS, "in_ball"))
DEFENSE_EPA_SAVED_SQL = sql_with(DEFENDER_STEPS, _select(EPA_SAVED_COLUMNS, "in_coverage"))
DEFENSE_SNAP_RATES_SQL = sql_with(DEFENDER_STEPS,
                                  _select(SNAP_RATE_COLUMNS, "in_pass_rush OR in_tackling"))
