"""Team-season and drive rollups of the scored plays.

``team_seasons`` is the team-season table the receiver shares divide by:
every play typed as a pass counts toward its offense's pass attempts and
air yards, whether or not it names a passer or a receiver.  It also carries
the team's rushing volume and EPA per play, the team-level view of the
player tables.

``drive_outcomes`` has one row per drive: who had the ball, where the
drive started, how many plays and yards it took, how it ended and the
points scored on it (the label behind drive-based expected-points fits).

Both are one grouped aggregate.  Team keys are few (a few hundred a season)
and one team may hold a large share of the plays, so every aggregate
combines partially before the shuffle and a hot team reaches its reducer as
one row per map task.  Drives are many and small, so their key spreads
evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import count_where, is_true, mean_where, ratio, total
from gridiron.operators.charting import CHARTED_STEPS
from gridiron.operators.sqlchain import chain, sql_with
from gridiron.operators.standard import CORRECTED_SCORED_STEPS

TEAM_KEY = ["season", "team"]
TEAM_SEASON_COLUMNS = [
    "season", "team", "games", "plays", "pass_attempts", "completions", "pass_yards",
    "air_yards", "sacks", "interceptions", "rush_attempts", "rush_yards", "touchdowns",
    "epa_total", "epa_per_play", "epa_per_pass", "epa_per_rush", "success_rate",
    "completion_pct", "yards_per_pass", "yards_per_rush",
]

DRIVE_KEY = ["season", "game_id", "drive_id"]
DRIVE_COLUMNS = [
    "season", "game_id", "drive_id", "drive_number", "offense", "defense", "plays",
    "start_yardline_100", "yards", "first_play_type", "last_play_type", "touchdown",
    "field_goal_attempt", "punt", "safety", "turnovers", "points", "epa_total",
]


# team_seasons column -> the same measure seen from the defense.
DEFENSE_NAMES = {
    "plays": "plays_faced", "pass_attempts": "pass_attempts_faced",
    "completions": "completions_allowed", "pass_yards": "pass_yards_allowed",
    "air_yards": "air_yards_allowed", "rush_attempts": "rush_attempts_faced",
    "rush_yards": "rush_yards_allowed", "epa_total": "epa_allowed_total",
    "epa_per_play": "epa_allowed_per_play", "epa_per_pass": "epa_allowed_per_pass",
    "epa_per_rush": "epa_allowed_per_rush", "success_rate": "success_rate_allowed",
    "completion_pct": "completion_pct_allowed", "yards_per_pass": "yards_per_pass_allowed",
    "yards_per_rush": "yards_per_rush_allowed",
}
DEFENSE_TEAM_SEASON_COLUMNS = [DEFENSE_NAMES.get(c, c) for c in TEAM_SEASON_COLUMNS]


def team_seasons(charted: DataFrame) -> DataFrame:
    """One row per (season, offense team) with passing, rushing and EPA totals and rates."""
    return _team_totals(charted, "offense")


def defense_team_seasons(charted: DataFrame) -> DataFrame:
    """One row per (season, defense team): what the defense faced and allowed.

    The same measures as ``team_seasons`` grouped by the defending team;
    sacks and interceptions are the defense's own.
    """
    totals = _team_totals(charted, "defense")
    return totals.select(*[F.col(c).alias(DEFENSE_NAMES.get(c, c)) for c in TEAM_SEASON_COLUMNS])


def _team_totals(charted: DataFrame, side: str) -> DataFrame:
    c = F.col
    is_pass, is_rush = c("is_pass") == 1, c("is_rush") == 1
    scrimmage = is_pass | is_rush
    agg = (charted.withColumnRenamed(side, "team")
           .groupBy(*TEAM_KEY)
           .agg(F.count_distinct("game_id").cast("long").alias("games"),
                F.count(F.lit(1)).cast("long").alias("plays"),
                count_where(is_pass).alias("pass_attempts"),
                count_where(is_pass & (c("complete") == 1)).alias("completions"),
                total(F.when(is_pass, c("yards_gained"))).alias("pass_yards"),
                total(F.when(is_pass, c("air_yards"))).alias("air_yards"),
                count_where(is_pass & (c("sack") == 1)).alias("sacks"),
                count_where(is_pass & (c("interception") == 1)).alias("interceptions"),
                count_where(is_rush).alias("rush_attempts"),
                total(F.when(is_rush, c("yards_gained"))).alias("rush_yards"),
                count_where(c("touchdown") == 1).alias("touchdowns"),
                F.coalesce(F.sum("epa"), F.lit(0.0)).alias("epa_total"),
                F.avg("epa").alias("epa_per_play"),
                mean_where(is_pass, "epa").alias("epa_per_pass"),
                mean_where(is_rush, "epa").alias("epa_per_rush"),
                F.avg(F.when(scrimmage, is_true(c("epa") > 0).cast("int")))
                .alias("success_rate")))
    return agg.select(
        *TEAM_SEASON_COLUMNS[:-3],
        ratio("completions", "pass_attempts").alias("completion_pct"),
        ratio("pass_yards", "pass_attempts").alias("yards_per_pass"),
        ratio("rush_yards", "rush_attempts").alias("yards_per_rush"))


def conference_seasons(charted: DataFrame) -> DataFrame:
    """One row per season and conference: passes and rushes of its offenses and against its defenses.

    Independents (a null conference) are a row too; a game within a conference counts on both sides.
    """
    c = F.col
    plays = charted.filter("is_pass = 1 or is_rush = 1")
    is_pass, is_rush = c("is_pass") == 1, c("is_rush") == 1
    success = F.avg(is_true(c("epa") > 0).cast("int"))
    offense = plays.groupBy("season", c("offense_conference").alias("conference")).agg(
        F.count_distinct("offense").alias("teams"), F.count_distinct("game_id", "offense").alias("games"),
        count_where(is_pass).alias("passes"), count_where(is_rush).alias("rushes"),
        total(F.when(is_pass, c("yards_gained"))).alias("pass_yards"), total(F.when(is_rush, c("yards_gained"))).alias("rush_yards"),
        total("air_yards").alias("air_yards"), F.avg("epa").alias("epa_per_play"), mean_where(is_pass, "epa").alias("epa_per_pass"),
        mean_where(is_rush, "epa").alias("epa_per_rush"), success.alias("success_rate"))
    defense = plays.groupBy(c("season").alias("_s"), c("defense_conference").alias("_c")).agg(
        count_where(is_pass).alias("passes_faced"), count_where(is_rush).alias("rushes_faced"), total("yards_gained").alias("yards_allowed"),
        F.avg("epa").alias("epa_per_play_allowed"), success.alias("success_rate_allowed"),
        count_where(c("sack") == 1).alias("sacks"), count_where(c("interception") == 1).alias("interceptions"))
    joined = offense.join(defense, (c("season") == c("_s")) & c("conference").eqNullSafe(c("_c")), "full")
    rates = {f.name for f in joined.schema.fields if f.dataType.typeName() == "double"}
    return joined.select(F.coalesce("season", "_s").alias("season"), F.coalesce("conference", "_c").alias("conference"),
                         *[c(x) if x in rates else F.coalesce(x, F.lit(0)).alias(x) for x in joined.columns
                           if x not in ("season", "conference", "_s", "_c")])


def drive_outcomes(scored: DataFrame) -> DataFrame:
    """One row per drive: team, start, plays, yards, how it ended, points and EPA.

    Plays are ordered within the drive by play number, then play id, so the
    first and last play are well defined even when numbers repeat.  Points are the
    offense's: those on plays that change possession count against it.
    """
    c = F.col
    order = F.struct("play_number", "play_id")
    first = lambda x: F.min_by(x, order)
    last = lambda x: F.max_by(x, order)
    return (scored.groupBy(*DRIVE_KEY)
            .agg(F.min("drive_number").alias("drive_number"),
                 first(c("offense")).alias("offense"),
                 first(c("defense")).alias("defense"),
                 F.count(F.lit(1)).cast("long").alias("plays"),
                 first(c("yardline_100")).alias("start_yardline_100"),
                 total("yards_gained").alias("yards"),
                 first(c("play_type")).alias("first_play_type"),
                 last(c("play_type")).alias("last_play_type"),
                 F.max(is_true(c("touchdown") == 1)).alias("touchdown"),
                 F.max(c("fg_attempt") == 1).alias("field_goal_attempt"),
                 F.max(c("punt_attempt") == 1).alias("punt"),
                 F.max(c("safety") == 1).alias("safety"),
                 count_where(c("next_possession") == -1).alias("turnovers"),
                 total(c("points_scored") * c("next_possession")).alias("points"),
                 F.coalesce(F.sum("epa"), F.lit(0.0)).alias("epa_total"))
            .select(*DRIVE_COLUMNS))


def _team_seasons_sql(side: str, names: dict[str, str]) -> str:
    return sql_with(CHARTED_STEPS, _TEAM_SEASONS_TEMPLATE.format(
        side=side, **{c: names.get(c, c) for c in TEAM_SEASON_COLUMNS}))


_TEAM_SEASONS_TEMPLATE = """
SELECT season, team, games, plays AS {plays}, pass_attempts AS {pass_attempts},
       completions AS {completions}, pass_yards AS {pass_yards}, air_yards AS {air_yards}, sacks,
       interceptions, rush_attempts AS {rush_attempts}, rush_yards AS {rush_yards}, touchdowns,
       epa_total AS {epa_total}, epa_per_play AS {epa_per_play}, epa_per_pass AS {epa_per_pass},
       epa_per_rush AS {epa_per_rush}, success_rate AS {success_rate},
       CASE WHEN pass_attempts > 0 THEN completions / pass_attempts END AS {completion_pct},
       CASE WHEN pass_attempts > 0 THEN pass_yards / pass_attempts END AS {yards_per_pass},
       CASE WHEN rush_attempts > 0 THEN rush_yards / rush_attempts END AS {yards_per_rush}
FROM (
  SELECT season, {side} AS team,
         count(DISTINCT game_id) AS games,
         count(*) AS plays,
         count(*) FILTER (WHERE is_pass = 1) AS pass_attempts,
         count(*) FILTER (WHERE is_pass = 1 AND complete = 1) AS completions,
         coalesce(sum(yards_gained) FILTER (WHERE is_pass = 1), 0) AS pass_yards,
         coalesce(sum(air_yards) FILTER (WHERE is_pass = 1), 0) AS air_yards,
         count(*) FILTER (WHERE is_pass = 1 AND sack = 1) AS sacks,
         count(*) FILTER (WHERE is_pass = 1 AND interception = 1) AS interceptions,
         count(*) FILTER (WHERE is_rush = 1) AS rush_attempts,
         coalesce(sum(yards_gained) FILTER (WHERE is_rush = 1), 0) AS rush_yards,
         count(*) FILTER (WHERE touchdown = 1) AS touchdowns,
         coalesce(sum(epa), 0.0) AS epa_total,
         avg(epa) AS epa_per_play,
         avg(epa) FILTER (WHERE is_pass = 1) AS epa_per_pass,
         avg(epa) FILTER (WHERE is_rush = 1) AS epa_per_rush,
         avg(CASE WHEN epa > 0 THEN 1 ELSE 0 END) FILTER (WHERE is_pass = 1 OR is_rush = 1)
           AS success_rate
  FROM charted_plays
  GROUP BY season, {side})
"""

TEAM_SEASONS_SQL = _team_seasons_sql("offense", {})
DEFENSE_TEAM_SEASONS_SQL = _team_seasons_sql("defense", DEFENSE_NAMES)

DRIVE_OUTCOMES_SQL = sql_with(CORRECTED_SCORED_STEPS, """
SELECT f.season, f.game_id, f.drive_id, a.drive_number, f.offense, f.defense, a.plays,
       f.yardline_100 AS start_yardline_100, a.yards, f.play_type AS first_play_type,
       l.play_type AS last_play_type, a.touchdown, a.field_goal_attempt, a.punt, a.safety,
       a.turnovers, a.points, a.epa_total
FROM (SELECT season, game_id, drive_id, min(drive_number) AS drive_number, count(*) AS plays,
             coalesce(sum(yards_gained), 0) AS yards,
             bool_or(coalesce(touchdown = 1, false)) AS touchdown,
             bool_or(fg_attempt = 1) AS field_goal_attempt, bool_or(punt_attempt = 1) AS punt,
             bool_or(safety = 1) AS safety,
             count(*) FILTER (WHERE next_possession = -1) AS turnovers,
             coalesce(sum(points_scored * next_possession), 0) AS points, coalesce(sum(epa), 0.0) AS epa_total
      FROM corrected_scored_plays GROUP BY season, game_id, drive_id) a
JOIN (SELECT *, row_number() OVER (PARTITION BY season, game_id, drive_id
                                   ORDER BY play_number, play_id) AS k
      FROM corrected_scored_plays) f
  ON f.season = a.season AND f.game_id = a.game_id AND f.drive_id = a.drive_id AND f.k = 1
JOIN (SELECT *, row_number() OVER (PARTITION BY season, game_id, drive_id
                                   ORDER BY play_number DESC, play_id DESC) AS k
      FROM corrected_scored_plays) l
  ON l.season = a.season AND l.game_id = a.game_id AND l.drive_id = a.drive_id AND l.k = 1
""")

CONFERENCE_SEASONS_SQL = sql_with(chain(CHARTED_STEPS, [("in_conference", """
SELECT p.*, i.offense_conference, i.defense_conference FROM charted_plays p JOIN ingested_plays i ON i.play_id = p.play_id
WHERE p.is_pass = 1 OR p.is_rush = 1
"""), ("conferences", """
SELECT season, offense_conference AS conference FROM in_conference UNION SELECT season, defense_conference FROM in_conference
""")]), """
SELECT k.season, k.conference, o.* EXCLUDE (season, conference), d.* EXCLUDE (season, conference)
FROM conferences k
JOIN (SELECT k.season, k.conference, count(DISTINCT offense) AS teams, count(DISTINCT (game_id, offense)) AS games,
             count(*) FILTER (WHERE is_pass = 1) AS passes, count(*) FILTER (WHERE is_rush = 1) AS rushes,
             CAST(coalesce(sum(yards_gained) FILTER (WHERE is_pass = 1), 0) AS BIGINT) AS pass_yards,
             CAST(coalesce(sum(yards_gained) FILTER (WHERE is_rush = 1), 0) AS BIGINT) AS rush_yards,
             CAST(coalesce(sum(air_yards), 0) AS BIGINT) AS air_yards, avg(epa) AS epa_per_play,
             avg(epa) FILTER (WHERE is_pass = 1) AS epa_per_pass, avg(epa) FILTER (WHERE is_rush = 1) AS epa_per_rush,
             count(*) FILTER (WHERE epa > 0) / nullif(count(play_id), 0) AS success_rate
      FROM conferences k LEFT JOIN in_conference p
        ON p.season = k.season AND p.offense_conference IS NOT DISTINCT FROM k.conference
      GROUP BY k.season, k.conference) o
  ON o.season = k.season AND o.conference IS NOT DISTINCT FROM k.conference
JOIN (SELECT k.season, k.conference, count(*) FILTER (WHERE is_pass = 1) AS passes_faced,
             count(*) FILTER (WHERE is_rush = 1) AS rushes_faced, CAST(coalesce(sum(yards_gained), 0) AS BIGINT) AS yards_allowed,
             avg(epa) AS epa_per_play_allowed, count(*) FILTER (WHERE epa > 0) / nullif(count(play_id), 0) AS success_rate_allowed,
             count(*) FILTER (WHERE sack = 1) AS sacks, count(*) FILTER (WHERE interception = 1) AS interceptions
      FROM conferences k LEFT JOIN in_conference p
        ON p.season = k.season AND p.defense_conference IS NOT DISTINCT FROM k.conference
      GROUP BY k.season, k.conference) d
  ON d.season = k.season AND d.conference IS NOT DISTINCT FROM k.conference
""")
