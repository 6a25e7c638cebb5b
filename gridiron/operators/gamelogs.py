"""Player game logs: one row per player and game.

Each scored play credits up to three players: its passer (a play typed as a
pass), its rusher (a play typed as a rush) and its receiver (a pass that
names one).  These are the same role rows the season tables aggregate, so
summing a player's game rows over a season gives the season table's
attempts, yards, touchdowns and EPA.

Every play is turned into its role rows with ``explode`` and all lines come
from one grouped aggregate keyed by (season, game, player), which combines
before the shuffle: the team placeholder athlete, credited on many plays,
reaches its reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import count_where, is_true, total
from gridiron.operators.sqlchain import sql_with
from gridiron.operators.standard import SCORED_STEPS

GAME_LOG_KEY = ["season", "game_id", "player_id"]
GAME_LOG_COLUMNS = [
    "season", "game_id", "player_id", "week", "player_name", "team",
    "pass_attempts", "completions", "pass_yards", "pass_td", "interceptions", "sacks",
    "rush_att", "rush_yards", "rush_td",
    "targets", "receptions", "rec_yards", "rec_td",
    "epa_pass", "epa_rush", "epa_recv", "epa_total",
]

# Role -> (player id column, player name column, play-type flag that must be 1).
ROLES = {
    "pass": ("passer_player_id", "passer_player_name", "is_pass"),
    "rush": ("rusher_player_id", "rusher_player_name", "is_rush"),
    "recv": ("receiver_player_id", "receiver_player_name", "is_pass"),
}


def player_game_log(scored: DataFrame) -> DataFrame:
    """Passing, rushing and receiving lines and EPA per (season, game, player).

    ``week`` is the game's week, ``team`` the offense the player was credited
    for (the smallest name if a game ever shows two), ``player_name`` the
    smallest name the stat rows gave.
    """
    credits = F.filter(F.array(*[
        F.when(is_true((F.col(flag) == 1) & F.col(pid).isNotNull()),
               F.struct(F.lit(role).alias("role"), F.col(pid).alias("player_id"),
                        F.col(pname).alias("player_name")))
        for role, (pid, pname, flag) in ROLES.items()]), lambda c: c.isNotNull())
    rows = (scored.select("season", "game_id", "week", "offense", "yards_gained", "complete",
                          "touchdown", "interception", "sack", "epa",
                          F.explode(credits).alias("c"))
            .select("*", "c.role", "c.player_id", "c.player_name").drop("c"))

    def in_role(role: str, x: str) -> Column:
        return F.when(F.col("role") == role, F.col(x))

    def epa_of(role: str) -> Column:
        return F.coalesce(F.sum(in_role(role, "epa")), F.lit(0.0))

    log = rows.groupBy(*GAME_LOG_KEY).agg(
        F.min("week").alias("week"),
        F.min("player_name").alias("player_name"),
        F.min("offense").alias("team"),
        count_where(F.col("role") == "pass").alias("pass_attempts"),
        total(in_role("pass", "complete")).alias("completions"),
        total(in_role("pass", "yards_gained")).alias("pass_yards"),
        total(in_role("pass", "touchdown")).alias("pass_td"),
        total(in_role("pass", "interception")).alias("interceptions"),
        count_where((F.col("role") == "pass") & (F.col("sack") == 1)).alias("sacks"),
        count_where(F.col("role") == "rush").alias("rush_att"),
        total(in_role("rush", "yards_gained")).alias("rush_yards"),
        total(in_role("rush", "touchdown")).alias("rush_td"),
        count_where(F.col("role") == "recv").alias("targets"),
        total(in_role("recv", "complete")).alias("receptions"),
        total(in_role("recv", "yards_gained")).alias("rec_yards"),
        total(in_role("recv", "touchdown")).alias("rec_td"),
        epa_of("pass").alias("epa_pass"),
        epa_of("rush").alias("epa_rush"),
        epa_of("recv").alias("epa_recv"))
    return log.select(*GAME_LOG_COLUMNS[:-1],
                      (F.col("epa_pass") + F.col("epa_rush") + F.col("epa_recv"))
                      .alias("epa_total"))


PLAYER_GAME_LOG_SQL = sql_with(SCORED_STEPS, """
SELECT season, game_id, player_id, min(week) AS week, min(player_name) AS player_name,
       min(offense) AS team,
       count(*) FILTER (WHERE role = 'pass') AS pass_attempts,
       coalesce(sum(complete) FILTER (WHERE role = 'pass'), 0) AS completions,
       coalesce(sum(yards_gained) FILTER (WHERE role = 'pass'), 0) AS pass_yards,
       coalesce(sum(touchdown) FILTER (WHERE role = 'pass'), 0) AS pass_td,
       coalesce(sum(interception) FILTER (WHERE role = 'pass'), 0) AS interceptions,
       count(*) FILTER (WHERE role = 'pass' AND sack = 1) AS sacks,
       count(*) FILTER (WHERE role = 'rush') AS rush_att,
       coalesce(sum(yards_gained) FILTER (WHERE role = 'rush'), 0) AS rush_yards,
       coalesce(sum(touchdown) FILTER (WHERE role = 'rush'), 0) AS rush_td,
       count(*) FILTER (WHERE role = 'recv') AS targets,
       coalesce(sum(complete) FILTER (WHERE role = 'recv'), 0) AS receptions,
       coalesce(sum(yards_gained) FILTER (WHERE role = 'recv'), 0) AS rec_yards,
       coalesce(sum(touchdown) FILTER (WHERE role = 'recv'), 0) AS rec_td,
       coalesce(sum(epa) FILTER (WHERE role = 'pass'), 0.0) AS epa_pass,
       coalesce(sum(epa) FILTER (WHERE role = 'rush'), 0.0) AS epa_rush,
       coalesce(sum(epa) FILTER (WHERE role = 'recv'), 0.0) AS epa_recv,
       coalesce(sum(epa) FILTER (WHERE role = 'pass'), 0.0)
         + coalesce(sum(epa) FILTER (WHERE role = 'rush'), 0.0)
         + coalesce(sum(epa) FILTER (WHERE role = 'recv'), 0.0) AS epa_total
FROM (
  SELECT 'pass' AS role, passer_player_id AS player_id, passer_player_name AS player_name, *
  FROM scored_plays WHERE is_pass = 1 AND passer_player_id IS NOT NULL
  UNION ALL
  SELECT 'rush', rusher_player_id, rusher_player_name, *
  FROM scored_plays WHERE is_rush = 1 AND rusher_player_id IS NOT NULL
  UNION ALL
  SELECT 'recv', receiver_player_id, receiver_player_name, *
  FROM scored_plays WHERE is_pass = 1 AND receiver_player_id IS NOT NULL)
GROUP BY season, game_id, player_id
""")
