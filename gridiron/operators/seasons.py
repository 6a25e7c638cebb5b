"""Player-seasons of all three offensive roles in one table: under the corrected rules, and before and after late corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import count_where, is_true, mean_where, share, total
from gridiron.operators.charting import CORRECTED_CHARTED_STEPS
from gridiron.operators.sqlchain import sql_with

KEY = ["season", "role", "player_id"]
# Role -> (flag that the play must have, column that names the player).
ROLES = {"passing": ("is_pass", "passer_player_id"), "rushing": ("is_rush", "rusher_player_id"),
         "receiving": ("is_pass", "receiver_player_id")}


def by_role(plays: DataFrame, columns: list[str]) -> DataFrame:
    """A row for each play and offensive role that names a player."""
    players = [F.when((F.col(flag) == 1) & F.col(player).isNotNull(), F.struct(F.lit(role).alias("role"), F.col(player).alias("player_id")))
               for role, (flag, player) in ROLES.items()]
    return plays.select("season", F.inline(F.array_compact(F.array(*players))), *columns)


def corrected_player_seasons(charted: DataFrame) -> DataFrame:
    """One row per season, role and player; ``charted`` follows the corrected rules.

    Sacks are neither attempts nor yards, and a touchdown counts only where the offense kept the ball.
    """
    c = F.col
    rows = by_role(charted, ["yards_gained", "touchdown", "next_possession", "sack", "play_type", "complete", "epa", "air_yards", "fumble_lost"])
    sack = is_true(c("sack") == 1) | is_true(F.lower("play_type").contains("sack"))
    caught = (c("role") != "receiving") | is_true(c("complete") == 1)
    long_gain = c("yards_gained") >= F.when(c("role") == "rushing", 10).otherwise(20)
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("plays"), count_where(~sack).alias("attempts"), total(F.when(~sack, c("yards_gained"))).alias("yards"),
        count_where((c("touchdown") == 1) & (c("next_possession") == 1)).alias("touchdowns"),
        F.sum("fumble_lost").cast("long").alias("fumbles_lost"), F.sum("air_yards").cast("long").alias("air_yards"),
        F.sum("epa").alias("epa_total"), F.avg("epa").alias("epa_per_play"), share(c("epa") > 0).alias("success_rate"),
        F.avg(F.when(caught, is_true(long_gain).cast("int"))).alias("explosive_rate"),
        mean_where((c("role") == "receiving") & (c("air_yards") < 20), "epa").alias("epa_short"))


def restated_player_seasons(first: DataFrame, latest: DataFrame, corrected: DataFrame) -> DataFrame:
    """Seasons of the players in re-delivered plays, by the first and by the latest delivery of each play.

    ``first`` and ``latest`` are scored standard plays, ``corrected`` has the play_id of every play that
    landed several times.  Both versions meet in one aggregate.
    """
    c = F.col
    both = (first.withColumn("_latest", F.lit(False)).select("season", "play_id", "_latest", "yards_gained", "epa", *_ROLE_COLUMNS)
            .union(latest.withColumn("_latest", F.lit(True)).select("season", "play_id", "_latest", "yards_gained", "epa", *_ROLE_COLUMNS))
            .join(corrected.select("play_id", F.lit(1).alias("_corrected")), "play_id", "left"))
    rows = by_role(both, ["play_id", "_latest", "_corrected", "yards_gained", "epa"])
    # A corrected play may name the player in either version or in both: reduce to one row per play first.
    plays = rows.groupBy(*KEY, F.when(c("_corrected") == 1, c("play_id")).alias("_play")).agg(
        *[f(test).alias(f"{name}_{version}") for version, test in (("first", ~c("_latest")), ("latest", c("_latest")))
          for name, f in (("plays", count_where), ("yards", lambda t: total(F.when(t, c("yards_gained")))),
                          ("epa", lambda t: F.coalesce(F.sum(F.when(t, c("epa"))), F.lit(0.0))))])
    sums = [F.sum(f"{name}_{version}").alias(f"{name}_{version}") for name in ("plays", "yards", "epa") for version in ("first", "latest")]
    return plays.groupBy(*KEY).agg(F.count("_play").alias("corrected_plays"), *sums).filter("corrected_plays > 0")


_ROLE_COLUMNS = sorted({column for role in ROLES.values() for column in role})


# ---------------------------------------------------------------- SQL forms

def _role_sql(role: str) -> str:
    flag, player = ROLES[role]
    gain = 10 if role == "rushing" else 20
    among = "complete = 1" if role == "receiving" else "true"
    short = "avg(epa) FILTER (WHERE air_yards < 20)" if role == "receiving" else "CAST(NULL AS DOUBLE)"
    sack = "(coalesce(sack = 1, false) OR coalesce(contains(lower(play_type), 'sack'), false))"
    return f"""
SELECT season, '{role}' AS role, {player} AS player_id, count(*) AS plays, count(*) FILTER (WHERE NOT {sack}) AS attempts,
       CAST(coalesce(sum(yards_gained) FILTER (WHERE NOT {sack}), 0) AS BIGINT) AS yards,
       count(*) FILTER (WHERE touchdown = 1 AND next_possession = 1) AS touchdowns,
       CAST(sum(fumble_lost) AS BIGINT) AS fumbles_lost, CAST(sum(air_yards) AS BIGINT) AS air_yards,
       sum(epa) AS epa_total, avg(epa) AS epa_per_play, avg(CASE WHEN epa > 0 THEN 1 ELSE 0 END) AS success_rate,
       avg(CASE WHEN yards_gained >= {gain} THEN 1 ELSE 0 END) FILTER (WHERE {among}) AS explosive_rate, {short} AS epa_short
FROM corrected_charted_plays WHERE {flag} = 1 AND {player} IS NOT NULL GROUP BY season, {player}"""


CORRECTED_PLAYER_SEASONS_SQL = sql_with(CORRECTED_CHARTED_STEPS, " UNION ALL ".join(_role_sql(role) for role in ROLES))
