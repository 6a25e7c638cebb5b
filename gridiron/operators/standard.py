"""Standard plays: type flags, scoring, next game state and expected points.

Everything here is a narrow projection over the attributed plays (no
shuffle, no window): the next down, distance, yardline and possession of a
play come from the same row.  Two rule sets exist:

* ``coded`` keeps the stock formulas: a turnover does not mirror the
  yardline, the state after a score is filled like any null state, field goals
  score 0 and sack yards keep the feed's sign.
* ``corrected`` mirrors the field on a change of possession, gives 0 value
  after a terminal play, scores a made field goal 3, does not flip possession
  on an own fumble recovery, and makes sack yards negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import as_int_flag, contains_any, is_true, non_empty
from gridiron.functions.ep import STOCK_MODEL, EPModel
from gridiron.operators.attribution import ATTRIBUTED_STEPS
from gridiron.operators.sqlchain import chain, sql_with

RULES = ("coded", "corrected")

# Lower-cased play-type substrings behind each type flag.
PASS_WORDS = ["pass", "sack", "interception", "incomplet"]
RUSH_WORDS = ["rush", "run", "kneel", "draw"]

STANDARD_COLUMNS = [
    "play_id", "game_id", "season", "week", "offense", "defense", "play_type", "down",
    "distance", "yardline_100", "yards_gained", "passer_player_id", "passer_player_name",
    "rusher_player_id", "rusher_player_name", "receiver_player_id", "receiver_player_name",
    "fumble_recovery_id", "fumble_recovery_name", "is_pass", "is_rush", "complete", "touchdown",
    "safety", "points_scored", "interception", "sack", "sack_yards", "fumble", "fg_attempt",
    "punt_attempt", "next_possession", "next_down", "next_distance", "next_yardline_100",
    "ppa_connelly",
]

# Carried beside the standard columns for the defender, drive, half, conference and audit tables.
EXTRA_COLUMNS = ["drive_id", "drive_number", "play_number", "period", "offense_conference",
                 "defense_conference", "landed_at",
                 "primary_pass_defender_id", "pass_breakup", "fumble_forced_id", "tackler_id"]


def _yardline(df: DataFrame) -> Column:
    # Field position from the goal line being attacked; the raw yardline is the
    # fallback only for feeds that lack the yards-to-goal column altogether.
    return F.col("yards_to_goal") if "yards_to_goal" in df.columns else F.col("yardline")


def standardize_plays(attributed: DataFrame, rules: str = "coded") -> DataFrame:
    """Standard play columns, plus the extra role columns, for every play."""
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}")
    corrected = rules == "corrected"
    pt = F.col("play_type")
    low = F.lower(pt)

    df = attributed.select(
        "*",
        _yardline(attributed).alias("yardline_100"),
        F.col("ppa").alias("ppa_connelly"),
        F.col("completion").alias("complete"),
        as_int_flag(contains_any(pt, PASS_WORDS)).alias("is_pass"),
        as_int_flag(low.contains("safety")).alias("safety"),
        as_int_flag(low.contains("field goal")).alias("fg_attempt"),
        as_int_flag(low.contains("punt")).alias("punt_attempt"),
    )
    df = df.withColumn("is_rush",
                       as_int_flag(contains_any(pt, RUSH_WORDS) & (F.col("is_pass") == 0)))
    if corrected:
        df = df.withColumn("sack_yards", -F.abs(F.col("sack_yards")))

    points = F.when(is_true(F.col("touchdown") == 1), 7).when(F.col("safety") == 1, -2)
    if corrected:
        points = points.when(is_true(low.contains("field goal good")), 3)
    df = df.withColumn("points_scored", points.otherwise(0))

    gain, down, dist, yl = (F.col("yards_gained"), F.col("down"), F.col("distance"),
                            F.col("yardline_100"))
    terminal = (is_true(F.col("touchdown") == 1) | (F.col("safety") == 1)
                | (F.col("fg_attempt") == 1) | (F.col("punt_attempt") == 1))
    recovered_by_defense = non_empty("fumble_recovery_name")
    if corrected:
        own_recovery = is_true(low.contains("fumble recovery (own)"))
        recovered_by_defense = recovered_by_defense & ~own_recovery
    failed_fourth = is_true((down == 4) & ((F.col("is_pass") == 1) | (F.col("is_rush") == 1))
                            & (gain < dist))
    flips = is_true(F.col("interception") == 1) | recovered_by_defense | failed_fourth
    df = df.withColumn("next_possession", F.when(flips, -1).otherwise(1))
    flipped = F.col("next_possession") == -1

    next_down = (F.when(terminal, F.lit(None).cast("int"))
                 .when(flipped | is_true(down == 4), 1)
                 .when(down.between(1, 3), F.when(is_true(gain >= dist), 1).otherwise(down + 1))
                 .otherwise(0))
    df = df.withColumn("next_down", next_down)
    to_goal = yl - gain
    next_distance = (F.when(terminal, F.lit(None).cast("int"))
                     .when(F.col("next_down") == 1,
                           F.when(is_true(to_goal < 10), to_goal).otherwise(10))
                     .otherwise(dist - gain))
    next_yardline = F.when(terminal, F.lit(None).cast("int")).otherwise(to_goal)
    if corrected:
        mirrored = F.lit(100) - to_goal
        turnover = flipped & ~terminal
        next_yardline = F.when(turnover, mirrored).otherwise(next_yardline)
        next_distance = F.when(turnover, F.least(F.lit(10), mirrored)).otherwise(next_distance)
        df = df.withColumn("next_down", F.when(turnover, 1).otherwise(F.col("next_down")))
    df = (df.withColumn("next_distance", next_distance)
          .withColumn("next_yardline_100", next_yardline))
    df = df.withColumn("_terminal", terminal)
    keep = STANDARD_COLUMNS + [c for c in EXTRA_COLUMNS if c in df.columns] + ["_terminal"]
    return df.select(*keep)


def with_epa(plays: DataFrame, model: EPModel = STOCK_MODEL, rules: str = "coded",
             down: str = "down", distance: str = "distance", yardline: str = "yardline_100",
             next_down: str = "next_down", next_distance: str = "next_distance",
             next_yardline: str = "next_yardline_100", possession: str = "next_possession",
             points: str = "points_scored") -> DataFrame:
    """Add ``ep_before``, ``ep_after`` and ``epa`` to standard plays.

    epa = possession * (points + EP after) - EP before, with absent or null
    points as 0.  Under ``corrected`` rules EP after a terminal play is 0.
    """
    ep_after = model.expected_points(next_down, next_distance, next_yardline)
    if rules == "corrected":
        ep_after = F.when(F.col("_terminal"), F.lit(0.0)).otherwise(ep_after)
    pts = F.coalesce(F.col(points), F.lit(0)) if points in plays.columns else F.lit(0)
    return (plays
            .withColumn("ep_before", model.expected_points(down, distance, yardline))
            .withColumn("ep_after", ep_after)
            .withColumn("epa", F.col(possession) * (pts + F.col("ep_after")) - F.col("ep_before")))


def situations(plays: DataFrame) -> DataFrame:
    """The shared situation tests as booleans; a test on null is false."""
    c = F.col
    tests = {
        "success": c("epa") > 0,
        "explosive_pass": (c("is_pass") == 1) & (c("yards_gained") >= 20),
        "explosive_rush": (c("is_rush") == 1) & (c("yards_gained") >= 10),
        "early": c("down").isin(1, 2),
        "late": c("down").isin(3, 4),
        "short": c("distance") <= 2,
        "red_zone": c("yardline_100") <= 20,
        "light_box": c("defenders_in_box") <= 6,
        "heavy_box": c("defenders_in_box") >= 7,
        "deep": c("air_yards") >= 20,
    }
    return plays.select("play_id", *[is_true(p).alias(n) for n, p in tests.items()])


SITUATION_COLUMNS = ["success", "explosive_pass", "explosive_rush", "early", "late", "short",
                     "red_zone", "light_box", "heavy_box", "deep"]


def _standard_sql(corrected: bool) -> str:
    pt = "lower(play_type)"
    is_pass = " OR ".join(f"contains({pt}, '{w}')" for w in PASS_WORDS)
    is_rush = " OR ".join(f"contains({pt}, '{w}')" for w in RUSH_WORDS)
    own = f" AND NOT coalesce(contains({pt}, 'fumble recovery (own)'), false)" if corrected else ""
    fg_points = (f"WHEN coalesce(contains({pt}, 'field goal good'), false) THEN 3 "
                 if corrected else "")
    sack_yards = "-abs(sack_yards)" if corrected else "sack_yards"
    if corrected:
        nd = """CASE WHEN terminal THEN NULL WHEN next_possession = -1 THEN 1 ELSE next_down0 END"""
        ndist = """CASE WHEN terminal THEN NULL
                    WHEN next_possession = -1 THEN least(10, 100 - (yardline_100 - yards_gained))
                    ELSE next_distance0 END"""
        nyl = """CASE WHEN terminal THEN NULL
                  WHEN next_possession = -1 THEN 100 - (yardline_100 - yards_gained)
                  ELSE yardline_100 - yards_gained END"""
    else:
        nd, ndist = "next_down0", "next_distance0"
        nyl = "CASE WHEN terminal THEN NULL ELSE yardline_100 - yards_gained END"
    return f"""
SELECT play_id, game_id, season, week, offense, defense, play_type, down, distance,
       yardline_100, yards_gained, passer_player_id, passer_player_name, rusher_player_id,
       rusher_player_name, receiver_player_id, receiver_player_name, fumble_recovery_id,
       fumble_recovery_name, is_pass, is_rush, complete, touchdown, safety, points_scored,
       interception, sack, sack_yards, fumble, fg_attempt, punt_attempt, next_possession,
       {nd} AS next_down, {ndist} AS next_distance, {nyl} AS next_yardline_100, ppa_connelly,
       terminal, primary_pass_defender_id, pass_breakup, landed_at, drive_id, drive_number,
       play_number
FROM (
  SELECT *,
         CASE WHEN terminal THEN NULL
              WHEN next_down0 = 1 THEN CASE WHEN yardline_100 - yards_gained < 10
                                            THEN yardline_100 - yards_gained ELSE 10 END
              ELSE distance - yards_gained END AS next_distance0
  FROM (
    SELECT *,
           CASE WHEN terminal THEN NULL
                WHEN next_possession = -1 OR down = 4 THEN 1
                WHEN down BETWEEN 1 AND 3 THEN CASE WHEN yards_gained >= distance THEN 1
                                                    ELSE down + 1 END
                ELSE 0 END AS next_down0
    FROM (
      SELECT *,
             coalesce(touchdown = 1, false) OR safety = 1 OR fg_attempt = 1
               OR punt_attempt = 1 AS terminal,
             CASE WHEN coalesce(interception = 1, false)
                    OR (coalesce(fumble_recovery_name <> '', false){own})
                    OR coalesce(down = 4 AND (is_pass = 1 OR is_rush = 1)
                                AND yards_gained < distance, false)
                  THEN -1 ELSE 1 END AS next_possession,
             CASE WHEN coalesce(touchdown = 1, false) THEN 7 WHEN safety = 1 THEN -2
                  {fg_points}ELSE 0 END AS points_scored
      FROM (
        SELECT play_id, game_id, season, week, offense, defense, play_type, down, distance,
               yards_to_goal AS yardline_100, yards_gained, passer_player_id,
               passer_player_name, rusher_player_id, rusher_player_name, receiver_player_id,
               receiver_player_name, fumble_recovery_id, fumble_recovery_name,
               CASE WHEN coalesce({is_pass}, false) THEN 1 ELSE 0 END AS is_pass,
               CASE WHEN coalesce(({is_rush}) AND NOT ({is_pass}), false) THEN 1 ELSE 0 END AS is_rush,
               completion AS complete, touchdown,
               CASE WHEN coalesce(contains({pt}, 'safety'), false) THEN 1 ELSE 0 END AS safety,
               interception, sack, {sack_yards} AS sack_yards, fumble,
               CASE WHEN coalesce(contains({pt}, 'field goal'), false) THEN 1 ELSE 0 END AS fg_attempt,
               CASE WHEN coalesce(contains({pt}, 'punt'), false) THEN 1 ELSE 0 END AS punt_attempt,
               ppa AS ppa_connelly, primary_pass_defender_id, pass_breakup,
               landed_at, drive_id, drive_number, play_number
        FROM attributed_plays))))
"""


def _ep_sql(d: str, k: str, y: str) -> str:
    return (f"round(-0.6 - 0.7 * least(greatest(coalesce({d}, 1), 1), 4)"
            f" - 0.9 * ln(1 + greatest(coalesce({k}, 10), 0))"
            f" + 7 * (100 - least(greatest(coalesce({y}, 50), 0), 100)) / 100.0, 10)")


def _epa_sql(source: str, corrected: bool) -> str:
    after = _ep_sql("next_down", "next_distance", "next_yardline_100")
    if corrected:
        after = f"CASE WHEN terminal THEN 0.0 ELSE {after} END"
    return f"""
SELECT *, next_possession * (coalesce(points_scored, 0) + ep_after) - ep_before AS epa
FROM (SELECT *, {_ep_sql('down', 'distance', 'yardline_100')} AS ep_before,
             {after} AS ep_after
      FROM {source})
"""


STANDARD_PLAYS_SQL = _standard_sql(corrected=False)
CORRECTED_STANDARD_PLAYS_SQL = _standard_sql(corrected=True)
SCORED_PLAYS_SQL = _epa_sql("standard_plays", corrected=False)
CORRECTED_SCORED_PLAYS_SQL = _epa_sql("corrected_standard_plays", corrected=True)

STANDARD_STEPS = chain(ATTRIBUTED_STEPS, [("standard_plays", STANDARD_PLAYS_SQL)])
SCORED_STEPS = chain(STANDARD_STEPS, [("scored_plays", SCORED_PLAYS_SQL)])
CORRECTED_SCORED_STEPS = chain(ATTRIBUTED_STEPS, [
    ("corrected_standard_plays", CORRECTED_STANDARD_PLAYS_SQL),
    ("corrected_scored_plays", CORRECTED_SCORED_PLAYS_SQL),
])

STANDARDIZE_PLAYS_SQL = sql_with(STANDARD_STEPS,
                                 f"SELECT {', '.join(STANDARD_COLUMNS)} FROM standard_plays")
PLAY_EPA_SQL = sql_with(SCORED_STEPS,
                        "SELECT play_id, season, ep_before, ep_after, epa FROM scored_plays")
PLAY_EPA_CORRECTED_SQL = sql_with(
    CORRECTED_SCORED_STEPS,
    "SELECT play_id, season, ep_before, ep_after, epa FROM corrected_scored_plays")
