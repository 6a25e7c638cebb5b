"""Landing raw plays and play stats as clean, once-only rows.

Plays arrive as deliveries: exact repeats, and late re-deliveries of the same
play with a later ``landed_at`` and corrected values.  One row per play id
survives, the latest delivery.  Stat rows arrive in order within a game
(``stat_seq``); exact repeats collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions.columns import first_of_group
from gridiron.operators.sqlchain import sql_with

REGULAR_WEEKS = (1, 14)

# Raw play column -> landed column name, in landed order; the clock struct is
# flattened into clock_minutes and clock_seconds at its place.
PLAY_COLUMNS = [
    ("id", "play_id"), ("gameId", "game_id"), ("season", "season"), ("week", "week"),
    ("driveId", "drive_id"), ("driveNumber", "drive_number"), ("playNumber", "play_number"),
    ("offense", "offense"), ("offenseConference", "offense_conference"),
    ("offenseScore", "offense_score"), ("defense", "defense"),
    ("defenseConference", "defense_conference"), ("defenseScore", "defense_score"),
    ("home", "home"), ("away", "away"), ("period", "period"),
    ("clock.minutes", "clock_minutes"), ("clock.seconds", "clock_seconds"),
    ("offenseTimeouts", "offense_timeouts"), ("defenseTimeouts", "defense_timeouts"),
    ("yardline", "yardline"), ("yardsToGoal", "yards_to_goal"), ("down", "down"),
    ("distance", "distance"), ("yardsGained", "yards_gained"), ("scoring", "scoring"),
    ("playType", "play_type"), ("playText", "play_text"), ("wallclock", "wallclock"),
    ("ppa", "ppa"), ("landed_at", "landed_at"),
]
INGESTED_PLAY_COLUMNS = [new for _, new in PLAY_COLUMNS]

STAT_COLUMNS = ["game_id", "stat_seq", "play_id", "team", "athlete_id", "athlete_name",
                "stat_type", "stat"]


def utc_time(column: str) -> Column:
    """A time stored without a zone, read as UTC whatever the session's time zone is."""
    return F.concat(F.col(column).cast("timestamp_ntz").cast("string"), F.lit("+00:00")).cast("timestamp")


def ingest_plays(raw: DataFrame, weeks: tuple[int, int] = REGULAR_WEEKS, first: bool = False) -> DataFrame:
    """Weeks ``weeks`` only, one row per play id: the latest delivery, or the ``first``."""
    kept = raw.filter(F.col("week").between(*weeks))
    latest = Window.partitionBy("id").orderBy(F.asc("landed_at") if first else F.desc("landed_at"))
    out = [F.col(old).alias(new) for old, new in PLAY_COLUMNS]
    out[-1] = utc_time("landed_at").alias("landed_at")
    return first_of_group(kept, latest).select(out)


def ingest_play_stats(raw: DataFrame) -> DataFrame:
    """One row per (game_id, stat_seq), values unchanged.

    Rows with the same key are copies, so comparing keys is enough, and a job that only counts
    rows reads just these two columns.
    """
    return raw.select(*STAT_COLUMNS).dropDuplicates(["game_id", "stat_seq"])


INGESTED_PLAYS_SQL = """
SELECT DISTINCT id AS play_id, gameId AS game_id, season, week, driveId AS drive_id,
       driveNumber AS drive_number, playNumber AS play_number, offense,
       offenseConference AS offense_conference, offenseScore AS offense_score, defense,
       defenseConference AS defense_conference, defenseScore AS defense_score, home, away,
       period, struct_extract(clock, 'minutes') AS clock_minutes,
       struct_extract(clock, 'seconds') AS clock_seconds,
       offenseTimeouts AS offense_timeouts, defenseTimeouts AS defense_timeouts, yardline,
       yardsToGoal AS yards_to_goal, down, distance, yardsGained AS yards_gained, scoring,
       playType AS play_type, playText AS play_text, wallclock, ppa, landed_at
FROM plays p
WHERE week BETWEEN 1 AND 14
  AND landed_at = (SELECT max(q.landed_at) FROM plays q
                   WHERE q.id = p.id AND q.week BETWEEN 1 AND 14)
"""

INGESTED_STATS_SQL = """
SELECT DISTINCT game_id, stat_seq, play_id, team, athlete_id, athlete_name, stat_type, stat
FROM play_stats
"""

INGESTED_PLAYS_STEPS = [("ingested_plays", INGESTED_PLAYS_SQL)]
INGESTED_STATS_STEPS = [("ingested_stats", INGESTED_STATS_SQL)]

INGEST_PLAYS_SQL = sql_with(INGESTED_PLAYS_STEPS, "SELECT * FROM ingested_plays")
INGEST_PLAY_STATS_SQL = sql_with(INGESTED_STATS_STEPS, "SELECT * FROM ingested_stats")
PLAY_TYPE_CATALOG_SQL = "SELECT id, text, abbreviation FROM play_types"
STAT_TYPE_CATALOG_SQL = "SELECT id, name FROM stat_types"
