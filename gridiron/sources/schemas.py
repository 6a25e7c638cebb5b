"""Declared schemas of the landed tables.

Reading with a declared schema keeps types stable across files and seasons
and skips schema inference on large folders.
"""

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_PLAYS = _schema(
    ("id", S), ("driveId", S), ("gameId", L), ("season", I), ("week", I),
    ("driveNumber", I), ("playNumber", I), ("offense", S), ("offenseConference", S),
    ("offenseScore", I), ("defense", S), ("defenseConference", S), ("defenseScore", I),
    ("home", S), ("away", S), ("period", I),
    ("clock", _schema(("minutes", I), ("seconds", I))),
    ("offenseTimeouts", I), ("defenseTimeouts", I), ("yardline", I), ("yardsToGoal", I),
    ("down", I), ("distance", I), ("yardsGained", I), ("scoring", B), ("playType", S),
    ("playText", S), ("wallclock", S), ("ppa", D), ("landed_at", T.TimestampNTZType()),
)

PLAY_STATS = _schema(
    ("game_id", L), ("play_id", S), ("stat_seq", I), ("team", S), ("athlete_id", S),
    ("athlete_name", S), ("stat_type", S), ("stat", I),
)

CHARTING_FLAGS = [
    "scramble", "pressure", "blitz", "play_action_flag", "rpo", "screen_pass_flag",
    "throwaway_flag", "fumble_lost", "read_option", "drop", "slot_aligned", "wide_aligned",
    "inline_aligned", "vs_man", "vs_zone", "tackle_primary", "tackle_assist",
    "missed_tackle", "tfl", "stop", "forced_fumble", "fumble_recovery", "defensive_td",
]
CHARTING_COUNTS = ["yards_before_contact", "broken_tackles", "forced_missed_tackles",
                   "defenders_in_box", "air_yards", "yac"]
CHARTING_DOUBLES = ["time_to_throw_seconds", "separation"]
CHARTING_IDS = ["primary_defender_id", "pass_rusher_id", "sacker_id", "defender_id"]
CHARTING_COLUMNS = CHARTING_FLAGS + CHARTING_COUNTS + CHARTING_DOUBLES + CHARTING_IDS

CHARTING = _schema(
    ("play_id", S), ("game_id", L),
    *[(c, I) for c in CHARTING_FLAGS + CHARTING_COUNTS],
    *[(c, D) for c in CHARTING_DOUBLES],
    *[(c, S) for c in CHARTING_IDS],
)

PARTICIPATION_COUNTS = ["games", "starts", "snaps", "routes", "def_snaps", "pass_rush_snaps",
                        "run_defense_snaps", "pass_rush_wins", "slot_snaps", "wide_snaps",
                        "inline_snaps"]
PARTICIPATION = _schema(("season", I), ("player_id", S), ("row_seq", L),
                        *[(c, I) for c in PARTICIPATION_COUNTS])

TEAMS = _schema(("season", I), ("id", S), ("school", S), ("conference", S))

ROSTER_ENTRIES = _schema(
    ("season", I), ("school", S), ("id", S), ("first_name", S), ("last_name", S),
    ("position", S), ("jersey", I), ("year", I), ("height", I), ("weight", I),
)

TRANSFER_TEXT_COLUMNS = [
    "player_name", "position", "year", "school_transferred_from", "school_transferred_to",
    "transfer_rating_247", "transfer_rating_on3", "hs_rating_247", "hs_stars_247",
    "hs_rating_rivals", "hs_stars_rivals", "hs_graduation_year",
]
TRANSFER_SNAPSHOTS = _schema(("snapshot_file", S), *[(c, S) for c in TRANSFER_TEXT_COLUMNS])

PLAY_TYPES = _schema(("id", I), ("text", S), ("abbreviation", S))
STAT_TYPES = _schema(("id", I), ("name", S))

SCHEMAS = {
    "plays": RAW_PLAYS,
    "play_stats": PLAY_STATS,
    "charting": CHARTING,
    "participation": PARTICIPATION,
    "teams": TEAMS,
    "roster_entries": ROSTER_ENTRIES,
    "transfer_snapshots": TRANSFER_SNAPSHOTS,
    "play_types": PLAY_TYPES,
    "stat_types": STAT_TYPES,
}
