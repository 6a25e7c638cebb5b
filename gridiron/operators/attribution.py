"""Attributing plays to their participants.

Each play's stat rows are pivoted into one row of roles (who passed, rushed,
was targeted, sacked, defended, forced or recovered a fumble, tackled) and
flags.  The pivot is a single grouped aggregate keyed by (game_id, play_id):
each role is ``max_by(athlete, stat_seq)`` over that role's rows, so the last
row wins, and each flag is ``max`` of 1 over its rows, so it is 1 or null.
Both are idempotent, which makes the pivot immune to repeated stat rows.

Stat rows are dealt out by play id, as landed plays are, so the pivot and the
join to the plays need no further shuffle, and the attributed plays can be joined
by play id again where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.operators.ingest import INGESTED_PLAYS_STEPS, INGESTED_STATS_STEPS
from gridiron.operators.sqlchain import chain, sql_with

# Role -> stat types (lower case) whose rows name the player in that role.
ROLE_STAT_TYPES = {
    "passer_player": ["incompletion", "completion", "sack taken", "interception thrown"],
    "rusher_player": ["rush"],
    "receiver_player": ["target", "reception"],
    "sacker": ["sack"],
    "primary_pass_defender": ["pass breakup", "interception"],
    "fumble_forced": ["fumble forced"],
    "fumble_recovery": ["fumble recovered"],
    "tackler": ["tackle"],
}
ROLES = list(ROLE_STAT_TYPES)

# Flag -> stat types (lower case) that set it to 1.
FLAG_STAT_TYPES = {
    "completion": ["completion"],
    "sack": ["sack"],
    "pass_breakup": ["pass breakup"],
    "interception": ["interception"],
    "fumble": ["fumble forced", "fumble recovered"],
    "touchdown": ["touchdown"],
}

ROLE_ID_COLUMNS = [f"{r}_id" for r in ROLES]
ATTRIBUTION_COLUMNS = (
    [c for r in ROLES for c in (f"{r}_id", f"{r}_name")]
    + ["completion", "sack", "sack_yards", "pass_breakup", "interception", "fumble", "touchdown"]
)
ATTRIBUTE_PLAYS_COLUMNS = ["play_id", "game_id"] + ATTRIBUTION_COLUMNS


def pivot_play_roles(lines: DataFrame) -> DataFrame:
    """One row per (game_id, play_id) with each role's last athlete and the flags; ``lines`` as ``role_lines`` gives them."""
    last = lambda value, types: F.max_by(value, F.when(F.col("stat_type").isin(types), F.col("stat_seq")))
    aggs = []
    for role, types in ROLE_STAT_TYPES.items():
        name = "recovered_name" if role == "fumble_recovery" else "athlete_name"
        aggs += [last("athlete_id", types).alias(f"{role}_id"), last(name, types).alias(f"{role}_name")]
    for flag, types in FLAG_STAT_TYPES.items():
        aggs.append(F.max(F.when(F.col("stat_type").isin(types), F.lit(1))).alias(flag))
    aggs.append(last("sack_yards", ["sack taken"]).alias("sack_yards"))
    return lines.groupBy("game_id", "play_id").agg(*aggs).select("game_id", "play_id", *ATTRIBUTION_COLUMNS)


def role_lines(stats: DataFrame) -> DataFrame:
    """The stat lines that give a role or a flag, dealt out by play id, with lower-case types.

    Expected points need the name of who recovered a fumble, but no other name.  That one has a column of
    its own, so a job that reads no names doesn't send them all through the shuffle.
    """
    used = {t for types in [*ROLE_STAT_TYPES.values(), *FLAG_STAT_TYPES.values()] for t in types}
    kind = F.lower("stat_type")
    recovered = kind.isin(ROLE_STAT_TYPES["fumble_recovery"])
    return (stats.filter(kind.isin(sorted(used)) & F.col("play_id").isNotNull())
            .select("game_id", "play_id", "stat_seq", "athlete_id", F.when(~recovered, F.col("athlete_name")).alias("athlete_name"),
                    F.when(recovered, F.col("athlete_name")).alias("recovered_name"), kind.alias("stat_type"),
                    F.when(kind == "sack taken", F.col("stat")).alias("sack_yards"))
            .repartition("play_id"))


def attribute_plays(plays: DataFrame, stats: DataFrame) -> DataFrame:
    """Every ingested play with its roles and flags; stats of no play vanish.

    ``plays`` are ingested plays (one row per play id); ``stats`` are stat rows,
    repeats allowed.  The result keeps every play column.
    """
    roles = pivot_play_roles(role_lines(stats)).withColumnsRenamed({"game_id": "_game", "play_id": "_play"})
    # Game ids are compared as a range: as a second join key they would have both sides dealt out anew.
    same_game = (F.col("game_id") <= F.col("_game")) & (F.col("game_id") >= F.col("_game"))
    joined = plays.join(roles, (F.col("play_id") == F.col("_play")) & same_game, "left")
    return joined.select("game_id", "play_id", *[c for c in plays.columns if c not in ("game_id", "play_id")], *ATTRIBUTION_COLUMNS)


def _role_case() -> str:
    whens = " ".join(
        f"WHEN lower(stat_type) IN ({', '.join(repr(t) for t in types)}) THEN '{role}'"
        for role, types in ROLE_STAT_TYPES.items())
    return f"CASE {whens} END"


def _flag_maxes() -> str:
    return ",\n       ".join(
        f"max(CASE WHEN lower(stat_type) IN ({', '.join(repr(t) for t in types)}) THEN 1 END) AS {flag}"
        for flag, types in FLAG_STAT_TYPES.items())


def _role_pivot() -> str:
    return ",\n       ".join(
        f"max(CASE WHEN role = '{r}' THEN athlete_id END) AS {r}_id, "
        f"max(CASE WHEN role = '{r}' THEN athlete_name END) AS {r}_name" for r in ROLES)


# Rows of each role ranked by arrival within the play; rank 1 is the last.
LAST_ROLE_ROWS_SQL = f"""
SELECT game_id, play_id, role, athlete_id, athlete_name
FROM (SELECT game_id, play_id, athlete_id, athlete_name, {_role_case()} AS role,
             row_number() OVER (PARTITION BY game_id, play_id, {_role_case()}
                                ORDER BY stat_seq DESC) AS pos
      FROM ingested_stats)
WHERE role IS NOT NULL AND pos = 1
"""

PLAY_FLAGS_SQL = f"""
SELECT game_id, play_id,
       {_flag_maxes()}
FROM ingested_stats GROUP BY game_id, play_id
"""

LAST_SACK_TAKEN_SQL = """
SELECT game_id, play_id, stat AS sack_yards
FROM (SELECT game_id, play_id, stat,
             row_number() OVER (PARTITION BY game_id, play_id ORDER BY stat_seq DESC) AS pos
      FROM ingested_stats WHERE lower(stat_type) = 'sack taken')
WHERE pos = 1
"""

PLAY_ROLES_SQL = f"""
SELECT game_id, play_id,
       {_role_pivot()}
FROM last_role_rows GROUP BY game_id, play_id
"""

ATTRIBUTED_PLAYS_SQL = f"""
SELECT p.*, {', '.join('r.' + c for c in ATTRIBUTION_COLUMNS if c not in FLAG_STAT_TYPES and c != 'sack_yards')},
       f.completion, f.sack, s.sack_yards, f.pass_breakup, f.interception, f.fumble, f.touchdown
FROM ingested_plays p
LEFT JOIN play_roles r ON r.game_id = p.game_id AND r.play_id = p.play_id
LEFT JOIN play_flags f ON f.game_id = p.game_id AND f.play_id = p.play_id
LEFT JOIN last_sack_taken s ON s.game_id = p.game_id AND s.play_id = p.play_id
"""

ATTRIBUTED_STEPS = chain(INGESTED_PLAYS_STEPS, INGESTED_STATS_STEPS, [
    ("last_role_rows", LAST_ROLE_ROWS_SQL),
    ("play_roles", PLAY_ROLES_SQL),
    ("play_flags", PLAY_FLAGS_SQL),
    ("last_sack_taken", LAST_SACK_TAKEN_SQL),
    ("attributed_plays", ATTRIBUTED_PLAYS_SQL),
])

ATTRIBUTE_PLAYS_SQL = sql_with(
    ATTRIBUTED_STEPS, f"SELECT {', '.join(ATTRIBUTE_PLAYS_COLUMNS)} FROM attributed_plays")
