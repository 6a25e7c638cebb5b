"""Rosters, player stints, defensive position groups and participation.

Rosters are a dimension keyed by (season, player_id); a player who changed
teams has one row per team.  Player tables join to ``merge_stints`` (one row
per player-season) so a two-team player is never doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.functions.columns import full_name, trim_spaces
from gridiron.operators.sqlchain import sql_with
from gridiron.sources.schemas import PARTICIPATION_COUNTS

ROSTER_COLUMNS = ["season", "player_id", "team_id", "player_name", "team_name", "conference",
                  "position"]
ROSTER_SCHEMA = T.StructType([T.StructField(c, T.IntegerType() if c == "season" else T.StringType())
                              for c in ROSTER_COLUMNS])

# Defensive position codes (trimmed, upper case) -> group.  The five group
# codes map to themselves; other codes, offensive and special teams, give null.
DEFENSIVE_GROUPS = {
    "DL": "DL", "DT": "DL", "NT": "DL", "DE": "EDGE", "EDGE": "EDGE",
    "LB": "LB", "ILB": "LB", "MLB": "LB", "OLB": "LB",
    "CB": "CB", "DB": "CB", "S": "S", "SAF": "S", "FS": "S", "SS": "S",
}

FIRST_PARTICIPATION_COLUMNS = ["season", "player_id", "row_seq", "games", "starts", "snaps",
                               "routes", "def_snaps", "pass_rush_snaps", "run_defense_snaps"]


def build_rosters(teams: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per (season, player_id, team_id) with full name and conference.

    Entries match teams on season and the exact school text; entries with no
    team row drop out, and a team without entries yields nothing.
    """
    t = teams.select("season", "school", F.col("id").alias("team_id"),
                     F.col("school").alias("team_name"), "conference")
    e = entries.select("season", "school", F.col("id").alias("player_id"),
                       full_name("first_name", "last_name").alias("player_name"), "position")
    return (e.join(t, ["season", "school"], "inner")
             .select(*ROSTER_COLUMNS)
             .dropDuplicates(["season", "player_id", "team_id"]))


def merge_stints(rosters: DataFrame) -> DataFrame:
    """One row per player-season; labels from the smallest team_id, plus team count."""
    labels = F.struct(*[F.col(c) for c in ["team_id", "player_name", "team_name", "conference",
                                            "position"]])
    return (rosters.groupBy("season", "player_id")
            .agg(F.min_by(labels, F.col("team_id")).alias("l"),
                 F.countDistinct("team_id").alias("teams"))
            .select("season", "player_id", "l.*", "teams"))


def position_group(position) -> F.Column:
    """Group of a defensive position code; null for any other code."""
    mapping = F.create_map(*[F.lit(x) for kv in DEFENSIVE_GROUPS.items() for x in kv])
    return F.try_element_at(mapping, F.upper(trim_spaces(position)))


def position_groups(rosters: DataFrame) -> DataFrame:
    return rosters.select("season", "player_id", "team_id", "position",
                          position_group(F.col("position")).alias("position_group"))


def first_participation(parts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The lowest-row_seq participation row of each (season, player_id)."""
    cols = columns or ["row_seq"] + PARTICIPATION_COUNTS
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("row_seq"))
    return parts.groupBy("season", "player_id").agg(first.alias("p")).select(
        "season", "player_id", *[F.col(f"p.{c}").alias(c) for c in cols])


BUILT_ROSTERS_SQL = """
SELECT DISTINCT e.season, e.id AS player_id, t.id AS team_id,
       trim(concat(coalesce(trim(e.first_name, ' '), ''), ' ',
                   coalesce(trim(e.last_name, ' '), '')), ' ') AS player_name,
       t.school AS team_name, t.conference, e.position
FROM roster_entries e JOIN teams t ON t.season = e.season AND t.school = e.school
"""

PLAYER_STINTS_SQL = """
SELECT r.season, r.player_id, r.team_id, r.player_name, r.team_name, r.conference, r.position,
       c.teams
FROM built_rosters r
JOIN (SELECT season, player_id, min(team_id) AS team_id, count(DISTINCT team_id) AS teams
      FROM built_rosters GROUP BY season, player_id) c
  ON c.season = r.season AND c.player_id = r.player_id AND c.team_id = r.team_id
"""

FIRST_PARTICIPATION_ROWS_SQL = """
SELECT p.* FROM participation p
WHERE p.row_seq = (SELECT min(q.row_seq) FROM participation q
                   WHERE q.season = p.season AND q.player_id = p.player_id)
"""

ROSTER_STEPS = [("built_rosters", BUILT_ROSTERS_SQL)]
STINT_STEPS = ROSTER_STEPS + [("player_stints", PLAYER_STINTS_SQL)]
PARTICIPATION_STEPS = [("first_parts", FIRST_PARTICIPATION_ROWS_SQL)]


def _group_case(col: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DEFENSIVE_GROUPS.items())
    return f"CASE upper(trim({col}, ' ')) {whens} END"


BUILD_ROSTERS_SQL = sql_with(ROSTER_STEPS, "SELECT * FROM built_rosters")
MERGE_STINTS_SQL = sql_with(STINT_STEPS, "SELECT * FROM player_stints")
POSITION_GROUPS_SQL = sql_with(
    ROSTER_STEPS, f"SELECT season, player_id, team_id, position, {_group_case('position')} "
                  "AS position_group FROM built_rosters")
FIRST_PARTICIPATION_SQL = sql_with(
    PARTICIPATION_STEPS, f"SELECT {', '.join(FIRST_PARTICIPATION_COLUMNS)} FROM first_parts")
