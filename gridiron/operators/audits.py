"""Audits, listings and run summaries over the landed and derived plays.

These are the inspection queries an analyst runs next to the build: turnover
and state audits, head/tail listings, repeatable samples, per-game stat
logs, ingest counts and the quarantine of stat rows that attribution loses.
All are filters, anti-joins and grouped aggregates; limits appear only where
the listing itself is the point (first and last ten, a sample of n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions.columns import contains_any
from gridiron.operators.attribution import ATTRIBUTED_STEPS, ROLES
from gridiron.operators.ingest import INGESTED_PLAYS_STEPS, INGESTED_STATS_STEPS
from gridiron.operators.ranking import rank_within
from gridiron.operators.rosters import ROSTER_STEPS
from gridiron.operators.sqlchain import chain, sql_with
from gridiron.operators.standard import STANDARD_COLUMNS, STANDARD_STEPS

AUDIT_COLUMNS = ["game_id", "play_id", "season", "week", "offense", "defense", "period", "down",
                 "distance", "yards_to_goal", "yards_gained", "play_type", "play_text", "fumble",
                 "fumble_recovery_id", "fumble_recovery_name", "interception", "touchdown"]
FUMBLE_KINDS = ("fumble", "recovery", "either")
STATE_COLUMNS = ["play_id", "flag", "down", "distance", "yardline_100", "yards_gained",
                 "touchdown", "interception", "next_possession", "next_down", "next_distance",
                 "next_yardline_100"]
STATE_FLAGS = ("touchdown", "interception")
SAMPLE_COLUMNS = ["play_id", "season", "play_type", "down", "distance", "yardline_100",
                  "yards_gained", "next_down"]
# Lower-cased play-type words of plays that should carry stat rows.
RUN_PASS_WORDS = ["pass", "rush", "sack", "interception", "incomplet"]


def _fumble_test(kind: str):
    if kind not in FUMBLE_KINDS:
        raise ValueError(f"kind must be one of {FUMBLE_KINDS}")
    fumble = F.col("fumble").isNotNull()
    recovery = F.col("fumble_recovery_id").isNotNull()
    return {"fumble": fumble, "recovery": recovery, "either": fumble | recovery}[kind]


def fumble_audit(attributed: DataFrame, kind: str = "either") -> DataFrame:
    """Attributed plays with a fumble, a named recoverer, or either, with context."""
    return attributed.filter(_fumble_test(kind)).select(*AUDIT_COLUMNS)


def interception_audit(attributed: DataFrame) -> DataFrame:
    """Attributed plays credited with an interception, with context."""
    return attributed.filter(F.col("interception") == 1).select(*AUDIT_COLUMNS)


def state_audit(standard: DataFrame, flags: tuple[str, ...] = STATE_FLAGS) -> DataFrame:
    """Standard plays whose ``flag`` column is set, one row per play and set flag, with next state.

    One pass: each play is kept if any flag is set and then repeated once
    per set flag, so a play with two flags appears in both blocks.
    """
    any_set = F.lit(False)
    for f in flags:
        any_set = any_set | F.col(f).isNotNull()
    set_flags = F.filter(F.array(*[F.when(F.col(f).isNotNull(), F.lit(f)) for f in flags]),
                         lambda x: x.isNotNull())
    return (standard.filter(any_set)
            .withColumn("flag", F.explode(set_flags))
            .select(*STATE_COLUMNS))


def audit_head_tail(audit: DataFrame, rosters: DataFrame, n: int = 10) -> DataFrame:
    """First and last ``n`` rows of an audit listing and the first ``n`` roster rows.

    ``audit`` is a play audit (for the turnover listing: ``fumble_audit``
    rows).  It is read twice, once per end, so callers pass a stored
    listing rather than a plan that re-derives it.  Each part is a top-``n``
    (``orderBy().limit()`` plans as a per-partition top-k plus one merge),
    so no full sort of the plays happens.
    """
    audit = audit.select("game_id", "play_id", "play_type", "play_text")
    order = [F.col("game_id").asc(), F.col("play_id").asc()]
    head = audit.orderBy(*order).limit(n).withColumn("part", F.lit("head"))
    tail = (audit.orderBy(*[F.col("game_id").desc(), F.col("play_id").desc()]).limit(n)
            .withColumn("part", F.lit("tail")))
    roster = (rosters.orderBy("season", "player_id", "team_id").limit(n)
              .select(F.lit(None).cast("long").alias("game_id"),
                      F.col("player_id").alias("play_id"),
                      F.lit(None).cast("string").alias("play_type"),
                      F.lit(None).cast("string").alias("play_text"),
                      F.col("season"), F.col("team_id"), F.lit("roster").alias("part")))
    plays = head.unionByName(tail).select(
        "part", "game_id", "play_id", "play_type", "play_text",
        F.struct(F.col("game_id").alias("a"), F.col("play_id").alias("b"),
                 F.lit(None).cast("string").alias("c")).alias("_order"))
    roster = roster.select(
        "part", "game_id", "play_id", "play_type", "play_text",
        F.struct(F.col("season").cast("long").alias("a"), F.col("play_id").alias("b"),
                 F.col("team_id").alias("c")).alias("_order"))
    both = plays.unionByName(roster)
    pos = F.row_number().over(Window.partitionBy("part").orderBy("_order")).cast("int")
    return both.select("part", pos.alias("position"), "game_id", "play_id", "play_type",
                       "play_text")


def orphan_stats(stats: DataFrame, plays: DataFrame) -> DataFrame:
    """Stat rows whose (game_id, play_id) matches no ingested play."""
    return (stats.join(plays.select("game_id", "play_id"), ["game_id", "play_id"], "left_anti")
            .select("game_id", "stat_seq", "play_id", "athlete_id", "stat_type", "stat"))


def plays_without_stats(plays: DataFrame, stats: DataFrame) -> DataFrame:
    """Ingested run or pass plays that have no stat row at all.

    The stat side is reduced to its distinct play keys first (combined
    before the shuffle), so a play with a huge number of stat rows reaches
    the anti-join as one row.
    """
    typed = plays.filter(contains_any(F.col("play_type"), RUN_PASS_WORDS))
    keys = stats.select("game_id", "play_id").distinct()
    return (typed.join(keys, ["game_id", "play_id"], "left_anti")
            .select("play_id", "game_id", "season", "week", "play_type"))


def unknown_roster_players(attributed: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per season and role: distinct participants on no roster, and their plays.

    Plays are first counted per (season, role, player) — partial aggregation
    collapses the placeholder athlete, which appears on a large share of
    plays, to one row per task — and only those counts meet the roster.
    """
    ids = F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}_id").alias("player_id"))
                    for r in ROLES])
    credits = (attributed.select("season", F.explode(ids).alias("c"))
               .select("season", "c.role", "c.player_id")
               .filter(F.col("player_id").isNotNull()))
    per_player = credits.groupBy("season", "role", "player_id").agg(
        F.count(F.lit(1)).alias("plays"))
    known = rosters.select("season", "player_id").distinct().withColumn("_known", F.lit(True))
    joined = per_player.join(known, ["season", "player_id"], "left")
    unknown = F.col("_known").isNull()
    return (joined.groupBy("season", "role")
            .agg(F.count_if(unknown).cast("long").alias("unknown_players"),  # one row per player
                 F.coalesce(F.sum(F.when(unknown, F.col("plays"))), F.lit(0)).cast("long")
                 .alias("plays")))


def table_overview(standard: DataFrame) -> DataFrame:
    """Plays and distinct passers, rushers and receivers per season."""
    return standard.groupBy("season").agg(
        F.count(F.lit(1)).cast("long").alias("plays"),
        F.count_distinct("passer_player_id").cast("long").alias("passers"),
        F.count_distinct("rusher_player_id").cast("long").alias("rushers"),
        F.count_distinct("receiver_player_id").cast("long").alias("receivers"),
        F.lit(len(STANDARD_COLUMNS)).alias("columns"))


def sample_plays(standard: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly ``n`` plays (all if fewer).

    Plays are ranked by a seeded 64-bit hash of their id, which gives every
    play the same chance and the same seed the same rows; the top ``n`` is a
    per-partition top-k, so no play table is sorted or collected.
    """
    draw = F.xxhash64(F.lit(seed), F.col("play_id"))
    return standard.orderBy(draw, F.col("play_id")).limit(n).select(*SAMPLE_COLUMNS)


def game_stat_log(stats: DataFrame, game_id: int | None = None) -> DataFrame:
    """A game's stat rows ranked by play_id (as text) then stat_seq; every game if None."""
    rows = stats if game_id is None else stats.filter(F.col("game_id") == F.lit(game_id))
    ranked = rank_within(rows.select("game_id", "stat_seq", "play_id", "athlete_id",
                                     "athlete_name", "stat_type", "stat"),
                         ["game_id"], [F.col("play_id").asc(), F.col("stat_seq").asc()])
    return ranked.select("game_id", "stat_seq", "rank", "play_id", "athlete_id", "athlete_name",
                         "stat_type", "stat")


def weekly_ingest_counts(plays: DataFrame, stats: DataFrame) -> DataFrame:
    """Games, plays and stat rows per (season, week) of the ingested plays.

    Plays are counted per (season, week, game) and stat rows per game before
    the join, so each side is read once and the join carries one row per
    game rather than one per play or stat.
    """
    week_games = plays.groupBy("season", "week", "game_id").agg(
        F.count(F.lit(1)).alias("plays"))
    stat_games = stats.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"))
    return (week_games.join(stat_games, "game_id", "left")
            .groupBy("season", "week")
            .agg(F.count(F.lit(1)).cast("long").alias("games"),
                 F.sum("plays").cast("long").alias("plays"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("stat_rows")))


# ---------------------------------------------------------------- SQL forms

_AUDIT_SELECT = ", ".join(AUDIT_COLUMNS)

FUMBLE_AUDIT_SQL = sql_with(ATTRIBUTED_STEPS, f"""
SELECT {_AUDIT_SELECT} FROM attributed_plays
WHERE fumble IS NOT NULL OR fumble_recovery_id IS NOT NULL""")

INTERCEPTION_AUDIT_SQL = sql_with(ATTRIBUTED_STEPS, f"""
SELECT {_AUDIT_SELECT} FROM attributed_plays WHERE interception = 1""")

STATE_AUDIT_SQL = sql_with(STANDARD_STEPS, " UNION ALL ".join(
    f"SELECT {', '.join(c if c != 'flag' else repr(f) + ' AS flag' for c in STATE_COLUMNS)} "
    f"FROM standard_plays WHERE {f} IS NOT NULL" for f in STATE_FLAGS))

AUDIT_HEAD_TAIL_SQL = sql_with(chain(ATTRIBUTED_STEPS, ROSTER_STEPS), """
SELECT part, CAST(position AS INTEGER) AS position, game_id, play_id, play_type, play_text
FROM (
  SELECT 'head' AS part, row_number() OVER (ORDER BY game_id, play_id) AS position,
         game_id, play_id, play_type, play_text
  FROM attributed_plays WHERE fumble IS NOT NULL OR fumble_recovery_id IS NOT NULL)
WHERE position <= 10
UNION ALL
SELECT part, CAST(least(10, total) + 1 - back AS INTEGER), game_id, play_id, play_type,
       play_text
FROM (
  SELECT 'tail' AS part, row_number() OVER (ORDER BY game_id DESC, play_id DESC) AS back,
         count(*) OVER () AS total, game_id, play_id, play_type, play_text
  FROM attributed_plays WHERE fumble IS NOT NULL OR fumble_recovery_id IS NOT NULL)
WHERE back <= 10
UNION ALL
SELECT 'roster', CAST(position AS INTEGER), NULL, player_id, NULL, NULL
FROM (SELECT player_id, row_number() OVER (ORDER BY season, player_id, team_id) AS position
      FROM built_rosters)
WHERE position <= 10
""")

ORPHAN_STATS_SQL = sql_with(chain(INGESTED_PLAYS_STEPS, INGESTED_STATS_STEPS), """
SELECT s.game_id, s.stat_seq, s.play_id, s.athlete_id, s.stat_type, s.stat
FROM ingested_stats s
WHERE NOT EXISTS (SELECT 1 FROM ingested_plays p
                  WHERE p.game_id = s.game_id AND p.play_id = s.play_id)
""")

PLAYS_WITHOUT_STATS_SQL = sql_with(chain(INGESTED_PLAYS_STEPS, INGESTED_STATS_STEPS), f"""
SELECT play_id, game_id, season, week, play_type FROM ingested_plays p
WHERE ({' OR '.join(f"contains(lower(play_type), '{w}')" for w in RUN_PASS_WORDS)})
  AND NOT EXISTS (SELECT 1 FROM ingested_stats s
                  WHERE s.game_id = p.game_id AND s.play_id = p.play_id)
""")

UNKNOWN_ROSTER_PLAYERS_SQL = sql_with(chain(ATTRIBUTED_STEPS, ROSTER_STEPS), f"""
SELECT season, role,
       count(DISTINCT CASE WHEN NOT known THEN player_id END) AS unknown_players,
       count(*) FILTER (WHERE NOT known) AS plays
FROM (SELECT c.season, c.role, c.player_id,
             EXISTS (SELECT 1 FROM built_rosters r
                     WHERE r.season = c.season AND r.player_id = c.player_id) AS known
      FROM ({' UNION ALL '.join(
          f"SELECT season, '{r}' AS role, {r}_id AS player_id FROM attributed_plays "
          f"WHERE {r}_id IS NOT NULL" for r in ROLES)}) c)
GROUP BY season, role
""")

TABLE_OVERVIEW_SQL = sql_with(STANDARD_STEPS, f"""
SELECT season, count(*) AS plays, count(DISTINCT passer_player_id) AS passers,
       count(DISTINCT rusher_player_id) AS rushers,
       count(DISTINCT receiver_player_id) AS receivers,
       CAST({len(STANDARD_COLUMNS)} AS INTEGER) AS columns
FROM standard_plays GROUP BY season
""")

GAME_STAT_LOG_SQL = sql_with(INGESTED_STATS_STEPS, """
SELECT game_id, stat_seq,
       CAST(row_number() OVER (PARTITION BY game_id ORDER BY play_id, stat_seq) AS INTEGER) AS rank,
       play_id, athlete_id, athlete_name, stat_type, stat
FROM ingested_stats
""")

WEEKLY_INGEST_COUNTS_SQL = sql_with(chain(INGESTED_PLAYS_STEPS, INGESTED_STATS_STEPS), """
SELECT w.season, w.week, w.games, w.plays,
       CAST((SELECT count(*) FROM ingested_stats s
             WHERE s.game_id IN (SELECT game_id FROM ingested_plays p
                                 WHERE p.season = w.season AND p.week = w.week)) AS BIGINT)
         AS stat_rows
FROM (SELECT season, week, count(DISTINCT game_id) AS games, count(*) AS plays
      FROM ingested_plays GROUP BY season, week) w
""")
