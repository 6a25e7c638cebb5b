"""End-to-end jobs: the season build, published CSV, rates and partition rebuilds.

``build_season_tables`` is the whole build for a season range as one Spark
application: it stores the scored standard plays with their charting
columns once (Parquet partitioned by season, which also cuts the lineage,
so a lost executor recomputes from the stored plays rather than from raw
stats), derives the four player tables and both models from the stored
plays, writes each table as one CSV folder per season and checks what it
wrote.  Attribution and the charting join each run once per build, not once
per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.operators import (checks, defense, models, passing, publish, receiving, rushing,
                                standard)
from gridiron.operators.players import KEY
from gridiron.operators.rosters import STINT_STEPS
from gridiron.operators.sqlchain import chain, sql_with
from gridiron.plans.inputs import PlayData
from gridiron.sources import sinks
from gridiron.sources.schemas import PLAY_STATS
from gridiron.sources.tables import read_any

PUBLISHED_PASSING_COLUMNS = ["season", "player_id", "team_id", "completion_pct", "yards_per_att",
                             "epa_per_dropback", "success_rate"]
STORED_PLAY_COLUMNS = ["play_id", "season", "game_id", "next_down", "next_distance",
                       "next_yardline_100", "epa"]
TABLES = ("passing", "rushing", "receiving", "defense")
PLAYER_PLAY_COLUMNS = [c for table in (passing, rushing, receiving, defense) for c in table.PLAY_COLUMNS]


def publish_rates(spark: SparkSession, root: str, team_ids: list[str] | None = None) -> DataFrame:
    """Passer rates rounded to 4 decimals, optionally only players of listed teams."""
    data = PlayData(spark, root)
    passers = passing.passer_seasons(data.charted).join(
        data.stints.select(*KEY, "team_id"), KEY, "left")
    return publish.publish(passers, publish.PASSING_RATE_DENOMINATORS, team_ids,
                           PUBLISHED_PASSING_COLUMNS)


def player_tables(data: PlayData, with_models: bool = True) -> dict[str, DataFrame]:
    """The four player-season tables over ``data``, each in its published column order."""
    charted = data.charted
    passers = passing.passer_seasons(charted)
    cpoe = models.completion_over_expected(charted) if with_models else None
    over = models.rush_over_expected(charted) if with_models else None
    return {
        "passing": passing.passing_table(passers, data.stints, data.first_parts, cpoe),
        "rushing": rushing.rushing_table(rushing.rusher_seasons(charted), data.stints,
                                         data.first_parts, over),
        "receiving": receiving.receiving_table(charted, receiving.receiver_seasons(charted),
                                               data.stints, data.first_parts),
        "defense": defense.defense_table(defense.defender_seasons(charted), data.stints,
                                         data.first_parts),
    }


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by ``write_season_csv``, typed by name with ``schema``."""
    return read_any(spark, path, schema, fmt="csv")


def write_tables_csv(data: PlayData, tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write each table as one CSV per season; return the built seasons of the tables read back."""
    stored = {}
    for name, df in tables.items():
        path = f"{out}/{name}"
        sinks.write_season_csv(df, path)
        stored[name] = data.in_range(_read_csv(data.spark, path, df.schema))
    return stored


def _table_checks(stored: dict[str, DataFrame]) -> DataFrame:
    d = stored["defense"]
    reports = [
        checks.check_passing(stored["passing"]),
        checks.check_specified(stored["passing"]),
        checks.check_rushing(stored["rushing"]),
        checks.check_receiving(stored["receiving"]),
        checks.check_defense(d, F.col("targets").isNotNull(), F.col("solo_tackles").isNotNull()),
    ]
    return reduce(DataFrame.unionByName, reports)


def write_player_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the four player tables as per-season CSV; return rows and columns read back."""
    path = out or sinks.output_path(spark, "player_csv")
    # Four tables and two models read the charted plays: one stored copy serves them all.
    data = PlayData(spark, root).stage_charted(PLAYER_PLAY_COLUMNS)
    stored = write_tables_csv(data, player_tables(data), path)
    counts = [df.groupBy("season").agg(F.count(F.lit(1)).cast("long").alias("rows"))
              .select(F.lit(name).alias("table"), "season", "rows",
                      F.lit(len(df.columns)).alias("columns"))
              for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def publish_player_tables(spark: SparkSession, root: str, team_ids: list[str] | None = None,
                          out: str | None = None) -> DataFrame:
    """Publish all four player tables with rates rounded to 4 decimals; list what was published.

    Each table is written as one CSV per season with a row per player-season, nulls left blank,
    and read back for the listing: one row per table, player-season and rate.  ``team_ids`` keeps
    only players whose roster team is listed.
    """
    path = out or sinks.output_path(spark, "published_tables")
    data = PlayData(spark, root).stage_charted(PLAYER_PLAY_COLUMNS)
    charted = data.charted
    defenders = defense.defender_seasons(charted).filter("_coverage_plays > 0 or _tackle_plays > 0")
    columns = {
        "passing": (passing.passer_seasons(charted), passing.EFFICIENCY_COLUMNS),
        "rushing": (rushing.rusher_seasons(charted), [*rushing.VOLUME_COLUMNS[2:], *rushing.EPA_COLUMNS]),
        "receiving": (receiving.receiver_seasons(charted), [*receiving.VOLUME_COLUMNS, *receiving.EPA_DEPTH_COLUMNS]),
        "defense": (defenders, [*defense.COVERAGE_COLUMNS, *defense.TACKLING_COLUMNS]),
    }
    teams = data.stints.select(*KEY, "team_id")
    tables = {name: publish.publish(table.select(*KEY, *own).join(teams, KEY, "left"), {}, team_ids, [*KEY, "team_id", *own])
              for name, (table, own) in columns.items()}
    stored = write_tables_csv(data, tables, path)
    return reduce(DataFrame.unionByName, [publish.metrics(table, name) for name, table in stored.items()])


def store_scored_plays(data: PlayData, path: str) -> DataFrame:
    """Write scored standard plays partitioned by season; return the stored table."""
    with data.small_tasks():
        sinks.write_partitioned_parquet(data.scored, path)
    return data.spark.read.parquet(path)


def store_charted_plays(data: PlayData, path: str) -> DataFrame:
    """Write scored plays with their charting columns, partitioned by season; return them."""
    with data.small_tasks():
        sinks.write_partitioned_parquet(data.charted, path)
    return data.in_range(data.spark.read.parquet(path))


def build_season_tables(spark: SparkSession, root: str, start: int | None = None,
                        end: int | None = None, out: str | None = None) -> DataFrame:
    """The whole build for seasons ``start``..``end`` (all when None); returns the checks.

    Stored under ``out``: ``charted_plays`` (scored standard plays with
    their charting columns, Parquet by season) and one CSV folder per player
    table, each with one file per season.  Building other seasons into the same
    folder later leaves these as they are.
    """
    base = out or sinks.output_path(spark, "season_build")
    seasons = None if start is None and end is None else (start, end)
    data = PlayData(spark, root, seasons=seasons)
    data.use_stored_charted(store_charted_plays(data, f"{base}/charted_plays"))
    stored = write_tables_csv(data, player_tables(data), base)
    return _table_checks(stored)


def rebuild_season_partition(spark: SparkSession, root: str, season: int | None = None,
                             table: str | None = None) -> DataFrame:
    """Rebuild one season of the stored scored plays from raw data; other seasons untouched.

    ``table`` is the stored, season-partitioned play table; when None, a new
    one is first built for every season.  ``season`` defaults to the latest
    season in the raw plays.  Only that season's partition is overwritten, also
    when no raw plays of it are left: then it holds no rows afterwards.
    """
    if table is None:
        table = sinks.output_path(spark, "standard_plays")
        store_scored_plays(PlayData(spark, root), table)
    if season is None:
        season = PlayData(spark, root).table("plays").agg(F.max("season")).first()[0]
    fresh = PlayData(spark, root, seasons=(season, season)).scored
    (fresh.filter(F.col("season") == season).drop("season")
     .write.mode("overwrite").parquet(f"{table}/season={season}"))
    return spark.read.parquet(table).select(*STORED_PLAY_COLUMNS)


PLAY_KEYS = T.StructType([T.StructField("play_id", T.StringType()), T.StructField("season", T.IntegerType())])
UPSERT_COLUMNS = [*standard.STANDARD_COLUMNS, "ep_before", "ep_after", "epa", "landed_at"]


def scored_deliveries(plays_raw: DataFrame, stats_raw: DataFrame) -> DataFrame:
    """Scored standard plays for a batch of raw play deliveries (latest per play id)."""
    from gridiron.operators import attribution, ingest
    attributed = attribution.attribute_plays(ingest.ingest_plays(plays_raw), stats_raw)
    return standard.with_epa(standard.standardize_plays(attributed)).select(*UPSERT_COLUMNS)


def upsert_late_plays(spark: SparkSession, store: str, plays_raw: DataFrame, stats_raw: DataFrame) -> DataFrame:
    """Merge newly landed plays and stat lines into the scored plays stored at ``store``; return them.

    Per play the latest delivery wins; plays that weren't delivered again keep their stored row, and
    nothing is deleted.  Stat lines are stored too, so a play that is delivered again is scored with
    all its lines, whenever they landed.  Only the seasons of the new plays are read and rewritten.
    A merge that stopped part way is simply run again.
    """
    lines = f"{store}/play_stats"
    # Stored first: read several times, and small enough on disk to be sent to every task.
    games = sinks.stage(plays_raw.select(F.col("gameId").alias("game_id"), "season").distinct(), "landed_games")
    # Lines that land before any play of their game have no season yet; every merge looks at those.
    (stats_raw.join(games, "game_id", "left").write.mode("append").partitionBy("season").parquet(lines))
    seasons = [r.season for r in games.select("season").distinct().collect()]
    known = (sinks.stored_table(spark, lines, T.StructType([*PLAY_STATS, T.StructField("season", T.IntegerType())]))
             .filter(sinks.in_seasons([*seasons, None])).drop("season").join(games, "game_id", "left_semi"))
    if not sinks.stored_table(spark, f"{store}/plays", PLAY_KEYS).filter(sinks.in_seasons(seasons)).isEmpty():
        # What lands after a season's first plays is usually little, and needs few of the stored lines.
        landed = sinks.stage(plays_raw.select(F.col("id").alias("play_id")).distinct(), "landed_plays")
        known = known.join(landed, "play_id", "left_semi").select(*PLAY_STATS.names)
    scored = scored_deliveries(plays_raw, known)
    sinks.upsert(scored, f"{store}/plays", ["play_id"], "landed_at")
    return sinks.stored_table(spark, f"{store}/plays", scored.schema)


# ---------------------------------------------------------------- SQL forms

PUBLISH_RATES_SQL = sql_with(chain(passing.PASSER_STEPS, STINT_STEPS), f"""
SELECT s.season, s.player_id, r.team_id,
       {', '.join(f"floor(CASE WHEN s.{publish.PASSING_RATE_DENOMINATORS[c]} >= 1 THEN s.{c} END"
                  f" * 10000 + 0.5) / 10000 AS {c}" for c in PUBLISHED_PASSING_COLUMNS[3:])}
FROM passer_seasons s
LEFT JOIN player_stints r ON r.season = s.season AND r.player_id = s.player_id
""")

REBUILD_SEASON_PARTITION_SQL = sql_with(standard.SCORED_STEPS, f"""
SELECT {', '.join(STORED_PLAY_COLUMNS)} FROM scored_plays
""")
