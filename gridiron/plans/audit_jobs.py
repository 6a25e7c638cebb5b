"""Audit, listing and summary jobs: each takes a session and a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators import audits
from gridiron.plans.inputs import PlayData
from gridiron.sources.sinks import stage
from gridiron.sources import sinks


def fumble_audit(spark: SparkSession, root: str, kind: str = "either") -> DataFrame:
    """Plays with a fumble (``fumble``), a named recoverer (``recovery``) or ``either``."""
    return audits.fumble_audit(PlayData(spark, root).attributed, kind)


def interception_audit(spark: SparkSession, root: str) -> DataFrame:
    """Plays credited with an interception, with context and touchdown flag."""
    return audits.interception_audit(PlayData(spark, root).attributed)


def state_audit(spark: SparkSession, root: str,
                flags: tuple[str, ...] = audits.STATE_FLAGS) -> DataFrame:
    """Standard plays carrying each flag, with their next state."""
    return audits.state_audit(PlayData(spark, root).standard, flags)


def audit_head_tail(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First and last turnover-audit plays and the first roster rows."""
    data = PlayData(spark, root)
    # Both ends read the listing, so it is stored once rather than derived twice.
    listing = stage(audits.fumble_audit(data.attributed, "either"), "turnover_audit")
    return audits.audit_head_tail(listing, data.rosters, n)


def orphan_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stat rows matching no ingested play, written to their own table and returned."""
    data = PlayData(spark, root)
    path = out or sinks.output_path(spark, "orphan_stats")
    audits.orphan_stats(data.stats, data.plays).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def plays_without_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ingested run and pass plays without any stat row."""
    data = PlayData(spark, root)
    return audits.plays_without_stats(data.plays, data.table("play_stats"))


def unknown_roster_players(spark: SparkSession, root: str) -> DataFrame:
    """Participants on no roster of the season, per season and role."""
    data = PlayData(spark, root)
    return audits.unknown_roster_players(data.attributed, data.rosters)


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Plays and players per season of the standard plays."""
    return audits.table_overview(PlayData(spark, root).standard)


def sample_plays(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable random sample of ``n`` standard plays."""
    return audits.sample_plays(PlayData(spark, root).standard, n, seed)


def game_stat_log(spark: SparkSession, root: str, game_id: int | None = None) -> DataFrame:
    """Stat rows of one game (every game when ``game_id`` is None) in play order."""
    return audits.game_stat_log(PlayData(spark, root).stats, game_id)


def weekly_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Games, plays and stat rows landed per season and week."""
    data = PlayData(spark, root)
    return audits.weekly_ingest_counts(data.plays, data.stats)
