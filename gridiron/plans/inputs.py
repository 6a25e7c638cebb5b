"""The derived inputs every job starts from, built lazily from landed tables.

``PlayData(spark, root)`` reads the landed tables in ``root`` and exposes the
derived DataFrames (ingested plays, attributed, standard and scored plays,
rosters, stints, first participation rows).  Each property is a lazy plan;
nothing runs until a job writes or collects, and a job that touches several
properties shares one plan (Spark reuses identical exchanges).
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.ep import STOCK_MODEL, EPModel
from gridiron.operators import attribution, charting, ingest, rosters, standard
from gridiron.sources.sinks import small_tasks, stage
from gridiron.sources.tables import read_table

class PlayData:
    """Lazily derived play and roster frames for one folder of landed tables."""

    def __init__(self, spark: SparkSession, root: str, rules: str = "coded",
                 model: EPModel = STOCK_MODEL, seasons: tuple[int | None, int | None] | None = None):
        self.spark, self.root, self.rules, self.model = spark, root, rules, model
        self.seasons = seasons

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        if self.seasons is not None and "season" in df.columns:
            # A literal range on the partition/season column: pruned at the scan.
            df = self.in_range(df)
        return df

    def in_range(self, df: DataFrame) -> DataFrame:
        """The rows of the built seasons; an open end is None."""
        first, last = self.seasons or (None, None)
        df = df if first is None else df.filter(F.col("season") >= first)
        return df if last is None else df.filter(F.col("season") <= last)

    def use_stored_scored(self, scored: DataFrame) -> "PlayData":
        """Take scored plays from a stored table; charted plays then build on it."""
        self.__dict__["scored"] = scored
        self.__dict__.pop("charted", None)
        return self

    def stage_charted(self, columns: list[str]) -> "PlayData":
        """Read the charted plays, with just these ``columns``, from one stored copy.

        For jobs that read them in several branches.  Spark reuses a shuffle only
        between identical sub-plans, and column pruning makes each branch's plan
        differ, so without this every branch re-runs landing and attribution.  The
        copy also cuts the lineage: a lost executor recomputes from it.  What ``columns``
        leaves out is neither shuffled nor written.
        """
        with self.small_tasks():
            return self.use_stored_charted(stage(self.charted.select(*dict.fromkeys(columns)), "charted_plays"))

    def small_tasks(self) -> AbstractContextManager[None]:
        """Store derived plays inside this, so that no task gets too many of them."""
        return small_tasks(self.spark, self.table("plays").count())

    def use_stored_charted(self, charted: DataFrame) -> "PlayData":
        """Take charted plays from a stored table, so the charting join runs once."""
        self.__dict__["charted"] = charted
        return self

    @cached_property
    def plays(self) -> DataFrame:
        return ingest.ingest_plays(self.table("plays"))

    def stat_lines(self) -> DataFrame:
        """Raw stat rows; with a season range, only those of the range's games.

        Stat rows carry no season, so a range build would otherwise pivot
        every season's stats.  The semi-join key is the distinct game ids of
        the range (bounded by the schedule, a few thousand per season), which
        are sent to every task; otherwise Spark would shuffle all stat rows before it
        has measured them.  A stat row only ever meets a play of its own game,
        so this changes no result.
        """
        stats = self.table("play_stats")
        if self.seasons is None:
            return stats
        games = self.table("plays").select(F.col("gameId").alias("game_id")).distinct()
        return stats.join(F.broadcast(games), "game_id", "left_semi")

    @cached_property
    def stats(self) -> DataFrame:
        return ingest.ingest_play_stats(self.stat_lines())

    @cached_property
    def attributed(self) -> DataFrame:
        # The pivot is idempotent, so it reads raw stat rows and skips the
        # separate de-duplication shuffle.
        return attribution.attribute_plays(self.plays, self.stat_lines())

    @cached_property
    def standard(self) -> DataFrame:
        return standard.standardize_plays(self.attributed, self.rules)

    @cached_property
    def scored(self) -> DataFrame:
        return standard.with_epa(self.standard, self.model, self.rules)

    @cached_property
    def charted(self) -> DataFrame:
        return charting.charted_plays(self.scored, self.table("charting"))

    @cached_property
    def rosters(self) -> DataFrame:
        return rosters.build_rosters(self.table("teams"), self.table("roster_entries"))

    @cached_property
    def stints(self) -> DataFrame:
        return rosters.merge_stints(self.rosters)

    @cached_property
    def first_parts(self) -> DataFrame:
        return rosters.first_participation(self.table("participation"))
