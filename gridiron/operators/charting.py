"""Joining the second vendor's charting rows onto scored plays.

About four in five run and pass plays are charted.  Charting rows repeat
exactly now and then; one copy is kept.  A play without a charting row keeps
null charting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridiron.operators.sqlchain import chain, sql_with
from gridiron.operators.standard import CORRECTED_SCORED_STEPS, SCORED_STEPS
from gridiron.sources.schemas import CHARTING_COLUMNS


def distinct_charting(charting: DataFrame) -> DataFrame:
    """One charting row per play id.

    Rows sharing a play id are exact copies, so keeping any one of them is
    the same as a full ``distinct``; unlike ``distinct``, de-duplicating on
    the key alone lets Catalyst prune the charting columns a query never
    reads, down to the Parquet scan.  Dealing the rows out first keeps Spark from
    sorting every file's rows before the shuffle; there are few copies to save.
    """
    return charting.select("play_id", *CHARTING_COLUMNS).repartition("play_id").dropDuplicates(["play_id"])


def charted_plays(scored: DataFrame, charting: DataFrame) -> DataFrame:
    """Scored plays with the play's charting columns (null when uncharted)."""
    return scored.join(distinct_charting(charting), "play_id", "left")


CHARTED_PLAYS_SQL = f"""
SELECT s.*, {', '.join('c.' + c for c in CHARTING_COLUMNS)}
FROM scored_plays s
LEFT JOIN (SELECT DISTINCT play_id, {', '.join(CHARTING_COLUMNS)} FROM charting) c
  ON c.play_id = s.play_id
"""

CORRECTED_CHARTED_PLAYS_SQL = CHARTED_PLAYS_SQL.replace("scored_plays", "corrected_scored_plays")

CHARTED_STEPS = chain(SCORED_STEPS, [("charted_plays", CHARTED_PLAYS_SQL)])
CORRECTED_CHARTED_STEPS = chain(CORRECTED_SCORED_STEPS,
                                [("corrected_charted_plays", CORRECTED_CHARTED_PLAYS_SQL)])

PLAY_SITUATIONS_SQL = sql_with(CHARTED_STEPS, """
SELECT play_id,
       coalesce(epa > 0, false) AS success,
       coalesce(is_pass = 1 AND yards_gained >= 20, false) AS explosive_pass,
       coalesce(is_rush = 1 AND yards_gained >= 10, false) AS explosive_rush,
       coalesce(down IN (1, 2), false) AS early,
       coalesce(down IN (3, 4), false) AS late,
       coalesce(distance <= 2, false) AS short,
       coalesce(yardline_100 <= 20, false) AS red_zone,
       coalesce(defenders_in_box <= 6, false) AS light_box,
       coalesce(defenders_in_box >= 7, false) AS heavy_box,
       coalesce(air_yards >= 20, false) AS deep
FROM charted_plays
""")
