"""Helpers shared by the four player-season tables.

A player table is one grouped aggregate over the player's plays keyed by
(season, player_id), then small left joins to per-player dimensions (roster
labels, first participation row), then one typed ``select`` that fixes the
published column order.  The dimensions are one row per (season, player_id),
so the joins never multiply a player; AQE broadcasts them when their
measured size is under the broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions.columns import is_true

KEY = ["season", "player_id"]

LABEL_TYPES = {"season": "int", "player_id": "string", "player_name": "string",
               "team_id": "string", "team_name": "string", "conference": "string",
               "position": "string", "position_group": "string"}


def role_rows(plays: DataFrame, id_col: str, predicate: Column | None = None) -> DataFrame:
    """Rows where ``id_col`` names a player (and ``predicate`` holds), keyed as player_id."""
    p = F.col(id_col).isNotNull()
    if predicate is not None:
        p = p & is_true(predicate)
    return plays.filter(p).withColumnRenamed(id_col, "player_id")


def with_participation(players: DataFrame, first_parts: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join participation counts (as longs) from each player's first row."""
    p = first_parts.select(*KEY, *[F.col(c).cast("long").alias(c) for c in columns])
    return players.join(p, KEY, "left")


def with_labels(players: DataFrame, stints: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join roster labels from the one-row-per-player-season stints."""
    return players.join(stints.select(*KEY, *columns), KEY, "left")


def conform(df: DataFrame, columns: list[str], types: dict[str, str]) -> DataFrame:
    """Fixed column order and types; columns the frame lacks become typed nulls."""
    out = []
    for c in columns:
        t = types.get(c, "double")
        out.append((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c))
    return df.select(*out)


def div_sql(a: str, b: str) -> str:
    """SQL for ``a / b`` as a double, null when ``b`` is 0 or null."""
    return f"CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / ({b}) END"
