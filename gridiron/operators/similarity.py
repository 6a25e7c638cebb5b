"""The most similar seasons of other players, exactly, without comparing all player-seasons with all.

Player-seasons are points; the nearest ones lie in a few neighbouring boxes.

1. The space is cut into boxes of about ``box_rows`` points, by a sample. The sample decides only where the cuts
   are; every player-season is searched.
2. Each point meets the points of its own box. The farthest of those it needs bounds its search.
3. It then visits the other boxes that reach into that bound, and no nearer point can lie elsewhere.

Equal player-seasons (a single play for no gain, say) are searched once and stand in a box with as many rows as
any search needs, so a point that very many of them share makes no box large.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.sources.sinks import stage

#: Points that the boxes are cut by at most, and how many of them a box holds at least.
SAMPLE, SAMPLE_IN_BOX = 100_000, 20
MEASURES = {"volume": "ln(plays)", "gain": "yards / plays", "scoring": "touchdowns / plays", "epa_per_play": "epa_per_play",
            "success_rate": "success_rate"}
_FOUND = "role string, at array<double>, distance double, season int, player_id string"


@dataclass
class Box:
    """A part of the space, either whole (``number``) or cut at ``split`` on one axis."""

    low: np.ndarray
    high: np.ndarray
    number: int = -1
    axis: int = 0
    split: float = 0.0
    halves: tuple[Box, ...] = ()


def cut(points: np.ndarray, most: int, numbers: Iterator[int], low: np.ndarray, high: np.ndarray) -> Box:
    """Halve the space at the median of its widest axis until no box has more than ``most`` different points."""
    width = np.ptp(points, axis=0)
    axis = int(np.argmax(width))
    if len(points) <= most or width[axis] == 0:
        return Box(low, high, next(numbers))
    values = points[:, axis]
    split = np.partition(values, len(values) // 2)[len(values) // 2]
    if split == values.max():  # both halves must have points
        split = values[values < split].max()
    below, above = high.copy(), low.copy()
    below[axis] = above[axis] = split
    return Box(low, high, -1, axis, split, (cut(points[values <= split], most, numbers, low, below),
                                            cut(points[values > split], most, numbers, above, high)))


def home(box: Box, points: np.ndarray) -> np.ndarray:
    """The number of the box that each point is in."""
    if not box.halves:
        return np.full(len(points), box.number)
    upper = points[:, box.axis] > box.split
    found = np.empty(len(points), dtype=int)
    for half, there in zip(box.halves, (~upper, upper)):
        found[there] = home(half, points[there])
    return found


def near(box: Box, points: np.ndarray, reach: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of boxes, and which ``rows`` have part of that box within their ``reach``."""
    outside = np.maximum(np.maximum(box.low - points[rows], points[rows] - box.high), 0)
    rows = rows[np.sqrt((outside ** 2).sum(axis=1)) <= reach[rows]]
    if not len(rows):
        return
    if not box.halves:
        yield box.number, rows
    for half in box.halves:
        yield from near(half, points, reach, rows)


def similar_players(seasons: DataFrame, n: int = 10, box_rows: int = 2000) -> DataFrame:
    """The ``n`` most similar seasons of other players of the same role, for every row of ``seasons``.

    ``seasons`` has a row per season, role and player, as ``corrected_player_seasons`` gives them. Two are as far
    apart as their MEASURES, each in standard deviations of its role; a measure that is the same for a whole role
    doesn't count, and a missing one counts as 0. Among equally similar seasons any may come first.
    """
    keys, point = ["role", "season", "player_id"], ["role", "at"]
    raw = seasons.select(*keys, *[F.coalesce(F.expr(m), F.lit(0.0)).alias(name) for name, m in MEASURES.items()])
    scales = raw.groupBy("role").agg(*[F.when(F.min(m) < F.max(m), F.stddev_pop(m)).alias(f"{m}_scale") for m in MEASURES])
    at = F.array(*[F.coalesce(F.col(m) / F.col(f"{m}_scale"), F.lit(0.0)) for m in MEASURES])
    players = stage(stage(raw, "player_measures").join(F.broadcast(scales), "role").select(*keys, at.alias("at")), "player_points")

    # A player has one row a season at most, so this many rows always hold n of other players.
    needed = n + players.select("season").distinct().count()
    rows = (players.withColumn("place", F.row_number().over(Window.partitionBy(*point).orderBy("season", "player_id")))
            .filter(F.col("place") <= needed))
    boxes = _boxes(rows.filter("place = 1"), box_rows)

    @F.pandas_udf("int")
    def own_box(role: pd.Series, at: pd.Series) -> pd.Series:
        found = pd.Series(0, index=role.index)
        for name, part in at.groupby(role):
            found[part.index] = home(boxes[name], np.stack(part))
        return found

    @F.pandas_udf("array<int>")
    def other_boxes(role: pd.Series, at: pd.Series, box: pd.Series, reach: pd.Series) -> pd.Series:
        found = [[] for _ in role]
        for name in role.unique():
            for number, there in near(boxes[name], np.stack(at), reach.to_numpy(), np.flatnonzero(role == name)):
                for row in there[box.to_numpy()[there] != number]:
                    found[row].append(number)
        return pd.Series(found)

    rows = stage(rows.withColumn("box", own_box("role", "at")), "player_boxes")

    def search(asking: DataFrame) -> DataFrame:
        return (asking.groupBy("box").cogroup(rows.select("box", "at", "season", "player_id").groupBy("box"))
                .applyInPandas(lambda a, b: _nearest(a, b, needed), _FOUND))

    first = stage(search(rows.filter("place = 1").select(*point, "box", F.lit(float("inf")).alias("reach"))), "players_in_box")
    reach = first.groupBy(*point).agg(F.when(F.count(F.lit(1)) == needed, F.max("distance")).otherwise(float("inf")).alias("reach"))
    visits = (reach.withColumn("home", own_box("role", "at"))
              .select(*point, "reach", F.explode(other_boxes("role", "at", "home", "reach")).alias("box")))
    best = (first.union(search(visits)).groupBy(*point)
            .agg(F.array_sort(F.collect_list(F.struct("distance", F.col("season").alias("similar_season"),
                                                      F.col("player_id").alias("similar_player_id")))).alias("found")))
    others = F.filter("found", lambda other: other["similar_player_id"] != F.col("player_id"))
    return (players.join(best, point).select(*keys, F.posexplode(F.slice(others, 1, n)).alias("place", "other"))
            .select(*keys, (F.col("place") + 1).alias("rank"), "other.similar_season", "other.similar_player_id", "other.distance"))


def _boxes(points: DataFrame, box_rows: int) -> dict[str, Box]:
    """The boxes of each role, numbered across roles."""
    counts = {r.role: r["count"] for r in points.groupBy("role").count().collect()}
    sample = points.select("role", "at").orderBy(F.xxhash64("role", "at")).limit(SAMPLE).toPandas()
    numbers, everywhere = itertools.count(), np.full(len(MEASURES), np.inf)
    boxes = {}
    for role, count in counts.items():
        own = sample.loc[sample["role"] == role, "at"]
        own = np.stack(own) if len(own) else np.zeros((1, len(MEASURES)))
        most = max(min(SAMPLE_IN_BOX, box_rows), len(own) * box_rows // count)
        boxes[role] = cut(own, most, numbers, -everywhere, everywhere)
    return boxes


def _nearest(asking: pd.DataFrame, rows: pd.DataFrame, needed: int) -> pd.DataFrame:
    """For each asking point the nearest ``needed`` rows of one box that lie within its reach."""
    found = []
    there = np.stack(rows["at"]) if len(rows) else np.zeros((0, len(MEASURES)))
    for start in range(0, len(asking) if len(rows) else 0, 256):
        part = asking.iloc[start:start + 256]
        points = np.stack(part["at"])
        distance = np.sqrt(sum((points[:, [k]] - there[:, k]) ** 2 for k in range(there.shape[1])))
        nearest = np.argpartition(distance, min(needed, len(rows)) - 1, axis=1)[:, :needed]
        distance = np.take_along_axis(distance, nearest, axis=1)
        point, column = np.nonzero(distance <= part["reach"].to_numpy()[:, None])
        other = rows.iloc[nearest[point, column]]
        found.append(pd.DataFrame({"role": part["role"].to_numpy()[point], "at": part["at"].to_numpy()[point],
                                   "distance": distance[point, column], "season": other["season"].to_numpy(),
                                   "player_id": other["player_id"].to_numpy()}))
    return pd.concat(found) if found else pd.DataFrame(columns=["role", "at", "distance", "season", "player_id"])
