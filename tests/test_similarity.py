"""Similar player-seasons against a comparison of all with all."""

from __future__ import annotations

import numpy as np
import pytest

from gridiron.operators.similarity import similar_players
from gridiron.plans import team_jobs
from helpers import data_dir

SEASONS = ("season int, role string, player_id string, plays long, yards long, touchdowns long, "
           "epa_per_play double, success_rate double")


def distances(seasons):
    """Per role: the rows' keys and the distance between every two of them."""
    for role, own in seasons.groupby("role"):
        m = np.column_stack([np.log(own["plays"]), own["yards"] / own["plays"], own["touchdowns"] / own["plays"],
                             own["epa_per_play"].fillna(0), own["success_rate"].fillna(0)]).astype(float)
        m = m[:, np.ptp(m, axis=0) > 0]
        m = m / m.std(axis=0)
        yield role, list(zip(own["season"], own["player_id"])), np.sqrt(((m[:, None] - m[None]) ** 2).sum(-1))


def check(seasons, got, n):
    got = {key: part.sort_values("rank") for key, part in got.groupby(["role", "season", "player_id"])}
    for role, keys, distance in distances(seasons):
        place = {key: i for i, key in enumerate(keys)}
        player = np.array([k[1] for k in keys])
        for i, (season, name) in enumerate(keys):
            want = np.sort(distance[i][player != name])[:n]
            if not len(want):
                assert (role, season, name) not in got
                continue
            own = got[(role, season, name)]
            others = list(zip(own["similar_season"], own["similar_player_id"]))
            assert own["rank"].tolist() == list(range(1, len(want) + 1)) and len(set(others)) == len(others)
            assert np.allclose(own["distance"], want, atol=1e-7)
            assert np.allclose([distance[i, place[o]] for o in others], want, atol=1e-7)
            assert name not in own["similar_player_id"].tolist()


@pytest.mark.parametrize("box_rows", [5, 2000])
def test_no_nearer_season_is_missed(spark, box_rows):
    # Made-up seasons; a third of them are one play for no gain.
    rng = np.random.default_rng(3)
    rows = []
    for role, players in (("passing", 60), ("rushing", 150), ("receiving", 1)):
        for p in range(players):
            for season in range(2019, 2023):
                plays = 1 if rng.random() < 0.35 else int(rng.integers(2, 400))
                rows.append((season, role, f"p{p}", plays, 0 if plays == 1 else int(rng.integers(-5, 9 * plays)), 0,
                             None if plays == 1 else float(rng.normal()), 0.0 if plays == 1 else float(rng.random())))
    seasons = spark.createDataFrame(rows, SEASONS)
    check(seasons.toPandas(), similar_players(seasons, n=4, box_rows=box_rows).toPandas(), 4)


def test_no_seasons(spark):
    assert similar_players(spark.createDataFrame([], SEASONS)).count() == 0


def test_whole_tables(spark):
    folder = data_dir("sf0.01")
    got = team_jobs.similar_players(spark, folder)
    assert got.columns == ["role", "season", "player_id", "rank", "similar_season", "similar_player_id", "distance"]
    check(team_jobs.corrected_player_seasons(spark, folder).toPandas(), got.toPandas(), 10)
