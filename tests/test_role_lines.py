"""Jobs that read no names don't shuffle them."""

from gridiron.operators import attribution
from gridiron.sources.schemas import PLAY_STATS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_names_nobody_reads_are_not_shuffled(spark):
    lines = spark.createDataFrame([(1, "p", 0, "t", "7", "Ann", "Rush", 3), (1, "p", 1, "t", "8", "Bo", "Fumble Recovered", 1)], PLAY_STATS)
    roles = attribution.pivot_play_roles(attribution.role_lines(lines))
    row = roles.first()
    assert (row.rusher_player_name, row.fumble_recovery_name, row.fumble_recovery_id) == ("Ann", "Bo", "8")
    assert "athlete_name" not in _plan(roles.select("play_id", "rusher_player_id", "fumble_recovery_name")).split("Exchange")[0]
