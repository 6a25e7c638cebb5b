"""A build of some seasons reads their games' stat lines without shuffling all of them."""

from gridiron.plans.inputs import PlayData
from gridiron.sources.schemas import PLAY_STATS, RAW_PLAYS


def test_stat_lines_of_a_range_are_not_shuffled(spark, tmp_path):
    for name, schema in (("plays", RAW_PLAYS), ("play_stats", PLAY_STATS)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = PlayData(spark, str(tmp_path), seasons=(2020, 2020)).stat_lines()
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
