"""Writing tables by season."""

from gridiron.sources import sinks


def test_season_writes_leave_the_session_as_it_was(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    sinks.write_partitioned_parquet(spark.range(40).selectExpr("id", "cast(id % 20 as int) season"), str(tmp_path / "t"))
    assert spark.conf.get(name) == before
    assert spark.read.parquet(str(tmp_path / "t")).count() == 40
