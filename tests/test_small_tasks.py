"""Stored plays are shuffled in as many parts as they need."""

from __future__ import annotations

import pytest

from gridiron.plans import inputs, pipeline_jobs
from gridiron.sources import sinks

PARTS = "spark.sql.shuffle.partitions"


@pytest.fixture
def parts(spark, tmp_path, monkeypatch):
    """The usual number of parts; the stored plays need three more."""
    usual = int(spark.conf.get(PARTS))
    monkeypatch.setattr(sinks, "TASK_PLAYS", 2)
    spark.range(2 * usual + 5).selectExpr("cast(id as string) id", "2020 season", "3 week", "timestamp'2020-09-01' landed_at").write.parquet(
        str(tmp_path / "plays.parquet"))
    return usual


def test_many_charted_plays_are_stored_by_many_tasks(spark, tmp_path, monkeypatch, parts):
    seen = []
    monkeypatch.setattr(inputs, "stage", lambda df, name: seen.append(int(df.sparkSession.conf.get(PARTS))) or df)
    data = inputs.PlayData(spark, str(tmp_path))
    data.use_stored_charted(data.table("plays")).stage_charted(["id"])
    assert seen == [parts + 3] and int(spark.conf.get(PARTS)) == parts


def test_a_season_build_stores_many_plays_by_many_tasks(spark, tmp_path, monkeypatch, parts):
    seen = []
    monkeypatch.setattr(sinks, "write_partitioned_parquet", lambda df, path: seen.append(int(df.sparkSession.conf.get(PARTS))) or df.write.parquet(path))
    data = inputs.PlayData(spark, str(tmp_path))
    pipeline_jobs.store_charted_plays(data.use_stored_charted(data.table("plays")), str(tmp_path / "out"))
    assert seen == [parts + 3]
