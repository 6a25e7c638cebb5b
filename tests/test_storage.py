"""Stored tables: CSV round trips, season rebuilds, keyed merges and stream restarts."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from gridiron.plans import (audit_jobs, defense_jobs, passing_jobs, pipeline_jobs, receiving_jobs,
                            rushing_jobs)
from gridiron.plans.inputs import PlayData
from gridiron.sources import sinks
from gridiron.sources.tables import read_table
from helpers import assert_same, data_dir, rows


def test_csv_keeps_empty_strings_tabs_and_nulls(spark):
    # Made-up names: an empty one, one with a tab, and a null.
    df = spark.createDataFrame([(2020, "", "x"), (2020, "\tTab", None), (2021, None, " pad ")],
                               "season int, a string, b string")
    path = sinks.output_path(spark, "csv_round_trip")
    sinks.write_season_csv(df, path)
    back = pipeline_jobs._read_csv(spark, path, df.schema)
    assert rows(back.toPandas()) == rows(df.toPandas())
    folders = sorted(n for n in os.listdir(path) if n.startswith("season_folder="))
    assert folders == ["season_folder=2020", "season_folder=2021"]


def test_rebuild_season_leaves_other_seasons(spark):
    folder = data_dir("sf0.001")
    table = sinks.output_path(spark, "stored_plays")
    pipeline_jobs.store_scored_plays(PlayData(spark, folder), table)
    before = {s: sorted(os.listdir(f"{table}/season={s}"))
              for s in range(2019, 2024)}
    once = pipeline_jobs.rebuild_season_partition(spark, folder, 2024, table).toPandas()
    after = {s: sorted(os.listdir(f"{table}/season={s}")) for s in range(2019, 2024)}
    assert before == after
    twice = pipeline_jobs.rebuild_season_partition(spark, folder, 2024, table).toPandas()
    assert rows(once) == rows(twice)
    assert once["play_id"].is_unique
    # Rebuilding one season from its own games' stats gives that season's full-build rows.
    full = PlayData(spark, folder).scored.filter(F.col("season") == 2024)
    alone = PlayData(spark, folder, seasons=(2024, 2024)).scored
    assert_same(alone, full.toPandas())


def deliveries(spark):
    """Stat lines, each play's first delivery, and the later ones."""
    folder = data_dir("sf0.001")
    plays, stats = read_table(spark, folder, "plays"), read_table(spark, folder, "play_stats")
    marked = plays.withColumn("_first", F.min("landed_at").over(Window.partitionBy("id")))
    later = F.col("landed_at") > F.col("_first")
    return stats, marked.filter(~later).drop("_first"), marked.filter(later).drop("_first")


def test_upsert_is_idempotent_and_keeps_unchanged_plays(spark):
    stats, earlier, later = deliveries(spark)
    store = sinks.output_path(spark, "late_plays")
    before = pipeline_jobs.upsert_late_plays(spark, store, earlier, stats).toPandas()
    once = pipeline_jobs.upsert_late_plays(spark, store, later, stats).toPandas()
    again = pipeline_jobs.upsert_late_plays(spark, store, later, stats).toPandas()
    assert rows(once) == rows(again)
    assert once["play_id"].is_unique
    everything = pipeline_jobs.scored_deliveries(earlier.union(later), stats).toPandas()
    assert rows(once) == rows(everything)
    redelivered = set(later.select("id").toPandas()["id"])
    assert rows(before[~before["play_id"].isin(redelivered)]) == rows(once[~once["play_id"].isin(redelivered)])


def test_upsert_needs_only_the_new_stat_lines(spark):
    stats, earlier, later = deliveries(spark)
    store = sinks.output_path(spark, "late_plays")
    new = stats.join(later.select(F.col("id").alias("play_id")).distinct(), "play_id", "left_semi").filter("stat_seq % 2 = 0")
    old = stats.join(new, ["game_id", "stat_seq"], "left_anti")
    pipeline_jobs.upsert_late_plays(spark, store, earlier, old)
    got = pipeline_jobs.upsert_late_plays(spark, store, later, new.select(stats.columns)).toPandas()
    assert new.count() and rows(got) == rows(pipeline_jobs.scored_deliveries(earlier.union(later), stats).toPandas())


def test_merge_rewrites_only_touched_seasons(spark):
    stats, earlier, _ = deliveries(spark)
    store = sinks.output_path(spark, "late_plays")
    want = rows(pipeline_jobs.upsert_late_plays(spark, store, earlier, stats).toPandas())
    files = lambda: {s: set(os.listdir(f"{store}/plays/season={s}")) for s in range(2019, 2025)}
    before = files()
    got = pipeline_jobs.upsert_late_plays(spark, store, earlier.filter("season = 2021"), stats)
    assert {s for s, names in files().items() if names != before[s]} == {2021}
    assert rows(got.toPandas()) == want


def test_season_build_writes_the_player_tables(spark):
    folder = data_dir("sf0.001")
    out = sinks.output_path(spark, "season_build")
    checks = pipeline_jobs.build_season_tables(spark, folder, out=out).toPandas()
    assert {"passing", "rushing", "receiving", "defense"} <= set(checks["table"])
    jobs = {"passing": passing_jobs.passing_table, "rushing": rushing_jobs.rushing_table,
            "receiving": receiving_jobs.receiving_table, "defense": defense_jobs.defense_table}
    for name, job in jobs.items():
        want = job(spark, folder)
        stored = pipeline_jobs._read_csv(spark, f"{out}/{name}", want.schema)
        assert_same(stored.select(*want.columns), want.toPandas())
    # The build stores the charted plays once; every season has its own folder.
    seasons = {n for n in os.listdir(f"{out}/charted_plays") if n.startswith("season=")}
    assert seasons == {f"season={s}" for s in range(2019, 2025)}


def test_jobs_with_several_branches_scan_the_plays_once(spark):
    folder = data_dir("sf0.001")
    jobs = {"receiving_table": receiving_jobs.receiving_table,
            "team_target_shares": receiving_jobs.team_target_shares,
            "passing_table": passing_jobs.passing_table}
    for name, job in jobs.items():
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "/plays.parquet" not in plan, name


def test_rebuilt_season_without_raw_plays_is_emptied(spark):
    folder, cut_down = data_dir("sf0.001"), sinks.output_path(spark, "landed_without_2024")
    for name in ("plays", "play_stats"):
        df = read_table(spark, folder, name)
        df = df.filter("season <> 2024") if name == "plays" else df
        df.write.parquet(f"{cut_down}/{name}.parquet")
    table = sinks.output_path(spark, "stored_plays")
    pipeline_jobs.store_scored_plays(PlayData(spark, folder), table)
    before = spark.read.parquet(table).groupBy("season").count().toPandas()
    pipeline_jobs.rebuild_season_partition(spark, cut_down, 2024, table)
    after = spark.read.parquet(table).groupBy("season").count().toPandas()
    assert rows(after) == rows(before[before.season != 2024])


def test_tables_of_two_seasons_in_one_folder_equal_those_written_together(spark):
    # Made-up player rows; each season is written on its own, then both at once.
    df = spark.createDataFrame([(s, f"p{k}") for s in (2019, 2020) for k in range(50)],
                               "season int, player_id string").repartition(6)
    found = {}
    for name, ranges in (("one by one", [(2019, 2019), (2020, 2020)]), ("together", [(2019, 2020)])):
        out = sinks.output_path(spark, "csv_by_season")
        for seasons in ranges:
            data = PlayData(spark, "", seasons=seasons)
            stored = pipeline_jobs.write_tables_csv(data, {"players": data.in_range(df)}, out)
            assert stored["players"].count() == 50 * (seasons[1] - seasons[0] + 1)
        for season in (2019, 2020):
            place = f"{out}/players/season_folder={season}".replace("file:", "")
            (file,) = [n for n in os.listdir(place) if n.endswith(".csv")]
            with open(f"{place}/{file}") as f:
                found[name, season] = sorted(f)
    assert all(found["one by one", s] == found["together", s] and len(found["together", s]) == 51 for s in (2019, 2020))


def test_remove_staged_deletes_only_staged_folders(spark):
    folder = data_dir("sf0.001")
    keep = sinks.output_path(spark, "kept")
    spark.range(3).write.parquet(keep)
    staged = sinks.stage(spark.range(5), "scratch_copy")
    assert staged.count() == 5
    removed = sinks.remove_staged(spark)
    assert removed and all(not os.path.exists(p.replace("file:", "")) for p in removed)
    assert os.path.exists(keep) and os.path.exists(f"{folder}/plays.parquet")
    assert sinks.remove_staged(spark) == []


def test_merge_that_stops_while_replacing_a_season_is_redone(spark, monkeypatch):
    path = sinks.output_path(spark, "merged")
    table = lambda *rows: spark.createDataFrame([*rows], "season int, play string, yards int, landed_at int")
    sinks.upsert(table((2020, "a", 1, 1), (2020, "b", 2, 1), (2021, "c", 3, 1), (None, "d", 4, 1)), path, ["play"], "landed_at")

    def stops(merged, place):  # the old season is gone, the new one isn't there yet
        merged.drop("season").limit(0).write.mode("overwrite").parquet(f"{place}/season=2020")
        raise RuntimeError("stopped")

    late = table((2020, "a", 9, 2), (None, "d", 8, 2))
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(sinks, "write_partitioned_parquet", stops)
        sinks.upsert(late, path, ["play"], "landed_at")
    want = {(2020, "a", 9, 2), (2020, "b", 2, 1), (2021, "c", 3, 1), (None, "d", 8, 2)}
    for _ in range(2):
        sinks.upsert(late, path, ["play"], "landed_at")
        got = sinks.stored_table(spark, path, late.schema).collect()
        assert len(got) == 4 and {tuple(r) for r in got} == want
