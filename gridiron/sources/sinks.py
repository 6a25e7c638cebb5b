"""Writers: season-partitioned Parquet, per-season CSV and keyed merges.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir`` unless the caller gives a path.  Nothing here
deletes a path it was handed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.functions.columns import first_of_group


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return base.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/gridiron/{name}/{uuid.uuid4().hex}"


# Plays that one task sorts and joins, about, and the most bytes it reads from a shuffle.
TASK_PLAYS = 200_000
TASK_BYTES = "32m"


@contextmanager
def small_tasks(spark: SparkSession, plays: int) -> Iterator[None]:
    """Shuffle in as many parts as ``plays`` need, for plans made and run inside.

    A task sorts its plays, their stat lines and their charting at the same time.  With a fixed number of parts these grow
    with the table until they no longer fit in memory, and are then spilled and read again.
    """
    parts = "spark.sql.shuffle.partitions"
    wanted = {parts: max(int(spark.conf.get(parts)), -(-plays // TASK_PLAYS)),
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


# Seasons a task writes at once.
OPEN_FILES = 16

# Folders written by ``stage`` in this process, for ``remove_staged``.
_STAGED: list[str] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Cuts the lineage: an iterative consumer (a model fit) re-reads compact
    Parquet on every pass instead of recomputing the plan, and a lost
    executor recomputes from the written table.  The folder is recorded so
    that ``remove_staged`` can delete it once the results are consumed.
    """
    path = output_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    _STAGED.append(path)
    return df.sparkSession.read.parquet(path)


def remove_staged(spark: SparkSession) -> list[str]:
    """Delete every folder ``stage`` wrote in this process; return their paths.

    Call it after the results that read them have been written or
    collected: a DataFrame returned by a job may still read staged folders
    lazily.  Only folders this process created are touched.
    """
    removed = []
    while _STAGED:
        removed.append(_STAGED.pop())
        _delete(spark, removed[-1])
    return removed


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_partitioned_parquet(df: DataFrame, path: str, partition_by=("season",)) -> None:
    """Write ``df`` as Parquet partitioned by season.

    Dynamic partition overwrite replaces only the seasons present in ``df``
    and leaves every other season folder as it was.  Each task writes one file per
    season it holds; gathering the rows by season first would shuffle the whole table again.
    The files of up to ``OPEN_FILES`` seasons are written side by side, as Spark otherwise
    sorts every task's rows by season, which spills where they are many.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, max(OPEN_FILES, int(before)))
    try:
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by)
           .parquet(path))
    finally:
        conf.set(name, before)


def read_partitioned_parquet(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a season-partitioned table back in a fixed column order."""
    return spark.read.parquet(path).select(*columns)


def write_season_csv(df: DataFrame, path: str, season_col: str = "season") -> None:
    """One CSV file per season, in a folder of its own, with header and blank nulls.

    Only the seasons present in ``df`` are replaced.  A season's rows go to one
    task, so this is for tables bounded by rosters, not by plays.

    The partition column is a copy of the season, so ``season`` itself stays
    in every file and the column order is the frame's order.  Nulls are
    written blank and empty strings as ``""``, and white space is kept, so a
    read back with a header gives the same values.
    """
    (df.withColumn("season_folder", F.col(season_col)).repartition("season_folder")
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("header", True)
       .option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .partitionBy("season_folder")
       .csv(path))


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key (ties: any copy)."""
    return first_of_group(df, Window.partitionBy(*keys).orderBy(F.col(order_col).desc()))


def stored_table(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """The Parquet table at ``path`` with the columns of ``schema``; no rows before anything is written."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Written so that Spark sees there are no rows, and drops the table from unions.
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).filter(F.lit(False))


def in_seasons(seasons: list[int | None]) -> Column:
    """Whether a row's season, which may be null, is among ``seasons``."""
    return F.coalesce("season", F.lit(-1)).isin([-1 if s is None else s for s in seasons])


def merge_rows(stored: DataFrame, new: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """``stored`` with the rows of ``new``, each once per key; the greater ``order_col`` wins.

    Both are joined by key alone, so where the new rows are few, Spark sends these keys to the stored rows
    and shuffles none of them.
    """
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    renamed = lambda df: df.select(*[F.col(c).alias(f"_{c}") for c in [*keys, order_col]])
    stays = F.col(f"_{order_col}").isNull() | F.coalesce(F.col(order_col) >= F.col(f"_{order_col}"), F.lit(False))
    outdated = stored.select(*keys, order_col).join(renamed(new), same_key).filter(stays).select(*[F.col(k).alias(f"_{k}") for k in keys])
    winning = new.join(outdated, same_key, "left_anti")
    return stored.join(renamed(winning), same_key, "left_anti").unionByName(winning)


def upsert(batch: DataFrame, path: str, keys: list[str], order_col: str) -> None:
    """Merge ``batch`` into the Parquet table at ``path``, which is partitioned by season.

    Per key the row with the greatest ``order_col`` wins; other stored rows stay, and nothing is
    deleted, so merging a batch again changes nothing.  A key never changes its season, so only the
    seasons in the batch are read and replaced.  One merge may run at a time.

    The new rows, once per key, and then the merged seasons are first written beside the table, in
    ``<path>_merging``.  Where none of the seasons is stored yet, the new rows are the merged ones.  Where a merge
    stops while it replaces season folders, the next one takes that copy's rows back in.  A copy
    left by a stopped merge can be removed after the next merge.
    """
    spark, merging = batch.sparkSession, f"{path}_merging"
    fresh, merged = (f"{merging}/{uuid.uuid4().hex}" for _ in range(2))
    left = stored_table(spark, merging, batch.schema, recursiveFileLookup=True)
    latest_per_key(left.unionByName(batch), keys, order_col).write.parquet(fresh)
    new = spark.read.schema(batch.schema).parquet(fresh)
    seasons = [r.season for r in new.select("season").distinct().collect()]
    stored = stored_table(spark, path, new.schema).filter(in_seasons(seasons))
    if stored.isEmpty():
        write_partitioned_parquet(new, path)
    else:
        merge_rows(stored, new, keys, order_col).write.parquet(merged)
        write_partitioned_parquet(spark.read.schema(batch.schema).parquet(merged), path)
    for folder in (fresh, merged):
        _delete(spark, folder)
