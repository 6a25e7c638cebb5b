"""Numbering rows within groups without putting a whole group in one task.

A window partitioned by the group sorts each group inside a single task, so
a group holding a third of all rows would hold a third of the work in one
task.  ``rank_within`` gives the same numbers as
``row_number() OVER (PARTITION BY group ORDER BY order)`` another way:

1. The rows are range-partitioned on (group, order).  The range sampler
   splits a large group across several consecutive partitions ("slices"),
   and the rows are stored with their slice number so that every later
   step sees the same slices.
2. Each row is numbered within its (slice, group) piece, which is never
   larger than one partition.
3. Each piece's offset is the number of rows of its group in earlier
   slices: a running sum over a table with one row per piece (at most one
   row per partition for any group).

The order must be total within each group (ties are numbered arbitrarily,
as with ``row_number``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.sources.sinks import stage


def rank_within(df: DataFrame, group: list[str], order: list[Column],
                name: str = "rank", kind: str = "int") -> DataFrame:
    """``df`` with ``name``: 1, 2, ... in ``order`` within each ``group``, as ``kind`` (long for over 2^31 rows)."""
    sliced = stage(df.repartitionByRange(*[F.col(g) for g in group], *order)
                   .withColumn("_slice", F.spark_partition_id()), "ranked_slices")
    local = F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*order))
    pieces = sliced.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = pieces.select(F.col("_slice").alias("_o_slice"),
                            *[F.col(g).alias(f"_o_{g}") for g in group],
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    same_piece = F.col("_slice") == F.col("_o_slice")
    for g in group:
        same_piece = same_piece & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    numbered = sliced.withColumn("_local", local).join(offsets, same_piece, "inner")
    return (numbered.withColumn(name, (F.col("_local") + F.col("_offset")).cast(kind))
            .drop("_slice", "_local", "_offset", "_o_slice", *[f"_o_{g}" for g in group]))
