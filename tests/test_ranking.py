"""Row numbers within groups, computed slice by slice, against a plain window.

The rows are made up for the test: one group holds most of them (so the
range partitioning has to split it), a few groups are tiny, one group key
is null, and order values repeat so that the tie-break column decides.
"""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridiron.operators.ranking import rank_within


def _rows():
    out = [("hot", i % 97, f"h{i:05d}") for i in range(6000)]
    out += [("a", 3, "a1"), ("a", 3, "a0"), ("a", 1, "a2")]
    out += [("b", 7, "b0")]
    out += [(None, 2, "n0"), (None, 2, "n1"), (None, 5, "n2")]
    return out


def test_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, id string").repartition(8)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = rank_within(df, ["g"], order).toPandas()
    want = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("g").orderBy(*order)).cast("int")).toPandas()
    key = ["g", "id"]
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want.sort_values(key, na_position="first").reset_index(drop=True)
    assert list(got.columns) == ["g", "v", "id", "rank"]
    assert got.equals(want[got.columns])


def test_hot_group_is_split_across_slices(spark):
    df = spark.createDataFrame(_rows(), "g string, v int, id string")
    sliced = (df.repartitionByRange(8, "g", F.col("v").desc(), "id")
              .withColumn("_slice", F.spark_partition_id()))
    slices = sliced.filter(F.col("g") == "hot").select("_slice").distinct().count()
    assert slices > 1
