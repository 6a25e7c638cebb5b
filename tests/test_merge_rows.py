"""Merging new rows into a stored table."""

from gridiron.sources import sinks


def test_few_new_rows_leave_stored_rows_where_they_are(spark):
    schema = "k string, t int, v string"
    stored = spark.createDataFrame([("a", 1, "old"), ("b", 5, "old"), ("c", 1, "old"), (None, 1, "old")], schema)
    new = spark.createDataFrame([("a", 2, "new"), ("b", 4, "new"), ("d", 1, "new"), (None, 2, "new")], schema)
    merged = sinks.merge_rows(stored, new, ["k"], "t")
    assert {(r.k, r.t, r.v) for r in merged.collect()} == {
        ("a", 2, "new"), ("b", 5, "old"), ("c", 1, "old"), ("d", 1, "new"), (None, 2, "new")}
    assert merged.count() == 5
