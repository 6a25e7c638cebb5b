"""Readers for the landed tables.

Every reader takes a path and declares its schema.  A path ending in
``.csv`` or ``.json`` is read in that format; anything else (a ``.parquet``
file or a folder of parquet parts) as parquet.  CSV text is read by header
as strings and cast by name, so a missing optional column never shifts the
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a folder of landed tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_any(spark: SparkSession, path: str, schema: T.StructType,
             fmt: str | None = None) -> DataFrame:
    """Read ``path`` with a declared schema; ``fmt`` defaults to the path's suffix."""
    low = path.lower().rstrip("/")
    fmt = fmt or ("csv" if low.endswith(".csv") else "json" if low.endswith(".json")
                  else "parquet")
    if fmt == "csv":
        text = read_csv_text(spark, path)
        return text.select([_csv_field(text, f) for f in schema.fields])
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.schema(schema).parquet(path)


# Stands in for a quoted empty field while reading, so it is not taken for null.
EMPTY_MARK = "\ue000"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, every column as text: a blank field is null, ``""`` is empty."""
    text = (spark.read.option("header", True).option("emptyValue", EMPTY_MARK)
            .option("enforceSchema", False).csv(path))
    return text.select([F.when(F.col(f"`{c}`") == EMPTY_MARK, F.lit(""))
                        .otherwise(F.col(f"`{c}`")).alias(c) for c in text.columns])


def _csv_field(text: DataFrame, field: T.StructField):
    """A CSV column cast by name; absent columns and nested fields become null."""
    if field.name not in text.columns or isinstance(field.dataType, T.StructType):
        return F.lit(None).cast(field.dataType).alias(field.name)
    return F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    return read_any(spark, table_path(root, name), SCHEMAS[name])


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    return read_any(spark, path, SCHEMAS["plays"])


def read_play_stats(spark: SparkSession, path: str) -> DataFrame:
    return read_any(spark, path, SCHEMAS["play_stats"])


def read_rosters(spark: SparkSession, path: str) -> DataFrame:
    """Read roster CSV (a file, or a folder written one sub-folder per season)."""
    from gridiron.operators.rosters import ROSTER_SCHEMA
    return read_any(spark, path, ROSTER_SCHEMA, fmt="csv")


def read_participation(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_any(spark, path, SCHEMAS["participation"], fmt)
