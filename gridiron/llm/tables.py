"""The columns that every corpus operator works on, and folders that Python tasks write to."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.sources.sinks import shared_dir


def texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` as long and ``text``; null text is empty, rows without a key are left out.

    All other columns are dropped here, so clashing names in the input do no harm.
    """
    return (docs.select(F.col(key).cast("long").alias(key), F.coalesce(F.col(text), F.lit("")).alias(text))
            .filter(F.col(key).isNotNull()))


def new_folder(spark: SparkSession, name: str) -> str:
    """Make a fresh folder under the cluster's shared folder for files that tasks write; return its URI."""
    folder = f"{shared_dir(spark)}/gridiron/{name}/{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    files, path = file_system(folder)
    files.create_dir(path, recursive=True)
    return folder


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a URI and the path in it (local, HDFS, S3, GCS)."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return pafs.FileSystem.from_uri(uri)
