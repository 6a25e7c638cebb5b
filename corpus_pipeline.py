"""A training corpus from raw documents, in five stages.

Poor documents go first, then near copies, passages that earlier documents hold, and documents with
benchmark items; what is left is packed into training sequences. Each stage's result is stored, and
the next one reads it from there.

Stages know documents by doc_id. ``run`` therefore gives every text an id of its own first; a stage that is
called by itself leaves out rows without an id and takes rows with the same id for one document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.contamination import contaminated
from gridiron.llm.packing import pack, token_pieces
from gridiron.llm.quality import fit, score, statistics
from gridiron.llm.repeated_passages import remove_repeated_passages
from gridiron.llm.shingle_join import near_duplicates
from gridiron.sources.sinks import stage


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Documents with a doc_id for every text: one that has none, or shares one with another text, gets a new one.

    One of the texts that share an id keeps it. New ids are negative and follow from the old id and the text,
    so repeated rows stay repeats. All other rows and columns stay as they are.
    """
    text = F.xxhash64("text")
    shared = stage(docs.filter("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("_keeps"), F.max(text).alias("_other"))
                   .filter("_keeps < _other").select("doc_id", "_keeps"), "shared_ids")
    new = F.expr("-1 - (xxhash64(doc_id, text) & 9223372036854775807)")
    return (docs.join(shared, "doc_id", "left")
            .withColumn("doc_id", F.when(F.col("doc_id").isNull() | (F.col("_keeps") != text), new).otherwise(F.col("doc_id")))
            .select(*docs.columns))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than poor, by a classifier fitted to all quality labels."""
    table = statistics(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    good = score(table, fit(table, labels)).filter("score >= 0.5").select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of documents that share at least 80 % of their 5-word shingles."""
    kept = near_duplicates(docs, size=5, percent=80).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 13 words or more that earlier ones hold; those with nothing left go."""
    kept = remove_repeated_passages(docs, size=13).filter("n_removed > 0").dropDuplicates(["doc_id"])
    new = kept.select("doc_id", F.col("text").alias("_text"), (F.col("n_removed") == F.col("n_words")).alias("_gone"))
    text = F.coalesce("_text", "text")
    return (docs.join(new, "doc_id", "left").filter("_gone is null or not _gone")
            .withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), size=5, percent=80)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 4096."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1))


STAGES = [
    ("quality", drop_poor_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = with_own_ids(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
