"""Corpus jobs: functions of (spark, folder of tables) that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import (contamination, context_mixing, divergence, main_text, packing, quality, repeated_passages,
                          shingle_join, token_files, toxicity, vector_join, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 4096 tokens."""
    docs = _table(spark, folder, "documents")
    return packing.pack(packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), end_id=1))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to flat binary files and list what the files hold."""
    docs = _table(spark, folder, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), end_id=0))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words that 13-word passages of earlier documents take from each document; digest the rest."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, make the archives readable by record, and list their records."""
    archives = warc.normalize_archives(warc.write_archives(_table(spark, folder, "pages")))
    return warc.read_archives(archives).drop("html")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of 4-word shingles overlap by at least 85 %."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"), size=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings whose cosine is at least 0.9 and group them."""
    return vector_join.near_vectors(_table(spark, folder, "embeddings"), cosine=0.9)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents; labels of one third of the ids are held out."""
    table = quality.statistics(_table(spark, folder, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    return (quality.score(table, quality.fit(table, labels))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that contain benchmark items, and which."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of all documents; labels of one quarter of the ids are held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return (toxicity.score(docs, toxicity.fit(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    return main_text.main_texts(_table(spark, folder, "pages"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the word use of all sources, language by language."""
    return divergence.source_divergence(_table(spark, folder, "documents"), least_docs=3, top=200)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score how probable all documents are, by a model of those of six sevenths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return (context_mixing.text_scores(_table(spark, folder, "documents"), ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"))
