"""Finding benchmark items inside training documents, with DataFrame functions only.

An item is contained in a document when at least ``percent`` of its word shingles occur
there. The search is by MinHash signatures made for containment: an item's signature is its
smallest shingle fingerprints, and a document is a candidate if it holds one of them, however
long it is. Items are partitioned by size, and each partition's signatures are just long
enough that no contained item can be missed: with at most m shingles allowed to be absent,
one of the m + 1 smallest must be present. Candidates are verified by exact containment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm.tables import texts
from gridiron.sources.sinks import stage

#: Up to so many rows (of 16 bytes) of item shingles are broadcast; beyond, the join shuffles.
BROADCAST_ROWS = 1_000_000


#: Characters of scripts that are written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
#: Plain ranges, as looking up each character's script takes several times as long.
_UNSPACED = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


def shingle_list(words: Column, size: int) -> Column:
    """Fingerprints of all runs of ``size`` words; an empty list for fewer words."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) >= size, runs).otherwise(F.array().cast("array<bigint>"))


def _shingled(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``key`` and ``found``: the shingles of lower-case words."""
    return _worded(rows, key).select(key, shingle_list(F.col("words"), size).alias("found"))


def _worded(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and ``words``: runs of letters, marks and digits; in scripts without spaces each character is a word."""
    text = F.lower("text")
    apart = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(text)
    return rows.select(key, F.array_remove(F.split(apart, r"[^\p{L}\p{M}\p{N}]+"), "").alias("words"))


def _one_by_one(rows: DataFrame, key: str, found: Column | str = "found") -> DataFrame:
    """A row for each shingle.

    The outer form of explode keeps Spark from testing the list for emptiness further down, where it
    would split the text anew for every word.
    """
    return rows.select(key, F.explode_outer(found).alias("shingle")).filter("shingle is not null")


def _joined(rows: DataFrame, small: DataFrame, count: int) -> DataFrame:
    return rows.join(F.broadcast(small) if count <= BROADCAST_ROWS else small, "shingle")


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    Returns doc_id, item_id and containment, the share of the item's distinct shingles that
    the document holds. Case, punctuation and line breaks don't matter. Items of fewer than ``size``
    words are found as a whole. Texts without words match nothing; repeated rows count once; rows without
    an id are left out; items with equal texts are found each.
    """
    docs = texts(docs)
    short = _worded(texts(benchmark, key="item_id"), "item_id").withColumn("n", F.size("words")).filter(F.col("n").between(1, size - 1))
    lengths = [r.n for r in short.select("n").distinct().orderBy("n").collect()]  # under ``size``
    return reduce(DataFrame.union, [_short_items(docs, short, n) for n in lengths], _long_items(docs, benchmark, size, percent))


def _short_items(docs: DataFrame, short: DataFrame, n: int) -> DataFrame:
    """Documents that hold all ``n`` words of an item in a row."""
    items = stage(short.filter(F.col("n") == n).select("item_id", F.get(shingle_list(F.col("words"), n), F.lit(0)).alias("shingle"))
                  .distinct(), "short_benchmark_items")
    found = _joined(_one_by_one(_shingled(docs, "doc_id", n), "doc_id"), items, items.count())
    return found.select("doc_id", "item_id", F.lit(1.0).alias("containment")).distinct()


def _long_items(docs: DataFrame, benchmark: DataFrame, size: int, percent: int) -> DataFrame:
    items = (_one_by_one(_shingled(texts(benchmark, key="item_id"), "item_id", size), "item_id").groupBy("item_id")
             .agg(F.sort_array(F.collect_set("shingle")).alias("found")).withColumn("n", F.size("found")))
    partition = F.pow(2, F.ceil(F.log2("n")))  # the largest size in the item's partition
    signature = F.slice("found", 1, (F.floor(partition * (100 - percent) / 100) + 1).cast("int"))
    items = stage(items.select("item_id", "n", "found", signature.alias("signature")), "benchmark_items")
    signatures = items.select("item_id", F.explode("signature").alias("shingle"))
    shingles = items.select("item_id", "n", F.explode("found").alias("shingle"))

    held = _one_by_one(_shingled(docs, "doc_id", size), "doc_id")
    candidates = stage(_joined(held, signatures, signatures.count()).select("doc_id", "item_id").distinct(),
                       "benchmark_candidates")
    near = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    held = _one_by_one(_shingled(near, "doc_id", size), "doc_id")
    share = F.count_distinct("shingle") / F.first("n")
    return (_joined(held, shingles, shingles.count()).join(candidates, ["doc_id", "item_id"], "left_semi")
            .groupBy("doc_id", "item_id").agg(share.alias("containment")).filter(F.col("containment") * 100 >= percent))
