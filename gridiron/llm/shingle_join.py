"""Near-duplicate documents by exact n-gram Jaccard similarity.

A document is the set of its distinct shingles (runs of consecutive words), a row of the
sparse document by shingle incidence matrix. Two documents link when their sets'
intersection is at least ``percent`` of their union. The product of the matrix with its
transpose holds all intersections; this computes just the blocks of it that can hold a link:

1. Documents with equal sets become one (their smallest id).
2. Size bound on single documents: a document links only if all but a small part of its
   shingles occur elsewhere. A third of the columns (by fingerprint) usually proves that it
   can't; only the others go on.
3. Size bound on pairs: order each set by rarity. Linked sets then share a shingle among
   their first n - ceil(n * percent / 100) + 1. Documents that share one form a block.
4. Each block is multiplied on its own, and overlaps below the bound of the two sizes are
   dropped. Large blocks are cut into slices of bounded size, each with the block's smallest
   document. Pairs between slices are multiplied only where documents aren't connected by then.

Blocks return a spanning set of their links, so groups of many near copies never turn into
all their pairs. All bounds are exact: no link is lost, whatever the group sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.llm.components import Forest, components
from gridiron.llm.recurring import recurring_keys
from gridiron.llm.tables import texts
from gridiron.llm.tokenization import spread
from gridiron.llm.words import Words, mix, slices, split
from gridiron.sources.sinks import stage

#: Shingles with a smaller fingerprint are the third of columns that step 2 looks at.
_THIRD = np.uint64(2**64 // 3)
#: Shingles in one side of a square of a large block.
SIDE = 300_000


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct lower-case shingles of each document and the number of their document, in this order.

    A document with fewer words than ``size`` has its whole word sequence as its only shingle.
    """
    hashes = words.hashes(lower=True)
    found, first = words.sequences(hashes, size)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    counts = words.counts()
    for n in range(1, size):
        if len(short := np.flatnonzero(counts == n)):
            total = np.zeros(len(short), dtype=np.uint64)
            for i in range(n):
                total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[words.first[short] + i]
            found, doc = np.concatenate([found, mix(total + np.uint64(n))]), np.concatenate([doc, short])
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], doc[new]


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Null text and text without words have no shingles and link with nothing; repeated rows
    are repeated; rows without doc_id are left out; no documents give no rows.
    """
    docs = texts(docs)
    sets = stage(docs.mapInArrow(lambda b: _sizes(b, size), "doc_id long, n long, low long, s1 long, s2 long"),
                 "shingle_sets")
    same = sets.filter("n > 0").groupBy("n", "low", "s1", "s2").agg(F.min("doc_id").alias("doc_id"))

    low = recurring_keys(docs, lambda words: _low(words, size))
    shared = low.groupBy("doc_id").agg(F.count(F.lit(1)).alias("shared"))
    most = F.floor(F.col("n") * (100 - percent) / 100)  # shingles that a linked document may have to itself
    alive = (same.join(shared, "doc_id", "left")
             .filter(F.col("low") - F.coalesce("shared", F.lit(0)) <= most).select("doc_id"))
    rows = stage(docs.join(alive, "doc_id", "left_semi")
                 .mapInArrow(lambda b: _sets(b, size), "doc_id long, n long, shingles binary"), "shingle_rows")
    linked = components(_links(rows, percent))

    root = F.coalesce("component", "least")
    copies = same.withColumnRenamed("doc_id", "least").join(linked, F.col("least") == F.col("node"), "left")
    return (sets.join(copies.select("n", "low", "s1", "s2", root.alias("root")), ["n", "low", "s1", "s2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id")))


def _sizes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per document the size of its set, of its part in the first third, and two fingerprints of the whole."""
    for batch in batches:
        for part in slices(batch):
            found, doc = shingles(split(part.column("text")), size)
            first = np.searchsorted(doc, np.arange(len(part) + 1))
            total = [np.concatenate([np.zeros(1, x.dtype), np.cumsum(x)]) for x in
                     ((found < _THIRD).astype(np.int64), found, mix(found))]
            low, s1, s2 = (x[first[1:]] - x[first[:-1]] for x in total)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n": np.diff(first), "low": low,
                                              "s1": s1.view(np.int64), "s2": s2.view(np.int64)})


def _low(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    found, doc = shingles(words, size)
    return found[found < _THIRD], doc[found < _THIRD]


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found, doc = shingles(split(part.column("text")), size)
            first = np.searchsorted(doc, np.arange(len(part) + 1))
            packed = [found[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n": np.diff(first),
                                              "shingles": pa.array(packed, pa.binary())})


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect whatever all links between ``rows`` connect."""
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rare = rows.withColumn("first", prefix.cast("int")).mapInArrow(_columns, "doc_id long, first int, high boolean, shingle long")
    counts = rare.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"))
    order = Window.partitionBy("doc_id").orderBy("high", F.when(F.col("high"), 0).otherwise(F.col("docs")), "shingle")
    first = (rare.join(counts, "shingle").withColumn("place", F.row_number().over(order))
             .filter("place <= first and docs > 1").select("doc_id", "shingle"))
    first = stage(first, "shingle_prefixes")
    block = first.groupBy("shingle").agg(F.min("doc_id").alias("block"), F.max("doc_id").alias("last")).filter("last > block")
    members = first.join(block, "shingle").select("block", "doc_id").distinct().join(rows, "doc_id")
    members = stage(members, "shingle_blocks")
    cuts = members.groupBy("block").agg(F.ceil(F.sum("n") / SIDE).cast("int").alias("cuts"))
    placed = members.join(cuts, "block").withColumn("cut", F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int"))
    # Every slice of a block also gets the block's smallest document, so that near copies meet without all their pairs.
    slices_of = F.when(F.col("doc_id") == F.col("block"), F.sequence(F.lit(0), F.col("cuts") - 1)).otherwise(F.array("cut"))
    own = placed.select("block", F.explode(slices_of).alias("i"), F.lit(0).alias("j"), F.lit(True).alias("open"), "doc_id", "shingles")
    near = stage(_product(own, percent), "slice_links")
    if cuts.filter("cuts > 1").isEmpty():
        return near
    return near.union(_product(_unfinished(placed.filter("cuts > 1"), components(near)), percent))


def _unfinished(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Squares for the pairs between slices of large blocks whose documents aren't all connected yet.

    The documents outside a block's largest component are open. Each meets the whole block,
    so the work is their number times the block's size, not the square of it.
    """
    placed = placed.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = placed.groupBy("block", "component").agg(F.sum("n").alias("size"))
    blocks = (sizes.groupBy("block").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                         F.ceil((F.sum("size") - F.max("size")) / SIDE).cast("int").alias("parts"))
              .filter("parts > 0"))
    placed = placed.join(blocks, "block")
    one = placed.select("block", F.col("cut").alias("i"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"),
                        F.lit(False).alias("open"), "doc_id", "shingles")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).cast("int")
    other = placed.filter("component <> main").select("block", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("i"),
                                                      part.alias("j"), F.lit(True).alias("open"), "doc_id", "shingles")
    return one.union(other)


def _product(squares: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each square (block, i, j) between an open document and any other."""
    return (squares.repartition("block", "i", "j").sortWithinPartitions("block", "i", "j", "open", "doc_id")
            .mapInArrow(lambda b: _multiplied(b, percent), "a long, b long"))


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the first third, and as many of the others as the prefix may need."""
    for batch in batches:
        for a in range(0, len(batch), 500):
            part = batch.slice(a, 500)
            doc, first, high, out = [], [], [], []
            for d, n, raw in zip(*(part.column(c).to_pylist() for c in ("doc_id", "first", "shingles"))):
                x = np.frombuffer(raw, dtype=np.uint64)  # ascending
                k = int(np.searchsorted(x, _THIRD))
                x = x[:max(k, n)]
                out.append(x)
                high.append(np.arange(len(x)) >= k)
                doc.append(np.full(len(x), d))
                first.append(np.full(len(x), n, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (doc, first, high)]
                                             + [pa.array(np.concatenate(out).view(np.int64))],
                                             names=["doc_id", "first", "high", "shingle"])


def _multiplied(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Multiply each square; its rows come one after another."""
    key, docs, sets, closed = None, [], [], 0
    for batch in batches:
        found = []
        for *now, is_open, doc, raw in zip(*(batch.column(c).to_pylist() for c in ("block", "i", "j", "open", "doc_id", "shingles"))):
            if now != key:
                found += overlaps(docs, sets, percent, closed)
                key, docs, sets, closed = now, [], [], 0
            docs.append(doc)
            sets.append(np.frombuffer(raw, dtype=np.uint64))
            closed += not is_open
        yield _edges(found)
    yield _edges(overlaps(docs, sets, percent, closed))


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def overlaps(docs: list[int], sets: list[np.ndarray], percent: int, closed: int = 0) -> list[tuple[int, int]]:
    """The product of one square: count the overlap of every two sets, keep those at or above the bound of
    their sizes, and return a link to one member of each component for the others. The first ``closed``
    documents aren't compared with each other."""
    if len(docs) < 2:
        return []
    n = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), n)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    by_column = row[np.argsort(column, kind="stable")]
    length = np.bincount(column)
    start = np.cumsum(length) - length
    ends, forest = np.cumsum(n), Forest(len(sets))
    for i in range(max(closed, 1), len(sets)):
        own = column[ends[i] - n[i]:ends[i]]
        own = own[length[own] > 1]
        both = np.bincount(by_column[spread(start[own], length[own])], minlength=i)[:i]
        near = np.flatnonzero(100 * both >= percent * (n[:i] + n[i] - both))
        if len(near):
            forest.join(np.append(near, i))
    root = forest.roots(np.arange(len(sets)))
    return [(docs[i], docs[r]) for i, r in enumerate(root.tolist()) if i != r]
