"""Connected components of links between documents, for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.sources.sinks import stage


class Forest:
    """Union-find over 0..n-1 whose roots are the smallest members."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        found = self.parent[nodes]
        while ((up := self.parent[found]) != found).any():
            found = up
        self.parent[nodes] = found
        return found

    def join(self, nodes: np.ndarray) -> None:
        """Put all ``nodes`` in one component."""
        roots = self.roots(nodes)
        self.parent[roots] = roots.min()


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of each batch as stars around the smallest node of each component."""
    for batch in batches:
        a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
        nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        forest = Forest(len(nodes))
        for edge in np.stack([at[:len(a)], at[len(a):]], axis=1):
            forest.join(edge)
        root = forest.roots(np.arange(len(nodes)))
        rest = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[rest]), pa.array(nodes[root[rest]])], names=["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) as node and component, the smallest node that links reach.

    Every node of an edge gets a row. Alternates two steps until nothing changes: each
    node's larger neighbours move to its smallest neighbour, then its smaller ones do. The
    number of rounds grows with the logarithm of the longest chain; every round is a few
    grouped minima and joins over a written table.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    edges = stage(edges.mapInArrow(_thinned, "a long, b long").distinct(), "component_edges")
    before = None
    while (state := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(small.union(least.select("a", "m")).filter("a > b").distinct(), "component_edges")
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
