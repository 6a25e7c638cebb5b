"""Near-duplicate embeddings by an exact range join in a metric space.

Unit vectors with a cosine of at least c are at most r = sqrt(2 - 2c) apart. Pivots, a bounded
sample of the vectors, divide the space into cells: each vector's home is the cell of its
nearest pivot. By the triangle inequality, a vector within r of one at home in another cell
is near that cell's border, so it is copied there, and each cell is then joined on its own.
Vectors count their links in their home cell, where all partners are present. A cell with many
vectors at home is joined in blocks: each block keeps a share of them, and the cell's others
pass by.

How many copies the borders need depends on the data: few for clustered vectors, nearly all
for vectors without any structure, where distances tell nothing and every exact method
compares all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.components import Forest, components
from gridiron.llm.words import mix
from gridiron.sources.sinks import stage

#: Vectors for each pivot, and pivots at most.
CELL, PIVOTS = 4096, 4096
#: Vectors at home in a block, about.
HOME = 8192
#: Vectors compared at once with those at home, and copies of vectors sent at once.
_ROWS, _SENT = 2048, 20_000


def _matrix(raw: list[bytes]) -> np.ndarray:
    """Unit rows in double precision; shorter vectors end in zeros."""
    size = max(map(len, raw), default=0)
    x = np.frombuffer(b"".join(r.ljust(size, b"\0") for r in raw), dtype="<f8").reshape(len(raw), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    n_links counts the other rows whose cosine with it, in double precision, is at least
    ``cosine`` (over 0); component_id is the smallest vec_id that links reach, and kept marks it. A null
    or zero vector and one with null or non-finite components link with nothing. Vectors of
    different lengths compare as if the shorter ended in zeros. Rows without vec_id are left out.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).filter("vec_id is not null")
    rows = stage(rows.mapInArrow(_packed, "vec_id long, v binary"), "vectors")
    same = rows.filter("v is not null").groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    same = stage(same, "distinct_vectors")
    count = min(-(-same.count() // CELL), PIVOTS)
    sample = same.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(count, 1)).collect()  # at most PIVOTS rows
    pivots = _matrix([r["v"] for r in sample]) if sample else np.zeros((1, 1))
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    home = same.mapInArrow(lambda b: _distances(b, pivots), "cell int, away double")
    edges = home.groupBy("cell").agg(F.min("away"), F.max("away"), F.count(F.lit(1))).collect()  # a row per pivot
    nearest, farthest = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    blocks = np.ones(len(pivots), dtype=np.int64)
    for cell, a, b, size in edges:
        nearest[cell], farthest[cell], blocks[cell] = a, b, -(-size // HOME)
    members = same.mapInArrow(lambda b: _members(b, pivots, nearest, farthest, blocks, reach),
                              "block long, guest boolean, vec_id long, copies long, v binary")
    found = stage(members.repartition("block").sortWithinPartitions("block", "guest", "vec_id")
                  .mapInArrow(lambda b: _joined(b, cosine), "a long, b long, links long"), "vector_links")
    linked = components(found.filter("b is not null").select("a", "b"))
    links = found.filter("links is not null").select(F.col("a").alias("least"), "links")
    per_vector = (same.select("v", F.col("vec_id").alias("least")).join(links, "least")
                  .join(linked, F.col("least") == F.col("node"), "left")
                  .select("v", "links", F.coalesce("component", "least").alias("root")))
    root = F.coalesce("root", "vec_id")
    return (rows.join(per_vector, "v", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"),
                    (root == F.col("vec_id")).alias("kept")))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes without trailing zeros; null for those that link with nothing."""
    for batch in batches:
        out = []
        for v in batch.column("v").to_pylist():
            x = np.array(v if v and None not in v else [0.0], dtype="<f8") + 0.0
            good = np.isfinite(x).all() and x.any()
            out.append(x[:np.flatnonzero(x)[-1] + 1].tobytes() if good else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], names=["vec_id", "v"])


def _apart(raw: list[bytes], pivots: np.ndarray) -> np.ndarray:
    """Distances of vectors to all pivots."""
    x = _matrix(raw)
    k = min(x.shape[1], pivots.shape[1])
    return np.sqrt(np.maximum(2 - 2 * (x[:, :k] @ pivots[:, :k].T), 0))


def _distances(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), _ROWS):
            away = _apart(batch.column("v").slice(a, _ROWS).to_pylist(), pivots)
            yield pa.RecordBatch.from_arrays([pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))],
                                             names=["cell", "away"])


def _members(batches, pivots, nearest, farthest, blocks, reach) -> Iterator[pa.RecordBatch]:
    """Each vector at home in one block of its cell, and as a guest in all others whose vectors may be in reach."""
    first = np.cumsum(blocks) - blocks
    for batch in batches:
        for a in range(0, len(batch), _ROWS):
            part = batch.slice(a, _ROWS)
            away = _apart(part.column("v").to_pylist(), pivots)
            near = ((away <= away.min(axis=1, keepdims=True) + 2 * reach)
                    & (away <= farthest + reach) & (away >= nearest - reach))
            cell = away.argmin(axis=1)
            near[np.arange(len(part)), cell] = True
            home = first[cell] + (mix(part.column("vec_id").to_numpy()) % blocks[cell].astype(np.uint64)).astype(np.int64)
            row, block = np.nonzero(np.repeat(near, blocks, axis=1))
            for b in range(0, len(row), _SENT):
                r, at = row[b:b + _SENT], block[b:b + _SENT]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at), pa.array(at != home[r]), *(part.column(c).take(pa.array(r)) for c in ("vec_id", "copies", "v"))],
                    names=["block", "guest", "vec_id", "copies", "v"])


class _Home:
    """The vectors at home in a block, with the links found so far."""

    def __init__(self, rows: list[pa.RecordBatch], cosine: float):
        table = pa.Table.from_batches(rows)
        self.ids, self.cosine = table.column("vec_id").to_numpy(), cosine
        self.vectors = _matrix(table.column("v").to_pylist())
        self.single = self.vectors.astype(np.float32)
        self.links, self.forest = table.column("copies").to_numpy() - 1, Forest(len(self.ids))

    def compare(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Count the links to ``rows``; return one link of each row, the forest keeps what the others connect."""
        for start in range(0, len(rows), _ROWS):
            part = rows.slice(start, _ROWS)
            ids, other = part.column("vec_id").to_numpy(), _matrix(part.column("v").to_pylist())
            k = min(self.vectors.shape[1], other.shape[1])
            near = self.single[:, :k] @ other[:, :k].astype(np.float32).T
            linked = near >= self.cosine
            a, b = np.nonzero(np.abs(near - np.float32(self.cosine)) < 1e-5)  # too close for single precision
            for i in range(0, len(a), _SENT):
                x, y = a[i:i + _SENT], b[i:i + _SENT]
                linked[x, y] = np.einsum("ij,ij->i", self.vectors[x, :k], other[y, :k]) >= self.cosine
            linked &= self.ids[:, None] != ids
            self.links = self.links + linked @ part.column("copies").to_numpy()
            found = np.flatnonzero(linked.any(axis=0))
            for j in found:
                self.forest.join(np.flatnonzero(linked[:, j]))
            yield _links(ids[found], b=self.ids[linked[:, found].argmax(axis=0)])

    def close(self) -> Iterator[pa.RecordBatch]:
        """Links that connect what the forest holds, and each vector's number of links."""
        root = self.forest.roots(np.arange(len(self.ids)))
        below = root != np.arange(len(root))
        yield _links(self.ids[below], b=self.ids[root[below]])
        yield _links(self.ids, links=self.links)


def _links(a: np.ndarray, b: np.ndarray | None = None, links: np.ndarray | None = None) -> pa.RecordBatch:
    column = lambda x: pa.nulls(len(a), pa.int64()) if x is None else pa.array(x, pa.int64())
    return pa.RecordBatch.from_arrays([column(a), column(b), column(links)], names=["a", "b", "links"])


def _joined(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Per block, compare the vectors at home, which come first, with each other and with all guests.

    Returns for each vector at home its number of links (as ``links``), and links (a, b) that connect
    whatever all links of the block connect. Guests are read as a stream.
    """
    block, rows, home = None, [], None

    def settle():
        nonlocal home
        if home is None and rows:
            home = _Home(rows, cosine)
            for own in rows:
                yield from home.compare(own)

    def close():
        yield from settle()
        if home is not None:
            yield from home.close()

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.diff(blocks, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(blocks)]):
            if blocks[a] != block:
                yield from close()
                block, rows, home = blocks[a], [], None
            part = batch.slice(a, b - a)
            own = len(part) - int(np.count_nonzero(part.column("guest").to_numpy(zero_copy_only=False)))
            if own:
                rows.append(part.slice(0, own))
            if own < len(part):
                yield from settle()
                if home is not None:
                    yield from home.compare(part.slice(own))
    yield from close()
