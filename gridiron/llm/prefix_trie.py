"""The trie of conversation beginnings: which conversations share their first turns, and how much text that saves.

A turn is a 128-bit digest of its role and text; texts never leave the first step. Conversations are
sorted by their digests, so all that begin alike lie side by side, whatever their number:

1. Range partitioning deals the sorted conversations to tasks, equal ones by their id. A hot beginning
   spans many tasks. Each task also gets the conversation before its first and after its last.
2. A task takes the longest common prefix (LCP) of neighbours and a sparse table of its range minima. Every
   prefix of every conversation then searches the left and right end of its interval on its own, by
   halving steps over the table. Sums over an interval are differences of running totals.
3. The parts of a node from different tasks add up, as each shared turn is counted where it is new.

One conversation's digests (about 20 bytes a turn) are held together; whole conversations share nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.llm.words import mix
from gridiron.sources.sinks import stage

_NODE = ("a long, b long, depth long, parent_a long, parent_b long, conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Per conv_id its ``turns`` in order, each with ``digest`` (32 hex digits) and ``size`` (code points of the text).

    Turns go by number, null first; equal numbers go by role and text. Null roles and texts are empty.
    Rows without conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    # Turns with the same number, role and text are equal, so their order by digest is enough within a number and role.
    turn = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("digest"), F.length(text).alias("size"))
    return (conversations.filter(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns")))


def shared_beginnings(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of the ``sequences`` (conv_id, ``turns`` as ``turn_sequences`` gives them).

    Returns conv_id (the smallest with this beginning), depth (its turns), parent_conv_id (that of the
    beginning one turn shorter), n_convs, n_children, n_leaves (beginnings under it that nothing goes on from,
    itself included), saved_tokens (code points that storing each shared turn once saves, in it and all longer ones) and
    ends_sha256 (of the ids of the conversations that end here, ascending, joined by commas).
    The empty beginning, depth 0, has all conversations and no parent. No conversations give no rows.
    """
    keys = sequences.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("key"), F.col("turns.size").alias("sizes"))
    ordered = stage(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
                    .withColumn("part", F.spark_partition_id()), "ordered_conversations")
    row = F.struct("key", "conv_id", "sizes")
    ends = ordered.groupBy("part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    parts = Window.orderBy("part")  # a row per task
    beside = (ends.select(F.lead("part").over(parts).alias("part"), "last.*")
              .union(ends.select(F.lag("part").over(parts).alias("part"), "first.*")).filter("part is not null"))
    work = (ordered.select("part", "key", "conv_id", "sizes", F.lit(True).alias("own"))
            .union(beside.select("part", "key", "conv_id", "sizes", F.lit(False)))
            .repartition("part").sortWithinPartitions("part", "key", "conv_id"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = stage(work.mapInArrow(_nodes, _NODE).groupBy("a", "b", "depth")
                  .agg(F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"),
                       F.min("conv_id").alias("conv_id"), *sums), "trie_nodes")

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    listed = (ordered.mapInArrow(_listed, "a long, b long, depth long, first long, ids string")
              .repartition("a", "b", "depth").sortWithinPartitions("a", "b", "depth", "first")
              .mapInArrow(_hashed, "a long, b long, depth long, ends_sha256 string"))
    return (nodes.join(parents, ["parent_a", "parent_b", "depth"], "left").join(listed, ["a", "b", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


class Minima:
    """A sparse table: minima of all runs of 1, 2, 4, ... numbers."""

    def __init__(self, numbers: np.ndarray):
        self.rows = [numbers]
        while (step := 1 << len(self.rows)) <= len(numbers):
            last = self.rows[-1]
            self.rows.append(np.minimum(last[:len(last) - step // 2], last[step // 2:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from each ``first`` to its ``last``, both included."""
        found = np.empty(len(first), dtype=self.rows[0].dtype)
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] + 1 - (1 << k)])
        return found

    def reach_left(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest l with all numbers at l+1..at not under ``least``."""
        at = at.copy()
        for k in reversed(range(len(self.rows))):
            from_ = at + 1 - (1 << k)
            there = from_ >= 1
            there[there] = self.rows[k][from_[there]] >= least[there]
            at[there] -= 1 << k
        return at

    def reach_right(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The largest r with all numbers at at+1..r not under ``least``."""
        at = at.copy()
        for k in reversed(range(len(self.rows))):
            there = at + 1 < len(self.rows[k])
            there[there] = self.rows[k][at[there] + 1] >= least[there]
            at[there] += 1 << k
        return at


class Sorted:
    """Sorted conversations with running totals of their turns' digests and sizes."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        keys = table.column("key").to_pylist()
        digests = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)
        self.ids = table.column("conv_id").to_numpy()
        self.turns = np.array([len(k) // 16 for k in keys], dtype=np.int64)
        self.first = np.cumsum(self.turns) - self.turns
        self.digests = digests
        place = (np.arange(len(digests)) - np.repeat(self.first, self.turns) + 1).astype(np.uint64) * _STEP
        self.a, self.b = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(digests[:, i] + place))]) for i in (0, 1))

    def name(self, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """128 bits that stand for the first ``depth`` turns of each ``row``."""
        start = self.first[row]
        return tuple((x[start + depth] - x[start]).view(np.int64) for x in (self.a, self.b))

    def common(self) -> np.ndarray:
        """Turns that each conversation shares with the one before it; -1 for the first."""
        both = np.minimum(self.turns[1:], self.turns[:-1])
        row = np.repeat(np.arange(len(both)), both)
        place = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
        differ = (self.digests[self.first[row] + place] != self.digests[self.first[row + 1] + place]).any(axis=1)
        rows, at = np.unique(row[differ], return_index=True)
        both[rows] = place[differ][at]
        return np.concatenate([[-1], both])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each part, which come one after another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and a < b and held[-1].column("part")[0].as_py() != part[a]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _runs(batches):
        yield nodes(Sorted(table), table.column("sizes").combine_chunks().flatten().to_numpy(),
                    table.column("own").to_numpy())


def nodes(convs: Sorted, sizes: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
    """What the ``own`` conversations (all but one at either end) add to every beginning they have."""
    n, turns = len(convs.ids), convs.turns
    common = convs.common()
    minima = Minima(common)
    # A candidate is a conversation with a number of turns, from none to all of them.
    begin = np.cumsum(turns + 1) - turns - 1
    row = np.repeat(np.arange(n), turns + 1)
    depth = np.arange(len(row)) - begin[row]
    left = minima.reach_left(row, depth)
    new = np.flatnonzero((left == row) & own[row] & (depth > 0))
    children = np.bincount(begin[left[new - 1]] + depth[new] - 1, minlength=len(row))

    one = np.flatnonzero(left == row)  # a candidate for each beginning
    at, depth = row[one], depth[one]
    right = minima.reach_right(at, depth)
    mine = np.flatnonzero(own)
    lo, hi = np.maximum(at, mine[0]), np.minimum(right, mine[-1])
    there = lo <= hi
    one, at, depth, lo, hi = (x[there] for x in (one, at, depth, lo, hi))

    running = lambda x: np.concatenate([[0], np.cumsum(x)])
    size = running(sizes.astype(np.int64))
    first = lambda rows, k: size[convs.first[rows] + k] - size[convs.first[rows]]  # of the first k turns
    every, all_sizes = np.arange(n), first(np.arange(n), turns)
    fresh = running(all_sizes - first(every, np.maximum(common, 0)))
    total = running(all_sizes)
    leaf = running(np.append(common[1:], -1) < turns)
    above = np.maximum(depth - 1, 0)
    stored = fresh[hi + 1] - fresh[lo + 1] + all_sizes[lo] - first(lo, np.maximum(common[lo], above))
    written = total[hi + 1] - total[lo] - (hi - lo + 1) * first(lo, above)
    columns = [*convs.name(at, depth), depth, *convs.name(at, above), Minima(convs.ids).between(lo, hi), hi - lo + 1,
               children[one], leaf[hi + 1] - leaf[lo], written - stored]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=[c.split()[0] for c in _NODE.split(", ")])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of equal conversations the node where they end and their ids, joined by commas."""
    for batch in batches:
        convs = Sorted(batch)
        a, b = convs.name(np.arange(len(batch)), convs.turns)
        new = np.ones(len(batch), dtype=bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (convs.turns[1:] != convs.turns[:-1])
        start = np.flatnonzero(new)
        ids = [str(i) for i in convs.ids.tolist()]
        text = [",".join(ids[x:y]) for x, y in zip(start, [*start[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([pa.array(x[start]) for x in (a, b, convs.turns, convs.ids)] + [pa.array(text, pa.string())],
                                         names=["a", "b", "depth", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for all rows of a node, fed row by row."""
    key, digest, found = None, None, []

    def sent() -> pa.RecordBatch:
        a, b, depth, sha = zip(*found) if found else [()] * 4
        found.clear()
        return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (a, b, depth)), pa.array(sha, pa.string())],
                                          names=["a", "b", "depth", "ends_sha256"])

    for batch in batches:
        for *now, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "depth", "ids"))):
            if now == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                found.append((*key, digest.hexdigest()))
            key, digest = now, hashlib.sha256(ids.encode())
        yield sent()
    if key:
        found.append((*key, digest.hexdigest()))
    yield sent()
