"""Packing tokenized documents into training sequences of a fixed length.

Only lengths matter for packing, and there are at most ``size`` different ones, so
the plan is made from the histogram of lengths, whose size never grows with the
corpus:

1. Enumerate patterns: two or three lengths that fill a sequence exactly.
2. Find how often to use each by non-negative least squares against the histogram.
3. Round to whole numbers, as far as the histogram allows.
4. Pack what is left by best fit: the longest piece first, then always the longest
   one that still fits, repeated as long as all its lengths last.

The plan gives every (length, rank among pieces of that length) its sequence and
offset. Ranks come from a distributed ranking, so no task sees a whole length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.tables import texts
from gridiron.llm.tokenization import encoder
from gridiron.llm.words import slices
from gridiron.operators.ranking import rank_within
from gridiron.sources.sinks import stage

SEQUENCE = 4096
#: Second lengths tried for each longest length of a three-piece pattern.
TRIED = 24
_RANK = 1 << 44


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE, ids: bool = False) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id`` and cut documents longer than ``size``.

    Returns per piece: doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers) and, with ``ids``, those
    bytes. Null text is empty: a piece holding only the end id. Repeated rows are repeated.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                flat, first = known.encode(part.column("text"))
                flat = np.insert(flat, first[1:], end_id).astype("<u4")
                first = first + np.arange(len(first))
                counts = -(-np.diff(first) // size)
                doc = np.repeat(np.arange(len(counts)), counts)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                a = first[doc] + number * size
                b = np.minimum(a + size, first[doc + 1])
                raw = [flat[x:y].tobytes() for x, y in zip(a, b)]
                columns = {"doc_id": part.column("doc_id").take(pa.array(doc)), "piece": pa.array(number, pa.int32()),
                           "start": pa.array(number * size), "length": pa.array(b - a),
                           "ids_crc32": pa.array([zlib.crc32(x) for x in raw], pa.int64())}
                if ids:
                    columns["ids"] = pa.array(raw, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * ids
    return texts(docs).mapInArrow(cut, schema)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` (doc_id, piece, length from 1 to ``size``) with sequence_id and offset.

    Every piece is placed once, sequences are gapless from offset 0 and hold at most
    ``size`` ids. Equal lengths are dealt out in order of doc_id and piece. No pieces
    give no rows.
    """
    pieces = stage(pieces, "token_pieces")
    histogram = np.zeros(size + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length, so at most ``size``
        histogram[row["length"]] = row["count"]
    keys, sequences, offsets = plan(histogram)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("length").to_numpy() * _RANK + batch.column("_rank").to_numpy() - 1
            at = np.searchsorted(keys, key, side="right") - 1
            yield (batch.drop_columns(["_rank"]).append_column("sequence_id", pa.array(sequences[at] + key - keys[at]))
                   .append_column("offset", pa.array(offsets[at])))

    ranked = rank_within(pieces, ["length"], [F.col("doc_id"), F.col("piece")], "_rank", "long")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def plan(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where pieces go: for runs of ranks of one length, starting at key length * 2**44 + rank
    (ascending), the sequence of the first and the offset in its sequence of all."""
    left, size = histogram.copy(), len(histogram) - 1
    used: list[tuple[tuple[int, ...], int]] = []
    patterns = exact_patterns(left)
    for k in np.argsort(-(repeats := fit_repeats(patterns, left)), kind="stable"):
        if (n := int(repeats[k] + 0.5)) < 1:
            break
        lengths = tuple(int(x) for x in patterns[k] if x)
        if (n := min(n, *(left[x] // lengths.count(x) for x in lengths))) > 0:
            used.append((lengths, n))
            np.subtract.at(left, list(lengths), n)
    there = [int(x) for x in np.flatnonzero(left)]
    while there:
        lengths, room, top = [], size, len(there)
        taken: dict[int, int] = {}
        while top := bisect_right(there, room, 0, top):
            x = there[top - 1]
            if (n := min(room // x, int(left[x]) - taken.get(x, 0))) > 0:
                lengths += [x] * n
                taken[x], room = n, room - n * x
            top -= 1
        n = min(int(left[x]) // k for x, k in taken.items())
        used.append((tuple(lengths), n))
        for x, k in taken.items():
            left[x] -= k * n
        there = [x for x in there if left[x]]
    return _runs(used, size)


def _runs(used, size):
    ranks, keys, sequences, offsets, sequence = np.zeros(size + 1, dtype=np.int64), [], [], [], 0
    for lengths, n in used:
        offset = 0
        for x in lengths:
            keys.append(x * _RANK + int(ranks[x]))
            sequences.append(sequence)
            offsets.append(offset)
            ranks[x] += n
            offset += x
        sequence += n
    order = np.argsort(np.array(keys, dtype=np.int64))
    return tuple(np.array(x, dtype=np.int64)[order] for x in (keys, sequences, offsets))


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths that occur and add up to a full sequence (0 fills up)."""
    size = len(histogram) - 1
    there = np.flatnonzero(histogram)
    rows = [np.array([[size, 0, 0]])] if histogram[size] else []
    pairs = there[(there * 2 >= size) & (there < size)]
    pairs = pairs[histogram[size - pairs] > 0]
    rows.append(np.stack([pairs, size - pairs, 0 * pairs], axis=1))
    for x in there[there * 3 >= size]:
        second = there[(there <= x) & (there * 2 >= size - x) & (there < size - x)]
        second = second[histogram[size - x - second] > 0]
        if len(second):
            second = second[np.unique(np.linspace(0, len(second) - 1, TRIED).astype(int))]
            rows.append(np.stack([0 * second + x, second, size - x - second], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 3), dtype=np.int64)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeat counts whose pieces come closest to the histogram in least squares.

    Projected gradient steps, each pattern's scaled by how many patterns use its lengths.
    """
    uses = np.bincount(patterns.ravel(), minlength=len(histogram)).astype(float)
    uses[0] = 0
    scale = 1 / np.maximum(uses[patterns].sum(axis=1), 1) if len(patterns) else np.zeros(0)
    target, x = histogram.astype(float), np.zeros(len(patterns))
    for _ in range(steps):
        off = target - np.bincount(patterns.ravel(), np.repeat(x, 3), minlength=len(histogram))
        off[0] = 0
        x = np.maximum(x + scale * off[patterns].sum(axis=1), 0)
    return x
