"""Finding which keys of a document (fingerprints of word sequences) other documents hold too.

Shuffling a row per key would cost several times the text itself. Instead every task
packs the keys of a slice of documents (a megabyte of text) by key range, so that the
shuffle moves a few large binary rows, at most one per key, and the keys of one range meet in one task.
A key that several documents of a slice hold is settled there and then, and travels
once per slice only. So a key that half of all documents hold costs its task one entry
per slice of text, not one per document.

Each task holds the keys of its ranges in memory: total keys over
``spark.sql.shuffle.partitions``, 16 bytes each, a few times over while sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.words import Words, slices, split

#: In a packed row, stands for "some document of another slice" where the document doesn't matter.
_SETTLED = -1
_PACKED = "part int, keys binary, docs binary, known boolean"


def recurring_keys(docs: DataFrame, keys_of: Callable[[Words], tuple[np.ndarray, np.ndarray]],
                   later: bool = False) -> DataFrame:
    """Per document (doc_id, text) the keys that at least one other document holds.

    ``keys_of`` gives the keys (64-bit) of a slice of documents and the document number
    of each; repeats do no harm. Returns a row of doc_id and ``key`` for each of them, so the
    number of rows follows from the texts alone. With ``later``, only the keys that a document
    with a smaller id holds.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                keys, doc = keys_of(split(piece.column("text")))
                ids = piece.column("doc_id").to_numpy()[doc]
                keys, ids, same = _sorted(keys, ids, later=later)
                yield _packed(keys[same], ids[same], parts, True, by_document=later)
                once = ~same
                once[1:] |= same[1:] & (keys[1:] != keys[:-1])
                once[:1] = True
                yield _packed(keys[once], np.where(same, _SETTLED, ids)[once], parts, False)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = [], []
        for batch in batches:
            for k, d, known in zip(*(batch.column(c).to_pylist() for c in ("keys", "docs", "known"))):
                k, d = np.frombuffer(k, dtype=np.uint64), np.frombuffer(d, dtype=np.int64)
                if known:
                    yield _rows(k, d)
                else:
                    keys.append(k)
                    ids.append(d)
        if keys:
            keys, ids, same = _sorted(np.concatenate(keys), np.concatenate(ids), distinct=later, later=later)
            if not later:
                same &= ids != _SETTLED
            yield _rows(keys[same], ids[same])

    return docs.mapInArrow(send, _PACKED).repartition("part").mapInArrow(meet, "doc_id long, key long")


def _sorted(keys: np.ndarray, ids: np.ndarray, distinct: bool = True,
            later: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in order of key, and whether another pair (with ``later``, one before it) has the same key."""
    order = np.lexsort((ids, keys)) if distinct else np.argsort(keys)
    keys, ids = keys[order], ids[order]
    if distinct and len(keys):
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        keys, ids = keys[new], ids[new]
    same = np.zeros(len(keys), dtype=bool)
    if len(keys) > 1:
        pair = keys[1:] == keys[:-1]
        same[1:] |= pair
        if not later:
            same[:-1] |= pair
    return keys, ids, same


def _packed(keys: np.ndarray, ids: np.ndarray, parts: int, known: bool, by_document: bool = False) -> pa.RecordBatch:
    part = ((ids.view(np.uint64) if by_document else keys) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((ids, part))  # neighbouring ids compress well
    keys, ids, part = keys[order], ids[order], part[order]
    there, start = np.unique(part, return_index=True)
    ends = np.append(start, len(part))[1:]
    return pa.RecordBatch.from_pydict({
        "part": pa.array(there, pa.int32()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in zip(start, ends)], pa.binary()),
        "docs": pa.array([ids[a:b].tobytes() for a, b in zip(start, ends)], pa.binary()),
        "known": pa.array(np.full(len(there), known))})


def _rows(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.view(np.int64))], names=["doc_id", "key"])


def gathered(found: DataFrame, name: str = "keys") -> DataFrame:
    """One row per document of what ``recurring_keys`` returns, with a list of its keys."""
    return found.groupBy("doc_id").agg(F.collect_list("key").alias(name))


def listed(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Of a column of lists of keys (null for none): all keys, and the row of each."""
    lengths = pc.fill_null(pc.list_value_length(keys), 0).to_numpy(zero_copy_only=False)
    return keys.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(keys)), lengths)
