"""Vectorized words and word-sequence fingerprints of Arrow text columns.

Words are maximal runs of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return) in the UTF-8 text. Everything
here works on whole slices of a column at once, so Python never loops over
words. Fingerprints are 64-bit and depend only on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are fingerprinted at once; one longer document is taken alone.
SLICE_BYTES = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finalizer of the splitmix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base ** 0..n-1 modulo 2**64; those that a slice needs are kept, more are made for one long document only."""
    if len(powers := _powers.get(name, ())) < n:
        powers = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        if n <= SLICE_BYTES + 1:
            _powers[name] = powers
    return powers[:n]


def byte_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """What ``span_hashes`` needs of a slice of text."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.take(_BYTE_LOWER if lower else _BYTE, data, out=sums[1:], mode="clip")  # in place, as it is eight times the text
    sums[1:] *= _power("up", _STEP, len(data))
    np.cumsum(sums[1:], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the bytes from ``starts`` to ``ends``, equal for equal bytes anywhere."""
    return mix((sums[ends] - sums[starts]) * _power("down", _STEP_INVERSE, len(sums))[starts])


@dataclass
class Words:
    """The words of consecutive documents: byte spans in ``data``, and at ``first[i]``
    the number of the first word of document i (one more entry than documents)."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One fingerprint per word; ``lower`` treats A-Z as a-z."""
        return span_hashes(byte_sums(self.data, lower), self.starts, self.ends)

    def sequences(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of every run of ``size`` words within a document, in order, and the
        number of the first run of each document (one more entry than documents)."""
        runs = max(len(hashes) - size + 1, 0)
        total = np.zeros(runs, dtype=np.uint64)
        for i in range(size):
            total = total * _STEP + hashes[i:i + runs]
        counts = np.maximum(self.counts() - size + 1, 0)
        first = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(self.first[:-1] - first[:-1], counts) + np.arange(first[-1])
        return mix(total[at]), first


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column without nulls, and where each text begins (one more entry than texts)."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split(texts: pa.Array) -> Words:
    """The words of a text column without nulls."""
    data, offsets = raw_text(texts)
    word = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=word[1:-1])
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | border))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | border))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in consecutive pieces of about SLICE_BYTES of text, nulls as empty text."""
    texts = pc.fill_null(batch.column(column), "")
    batch = batch.set_column(batch.schema.get_field_index(column), column, texts)
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
