"""Fast exact encoding of whole text columns with a ``tokenizers`` file.

Natural text repeats its words, so each distinct piece of text is encoded once
per Python worker and looked up afterwards. A piece is a run of white space and the word
behind it. The tokenizers this is for (byte-level BPE and BPE with word ends)
first split text at the start of every white-space run, so the ids of a text
are the ids of its pieces in order. Texts with white space other than the ASCII
kind are encoded directly.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gridiron.llm.words import _SPACE, Words, raw_text

#: Ids kept for known pieces before those not met again are forgotten.
KNOWN_IDS = 6_000_000
#: New pieces encoded at once, as the tokenizer returns far more than their ids.
_LEARNT = 4096

_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
_MAYBE = np.zeros(256, dtype=bool)
_MAYBE[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers starts[0], starts[0]+1, ... (lengths[0] of them), then those of starts[1], and so on."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, which a Python worker keeps for its next tasks.

    Spark already runs a task on every core, so the tokenizer uses one thread unless the environment says otherwise.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


class Encoder:
    """Encodes text columns and remembers the pieces it has seen."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = self.length = np.zeros(0, dtype=np.int32)
        self.again = np.zeros(0, dtype=bool)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _forget(self) -> None:
        """Keep only the pieces met again since the last time, or none if they alone take over half the room."""
        keep = self.again if self.length[self.again].sum() <= KNOWN_IDS // 2 else np.zeros_like(self.again)
        self.ids = self.ids[spread(self.at[keep], self.length[keep])]
        self.keys, self.length = self.keys[keep], self.length[keep]
        self.at = (np.cumsum(self.length) - self.length).astype(np.int32)
        self.again = np.zeros(len(self.keys), dtype=bool)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces (keys ascending, none known yet)."""
        lengths, ids = [], []
        for a in range(0, len(pieces), _LEARNT):
            new = [x.ids for x in self.tokenizer.encode_batch_fast(pieces[a:a + _LEARNT], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, new), dtype=np.int64, count=len(new)))
            ids.append(np.fromiter((i for x in new for i in x), dtype=np.uint32, count=int(lengths[-1].sum())))
        length, flat = np.concatenate(lengths), np.concatenate(ids)
        place = np.searchsorted(self.keys, keys)
        self.at = np.insert(self.at, place, len(self.ids) + np.cumsum(length) - length)
        self.length = np.insert(self.length, place, length)
        self.again = np.insert(self.again, place, False)
        self.keys = np.insert(self.keys, place, keys)
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin (one more entry than texts)."""
        data, offsets = raw_text(texts)
        space = _SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        if not len(cuts) or cuts[-1] != len(data):
            cuts = np.append(cuts, len(data))
        pieces = Words(data, offsets, cuts[:-1], cuts[1:], np.searchsorted(cuts[:-1], offsets))
        hashes = pieces.hashes()
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        at, lengths = self._find(hashes, mark=True)
        if (missing := np.flatnonzero(lengths < 0)).size:
            keys, one = np.unique(hashes[missing], return_index=True)
            one = missing[one]
            self._learn(keys, [data[a:b].tobytes().decode() for a, b in zip(pieces.starts[one], pieces.ends[one])])
            at[missing], lengths[missing] = self._find(hashes[missing])
        ids = self.ids[spread(at, lengths)]
        first = np.concatenate([[0], np.cumsum(lengths)])[pieces.first]
        return self._direct(texts, data, offsets, ids, first)

    def _find(self, hashes: np.ndarray, mark: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece begin and how many there are, -1 for unknown pieces; ``mark`` notes the known ones as met again."""
        if not len(self.keys):
            return np.zeros(len(hashes), dtype=np.int64), np.full(len(hashes), -1)
        k = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        known = self.keys[k] == hashes
        if mark:
            self.again[k[known]] = True
        return self.at[k].astype(np.int64), np.where(known, self.length[k], -1).astype(np.int64)

    def _direct(self, texts, data, offsets, ids, first):
        """Encode the texts with other white space as a whole."""
        maybe = np.flatnonzero(_MAYBE[data])
        rows = np.unique(np.searchsorted(offsets, maybe, side="right") - 1) if len(maybe) else []
        whole = {i: t for i in rows if _OTHER_SPACE.search(t := texts[int(i)].as_py())}
        if not whole:
            return ids, first
        parts = [ids[a:b] for a, b in zip(first[:-1], first[1:])]
        for i, t in whole.items():
            parts[i] = np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, dtype=np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
