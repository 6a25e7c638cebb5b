"""How probable each text is, by bit predictors over hashed contexts whose votes are mixed as the text goes on.

A token (a word, or the end of a text) is coded in two parts: its group, which is the first ten bits of its
fingerprint, and its share of the group's tokens in the training texts. The ten bits are predicted one by one:

* Each context (the word before, the one before that, both together) is hashed to a row of a table, which
  says how far the bits after it lean from their overall share.
* A mixer adds these votes in the logistic domain, with weights that the bit's place selects. Weights start from
  every sixteenth training text, which the tables leave out, and follow each text while it is read.
* A last stage corrects predictions that have been too high or too low in this text so far.

All a token's prediction rests on comes before it, so the probabilities of all texts add up to one at most.

Rows of the tables grow with the square root of the training tokens. Word counts grow with the corpus and
are never gathered: every portion of texts joins the counts of its own distinct words.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm.tables import file_system, new_folder
from gridiron.llm.tokenization import spread
from gridiron.llm.words import mix, slices, split
from gridiron.sources.sinks import stage

#: Tokens that are kept together, and texts that are mixed side by side, this many tokens at a time.
PORTION, ABREAST, STRIDE = 500_000, 1000, 64
#: Bits of a token's group, and contexts.
BITS, CONTEXTS = 10, 3
GROUPS = 1 << BITS
#: One in so many training texts teaches the weights instead of the tables.
FOLD = 16
#: Entries of a table that are added up at once.
BLOCK = 1 << 20
#: Votes are stored in sixteenths; a context counts as much as this many tokens of the whole corpus on top.
SCALE, PRIOR = 16, 2.0

_END = np.uint64(0x5851F42D4C957F2D)  # the token after the last word
_START = np.uint64(0x14057B7EF767814F)  # what comes before the first
_SALTS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0xABC98388FB8FAC03)]
_ENCODED = "portion long, doc_ids binary, train binary, lengths binary, sizes binary, at binary, words array<long>, n array<long>"
_SCORES = ("doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
           "bits_per_byte double")


def text_scores(docs: DataFrame, train: Column) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) by a model of those for which ``train`` holds.

    Words are runs of anything but ASCII white space with A-Z lower-cased; each text ends with one more token.
    Returns doc_id, n_tokens, n_known (tokens that the training texts have), train_tokens (all of theirs),
    base_score (log10 probability by token frequency, one added to each count and one unknown token),
    score (log10 probability by this model) and bits_per_byte (of the score; null for empty texts). Null text is
    empty; repeated rows are repeated; rows without doc_id are left out; without training texts every
    token is unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train")).filter("doc_id is not null")
    portions = stage(docs.mapInArrow(_encoded, _ENCODED), "encoded_texts")
    counts = stage(portions.select(F.inline(F.arrays_zip("words", "n"))).filter("n > 0")
                   .groupBy("words").agg(F.sum("n").alias("n")), "token_counts")
    group = F.shiftrightunsigned("words", 64 - BITS)
    shares = Shares.of(counts.groupBy(group.alias("group")).agg(F.sum("n").alias("n"), F.count("n").alias("words")).toArrow())

    tables = context_tables(portions, shares)
    weights = _fitted(portions, shares, tables)
    known = (portions.select("portion", F.posexplode("words").alias("place", "words")).join(counts, "words")
             .groupBy("portion").agg(F.collect_list("place").alias("place"), F.collect_list("n").alias("known")))  # row by row, so in step
    return (portions.drop("n").join(known, "portion", "left")
            .mapInArrow(lambda b: _scored(b, shares, tables, weights), _SCORES))


@dataclass
class Shares:
    """Training tokens and distinct tokens by group, and the leaning of every bit over the whole corpus."""

    tokens: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Shares:
        tokens, words = np.zeros(GROUPS, dtype=np.int64), np.zeros(GROUPS, dtype=np.int64)
        tokens[rows.column("group").to_numpy()] = rows.column("n").to_numpy()
        words[rows.column("group").to_numpy()] = rows.column("words").to_numpy()
        return cls(tokens, words)

    @functools.cached_property
    def below(self) -> np.ndarray:
        """What a token's count plus one is a share of: all of its group, with one unknown token."""
        return self.tokens + self.words + 1

    @functools.cached_property
    def leaning(self) -> np.ndarray:
        """For each node of the tree over the groups, the log odds of a 1."""
        ones, both = by_node(self.below[None].astype(float))
        return _odds(ones[0] / np.maximum(both[0], 1))

    @property
    def rows(self) -> int:
        """Rows of a context table: the power of two next above the root of all tokens."""
        return 1 << int(np.ceil(np.log2(max(self.tokens.sum(), 1)) / 2))


def _odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def by_node(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts by group, a row per context, as counts of ones and of all bits at each node.

    Node 1 is the first bit; the bit after it is node 2 or 3, and so on.
    """
    ones, both = np.zeros_like(groups), np.zeros_like(groups)
    for level in reversed(range(BITS)):
        ones[:, 1 << level:2 << level] = groups[:, 1::2]
        groups = groups[:, ::2] + groups[:, 1::2]
        both[:, 1 << level:2 << level] = groups
    return ones, both


# ---------------------------------------------------------------- texts as tokens

def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in portions: their tokens as places in a list of distinct fingerprints, with training counts of these."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        for part in slices(batch):
            words = split(part.column("text"))
            tokens = np.insert(words.hashes(lower=True), words.first[1:], _END)
            held.append((part.column("doc_id").to_numpy(), part.column("train").to_numpy(zero_copy_only=False),
                         words.counts() + 1, np.diff(words.offsets), tokens))
            if sum(len(x[-1]) for x in held) >= PORTION:
                yield _portion(held)
                held = []
    if held:
        yield _portion(held)


def _portion(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    ids, train, lengths, sizes, tokens = (np.concatenate(x) for x in zip(*held))
    words, at, uses = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-uses, kind="stable")  # frequent words get small places, which take less room
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    words, at = words[order], place[at]
    n = np.bincount(at[np.repeat(train, lengths)], minlength=len(words))
    raw = [x.tobytes() for x in (ids.astype(np.int64), train, lengths.astype(np.int64), sizes.astype(np.int64))]
    return pa.RecordBatch.from_arrays(
        [pa.array([uuid.uuid4().int >> 65]), *(pa.array([x], pa.binary()) for x in (*raw, _zipped(at.astype(np.uint32)))),
         pa.array([words.view(np.int64)], pa.list_(pa.int64())), pa.array([n], pa.list_(pa.int64()))],
        names=[c.split()[0] for c in _ENCODED.split(", ")])


class Portion:
    """A row of ``_encoded`` as arrays; ``group`` and ``context`` hold what predicts and is predicted at each token."""

    def __init__(self, batch: pa.RecordBatch, row: int, rows: int):
        read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_py(), dtype=kind)
        self.ids, self.train = read("doc_ids", np.int64), read("train", bool)
        self.lengths, self.sizes = read("lengths", np.int64), read("sizes", np.int64)
        self.at = _unzipped(batch.column("at")[row].as_py(), int(self.lengths.sum()))
        self.words = batch.column("words")[row].values.to_numpy().view(np.uint64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.fold = self.train & (mix(self.ids.view(np.uint64)) % np.uint64(FOLD) == 0)
        tokens = self.words[self.at]
        self.group = (tokens >> np.uint64(64 - BITS)).astype(np.int64)
        before = np.full((2, len(tokens) + 2), _START)
        before[0, 1:-1] = before[1, 2:] = tokens
        one, two = before[0, :-2], before[1, :-2]
        one[self.first] = two[self.first] = _START
        two[self.first[self.lengths > 1] + 1] = _START
        mask = np.uint64(rows - 1)
        self.context = np.stack([(mix(x) & mask).astype(np.int64) * GROUPS
                                 for x in (one + _SALTS[0], two + _SALTS[1], one * _SALTS[2] + two)])


# ---------------------------------------------------------------- tables of contexts

def context_tables(portions: DataFrame, shares: Shares) -> dict[int, str]:
    """Count the groups after each context in the training texts; store the votes and return the file of each context."""
    folder, rows = new_folder(portions.sparkSession, "context_tables"), shares.rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = Portion(batch, row, rows)
                use = np.repeat(part.train & ~part.fold, part.lengths)
                for k in range(CONTEXTS):
                    entry, n = np.unique(part.context[k][use] + part.group[use], return_counts=True)
                    blocks, start = np.unique(entry // BLOCK, return_index=True)
                    for block, a, b in zip(blocks.tolist(), start, [*start[1:], len(entry)]):
                        steps = np.diff(entry[a:b] % BLOCK, prepend=0).astype(np.uint32)  # small numbers compress well
                        yield pa.RecordBatch.from_pylist([{"context": k, "block": block, "steps": _zipped(steps), "entries": int(b - a),
                                                           "n": _zipped(n[a:b].astype(np.uint32))}])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None
        voted = lambda: pa.RecordBatch.from_pylist([{"context": key[0], "block": key[1], "votes": votes(total.reshape(-1, GROUPS), shares.leaning).tobytes()}])
        for batch in batches:
            for *now, steps, entries, n in zip(*(batch.column(c).to_pylist() for c in ("context", "block", "steps", "entries", "n"))):
                if now != key:
                    if key:
                        yield voted()
                    key, total = now, np.zeros(min(BLOCK, rows * GROUPS), dtype=np.uint32)
                total[np.cumsum(_unzipped(steps, entries))] += _unzipped(n, entries)
        if key:
            yield voted()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of a context one after another; those without votes are zeros."""
        out = context = None
        for batch in batches:
            for now, block, data in zip(*(batch.column(c).to_pylist() for c in ("context", "block", "votes"))):
                if now != context:
                    context, done, name = now, 0, f"{folder}/{uuid.uuid4().hex}"
                    if out:
                        out.close()
                    files, path = file_system(name)
                    out = files.open_output_stream(path)
                    yield pa.RecordBatch.from_pylist([{"context": context, "file": name}])
                out.write(bytes(block * BLOCK - done) + data)
                done = block * BLOCK + len(data)
        if out:
            out.close()

    blocks = (portions.mapInArrow(count, "context long, block long, steps binary, entries long, n binary")
              .repartition("context", "block").sortWithinPartitions("context", "block")
              .mapInArrow(add, "context long, block long, votes binary"))
    found = stage(blocks.repartition("context").sortWithinPartitions("context", "block")
                  .mapInArrow(write, "context long, file string"), "context_table_files")
    return {r.context: r.file for r in found.collect()}


def _zipped(numbers: np.ndarray) -> bytes:
    """32-bit numbers compressed, all their first bytes before all second ones and so on."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unzipped(data: bytes, entries: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=entries * 4, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def votes(groups: np.ndarray, leaning: np.ndarray) -> np.ndarray:
    """How far the bits at each node lean from ``leaning``, in log odds times SCALE; 0 where nothing was counted."""
    ones, both = by_node(groups.astype(np.float32))
    share = 1 / (1 + np.exp(-leaning))
    away = _odds((ones + PRIOR * share) / (both + PRIOR)) - _odds(share)
    return np.clip(np.rint(away * SCALE), -127, 127).astype(np.int8)


@functools.lru_cache(maxsize=1)
def _tables(files: tuple[tuple[int, str], ...], entries: int) -> list[np.ndarray]:
    """The votes of each context, which a Python worker keeps for its next tasks.

    Local files are memory-mapped, so all workers of a machine share them.
    """
    found = [np.zeros(entries, dtype=np.int8) for _ in range(CONTEXTS)]
    for context, name in files:
        system, path = file_system(name)
        if system.type_name == "local":
            votes = np.memmap(path, dtype=np.int8, mode="r")
        else:
            with system.open_input_file(path) as source:
                votes = np.frombuffer(source.read(), dtype=np.int8)
        found[context] = votes if len(votes) == entries else np.concatenate([votes, found[context][len(votes):]])
    return found


# ---------------------------------------------------------------- mixing

class Mixer:
    """Weights of the votes by bit, for several texts side by side; each follows its own text."""

    def __init__(self, owners: int, weights: np.ndarray, trust: np.ndarray):
        self.weights = np.tile(weights, (owners, 1, 1))  # owner, bit, context
        self.trust = np.tile(trust, (owners, 1, 1))  # curvature seen so far: the more, the smaller the steps
        self.missed = np.zeros((owners, BITS, 33), dtype=np.float32)
        self.seen = np.full((owners, BITS, 33), 30.0, dtype=np.float32)

    def read(self, owner: np.ndarray, group: np.ndarray, context: np.ndarray, votes: list[np.ndarray], leaning: np.ndarray) -> np.ndarray:
        """Natural log probability of each token's group; then learn from them."""
        level = np.arange(BITS)
        node = (1 << level) + (group[:, None] >> (BITS - level))
        bit = (group[:, None] >> (BITS - 1 - level)) & 1
        vote = np.stack([votes[k][context[k][:, None] + node] for k in range(CONTEXTS)], axis=2).astype(np.float32) / SCALE
        mixed = np.clip(leaning[node] + (vote * self.weights[owner]).sum(axis=2), -12, 12).astype(np.float32)
        p = 1 / (1 + np.exp(-mixed))
        cell = (owner[:, None] * BITS + level) * 33 + np.rint((np.clip(mixed, -8, 8) + 8) * 2).astype(np.int64)
        refined = np.clip(p + self.missed.ravel()[cell] / self.seen.ravel()[cell], 1e-5, 1 - 1e-5)
        final = (p + refined) / 2
        error = bit - p

        slot = (owner[:, None] * BITS + level).ravel()
        size = self.weights.shape[0] * BITS
        for k in range(CONTEXTS):
            x = vote[:, :, k]
            slope = np.bincount(slot, (error * x).ravel(), minlength=size).reshape(-1, BITS)
            self.trust[:, :, k] += np.bincount(slot, (p * (1 - p) * x * x).ravel(), minlength=size).reshape(-1, BITS)
            self.weights[:, :, k] += slope / self.trust[:, :, k]
        self.missed += np.bincount(cell.ravel(), error.ravel(), minlength=self.missed.size).reshape(self.missed.shape)
        self.seen += np.bincount(cell.ravel(), minlength=self.seen.size).reshape(self.seen.shape)
        return np.log(np.where(bit == 1, final, 1 - final)).sum(axis=1)


def _read_texts(part: Portion, docs: np.ndarray, mixer: Mixer, own: bool, votes: list[np.ndarray], leaning: np.ndarray) -> np.ndarray:
    """Log probability of the groups in each of ``docs``, read side by side; with ``own`` each has its own weights."""
    total = np.zeros(len(docs))
    for start in range(0, int(part.lengths[docs].max(initial=0)), STRIDE):
        there = np.flatnonzero(part.lengths[docs] > start)
        n = np.minimum(part.lengths[docs[there]] - start, STRIDE)
        at, owner = spread(part.first[docs[there]] + start, n), np.repeat(there, n)
        found = mixer.read(owner if own else np.zeros_like(owner), part.group[at], part.context[:, at], votes, leaning)
        total += np.bincount(owner, found, minlength=len(docs))
    return total


def _fitted(portions: DataFrame, shares: Shares, tables: dict[int, str]) -> tuple[np.ndarray, np.ndarray]:
    """Starting weights: each task's, learnt from its texts outside the tables, averaged by what they have seen."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(1, *_UNTAUGHT)
        for batch in batches:
            for row in range(len(batch)):
                part = Portion(batch, row, shares.rows)
                _read_texts(part, np.flatnonzero(part.fold), mixer, False, _tables(tuple(tables.items()), shares.rows * GROUPS), shares.leaning)
        place = pa.array(np.arange(BITS * CONTEXTS))
        yield pa.RecordBatch.from_arrays([place, pa.array((mixer.weights * mixer.trust).ravel()), pa.array(mixer.trust.ravel())],
                                         names=["place", "weight", "trust"])

    rows = (portions.mapInArrow(fit, "place long, weight double, trust double").groupBy("place")
            .agg((F.sum("weight") / F.sum("trust")).alias("weight")).orderBy("place").toArrow())
    if not len(rows):
        return _UNTAUGHT
    return rows.column("weight").to_numpy().reshape(BITS, CONTEXTS), np.full((BITS, CONTEXTS), 50.0)


_UNTAUGHT = np.full((BITS, CONTEXTS), 0.3), np.full((BITS, CONTEXTS), 50.0)


def _scored(batches: Iterator[pa.RecordBatch], shares: Shares, tables: dict[int, str],
            weights: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    every = int(shares.tokens.sum())
    below = every + int(shares.words.sum()) + 1
    for batch in batches:
        for row in range(len(batch)):
            part = Portion(batch, row, shares.rows)
            known = np.zeros(len(part.words), dtype=np.int64)
            if batch.column("place")[row].is_valid:
                known[batch.column("place")[row].values.to_numpy()] = batch.column("known")[row].values.to_numpy()
            known = known[part.at]
            doc = np.repeat(np.arange(len(part.ids)), part.lengths)
            by_doc = lambda x: np.bincount(doc, x, minlength=len(part.ids))
            group = np.concatenate([
                _read_texts(part, docs, Mixer(len(docs), *weights), True, _tables(tuple(tables.items()), shares.rows * GROUPS), shares.leaning)
                for docs in np.split(np.arange(len(part.ids)), range(ABREAST, len(part.ids), ABREAST))])
            score = group / np.log(10) + by_doc(np.log10((known + 1) / shares.below[part.group]))
            bits = np.where(part.sizes > 0, -score * np.log2(10) / np.maximum(part.sizes, 1), np.nan)
            columns = [part.ids, part.lengths, by_doc(known > 0).astype(np.int64), np.full(len(part.ids), every),
                       by_doc(np.log10((known + 1) / below)), score]
            yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in columns), pa.array(bits, from_pandas=True)],
                                             names=[c.split()[0] for c in _SCORES.split(", ")])
