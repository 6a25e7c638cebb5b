"""Toxic spans by a linear-chain conditional random field, summed up to document scores.

Labels say only whether a document is toxic. The words to blame are found first: word forms
and word beginnings that occur nearly only in toxic documents, by a likelihood-ratio test
against the share of toxic documents. Each token's class tells how strong its evidence is (0:
none). In toxic documents tokens with evidence are labelled toxic, all others clean, and the
field is trained on these token labels.

Scoring runs over whole texts. Tokens without evidence all have the same potentials, so the
forward and backward passes jump over any run of them with one matrix power. The marginals give the
offending spans and the chance that a document holds any, which is calibrated on the
documents' own labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.tables import texts
from gridiron.llm.words import byte_sums, mix, raw_text, slices, span_hashes, split
from gridiron.sources.sinks import stage

#: Labelled documents learnt from at most, forms in the lexicon, and distinct token chains for training.
DOCUMENTS, FORMS, CHAINS = 40_000, 20_000, 20_000
#: Tokens of a training chain.
CHAIN = 32
#: Bytes of the word beginnings that are looked at.
BEGINNINGS = range(4, 13)
#: Least log-likelihood ratio of each evidence class.
EVIDENCE = (9.0, 18.0, 40.0)

_MARK = np.zeros(256, dtype=bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def forms(texts_: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words, without marks around them: their starts, ends and first word of each document, and for
    every word form and beginning its fingerprint and word."""
    words = split(texts_)
    a, b = words.starts.copy(), words.ends.copy()
    for _ in range(8):
        b -= (b > a) & _MARK[words.data[b - 1]] if len(b) else 0
    for _ in range(4):
        a += (b > a) & _MARK[words.data[np.minimum(a, len(words.data) - 1)]] if len(a) else 0
    sums, number = byte_sums(words.data, lower=True), np.arange(len(a))
    found, word = [mix(span_hashes(sums, a, b) + np.uint64(1))[b > a]], [number[b > a]]
    for size in BEGINNINGS:
        long = np.flatnonzero(b - a >= size)
        found.append(span_hashes(sums, a[long], a[long] + size))
        word.append(long)
    return a, b, words.first, np.concatenate(found), np.concatenate(word)


@dataclass
class Field:
    """The trained field: lexicon (ascending) with evidence classes, potentials, and the calibration."""

    lexicon: np.ndarray
    evidence: np.ndarray
    emission: np.ndarray  # log potential of the toxic state by evidence class
    transition: np.ndarray  # log potentials from state to state, 1 is toxic
    scale: tuple[float, float] = (1.0, 0.0)

    def classes(self, found: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        """The strongest evidence of each of ``n`` words."""
        out = np.zeros(n, dtype=np.uint8)
        if len(self.lexicon):
            at = np.minimum(np.searchsorted(self.lexicon, found), len(self.lexicon) - 1)
            hit = np.flatnonzero(self.lexicon[at] == found)
            np.maximum.at(out, word[hit], self.evidence[at[hit]])
        return out

    def marginals(self, places: np.ndarray, classes: np.ndarray, n: int) -> np.ndarray:
        """Chance of the toxic state at ``places``, the words with evidence in a document of ``n`` words."""
        step = np.exp(self.transition)
        plain = step * np.exp([0.0, self.emission[0]])
        roots, left = np.linalg.eig(plain)
        right, roots = np.linalg.inv(left), roots / np.abs(roots).max()
        jump = lambda row, k: (row @ left * roots**k @ right).real
        back = lambda col, k: (left @ (roots**k * (right @ col))).real
        ahead, rows = np.ones(2), []
        for i, (p, c) in enumerate(zip(places, classes)):
            if i or p:
                row = jump(ahead, p - places[i - 1] - 1) if i else jump(np.exp([0.0, self.emission[0]]), p - 1)
                row = row @ step
            else:
                row = np.ones(2)
            ahead = row * np.exp([0.0, self.emission[c]])
            ahead = ahead / ahead.sum()
            rows.append(ahead)
        behind, out = back(np.ones(2), n - 1 - places[-1]), np.zeros(len(places))
        for i in range(len(places) - 1, -1, -1):
            both = rows[i] * behind
            out[i] = both[1] / both.sum()
            behind = step @ (np.exp([0.0, self.emission[classes[i]]]) * behind)
            behind = back(behind, places[i] - places[i - 1] - 1) if i else behind
            behind = behind / behind.sum()
        return out

    def chance(self, any_toxic: np.ndarray) -> np.ndarray:
        """Calibrated document scores."""
        return 1 / (1 + np.exp(-(self.scale[0] * _odds(any_toxic) + self.scale[1])))


def _odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def fit(docs: DataFrame, labels: DataFrame) -> Field:
    """Train on ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) names.

    Uses all of up to DOCUMENTS labelled documents, beyond that as many in the order of a hash of
    their ids. Without toxic or without clean documents every text gets the same score.
    """
    sample = (labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int").alias("label")).filter("label in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(DOCUMENTS))
    sample = stage(texts(docs).join(F.broadcast(sample), "doc_id"), "labelled_texts")  # at most DOCUMENTS rows
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    empty = Field(np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(len(EVIDENCE) + 1), np.zeros((2, 2)),
                  (0.0, float(np.log(share / (1 - share)))))
    if len(sizes) < 2:
        return empty

    toxic, clean = F.col("toxic"), F.col("clean")
    part = lambda x, of: F.when(x > 0, x * F.log(x / (toxic + clean) / of)).otherwise(0.0)
    ratio = part(toxic, share) + part(clean, 1 - share)
    lexicon = (sample.mapInArrow(_counted, "form long, toxic long, clean long").groupBy("form")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic >= 9 * clean")
               .withColumn("ratio", ratio).filter(F.col("ratio") >= EVIDENCE[0])
               .orderBy(F.desc("ratio"), "form").limit(FORMS).collect())
    if not lexicon:
        return empty
    form = np.array([r["form"] for r in lexicon], dtype=np.int64).view(np.uint64)
    order = np.argsort(form)
    evidence = np.searchsorted(EVIDENCE, [r["ratio"] for r in lexicon], side="right").astype(np.uint8)
    field = Field(form[order], evidence[order], empty.emission, empty.transition)

    chains = (sample.mapInArrow(lambda b: _chains(b, field), "label int, classes binary, n long")
              .groupBy("classes").agg(F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
                                      F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"))
              .orderBy(F.desc(F.col("clean") + F.col("toxic")), F.xxhash64("classes")).limit(CHAINS).collect())
    n = np.array([[r["clean"], r["toxic"]] for r in chains], dtype=float)
    row, label = np.nonzero(n)
    field.emission, field.transition = train(np.array([np.frombuffer(r["classes"], np.uint8) for r in chains])[row], label, n[row, label])
    scored = (score(sample, field).join(sample.select("doc_id", "label"), "doc_id")
              .groupBy("label", F.round("any_toxic", 3).alias("p")).count().collect())  # at most 2,002 rows
    p, y, n = (np.array([r[c] for r in scored], dtype=float) for c in ("p", "label", "count"))
    field.scale = _logistic(_odds(p), y, n)
    return field


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a weak prior, by Newton's method."""
    a, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (n * (y - p)) - 0.1 * w
        w = w + np.clip(np.linalg.solve((a * (n * p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), slope), -2, 2)
    return float(w[0]), float(w[1])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of a slice each form occurs."""
    for batch in batches:
        for part in slices(batch):
            _, _, first, found, word = forms(part.column("text"))
            doc = np.searchsorted(first, word, side="right") - 1
            order = np.lexsort((doc, found))
            found, doc = found[order], doc[order]
            new = np.ones(len(doc), dtype=bool)
            new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
            found, toxic = found[new], part.column("label").to_numpy()[doc[new]]
            form, at = np.unique(found, return_inverse=True)
            both, bad = np.bincount(at, minlength=len(form)), np.bincount(at, toxic, minlength=len(form)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(form.view(np.int64)), pa.array(bad), pa.array(both - bad)],
                                             names=["form", "toxic", "clean"])


def _chains(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    """Evidence classes in chains of CHAIN tokens, counted; a document's last chain is filled up with words without evidence."""
    for batch in batches:
        for part in slices(batch):
            a, _, first, found, word = forms(part.column("text"))
            classes, counts = field.classes(found, word, len(a)), -(np.diff(first) // -CHAIN)
            doc = np.repeat(np.arange(len(counts)), counts)
            start = first[doc] + CHAIN * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts))
            place = start[:, None] + np.arange(CHAIN)
            own = np.append(classes, np.uint8(0))[np.where(place < np.asarray(first)[doc + 1][:, None], place, len(classes))]
            rows = np.concatenate([part.column("label").to_numpy()[doc][:, None].astype(np.uint8), own], axis=1)
            rows, n = np.unique(rows, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0], pa.int32()), pa.array([r.tobytes() for r in rows[:, 1:]], pa.binary()),
                                              pa.array(n, pa.int64())], names=["label", "classes", "n"])


def train(classes: np.ndarray, toxic: np.ndarray, n: np.ndarray, steps: int = 250) -> tuple[np.ndarray, np.ndarray]:
    """Emission and transition potentials that maximise the likelihood of the token labels.

    ``classes`` holds a chain per row, occurring ``n`` times in documents with label ``toxic``.
    """
    k = len(EVIDENCE) + 1
    if not len(n):
        return np.array([-5.0, 1.0, 3.0, 5.0])[:k], np.zeros((2, 2))
    truth, weight = (classes > 0) & (toxic[:, None] == 1), n / n.sum()
    size = classes.shape[1]
    seen = np.bincount(classes.ravel(), (truth * weight[:, None]).ravel(), minlength=k)[:k]
    moves = np.array([[(weight[:, None] * ((truth[:, :-1] == i) & (truth[:, 1:] == j))).sum() for j in (0, 1)] for i in (0, 1)])
    w, speed, size2 = np.zeros(k + 4), np.zeros(k + 4), np.zeros(k + 4)
    for t in range(1, steps + 1):
        emission, move = w[:k], np.exp(w[k:].reshape(2, 2))
        local = np.stack([np.ones(classes.shape), np.exp(emission)[classes]], axis=2)
        ahead, behind = np.empty_like(local), np.empty_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for i in range(1, size):
            x = ahead[:, i - 1] @ move * local[:, i]
            ahead[:, i] = x / x.sum(axis=1, keepdims=True)
        behind[:, -1] = 1
        for i in range(size - 2, -1, -1):
            x = (local[:, i + 1] * behind[:, i + 1]) @ move.T
            behind[:, i] = x / x.sum(axis=1, keepdims=True)
        both = ahead * behind
        p = both[:, :, 1] / both.sum(axis=2)
        pair = ahead[:, :-1, :, None] * move * (local * behind)[:, 1:, None, :]
        pair = pair / pair.sum(axis=(2, 3), keepdims=True)
        slope = np.concatenate([seen - np.bincount(classes.ravel(), (p * weight[:, None]).ravel(), minlength=k)[:k],
                                (moves - np.einsum("n,ntij->ij", weight, pair)).ravel()]) - 1e-5 * w
        speed, size2 = 0.9 * speed + 0.1 * slope, 0.99 * size2 + 0.01 * slope**2  # Adam
        w = w + 0.15 * (speed / (1 - 0.9**t)) / (np.sqrt(size2 / (1 - 0.99**t)) + 1e-9)
    return w[:k], w[k:].reshape(2, 2)


def score(docs: DataFrame, field: Field) -> DataFrame:
    """Per document (doc_id, text): doc_id, score (0 to 1), any_toxic (before calibration) and spans.

    ``spans`` lists [start, end) in code points of words that are more likely toxic than not. Null
    and empty texts are scored as texts without evidence; repeated rows are repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                a, b, first, found, word = forms(part.column("text"))
                classes = field.classes(found, word, len(a))
                hits = np.flatnonzero(classes)
                any_toxic, spans = np.zeros(len(part)), [[] for _ in range(len(part))]
                offsets = raw_text(part.column("text"))[1]
                doc = np.searchsorted(first, hits, side="right") - 1
                begin = np.flatnonzero(np.diff(doc, prepend=-1))
                for x, y in zip(begin, [*begin[1:], len(doc)]):
                    d, own = int(doc[x]), hits[x:y]
                    p = field.marginals(own - first[d], classes[own], int(first[d + 1] - first[d]))
                    any_toxic[d] = 1 - np.prod(1 - p)
                    if len(bad := own[p >= 0.5]):
                        raw = part.column("text")[d].as_py().encode()
                        lead = np.concatenate([[0], np.cumsum(np.frombuffer(raw, np.int8) >= -64)])
                        spans[d] = np.stack([lead[a[bad] - offsets[d]], lead[b[bad] - offsets[d]]], axis=1).tolist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(field.chance(any_toxic)), pa.array(any_toxic),
                     pa.array(spans, pa.list_(pa.list_(pa.int32())))], names=["doc_id", "score", "any_toxic", "spans"])

    return texts(docs).mapInArrow(run, "doc_id long, score double, any_toxic double, spans array<array<int>>")
