"""Document quality by regularised quadratic discriminant analysis.

Each document is described by a few statistics of its whole text. Each class (good, poor) gets
a normal distribution of these statistics, with its covariance shrunk towards a multiple of
the identity. A document's score is the probability of the good class, from the difference of
the two log densities; their Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.tables import texts
from gridiron.llm.words import Words, slices, split
from gridiron.sources.sinks import stage

#: Names of the statistics, in the order of their columns.
STATISTICS = ["words", "word_length", "long_words", "distinct", "neighbours_equal", "upper", "digits", "symbols",
              "full_stops", "commas", "lines", "other_letters", "one_letter"]


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    for a, b in ranges:
        table[a:b + 1] = 1
    return table


_UPPER, _LOWER, _DIGIT, _OTHER = _bytes((65, 90)), _bytes((97, 122)), _bytes((48, 57)), _bytes((192, 255))
_STOP, _COMMA, _LINE = _bytes((46, 46)), _bytes((44, 44)), _bytes((10, 10))
_SYMBOL = _bytes((33, 43), (45, 45), (47, 47), (58, 64), (91, 96), (123, 126))


def describe(words: Words) -> np.ndarray:
    """A row of STATISTICS for each document; all are finite, also for empty texts."""
    n, ends = words.counts(), words.offsets
    doc = np.repeat(np.arange(len(n)), n)
    size = words.ends - words.starts
    share = lambda table: (lambda s: s[ends[1:]] - s[ends[:-1]])(np.concatenate([[0], np.cumsum(table[words.data])]))
    by_doc = lambda x: np.bincount(doc, x, minlength=len(n))
    hashes = words.hashes(lower=True)
    equal = np.zeros(len(doc), dtype=bool)
    equal[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    order = np.lexsort((hashes, doc))
    again = np.zeros(len(doc), dtype=bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (doc[1:] == doc[:-1])
    some, letters = n + 1, share(_UPPER) + share(_LOWER) + share(_OTHER) + 1
    distinct = np.log((n - by_doc(again) + 1) / np.sqrt(some))  # distinct words grow about as the root of all
    rate = lambda x, of: np.sqrt(x / of)
    return np.stack([np.log(some), by_doc(size) / some, rate(by_doc(size > 15), some), distinct,
                     rate(by_doc(equal), some), rate(share(_UPPER), letters), rate(share(_DIGIT), ends[1:] - ends[:-1] + 1),
                     rate(share(_SYMBOL), some), rate(share(_STOP), some), rate(share(_COMMA), some),
                     rate(share(_LINE), some), rate(share(_OTHER), letters), rate(by_doc(size == 1), some)], axis=1)


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of every whole text, stored once for fitting and scoring."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                table = describe(split(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(x) for x in table.T)],
                                                 names=["doc_id", *STATISTICS])

    return stage(texts(docs).mapInArrow(run, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)])),
                 "document_statistics")


@dataclass
class Discriminant:
    """The fitted classes 0 and 1: log prior, mean and inverse Cholesky factor of the covariance."""

    classes: list[tuple[float, np.ndarray, np.ndarray]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        density = []
        for prior, mean, inverse in self.classes:
            if not np.isfinite(prior):
                density.append(np.full(len(x), prior))
                continue
            away = (x - mean) @ inverse.T
            density.append(prior + np.log(np.diag(inverse)).sum() - 0.5 * (away * away).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(table: DataFrame, labels: DataFrame, shrinkage: float = 0.05) -> Discriminant:
    """Fit both classes to the rows of ``table`` (from ``statistics``) that ``labels`` (doc_id, label 0 or 1) names.

    Uses all of them, through sums that Spark makes; null labels are left out. Without rows
    of a class every score is that of the other; without any labels all scores are 0.5.
    """
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    sums = [F.sum(s) for s in STATISTICS] + [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]
    rows = (table.join(labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int").alias("_label"))
                       .filter("_label in (0, 1)"), "doc_id")
            .groupBy("_label").agg(F.count(F.lit(1)), *sums).collect())  # two rows
    found = {r[0]: np.array(r[1:], dtype=float) for r in rows}
    if not found:
        return Discriminant([(0.0, np.zeros(k), np.eye(k))] * 2)
    total = sum(x[0] for x in found.values())
    moments = {}
    for label, x in found.items():
        mean, square = x[1:k + 1] / x[0], np.zeros((k, k))
        for (i, j), value in zip(pairs, x[k + 1:]):
            square[i, j] = square[j, i] = value / x[0]
        moments[label] = x[0] / total, mean, square - np.outer(mean, mean)
    spread = np.sqrt(sum(p * np.diag(c) for p, _, c in moments.values()).clip(1e-6))
    classes = []
    for label in (0, 1):
        if label not in moments:
            classes.append((-np.inf, np.zeros(k), np.eye(k)))
            continue
        prior, mean, cov = moments[label]
        cov = cov / np.outer(spread, spread)  # of standardised statistics
        cov = (1 - shrinkage) * cov + shrinkage * max(np.trace(cov) / k, 1e-3) * np.eye(k)
        classes.append((float(np.log(prior)), mean, np.linalg.inv(np.linalg.cholesky(cov)) / spread))
    return Discriminant(classes)


def score(table: DataFrame, model: Discriminant) -> DataFrame:
    """doc_id and score, the probability of label 1, for every row of ``statistics``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(s).to_numpy() for s in STATISTICS], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(x))], names=["doc_id", "score"])

    return table.mapInArrow(run, "doc_id long, score double")
