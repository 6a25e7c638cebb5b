"""Text probabilities: counts against plain Python, a proper distribution, and what the model gains on unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridiron.llm import context_mixing as cm


def _texts() -> dict[int, str | None]:
    """Invented sentences in which each word mostly decides the next."""
    rng = random.Random(8)
    out = {}
    for i in range(400):
        word, words = rng.randrange(60), []
        for _ in range(rng.randint(5, 60)):
            words.append(f"{'Wörd' if rng.random() < .1 else 'wörd'}{word}")
            word = (word * 7 + 3) % 60 if rng.random() < .8 else rng.randrange(60)
        out[i] = " ".join(words)
    return out | {400: None, 401: "", 402: " \n", 403: "never seen", 404: "wörd1 " * 3000}


@pytest.fixture(scope="module")
def scored(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in _texts().items()] + [(None, "lost", 1, "x")],
                                 "doc_id long, text string, n long, words string").repartition(3)
    return {r.doc_id: r for r in cm.text_scores(docs, F.col("doc_id") % 5 != 3).collect()}


def test_counts_and_base_score_equal_plain_counts(scored):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split()
    tokens = {i: [*lower(t), None] for i, t in _texts().items()}
    counts = Counter(x for i, t in tokens.items() if i % 5 != 3 for x in t)
    below = sum(counts.values()) + len(counts) + 1
    assert set(scored) == set(tokens)
    for i, own in tokens.items():
        r = scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[x] > 0 for x in own), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / below) for x in own), rel=1e-9)


def test_context_helps_on_unseen_texts(scored):
    unseen = [r for i, r in scored.items() if i % 5 == 3 and i < 400]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)  # both are negative
    assert all(r.score < 0 for r in scored.values())
    assert scored[401].bits_per_byte is None and scored[0].bits_per_byte > 0


def test_groups_share_one_whatever_was_read_before():
    rng = np.random.default_rng(1)
    votes = [rng.integers(-60, 60, cm.GROUPS * 2).astype(np.int8) for _ in range(cm.CONTEXTS)]
    leaning = rng.normal(size=cm.GROUPS)
    before = rng.integers(0, cm.GROUPS, 500), rng.integers(0, 2, (cm.CONTEXTS, 500)) * cm.GROUPS
    total = 0.0
    for group in range(cm.GROUPS):
        mixer = cm.Mixer(1, *cm._UNTAUGHT)
        mixer.read(np.zeros(500, dtype=np.int64), *before, votes, leaning)
        total += math.exp(mixer.read(np.zeros(1, dtype=np.int64), np.array([group]), np.zeros((cm.CONTEXTS, 1), dtype=np.int64), votes, leaning)[0])
    assert total == pytest.approx(1, abs=1e-4)


def test_votes_equal_plain_log_odds():
    counts = np.zeros((1, cm.GROUPS), dtype=np.uint32)
    counts[0, -1] = 30  # thirty times the group whose bits are all 1
    found = cm.votes(counts, np.zeros(cm.GROUPS))
    assert found[0, 1] == round(cm.SCALE * math.log((30 + cm.PRIOR / 2) / (cm.PRIOR / 2)))
    assert found[0, 2] == 0  # nothing was seen below a first bit of 0


def test_no_texts_and_no_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert cm.text_scores(empty, F.lit(True)).count() == 0
    row = cm.text_scores(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and math.isfinite(row.score)
