"""Source distances against a plain count in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from gridiron.llm.divergence import shares, source_divergence

# Made-up documents: nulls, empty texts, upper case, other scripts, a language with one source, one without kept terms.
WORDS = ["alpha", "Beta", "gamma", "délta", "ÉTA", "zeta", "x", "naïve", "東京", "rare1", "under_score"]


def _rows() -> list[tuple]:
    rng = random.Random(3)
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "ç", None]),
             " ".join(rng.choice(WORDS[:rng.randint(2, 11)]) for _ in range(rng.randint(0, 40)))) for _ in range(120)]
    rows += [rows[0]] * 3 + [("en", "silent", None), ("en", "silent", ""), ("de", "only", "ein wort"), ("it", "p", "una"), ("it", "q", "due")]
    return rows


def _expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        total = sum((counts[k] for k in counts if k[0] == lang), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}
        p = {s: share(c) for (of, s), c in counts.items() if of == lang}
        every = share(total)
        for s in p:
            away = lambda q: {t: (p[s][t] - q[t]) ** 2 // q[t] for t in kept}
            pairs = sorted(((-sum(away(p[o]).values()), o.encode()) for o in p if o != s))
            far = away(every)
            terms = sorted((-far[t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > every[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("bits", [64, 2])  # with two bits nearly all terms share their digest with another
@pytest.mark.parametrize("top", [200, 3])
def test_report_equals_plain_count(spark, bits, top):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, "y") for r in rows], "lang string, source string, text string, n long, term string").repartition(4)
    got = [tuple(r) for r in source_divergence(docs, top=top, bits=bits).collect()]
    want = _expected(rows, 3, top)
    assert len(got) == len(want) and set(got) == want


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_stay_exact_for_large_counts():
    import numpy as np
    n, below = np.array([0, 7 * 10**14, 10**15]), np.array([3, 9 * 10**14 + 1, 10**15 + 7])
    assert shares(n, below).tolist() == [1 + 10**9 * (int(a) + 1) // int(b) for a, b in zip(n, below)]
