"""Corpus operators on documents, against brute force and exact round trips."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridiron.llm import contamination, packing, quality, repeated_passages, shingle_join, token_files, tokenization, toxicity


def ids(tokenizer: Tokenizer, text: str | None, end: int) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def crc(numbers: list[int]) -> int:
    return zlib.crc32(np.array(numbers, dtype="<u4").tobytes())


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, corpus, size, percent):
    sets = {}
    for i, text in corpus.items():
        words = [re.sub(rb"[A-Z]", lambda m: m[0].lower(), w) for w in (text or "").encode().split()]
        runs = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)]
        sets[i] = set(runs or ([tuple(words)] if words else []))
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = shingle_join.near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_blocks_in_squares_lose_no_link(docs, monkeypatch):
    want = {tuple(r) for r in shingle_join.near_duplicates(docs).collect()}
    monkeypatch.setattr(shingle_join, "SIDE", 300)
    assert {tuple(r) for r in shingle_join.near_duplicates(docs).collect()} == want


def test_copies_that_only_link_through_the_last_document_stay_one_group(spark, monkeypatch):
    # Invented text: each copy replaces another word of the last document, too much to link the copies themselves.
    base = [f"w{k}" for k in range(60)]
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1:]]) for k in range(4, 56)] + [" ".join(base)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    sent, unfinished = [], shingle_join._unfinished
    monkeypatch.setattr(shingle_join, "SIDE", 300)
    monkeypatch.setattr(shingle_join, "_unfinished", lambda *x: sent.append(unfinished(*x)) or sent[-1])
    assert {r.component_id for r in shingle_join.near_duplicates(docs).collect()} == {0}
    assert not sent[0].isEmpty()
    # With that document first, every slice holds it and no pair between slices is left.
    docs = spark.createDataFrame([(-i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in shingle_join.near_duplicates(docs).collect()} == {-52}
    assert sent[1].isEmpty()


@pytest.mark.parametrize("size", [13, 40])
def test_repeated_passages_equal_brute_force(docs, corpus, size):
    first, want = {}, {}
    words = {i: (t or "").encode().split() for i, t in sorted(corpus.items())}
    for i, w in words.items():
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k:k + size]), i)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < i for j in range(size)}
        want[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    got = repeated_passages.remove_repeated_passages(docs, size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert sum(x[1] for x in want.values()) > 500


@pytest.mark.parametrize("size", [13, 40])
def test_common_anchors_change_no_result(docs, monkeypatch, size):
    want = {tuple(r) for r in repeated_passages.remove_repeated_passages(docs, size).collect()}
    monkeypatch.setattr(repeated_passages, "COMMON", 4)
    assert {tuple(r) for r in repeated_passages.remove_repeated_passages(docs, size).collect()} == want


def test_no_shard_gets_a_phrase_of_all_documents(spark, monkeypatch):
    # Invented text: one phrase of 20 words, with other words around it in each document.
    rng = np.random.default_rng(6)
    phrase = " ".join(f"same{k}" for k in range(20))
    other = lambda: " ".join(f"w{x}" for x in rng.integers(0, 10**6, 15))
    docs = spark.createDataFrame([(i, f"{other()} {phrase} {other()}") for i in range(400)], "doc_id long, text string")
    sent, passages = [], repeated_passages.passages
    monkeypatch.setattr(repeated_passages, "COMMON", 50)
    monkeypatch.setattr(repeated_passages, "passages", lambda *x: sent.append(passages(*x)) or sent[0])
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: 20 * (i > 0) for i in range(400)}
    assert all(r["count"] <= 50 for r in sent[0].groupBy("anchor").count().collect())


def test_passages_in_small_portions_are_the_same():
    import pyarrow as pa
    rng = np.random.default_rng(1)
    text = [" ".join(f"w{x}" for x in np.concatenate([[9] * 8, rng.integers(0, 2, 6)])) for _ in range(300)]
    rows = pa.RecordBatch.from_pydict({"anchor": pa.array([1] * 300), "doc_id": pa.array([*range(300)]),
                                       "start": pa.array([0] * 300, pa.int32()), "words": pa.array([t.encode() for t in text])})

    def found(portion):
        repeated_passages.PORTION, old = portion, repeated_passages.PORTION
        try:
            out = repeated_passages._located(iter([rows.slice(k, 20) for k in range(0, 300, 20)]), 13)
            return {(r["doc_id"], r["key"]) for b in out for r in b.to_pylist()}
        finally:
            repeated_passages.PORTION = old

    assert found(500) == found(10**9) and found(500)


def test_token_files_round_trip(docs, corpus, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    own, want, start = Tokenizer.from_file(path), {}, 0
    for i, text in sorted(corpus.items()):
        numbers = ids(own, text, 0)
        want[i] = (start, len(numbers), crc(numbers))
        start += len(numbers)
    got = token_files.read_token_files(token_files.write_token_files(docs, path, end_id=0)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got} == want


def test_full_table_keeps_the_pieces_met_again(tokenizers, monkeypatch):
    monkeypatch.setattr(tokenization, "KNOWN_IDS", 300)
    path = f"{tokenizers}/word_bpe_49k.json"
    own, known, learnt = Tokenizer.from_file(path), tokenization.Encoder(path), Counter()
    learn = known._learn
    monkeypatch.setattr(known, "_learn", lambda keys, pieces: (learnt.update(pieces), learn(keys, pieces)))
    for i in range(40):
        text = f"every text says this, and rare{i}a rare{i}b rare{i}c"
        got, _ = known.encode(pa.array([text]))
        assert got.tolist() == own.encode(text, add_special_tokens=False).ids
        assert len(known.ids) < 300 + 50
    assert learnt[" says"] == 1
    for i in range(40):  # all pieces return each time, and take more than the room there is
        texts = [" ".join(f"w{k}x" for k in range(200)), f"new{i}"]
        got, first = known.encode(pa.array(texts))
        assert [got[a:b].tolist() for a, b in zip(first, first[1:])] == [
            own.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(docs, corpus, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    own = Tokenizer.from_file(path)
    size = 512
    rows = packing.pack(packing.token_pieces(docs, path, 1, size), size).collect()
    total = 0
    for i, text in corpus.items():
        numbers, mine = ids(own, text, 1), sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in mine] == [
            (k, len(numbers[k:k + size]), crc(numbers[k:k + size])) for k in range(0, len(numbers), size)]
        total += len(numbers)
    end = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    halves = sum(r.length * 2 > size for r in rows)  # no two of these fit together
    assert max(end.values()) <= size and len(end) <= max(-(-total // size), halves) * 1.03, (len(end), halves)


def test_contamination_equals_exact_containment(spark, docs, corpus):
    source = corpus[60].split()
    items = {1: " ".join(source[25:50]), 2: "; ".join(source[22:40]) + " and more words here", 3: None, 4: "too short",
             5: " ".join(source[25:50]), 6: "nothing of this occurs in any document at all", 7: f"{source[30]}, {source[31]}!",
             8: source[33], 9: "猫が好き"}
    corpus = corpus | {130: "Said so: 私は猫が好きです。"}
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(130, corpus[130])], "doc_id long, text string"))
    words = lambda t: [w for w in re.split(r"[\W_]+", re.sub(r"([぀-ヿ一-鿿])", r" \1 ", t or "").lower()) if w]
    runs = lambda w, n: {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}
    cut = lambda w: runs(w, 5)
    held, wanted = ({i: cut(words(t)) for i, t in x.items()} for x in (corpus, items))
    want = {(d, i) for i, item in wanted.items() for d, own in held.items() if item and 100 * len(item & own) >= 80 * len(item)}
    want |= {(d, i) for i, t in items.items() if 0 < (n := len(words(t))) < 5 for d, own in corpus.items() if tuple(words(t)) in runs(words(own), n)}
    assert {i for _, i in want} == {1, 5, 7, 8, 9}
    got = contamination.contaminated(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) >= 40


def test_classifiers_on_held_out_made_up_documents(spark):
    # Invented text; "blorp" and "gnarf" stand for insults, and symbols for poor quality.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(1200):
        words = [f"word{x}" for x in rng.integers(0, 200, rng.integers(20, 90))]
        toxic, good = i % 5 == 0, i % 3 > 0
        if toxic:
            for k in rng.integers(0, len(words), 3):
                words[k] = rng.choice(["blorp", "Gnarf!"])
        rows.append((i, " ".join(words) if good else "$$$ ".join(words), int(toxic), int(good)))
    rows += [(2000, None, None, None), (2001, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int")
    known = docs.filter("doc_id % 4 > 0")
    field = toxicity.fit(docs, known.selectExpr("doc_id", "toxic as label"))
    table = quality.statistics(docs)
    model = quality.fit(table, known.selectExpr("doc_id", "good as label"))
    text = {r[0]: r[1] for r in rows}
    bad = {r.doc_id: r for r in toxicity.score(docs, field).collect()}
    fine = {r.doc_id: r.score for r in quality.score(table, model).collect()}
    assert len(bad) == len(fine) == len(rows)
    for i, _, toxic, good in rows[:1200:4]:
        assert (bad[i].score > 0.5) == toxic and (fine[i] > 0.5) == good
        assert {text[i][a:b].lower() for a, b in bad[i].spans} <= {"blorp", "gnarf"} and bool(bad[i].spans) == toxic
    assert 0 <= bad[2000].score <= 0.3 and 0 <= fine[2001] <= 1
    none = known.filter("false").selectExpr("doc_id", "toxic as label")
    assert {r.score for r in quality.score(table, quality.fit(table, none)).collect()} == {0.5}
    assert len({r.score for r in toxicity.score(docs, toxicity.fit(docs, none)).collect()}) == 1


def test_empty_tables(spark, docs, tokenizers):
    none = docs.filter("false")
    path = f"{tokenizers}/word_bpe_49k.json"
    for result in (shingle_join.near_duplicates(none), repeated_passages.remove_repeated_passages(none),
                   packing.pack(packing.token_pieces(none, path, 1)), quality.statistics(none),
                   token_files.read_token_files(token_files.write_token_files(none, path, 0)),
                   contamination.contaminated(none, docs.selectExpr("doc_id as item_id", "text"))):
        assert result.count() == 0
