"""Stages of the corpus pipeline."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from gridiron.sources.sinks import stage


def test_short_passages_of_earlier_documents_are_cut(spark):
    # Invented text: a passage of 15 words within other words.
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    rows = [(i, f"{words(f'a{i}_', 20)} {words('same', 15)} {words(f'b{i}_', 20)}", 0) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert {i: "same" in r.text for i, r in got.items()} == {0: True, 1: False, 2: False}
    assert got[1].text == f"{words('a1_', 20)} {words('b1_', 20)}" and got[1].n_chars == len(got[1].text)


def test_every_text_has_an_id_of_its_own(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "b", "y"), (2, "c", None), (2, None, None), (None, "d", "z"), (None, "e", "z"), (3, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.with_own_ids(docs)
    assert got.columns == docs.columns
    got = got.collect()
    assert sorted((r.text or "", r.source or "") for r in got) == sorted((t or "", s or "") for _, t, s in rows)
    ids = {(r.text, r.doc_id) for r in got}
    assert len(ids) == 7 == len({i for _, i in ids}) and {("a", 1), ("", 3)} < ids
    assert sum(i == 2 for _, i in ids) == 1 and sum(i < 0 for _, i in ids) == 4


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: prose, shouted junk, copies, a shared passage, a benchmark item, and rows without id or text."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    words = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    prose = lambda n: " ".join(f"{words(12).capitalize()}." for _ in range(n // 12))
    texts = {i: prose(120) for i in range(100)}
    texts |= {i: " ".join(rng.choice(["$$$", "CLICK", "!!!", "77", "WIN", "##", "FREE"]) for _ in range(60)) for i in range(100, 160)}
    item, passage = words(30), words(60)
    texts |= {200: texts[4], 201: texts[5] + " more", 202: f"{prose(60)} {item} {prose(60)}",
              203: f"{prose(60)} {passage} {prose(60)}", 204: f"{prose(60)} {passage} {prose(60)}", 205: None, 206: ""}
    rows = [(i, t, 0, "x") for i, t in texts.items()] + [(None, prose(120), 0, "x"), (7, prose(120), 0, "x"), (8, texts[8], 0, "x")]
    labels = [(i, int(i < 100), 0) for i in range(0, 160, 2)]
    path = tmp_path_factory.mktemp("corpus")
    for name, table, schema in (("documents", rows, "doc_id long, text string, n_chars long, label string"),
                                ("labels", labels, "doc_id long, quality int, toxic int"),
                                ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(table, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_only_what_it_should(spark, folder):
    docs = corpus_pipeline.with_own_ids(spark.read.parquet(f"{folder}/documents.parquet"))
    gone = []
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = stage(step(spark, docs, folder), "test_stage")
        assert kept.columns == docs.columns
        before, after = ({r.doc_id for r in d.select("doc_id").collect()} for d in (docs, kept))
        assert after <= before
        gone.append(before - after)
        docs = kept
    poor, copies, repeated, tested = gone
    assert set(range(100, 160)) <= poor <= {*range(100, 160), 205, 206}
    assert (copies, repeated, tested) == ({200, 201}, set(), {202})
    assert docs.count() == 100 + 2 + 2  # prose, one row without an id, one with another's, and both with the passage


def test_the_whole_pipeline_packs_what_is_left(spark, folder, tokenizers):
    got = corpus_pipeline.run(spark, folder).toPandas()
    assert {*range(100), 203, 204} < set(got["doc_id"]) and not {*range(100, 160), 200, 201, 202} & set(got["doc_id"])
    assert (got["doc_id"] < 0).sum() == 2
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 4096


def test_no_documents(spark, folder, tmp_path, tokenizers):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
