"""Corpus operators on embeddings and web pages."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest

from gridiron.llm import main_text, vector_join, warc


@pytest.mark.parametrize("home", [8192, 7])
def test_vector_links_equal_all_pairs(spark, monkeypatch, home):
    monkeypatch.setattr(vector_join, "CELL", 40)
    monkeypatch.setattr(vector_join, "HOME", home)
    rng = np.random.default_rng(2)
    rows = [x.tolist() for x in rng.normal(size=(200, 8))]
    rows += [(np.array(rows[k % 5]) + rng.normal(size=8) * 0.15).tolist() for k in range(150)]
    rows += [rows[0]] * 20 + [[2 * x for x in rows[1]], None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None], [float("inf")] * 8, [1e-30] * 8]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    good = [v is not None and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v) for v in rows]
    unit = np.array([np.array(v) / np.abs(v).max() if g else np.zeros(8) for v, g in zip(rows, good)])
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(near, group, len(rows)).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.near_vectors(df, 0.9).collect()}
    assert got == {i: (int(near[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(rows))}
    assert vector_join.near_vectors(df.filter("false")).count() == 0


def test_archives_round_trip(spark):
    shared, long = "<p>shared</p>" * 20, "<p>é</p>" * 50_000
    pages = {5: shared, 2: shared, 9: shared, 3: "short", 4: "short", 6: None, 7: "", 8: long, 1: "\r\n\r\nWARC/1.1\r\n\r\n" * 9}
    df = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i} x\n", h) for i, h in pages.items()],
                               "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.normalize_archives(warc.write_archives(df))).collect()}
    assert got.keys() == pages.keys()
    for i, text in pages.items():
        raw, again = (text or "").encode(), i in (5, 9)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 2) if again else ("response", None))
        assert got[i].html == (None if again else text or "")
    assert warc.read_archives(warc.normalize_archives(warc.write_archives(df.filter("false")))).count() == 0


def test_minimum_cut_equals_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    for _ in range(60):
        n = int(rng.integers(1, 8))
        gains = rng.normal(size=n).round(2).tolist()
        edges = [(a, b, float(rng.random())) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        cost = lambda keep: (sum(abs(g) for g, k in zip(gains, keep) if (g > 0) != bool(k))
                             + sum(w for a, b, w in edges if bool(keep[a]) != bool(keep[b])))
        best = min(cost(keep) for keep in itertools.product((0, 1), repeat=n))
        assert abs(cost(main_text.minimum_cut(gains, edges)) - best) < 1e-6


def test_main_text_of_made_up_pages(spark):
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
      <nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav><div class="sidebar">Read this too.</div>
      <article><h1>A &amp; B</h1><p>First   line<br>goes on.<p>Caf&eacute; &#8212; <b>bold</b> text.
      <div class="ad">Buy now.</div><script>var a = "<p>no</p>";</script><p>Last.</p></article>
      <section id="comments"><p>Nice article, thank you.</p></section><form>Name <input></form><footer>&copy; us</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<nav>Only a menu</nav>"), (6, "u", "<a " * 5000)]
    got = {r.page_id: r for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "A & B\nFirst line goes on.\nCafé — bold text.\nLast." and got[1].n_chars == len(got[1].text)
    assert [got[i].text for i in (2, 3, 4, 5, 6)] == [""] * 5


@pytest.mark.parametrize("wrapper, article", [
    ('<div class="layout has-sidebar">', "article"), ('<div class="layout has-sidebar">', "div"), ('<div class="comments-enabled">', "div"),
    ("<form>", "article"), ("<form>", "div"), ('<div class="sidebar">', "main"), ("<div>", "div")])
def test_wrappers_around_a_whole_page_keep_its_text(spark, wrapper, article):
    # A made-up page whose wrapper looks like boilerplate.
    text = [f"This is sentence {k} of the story, and it goes on for a while, as stories do. Then it ends." for k in range(6)]
    page = (f"<body>{wrapper}<nav><a href=/>Home</a></nav><div class=ad>Buy now.</div><{article}>" + "".join(f"<p>{t}</p>" for t in text)
            + f"</{article}><footer>© us | <a href=/t>Terms</a></footer>")
    got = main_text.main_texts(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).collect()
    assert got[0].text.split("\n") == text


def test_comments_and_related_articles_are_left_out(spark):
    # A made-up blog page: comments and teasers are articles too, and one formula is part of the text.
    text = [f"This is sentence {k} of the story, and it goes on for a while, as stories do. Then it ends." for k in range(4)]
    page = ("<article>" + "".join(f"<p>{t}</p>" for t in text) + "<p>So <math><mi>x</mi></math> is the answer to it all, as they say.</p></article>"
            + '<div id="comments">' + "".join(f'<article class="comment-body"><p>I liked it, {n}, and read it twice. So it goes.</p></article>' for n in "ab")
            + '</div><div class="related">' + "".join(f"<article><p>Another story {n}, which is told elsewhere. Read it.</p></article>" for n in "ab") + "</div>")
    got = main_text.main_texts(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()
    assert got.text.split("\n") == [*text, "So x is the answer to it all, as they say."]


def test_whole_extraction_keeps_the_cheapest_labelling():
    page = "<div><p>One short</p><p>A much longer sentence, which says something. It ends.</p></div><form><p>Your name</p></form>"
    found, weights = main_text.blocks(page), main_text.PRIOR
    gains = [main_text.PLACE[place] + float(np.clip(np.dot(weights, main_text.describe(text, links)), -4, 4)) for text, place, _, links in found]
    edges = [(0, 1, main_text.SIBLING), (1, 2, main_text.NEIGHBOUR)]
    cost = lambda keep: sum(abs(g) for g, k in zip(gains, keep) if (g > 0) != bool(k)) + sum(w for a, b, w in edges if keep[a] != keep[b])
    best = min(itertools.product((0, 1), repeat=3), key=cost)
    assert main_text.extract(page, weights) == "\n".join(f[0] for f, k in zip(found, best) if k)
