"""The main text of web pages by minimum-cut labelling.

A page becomes a list of text blocks. A classifier gives every block a cost for being called
content and one for being called boilerplate; these are its capacities to the two
terminals of a graph. Blocks that follow each other, and blocks close together in the document tree, are
joined by smoothness edges: it costs to label them differently. The minimum cut, found by
maximum flow, is the cheapest labelling of the whole page.

The classifier adds up two kinds of evidence: what the markup says about the place (article,
navigation, class names), and a logistic regression on the text itself, trained on blocks of the
given pages that lie in an article or in boilerplate. Neither decides alone: markup is often wrong about a
whole page (a form or a sidebar layout around everything), so clear text and its neighbours outweigh it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages and blocks that the classifier is trained on at most.
TRAINING_PAGES, TRAINING_BLOCKS = 2_000, 40_000
#: Places of a block. An article or main element below a WRAPPER or FORM is content again, below BOILERPLATE it isn't.
ARTICLE, ELSEWHERE, FORM, WRAPPER, BOILERPLATE = 1, 0, -1, -2, -3
#: Log odds that the place gives.
PLACE = {ARTICLE: 3.5, ELSEWHERE: 0.0, FORM: -1.5, WRAPPER: -4.5, BOILERPLATE: -4.5}
#: Weights of ``describe`` that training starts from and stays near to: long sentences without links are content.
PRIOR = np.array([-3.0, 0.7, -4.0, 1.5, 0.0, 0.3, -2.0])
#: Costs of labelling apart: neighbours, and neighbours or siblings with the same parent.
NEIGHBOUR, SIBLING = 0.5, 0.7

_BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select "
                   "summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset("script style noscript template textarea title iframe svg object canvas audio video head".split())
_NOT_CONTENT = frozenset("nav footer aside menu dialog button select option".split())
_NOT_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent "
    "contentinfo cookie cookies cookie-banner cookie-consent cookie-notice footer main-menu main-nav "
    "main-navigation masthead menu modal nav nav-menu navbar navigation newsletter notice page-footer pagination popup promo "
    "promotion related related-articles related-posts share share-buttons sidebar site-footer site-header site-nav "
    "site-navigation social social-links sponsor sponsored subscribe toolbar widget widget-area".split())
_COMMENTS = frozenset("comment comments comment-body comment-content comment-list comments-area comments-section disqus disqus_thread".split())
_TAG = re.compile(r"<!--(?:.*?-->|.*\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?/][^<>]*(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_UNCLOSED = re.compile(r"<[a-zA-Z][^<>]*")
_ENDS = {name: re.compile(rf"</{name}\b", re.IGNORECASE) for name in _SILENT - {"head"}}


def blocks(page: str) -> list[tuple[str, int, int, float]]:
    """Text blocks in page order: text with single spaces, place (a key of PLACE), number
    of the parent element, and the share of its characters that are links."""
    found, stack, text, linked, elements = [], [("", 0, 0, 0)], [], 0, 0
    open_tags, articles = Counter(), Counter()  # articles by the wrapper that they are in
    at, size = 0, len(page)

    def close():
        nonlocal text, linked
        if text and (line := " ".join("".join(text).split())):
            parent = next((e for e in reversed(stack) if e[0] in _BLOCK and e[0] not in ("p", "li")), stack[0])
            found.append((line, stack[-1][1], parent[2], min(linked / len(line), 1.0), stack[-1][3]))
        text, linked = [], 0

    def add(raw: str):
        nonlocal linked
        piece = html.unescape(raw) if "&" in raw else raw
        text.append(piece)
        if any(e[0] == "a" for e in stack[-6:]):
            linked += len(piece)

    def end_from(i: int):
        open_tags.subtract(e[0] for e in stack[i:])
        del stack[i:]

    while at < size:
        tag = _TAG.search(page, at)
        if not tag:
            add(page[at:])
            break
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        if not (name := tag[2]):
            continue
        name = name.lower()
        if name in _ENDS and not tag[1]:
            end = _ENDS[name].search(page, at)
            at = end.start() if end else size
            continue
        if name in _BLOCK:
            close()
        elif name == "br":
            text.append(" ")
        if tag[1]:
            if open_tags[name] > 0:
                end_from(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
        elif name not in _VOID:
            if name in _BLOCK and (name != "li" or stack[-1][0] == "li"):
                for i in range(len(stack) - 1, max(len(stack) - 8, 0), -1):
                    if stack[i][0] == ("li" if name == "li" else "p"):  # these end where the next block begins
                        end_from(i)
                        break
                    if stack[i][0] in _BLOCK:
                        break
            elements += 1
            outer, place = stack[-1], _place(name, tag[3], stack[-1][1])
            wrapper = outer[3]
            if place == WRAPPER and outer[1] != WRAPPER:
                wrapper = elements
            elif name == "article" and outer[1] == WRAPPER:
                articles[wrapper] += 1
            open_tags[name] += 1
            stack.append((name, place, elements, wrapper))
    close()
    # Several articles in one wrapper are a list, such as comments or related posts, and not the page's own.
    return [(line, WRAPPER if place > WRAPPER and articles[wrapper] > 1 else place, parent, links)
            for line, place, parent, links, wrapper in found]


def _place(name: str, attributes: str, outer: int) -> int:
    if outer == BOILERPLATE or name in _NOT_CONTENT or (name == "header" and outer != ARTICLE):
        return BOILERPLATE
    if name in ("body", "html", "main"):
        return ARTICLE if name == "main" else outer
    named = {n for x in _NAMES.findall(attributes) for n in "".join(x).lower().split()} if attributes else set()
    if named & _COMMENTS:
        return BOILERPLATE
    if named & _NOT_CONTENT_NAMES:
        return BOILERPLATE if outer == ARTICLE or name == "article" else WRAPPER
    if name == "article":
        return ARTICLE
    return min(outer, FORM) if name == "form" else outer


def describe(text: str, links: float) -> list[float]:
    """What the text classifier sees of a block; tags that never close don't count as length."""
    n = len(text)
    return [1.0, np.log1p(len(_UNCLOSED.sub("", text)) if "<" in text else n), links, float(text[-1] in ".!?:;\"'”»"), text.count(" ") / n, text.count(",") / n * 10,
            float("©" in text or "|" in text or "·" in text)]


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in the minimum cut.

    A positive gain is a node's capacity from the source, a negative one its capacity to the sink;
    edges (a, b, capacity) go both ways. Maximum flow by shortest augmenting paths in layers.
    """
    n = len(gains)
    source, sink = n, n + 1
    heads, room, out = [], [], [[] for _ in range(n + 2)]

    def edge(a, b, there, back):
        out[a].append(len(heads))
        out[b].append(len(heads) + 1)
        heads.extend((b, a))
        room.extend((there, back))

    for i, gain in enumerate(gains):
        edge(*((source, i) if gain > 0 else (i, sink)), abs(gain), 0.0)
    for a, b, capacity in edges:
        edge(a, b, capacity, capacity)
    while True:
        layer = [-1] * (n + 2)
        layer[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and layer[heads[e]] < 0:
                    layer[heads[e]] = layer[a] + 1
                    queue.append(heads[e])
        if layer[sink] < 0:
            return [x >= 0 for x in layer[:n]]
        used, path = [0] * (n + 2), []
        while True:
            a = heads[path[-1]] if path else source
            if a == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                path = path[:next(i for i, e in enumerate(path) if room[e] <= 1e-9)]
                continue
            while used[a] < len(out[a]):
                e = out[a][used[a]]
                if room[e] > 1e-9 and layer[heads[e]] == layer[a] + 1:
                    path.append(e)
                    break
                used[a] += 1
            else:
                if not path:
                    break
                path.pop()
                used[heads[path[-1]] if path else source] += 1


def extract(page: str, weights: np.ndarray) -> str:
    """The content blocks of a page, one to a line."""
    found = blocks(page)
    if not found:
        return ""
    gains = [PLACE[place] + float(np.clip(np.dot(weights, describe(text, links)), -4, 4)) for text, place, _, links in found]
    edges, last = [], {}
    for i, (_, _, parent, _) in enumerate(found):
        before = last.get(parent)
        if i:
            edges.append((i - 1, i, SIBLING if before == i - 1 else NEIGHBOUR))
        if before is not None and before != i - 1:
            edges.append((before, i, SIBLING))
        last[parent] = i
    return "\n".join(block[0] for block, keep in zip(found, minimum_cut(gains, edges)) if keep)


def train(pages: DataFrame) -> np.ndarray:
    """Weights of the text classifier, from blocks inside articles and inside boilerplate of up to TRAINING_PAGES pages.

    PRIOR if there are no blocks of either kind.
    """
    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(place == ARTICLE, describe(text, links)) for page in batch.column("html").to_pylist()
                    for text, place, _, links in blocks(page) if place not in (ELSEWHERE, FORM)]
            yield pa.RecordBatch.from_arrays([pa.array([float(y) for y, _ in rows], pa.float64()),
                                              pa.array([x for _, x in rows], pa.list_(pa.float64()))], names=["y", "x"])

    sample = pages.select("page_id", "html").orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    rows = sample.mapInArrow(describe_all, "y double, x array<double>").limit(TRAINING_BLOCKS).collect()
    y, w = np.array([r["y"] for r in rows]), PRIOR
    if not 0 < y.sum() < len(y):
        return w
    x, weight = np.array([r["x"] for r in rows]), np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(30):  # Newton's method, with a penalty on the distance from PRIOR
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - (w - PRIOR)
        w = w + np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope), -1, 1)
    return w


def main_texts(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): page_id, url, text and n_chars (code points).

    Blocks are joined by line feeds, with single spaces inside. A page without content, null or
    empty html gives empty text; broken markup is read as far as it goes; repeated rows are repeated.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    weights = train(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 200):
                part = batch.slice(a, 200)
                out = [extract(page, weights) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(out, pa.string()),
                                                  pa.array([len(t) for t in out], pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")
