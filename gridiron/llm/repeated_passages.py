"""Removing passages that an earlier document already holds, word by word.

A window is ``size`` consecutive words. A word goes when any window that covers it also
starts in a document with a smaller id. Steps:

1. Documents that repeat an earlier one word for word are settled by a fingerprint.
2. Every window names its smallest run of six words (by fingerprint) as its anchor; equal
   windows have equal anchors, and neighbouring windows mostly share one. Anchors that no
   other document holds end here, and with them most of the text.
3. Around recurring anchors the words themselves are sent to the anchor's shard. There,
   windows that recur are confirmed and compiled into an Aho-Corasick automaton (a word is
   a letter), which then reads all passages of the shard and locates every occurrence.
4. An anchor that very many documents hold has different words around it in nearly each of
   them, too many for one shard. Its windows are dealt by the fingerprint of the whole window
   instead: equal ones still meet, and each slice of text sends only its first document.
5. The found windows return to their documents, and the words they cover are dropped.

A shard is a stream sorted by anchor and document, read in portions. Besides a portion it
holds the distinct passages of one anchor, which come from ``COMMON`` documents at most
(more only in a corpus with over ``COMMON_ANCHORS`` common anchors).
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.recurring import gathered, listed, recurring_keys
from gridiron.llm.tables import texts
from gridiron.llm.tokenization import spread
from gridiron.llm.words import Words, mix, slices, split
from gridiron.sources.sinks import stage

#: Words of an anchor.
ANCHOR = 6
#: Bytes of passages that one automaton is made for.
PORTION = 1_000_000
#: Documents from which on an anchor is common, and how many common anchors there can be (the most frequent ones).
COMMON, COMMON_ANCHORS = 500, 1_000_000
_BREAK = 0x10FFFF
_PASSAGE = "anchor long, doc_id long, start int, words binary"


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Per document (doc_id, text): doc_id, text (the kept words joined by one space), n_words, n_removed.

    Words are runs of anything but ASCII white space, compared unchanged. Null text has no
    words; documents shorter than ``size`` words stay whole; repeated rows are repeated;
    rows without doc_id are left out. ``size`` is at least 6.
    """
    docs = texts(docs)
    prints = stage(docs.mapInArrow(_prints, "doc_id long, n long, s1 long, s2 long").filter(F.col("n") >= size),
                   "document_prints")
    first = prints.groupBy("n", "s1", "s2").agg(F.min("doc_id").alias("first"))
    copies = (prints.join(first, ["n", "s1", "s2"]).filter("doc_id > first")
              .select("doc_id", F.lit(True).alias("copy")).distinct())

    anchors = stage(recurring_keys(docs, lambda words: _anchors(words, size)[:2]), "recurring_anchors")
    common = common_anchors(anchors)
    found = (passages(docs, gathered(anchors).join(copies, "doc_id", "left_anti"), common, size)
             .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
             .mapInArrow(lambda b: _located(b, size), "doc_id long, key long")
             .withColumn("print", F.lit(None).cast("long")))
    if len(common):
        later = recurring_keys(docs, lambda words: _common_windows(words, size, common), later=True)
        found = found.union(later.select("doc_id", F.lit(None).cast("long"), "key"))
    found = (stage(found, "repeated_windows").groupBy("doc_id")
             .agg(F.collect_list("key").alias("keys"), F.collect_list("print").alias("prints")))
    return (docs.join(found.join(copies, "doc_id", "full"), "doc_id", "left")
            .mapInArrow(lambda b: _kept(b, size), "doc_id long, text string, n_words long, n_removed long"))


def common_anchors(anchors: DataFrame) -> np.ndarray:
    """The anchors that more than COMMON documents hold, of rows of doc_id and ``key``."""
    counts = anchors.groupBy(F.col("key").alias("anchor")).agg(F.count(F.lit(1)).alias("n"))
    most = counts.filter(F.col("n") > COMMON).orderBy(F.desc("n"), "anchor").limit(COMMON_ANCHORS)
    return most.select("anchor").toArrow().column("anchor").to_numpy().view(np.uint64)


def passages(docs: DataFrame, anchors: DataFrame, common: np.ndarray, size: int) -> DataFrame:
    """The words around each document's recurring anchors, without the common ones."""
    return docs.join(anchors, "doc_id").mapInArrow(lambda b: _passages(b, size, common), _PASSAGE)


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words and two fingerprints of each document's word sequence."""
    for batch in batches:
        for part in slices(batch):
            words = split(part.column("text"))
            place = np.arange(len(words.starts)) - np.repeat(words.first[:-1], words.counts())
            sums = []
            for salt in (1, 2):
                total = mix(words.hashes() + mix(place * 2 + salt))
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(total)])
                sums.append((total[words.first[1:]] - total[words.first[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n": words.counts(),
                                              "s1": sums[0], "s2": sums[1]})


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per run of windows with one anchor: the anchor, its document, and the first and last window in it."""
    least, first = words.sequences(words.hashes(), ANCHOR)
    width, reach = size - ANCHOR + 1, 1
    while reach < width:  # minima of ``reach`` neighbours, from those of fewer
        step = min(reach, width - reach)
        least = np.minimum(least[:len(least) - step], least[step:])
        reach += step
    counts = np.maximum(words.counts() - size + 1, 0)
    doc = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    least = least[first[doc] + window]
    new = np.ones(len(doc) + 1, dtype=bool)
    new[1:-1] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    edge = np.flatnonzero(new)
    a, b = edge[:-1], edge[1:] - 1
    return least[a], doc[a], window[a], window[b]


def _common_windows(words: Words, size: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the windows with a common anchor, and the document of each."""
    anchor, doc, a, b = _anchors(words, size)
    there = np.isin(anchor, common)
    doc, a, n = doc[there], a[there], (b - a + 1)[there]
    window, first = words.sequences(words.hashes(), size)
    return window[spread(first[doc] + a, n)], np.repeat(doc, n)


def _passages(batches: Iterator[pa.RecordBatch], size: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The words that the windows of each recurring anchor cover, except common anchors."""
    for batch in batches:
        for part in slices(batch):
            words = split(part.column("text"))
            anchor, doc, a, b = _anchors(words, size)
            keys, row = listed(part.column("keys"))
            there = np.isin(mix(anchor + mix(doc)), mix(keys + mix(row))) & ~np.isin(anchor, common)
            anchor, doc, a, b = anchor[there], doc[there], a[there], b[there]
            raw = words.data.tobytes()
            start = words.starts[words.first[doc] + a].tolist()
            end = words.ends[words.first[doc] + b + size - 1].tolist()
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor.view(np.int64), "doc_id": part.column("doc_id").take(pa.array(doc)),
                "start": pa.array(a, pa.int32()), "words": pa.array([raw[x:y] for x, y in zip(start, end)], pa.binary())})


def _located(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Portions of whole anchors; one that is too long goes on with its distinct passages so far."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) < PORTION:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        anchor = table.column("anchor").to_numpy()
        if cut := int(np.argmax(anchor == anchor[-1])):  # where the last anchor begins
            yield _occurrences(table.slice(0, cut), size)
            held = table.slice(cut).to_batches()
        else:
            yield _occurrences(table, size)
            first = table.append_column("row", pa.array(np.arange(len(table)))).group_by("words").aggregate([("row", "min")])
            seen = table.take(pa.array(np.sort(first.column("row_min").to_numpy())))
            held = seen.set_column(2, "start", pa.array(np.full(len(seen), -1), pa.int32())).combine_chunks().to_batches()
    if held:
        yield _occurrences(pa.Table.from_batches(held).combine_chunks(), size)


def _occurrences(table: pa.Table, size: int) -> pa.RecordBatch:
    """Windows that also start in an earlier document: its id and the place of their first word.

    A passage with a negative start is there to be compared with only.
    """
    words = split(table.column("words").combine_chunks().cast(pa.string()))
    hashes, ids, start = words.hashes(), table.column("doc_id").to_numpy(), table.column("start").to_numpy()
    window, first = words.sequences(hashes, size)
    passage = np.repeat(np.arange(len(ids)), np.diff(first))
    order = np.lexsort((ids[passage], window))
    same = window[order][1:] == window[order][:-1]
    new = np.flatnonzero(np.concatenate([[True], ~same]))
    last = np.append(new[1:], len(order)) - 1
    recurs = ids[passage[order[new]]] < ids[passage[order[last]]]
    one = order[new[recurs]]  # the earliest occurrence of each window that recurs in another document

    letter = np.unique(hashes, return_inverse=True)[1] + 1
    letter += 0x800 * (letter >= 0xD800)  # code points that strings can't hold
    text = np.insert(letter, words.first[1:], _BREAK).astype("<u4").tobytes().decode("utf-32-le")
    begin = words.first[:-1] + np.arange(len(ids))
    at = begin[passage[one]] + one - first[passage[one]]
    automaton = ahocorasick.Automaton()
    for x, doc in zip(at.tolist(), ids[passage[one]].tolist()):
        automaton.add_word(text[x:x + size], doc)
    if not len(automaton):
        return pa.RecordBatch.from_pydict({"doc_id": pa.array([], pa.int64()), "key": pa.array([], pa.int64())})
    automaton.make_automaton()
    end, earliest = np.array(list(automaton.iter(text)), dtype=np.int64).T
    row = np.searchsorted(begin, end, side="right") - 1
    later = (earliest < ids[row]) & (start[row] >= 0)
    row, end = row[later], end[later]
    position = start[row] + end - size + 1 - begin[row]
    return pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(position)], names=["doc_id", "key"])


def _kept(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split(part.column("text"))
            window, row = listed(part.column("keys"))
            counts = words.counts()
            gone = np.zeros(len(words.starts), dtype=bool)
            at = words.first[row] + window.astype(np.int64)
            prints, row = listed(part.column("prints"))
            if len(prints):
                own, first = words.sequences(words.hashes(), size)
                doc = np.repeat(np.arange(len(counts)), np.diff(first))
                there = np.flatnonzero(np.isin(mix(own + mix(doc)), mix(prints + mix(row))))
                at = np.concatenate([at, words.first[doc[there]] + there - first[doc[there]]])
            gone[spread(at, np.full(len(at), size))] = True
            gone |= np.repeat(pc.fill_null(part.column("copy"), False).to_numpy(zero_copy_only=False), counts)
            removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
            raw, kept = words.data.tobytes(), []
            for i, lost in enumerate(np.diff(removed).tolist()):
                if lost:
                    own = slice(words.first[i], words.first[i + 1])
                    stay = ~gone[own]
                    kept.append(b" ".join([raw[a:b] for a, b in zip(words.starts[own][stay], words.ends[own][stay])]))
                else:
                    kept.append(b" ".join(raw[words.offsets[i]:words.offsets[i + 1]].split()))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                                              "n_words": counts, "n_removed": np.diff(removed)})
