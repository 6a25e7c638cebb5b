"""How far the word use of each source lies from the other sources of its language.

Terms are counted per language and source. What travels through the shuffles are 64-bit digests of
the terms with their counts; the texts are looked up at the end, for the terms that the report lists.

1. A dictionary holds, for each digest, the smallest and the largest text that has it. Where they
   differ, several terms share the digest, and these are told apart by their text from then on.
2. Every slice of documents sends one row per source and term. Terms in too few documents of a
   language go; each other one becomes one row with its counts in all sources.
3. Shares are integers, in billionths with one occurrence added to each count, so every sum is exact.

The sources of a language are known to every task. The report has a row for each ordered pair of
them, so their number is at most about the square root of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.llm.words import byte_sums, raw_text, slices, span_hashes
from gridiron.sources.sinks import stage

#: Shares are counted in parts of this.
WHOLE = 1_000_000_000
#: Sources whose distances to all others are summed at once, and numbers held by one such sum or table.
BLOCK, HELD = 256, 4_000_000

_LETTER = np.zeros(256, dtype=bool)  # A-Z, a-z and every byte of other characters
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, bits: int = 64) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``docs`` has text, lang and source; nulls count as empty strings, and every row is a document.
    A term is a run of letters (any character beyond ASCII counts as one), with A-Z lower-cased.
    Each language keeps its terms that occur in ``least_docs`` of its documents or more. With n of N
    occurrences of V kept terms, a term's share is 1 + floor(10^9 (n + 1) / (N + V)); shares p and q
    differ by floor((p - q)^2 / q).

    Returns lang, source, part, item, value, rank. Part ``pair`` lists every other source of the
    language with the sum of the differences over all kept terms (0 without any). Part ``term`` lists the
    ``top`` terms that the source uses more than its language does, by their difference. Ranks start at 1
    with the largest value; equal values go by the item's bytes. No documents give no rows. Digests have
    ``bits`` bits; fewer change only how many terms must be told apart by text.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    names = docs.select("lang", "source").distinct().orderBy("lang", "source").toArrow()
    if not len(names):
        return spark.createDataFrame([], "lang string, source string, part string, item string, value long, rank int")
    lang = names.column("lang").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)

    terms = stage(docs.select("text").mapInArrow(lambda b: _dictionary(b, bits), "digest long, term string")
                  .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term_digests")
    shared = terms.filter("term < last").select("digest").toArrow().column("digest").to_numpy()  # next to none with 64 bits
    key = ["lang_no", "digest", "split"]
    counts = (docs.mapInArrow(lambda b: _counts(b, names, lang, shared, bits),
                              "source_no long, lang_no long, digest long, split string, n long, docs long")
              .groupBy("source_no", *key).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .groupBy(*key).agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                                 F.collect_list(F.struct("source_no", "n")).alias("counts"))
              .filter(F.col("docs") >= least_docs).drop("docs"))
    counts = stage(counts, "source_terms")

    each = counts.select(*key, "total", F.inline("counts"))
    sums = each.groupBy("source_no").agg(F.sum("n").alias("n")).toArrow()
    kept = counts.groupBy("lang_no").agg(F.count(F.lit(1)).alias("terms")).toArrow()
    terms_of = np.zeros(lang.max() + 1, dtype=np.int64)
    terms_of[kept.column("lang_no").to_numpy()] = kept.column("terms").to_numpy()
    own = np.zeros(len(lang), dtype=np.int64)
    own[sums.column("source_no").to_numpy()] = sums.column("n").to_numpy()
    below = own + terms_of[lang]
    below_lang = (_summed(own, lang, len(terms_of)) + terms_of)[lang]
    sources = spark.createDataFrame(names.append_column("source_no", pa.array(np.arange(len(lang))))
                                    .append_column("lang_no", pa.array(lang)).append_column("below", pa.array(below))
                                    .append_column("below_lang", pa.array(below_lang)))
    return _pair_part(counts, sources, lang, below).union(_term_part(each, terms, sources, top))


def _summed(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    total = np.zeros(groups, dtype=np.int64)
    np.add.at(total, group, values)
    return total


def _term_part(each: DataFrame, terms: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    """The terms most typical of each source; only those in reach of the list get their text."""
    share = lambda n, below: 1 + F.expr(f"(cast({n} as decimal(20,0)) + 1) * {WHOLE} div {below}")
    found = (each.join(sources, ["source_no", "lang_no"])
             .select("lang", "source", "digest", "split", share("n", "below").alias("p"), share("total", "below_lang").alias("q"))
             .filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q")))
    by_source = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    reach = found.withColumn("place", F.rank().over(by_source)).filter(F.col("place") <= top)
    return (reach.join(terms.select("digest", "term"), "digest")
            .select("lang", "source", F.lit("term").alias("part"), F.coalesce("split", "term").alias("item"), "value")
            .transform(_ranked).filter(F.col("rank") <= top))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _pair_part(counts: DataFrame, sources: DataFrame, lang: np.ndarray, below: np.ndarray) -> DataFrame:
    """All ordered pairs of sources of a language with their distance."""
    blocks = sources.groupBy("lang_no").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    work = (counts.join(blocks, "lang_no")
            .select("lang_no", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                    F.col("counts.source_no").alias("sources"), F.col("counts.n").alias("n")))
    sums = (work.mapInArrow(lambda b: _distances(b, lang, below), "a long, b long, value long")
            .groupBy("a", "b").agg(F.sum("value").alias("value")))
    other = sources.select("lang_no", F.col("source_no").alias("b"), F.col("source").alias("item"))
    return (sources.withColumnRenamed("source_no", "a").join(other, "lang_no").filter("a != b")
            .join(sums, ["a", "b"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
            .transform(_ranked))


def shares(n: np.ndarray, below: np.ndarray) -> np.ndarray:
    """1 + floor(WHOLE * (n + 1) / below), exact as long as ``below`` is under 9 * 10^15."""
    found, rest = np.zeros(np.broadcast(n, below).shape, dtype=np.int64), n + 1
    for _ in range(3):  # three decimal digits at a time
        found = found * 1000 + rest * 1000 // below
        rest = rest * 1000 % below
    return found + 1


def _distances(batches: Iterator[pa.RecordBatch], lang: np.ndarray, below: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over the terms of a task for each pair (a, b), where a is in the block of sources."""
    held: dict[tuple[int, int], np.ndarray] = {}

    def sent() -> pa.RecordBatch:
        parts = []
        for (of, block), total in held.items():
            there = np.flatnonzero(lang == of)
            a = there[block * BLOCK:(block + 1) * BLOCK]
            parts.append((np.repeat(a, len(there)), np.tile(there, len(a)), total.ravel()))
        held.clear()
        a, b, value = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(value)], names=["a", "b", "value"])

    for batch in batches:
        key = np.stack([batch.column("lang_no").to_numpy(), batch.column("block").to_numpy()], axis=1)
        for of, block in np.unique(key, axis=0).tolist():
            rows = batch.filter(pa.array((key == (of, block)).all(axis=1)))
            there = np.flatnonzero(lang == of)
            first = below[there]
            total = held.setdefault((of, block), np.zeros((len(there[block * BLOCK:(block + 1) * BLOCK]), len(there)), dtype=np.int64))
            step = max(1, HELD // 4 // len(there))
            for i in range(0, len(rows), step):
                part = rows.slice(i, step)
                term = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("sources")).to_numpy())
                at = np.searchsorted(there, part.column("sources").flatten().to_numpy())
                p = np.tile(shares(np.zeros_like(first), first), (len(part), 1))
                p[term, at] = shares(part.column("n").flatten().to_numpy(), first[at])
                for j in range(len(total)):
                    away = p[:, block * BLOCK + j, None] - p
                    total[j] += (away * away // p).sum(axis=0)
            if sum(x.size for x in held.values()) > HELD:
                yield sent()
    yield sent()


def _found(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of a text column without nulls, in order, and the number of each one's document."""
    data, offsets = raw_text(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _LETTER[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = _LOWER[data[inside[1:-1]]]
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return terms.dictionary_encode(), np.searchsorted(offsets, starts, side="right") - 1


def _digests(terms: pa.Array, bits: int) -> np.ndarray:
    data, offsets = raw_text(terms)
    return (span_hashes(byte_sums(data), offsets[:-1], offsets[1:]) >> np.uint64(64 - bits)).view(np.int64)


def _dictionary(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each slice."""
    for batch in batches:
        for part in slices(batch):
            terms = _found(part.column("text"))[0].dictionary
            yield pa.RecordBatch.from_arrays([pa.array(_digests(terms, bits)), terms.cast(pa.string())], names=["digest", "term"])


def _counts(batches: Iterator[pa.RecordBatch], names: pa.Table, lang: np.ndarray, shared: np.ndarray,
            bits: int) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents by source and term in each slice; ``split`` is the text where a digest is shared."""
    join = lambda t: pc.binary_join_element_wise(pc.binary_length(t.column("lang")).cast(pa.string()), t.column("lang"), t.column("source"), " ")
    known = join(names)
    for batch in batches:
        for part in slices(batch):
            source = pc.index_in(join(part), value_set=known).to_numpy().astype(np.int64)
            terms, doc = _found(part.column("text"))
            size = max(len(terms.dictionary), 1)
            pair, n = np.unique(doc * size + terms.indices.to_numpy(), return_counts=True)
            of, term = source[pair // size], pair % size
            key, at = np.unique(of * size + term, return_inverse=True)
            of, term = key // size, key % size
            digest = _digests(terms.dictionary, bits)
            split = pc.if_else(pa.array(np.isin(digest, shared)), terms.dictionary, None).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(of), pa.array(lang[of]), pa.array(digest[term]), split.take(pa.array(term)),
                 pa.array(np.bincount(at, n, minlength=len(key)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(key)))],
                names=["source_no", "lang_no", "digest", "split", "n", "docs"])
