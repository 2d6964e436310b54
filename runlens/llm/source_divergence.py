"""How the sources of a language differ in the words they use.

Terms are counted in numpy, in buckets by their length: up to 8 bytes fit in one unsigned
64-bit word, up to 16 in two. Those are radix-sorted by 16 bits at a time and equal
neighbours counted. Longer terms are sorted as bytes, each length by itself. The sort keeps
the order of documents, so one pass over the runs gives a term's occurrences in each
source and the number of documents that hold it. Spark adds up what the tasks counted.

All arithmetic is in integers, so the same tables give the same figures anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.stored import stored

#: Bytes of text counted at once; a longer text is counted by itself.
AT_ONCE = 8 << 20
#: Figures (of a term in a source) compared in one task.
CELLS = 50_000
#: Shares are in billionths, each count raised by two.
SCALE, RAISED = 1_000_000_000, 2
COUNTS = "lang string, source string, term string, n long, docs long"

#: Bytes of terms: ASCII letters and everything beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Keep the first 0 to 8 bytes of a word.
FIRST = np.array([0] + [(1 << 64) - (1 << 8 * (8 - n)) for n in range(1, 9)], np.uint64)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Order of rows by 64-bit ``words``, the first one leading; equal rows keep their order."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, changed: np.ndarray, doc: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """A term's first row, occurrences and documents in each group; ``changed`` marks where the sorted term changes."""
    doc = doc[order]
    new_doc = changed.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    new_group = changed.copy()
    new_group[1:] |= group[doc[1:]] != group[doc[:-1]]
    at = np.flatnonzero(new_group)
    return order[at], np.diff(at, append=len(order)), np.add.reduceat(new_doc, at, dtype=np.int64)


def count_terms(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """Counts of the terms in texts that lie between ``bounds`` in ``data``, ordered by ``group``.

    Returns where each term first stands, its length, its group, occurrences and documents.
    """
    letter = LETTER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[1:-1] = letter[1:] & letter[:-1]
    inside[bounds] = False
    begin = np.flatnonzero(letter & ~inside[:-1])
    length = np.flatnonzero(letter & ~inside[1:]) + 1 - begin
    doc = np.searchsorted(bounds, begin, "right") - 1
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    words = np.ndarray(len(data) + 9, ">u8", padded, strides=(1,))
    parts = []
    for rows in (np.flatnonzero(length <= 8), np.flatnonzero((length > 8) & (length <= 16))):
        if not len(rows):
            continue
        at, size = begin[rows], length[rows]
        packed = [words[at].astype(np.uint64) & FIRST[np.minimum(size, 8)]]
        if size[0] > 8:
            packed.append(words[at + 8].astype(np.uint64) & FIRST[size - 8])
        order = radix_order(packed)
        changed = np.ones(len(rows), bool)
        changed[1:] = np.logical_or.reduce([w[order[1:]] != w[order[:-1]] for w in packed])
        first, n, docs = _runs(order, changed, doc[rows], group)
        parts.append((rows[first], n, docs))
    long = np.flatnonzero(length > 16)
    for size in np.unique(length[long]):
        rows = long[length[long] == size]
        terms = np.lib.stride_tricks.sliding_window_view(data, size)[begin[rows]].reshape(-1).view(f"S{size}")
        order = np.argsort(terms, kind="stable")
        changed = np.ones(len(rows), bool)
        changed[1:] = terms[order[1:]] != terms[order[:-1]]
        first, n, docs = _runs(order, changed, doc[rows], group)
        parts.append((rows[first], n, docs))
    if not parts:
        return (np.zeros(0, np.int64),) * 5
    row, n, docs = map(np.concatenate, zip(*parts))
    return begin[row], length[row], group[doc[row]], n, docs


def _strings(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> pa.Array:
    """The slices of ``data`` as strings."""
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    taken = data[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])]
    return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(ends), pa.py_buffer(taken)).cast(pa.string())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each batch with their occurrences and documents in each language and source."""
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.table(batch).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
        lang, source = rows["lang"].combine_chunks(), rows["source"].combine_chunks()
        text = rows["text"].combine_chunks().cast(pa.large_string())
        new = np.ones(len(text), bool)
        new[1:] = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(source[1:], source[:-1])).to_numpy(zero_copy_only=False)
        group, first = np.cumsum(new) - 1, np.flatnonzero(new)
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(text):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + AT_ONCE, "right")) - 1)
            part = LOWER[data[offsets[row]:offsets[end]]]
            begin, length, of, n, docs = count_terms(part, offsets[row:end + 1] - offsets[row], group[row:end])
            yield pa.RecordBatch.from_arrays(
                [lang.take(pa.array(first[of])), source.take(pa.array(first[of])), _strings(part, begin, length),
                 pa.array(n.astype(np.int64)), pa.array(docs)], ["lang", "source", "term", "n", "docs"])
            row = end


def _share(n: str, total: str, terms: str) -> str:
    """SQL for the share of a term, in billionths and at least 1; exact for counts of any size."""
    return f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * CAST({n} + {RAISED} AS DECIMAL(19, 0)) DIV CAST({total} + {RAISED} * {terms} AS DECIMAL(19, 0))"


def _distances(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Distance of each two sources over some of the terms of their language."""
    names, absent = sources["source"].to_pylist(), sources["absent"].to_numpy()
    places = {name: i for i, name in enumerate(names)}
    terms = counts["term"].combine_chunks().dictionary_encode()
    share = np.repeat(absent[None], len(terms.dictionary), 0)
    share[terms.indices.to_numpy(), [places[s] for s in counts["source"].to_pylist()]] = counts["share"].to_numpy()
    found = [((share - one) ** 2 // (share + one)).sum(0) for one in (share[:, i:i + 1] for i in range(len(names)))]
    n = len(names)
    return pa.table({"lang": pa.array([sources["lang"][0].as_py()] * n * n), "source": pa.array(np.repeat(names, n).tolist(), pa.string()),
                     "item": pa.array(names * n, pa.string()), "value": pa.array(np.concatenate(found).astype(np.int64))})


def divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each two sources of a language are apart, and which terms mark each source.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty in each, and other columns
    are ignored. Terms are runs of letters, A to Z lower-cased. A language keeps the terms that
    ``least_docs`` of its rows hold. A share is a source's occurrences of a term, raised by two,
    among those of all kept terms, in billionths. Two shares p and q are (p - q)² / (p + q) apart.

    Part ``pair`` has a row for each source and each other one, with the sum over all kept terms (0 without any).
    Part ``term`` has the ``top`` terms of each source whose share is above that of the whole language. Both are
    ranked by value, then item. A source without terms has its pairs; an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    counted = rows.mapInArrow(_counted, COUNTS).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = stored(counted.withColumns({"lang_n": F.sum("n").over(of_term), "lang_docs": F.sum("docs").over(of_term)})
                  .where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs"), "kept-terms")
    # One row for each language, and one for each of its sources.
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    of_lang = Window.partitionBy("lang")
    sources = stored(rows.select("lang", "source").distinct().join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"]).withColumn(
        "slices", F.greatest(F.lit(1), F.ceil(F.col("terms") * F.count("*").over(of_lang) / CELLS))), "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumns(
        {"share": F.expr(_share("n", "total", "terms")), "lang_share": F.expr(_share("lang_n", "lang_total", "terms"))})

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    value = F.expr("(share - lang_share) * (share - lang_share) DIV (share + lang_share)")
    marks = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value")).withColumn(
        "rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    absent = F.when(F.col("terms") > 0, F.expr(_share("0", "total", "terms"))).otherwise(1)
    slices = sources.select("lang", "source", absent.cast("long").alias("absent"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    parts = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "slices").alias("slice"))
    apart = parts.groupBy("lang", "slice").cogroup(slices.groupBy("lang", "slice")).applyInArrow(
        _distances, "lang string, source string, item string, value long").where("source != item")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranked))
    return pairs.unionByName(marks)
