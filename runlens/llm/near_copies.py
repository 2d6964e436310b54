"""Near copies of texts: documents whose sets of word shingles have a high Jaccard similarity.

The join is exact. Two sets can only reach the similarity t if they share a token among the
first n - ceil(t n) + 1 of each, whatever the common order of tokens. Documents that
can't are never compared:

1. Documents with equal sets form a class, and only classes are compared.
2. Each token is counted over all classes. Tokens of one class alone come first in every order,
   so a class is dropped here if these fill its prefix. Most are.
3. The tokens shared by several classes are ordered by their counts, rare ones first, with
   ties broken in a different way for each of several orders. A pair is a candidate if it shares
   a prefix token under every order, and if bitmaps of the two sets don't already differ in
   more bits than similar sets can differ in tokens; only then are the whole sets compared.
4. A large group of near copies needs no comparison of all its pairs to become one component.
   First every class is compared with a few representatives of each token; then only
   with classes that share a token and are still in another component.

Tokens travel packed into binary columns, one row for a batch of documents and a bucket, and
buckets are made as many as the data need. Tokens that occur in a large part of all documents
would overfill theirs; they are found while the sets are first made, aren't counted again,
and come last in every order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.arrow import tidy
from runlens.llm.components import components
from runlens.llm.stored import stored
from runlens.llm.words import mixed, word_blocks

#: Tokens that a bucket holds on average, and that a task packs at once.
BUCKET, AT_ONCE = 2_000_000, 1_000_000
#: A token in more than this part of all documents isn't counted in a bucket; at most so many are listed.
FREQUENT, LISTED = 0.002, 100_000
#: Orders under which a pair must share a prefix token.
ORDERS = 3
#: Each token sets one of 64 times so many bits.
BITMAP = 16
UNCOUNTED = np.iinfo(np.int32).max
MULTIPLIERS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``words`` words, hashed and sorted; a shorter text is one run."""
    for _, bounds, begins, hashes in word_blocks(texts, lower=True):
        edges = np.searchsorted(begins, bounds)
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            runs += hashes[k:k + len(runs)] * MULTIPLIERS[k]
        runs = mixed(runs)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            elif b > a:
                yield mixed((hashes[a:b] * MULTIPLIERS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def class_of(tokens: np.ndarray) -> int:
    """One number for a set of tokens; two sets share it once in 2^63 pairs."""
    return int(mixed(mixed(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(tokens)))[0] >> np.uint64(1))


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n`` and ``class`` of each document, and with ``frequent``, tokens and how often a batch has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(8, len(sets) * FREQUENT)
            ids = batch.column("doc_id").cast(pa.int64()).to_pylist() + [None] * int(often.sum())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([False, True], [len(sets), int(often.sum())])), pa.array(ids, pa.int64()), pa.array([*map(len, sets), *counts[often].tolist()], pa.int64()),
                pa.array([*map(class_of, sets), *tokens[often].view(np.int64).tolist()], pa.int64())],
                ["frequent", "doc_id", "n", "class"])

    return docs.select("doc_id", "text").mapInArrow(tidy(run), "frequent boolean, doc_id long, n long, class long")


PACKED = "bucket int, classes binary, sizes binary, lengths binary, tokens binary, counts binary"


def _pack(buckets: np.ndarray, classes: np.ndarray, sizes: np.ndarray, tokens: np.ndarray,
          counts: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket: its classes, their sizes and numbers of tokens here, the tokens and their counts."""
    order = np.lexsort((tokens, classes, buckets))
    buckets, classes, sizes, tokens, counts = (x[order] for x in (buckets, classes, sizes, tokens, counts))
    new = np.ones(len(order), bool)
    new[1:] = (buckets[1:] != buckets[:-1]) | (classes[1:] != classes[:-1])
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, len(order))).astype(np.int32)
    firsts = np.flatnonzero(np.diff(buckets[runs], prepend=-1))
    rows = []
    for a, b in zip(firsts, np.append(firsts[1:], len(runs))):
        lo, hi = runs[a], runs[b] if b < len(runs) else len(order)
        rows.append((int(buckets[lo]), classes[runs[a:b]].tobytes(), sizes[runs[a:b]].tobytes(), lengths[a:b].tobytes(),
                     tokens[lo:hi].tobytes(), counts[lo:hi].tobytes()))
    columns = list(zip(*rows)) or [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                      [f.split()[0] for f in PACKED.split(", ")])


def _unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Class, size, token and count of every token of the rows."""
    read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    lengths = read("lengths", np.int32)
    return (np.repeat(read("classes", np.int64), lengths), np.repeat(read("sizes", np.int32), lengths),
            read("tokens", np.uint64), read("counts", np.int32))


def _prefix(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def linkable(docs: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """The classes that may be similar to another, with what comparing them takes.

    ``class``, ``size``, ``tokens`` (packed, sorted: those that other classes have, too), ``alone`` (number of the
    rest), ``bits`` (which bits the shared ones set), ``typical`` (how many classes have them), and the prefix tokens
    under the first order (``first``) and the ``others``.
    """
    total = described.where("NOT frequent").agg(F.sum("n"), F.count("*")).first()
    buckets = max(1, -(-(total[0] or 0) // BUCKET))
    listed = described.where("frequent").groupBy("class").agg(F.sum("n").alias("n")).where(
        F.col("n") >= max(100, FREQUENT * total[1])).orderBy(F.desc("n"), "class").limit(LISTED)
    frequent = np.sort(np.array([r[0] for r in listed.select("class").collect()], np.int64).view(np.uint64))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(classes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            lengths = np.array([*map(len, sets)], np.int32)
            tokens = np.concatenate(sets)
            uncounted = np.isin(tokens, frequent)
            names = np.repeat(np.array(classes, np.int64), lengths)
            # Frequent tokens skip the count and go where their class will be put together.
            to = np.where(uncounted, buckets + names % buckets, (tokens % np.uint64(buckets)).astype(np.int64))
            return _pack(to, names, np.repeat(lengths, lengths), tokens,
                         np.where(uncounted, UNCOUNTED, 0).astype(np.int32))

        done: set[int] = set()
        for batch in batches:
            classes, sets, waiting = [], [], 0
            for tokens in shingle_sets(batch.column("text"), words):
                name = class_of(tokens)
                if len(tokens) and name not in done:
                    done.add(name)
                    classes.append(name)
                    sets.append(tokens)
                    waiting += len(tokens)
                    if waiting > AT_ONCE:
                        yield packed(classes, sets)
                        classes, sets, waiting = [], [], 0
            if sets:
                yield packed(classes, sets)
            if len(done) > 1_000_000:  # a class sent twice is counted once
                done.clear()

    def count(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        classes, sizes, tokens, counts = _unpack(table)
        if bucket < buckets:
            del counts
            order = np.lexsort((classes, tokens))
            classes, tokens = classes[order], tokens[order]
            once = np.ones(len(order), bool)
            once[1:] = (tokens[1:] != tokens[:-1]) | (classes[1:] != classes[:-1])
            classes, sizes, tokens = classes[once], sizes[order[once]], tokens[once]
            begins = np.append(np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])), len(tokens))
            times = np.diff(begins).astype(np.int32)
            counts = np.repeat(times, times)
            shared = counts > 1
            classes, sizes, tokens, counts = classes[shared], sizes[shared], tokens[shared], counts[shared]
        return pa.Table.from_batches([_pack(classes % buckets, classes, sizes, tokens, counts)])

    def gather(table: pa.Table) -> pa.Table:
        classes, sizes, tokens, counts = _unpack(table)
        order = np.lexsort((tokens, classes))
        classes, sizes, tokens, counts = classes[order], sizes[order], tokens[order], counts[order]
        once = np.ones(len(order), bool)
        once[1:] = (tokens[1:] != tokens[:-1]) | (classes[1:] != classes[:-1])
        classes, sizes, tokens, counts = classes[once], sizes[once], tokens[once], counts[once]
        edges = np.append(np.flatnonzero(np.diff(classes, prepend=-1)), len(classes))
        rows = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            size = int(sizes[a])
            left = _prefix(size, percent) - (size - (b - a))
            if left > 0:
                own, times = tokens[a:b], counts[a:b]
                first = [own[np.lexsort((mixed(own + np.uint64(k)), times))[:left]] for k in range(ORDERS)]
                bits = np.zeros(64 * BITMAP, np.uint8)
                bits[mixed(own) % np.uint64(64 * BITMAP)] = 1
                rows.append((int(classes[a]), size, own.tobytes(), size - len(own), np.packbits(bits).view(np.int64),
                             float(np.log(times).sum() / size),
                             first[0].view(np.int64), b"".join(f.tobytes() for f in first[1:])))
        columns = list(zip(*rows)) or [()] * 8
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.float64(), pa.list_(pa.int64()), pa.binary()]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                    ["class", "size", "tokens", "alone", "bits", "typical", "first", "others"])

    counted = docs.select("text").mapInArrow(tidy(spread), PACKED).groupBy("bucket").applyInArrow(tidy(count), PACKED)
    return stored(counted.groupBy("bucket").applyInArrow(
        tidy(gather), "class long, size int, tokens binary, alone int, bits array<long>, typical double, first array<long>, "
                "others binary"), "shingle-classes")


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that share prefix tokens under all orders and are similar."""
    side = lambda end: sets.select(F.col("class").alias(end), F.struct("size", "tokens", "others").alias(f"set_{end}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def similar(x: dict, y: dict) -> bool:
            others = [np.frombuffer(s["others"], np.uint64).reshape(ORDERS - 1, -1) for s in (x, y)]
            if not all(np.isin(p, q).any() for p, q in zip(*others)):
                return False
            both = len(np.intersect1d(*(np.frombuffer(s["tokens"], np.uint64) for s in (x, y)), assume_unique=True))
            return 100 * both >= percent * (x["size"] + y["size"] - both)

        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = [similar(x, y) for x, y in zip(part.column("set_a").to_pylist(), part.column("set_b").to_pylist())]
                yield part.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(tidy(run), "a long, b long")


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether sizes and bitmaps of two classes (structs ``x`` and ``y``) leave room for similarity."""
    size = F.col(f"{x}.size") + F.col(f"{y}.size")
    differ = F.col(f"{x}.alone") + F.col(f"{y}.alone")
    for k in range(BITMAP):
        differ += F.bit_count(F.get(f"{x}.bits", F.lit(k)).bitwiseXOR(F.get(f"{y}.bits", F.lit(k))))
    return ((100 * F.least(f"{x}.size", f"{y}.size") >= percent * F.greatest(f"{x}.size", f"{y}.size"))
            & ((100 + percent) * differ <= (100 - percent) * size))


def link_classes(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of every class that is similar to another."""
    pair = [F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")]
    who = F.struct("class", "size", "alone", "bits").alias("x")
    posted = sets.select("class", "typical", F.explode("first").alias("token"))
    leaders = stored(posted.groupBy("token").agg(
        F.array_distinct(F.array(F.max_by("class", "typical"), *[F.max_by("class", F.xxhash64("class", F.lit(k)))
                                                                 for k in range(3)])).alias("leaders"),
        F.count("*").alias("n")).where("n > 1").select("token", "leaders"), "shingle-leaders")
    led = posted.join(leaders, "token").select("class", F.explode("leaders").alias("leader")).where(
        "class != leader").distinct()
    led = led.join(sets.select("class", who), "class").join(
        sets.select(F.col("class").alias("leader"), who.alias("y")), "leader")
    links = stored(_compare(led.where(_may_be_similar("x", "y", percent)).select(*pair).distinct(), sets, percent),
                   "shingle-links")
    merged = stored(components(links), "shingle-components")

    # What is left: pairs that share a token and are in different components.
    placed = stored(posted.join(merged, F.col("class") == F.col("node"), "left").select(
        "token", "class", F.coalesce("component", "class").alias("component")), "shingle-postings")
    apart = placed.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most")).where(
        "least < most")
    rest = stored(placed.join(apart.select("token"), "token").join(sets.select("class", who), "class").select(
        "token", "x", "component"), "shingle-postings")
    other = rest.select("token", F.col("x").alias("y"), F.col("component").alias("other"))
    pairs = rest.join(other, "token").where((F.col("component") < F.col("other")) & _may_be_similar("x", "y", percent))
    more = stored(_compare(pairs.select(*pair).distinct(), sets, percent), "shingle-links")
    if more.isEmpty():
        return merged
    return components(merged.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The group of near copies of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when the shingles they share make up ``percent`` or more of those
    that either has. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links. A text of fewer words is one shingle; null and texts without
    words have none and are linked with nothing; rows that repeat an id count each;
    other columns are ignored.
    """
    described = stored(_describe(docs, words), "shingle-counts")
    members = described.where("NOT frequent")
    groups = link_classes(linkable(docs, described, words, percent), percent)
    placed = members.join(groups, members["class"] == groups["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "class")).alias("_group"))
    placed = stored(placed, "shingle-members")
    smallest = stored(placed.where("_group IS NOT NULL").groupBy("_group").agg(F.min("doc_id").alias("component_id")),
                      "shingle-groups")
    return placed.join(smallest, "_group", "left").select("doc_id", "n_shingles",
                                                          F.coalesce("component_id", "doc_id").alias("component_id"))
