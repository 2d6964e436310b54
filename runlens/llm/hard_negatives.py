"""Hard negatives by inner product, read from blocks that lie along a Hilbert curve.

Vectors near each other on the curve are stored together, in blocks of a fixed size with the least
and greatest value of each dimension. Interval arithmetic on those gives bounds for the scores of
an anchor with any vector of a block, so a block is read only if it may hold a score that one
of the anchor's windows still wants. What the anchors' own blocks hold is looked up first: it
raises the least score that is wanted.

Anchors are searched in runs of neighbouring blocks, and candidates some blocks at a time,
so a task holds a bounded number of each, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.arrow import matrix
from runlens.llm.stored import stored
from runlens.operators.batching import positions

#: Vectors in a block, blocks whose anchors are searched together, blocks read by one task.
BLOCK, RUN, READ = 1_024, 16, 16
#: Dimensions and bits of the curve, and rows that they are fitted on; they change the speed only.
DIMENSIONS, BITS, SAMPLE = 15, 4, 20_000
LEAST, MOST = -(1 << 63), (1 << 63) - 1
PACKED = "block long, ids array<long>, labels array<long>, vectors binary, low array<long>, high array<long>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of the rows of ``cells``, integers of so many ``bits`` in each dimension."""
    x = [column.astype(np.int64) for column in cells.T]
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for i in range(len(x)):
            turned = (x[i] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] = x[0] ^ swap ^ np.where(turned, below, 0)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    parity = np.zeros_like(x[0])
    for bit in range(1, bits):
        parity ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for column in x:
            keys = keys << 1 | (column ^ parity) >> bit & 1
    return keys


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of ``x`` and ``y``."""
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * float(x.shape[1]) < 1 << 53:
        return (x.astype(float) @ y.T.astype(float)).astype(np.int64)
    return (x.astype(object) @ y.T.astype(object)).astype(np.int64)


def upper_bounds(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The greatest score that each row of ``x`` can have within each box."""
    return products(np.maximum(x, 0), high) + products(np.minimum(x, 0), low)


def _blocks(rows: DataFrame, dims: int) -> DataFrame:
    """The ``rows`` (``id``, ``label``, ``vector``) in packed blocks along the curve, with their zone maps."""
    sample = matrix(rows.orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()["vector"], dims)
    axes = np.argsort(-sample.std(0), kind="stable")[:DIMENSIONS]
    edges = np.quantile(sample[:, axes], np.arange(1, 1 << BITS) / (1 << BITS), axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), dims)
            cells = np.stack([np.searchsorted(edges[:, i], x[:, a], "right") for i, a in enumerate(axes)], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, BITS))], ["id", "label", "vector", "key"])

    def pack(table: pa.Table) -> pa.Table:
        x = matrix(table["vector"], dims)
        return pa.table({"block": table["block"][:1], "ids": [table["id"].to_pylist()], "labels": [table["label"].to_pylist()],
                         "vectors": [x.tobytes()], "low": [x.min(0)], "high": [x.max(0)]})

    placed = rows.mapInArrow(place, "id long, label long, vector array<long>, key long").withColumn("all", F.lit(1))
    blocks = positions(placed, ["all"], ["key", "id"]).withColumn("block", F.expr(f"(_pos - 1) DIV {BLOCK}"))
    return stored(blocks.select("block", "id", "label", "vector").groupBy("block").applyInArrow(pack, PACKED), "vector-blocks")


def _search(wanted: pa.Table, blocks: pa.Table, same: bool, most: int, dims: int) -> pa.Table:
    """The ``most`` best candidates of ``blocks`` for each window of ``wanted``."""
    ids, labels = (blocks[c].combine_chunks().flatten().to_numpy() for c in ("ids", "labels"))
    y = np.frombuffer(b"".join(blocks["vectors"].to_pylist()), np.int64).reshape(-1, dims)
    order = np.argsort(ids, kind="stable")  # so that the first of equal scores has the smallest id
    ids, labels, y = ids[order], labels[order], y[order]
    anchor, label, key = (wanted[c].to_numpy() for c in ("anchor", "label", "positive"))
    x, low, high = matrix(wanted["vector"], dims), wanted["low"].to_numpy(), wanted["high"].to_numpy()
    found = []
    for a in range(0, len(anchor) if len(ids) else 0, 64):
        part = slice(a, a + 64)
        scores = products(x[part], y)
        fits = (scores >= low[part, None]) & (scores <= high[part, None]) & ((labels == label[part, None]) == same)
        if same:
            fits &= ids != anchor[part, None]
        scores = np.where(fits, scores, LEAST)
        rows = np.arange(len(scores))
        for _ in range(min(most, len(ids))):
            best = scores.argmax(1)
            some = np.flatnonzero(fits[rows, best])
            if not len(some):
                break
            found.append((anchor[part][some], key[part][some], ids[best[some]], scores[some, best[some]]))
            scores[some, best[some]], fits[some, best[some]] = LEAST, False
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor", "positive", "id", "score"), columns)))


def _best(windows: DataFrame, blocks: DataFrame, same: bool, most: int, dims: int) -> DataFrame:
    """For each window the ``most`` highest scores in it, with ``rank``; of candidates with the ``same`` label or only of others.

    ``windows`` holds ``anchor``, ``label``, ``vector``, ``home`` (its block), ``positive`` (telling an anchor's windows
    apart), ``low`` and ``high``.
    """
    spark = windows.sparkSession
    ranked = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    count = blocks.count()
    runs, parts = -(-count // RUN), -(-count // READ)
    run = F.expr(f"home DIV {RUN}")

    def read(wanted: DataFrame, pairs: DataFrame) -> DataFrame:
        """Search the blocks of ``pairs`` (``run``, ``block``) for the windows of each run."""
        content = blocks.select("block", "ids", "labels", "vectors").join(pairs, "block").withColumn("part", F.expr(f"block DIV {READ}"))
        asked = wanted.join(pairs.select("run", F.expr(f"block DIV {READ}").alias("part")).distinct(), "run")
        found = asked.groupBy("run", "part").cogroup(content.groupBy("run", "part")).applyInArrow(
            lambda left, right: _search(left, right, same, most, dims), "anchor long, positive long, id long, score long")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)

    def choose(wanted: pa.Table, zones: pa.Table) -> pa.Table:
        """The blocks that may hold a score in one of the windows."""
        needed = np.zeros(len(zones), bool)
        if len(wanted) and len(zones):
            low, high = (matrix(zones[c], dims) for c in ("low", "high"))
            for a in range(0, len(wanted), 1024):
                rows = wanted.slice(a, 1024)
                x = matrix(rows["vector"], dims)
                needed |= ((upper_bounds(x, low, high) >= rows["low"].to_numpy()[:, None])
                           & (-upper_bounds(-x, low, high) <= rows["high"].to_numpy()[:, None])).any(0)
        return pa.table({"run": pa.array(np.full(needed.sum(), wanted["run"][0].as_py() if len(wanted) else 0)),
                         "block": zones["block"].to_numpy()[needed]})

    wanted = windows.withColumn("run", run)
    own = stored(wanted.select("run", F.col("home").alias("block")).distinct(), "own-blocks")
    floors = read(wanted, own).where(F.col("rank") == most).select("anchor", "positive", F.col("score").alias("floor"))
    raised = stored(wanted.join(floors, ["anchor", "positive"], "left").withColumn(
        "low", F.greatest("low", "floor")).drop("floor"), "windows")
    every = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n - 1, 0)).cast("long"))).alias(name)
    zones = blocks.select("block", "low", "high", F.expr(f"block DIV {READ}").alias("part"), every(runs, "run"))
    pairs = raised.select("*", every(parts, "part")).groupBy("run", "part").cogroup(zones.groupBy("run", "part")).applyInArrow(
        choose, "run long, block long")
    return stored(read(raised, stored(pairs, "chosen-blocks")), "best-scores")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        nearest: int = 95, farthest: int = 50, scale: int = 256) -> DataFrame:
    """Rows of other labels that score close to, but below, an anchor's positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` tells which rows are anchors. Each component
    becomes the floor of ``scale`` times it, and scores are inner products of those integers, which must fit in 64 bits;
    equal scores are ordered by id. An anchor's positives are the best other rows of its label. For each of them,
    the best rows of other labels are returned whose score is ``farthest`` to ``nearest`` hundredths of the positive's:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, or a vector that is null or holds null or non-finite numbers, take no part. A shorter vector
    counts as if zeros followed. Ids are taken as unique; exact repeats of a row count once. Other columns are ignored.
    """
    none = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    rows = stored(vectors.where(fine & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).distinct(), "whole-vectors")
    dims = rows.agg(F.max(F.size("vector"))).first()[0]
    if not dims:
        return vectors.sparkSession.createDataFrame([], none)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector"))).alias("vector")
    blocks = _blocks(rows.select("id", "label", padded), dims)
    homes = blocks.select(F.col("block").alias("home"), F.explode("ids").alias("anchor"))
    anchors = stored(rows.where("is_anchor").select(F.col("id").alias("anchor"), "label", padded).join(homes, "anchor"), "anchors")
    near = _best(anchors.select("*", F.lit(0).cast("long").alias("positive"), F.lit(LEAST).cast("long").alias("low"),
                                F.lit(MOST).alias("high")), blocks, True, positives, dims)
    scored = near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    # With a negative score the window's ends change places, so it is empty.
    windows = anchors.join(scored.where("positive_score >= 0"), "anchor").withColumns({
        "low": F.expr(f"({farthest} * positive_score + 99) DIV 100"), "high": F.expr(f"{nearest} * positive_score DIV 100")})
    hard = _best(windows.drop("positive_score"), blocks, False, negatives, dims)
    return hard.join(scored, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
