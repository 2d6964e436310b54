"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within them.

Each vector belongs to the cell of its nearest centre and visits those whose centres are nearly as
near, so that neighbours on both sides of a border meet. Vectors that are the same
after normalising are compared once. A cell with many vectors is cut into blocks, and each
pair of blocks is compared in a task of its own. A task returns one row for each vector, with
the number of its partners and the smallest of those it is connected to there, not the pairs.

Centres are fitted on a bounded sample; every vector is assigned and compared. A pair is missed only
if neither vector visits the cell of the other, which the margin makes rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.arrow import matrix
from runlens.llm.components import components
from runlens.llm.stored import stored

#: Vectors that centres are fitted on at most, vectors to a cell on average, cells at most.
SAMPLE, PER_CELL, CELLS = 20_000, 1_000, 4_096
#: A vector visits cells whose centre has a cosine that is less by no more than this.
MARGIN = 0.12
#: Vectors of one side of a block product.
BLOCK = 2_000


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of unit length in double precision."""
    rows = matrix(column, len(column[0])).astype(float)
    return rows / np.linalg.norm(rows / np.abs(rows).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(rows).max(1, keepdims=True)


def centres(rows: np.ndarray, cells: int, steps: int = 8) -> np.ndarray:
    """Spherical k-means: unit vectors to whose nearest the rows are assigned."""
    found = rows[np.random.default_rng(3).permutation(len(rows))[:cells]]
    for _ in range(steps):
        nearest = np.concatenate([(rows[i:i + 4096] @ found.T).argmax(1) for i in range(0, len(rows), 4096)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), found)
    return found


def _connected(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that each of ``n`` is connected to by the links between ``x`` and ``y``."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, x, least[y])
        np.minimum.at(least, y, least[x])
        least = least[least]
        if (least == before).all():
            return least


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Partners of the vectors of one cell, or of two of its blocks."""
    ids, weight = table["id"].to_numpy(), table["copies"].to_numpy()
    home, cell, block = table["home"].to_numpy(), table["cell"][0].as_py(), table["block"].to_numpy()
    x = matrix(table["vector"], len(table["vector"][0]))
    two = table["one"][0].as_py() != table["two"][0].as_py()
    visits = table["cells"].to_pylist()
    lefts, rights = [], []
    # Pairs of two visitors meet in the cell of one of them, so one side is at home here.
    own = np.flatnonzero(home == cell)
    for a in range(0, len(own), 1000):
        i, j = np.nonzero(x[own[a:a + 1000]] @ x.T >= cosine)
        i = own[i + a]
        keep = (i < j) | (home[j] != cell)
        if two:
            keep &= block[i] != block[j]
        lefts.append(i[keep])
        rights.append(j[keep])
    i, j = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (lefts, rights))
    # A pair of two cells that meets in both of them counts in the lower one.
    apart = np.flatnonzero(home[i] != home[j])
    other = np.where(home[i[apart]] == cell, home[j[apart]], home[i[apart]])
    guest = np.where(home[i[apart]] == cell, i[apart], j[apart])
    twice = np.array([o < cell and o in visits[g] for o, g in zip(other.tolist(), guest.tolist())], bool)
    keep = np.ones(len(i), bool)
    keep[apart[twice]] = False
    i, j = i[keep], j[keep]
    links = np.bincount(i, weight[j], len(x)) + np.bincount(j, weight[i], len(x))
    order = np.argsort(ids)
    place = np.empty(len(x), np.int64)
    place[order] = np.arange(len(x))
    least = ids[order][_connected(place[i], place[j], len(x))][place]
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "least": least[some]})


def find_near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links and group of every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors are linked when their cosine, in double precision, is ``cosine`` or more. Returns
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable by links) and ``kept`` (whether it is the row's own). Vectors that are null,
    empty or zero, or hold null or non-finite numbers, are linked with nothing, and so are
    vectors of different lengths; rows that repeat an id count each; other columns are ignored.
    """
    numbers = F.transform("embedding", lambda v: v.cast("double"))
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    usable = F.coalesce(fine & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, numbers).alias("vector"))
    distinct = stored(rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    found = None
    for (size,) in distinct.select(F.size("vector")).distinct().collect():
        part = _linked(distinct.where(F.size("vector") == size), cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = stored(distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector-classes")
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _linked(distinct: DataFrame, cosine: float) -> DataFrame:
    """``id``, ``links`` and ``least`` of the vectors with partners, in one row or more each."""
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toArrow()
    cells = int(np.clip(distinct.count() // PER_CELL, 1, CELLS))
    middle = centres(unit_vectors(sample["vector"]), cells)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = unit_vectors(batch.column("vector"))
            near = x @ middle.T
            visited = near >= near.max(1, keepdims=True) - MARGIN
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("copies"), pa.array(list(x), pa.list_(pa.float64())),
                pa.array(near.argmax(1)), pa.array([np.flatnonzero(v) for v in visited], pa.list_(pa.int64()))],
                ["id", "copies", "vector", "home", "cells"])

    placed = stored(distinct.select("id", "copies", "vector").mapInArrow(
        assign, "id long, copies long, vector array<double>, home long, cells array<long>"), "vector-cells")
    members = placed.withColumn("cell", F.explode("cells"))
    # One row for each cell, of which there is a bounded number.
    blocks = F.broadcast(members.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    own = members.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = own.withColumn("other", other).withColumns(
        {"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("other", "blocks")
    return pairs.groupBy("cell", "one", "two").applyInArrow(
        lambda table: _compare(table, cosine), "id long, links long, least long")
