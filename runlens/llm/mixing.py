"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target size, and each of its documents the same expected number of
copies: target by size of the source. Its whole part is certain. For the rest, every
document draws a number in (0, 1) from its id and is ranked by the odds of that number
over the odds of its inclusion; the first in rank are taken until the source reaches its
target. So the size taken is fixed, and only the choice is random, though the same in
every run.

Ranking a source in one task would not scale. All documents of a source have the same
inclusion odds, so their ranks follow the drawn numbers, and sums over narrow ranges of
these show in which range the target falls; only that range is looked at closer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.stored import stored

#: A range of drawn numbers is cut into so many at each of two steps.
RANGES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``).

    ``share`` times the sum of sizes is dealt out by ``weights``, which repeat over the
    sources in the order of their code points, null last. No target exceeds ``most``
    times its source's size; what a source can't take is dealt out again by weight.
    """
    # One row for each source.
    ranked = sources.withColumn("_rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of limit by weight. Where the sum is dealt out, one level
    # holds for all that stay below theirs.
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy("_full", "_rank")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    levels = (ranked.withColumn("_weight", weight.cast("double")).withColumn("_limit", limit)
              .withColumn("_full", F.col("_limit") / F.col("_weight"))
              .withColumn("_level", (F.sum("source_size").over(everywhere) * F.lit(float(share))
                                     - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                          / F.sum("_weight").over(after))
              .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_rank", "_level")))
                          .over(everywhere)["_level"]))
    target = F.least("_limit", F.coalesce(F.col("_weight") * F.col("_level"), F.col("_limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _cut(rows: DataFrame, left: DataFrame, number) -> DataFrame:
    """The range of ``number`` in which each source reaches ``left``, and what is then still left."""
    sums = rows.groupBy("_key", number.alias("_range")).agg(F.sum("size").alias("_sum"))
    running = F.sum("_sum").over(Window.partitionBy("_key").orderBy("_range"))
    reached = sums.withColumn("_until", running).join(left, "_key").where(F.col("_until") > F.col("_left"))
    first = reached.groupBy("_key").agg(F.min(F.struct("_range", "_until", "_sum", "_left")).alias("_f"))
    return first.select("_key", F.col("_f._range").alias("_range"),
                        (F.col("_f._left") - F.col("_f._until") + F.col("_f._sum")).alias("_left"))


def _source() -> Column:
    """The source as a key that joins find for null, too."""
    return F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))


def _drawn(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))


def _range(steps: int) -> Column:
    return F.floor(F.col("_drawn") / ((1 << 40) // RANGES ** steps))


def _limits(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """For each source the certain copies of a document and the last rank that gets one more."""
    totals = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(totals.select(_source().alias("_key"), "source_size", "target",
                                F.floor(expected + 1e-9).alias("_whole")).withColumn(
        "_left", F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("source_size"))), "mix-plan")

    first = stored(_cut(sized, plan.select("_key", "_left"), _range(1)), "mix-cuts")
    near = sized.join(first.select("_key", "_range"), "_key").where(_range(1) == F.col("_range")).drop("_range")
    second = stored(_cut(near, first.select("_key", "_left"), _range(2)), "mix-cuts")
    # The documents of the last narrow range, about one in a million, are taken in order of rank
    # while that brings the source nearer to its target.
    last = sized.join(second, "_key").where(_range(2) == F.col("_range"))
    until = F.sum("size").over(Window.partitionBy("_key").orderBy("_drawn", "doc_id"))
    edge = last.withColumn("_in", until - F.col("size") / 2 <= F.col("_left")).where("_in").groupBy("_key").agg(
        F.max("_drawn").alias("_edge"))
    limits = plan.join(second.select("_key", F.col("_range").alias("_last")), "_key", "left").join(edge, "_key", "left")
    return stored(limits, "mix-limits")


def _copies() -> Column:
    more = F.when(F.col("_left") <= 0, False).when(F.col("_last").isNull(), True).otherwise(
        (_range(2) < F.col("_last")) | F.coalesce(F.col("_drawn") <= F.col("_edge"), F.lit(False)))
    return F.col("_whole") + more.cast("long")


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select("doc_id", "source", _source().alias("_key"), words.alias("size"),
                              _drawn(seed).alias("_drawn")), "mix-sizes")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             seed: int = 7) -> DataFrame:
    """How often each of ``docs`` (``doc_id``, ``text``, ``source``) enters the mix.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``taken`` (``copies`` times ``size``). A null text has no words; null is a source of
    its own; rows with the same id draw the same number; other columns are ignored.
    """
    sized = _sizes(docs, seed)
    return (sized.join(_limits(sized, weights, share, most), "_key").withColumn("copies", _copies())
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 7) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``plan_mix`` takes it, with all its columns."""
    limits = _limits(_sizes(docs, seed), weights, share, most)
    rows = docs.select(F.struct("*").alias("_document"), _source().alias("_key"), _drawn(seed).alias("_drawn"))
    return (rows.join(limits, "_key").select("_document", F.explode(F.array_repeat(F.lit(1), _copies().cast("int"))))
            .select("_document.*"))
