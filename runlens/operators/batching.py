"""Exact positions and request batches within large ordered groups.

The platform takes at most 100 contacts per group or flow-start request, and
requests are cut from an ordered list. A ranking window partitioned by group
would put a whole group (possibly a third of all contacts) on one task, so
positions are computed in three distributed steps instead:

1. range-partition the rows by (group, order) and sort each partition; a
   large group spreads over many partitions;
2. count each group's rows per partition; this small table (groups x
   partitions) gives, by a running sum, the number of rows of the group in
   earlier partitions;
3. join those offsets back: position = offset + index within the partition.

The tagged rows are checkpointed (reliably, to the session's checkpoint
folder) between steps 1 and 2, which fixes partition ids for both reads.

The result equals ``row_number()`` over the group, and every batch of at most
``size`` members is then built from at most ``size`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import ensure_checkpoint_dir

REQUEST_BATCH = 100


def positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
              partitions: int | None = None, out: str = "_pos") -> DataFrame:
    """``df`` plus ``out``: the 1-based position of each row in its group by ``order_cols``.

    Rows equal on the group and order columns get consecutive positions in an
    unspecified order among themselves.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Partition ids and row indexes are read twice below (counts and rows); a reliable
    # checkpoint to the shared checkpoint folder fixes them once, so a recomputed shuffle
    # (after a lost executor, say) cannot hand the two reads different partitions.
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    chunks = tagged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], F.col("_part").alias("_p"),
                            "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = F.col("_part") == F.col("_p")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = tagged.join(offsets, cond)
    return joined.withColumn(out, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")).drop(
        "_part", "_row", "_p", "_first", "_before", *[f"_g_{g}" for g in group_cols])


def batches(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], item: str | Column,
            size: int = REQUEST_BATCH) -> DataFrame:
    """Cut each group's ordered items into consecutive batches of at most ``size``.

    One row per (group, batch_no) with ``size`` (number of items) and
    ``contacts`` (the items in order); batch_no starts at 1 and no batch is
    empty, so a group without rows gives no batch.
    """
    item_col = F.col(item) if isinstance(item, str) else item
    ranked = positions(df.withColumn("_item", item_col), group_cols, order_cols)
    ranked = ranked.withColumn("batch_no", (F.floor((F.col("_pos") - 1) / F.lit(size)) + 1).cast("int"))
    grouped = ranked.groupBy(*group_cols, "batch_no").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_item"))).alias("_items"))
    return grouped.select(*group_cols, "batch_no", F.size("_items").cast("int").alias("size"),
                          F.transform("_items", lambda x: x["_item"]).alias("contacts"))


def sequence_requests(requests: DataFrame, order_col: str = "target_rank") -> DataFrame:
    """Number requests ``seq`` = 1, 2, ... by ``order_col`` (the target's rank), then batch.

    The running batch count per target comes from a table with one row per
    target (a recipe has a handful), so no global window over the requests
    is needed.
    """
    per_target = requests.groupBy(order_col).agg(F.max("batch_no").alias("_batches"))
    earlier = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_target.select(order_col, F.coalesce(F.sum("_batches").over(earlier), F.lit(0)).alias("_offset"))
    return requests.join(F.broadcast(offsets), order_col).withColumn(
        "seq", (F.col("_offset") + F.col("batch_no")).cast("int")).drop("_offset")
