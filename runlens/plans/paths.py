"""Paths that many runs of a flow share.

Runs with the same path are counted once, with their number. The stretches of a path are named
by 64-bit hashes: that of twice the length by the names of its halves. A
stretch can only be frequent if its parts are, so only names of frequent ones go on. When no length
is left, each position of a path puts its longest frequent stretch together from the greatest
length down. Both ways take a number of steps that grows with the logarithm of the longest
stretch, and each step is one grouping, combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.runs import latest_runs
from runlens.session import fresh_dir
from runlens.sources.sinks import write_table
from runlens.sources.tables import read_table

#: A stretch is frequent if at least one in so many runs of the flow walks it.
ONE_IN = 10


def _frequent(paths: DataFrame, names: Column, one_in: int) -> DataFrame:
    """For each flow a map from its frequent ``names`` to the runs that have them.

    Runs walk a bounded number of stretches of a length, so few of them can be frequent.
    """
    counted = paths.select("flow_uuid", "runs", "flow_runs", F.explode(F.array_distinct(F.array_compact(names))).alias("name")).groupBy(
        "flow_uuid", "name").agg(F.sum("runs").alias("runs"), F.first("flow_runs").alias("flow_runs"))
    return counted.where(F.col("runs") * one_in >= F.col("flow_runs")).groupBy("flow_uuid").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "runs"))).alias("known"))


def frequent_stretches(runs: DataFrame, work: str, one_in: int = ONE_IN) -> DataFrame:
    """Stretches of two or more nodes that one in ``one_in`` runs of a flow walk and that lie in no longer such one.

    ``runs`` has ``flow_uuid`` and ``nodes``. Intermediate tables go to the new folder ``work``.
    """
    distinct = runs.groupBy("flow_uuid", "nodes").agg(F.count("*").alias("runs"))
    totals = distinct.groupBy("flow_uuid").agg(F.sum("runs").alias("flow_runs"))
    # names_0 are the nodes, names_1 pairs of them, names_2 stretches of four, ...
    paths = distinct.where(F.size("nodes") > 1).join(totals, "flow_uuid").withColumn(
        "names_0", F.transform("nodes", lambda node: F.xxhash64(node)))
    level = 0
    while True:
        column = f"names_{level}"
        kept = F.transform(column, lambda name: F.when(F.try_element_at("known", name).isNotNull(), name))
        known = _frequent(paths, F.col(column), one_in)
        paths = write_table(paths.join(known, "flow_uuid", "left").withColumn(column, kept).drop("known"), f"{work}/length-{level}")
        if paths.where(F.exists(column, lambda name: name.isNotNull())).isEmpty():
            break
        names, half = F.col(column), 1 << level
        paths = paths.withColumn(f"names_{level + 1}", F.transform(names, lambda name, i: F.when(
            name.isNotNull() & F.get(names, i + half).isNotNull(), F.xxhash64(name, F.get(names, i + half)))))
        level += 1

    paths = paths.withColumn("longest", F.transform("nodes", lambda _: F.struct(
        F.lit(0).alias("length"), F.lit(0).cast("bigint").alias("name"), F.lit(None).cast("bigint").alias("runs"))))
    for step in reversed(range(level)):
        names = F.col(f"names_{step}")
        longer = F.transform("longest", lambda s, i: F.when(
            F.get(names, i + s["length"]).isNotNull(), F.xxhash64(s["name"], F.get(names, i + s["length"]))))
        tried = paths.withColumn("longer", longer).join(_frequent(paths, longer, one_in), "flow_uuid", "left")
        grown = F.zip_with("longest", "longer", lambda s, name: F.when(F.try_element_at("known", name).isNotNull(), F.struct(
            (s["length"] + (1 << step)).alias("length"), name.alias("name"), F.try_element_at("known", name).alias("runs"))).otherwise(s))
        paths = write_table(tried.withColumn("longest", grown).drop("known", "longer"), f"{work}/from-{step}")

    stretches = paths.select("flow_uuid", "flow_runs", "nodes", F.posexplode("longest").alias("pos", "s")).where("s.length > 1").select(
        "flow_uuid", "flow_runs", F.slice("nodes", F.col("pos") + 1, F.col("s.length")).alias("nodes"), F.col("s.runs").alias("runs")).distinct()
    text = F.concat(F.lit("\x1f"), F.array_join("nodes", "\x1f", "\x00"), F.lit("\x1f"))
    of_flow = stretches.groupBy("flow_uuid", "flow_runs").agg(F.collect_list(F.struct("nodes", "runs", text.alias("text"))).alias("all"))
    whole = F.filter("all", lambda s: ~F.exists("all", lambda other: (other["text"] != s["text"]) & F.contains(other["text"], s["text"])))
    return of_flow.select("flow_uuid", "flow_runs", F.explode(whole).alias("s")).select(
        "flow_uuid", "s.nodes", "s.runs", (F.col("s.runs") / F.col("flow_runs")).alias("share"))


def frequent_flow_paths(spark: SparkSession, root: str) -> DataFrame:
    """The longest stretches of nodes that at least a tenth of a flow's runs walk."""
    runs = latest_runs(read_table(spark, root, "flow_runs"), [F.col("flow.uuid").alias("flow_uuid"), F.col("path.node").alias("nodes")])
    return frequent_stretches(runs, fresh_dir(spark, "flow-paths"))
