"""How many contacts the flows reached in any period, from summaries of single days.

A day's summary is its number of runs and a sketch of its contacts. Sketches of several days
merge into that of all of them, in which a contact counts once, so no period
needs the runs again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.dates import local_day
from runlens.operators.runs import latest_runs
from runlens.session import fresh_dir
from runlens.sources.sinks import write_table
from runlens.sources.tables import read_table

#: Two to this power are the sketch's registers; its relative error is then 0.8% (one standard deviation).
REGISTERS = 14


def write_daily_reach(runs: DataFrame, path: str) -> DataFrame:
    """Store a summary of each local day on which one of the ``runs`` (current versions) began; return them."""
    days = runs.select(local_day("created_on").alias("day"), F.col("contact_uuid"))
    return write_table(days.groupBy("day").agg(
        F.count("*").alias("runs"), F.hll_sketch_agg("contact_uuid", REGISTERS).alias("contacts")), path)


def reach(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Runs and distinct contacts from the day ``first`` to ``last`` (``YYYY-MM-DD``), both included, in one row."""
    return _merged(summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy())


def _merged(days) -> DataFrame:
    return days.agg(F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"),
                    F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("contacts")), F.lit(0)).alias("contacts"))


def rolling_reach(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``runs`` and ``contacts`` of the periods of so many ``days`` that end with each ``day``, days without runs included."""
    last = summaries.agg(F.max("day").alias("last"))
    periods = F.explode(F.array(*map(F.lit, lengths))).alias("days")
    ends = F.explode(F.sequence("day", F.least("last", F.date_add("day", F.col("days") - 1))))
    counted = summaries.join(F.broadcast(last)).select("day", "last", "runs", "contacts", periods).select(
        "days", "runs", "contacts", ends.alias("end"))
    found = _merged(counted.groupBy("end", "days"))
    every = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("end")).select("end", periods)
    return every.join(found, ["end", "days"], "left").select(
        F.col("end").alias("day"), "days", F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce("contacts", F.lit(0)).alias("contacts"))


def reach_any_period(spark: SparkSession, root: str, lengths: Sequence[int] = (1, 7, 30), out: str | None = None) -> DataFrame:
    """Store the reach of each day, and answer from that for every day, week and thirty days."""
    runs = latest_runs(read_table(spark, root, "flow_runs"), [F.col("contact.uuid").alias("contact_uuid"), "created_on"])
    return rolling_reach(write_daily_reach(runs, out or fresh_dir(spark, "daily-reach")), lengths)
