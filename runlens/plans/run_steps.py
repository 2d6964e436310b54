"""Run-step jobs: the flagship export and its building blocks as queries.

Each job takes ``(spark, root)`` where ``root`` is the folder of landed
tables, and returns a DataFrame. Jobs that publish a file also write it, under
``out`` or a fresh folder in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import runs as R
from runlens.operators.versions import latest_in_range
from runlens.session import fresh_dir
from runlens.sources.csv import read_csv, write_csv
from runlens.sources.schemas import run_steps_schema
from runlens.sources.tables import read_table


def _latest(spark: SparkSession, root: str, *columns: str | Column) -> DataFrame:
    return R.latest_runs(read_table(spark, root, "flow_runs"), columns)


def _defs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_defs")


def run_steps_frame(spark: SparkSession, root: str, language: str = "spa",
                    keep_unknown_flows: bool = False, after: str | None = None, before: str | None = None) -> DataFrame:
    """The run-steps table computed from the landed runs, not yet written."""
    latest = latest_in_range(read_table(spark, root, "flow_runs"), "id", after, before)
    return R.run_steps(latest, _defs(spark, root), language, keep_unknown_flows, already_latest=True)


def export_runs(spark: SparkSession, root: str, out: str | None = None, language: str = "spa",
                keep_unknown_flows: bool = False, after: str | None = None, before: str | None = None) -> DataFrame:
    """Nested runs to ordered, labelled steps with mistake counts and durations.

    Writes the steps as UTF-8 CSV with a header to ``out`` and returns the
    table read back from it. ``after`` and ``before`` restrict it to runs last modified between them.
    """
    out = out or fresh_dir(spark, "export_runs")
    write_csv(run_steps_frame(spark, root, language, keep_unknown_flows, after, before), out)
    return read_csv(spark, out, run_steps_schema())


def _groups(spark: SparkSession, root: str, path: str | Column = "path", values: str | Column = "values") -> DataFrame:
    """Nodes of the current runs, of whose header only the flow is known."""
    return R.node_groups(_latest(spark, root, "flow", path, values), F.struct(F.col("flow.uuid").alias("flow_uuid")))


def _answers(spark: SparkSession, root: str) -> DataFrame:
    return R.answers(_groups(spark, root, path=F.slice("path", 1, 0).alias("path")))


def run_visits(spark: SparkSession, root: str) -> DataFrame:
    return R.visits(_latest(spark, root, "path"))


def run_answers(spark: SparkSession, root: str) -> DataFrame:
    return _answers(spark, root)


def first_visits(spark: SparkSession, root: str) -> DataFrame:
    no_answers = F.map_filter("values", lambda label, answer: F.lit(False)).alias("values")
    return R.first_visits(_groups(spark, root, values=no_answers))


def count_mistakes(spark: SparkSession, root: str) -> DataFrame:
    return R.count_mistakes(_groups(spark, root))


def classify_steps(spark: SparkSession, root: str) -> DataFrame:
    return R.classify_steps(_groups(spark, root)).drop("h", "first_pos")


def scan_flow_nodes(spark: SparkSession, root: str) -> DataFrame:
    return R.flow_nodes(_defs(spark, root))


def localize_text(spark: SparkSession, root: str, language: str = "spa") -> DataFrame:
    return R.localized_nodes(R.flow_nodes(_defs(spark, root)), language).drop("type")


def _sequenced(spark: SparkSession, root: str) -> DataFrame:
    return R.sequence_steps(R.labelled_steps(_groups(spark, root), _defs(spark, root)))


def label_steps(spark: SparkSession, root: str) -> DataFrame:
    labelled = R.labelled_steps(_groups(spark, root), _defs(spark, root))
    return labelled.where("kept").select("id", "node", "origin", "type", "text")


def order_steps(spark: SparkSession, root: str) -> DataFrame:
    return _sequenced(spark, root).where("kept").select("id", "node", "order")


def step_time(spark: SparkSession, root: str) -> DataFrame:
    return _sequenced(spark, root).where("kept").select("id", "node", "step_time")


def run_time(spark: SparkSession, root: str) -> DataFrame:
    """Duration of each run from its first to its last kept step (null without steps)."""
    per_run = _sequenced(spark, root).groupBy("id").agg(F.max("run_time").alias("run_time"))
    return per_run


def clean_answers(spark: SparkSession, root: str) -> DataFrame:
    return _answers(spark, root).select(
        "id", "node", F.coalesce(F.col("value"), F.lit("")).alias("value"))
