"""What the queries send through their shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from runlens.plans import changes, run_steps, tables
from runlens.sources.tables import read_table


@pytest.mark.parametrize("job, column", [
    (run_steps.run_visits, "path"), (tables.scrub_text, "text"), (tables.to_printable_ascii, "text"),
    (tables.resolve_contact_ids, "phone"), (changes.memberships, "groups")])
def test_latest_versions_carry_only_needed_columns(spark, sf0001, job, column):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    carried = re.findall(r"max_by\(struct\((.*?)\), struct\(modified_on", plan)
    assert carried and all(re.fullmatch(rf"{column}, {column}#\d+L?", c) for c in carried), carried


def test_each_table_is_scanned_once_for_the_summary(spark, sf0001):
    from runlens.plans.reports import load_summary

    plan = load_summary(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    # Three tables are read for the requests and the group members, too.
    assert plan.count("Relation [") <= 11 + 2


def test_keys_of_names_are_never_broadcast(spark):
    from runlens.plans.matching import similar_names

    names = spark.createDataFrame([("maria lopez",), ("mario lopez",)], "name string")
    plan = similar_names(names, names)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan and "Broadcast" not in plan


def test_runs_of_slices_are_dealt_out_once_before_they_become_steps(spark, sf0001):
    from runlens.plans.incremental import _slice_steps

    runs = read_table(spark, sf0001, "flow_runs").withColumn("slice_no", F.lit(1).cast("bigint"))
    steps = _slice_steps(runs, read_table(spark, sf0001, "flow_defs"), 1, 1)
    plan = steps._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(id#", plan)) == 1
