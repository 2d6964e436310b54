"""Each query against its reference SQL on the sample tables and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys; the sample at the
smallest scale keeps the run short.
"""

from __future__ import annotations

import os

import pytest

from oracle import diff, duck
from runlens.plans import (analytics, analytics_sql, changes, changes_sql, cohorts, cohorts_sql, conversations,
                           conversations_sql, enrolment, enrolment_sql, exports, exports_sql, incremental,
                           incremental_sql, matching, matching_sql, reach, reach_sql, reports, reports_sql, run_steps,
                           run_steps_sql, tables, tables_sql)

PAIRS = [(run_steps, run_steps_sql), (exports, exports_sql), (tables, tables_sql), (analytics, analytics_sql),
         (changes, changes_sql), (enrolment, enrolment_sql), (reports, reports_sql),
         (incremental, incremental_sql), (cohorts, cohorts_sql), (conversations, conversations_sql),
         (matching, matching_sql), (reach, reach_sql)]
RENAMED = {"latest_contacts": "LATEST_CONTACTS_Q"}
NAMES = [
    "export_runs", "run_visits", "run_answers", "first_visits", "count_mistakes", "classify_steps",
    "scan_flow_nodes", "label_steps", "localize_text", "order_steps", "step_time", "run_time", "clean_answers",
    "export_contacts", "export_fields", "export_flows", "export_groups", "export_messages",
    "export_failed_messages", "export_flow_runs", "refresh_all", "latest_contacts", "group_memberships",
    "contacts_in_group", "union_groups", "messages_of_contacts", "resolve_flow_ids", "blank_and_strip",
    "normalize_phones", "convert_urns", "blank_bad_dates", "scrub_text", "to_printable_ascii", "fold_accents",
    "reformat_dates", "filter_entry_date", "filter_time_range", "filter_attributes", "unresponded_runs",
    "filter_local_day", "filter_incomplete", "enrich_treatment_arm", "resolve_contact_ids", "head_tail",
    "slice_by_day", "high_water_mark", "node_mistake_summary", "answer_category_counts",
    "flow_completion_summary", "flow_daily_activity", "step_time_quantiles", "approx_contacts_per_flow",
    "node_dropoff", "message_status_daily", "contact_activity", "batch_contacts", "field_updates",
    "apply_field_updates", "group_additions", "group_removals", "apply_group_actions", "flow_starts",
    "enroll_remote", "enroll_captured", "update_status", "move_cohort", "unresolved_roster_rows",
    "assign_cohorts", "field_report", "missing_data_worklist", "append_worklist", "load_summary",
    "append_new_runs", "upsert_runs", "append_table", "catch_up_runs_by_day",
    "message_sessions", "contact_state_at_run", "arm_effects", "match_unresolved_rows", "reach_any_period",
    "process_contacts", "reconcile_training_signups",
]


def _lookup(name):
    for jobs, sqls in PAIRS:
        if hasattr(jobs, name):
            return getattr(jobs, name), getattr(sqls, RENAMED.get(name, name.upper()))
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    job, sql = _lookup(name)
    problem = diff(job(spark, root), con, sql)
    assert not problem, problem
