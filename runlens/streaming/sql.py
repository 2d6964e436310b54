"""Reference SQL (DuckDB dialect) for the streaming loads: their final state equals the batch exports."""

from runlens.plans.analytics_sql import FLOW_DAILY_ACTIVITY
from runlens.plans.conversations_sql import UNREACHABLE_CONTACTS
from runlens.plans.exports_sql import EXPORT_MESSAGES, LATEST_CONTACTS
from runlens.plans.run_steps_sql import EXPORT_RUNS

STREAM_RUNS = EXPORT_RUNS
STREAM_MESSAGES = EXPORT_MESSAGES
STREAM_FLOW_DAILY_ACTIVITY = FLOW_DAILY_ACTIVITY
STREAM_CONTACTS_SNAPSHOT = f"WITH {LATEST_CONTACTS}\nSELECT uuid, phone, name, modified_on FROM lc"
STREAM_UNREACHABLE_CONTACTS = UNREACHABLE_CONTACTS
