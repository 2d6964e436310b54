"""Flat exports of the landed platform records, and contact/message lookups.

Each export keeps the current version of every record, flattens it to the
platform's CSV layout, writes UTF-8 CSV with a header (replacing the previous
export) and returns the export read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import contacts as C
from runlens.operators import messages as M
from runlens.operators.flatten import flat_cells, flatten
from runlens.operators.runs import latest_runs, run_steps
from runlens.operators.versions import latest_in_range, version_counts
from runlens.plans.run_steps import export_runs
from runlens.session import fresh_dir
from runlens.sources.csv import publish_csv
from runlens.sources.sinks import write_table
from runlens.sources.tables import read_table

# Fixed layout of the contacts export: URNs and groups kept per contact.
CONTACT_URNS = 2
CONTACT_GROUPS = 4

INBOX_FOLDER = "inbox"
DEFAULT_FLOW = "incentivesCollect5"
DEFAULT_GROUP = "PREGNANT"


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or fresh_dir(spark, job)


def current_contacts(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return C.latest_contacts(read_table(spark, root, "contact_records"), columns)


def current_messages(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return M.latest_messages(read_table(spark, root, "msg_records"), columns)


# Column order of the programme's contact fields in the contacts export; keys the
# catalogue adds later follow in name order.
FIELD_ORDER = (
    "rp_name", "rp_duedate", "rp_apptdate", "rp_ispregnant", "rp_ispuerperium", "rp_isaux_decl",
    "rp_isvocal_decl", "rp_prosperapal", "rp_auxbb", "ext_clues", "ext_folio", "ext_cl_treatmentarm",
    "rp_datemodified", "rp_weeks",
)


def field_keys(spark: SparkSession, root: str) -> list[str]:
    """The programme's field keys in the export's order, then those that the contact-field catalogue (a small table) adds."""
    keys = {r.key for r in read_table(spark, root, "contact_fields").select("key").distinct().collect() if r.key is not None}
    return [*FIELD_ORDER, *sorted(keys - set(FIELD_ORDER))]


def contacts_frame(spark: SparkSession, root: str, after: str | None = None, before: str | None = None) -> DataFrame:
    contacts = latest_in_range(read_table(spark, root, "contact_records"), "uuid", after, before).drop("fetched_on")
    return flatten(contacts, widths={"urns": CONTACT_URNS, "groups": CONTACT_GROUPS},
                   keys={"fields": field_keys(spark, root)})


def export_contacts(spark: SparkSession, root: str, out: str | None = None, after: str | None = None,
                    before: str | None = None) -> DataFrame:
    """Current contacts as one wide table: URNs, groups and every catalogued field."""
    return publish_csv(contacts_frame(spark, root, after, before), _out(spark, "export_contacts", out))


def export_fields(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    fields = read_table(spark, root, "contact_fields").select("key", "label", "value_type")
    return publish_csv(fields, _out(spark, "export_fields", out))


def flows_frame(spark: SparkSession, root: str) -> DataFrame:
    flows = read_table(spark, root, "flow_list")
    return flatten(flows, widths={"labels": 1}).select(
        "uuid", "name", "archived", "labels_0", "expires", "created_on")


def export_flows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The flow catalogue; names are kept exactly as listed."""
    return publish_csv(flows_frame(spark, root), _out(spark, "export_flows", out))


def export_groups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    groups = read_table(spark, root, "contact_groups").select("uuid", "name", "query", "count")
    return publish_csv(groups, _out(spark, "export_groups", out))


def messages_frame(spark: SparkSession, root: str, after: str | None = None, before: str | None = None,
                   folder: str | None = None, statuses: Sequence[str] | None = None) -> DataFrame:
    latest = latest_in_range(read_table(spark, root, "msg_records"), "id", after, before)
    return M.message_rows(M.select_messages(latest, folder, statuses))


def export_messages(spark: SparkSession, root: str, out: str | None = None, after: str | None = None,
                    before: str | None = None, folder: str | None = None,
                    statuses: Sequence[str] | None = None) -> DataFrame:
    """Current messages, flattened, text scrubbed of delimiters and CR LF pairs."""
    return publish_csv(messages_frame(spark, root, after, before, folder, statuses), _out(spark, "export_messages", out))


def export_time_range(spark: SparkSession, root: str, after: str | None = "2026-03-01T00:00:00Z",
                      before: str | None = "2026-04-01T00:00:00Z", folder: str | None = INBOX_FOLDER,
                      statuses: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    """Export the runs, contacts and messages last modified in a range; return each record with its number of rows.

    A record belongs to the range that holds its latest version, so adjoining ranges share none.
    """
    out = _out(spark, "export_time_range", out)
    runs = export_runs(spark, root, f"{out}/runs", after=after, before=before)
    contacts = export_contacts(spark, root, f"{out}/contacts", after, before)
    messages = export_messages(spark, root, f"{out}/messages", after, before, folder, statuses)
    counts = [df.groupBy(F.lit(name).alias("export"), F.col(key).cast("string").alias("record"), "modified_on").agg(
        F.count(F.lit(1)).alias("rows")) for name, df, key in [
            ("runs", runs, "id"), ("contacts", contacts, "uuid"), ("messages", messages, "id")]]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def flatten_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the current runs as a flat table with a column for every name in the data; return its filled cells."""
    out = _out(spark, "flatten_records", out)
    latest = write_table(latest_runs(read_table(spark, root, "flow_runs")).drop("fetched_on"), f"{out}/nested")
    write_table(flatten(latest), f"{out}/flat")
    return flat_cells(latest, "id")


def failed_messages_frame(spark: SparkSession, root: str) -> DataFrame:
    audience = C.union_groups(current_contacts(spark, root, ["groups"]))
    failed = M.select_messages(current_messages(spark, root), statuses=M.FAILURE_STATUSES)
    failed = failed.join(audience, F.col("contact.uuid") == F.col("uuid"), "left_semi")
    return M.message_rows(failed)


def export_failed_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Failed or errored messages of contacts in the audience groups."""
    return publish_csv(failed_messages_frame(spark, root), _out(spark, "export_failed_messages", out))


def flow_runs_frame(spark: SparkSession, root: str, name: str = DEFAULT_FLOW) -> DataFrame:
    flow = C.flow_by_name(read_table(spark, root, "flow_list")).where(F.col("name") == F.lit(name))
    runs = latest_runs(read_table(spark, root, "flow_runs"))
    chosen = runs.join(flow.select(F.col("uuid").alias("_flow")), F.col("flow.uuid") == F.col("_flow"), "left_semi")
    return run_steps(chosen, read_table(spark, root, "flow_defs"), already_latest=True)


def export_flow_runs(spark: SparkSession, root: str, name: str = DEFAULT_FLOW,
                     out: str | None = None) -> DataFrame:
    """Run steps of the flow called ``name`` (the newest of that name), written to ``runs`` under ``out``.

    A name that the catalogue doesn't know gives no steps and is reported in ``unknown_flows`` there.
    """
    out = _out(spark, "export_flow_runs", out)
    write_table(unknown_flow_names(spark, root, [name]), f"{out}/unknown_flows")
    return publish_csv(flow_runs_frame(spark, root, name), f"{out}/runs")


def unknown_flow_names(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """The requested flow names that the catalogue doesn't know."""
    wanted = spark.createDataFrame([(n,) for n in names], "name string")
    return wanted.join(read_table(spark, root, "flow_list").select("name"), "name", "left_anti")


def refresh_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh every export, flows first, each to its own folder; report row counts."""
    base = _out(spark, "refresh_all", out)
    flows = export_flows(spark, root, f"{base}/flows")
    runs = export_runs(spark, root, f"{base}/runs")
    messages = export_messages(spark, root, f"{base}/messages")
    inbox = publish_csv(messages.where(F.col("folder") == F.lit(INBOX_FOLDER)), f"{base}/inbox_messages")
    failed = export_failed_messages(spark, root, f"{base}/failed_messages")
    contacts = export_contacts(spark, root, f"{base}/contacts")
    counts = [(name, df) for name, df in [("flows", flows), ("runs", runs), ("messages", messages),
                                          ("inbox_messages", inbox), ("failed_messages", failed),
                                          ("contacts", contacts)]]
    out_df = None
    for name, df in counts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out_df = one if out_df is None else out_df.unionByName(one)
    return out_df


def latest_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each contact and how many distinct versions were seen."""
    records = read_table(spark, root, "contact_records")
    latest = C.latest_contacts(records, ["phone", "name", "created_on", "modified_on"])
    versions = version_counts(records, "uuid")
    return latest.join(versions, "uuid").select(
        "uuid", "phone", "name", "created_on", "modified_on", "n_versions")


def group_memberships(spark: SparkSession, root: str) -> DataFrame:
    return C.group_memberships(current_contacts(spark, root, ["groups"]))


def contacts_in_group(spark: SparkSession, root: str, name: str = DEFAULT_GROUP) -> DataFrame:
    return C.contacts_in_group(current_contacts(spark, root, ["groups"]), name)


def union_groups(spark: SparkSession, root: str) -> DataFrame:
    return C.union_groups(current_contacts(spark, root, ["groups"]))


def messages_of_contacts(spark: SparkSession, root: str, name: str = DEFAULT_GROUP) -> DataFrame:
    """Every current message of the contacts in group ``name``."""
    members = C.contacts_in_group(current_contacts(spark, root, ["groups"]), name)
    messages = current_messages(spark, root, ["contact"])
    return messages.join(members, F.col("contact.uuid") == F.col("uuid"), "left_semi").select(
        "id", F.col("contact.uuid").alias("contact_uuid"))


def resolve_flow_ids(spark: SparkSession, root: str) -> DataFrame:
    """Flow names seen in the runs, resolved to catalogue uuids."""
    names = (read_table(spark, root, "flow_runs").select(F.col("flow.name").alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    return C.resolve_flow_ids(names, read_table(spark, root, "flow_list")).select("name", "uuid")
