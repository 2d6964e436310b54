"""Contact-change queries: request batches, field updates, group actions and flow starts.

Requests are computed as outbox tables (one row per API request with a JSON
payload) and nothing is sent. Rows that cannot be addressed (a blank phone,
an unknown flow) go to an ``unresolved`` table next to the outbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import phones as P
from runlens.operators import changes as X
from runlens.operators import contacts as C
from runlens.operators.batching import batches
from runlens.plans.exports import current_contacts
from runlens.session import fresh_dir
from runlens.sources.sinks import write_outbox, write_table
from runlens.sources.tables import read_table

STATUS_SHEET = "estatus"
STATUS_FIELDS = ("rp_ispregnant", "rp_isvocal_decl", "rp_duedate", "rp_auxBB")
DEFAULT_STAMP = "15/03/2026"
DEFAULT_GROUP = "PREGNANT"
#: Contact fields that call for joining and leaving that group.
ADDED_FLAG, REMOVED_FLAG = "rp_ispregnant", "rp_ispuerperium"
DEFAULT_FLOW = "incentivesCollect5"
FLOW_START_GROUP = "T2"


def memberships(spark: SparkSession, root: str) -> DataFrame:
    return C.group_memberships(current_contacts(spark, root, ["groups"]))


def batch_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Each group's members, by uuid, cut into consecutive batches of at most 100."""
    return batches(memberships(spark, root), ["group_name"], ["uuid", "group_uuid"], "uuid")


def status_requests(spark: SparkSession, root: str, stamp: str | None = DEFAULT_STAMP) -> DataFrame:
    rows = read_table(spark, root, "roster_sheet").where(F.col("sheet") == F.lit(STATUS_SHEET))
    return X.field_updates(rows, STATUS_FIELDS, P.normalize_phone("phone", P.TEL_52), stamp)


def field_updates(spark: SparkSession, root: str, stamp: str | None = DEFAULT_STAMP,
                  out: str | None = None) -> DataFrame:
    """One field-update request per status-roster row; blank-phone rows go to ``unresolved``."""
    out = out or fresh_dir(spark, "field_updates")
    rows = read_table(spark, root, "roster_sheet").where(F.col("sheet") == F.lit(STATUS_SHEET))
    blank = rows.where(P.normalize_phone("phone", P.TEL_52) == F.lit(""))
    write_table(blank.select("row_no", "sheet", "phone", F.lit("blank_phone").alias("reason")), f"{out}/unresolved")
    requests = X.field_updates(rows, STATUS_FIELDS, P.normalize_phone("phone", P.TEL_52), stamp)
    outbox = write_outbox(requests, f"{out}/outbox", X.field_update_payload(requests), "field_update")
    return outbox.select("row_no", "urns", "fields")


def apply_field_updates(spark: SparkSession, root: str) -> DataFrame:
    return X.apply_field_updates(status_requests(spark, root), current_contacts(spark, root, ["urns", "fields"]))


def _flagged(spark: SparkSession, root: str, field: str) -> DataFrame:
    flag = F.try_element_at("fields", F.lit(field)).alias("flag")
    return current_contacts(spark, root, [flag]).where(F.col("flag") == F.lit("1")).select("uuid")


def group_additions(spark: SparkSession, root: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Add contacts flagged pregnant to ``group``, in batches of at most 100."""
    return X.group_requests(_flagged(spark, root, ADDED_FLAG), group, "add")


def group_removals(spark: SparkSession, root: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Remove contacts flagged in puerperium from ``group``, in batches of at most 100."""
    return X.group_requests(_flagged(spark, root, REMOVED_FLAG), group, "remove")


def apply_group_actions(spark: SparkSession, root: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Members of ``group`` after the additions and then the removals, each applied without cutting batches first."""
    start = memberships(spark, root).where(F.col("group_name") == F.lit(group)).select("uuid").distinct()
    return X.apply_group_actions(start, [
        _flagged(spark, root, field).select(F.array("uuid").alias("contacts"), F.lit(action).alias("action"))
        for field, action in ((ADDED_FLAG, "add"), (REMOVED_FLAG, "remove"))])


def resolve_flow_uuid(spark: SparkSession, root: str, name: str) -> str | None:
    """uuid of the newest catalogue flow called exactly ``name`` (a one-row lookup)."""
    row = C.flow_by_name(read_table(spark, root, "flow_list")).where(F.col("name") == F.lit(name)).first()
    return row.uuid if row else None


def flow_starts(spark: SparkSession, root: str, flow: str = DEFAULT_FLOW, group: str = FLOW_START_GROUP,
                out: str | None = None) -> DataFrame:
    """Start ``flow`` for the members of ``group``; an unknown flow name is reported, not started."""
    out = out or fresh_dir(spark, "flow_starts")
    flow_uuid = resolve_flow_uuid(spark, root, flow)
    members = memberships(spark, root).where(F.col("group_name") == F.lit(group)).select("uuid")
    if flow_uuid is None:
        unresolved = spark.createDataFrame([(flow, "unknown_flow")], "name string, reason string")
        write_table(unresolved, f"{out}/unresolved")
        members = members.limit(0)
    requests = X.flow_start_requests(members, F.lit(flow_uuid).cast("string"))
    outbox = write_outbox(requests, f"{out}/outbox", X.flow_start_payload(), "flow_start")
    return outbox.select("flow_uuid", "batch_no", "contacts", "restart_participants")
