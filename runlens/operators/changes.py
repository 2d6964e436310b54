"""Contact changes computed as outbox tables: field updates, group actions, flow starts.

Nothing here talks to the platform. Each request is one row with typed
columns and a JSON ``payload`` in the shape the platform's API takes, and
the documented effect of applying the requests can be computed as a table
too (:func:`apply_field_updates`, :func:`apply_group_actions`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.batching import batches

STAMP_FIELD = "rp_datemodified"


def _fields_map(fields: Sequence[str] | Mapping[str, str]) -> Column:
    """Map of field name -> cell; a mapping renames column -> field."""
    pairs = fields.items() if isinstance(fields, Mapping) else [(f, f) for f in fields]
    return F.create_map(*[x for column, field in pairs for x in (F.lit(field), F.col(column))])


def field_updates(rows: DataFrame, fields: Sequence[str] | Mapping[str, str], urn: str | Column,
                  stamp: str | Column | None = None, key: str = "row_no") -> DataFrame:
    """One update request per row: ``urns`` = [urn] and the non-blank ``fields``.

    Cells that are null or '' are skipped ('0' and ' ' are kept). A row with
    nothing left, or with a blank urn, gives no request. With ``stamp``, the
    request also sets ``rp_datemodified`` (replacing any such key).
    """
    urn_col = F.col(urn) if isinstance(urn, str) else urn
    present = F.map_filter(_fields_map(fields), lambda k, v: v.isNotNull() & (v != F.lit("")))
    requests = rows.select(F.col(key), urn_col.alias("_urn"), present.alias("fields"), F.lit(stamp).alias("_stamp")).where(
        (F.size("fields") > 0) & urn_col.isNotNull() & (F.col("_urn") != F.lit("")))
    if stamp is not None:
        kept = F.map_filter("fields", lambda k, v: k != F.lit(STAMP_FIELD))
        requests = requests.withColumn("fields", F.map_concat(kept, F.create_map(F.lit(STAMP_FIELD), F.col("_stamp"))))
    return requests.select(key, F.array("_urn").alias("urns"), "fields")


def field_update_payload(requests: DataFrame) -> Column:
    return F.to_json(F.struct("urns", "fields"))


def apply_field_updates(requests: DataFrame, contacts: DataFrame, order: str = "row_no") -> DataFrame:
    """The effect of the requests, applied in ``order``, on the current contacts.

    One row per (urn, contact holding that urn), or one row with a null uuid
    when no contact has it (a contact to create). ``fields`` is the contact's
    map with each requested key set to the last requested value.
    """
    entries = requests.select(order, F.col("urns")[0].alias("urn"), F.explode("fields").alias("key", "value"))
    last = entries.groupBy("urn", "key").agg(F.max_by("value", order).alias("value"))
    updates = last.groupBy("urn").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("upd"))
    holders = contacts.select(F.explode(F.array_distinct("urns")).alias("urn"), "uuid",
                              F.col("fields").alias("current"))
    joined = updates.join(holders, "urn", "left")
    kept = F.map_filter(F.coalesce(F.col("current"), F.create_map().cast("map<string,string>")),
                        lambda k, v: ~F.array_contains(F.map_keys("upd"), k))
    return joined.select("urn", "uuid", F.map_concat(kept, F.col("upd")).alias("fields"))


def group_requests(members: DataFrame, group: str, action: str, order_cols: Sequence[str] = ("uuid",),
                   item: str = "uuid", size: int = 100) -> DataFrame:
    """Batched add/remove requests for one group: (action, group, batch_no, contacts)."""
    cut = batches(members.withColumn("_target", F.lit(group)), ["_target"], list(order_cols), item, size)
    return cut.select(F.lit(action).alias("action"), F.col("_target").alias("group"), "batch_no", "contacts")


def group_payload() -> Column:
    return F.to_json(F.struct("contacts", "action", "group"))


def apply_group_actions(start: DataFrame, actions: Sequence[DataFrame]) -> DataFrame:
    """Members after applying request tables in sequence; the last action on a contact decides.

    ``start`` lists current member uuids; each action table has ``action``
    and ``contacts`` columns.
    """
    steps = [start.select("uuid", F.lit(0).alias("seq"), F.lit("add").alias("action"))]
    for i, requests in enumerate(actions, start=1):
        steps.append(requests.select(F.explode("contacts").alias("uuid"), F.lit(i).alias("seq"), "action"))
    history = steps[0]
    for more in steps[1:]:
        history = history.unionByName(more)
    final = history.groupBy("uuid").agg(F.max_by("action", "seq").alias("action"))
    return final.where(F.col("action") == F.lit("add")).select("uuid")


def flow_start_requests(members: DataFrame, flow_uuid: Column, size: int = 100) -> DataFrame:
    """Batched flow starts restarting participants: (flow_uuid, batch_no, contacts, restart)."""
    cut = batches(members.withColumn("_flow", flow_uuid), ["_flow"], ["uuid"], "uuid", size)
    return cut.select(F.col("_flow").alias("flow_uuid"), "batch_no", "contacts",
                      F.lit(True).alias("restart_participants"))


def flow_start_payload() -> Column:
    return F.to_json(F.struct(F.col("flow_uuid").alias("flow"), "contacts", "restart_participants"))
