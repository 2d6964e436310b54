"""What the roster's field updates change on the contacts, day by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions import dates as D
from runlens.functions import phones as P
from runlens.operators import changes as X
from runlens.operators import contacts as C
from runlens.plans.enrolment import ENROLL_CAPTURED, ENROLL_REMOTE, UPDATE_STATUS
from runlens.plans.exports import current_contacts
from runlens.session import fresh_dir
from runlens.sources.sinks import write_table
from runlens.sources.tables import read_table


def _is_blank(phone: Column) -> Column:
    return F.coalesce(phone == F.lit(""), F.lit(True))


def daily_requests(roster: DataFrame, clinics: DataFrame, out: str) -> DataFrame:
    """One field-update request per dated roster row, written to ``out`` by day; blank phones go to ``unresolved``.

    ``creates`` says whether a request adds a contact that doesn't exist; status rows never do.
    """
    dated = roster.withColumn("day", D.parse_dmy("date")).where(F.col("day").isNotNull()).withColumn(
        "urn", P.normalize_phone("phone", P.TEL_52))
    blank = dated.where(_is_blank(F.col("urn")))
    recipes = (ENROLL_REMOTE, ENROLL_CAPTURED, UPDATE_STATUS)
    write_table(blank.where(F.col("sheet").isin([r.sheet for r in recipes])).select(
        "row_no", "sheet", "phone", F.lit("blank_phone").alias("reason")), f"{out}/unresolved")

    arms = clinics.groupBy("clues").agg(F.max("cl_treatmentArm").alias("cl_treatmentArm"))
    parts = []
    for recipe in recipes:
        rows = dated.where((F.col("sheet") == recipe.sheet) & ~_is_blank(F.col("urn")))
        if recipe.blank_dates:
            rows = rows.withColumns({c: D.blank_bad_date(c) for c in ("rp_duedate", "rp_apptdate")})
        if recipe.clinic_arm:
            rows = C.enrich_treatment_arm(rows, arms)
        parts.append(X.field_updates(rows, recipe.fields, "urn", F.col("date")).withColumn(
            "creates", F.lit(recipe is not UPDATE_STATUS)))
    requests = reduce(DataFrame.unionByName, parts)
    outbox = requests.withColumns({
        "day": D.parse_dmy(F.col("fields")[X.STAMP_FIELD]), "kind": F.lit("field_update"),
        "payload": X.field_update_payload(requests)})
    return write_table(outbox.hint("rebalance", "day"), f"{out}/field_updates", ["day"])


def changed_fields(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Fields whose value at the end of a day differs from that at its start, per contact.

    Requests apply by day and ``row_no`` to every contact (``uuid``, ``urns``, ``fields``) that holds their urn. If
    none does, the first one that creates adds a contact, named by the urn; earlier ones have no effect.
    """
    requests = requests.withColumns({"urn": F.col("urns")[0], "at": F.struct("day", "row_no")})
    holders = contacts.select(F.explode(F.array_distinct("urns")).alias("urn"), "uuid")
    created = requests.where("creates").groupBy("urn").agg(F.min("at").alias("created"))
    applied = requests.join(holders, "urn", "left").join(created, "urn", "left").where(
        F.col("uuid").isNotNull() | (F.col("at") >= F.col("created")))
    values = applied.select("day", "row_no", F.coalesce("uuid", "urn").alias("contact"), F.explode("fields").alias("field", "value"))
    ends = values.groupBy("day", "contact", "field").agg(F.max_by("value", "row_no").alias("new_value"))
    known = contacts.select(F.col("uuid").alias("contact"), F.explode("fields").alias("field", "known"))
    # One row for each day that sets the field.
    before = F.lag("new_value").over(Window.partitionBy("contact", "field").orderBy("day"))
    return (ends.join(known, ["contact", "field"], "left").withColumn("old_value", F.coalesce(before, "known"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("day", "contact", "field", "old_value", "new_value"))


def daily_field_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply each day's field updates to the contacts and report which fields changed that day."""
    out = out or fresh_dir(spark, "daily_field_changes")
    requests = daily_requests(read_table(spark, root, "roster_sheet"), read_table(spark, root, "clinic_list"), out)
    return changed_fields(requests, current_contacts(spark, root, ["urns", "fields"]))
