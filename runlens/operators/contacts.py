"""Contacts, groups, flows and rosters: lookups with join semantics.

Rosters are small next to the contact base, but both grow with the
programme, so phone resolution is a shuffled equi-join (adaptive execution
turns it into a broadcast when the roster side is small at run time). The
clinic list and the flow catalogue are catalogues and are broadcast after a
size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.versions import latest_versions

# Audience of the failed-message export: contacts in any of these groups.
FAILED_MESSAGE_AUDIENCE = (
    "PUERPERIUM", "PREGNANT", "ALTOPD", "Muerte", "AUXVO",
    "SE-T Pregnancy", "SE-T Baby", "SE-C Pregnancy", "SE-C Baby",
)


def latest_contacts(records: DataFrame, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """Current version of each contact uuid."""
    return latest_versions(records, "uuid", columns=columns)


def group_memberships(contacts: DataFrame) -> DataFrame:
    """One row per (contact, group uuid) listed in the contact's groups.

    A group listed twice on one contact gives one row, with the name listed first.
    """
    listed = contacts.select("uuid", F.posexplode("groups").alias("pos", "g"))
    return (listed.groupBy("uuid", F.col("g.uuid").alias("group_uuid"))
            .agg(F.min_by("g.name", "pos").alias("group_name")))


def in_groups(contacts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Contacts with a group named exactly one of ``names`` (case and spaces count)."""
    wanted = F.array(*[F.lit(n) for n in names])
    return contacts.where(F.exists("groups", lambda g: F.array_contains(wanted, g["name"])))


def contacts_in_group(contacts: DataFrame, name: str) -> DataFrame:
    return in_groups(contacts, [name]).select("uuid")


def union_groups(contacts: DataFrame, names: Sequence[str] = FAILED_MESSAGE_AUDIENCE) -> DataFrame:
    """Distinct contacts of several groups (one row per contact, however many groups)."""
    return in_groups(contacts, names).select("uuid")


def phone_directory(contacts: DataFrame) -> DataFrame:
    """(phone, uuid) of contacts with a phone; blank phones never match anything."""
    return contacts.where(F.col("phone").isNotNull() & (F.col("phone") != "")).select(
        F.col("phone").alias("_phone"), F.col("uuid"))


def resolve_by_phone(rows: DataFrame, contacts: DataFrame, phone_col: str = "phone") -> DataFrame:
    """Left join rows to every contact whose phone equals ``phone_col``.

    Adds ``uuid`` (null when nothing matches; a blank phone never matches). A
    phone shared by several contacts gives one row per contact. Rows without a phone, of which
    there may be very many, stay out of the join, where all would meet in one task.
    """
    has_phone = F.coalesce(F.col(phone_col) != "", F.lit(False))
    joined = rows.where(has_phone).join(phone_directory(contacts), F.col(phone_col) == F.col("_phone"), "left")
    return joined.drop("_phone").unionByName(rows.where(~has_phone).withColumn("uuid", F.lit(None).cast("string")))


def enrich_treatment_arm(roster: DataFrame, clinics: DataFrame, key: str = "ext_clues",
                         out: str = "ext_cl_treatmentarm") -> DataFrame:
    """Add the clinic's treatment arm; a blank key never matches.

    A clinic listed several times gives one row per listing.
    """
    arms = clinics.select(F.col("clues").alias("_clues"),
                                            F.col("cl_treatmentArm").alias(out))
    return roster.join(arms, (F.col(key) == F.col("_clues")) & (F.col(key) != ""), "left").drop("_clues")


def flow_by_name(flow_list: DataFrame) -> DataFrame:
    """name -> uuid of the catalogue; the newest flow wins, then the smallest uuid."""
    return flow_list.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min_by("uuid", F.struct((-F.unix_micros("created_on")).alias("newest"), "uuid")).alias("uuid"))


def resolve_flow_ids(names: DataFrame, flow_list: DataFrame, name_col: str = "name") -> DataFrame:
    """Add the ``uuid`` of each flow name (exact match; null when unknown)."""
    lookup = flow_by_name(flow_list).withColumnRenamed("name", "_name")
    return names.join(lookup, F.col(name_col) == F.col("_name"), "left").drop("_name")
