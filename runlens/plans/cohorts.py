"""Cohort groups over time, whether they are the ones that contacts should be in, and how the arms compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions import phones as P
from runlens.operators.runs import latest_runs
from runlens.operators.timeline import greatest_before
from runlens.plans.enrolment import ARM, MOVE_COHORT, cohort_rules
from runlens.plans.exports import current_contacts
from runlens.sources.tables import read_table

AUDITED = ("PREGNANT", "spillovers", "PUERPERIUM", "T1", "T2", "T3", "NOT3")
#: Groups that follow from the treatment arm; a contact moved to T3 has no other of them.
ARM_GROUPS = ("T1", "T2", "T3", "NOT3")
RULE_FIELDS = ("rp_ispregnant", "rp_prosperapal", "rp_isaux_decl", "rp_isvocal_decl", "rp_ispuerperium", ARM)


def audit_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose cohort groups differ from those that their fields and the rescue roster call for."""
    contacts = current_contacts(spark, root, [
        "phone", F.col("groups.name").alias("names"),
        *[F.try_element_at("fields", F.lit(f)).alias(f) for f in RULE_FIELDS]])
    rescued = read_table(spark, root, "roster_sheet").where(F.col("sheet") == MOVE_COHORT.sheet).select(
        P.normalize_phone("phone", MOVE_COHORT.prefix).alias("phone")).where("phone != ''")
    moved = contacts.join(rescued, "phone", "left_semi").select("uuid", F.lit(True).alias("moved"))
    is_moved, rules = F.coalesce("moved", F.lit(False)), cohort_rules()
    due = {g: F.when(is_moved, F.lit(g == "T3")).otherwise(rules[g]) if g in ARM_GROUPS else rules[g] for g in AUDITED}
    in_group = {g: F.coalesce(F.array_contains("names", g), F.lit(False)) for g in AUDITED}
    problems = F.array(*[
        F.when(F.coalesce(due[g], F.lit(False)) != in_group[g], F.struct(
            F.lit(g).alias("group_name"), F.when(in_group[g], "unexpected").otherwise("missing").alias("problem")))
        for g in AUDITED])
    return contacts.join(moved, "uuid", "left").select("uuid", F.explode(F.array_compact(problems)).alias("p")).select("uuid", "p.*")


def contact_versions(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The successive versions of each contact, one for each modification time, with these ``columns``."""
    return read_table(spark, root, "contact_records").groupBy("uuid", "modified_on").agg(
        F.max_by(F.struct(*columns), "fetched_on").alias("v")).select("uuid", "modified_on", "v.*")


def cohort_membership_history(spark: SparkSession, root: str) -> DataFrame:
    """When each contact joined and left each group, from its successive versions."""
    versions = contact_versions(spark, root, "groups")
    in_order = Window.partitionBy("uuid").orderBy("modified_on")
    numbered = versions.select("uuid", "modified_on", "groups", F.row_number().over(in_order).alias("no"),
                               F.lead("modified_on").over(in_order).alias("next"))
    members = numbered.select("uuid", "modified_on", "no", "next", F.explode("groups").alias("g")).where(
        F.col("g.uuid").isNotNull()).groupBy("uuid", F.col("g.uuid").alias("group_uuid"), "no").agg(
        F.first("modified_on").alias("modified_on"), F.first("next").alias("next"), F.min("g.name").alias("name"))
    # Within a spell the version's number grows as fast as its rank among those in the group.
    of_group = Window.partitionBy("uuid", "group_uuid").orderBy("no")
    spells = members.withColumn("spell", F.col("no") - F.row_number().over(of_group))
    return spells.groupBy("uuid", "group_uuid", "spell").agg(
        F.max_by("name", "no").alias("group_name"), F.min("modified_on").alias("valid_from"),
        F.max_by("next", "no").alias("valid_to")).drop("spell")


def contact_state_at_run(spark: SparkSession, root: str) -> DataFrame:
    """Each run with the groups and fields that its contact had when the run began.

    The time of the version that held is found first, from times alone. Only then are groups and fields joined.
    """
    runs = latest_runs(read_table(spark, root, "flow_runs"), [F.col("contact.uuid").alias("contact_uuid"), "created_on"])
    versions = contact_versions(spark, root, "groups", "fields")
    modified = read_table(spark, root, "contact_records").select(
        F.lit(None).cast("bigint").alias("id"), F.col("uuid").alias("contact_uuid"), F.col("modified_on").alias("at")).distinct()
    events = modified.unionByName(runs.select("id", "contact_uuid", F.col("created_on").alias("at")))
    # A version made at the instant at which a run began counts; nulls, its missing run id, come first.
    held = greatest_before(events, "contact_uuid", "at", ["at", "id"], F.when(F.col("id").isNull(), F.col("at")), "state_from")
    began = held.where("id IS NOT NULL AND state_from IS NOT NULL").select("id", "state_from")
    names = F.array_sort(F.array_distinct(F.array_compact(F.col("groups.name"))))
    states = versions.select(F.col("uuid").alias("contact_uuid"), F.col("modified_on").alias("state_from"), names.alias("groups"), "fields")
    return runs.join(began, "id", "left").join(states, ["contact_uuid", "state_from"], "left").select(
        "id", "contact_uuid", "created_on", "state_from", "groups", "fields")


def arm_effects(spark: SparkSession, root: str) -> DataFrame:
    """Completed runs of each two treatment arms compared, with 95% intervals.

    Whole clinics share an arm, so the variance is that between clinics. A contact without one is a clinic of its own.
    """
    field = lambda name: F.try_element_at("fields", F.lit(name))
    contacts = current_contacts(spark, root, [field(ARM).alias("arm"), F.nullif(field("ext_clues"), F.lit("")).alias("clinic")]).where(
        F.col("arm").isin("1", "2", "3"))
    runs = latest_runs(read_table(spark, root, "flow_runs"), [F.col("contact.uuid").alias("uuid"), "exit_type"]).groupBy("uuid").agg(
        F.count("*").alias("n"), F.count_if(F.col("exit_type") == "completed").alias("y"))
    alone = F.when(F.col("clinic").isNull(), F.col("uuid")).alias("alone")
    clinics = contacts.join(runs, "uuid").groupBy("arm", "clinic", alone).agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    # One row for each arm.
    rates = clinics.groupBy("arm").agg((F.sum("y") / F.sum("n")).alias("rate"))
    arms = clinics.join(rates, "arm").groupBy("arm", "rate").agg(
        F.count("*").alias("clinics"), F.sum("n").alias("runs"), F.sum((F.col("y") - F.col("rate") * F.col("n")) ** 2).alias("spread"))
    arms = arms.select("arm", "rate", F.when(F.col("clinics") > 1, F.col("clinics") / (F.col("clinics") - 1) * F.col("spread")
                                             / F.col("runs") / F.col("runs")).alias("variance"))
    others = arms.toDF("other_arm", "other_rate", "other_variance")
    difference, margin = F.col("other_rate") - F.col("rate"), 1.96 * F.sqrt(F.col("variance") + F.col("other_variance"))
    return arms.join(others, F.col("arm") < F.col("other_arm")).select(
        "arm", "other_arm", "rate", "other_rate", difference.alias("difference"),
        (difference - margin).alias("low"), (difference + margin).alias("high"))
