"""Enrolment recipes: roster sheets to field updates, cohort groups and flow starts.

One generic job, :func:`enrol`, runs every recipe; the four presets differ
only in data (sheet, phone prefix, fields, rules, targets). A recipe:

1. takes the sheet's rows (optionally one entry date), normalises phones and
   optionally blanks bad dates and adds the clinic's treatment arm;
2. writes one field-update request per row to the outbox (first, so new
   contacts exist before they are grouped);
3. resolves rows to contacts by phone; rows without a contact go to
   ``unresolved`` to be fed again later;
4. writes group and flow-start requests, each target's contacts in roster
   order cut into batches of at most 100, numbered ``seq`` across targets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import dates as D
from runlens.functions import phones as P
from runlens.operators import changes as X
from runlens.operators import contacts as C
from runlens.operators.batching import batches, sequence_requests
from runlens.plans.changes import resolve_flow_uuid
from runlens.plans.exports import current_contacts
from runlens.session import fresh_dir
from runlens.sources.sinks import write_outbox, write_table
from runlens.sources.tables import read_table

DEFAULT_DATE = "15/03/2026"
ARM = "ext_cl_treatmentarm"


def cohort_rules() -> dict[str, Column]:
    """Cohort groups and their rules; all compare text exactly, so ' 1' is not '1'."""
    pregnant = F.col("rp_ispregnant") == F.lit("1")
    arm = F.col(ARM)
    return {
        "PREGNANT": pregnant,
        "spillovers": pregnant & (F.col("rp_prosperapal") == "0") & (F.col("rp_isaux_decl") == "0")
        & (F.col("rp_isvocal_decl") == "0"),
        "NOT3": arm.isin("1", "2"),
        "T1": arm == F.lit("1"),
        "T2": arm == F.lit("2"),
        "T3": arm == F.lit("3"),
        "ALL": F.lit(True),
        "PUERPERIUM": F.col("rp_ispuerperium") == F.lit("1"),
    }


@dataclass(frozen=True)
class Target:
    """One request target: a group to add to or remove from, or a flow to start."""

    name: str
    action: str = "add"
    kind: str = "group"
    rule: str | None = None  # cohort rule name; None means every resolved row


@dataclass(frozen=True)
class Recipe:
    sheet: str
    prefix: str
    fields: Sequence[str] = ()
    targets: Sequence[Target] = ()
    filter_date: bool = False
    stamp: bool = True
    blank_dates: bool = False
    clinic_arm: bool = False


# Presets of the enrolment recipes.
ENROLL_REMOTE = Recipe(
    sheet="altas_remotas", prefix=P.TEL_52, filter_date=True, blank_dates=True, clinic_arm=True,
    fields=("rp_name", "rp_duedate", "rp_ispregnant", "rp_isaux_decl", "rp_isvocal_decl", "rp_prosperapal",
            "rp_apptdate", "ext_clues", ARM),
    targets=tuple(Target(g, rule=g) for g in ("PREGNANT", "spillovers", "NOT3", "T1", "T2", "T3")))

ENROLL_CAPTURED = Recipe(
    sheet="capturadas", prefix=P.TEL_52, clinic_arm=True,
    fields=("rp_name", "ext_clues", "ext_folio", ARM),
    targets=tuple(Target(g, rule=g) for g in ("T1", "T2", "T3")))

UPDATE_STATUS = Recipe(
    sheet="estatus", prefix=P.PLUS_52,
    fields=("rp_ispregnant", "rp_isvocal_decl", "rp_duedate", "rp_auxBB"),
    targets=(Target("ALL"), Target("PREGNANT", rule="PREGNANT"), Target("PUERPERIUM", rule="PUERPERIUM")))

MOVE_COHORT = Recipe(
    sheet="rescate", prefix=P.PLUS, stamp=False,
    targets=(Target("incentivesCollect5", action="start", kind="flow_start"), Target("T3"),
             Target("NOT3", action="remove"), Target("T2", action="remove"), Target("T1", action="remove")))

RECIPES = {r.sheet: r for r in (ENROLL_REMOTE, ENROLL_CAPTURED, UPDATE_STATUS, MOVE_COHORT)}


def recipe_rows(spark: SparkSession, root: str, recipe: Recipe, date: str = DEFAULT_DATE) -> DataFrame:
    """The recipe's cleaned roster rows with ``phone_n`` (prefixed phone) and, if asked, the arm."""
    rows = read_table(spark, root, "roster_sheet").where(F.col("sheet") == F.lit(recipe.sheet))
    if recipe.filter_date:
        rows = rows.where(F.col("date") == F.lit(date))
    if recipe.blank_dates:
        rows = rows.withColumns({c: D.blank_bad_date(c) for c in ("rp_duedate", "rp_apptdate")})
    rows = rows.withColumn("phone_n", P.normalize_phone("phone", recipe.prefix))
    if recipe.clinic_arm:
        rows = C.enrich_treatment_arm(rows, read_table(spark, root, "clinic_list"))
    return rows


def _urn(recipe: Recipe) -> Column:
    phone = F.col("phone_n")
    if recipe.prefix.startswith("tel:"):
        return phone
    return F.when(phone == F.lit(""), F.lit("")).otherwise(P.phone_to_urn(phone))


def resolve_rows(rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Rows joined to every contact with the same phone (``uuid`` null when none)."""
    return C.resolve_by_phone(rows.withColumn("_match", P.without_tel("phone_n")), contacts, "_match")


def unresolved(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("uuid").isNull()).select(
        "row_no", "sheet", F.col("_match").alias("phone"),
        F.when(F.col("_match") == F.lit(""), F.lit("blank_phone")).otherwise(F.lit("no_contact")).alias("reason"))


def enrol(spark: SparkSession, root: str, recipe: Recipe, date: str = DEFAULT_DATE,
          out: str | None = None) -> DataFrame:
    """Run one recipe; writes field updates, unresolved rows and requests under ``out``."""
    out = out or fresh_dir(spark, f"enrol_{recipe.sheet}")
    rows = recipe_rows(spark, root, recipe, date)
    if recipe.fields:
        updates = X.field_updates(rows, recipe.fields, _urn(recipe), date if recipe.stamp else None)
        write_outbox(updates, f"{out}/field_updates", X.field_update_payload(updates), "field_update")
    resolved = resolve_rows(rows, current_contacts(spark, root, ["phone"]))
    write_table(unresolved(resolved), f"{out}/unresolved")
    matched = resolved.where(F.col("uuid").isNotNull())

    rules = cohort_rules()
    ranks, order = [], []
    for rank, t in enumerate(recipe.targets, start=1):
        target = t.name
        if t.kind == "flow_start":
            target = resolve_flow_uuid(spark, root, t.name)
            if target is None:
                write_table(spark.createDataFrame([(t.name, "unknown_flow")], "name string, reason string"),
                            f"{out}/unresolved_flows")
                continue
        ranks.append(F.when(F.lit(True) if t.rule is None else rules[t.rule], F.lit(rank)))
        order.append((rank, t.kind, target, t.action))
    targets = spark.createDataFrame(order, "target_rank int, kind string, target string, action string")
    members = matched.select(F.explode(F.array_compact(F.array(*ranks).cast("array<int>"))).alias("target_rank"), "row_no", "uuid")
    cut = batches(members, ["target_rank"], ["row_no", "uuid"], "uuid")
    numbered = sequence_requests(cut, "target_rank")
    requests = numbered.join(F.broadcast(targets), "target_rank").select(
        "seq", "kind", "target", "action", "batch_no", "contacts")
    payload = F.to_json(F.struct(
        "kind", "target", "action", "contacts",
        F.when(F.col("action") == "start", True).alias("restart_participants")))
    return write_outbox(requests, f"{out}/requests", payload, "request").select(
        "seq", "kind", "target", "action", "batch_no", "contacts")


def enroll_remote(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Enrol one day's remote sign-ups: fields, then the six cohort groups."""
    return enrol(spark, root, ENROLL_REMOTE, date)


def enroll_captured(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Enrol the captured roster: four fields, then arm cohorts T1-T3."""
    return enrol(spark, root, ENROLL_CAPTURED, date)


def update_status(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Status roster: four fields, then ALL, PREGNANT and PUERPERIUM."""
    return enrol(spark, root, UPDATE_STATUS, date)


def move_cohort(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Rescue roster: start the incentive flow, add to T3, remove from NOT3, T2 and T1."""
    return enrol(spark, root, MOVE_COHORT, date)


def recipe_matches(spark: SparkSession, root: str, date: str | None = DEFAULT_DATE) -> DataFrame:
    """The roster rows that the recipes take, with the ``uuid`` of every contact of the same phone.

    Without ``date`` rows of every date count, also for recipes that take one day's.
    """
    sheet, phone, wanted = F.col("sheet"), F.lit(None).cast("string"), F.lit(False)
    for recipe in RECIPES.values():
        of_recipe = sheet == F.lit(recipe.sheet)
        phone = F.when(of_recipe, P.normalize_phone("phone", recipe.prefix)).otherwise(phone)
        wanted = wanted | (of_recipe & (F.col("date") == F.lit(date)) if recipe.filter_date and date else of_recipe)
    rows = read_table(spark, root, "roster_sheet").where(wanted).withColumn("phone_n", phone)
    return resolve_rows(rows, current_contacts(spark, root, ["phone"]))


def unresolved_roster_rows(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Roster rows of every recipe that match no contact (blank phone or unknown phone)."""
    return unresolved(recipe_matches(spark, root, date))


def assign_cohorts(spark: SparkSession, root: str, groups: Sequence[str] = (
        "PREGNANT", "spillovers", "NOT3", "T1", "T2", "T3")) -> DataFrame:
    """Every (remote roster row, cohort) whose rule the row meets; rules overlap."""
    rows = read_table(spark, root, "roster_sheet").where(F.col("sheet") == F.lit(ENROLL_REMOTE.sheet))
    rows = C.enrich_treatment_arm(rows, read_table(spark, root, "clinic_list"))
    rules = cohort_rules()
    matched = F.array_compact(F.array(*[F.when(rules[g], F.lit(g)) for g in groups]))
    return rows.select("row_no", F.explode(matched).alias("group"))
