"""Cleaning, filtering and lookup queries over rosters, contacts, messages and runs.

Each is a single scan with built-in expressions (plus, for lookups, one
equi-join), so every one of them runs inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import dates as D
from runlens.functions import phones as P
from runlens.functions import text as T
from runlens.operators import contacts as C
from runlens.operators import messages as M
from runlens.operators.runs import latest_runs
from runlens.operators.versions import latest_in_range
from runlens.plans.exports import current_contacts, current_messages
from runlens.sources.tables import read_table

DEFAULT_DATE = "15/03/2026"
RESCUE_SHEET = "rescate"

# The export slices of the runs history start at this instant, one day apart.
SLICE_BASE = "2015-05-01T23:58:24.268244Z"
SLICE_NOW = "2026-08-01T00:00:00Z"


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster_sheet")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return latest_runs(read_table(spark, root, "flow_runs"), ["flow", "contact", "responded", "modified_on"])


# -- text cleaning ----------------------------------------------------------------------------

def blank_and_strip(spark: SparkSession, root: str) -> DataFrame:
    """Contact attributes as text: '' for missing, Unicode white space stripped at both ends."""
    return current_contacts(spark, root, ["name", "phone", "language"]).select(
        "uuid", *[T.blank_and_strip(c).alias(c) for c in ("name", "phone", "language")])


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    return _roster(spark, root).select(
        "row_no", P.normalize_phone("phone", P.TEL_52).alias("phone_tel52"),
        P.normalize_phone("phone", P.PLUS_52).alias("phone_plus52"),
        P.normalize_phone("phone", P.PLUS).alias("phone_plus"))


def convert_urns(spark: SparkSession, root: str) -> DataFrame:
    return current_contacts(spark, root, ["urns", "phone"]).select(
        "uuid", P.urn_to_phone(F.get(F.col("urns"), 0)).alias("urn_phone"),
        P.phone_to_urn("phone").alias("phone_urn"))


def blank_bad_dates(spark: SparkSession, root: str) -> DataFrame:
    return _roster(spark, root).select(
        "row_no", D.blank_bad_date("rp_duedate").alias("rp_duedate"),
        D.blank_bad_date("rp_apptdate").alias("rp_apptdate"))


def scrub_text(spark: SparkSession, root: str) -> DataFrame:
    return current_messages(spark, root, ["text"]).select("id", T.scrub_text("text").alias("text"))


def to_printable_ascii(spark: SparkSession, root: str) -> DataFrame:
    return current_messages(spark, root, ["text"]).select("id", T.to_printable_ascii("text").alias("text"))


REPORT_TEXT_COLUMNS = ("observaciones", "nombre_clinica", "connect_pbs_nres_action")


def fold_accents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_sheets").select(
        "row_no", *[T.fold_accents(c).alias(c) for c in REPORT_TEXT_COLUMNS])


def reformat_dates(spark: SparkSession, root: str) -> DataFrame:
    parsed = _roster(spark, root).select("row_no", D.parse_dmy("date").alias("d"))
    return parsed.select(
        "row_no", F.date_format("d", "yyyy-MM-dd").alias("iso"), F.date_format("d", "dd-MM-yyyy").alias("dmy"),
        F.date_format(F.date_add("d", 1), "yyyy-MM-dd").alias("next_iso"))


# -- filters ----------------------------------------------------------------------------------

def filter_entry_date(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Roster rows whose date text equals ``date`` exactly."""
    return _roster(spark, root).where(F.col("date") == F.lit(date)).select("row_no", "sheet", "date")


def filter_time_range(spark: SparkSession, root: str, after: str | None = "2026-03-01T00:00:00Z",
                      before: str | None = "2026-04-01T00:00:00Z") -> DataFrame:
    return latest_in_range(read_table(spark, root, "flow_runs"), "id", after, before, ["modified_on"])


def filter_attributes(spark: SparkSession, root: str, folder: str | None = "failed",
                      statuses: Sequence[str] = M.FAILURE_STATUSES) -> DataFrame:
    return M.select_messages(current_messages(spark, root, ["folder", "status"]), folder, statuses).select("id", "folder", "status")


def unresponded_runs(spark: SparkSession, root: str) -> DataFrame:
    return _runs(spark, root).where(~F.col("responded")).select(
        "id", F.col("flow.uuid").alias("flow_uuid"), F.col("contact.uuid").alias("contact_uuid"))


def created_in_local_day(rows: DataFrame, date: str, column: str = "contact_created_on") -> DataFrame:
    """Rows whose ISO-8601 instant lies strictly inside the local day ``date``.

    Unreadable text is dropped; instants are compared, not text.
    """
    start, end = D.local_day_bounds(date)
    instant = D.parse_instant(column)
    return rows.where((instant > start) & (instant < end))


def filter_local_day(spark: SparkSession, root: str, date: str = DEFAULT_DATE) -> DataFrame:
    return created_in_local_day(read_table(spark, root, "processed_contacts"), date).select(
        "contact", "contact_created_on")


def incomplete(rows: DataFrame) -> DataFrame:
    """Rows with a phone that lack a due date or an appointment date ('' matches neither)."""
    return rows.where(((F.col("has_duedate") == "0") | (F.col("has_apptdate") == "0")) & (F.col("phone") != ""))


def filter_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return incomplete(read_table(spark, root, "processed_contacts")).select(
        "contact", "phone", "has_duedate", "has_apptdate")


# -- lookups ----------------------------------------------------------------------------------

def enrich_treatment_arm(spark: SparkSession, root: str) -> DataFrame:
    enriched = C.enrich_treatment_arm(_roster(spark, root), read_table(spark, root, "clinic_list"))
    return enriched.select("row_no", "ext_clues", "ext_cl_treatmentarm")


def resolve_contact_ids(spark: SparkSession, root: str) -> DataFrame:
    """uuid of every contact whose phone equals the roster row's normalised phone."""
    roster = _roster(spark, root)
    phone = F.when(F.col("sheet") == F.lit(RESCUE_SHEET), P.normalize_phone("phone", P.PLUS)).otherwise(
        P.normalize_phone("phone", P.PLUS_52))
    rows = roster.select("row_no", phone.alias("phone"))
    return C.resolve_by_phone(rows, current_contacts(spark, root, ["phone"])).select("row_no", "phone", "uuid")


def head_tail(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First and last ``n`` roster rows by row number (a load check)."""
    roster = _roster(spark, root).select("row_no", "sheet", "phone")
    head = roster.orderBy(F.col("row_no").asc()).limit(n).withColumn("part", F.lit("head"))
    tail = roster.orderBy(F.col("row_no").desc()).limit(n).withColumn("part", F.lit("tail"))
    return head.unionByName(tail).select("row_no", "part", "sheet", "phone")


# -- slices and marks -------------------------------------------------------------------------

def slice_number(column, base: str = SLICE_BASE, now: str = SLICE_NOW):
    """Export slice of an instant: 0 before ``base``, k for day k after it, P + 1 from the last day on."""
    days = _whole_days(base, now)
    since = D.micros(column) - D.micros(D.ts(base))
    k = F.floor(since / F.lit(D.MICROS_PER_DAY)).cast("bigint") + 1
    return F.when(since < 0, F.lit(0)).when(k > days, F.lit(days + 1)).otherwise(k)


def _instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def _whole_days(base: str, now: str) -> int:
    return int((_instant(now) - _instant(base)) // dt.timedelta(days=1))


def slice_bounds(slice_no, base: str = SLICE_BASE, now: str = SLICE_NOW):
    """Start (null for slice 0) and end (null for the open last slice) of a slice."""
    days = _whole_days(base, now)
    base_micros = D.micros(D.ts(base))
    start = F.when(slice_no > 0, F.timestamp_micros(base_micros + (slice_no - 1) * F.lit(D.MICROS_PER_DAY)))
    end = F.when(slice_no <= days, F.timestamp_micros(base_micros + slice_no * F.lit(D.MICROS_PER_DAY)))
    return start, end


def slice_by_day(spark: SparkSession, root: str, base: str = SLICE_BASE, now: str = SLICE_NOW) -> DataFrame:
    runs = _runs(spark, root).select("id", "modified_on", slice_number(F.col("modified_on"), base, now).alias("slice_no"))
    start, end = slice_bounds(F.col("slice_no"), base, now)
    return runs.select("id", "modified_on", "slice_no", start.alias("slice_start"), end.alias("slice_end"))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Greatest visit or answer time, modification time and fetch time over all rows."""
    runs = read_table(spark, root, "flow_runs")
    per_row = runs.select(
        F.greatest(F.array_max(F.col("path.time")), F.array_max(F.map_values("values").getField("time")))
        .alias("t"), "modified_on", "fetched_on")
    return per_row.agg(F.max("t").alias("max_step_time"), F.max("modified_on").alias("max_modified_on"),
                       F.max("fetched_on").alias("max_fetched_on"))
