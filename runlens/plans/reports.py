"""Daily report tables: the field report, the missing-data worklist and load counts."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import dates as D
from runlens.functions.text import fold_accents
from runlens.operators.batching import positions
from runlens.operators.contacts import group_memberships
from runlens.plans.changes import status_requests
from runlens.plans.exports import current_contacts
from runlens.plans.tables import REPORT_TEXT_COLUMNS, created_in_local_day, incomplete
from runlens.session import fresh_dir, path_exists
from runlens.sources.csv import publish_csv
from runlens.sources.schemas import columns, simple_schema
from runlens.sources.sinks import align
from runlens.sources.tables import TABLES, read_table, table_path

DEFAULT_DATE = "15/03/2026"
WORKLIST_FIELDS = (
    "fields_rp_apptdate", "fields_rp_duedate", "fields_rp_isaux_decl", "fields_rp_ispregnant",
    "fields_rp_isvocal_decl", "fields_rp_name", "fields_rp_prosperapal",
)
WORKLIST_COLUMNS = ("phone", "date", *WORKLIST_FIELDS, "contact")
HEADER_ROW = 1


#: Headers of the regional sheets and the report's columns that they stand for.
REPORT_HEADERS = {
    "CLUES": "clues",
    "Empezaste MI ALTA? (1:SI, 0:NO)": "cap_mialta_started",
    "Empezaste MI PRUEBA? (1:SI , 0: NO)": "cap_miprueba_started",
    "Iniciales": "iniciales",
    "Lo pudieron resolver? (1:SI, 0:NO)": "cap_connect_pbs_resolved",
    "No lo pudieron resolver -> qué hicieron?": "connect_pbs_nres_action",
    "No.": "no",
    "Nombre de clínica": "nombre_clinica",
    "Observaciones": "observaciones",
    "SI no, por qué?": "capacitacion_why",
    "Se hizo la capacitación? (1:SI , 0: NO)": "capacitacion",
    "Tuvieron problemas con la señal de celular? (1:SI, 0:NO)": "cap_connect_pbs",
    "fecha": "fecha",
    "num de beneficiarias que asistieron": "attendance",
    "num de beneficiarias que terminaron MI ALTA": "mialta_finished",
    "num de celulares entregados": "phones_delivered",
    "num de vocales/auxiliares que asistieron al taller": "attendance_vocaux",
    "num de vocales/auxiliares que se dieron de ALTA": "mialta_vocaux",
}


def select_rename(sheet: DataFrame, names: Mapping[str, str], keep: Sequence[str] | None = None) -> DataFrame:
    """The ``sheet`` with its headers renamed by ``names``, all at once, and only the columns ``keep`` of the result.

    Headers compare exactly, case included. Those without a name stay as they are, names of headers
    that the sheet lacks are ignored, and columns to keep that it lacks are left out. Two headers
    that end up with one name are an error.
    """
    renamed = [names.get(header, header) for header in sheet.columns]
    if len(set(renamed)) < len(renamed):
        raise ValueError(f"several headers are named {sorted({c for c in renamed if renamed.count(c) > 1})}")
    numbered = sheet.toDF(*[f"_{i}" for i in range(len(renamed))])
    return numbered.select(*[F.col(f"_{renamed.index(c)}").alias(c) for c in (renamed if keep is None else keep) if c in renamed])


def stack_sheets(sheets: Sequence[DataFrame], names: Mapping[str, str] = REPORT_HEADERS,
                 keep: Sequence[str] = tuple(columns("report_sheets"))) -> DataFrame:
    """The rows of all ``sheets`` under their new names; cells of columns that a sheet lacks are null."""
    stacked = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                               [select_rename(sheet, names, keep) for sheet in sheets])
    return align(stacked, keep)


def field_report_frame(spark: SparkSession, root: str, date: str = DEFAULT_DATE,
                       names: Mapping[str, str] = REPORT_HEADERS) -> DataFrame:
    """Both regions' rows of one day (date compared as text), accents folded in free text.

    The sheets may still have their original headers, which ``names`` maps to the report's columns.
    """
    sheets = stack_sheets([spark.read.parquet(table_path(root, "report_sheets"))], names).where(F.col("fecha") == F.lit(date))
    return sheets.withColumns({c: fold_accents(c) for c in REPORT_TEXT_COLUMNS})


def field_report(spark: SparkSession, root: str, date: str = DEFAULT_DATE, out: str | None = None) -> DataFrame:
    return publish_csv(field_report_frame(spark, root, date), out or fresh_dir(spark, "field_report"))


def worklist_rows(processed: DataFrame, date: str = DEFAULT_DATE) -> DataFrame:
    """Contacts created on the local day ``date`` with a phone but missing a due or appointment date."""
    rows = created_in_local_day(incomplete(processed), date)
    return rows.select("phone", F.lit(date).alias("date"), *WORKLIST_FIELDS, "contact")


def missing_data_worklist(spark: SparkSession, root: str, date: str = DEFAULT_DATE,
                          sheet: str | None = None) -> DataFrame:
    """Append the day's worklist to ``sheet`` (a new one by default) and return the rows appended."""
    sheet = sheet or fresh_dir(spark, "missing_data_worklist")
    load = append_to_worklist(sheet, worklist_rows(read_table(spark, root, "processed_contacts"), date))
    return read_worklist(spark, sheet).where(F.col("load") == load).select(*WORKLIST_COLUMNS)


#: Contact fields that the contact status file repeats.
STATUS_FIELDS = ("rp_name", "rp_prosperapal", "rp_ispregnant", "rp_isaux_decl", "rp_isvocal_decl", "rp_duedate", "rp_apptdate")


def process_contacts(spark: SparkSession, root: str) -> DataFrame:
    """The contact status file that the worklist reads, made from the current contacts; no cell is null."""
    field = lambda name: F.try_element_at("fields", F.lit(name))
    dated = lambda name: F.when(D.parse_dmy(field(name)).isNotNull(), "1").otherwise("0")
    return current_contacts(spark, root, ["phone", "created_on", "fields"]).select(
        F.col("uuid").alias("contact"), F.coalesce("phone", F.lit("")).alias("phone"),
        D.instant_text("created_on").alias("contact_created_on"), dated("rp_duedate").alias("has_duedate"),
        dated("rp_apptdate").alias("has_apptdate"),
        *[F.coalesce(field(name), F.lit("")).alias(f"fields_{name}") for name in STATUS_FIELDS])


def reconcile_training_signups(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups that field reports claim for each clinic and day, beside the contacts registered there."""
    number = F.trim("mialta_finished")
    claimed = read_table(spark, root, "report_sheets").select(
        "clues", D.parse_dmy("fecha").alias("day"), F.when(number.rlike(r"^[0-9]{1,9}\z"), number.cast("bigint")).alias("n")).where(
        "clues != '' AND day IS NOT NULL").groupBy("clues", "day").agg(F.sum("n").alias("reported"))
    registered = current_contacts(spark, root, [
        F.try_element_at("fields", F.lit("ext_clues")).alias("clues"), D.local_day("created_on").alias("day")]).where(
        "clues != ''").groupBy("clues", "day").agg(F.count("*").alias("registered"))
    return claimed.join(registered, ["clues", "day"], "full_outer").select(
        "clues", "day", "reported", F.coalesce("registered", F.lit(0)).alias("registered"))


WORKLIST_SCHEMA = simple_schema(
    ", ".join(["row_no int", *[f"{c} string" for c in WORKLIST_COLUMNS], "load bigint"]))


def read_worklist(spark: SparkSession, sheet: str) -> DataFrame:
    """The whole worklist; ``load`` is the number of the append that brought a row."""
    return spark.read.schema(WORKLIST_SCHEMA).parquet(sheet)


def append_to_worklist(sheet: str, batch: DataFrame, load: int | None = None) -> int:
    """Append ``batch`` after the last populated row of the worklist at ``sheet``; return the load's number.

    The sheet's row 1 is its header, so a new sheet numbers rows from 2. The
    batch is ordered by contact, then by the other columns. Each load has a folder of its
    own, so giving the number of a load that stopped or is repeated replaces its rows.
    """
    spark = batch.sparkSession
    last = HEADER_ROW
    if path_exists(spark, sheet):
        earlier = read_worklist(spark, sheet)
        if load is None:
            load = (earlier.agg(F.max("load")).first()[0] or 0) + 1
        last = earlier.where(F.col("load") < load).agg(F.max("row_no")).first()[0] or HEADER_ROW
    load = load or 1
    order = ["contact", *[c for c in WORKLIST_COLUMNS if c != "contact"]]
    numbered = positions(batch.withColumn("_sheet", F.lit(1)), ["_sheet"], order)
    rows = numbered.select((F.col("_pos") + F.lit(last)).cast("int").alias("row_no"), *WORKLIST_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{sheet}/load={load}")
    return load


def append_worklist(spark: SparkSession, root: str, dates=("15/03/2026", "16/03/2026"),
                    out: str | None = None) -> DataFrame:
    """Start a new worklist sheet and append the worklists of ``dates`` in turn."""
    sheet = out or fresh_dir(spark, "append_worklist")
    processed = read_table(spark, root, "processed_contacts")
    for load, date in enumerate(dates, start=1):
        append_to_worklist(sheet, worklist_rows(processed, date), load)
    return read_worklist(spark, sheet).select("row_no", *WORKLIST_COLUMNS)


def daily_report(spark: SparkSession, root: str, date: str = DEFAULT_DATE, out: str | None = None) -> DataFrame:
    """Both report tables of one date, written side by side; returns their row counts and paths."""
    base = out or fresh_dir(spark, "daily_report")
    report = field_report(spark, root, date, f"{base}/field_report")
    worklist = missing_data_worklist(spark, root, date, f"{base}/worklist")
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(f"{base}/{name}").alias("path"))
        for name, df in [("field_report", report), ("worklist", worklist)]]
    return counts[0].unionByName(counts[1])


def close_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Worklist items of all days with the dates that follow-up visits supplied since, and when they closed."""
    created = D.parse_instant("contact_created_on")
    items = incomplete(read_table(spark, root, "processed_contacts")).withColumn("date", D.local_day(created)).where(
        # As in the worklist, the instant at which a day begins belongs to none.
        created > F.timestamp_micros(F.unix_date("date").cast("bigint") * D.MICROS_PER_DAY + 6 * D.MICROS_PER_HOUR))
    items = items.groupBy("contact", "date").agg(
        F.bool_or(F.coalesce(F.col("has_duedate") == "0", F.lit(False))).alias("lacks_duedate"),
        F.bool_or(F.coalesce(F.col("has_apptdate") == "0", F.lit(False))).alias("lacks_apptdate"))
    visits = read_table(spark, root, "followup_visits").select(
        F.trim("contact").alias("_contact"), D.parse_dmy(F.trim("date")).alias("visited"), "visit_no",
        D.parse_dmy(F.trim("rp_duedate")).alias("due"), D.parse_dmy(F.trim("rp_apptdate")).alias("appt")).where(
        "_contact != '' AND visited IS NOT NULL AND (due IS NOT NULL OR appt IS NOT NULL)")
    matched = items.join(visits, (F.trim("contact") == F.col("_contact")) & (F.col("date") <= F.col("visited")), "left")

    def supplied(cell: str, lacks: str) -> list:
        counts = F.col(lacks) & F.col(cell).isNotNull()
        return [F.max_by(cell, F.when(counts, F.struct("visited", "visit_no"))).alias(f"rp_{cell}date"),
                F.min(F.when(counts, F.col("visited"))).alias(f"{cell}_on")]

    found = matched.groupBy("contact", "date", "lacks_duedate", "lacks_apptdate").agg(
        *supplied("due", "lacks_duedate"), *supplied("appt", "lacks_apptdate"))
    is_open = (F.col("lacks_duedate") & F.col("due_on").isNull()) | (F.col("lacks_apptdate") & F.col("appt_on").isNull())
    return found.select("contact", "date", "lacks_duedate", "lacks_apptdate", "rp_duedate", "rp_apptdate",
                        F.when(~is_open, F.greatest("due_on", "appt_on")).alias("closed_on"))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """True counts: rows and distinct first-column values per table, group members, requests."""
    row = lambda metric, subject, value: F.struct(F.lit(metric).alias("metric"), subject.alias("subject"), value.alias("value"))
    parts = []
    for name in TABLES:
        table = read_table(spark, root, name)
        counts = table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(table.columns[0]).alias("keys"))
        parts.append(counts.select(F.inline(F.array(
            row("rows", F.lit(name), F.col("rows")), row("distinct_keys", F.lit(name), F.col("keys"))))))
    members = group_memberships(current_contacts(spark, root, ["groups"])).groupBy("group_name").agg(
        F.count_distinct("uuid").alias("value"))
    parts.append(members.select(F.lit("group_members").alias("metric"), F.col("group_name").alias("subject"), "value"))
    parts.append(status_requests(spark, root).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("update_requests").alias("metric"), F.lit("estatus").alias("subject"), "value"))
    return functools.reduce(DataFrame.unionByName, parts)
