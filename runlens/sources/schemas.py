"""Declared schemas of the landed tables.

Runs and flow definitions are always read with these schemas: schema
inference would turn the ``values`` map into a struct with one field per
answer label, and the layout of an export must not depend on what one
download happened to contain. Timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_SIMPLE = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "boolean": BooleanType(),
           "timestamp": TimestampType(), "double": DoubleType(), "date": DateType()}

_VISIT = "struct<node: string, time: timestamp>"
_ANSWER = "struct<node: string, time: timestamp, value: string, category: string>"
_REF = "struct<uuid: string, name: string>"

DDL = {
    "flow_runs": (
        f"id bigint, flow {_REF}, contact {_REF}, responded boolean, "
        "created_on timestamp, modified_on timestamp, exited_on timestamp, exit_type string, "
        f"path array<{_VISIT}>, `values` map<string, {_ANSWER}>, fetched_on timestamp"
    ),
    "flow_defs": (
        "flow_uuid string, fetched_on timestamp, flows array<struct<"
        "metadata: struct<uuid: string, name: string, revision: bigint>, "
        "action_sets: array<struct<uuid: string, actions: array<struct<type: string, msg: string>>>>>>"
    ),
    "flow_list": (
        "uuid string, name string, archived boolean, labels array<string>, expires bigint, "
        "created_on timestamp"
    ),
    "contact_records": (
        f"uuid string, name string, language string, urns array<string>, phone string, "
        f"groups array<{_REF}>, fields map<string, string>, blocked boolean, stopped boolean, "
        "created_on timestamp, modified_on timestamp, fetched_on timestamp"
    ),
    "contact_groups": "uuid string, name string, query string, count bigint",
    "contact_fields": "key string, label string, value_type string",
    "msg_records": (
        f"id bigint, broadcast bigint, contact {_REF}, urn string, direction string, type string, "
        "status string, folder string, archived boolean, labels array<string>, text string, "
        "created_on timestamp, sent_on timestamp, modified_on timestamp, fetched_on timestamp"
    ),
    "roster_sheet": (
        "row_no bigint, sheet string, phone string, date string, rp_name string, rp_duedate string, "
        "rp_apptdate string, rp_ispregnant string, rp_ispuerperium string, rp_isaux_decl string, "
        "rp_isvocal_decl string, rp_prosperapal string, rp_auxBB string, ext_clues string, "
        "ext_folio string"
    ),
    "clinic_list": "clues string, cl_treatmentArm string, name string, state string",
    "processed_contacts": (
        "contact string, phone string, contact_created_on string, has_duedate string, "
        "has_apptdate string, fields_rp_name string, fields_rp_prosperapal string, "
        "fields_rp_ispregnant string, fields_rp_isaux_decl string, fields_rp_isvocal_decl string, "
        "fields_rp_duedate string, fields_rp_apptdate string"
    ),
    "followup_visits": (
        "visit_no bigint, contact string, date string, rp_duedate string, rp_apptdate string, notes string"
    ),
    "report_sheets": (
        "row_no bigint, region string, clues string, cap_mialta_started string, "
        "cap_miprueba_started string, iniciales string, cap_connect_pbs_resolved string, "
        "connect_pbs_nres_action string, no string, nombre_clinica string, observaciones string, "
        "capacitacion_why string, capacitacion string, cap_connect_pbs string, fecha string, "
        "attendance string, mialta_finished string, phones_delivered string, "
        "attendance_vocaux string, mialta_vocaux string"
    ),
}

# Output layout of the run-steps export: the run header, then one step.
RUN_STEPS_DDL = (
    "id bigint, flow_uuid string, flow_name string, contact_uuid string, contact_name string, "
    "responded boolean, created_on timestamp, modified_on timestamp, exited_on timestamp, "
    "exit_type string, node string, time timestamp, origin string, label string, category string, "
    "value string, type string, text string, mistakes int, `order` int, step_time double, "
    "run_time double"
)


def schema(name: str) -> StructType:
    """The declared schema of a landed table."""
    return StructType.fromDDL(DDL[name])


def simple_schema(ddl: str) -> StructType:
    """Schema of a flat DDL string (scalar types only), built without a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name.strip("`"), _SIMPLE[type_name.lower()]))
    return StructType(fields)


def run_steps_schema() -> StructType:
    return simple_schema(RUN_STEPS_DDL)


def columns(ddl_or_name: str) -> list[str]:
    """Top-level column names of a table (or DDL string), without needing a session."""
    ddl = DDL.get(ddl_or_name, ddl_or_name)
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0].strip("`"))
            start = i + 1
    return names
