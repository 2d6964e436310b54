"""Reference SQL (DuckDB dialect) for the report tables."""

from runlens.plans.changes_sql import MEMBERSHIPS, STATUS_REQUESTS
from runlens.plans.exports_sql import LATEST_CONTACTS

_FOLD = "translate({c}, 'áéíóúñÁÉÍÓÚÑ$ª', 'aeiounaeioun') AS {c}"

FIELD_REPORT = f"""SELECT row_no, region, clues, cap_mialta_started, cap_miprueba_started, iniciales,
       cap_connect_pbs_resolved, {_FOLD.format(c='connect_pbs_nres_action')}, no, {_FOLD.format(c='nombre_clinica')},
       {_FOLD.format(c='observaciones')}, capacitacion_why, capacitacion, cap_connect_pbs, fecha, attendance,
       mialta_finished, phones_delivered, attendance_vocaux, mialta_vocaux
FROM report_sheets WHERE fecha = '15/03/2026'"""

_WORKLIST = """SELECT phone, '{d}' AS date, fields_rp_apptdate, fields_rp_duedate, fields_rp_isaux_decl,
       fields_rp_ispregnant, fields_rp_isvocal_decl, fields_rp_name, fields_rp_prosperapal, contact
FROM processed_contacts
WHERE (has_duedate = '0' OR has_apptdate = '0') AND phone <> ''
  AND try_cast(contact_created_on AS TIMESTAMPTZ) > TIMESTAMPTZ '{start}'
  AND try_cast(contact_created_on AS TIMESTAMPTZ) < TIMESTAMPTZ '{end}'"""

MISSING_DATA_WORKLIST = _WORKLIST.format(d="15/03/2026", start="2026-03-15 06:00:00+00",
                                         end="2026-03-16 06:00:00+00")

_ORDER = ("contact, phone, date, fields_rp_apptdate, fields_rp_duedate, fields_rp_isaux_decl, "
          "fields_rp_ispregnant, fields_rp_isvocal_decl, fields_rp_name, fields_rp_prosperapal")

APPEND_WORKLIST = f"""WITH a AS ({MISSING_DATA_WORKLIST}),
b AS ({_WORKLIST.format(d="16/03/2026", start="2026-03-16 06:00:00+00", end="2026-03-17 06:00:00+00")}),
na AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS rn FROM a),
nb AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS rn FROM b)
SELECT CAST(1 + rn AS INTEGER) AS row_no, * EXCLUDE (rn) FROM na
UNION ALL
SELECT CAST(1 + (SELECT count(*) FROM a) + rn AS INTEGER) AS row_no, * EXCLUDE (rn) FROM nb"""

_TABLES = ("flow_runs", "flow_defs", "flow_list", "contact_records", "contact_groups", "contact_fields",
           "msg_records", "roster_sheet", "clinic_list", "processed_contacts", "report_sheets")
_FIRST = {"flow_runs": "id", "flow_defs": "flow_uuid", "flow_list": "uuid", "contact_records": "uuid",
          "contact_groups": "uuid", "contact_fields": "key", "msg_records": "id", "roster_sheet": "row_no",
          "clinic_list": "clues", "processed_contacts": "contact", "report_sheets": "row_no"}

LOAD_SUMMARY = f"WITH {MEMBERSHIPS}, {STATUS_REQUESTS}\n" + "\nUNION ALL\n".join(
    [f"SELECT 'rows' AS metric, '{t}' AS subject, count(*) AS value FROM {t}" for t in _TABLES]
    + [f"SELECT 'distinct_keys', '{t}', count(DISTINCT {_FIRST[t]}) FROM {t}" for t in _TABLES]
    + ["SELECT 'group_members', group_name, count(DISTINCT uuid) FROM gm GROUP BY group_name",
       "SELECT 'update_requests', 'estatus', count(*) FROM req"])

_DATE = ("try_cast(CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN split_part({c}, '/', 3) || '-' || "
         "lpad(split_part({c}, '/', 2), 2, '0') || '-' || lpad(split_part({c}, '/', 1), 2, '0') END AS DATE)")

PROCESS_CONTACTS = f"""WITH {LATEST_CONTACTS}
SELECT uuid AS contact, coalesce(phone, '') AS phone, strftime(timezone('UTC', created_on), '%Y-%m-%dT%H:%M:%S.%fZ') AS contact_created_on,
""" + ",\n".join(f"CASE WHEN {_DATE.format(c=f'''fields['{f}']''')} IS NULL THEN '0' ELSE '1' END AS has_{f[3:]}" for f in (
    "rp_duedate", "rp_apptdate")) + ",\n" + ",\n".join(f"coalesce(fields['{f}'], '') AS fields_{f}" for f in (
    "rp_name", "rp_prosperapal", "rp_ispregnant", "rp_isaux_decl", "rp_isvocal_decl", "rp_duedate", "rp_apptdate")) + "\nFROM lc"

RECONCILE_TRAINING_SIGNUPS = f"""WITH {LATEST_CONTACTS},
a AS (SELECT clues, {_DATE.format(c='fecha')} AS day,
             sum(CASE WHEN regexp_full_match(trim(mialta_finished), '[0-9]{{1,9}}') THEN trim(mialta_finished)::BIGINT END)::BIGINT AS reported
      FROM report_sheets WHERE clues <> '' AND {_DATE.format(c='fecha')} IS NOT NULL GROUP BY ALL),
b AS (SELECT fields['ext_clues'] AS clues, CAST(timezone('UTC', created_on - INTERVAL 6 HOUR) AS DATE) AS day, count(*) AS registered
      FROM lc WHERE fields['ext_clues'] <> '' GROUP BY ALL)
SELECT clues, day, reported, coalesce(registered, 0) AS registered FROM a FULL JOIN b USING (clues, day)"""
