"""Reference SQL (DuckDB dialect) for the exports and contact/message lookups."""

LATEST_CONTACTS = """
lc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY modified_on DESC, fetched_on DESC,
      name DESC NULLS LAST, language DESC NULLS LAST, len(urns) DESC NULLS LAST, phone DESC NULLS LAST,
      len(groups) DESC NULLS LAST, cardinality(fields) DESC NULLS LAST, blocked DESC NULLS LAST,
      stopped DESC NULLS LAST, created_on DESC NULLS LAST) AS rn
    FROM contact_records) WHERE rn = 1
)"""

LATEST_MESSAGES = """
lm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_on DESC, fetched_on DESC,
      broadcast DESC NULLS LAST, contact.uuid DESC NULLS LAST, contact.name DESC NULLS LAST,
      urn DESC NULLS LAST, direction DESC NULLS LAST, type DESC NULLS LAST, status DESC NULLS LAST,
      folder DESC NULLS LAST, archived DESC NULLS LAST, len(labels) DESC NULLS LAST, text DESC NULLS LAST,
      created_on DESC NULLS LAST, sent_on DESC NULLS LAST) AS rn
    FROM msg_records) WHERE rn = 1
)"""

# Keys of the contact-field catalogue, in catalogue order.
FIELD_KEYS = (
    "rp_name", "rp_duedate", "rp_apptdate", "rp_ispregnant", "rp_ispuerperium", "rp_isaux_decl",
    "rp_isvocal_decl", "rp_prosperapal", "rp_auxbb", "ext_clues", "ext_folio", "ext_cl_treatmentarm",
    "rp_datemodified", "rp_weeks",
)

_GROUP_COLS = ", ".join(f"groups[{i + 1}].uuid AS groups_{i}_uuid, groups[{i + 1}].name AS groups_{i}_name"
                        for i in range(4))
_FIELD_COLS = ", ".join(f"fields['{k}'] AS fields_{k}" for k in FIELD_KEYS)

EXPORT_CONTACTS = f"""WITH {LATEST_CONTACTS}
SELECT uuid, name, language, urns[1] AS urns_0, urns[2] AS urns_1, phone, {_GROUP_COLS}, {_FIELD_COLS},
       blocked, stopped, created_on, modified_on
FROM lc"""

EXPORT_FIELDS = "SELECT key, label, value_type FROM contact_fields"

EXPORT_FLOWS = "SELECT uuid, name, archived, labels[1] AS labels_0, expires, created_on FROM flow_list"

EXPORT_GROUPS = 'SELECT uuid, name, query, "count" FROM contact_groups'

SCRUBBED = "replace(translate(text, '\"'';,–…', ''), chr(13) || chr(10), '')"

MESSAGE_COLUMNS = f"""id, broadcast, contact.uuid AS contact_uuid, contact.name AS contact_name, urn, direction,
       type, status, folder, archived, labels[1] AS labels_0, labels[2] AS labels_1,
       {SCRUBBED} AS text, created_on, sent_on, modified_on"""

EXPORT_MESSAGES = f"WITH {LATEST_MESSAGES}\nSELECT {MESSAGE_COLUMNS} FROM lm"

AUDIENCE = ("['PUERPERIUM', 'PREGNANT', 'ALTOPD', 'Muerte', 'AUXVO', 'SE-T Pregnancy', 'SE-T Baby', "
            "'SE-C Pregnancy', 'SE-C Baby']")

EXPORT_FAILED_MESSAGES = f"""WITH {LATEST_CONTACTS}, {LATEST_MESSAGES},
audience AS (SELECT uuid FROM lc WHERE list_has_any([g.name FOR g IN groups], {AUDIENCE}))
SELECT {MESSAGE_COLUMNS} FROM lm
WHERE status IN ('failed', 'errored') AND contact.uuid IN (SELECT uuid FROM audience)"""

LATEST_CONTACTS_Q = f"""WITH {LATEST_CONTACTS},
versions AS (SELECT uuid, CAST(count(*) AS INTEGER) AS n_versions
             FROM (SELECT DISTINCT * FROM contact_records) GROUP BY uuid)
SELECT lc.uuid, phone, name, created_on, modified_on, n_versions FROM lc JOIN versions USING (uuid)"""

GROUP_MEMBERSHIPS = f"""WITH {LATEST_CONTACTS},
listed AS (SELECT uuid, i, groups[i] AS g FROM (SELECT uuid, groups, unnest(range(1, len(groups) + 1)) AS i FROM lc))
SELECT uuid, g.uuid AS group_uuid, arg_min(g.name, i) AS group_name FROM listed GROUP BY uuid, g.uuid"""

CONTACTS_IN_GROUP = f"""WITH {LATEST_CONTACTS}
SELECT uuid FROM lc WHERE list_contains([g.name FOR g IN groups], 'PREGNANT')"""

UNION_GROUPS = f"""WITH {LATEST_CONTACTS}
SELECT uuid FROM lc WHERE list_has_any([g.name FOR g IN groups], {AUDIENCE})"""

MESSAGES_OF_CONTACTS = f"""WITH {LATEST_CONTACTS}, {LATEST_MESSAGES}
SELECT id, contact.uuid AS contact_uuid FROM lm
WHERE contact.uuid IN (SELECT uuid FROM lc WHERE list_contains([g.name FOR g IN groups], 'PREGNANT'))"""

RESOLVE_FLOW_IDS = """WITH names AS (SELECT DISTINCT flow.name AS name FROM flow_runs WHERE flow.name IS NOT NULL),
best AS (SELECT name, uuid FROM (
  SELECT name, uuid, row_number() OVER (PARTITION BY name ORDER BY created_on DESC, uuid) AS rn
  FROM flow_list) WHERE rn = 1)
SELECT n.name, b.uuid FROM names n LEFT JOIN best b ON b.name = n.name"""

EXPORT_FLOW_RUNS = """WITH sel AS (SELECT uuid FROM (
  SELECT uuid, row_number() OVER (ORDER BY created_on DESC, uuid) AS rn FROM flow_list
  WHERE name = 'incentivesCollect5') WHERE rn = 1)
SELECT * FROM ({export}) WHERE flow_uuid IN (SELECT uuid FROM sel)"""


def _export_flow_runs() -> str:
    from runlens.plans.run_steps_sql import EXPORT_RUNS

    return EXPORT_FLOW_RUNS.format(export=EXPORT_RUNS)


EXPORT_FLOW_RUNS = _export_flow_runs()


def _refresh_all() -> str:
    from runlens.plans.run_steps_sql import EXPORT_RUNS

    return f"""SELECT 'flows' AS table_name, count(*) AS rows FROM flow_list
UNION ALL SELECT 'runs', count(*) FROM ({EXPORT_RUNS})
UNION ALL SELECT 'messages', count(*) FROM ({EXPORT_MESSAGES})
UNION ALL SELECT 'inbox_messages', count(*) FROM ({EXPORT_MESSAGES}) WHERE folder = 'inbox'
UNION ALL SELECT 'failed_messages', count(*) FROM ({EXPORT_FAILED_MESSAGES})
UNION ALL SELECT 'contacts', count(*) FROM ({EXPORT_CONTACTS})"""


REFRESH_ALL = _refresh_all()
