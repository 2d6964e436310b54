"""Reference SQL (DuckDB dialect) for the contact-change queries."""

from runlens.plans.exports_sql import LATEST_CONTACTS

MEMBERSHIPS = f"""{LATEST_CONTACTS},
listed AS (SELECT uuid, i, groups[i] AS g FROM (SELECT uuid, groups, unnest(range(1, len(groups) + 1)) AS i FROM lc)),
gm AS (SELECT uuid, g.uuid AS group_uuid, arg_min(g.name, i) AS group_name FROM listed GROUP BY uuid, g.uuid)"""

BATCH_CONTACTS = f"""WITH {MEMBERSHIPS},
r AS (SELECT group_name, uuid, row_number() OVER (PARTITION BY group_name ORDER BY uuid, group_uuid) AS rn FROM gm)
SELECT group_name, CAST((rn - 1) // 100 + 1 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS size,
       list(uuid ORDER BY rn) AS contacts
FROM r GROUP BY group_name, (rn - 1) // 100 + 1"""

_STATUS_FIELDS = ("rp_ispregnant", "rp_isvocal_decl", "rp_duedate", "rp_auxBB")
_ENTRIES = ", ".join(f"{{'k': '{f}', 'v': {f}}}" for f in _STATUS_FIELDS)

STATUS_REQUESTS = f"""
s AS (SELECT row_no, replace(phone, ' ', '') AS p,
             [e FOR e IN [{_ENTRIES}] IF e.v IS NOT NULL AND e.v <> ''] AS kept
      FROM roster_sheet WHERE sheet = 'estatus'),
req AS (SELECT row_no, ['tel:+52' || p] AS urns,
               map_from_entries([(e.k, e.v) FOR e IN kept] || [('rp_datemodified', '15/03/2026')]) AS fields
        FROM s WHERE p <> '' AND len(kept) > 0)"""

FIELD_UPDATES = f"WITH {STATUS_REQUESTS}\nSELECT row_no, urns, fields FROM req"

APPLY_FIELD_UPDATES = f"""WITH {LATEST_CONTACTS}, {STATUS_REQUESTS},
e AS (SELECT row_no, urns[1] AS urn, unnest(map_keys(fields)) AS k, unnest(map_values(fields)) AS v FROM req),
last AS (SELECT urn, k, arg_max(v, row_no) AS v FROM e GROUP BY urn, k),
upd AS (SELECT urn, map_from_entries(list((k, v))) AS upd, list(k) AS ks FROM last GROUP BY urn),
holders AS (SELECT DISTINCT unnest(urns) AS urn, uuid FROM lc)
SELECT u.urn, h.uuid,
       map_from_entries(
         coalesce([e FOR e IN map_entries(lc.fields) IF NOT list_contains(u.ks, e.key)], []) ||
         map_entries(u.upd)) AS fields
FROM upd u LEFT JOIN holders h ON h.urn = u.urn LEFT JOIN lc ON lc.uuid = h.uuid"""

_FLAGGED = """SELECT uuid FROM lc WHERE fields['{f}'] = '1'"""

_GROUP_BATCHES = """SELECT '{action}' AS action, 'PREGNANT' AS "group", CAST((rn - 1) // 100 + 1 AS INTEGER) AS batch_no,
       list(uuid ORDER BY rn) AS contacts
FROM (SELECT uuid, row_number() OVER (ORDER BY uuid) AS rn FROM ({members})) GROUP BY (rn - 1) // 100 + 1"""

GROUP_ADDITIONS = f"WITH {LATEST_CONTACTS}\n" + _GROUP_BATCHES.format(
    action="add", members=_FLAGGED.format(f="rp_ispregnant"))

GROUP_REMOVALS = f"WITH {LATEST_CONTACTS}\n" + _GROUP_BATCHES.format(
    action="remove", members=_FLAGGED.format(f="rp_ispuerperium"))

APPLY_GROUP_ACTIONS = f"""WITH {MEMBERSHIPS},
h AS (SELECT DISTINCT uuid, 0 AS seq, 'add' AS action FROM gm WHERE group_name = 'PREGNANT'
      UNION ALL SELECT uuid, 1, 'add' FROM lc WHERE fields['rp_ispregnant'] = '1'
      UNION ALL SELECT uuid, 2, 'remove' FROM lc WHERE fields['rp_ispuerperium'] = '1')
SELECT uuid FROM h GROUP BY uuid HAVING arg_max(action, seq) = 'add'"""

FLOW_STARTS = f"""WITH {MEMBERSHIPS},
f AS (SELECT uuid AS flow_uuid FROM (SELECT uuid, row_number() OVER (ORDER BY created_on DESC, uuid) AS rn
      FROM flow_list WHERE name = 'incentivesCollect5') WHERE rn = 1),
m AS (SELECT uuid, row_number() OVER (ORDER BY uuid) AS rn FROM gm WHERE group_name = 'T2')
SELECT f.flow_uuid, CAST((rn - 1) // 100 + 1 AS INTEGER) AS batch_no, list(uuid ORDER BY rn) AS contacts,
       true AS restart_participants
FROM m, f GROUP BY f.flow_uuid, (rn - 1) // 100 + 1"""
