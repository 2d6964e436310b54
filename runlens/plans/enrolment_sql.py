"""Reference SQL (DuckDB dialect) for the enrolment recipes, built from the same presets."""

from runlens.plans.exports_sql import LATEST_CONTACTS

RULES = {
    "PREGNANT": "rp_ispregnant = '1'",
    "spillovers": ("rp_ispregnant = '1' AND rp_prosperapal = '0' AND rp_isaux_decl = '0' "
                   "AND rp_isvocal_decl = '0'"),
    "NOT3": "ext_cl_treatmentarm IN ('1', '2')",
    "T1": "ext_cl_treatmentarm = '1'",
    "T2": "ext_cl_treatmentarm = '2'",
    "T3": "ext_cl_treatmentarm = '3'",
    "PUERPERIUM": "rp_ispuerperium = '1'",
}

_BARE = "replace(phone, ' ', '')"


def _match(prefix: str) -> str:
    bare = prefix.removeprefix("tel:")
    return f"CASE WHEN {_BARE} = '' THEN '' ELSE '{bare}' || {_BARE} END"


def _rows(sheet: str, prefix: str, date: str | None, clinic: bool) -> str:
    arm = ", c.cl_treatmentArm AS ext_cl_treatmentarm" if clinic else ""
    join = " LEFT JOIN clinic_list c ON c.clues = r.ext_clues AND r.ext_clues <> ''" if clinic else ""
    where = f"r.sheet = '{sheet}'" + (f" AND r.date = '{date}'" if date else "")
    return (f"rows AS (SELECT r.*, {_match(prefix).replace('phone', 'r.phone')} AS m{arm} "
            f"FROM roster_sheet r{join} WHERE {where})")


def recipe_sql(sheet: str, prefix: str, targets, date: str | None = None, clinic: bool = False) -> str:
    """``targets``: (kind, target or flow name, action, rule or None) in request order."""
    parts = []
    for rank, (kind, target, action, rule) in enumerate(targets, start=1):
        if kind == "flow_start":
            name = ("(SELECT uuid FROM (SELECT uuid, row_number() OVER (ORDER BY created_on DESC, uuid) AS rn "
                    f"FROM flow_list WHERE name = '{target}') WHERE rn = 1)")
            parts.append(f"SELECT {rank} AS target_rank, '{kind}' AS kind, {name} AS target, '{action}' AS action, "
                         f"row_no, uuid FROM res WHERE {name} IS NOT NULL")
        else:
            cond = RULES[rule] if rule else "true"
            parts.append(f"SELECT {rank} AS target_rank, '{kind}' AS kind, '{target}' AS target, "
                         f"'{action}' AS action, row_no, uuid FROM res WHERE {cond}")
    union = "\n  UNION ALL ".join(parts)
    return f"""WITH {LATEST_CONTACTS}, {_rows(sheet, prefix, date, clinic)},
res AS (SELECT rows.*, lc.uuid FROM rows JOIN lc ON lc.phone = rows.m AND rows.m <> ''),
t AS ({union}),
b AS (SELECT *, row_number() OVER (PARTITION BY target_rank ORDER BY row_no, uuid) AS rn FROM t),
g AS (SELECT target_rank, kind, target, action, (rn - 1) // 100 + 1 AS batch_no, list(uuid ORDER BY rn) AS contacts
      FROM b GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY target_rank, batch_no) AS INTEGER) AS seq, kind, target, action,
       CAST(batch_no AS INTEGER) AS batch_no, contacts FROM g"""


def _GROUPS(names):
    return [("group", g, "add", g) for g in names]

ENROLL_REMOTE = recipe_sql("altas_remotas", "tel:+52", _GROUPS(["PREGNANT", "spillovers", "NOT3", "T1", "T2", "T3"]),
                           date="15/03/2026", clinic=True)
ENROLL_CAPTURED = recipe_sql("capturadas", "tel:+52", _GROUPS(["T1", "T2", "T3"]), clinic=True)
UPDATE_STATUS = recipe_sql("estatus", "+52", [("group", "ALL", "add", None)] + _GROUPS(["PREGNANT", "PUERPERIUM"]))
MOVE_COHORT = recipe_sql("rescate", "+", [
    ("flow_start", "incentivesCollect5", "start", None), ("group", "T3", "add", None),
    ("group", "NOT3", "remove", None), ("group", "T2", "remove", None), ("group", "T1", "remove", None)])

_UNRESOLVED = """SELECT r.row_no, r.sheet, {m} AS phone,
       CASE WHEN {m} = '' THEN 'blank_phone' ELSE 'no_contact' END AS reason
FROM roster_sheet r WHERE r.sheet = '{sheet}'{date}
  AND NOT EXISTS (SELECT 1 FROM lc WHERE lc.phone = {m} AND {m} <> '')"""

UNRESOLVED_ROSTER_ROWS = f"WITH {LATEST_CONTACTS}\n" + "\nUNION ALL\n".join(
    _UNRESOLVED.format(m=_match(p).replace("phone", "r.phone"), sheet=s, date=d) for s, p, d in [
        ("altas_remotas", "tel:+52", " AND r.date = '15/03/2026'"), ("capturadas", "tel:+52", ""),
        ("estatus", "+52", ""), ("rescate", "+", "")])

ASSIGN_COHORTS = """WITH rows AS (
  SELECT r.*, c.cl_treatmentArm AS ext_cl_treatmentarm FROM roster_sheet r
  LEFT JOIN clinic_list c ON c.clues = r.ext_clues AND r.ext_clues <> '' WHERE r.sheet = 'altas_remotas')
""" + "\nUNION ALL\n".join(
    f"SELECT row_no, '{g}' AS \"group\" FROM rows WHERE {RULES[g]}"
    for g in ["PREGNANT", "spillovers", "NOT3", "T1", "T2", "T3"])
