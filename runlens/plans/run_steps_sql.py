"""Reference SQL (DuckDB dialect) for the run-step queries.

Each statement runs over views named after the landed tables and states what
the matching job in ``runlens.plans.run_steps`` returns. The tests compare
both on the sample tables.
"""

LATEST_RUNS = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_on DESC, fetched_on DESC,
      flow.uuid DESC NULLS LAST, flow.name DESC NULLS LAST, contact.uuid DESC NULLS LAST,
      contact.name DESC NULLS LAST, responded DESC NULLS LAST, created_on DESC NULLS LAST,
      exited_on DESC NULLS LAST, exit_type DESC NULLS LAST, len(path) DESC NULLS LAST,
      cardinality("values") DESC NULLS LAST) AS rn
    FROM flow_runs) WHERE rn = 1
)"""

VISITS = """
visits AS (
  SELECT id, CAST(i - 1 AS INTEGER) AS pos, path[i].node AS node, path[i].time AS time,
         CASE WHEN i + 2 <= len(path) THEN path[i + 2].node END AS node_after_next
  FROM (SELECT id, path, unnest(range(1, len(path) + 1)) AS i FROM latest)
)"""

FIRST_VISITS_CTE = """
fv AS (
  SELECT id, node, min(time) AS time, min(pos) AS first_pos, CAST(count(*) AS INTEGER) AS visits,
         CAST(sum(CASE WHEN node_after_next = node THEN 1 ELSE 0 END) AS INTEGER) AS repeats
  FROM visits GROUP BY id, node
)"""

ANSWERS = """
ans AS (
  SELECT id, node, label, time, value, category FROM (
    SELECT id, e.value.node AS node, e.key AS label, e.value.time AS time, e.value.value AS value,
           e.value.category AS category,
           row_number() OVER (PARTITION BY id, e.value.node ORDER BY e.value.time DESC, e.key DESC) AS rn
    FROM (SELECT id, unnest(map_entries("values")) AS e FROM latest)) WHERE rn = 1
)"""

FLOW_NODES = """
fl AS (
  SELECT fetched_on, i AS fpos, flows[i] AS flow
  FROM (SELECT fetched_on, flows, unnest(range(1, len(flows) + 1)) AS i FROM flow_defs)
),
st AS (
  SELECT fetched_on, fpos, flow.metadata.uuid AS flow_uuid, j AS spos, flow.action_sets[j] AS s
  FROM (SELECT *, unnest(range(1, len(flow.action_sets) + 1)) AS j FROM fl)
),
nodes AS (
  SELECT flow_uuid, node, type, msg FROM (
    SELECT flow_uuid, s.uuid AS node, s.actions[1].type AS type, s.actions[1].msg AS msg,
           row_number() OVER (PARTITION BY flow_uuid, s.uuid ORDER BY fetched_on DESC, fpos, spos) AS rn
    FROM st) WHERE rn = 1
),
known AS (SELECT DISTINCT flow.metadata.uuid AS flow_uuid FROM fl WHERE flow.metadata.uuid IS NOT NULL)"""

LOCALIZED_MSG = """CASE WHEN json_valid(n.msg) AND json_type(n.msg) = 'OBJECT'
                AND json_type(n.msg, '$.spa') = 'VARCHAR'
           THEN json_extract_string(n.msg, '$.spa') ELSE n.msg END"""

RUN_STEPS_BODY = f"""
WITH {LATEST_RUNS}, {VISITS}, {FIRST_VISITS_CTE}, {ANSWERS}, {FLOW_NODES},
steps AS (
  SELECT f.id, f.node, f.first_pos,
         CASE WHEN a.node IS NOT NULL THEN 'values' ELSE 'steps' END AS origin,
         CASE WHEN a.node IS NOT NULL THEN a.label ELSE '0' END AS label,
         CASE WHEN a.node IS NOT NULL THEN a.time ELSE f.time END AS time,
         coalesce(a.value, '') AS value, a.category,
         CASE WHEN a.node IS NOT NULL THEN f.repeats ELSE 0 END AS mistakes,
         CASE WHEN a.node IS NULL THEN n.type END AS type,
         CASE WHEN a.node IS NULL THEN {LOCALIZED_MSG} END AS text,
         k.flow_uuid IS NOT NULL AS known
  FROM fv f JOIN latest h ON h.id = f.id
  LEFT JOIN ans a ON a.id = f.id AND a.node = f.node
  LEFT JOIN nodes n ON n.flow_uuid = h.flow.uuid AND n.node = f.node
  LEFT JOIN known k ON k.flow_uuid = h.flow.uuid
),
kept AS (SELECT * FROM steps WHERE origin = 'values' OR known),
seq AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS "order",
         (epoch_us(lead(time) OVER w) - epoch_us(time)) / 1e6 AS step_time,
         (epoch_us(max(time) OVER (PARTITION BY id)) - epoch_us(min(time) OVER (PARTITION BY id))) / 1e6
           AS run_time
  FROM kept WINDOW w AS (PARTITION BY id ORDER BY time, first_pos)
),
export AS (
  SELECT h.id, h.flow.uuid AS flow_uuid, h.flow.name AS flow_name, h.contact.uuid AS contact_uuid,
         h.contact.name AS contact_name, h.responded, h.created_on, h.modified_on, h.exited_on,
         h.exit_type, s.node, s.time, s.origin, s.label, s.category, s.value, s.type, s.text,
         s.mistakes, s."order", s.step_time, s.run_time
  FROM latest h LEFT JOIN seq s ON s.id = h.id
)"""

EXPORT_RUNS = RUN_STEPS_BODY + "\nSELECT * FROM export"

RUN_VISITS = f"WITH {LATEST_RUNS}, {VISITS}\nSELECT id, pos, node, time FROM visits"

RUN_ANSWERS = f"WITH {LATEST_RUNS}, {ANSWERS}\nSELECT id, node, label, time, value, category FROM ans"

FIRST_VISITS = f"""WITH {LATEST_RUNS}, {VISITS}, {FIRST_VISITS_CTE}
SELECT f.id, f.node, f.time, CAST(min(v.pos) AS INTEGER) AS pos, f.visits
FROM fv f JOIN visits v ON v.id = f.id AND v.node = f.node AND v.time = f.time
GROUP BY f.id, f.node, f.time, f.visits"""

COUNT_MISTAKES = f"""WITH {LATEST_RUNS}, {VISITS}, {FIRST_VISITS_CTE}, {ANSWERS}
SELECT f.id, f.node, f.repeats AS mistakes FROM fv f
WHERE EXISTS (SELECT 1 FROM ans a WHERE a.id = f.id AND a.node = f.node)"""

CLASSIFY_STEPS = f"""WITH {LATEST_RUNS}, {VISITS}, {FIRST_VISITS_CTE}, {ANSWERS}
SELECT f.id, f.node,
       CASE WHEN a.node IS NOT NULL THEN 'values' ELSE 'steps' END AS origin,
       CASE WHEN a.node IS NOT NULL THEN a.label ELSE '0' END AS label,
       CASE WHEN a.node IS NOT NULL THEN a.time ELSE f.time END AS time,
       a.value, a.category,
       CASE WHEN a.node IS NOT NULL THEN f.repeats ELSE 0 END AS mistakes
FROM fv f LEFT JOIN ans a ON a.id = f.id AND a.node = f.node"""

SCAN_FLOW_NODES = f"WITH {FLOW_NODES}\nSELECT flow_uuid, node, type, msg FROM nodes"

LOCALIZE_TEXT = f"WITH {FLOW_NODES}\nSELECT n.flow_uuid, n.node, {LOCALIZED_MSG} AS text FROM nodes n"

LABEL_STEPS = RUN_STEPS_BODY + "\nSELECT id, node, origin, type, text FROM kept"

ORDER_STEPS = RUN_STEPS_BODY + '\nSELECT id, node, "order" FROM seq'

STEP_TIME = RUN_STEPS_BODY + "\nSELECT id, node, step_time FROM seq"

RUN_TIME = RUN_STEPS_BODY + """
SELECT h.id, max(s.run_time) AS run_time FROM latest h LEFT JOIN seq s ON s.id = h.id GROUP BY h.id"""

CLEAN_ANSWERS = f"WITH {LATEST_RUNS}, {ANSWERS}\nSELECT id, node, coalesce(value, '') AS value FROM ans"
