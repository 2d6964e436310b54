"""Reference SQL (DuckDB dialect) for the programme analytics."""

from runlens.plans.exports_sql import LATEST_MESSAGES
from runlens.plans.run_steps_sql import LATEST_RUNS, RUN_STEPS_BODY

LOCAL_DAY = "CAST(timezone('UTC', {c} - INTERVAL 6 HOUR) AS DATE)"

NODE_MISTAKE_SUMMARY = RUN_STEPS_BODY + """
SELECT flow_uuid, node, count(*) AS runs, sum(mistakes)::BIGINT AS total_mistakes,
       count(*) FILTER (WHERE mistakes >= 1) AS runs_with_mistakes
FROM export WHERE origin = 'values' GROUP BY flow_uuid, node"""

ANSWER_CATEGORY_COUNTS = RUN_STEPS_BODY + """
SELECT flow_uuid, label, category, count(*) AS answers FROM export WHERE origin = 'values'
GROUP BY flow_uuid, label, category"""

FLOW_COMPLETION_SUMMARY = f"""WITH {LATEST_RUNS}
SELECT flow.uuid AS flow_uuid, count(*) AS runs,
       count(*) FILTER (WHERE exit_type = 'completed') AS completed,
       count(*) FILTER (WHERE exit_type = 'interrupted') AS interrupted,
       count(*) FILTER (WHERE exit_type = 'expired') AS expired,
       count(*) FILTER (WHERE exit_type IS NULL) AS active,
       count(*) FILTER (WHERE responded) AS responded,
       count(DISTINCT contact.uuid) AS contacts
FROM latest GROUP BY flow.uuid"""

FLOW_DAILY_ACTIVITY = f"""WITH {LATEST_RUNS}
SELECT {LOCAL_DAY.format(c='created_on')} AS day, flow.uuid AS flow_uuid, count(*) AS runs,
       count(*) FILTER (WHERE exit_type = 'completed') AS completed,
       count(*) FILTER (WHERE responded) AS responded, count(DISTINCT contact.uuid) AS contacts
FROM latest GROUP BY ALL"""

STEP_TIME_QUANTILES = RUN_STEPS_BODY + """,
ranked AS (SELECT flow_uuid, node, step_time,
                  row_number() OVER (PARTITION BY flow_uuid, node ORDER BY step_time) AS r,
                  count(*) OVER (PARTITION BY flow_uuid, node) AS n
           FROM export WHERE step_time IS NOT NULL)
SELECT flow_uuid, node, any_value(n) AS n,
       max(step_time) FILTER (WHERE r = ceil(0.5 * n)) AS p50,
       max(step_time) FILTER (WHERE r = ceil(0.9 * n)) AS p90
FROM ranked GROUP BY flow_uuid, node"""

APPROX_CONTACTS_PER_FLOW = f"""WITH {LATEST_RUNS}
SELECT flow.uuid AS flow_uuid, strftime(timezone('UTC', created_on), '%Y-%m') AS month, count(*) AS runs,
       count(DISTINCT contact.uuid) AS contacts
FROM latest GROUP BY ALL"""

NODE_DROPOFF = f"""WITH {LATEST_RUNS}
SELECT flow.uuid AS flow_uuid, path[len(path)].node AS node, count(*) AS runs FROM latest
WHERE exit_type IS DISTINCT FROM 'completed' AND len(path) > 0 GROUP BY ALL"""

MESSAGE_STATUS_DAILY = f"""WITH {LATEST_MESSAGES}
SELECT {LOCAL_DAY.format(c='created_on')} AS day, direction, status, count(*) AS messages FROM lm GROUP BY ALL"""

CONTACT_ACTIVITY = f"""WITH {LATEST_RUNS}, {LATEST_MESSAGES},
r AS (SELECT contact.uuid AS contact_uuid, count(*) AS runs,
             count(*) FILTER (WHERE exit_type = 'completed') AS completed_runs, max(modified_on) AS last_run
      FROM latest GROUP BY 1),
m AS (SELECT contact.uuid AS contact_uuid, count(*) FILTER (WHERE direction = 'in') AS msgs_in,
             count(*) FILTER (WHERE direction = 'out') AS msgs_out, max(created_on) AS last_msg
      FROM lm GROUP BY 1)
SELECT coalesce(r.contact_uuid, m.contact_uuid) AS contact_uuid, coalesce(runs, 0) AS runs,
       coalesce(completed_runs, 0) AS completed_runs, coalesce(msgs_in, 0) AS msgs_in,
       coalesce(msgs_out, 0) AS msgs_out, greatest(last_run, last_msg) AS last_activity
FROM r FULL OUTER JOIN m ON r.contact_uuid = m.contact_uuid"""
