"""Reference SQL (DuckDB dialect) for conversations with contacts."""

from runlens.plans.exports_sql import LATEST_MESSAGES

MESSAGE_SESSIONS = f"""WITH {LATEST_MESSAGES},
m AS (SELECT id, contact.uuid AS contact_uuid, direction, created_on,
             lag(created_on) OVER w AS before, lag(direction) OVER w AS direction_before
      FROM lm WHERE contact.uuid IS NOT NULL WINDOW w AS (PARTITION BY contact.uuid ORDER BY created_on, id)),
s AS (SELECT *, coalesce(created_on - before > INTERVAL 24 HOUR, true) AS begins FROM m),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY contact_uuid ORDER BY created_on, id ROWS UNBOUNDED PRECEDING) AS no,
             NOT begins AND direction = 'in' AND direction_before = 'out' AS reply FROM s)
SELECT contact_uuid, min(created_on) AS started_on, max(created_on) AS ended_on,
       count(*) FILTER (WHERE direction = 'in') AS msgs_in, count(*) FILTER (WHERE direction = 'out') AS msgs_out,
       count(*) FILTER (WHERE reply) AS replies,
       avg(epoch_us(created_on) - epoch_us(before)) FILTER (WHERE reply) / 1e6 AS mean_reply_seconds
FROM n GROUP BY contact_uuid, no"""

UNREACHABLE_CONTACTS = f"""WITH {LATEST_MESSAGES},
m AS (SELECT contact.uuid AS contact_uuid, id, created_on, status = 'delivered' AS delivered FROM lm
      WHERE contact.uuid IS NOT NULL AND status IN ('delivered', 'failed', 'errored')),
n AS (SELECT *, coalesce(sum(delivered::INT) OVER (PARTITION BY contact_uuid ORDER BY created_on, id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS no FROM m),
s AS (SELECT contact_uuid, min(created_on) FILTER (WHERE NOT delivered) AS first_failed_on,
             count(*) FILTER (WHERE NOT delivered) AS failures, min(created_on) FILTER (WHERE delivered) AS recovered_on
      FROM n GROUP BY contact_uuid, no)
SELECT * FROM s WHERE failures > 0
  AND coalesce(recovered_on, (SELECT max(created_on) FROM msg_records)) - first_failed_on > INTERVAL 72 HOUR"""
