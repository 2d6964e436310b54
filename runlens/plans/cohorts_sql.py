"""Reference SQL (DuckDB dialect) for contacts at the time of a run, and the treatment arms compared."""

from runlens.plans.exports_sql import LATEST_CONTACTS
from runlens.plans.run_steps_sql import LATEST_RUNS

CONTACT_STATE_AT_RUN = f"""WITH {LATEST_RUNS},
v AS (SELECT uuid, modified_on, arg_max(struct_pack(g := groups, f := fields), fetched_on) AS s
      FROM contact_records GROUP BY uuid, modified_on)
SELECT r.id, r.contact.uuid AS contact_uuid, r.created_on, v.modified_on AS state_from,
       list_sort(list_distinct(list_filter(list_transform(v.s.g, lambda x: x.name), lambda x: x IS NOT NULL))) AS groups, v.s.f AS fields
FROM latest r ASOF LEFT JOIN v ON r.contact.uuid = v.uuid AND r.created_on >= v.modified_on"""

ARM_EFFECTS = f"""WITH {LATEST_RUNS}, {LATEST_CONTACTS},
c AS (SELECT fields['ext_cl_treatmentarm'] AS arm, coalesce(nullif(fields['ext_clues'], ''), 'of ' || uuid) AS clinic,
             count(*) AS n, count(*) FILTER (WHERE exit_type = 'completed') AS y
      FROM lc JOIN latest ON latest.contact.uuid = lc.uuid WHERE fields['ext_cl_treatmentarm'] IN ('1', '2', '3') GROUP BY ALL),
r AS (SELECT arm, sum(y) / sum(n) AS rate FROM c GROUP BY arm),
a AS (SELECT arm, rate, CASE WHEN count(*) > 1 THEN count(*) / (count(*) - 1) * sum((y - rate * n) ** 2) / sum(n) ** 2 END AS v
      FROM c JOIN r USING (arm) GROUP BY arm, rate)
SELECT a.arm, b.arm AS other_arm, a.rate, b.rate AS other_rate, b.rate - a.rate AS difference,
       b.rate - a.rate - 1.96 * sqrt(a.v + b.v) AS low, b.rate - a.rate + 1.96 * sqrt(a.v + b.v) AS high
FROM a JOIN a b ON a.arm < b.arm"""
