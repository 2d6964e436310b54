"""Reference SQL (DuckDB dialect) for the reach of any period, with exact counts of contacts."""

from runlens.plans.analytics_sql import LOCAL_DAY
from runlens.plans.run_steps_sql import LATEST_RUNS

REACH_ANY_PERIOD = f"""WITH {LATEST_RUNS},
r AS (SELECT {LOCAL_DAY.format(c='created_on')} AS d, contact.uuid AS contact FROM latest),
p AS (SELECT CAST(day AS DATE) AS day, days FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS day FROM r),
             (SELECT unnest([1, 7, 30]) AS days))
SELECT day, days, count(r.d) AS runs, count(DISTINCT contact) AS contacts
FROM p LEFT JOIN r ON r.d <= day AND r.d > day - days GROUP BY day, days"""
