"""Reference SQL (DuckDB dialect) for the incremental loads: what the stored history holds."""

from runlens.plans.run_steps_sql import EXPORT_RUNS

CUT = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
HISTORY = EXPORT_RUNS.replace("FROM flow_runs", f"FROM flow_runs WHERE fetched_on < {CUT}")
BATCH = EXPORT_RUNS.replace("FROM flow_runs", f"FROM flow_runs WHERE fetched_on >= {CUT}")

APPEND_NEW_RUNS = f"""WITH h AS ({HISTORY}), n AS ({BATCH}), m AS (SELECT max(time) AS mark FROM h)
SELECT * FROM h
UNION ALL SELECT n.* FROM n, m WHERE n.time > m.mark
UNION ALL SELECT * FROM n WHERE node IS NULL AND id NOT IN (SELECT id FROM h)"""

UPSERT_RUNS = EXPORT_RUNS

APPEND_TABLE = f"""WITH h AS ({HISTORY}), n AS ({BATCH})
SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM (SELECT * FROM h UNION ALL SELECT * FROM n)"""

_BASE = "TIMESTAMPTZ '2015-05-01 23:58:24.268244+00'"
_NOW = "TIMESTAMPTZ '2026-08-01 00:00:00+00'"

CATCH_UP_RUNS_BY_DAY = f"""WITH e AS ({EXPORT_RUNS})
SELECT *, CASE WHEN modified_on < {_BASE} THEN 0
               ELSE least(floor((epoch_us(modified_on) - epoch_us({_BASE})) / 86400000000)::BIGINT + 1,
                          (epoch_us({_NOW}) - epoch_us({_BASE})) // 86400000000 + 1) END AS slice_no
FROM e"""
