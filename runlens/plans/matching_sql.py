"""Reference SQL (DuckDB dialect) for suggested contacts: every unresolved row compared with every contact."""

from runlens.plans.enrolment_sql import UNRESOLVED_ROSTER_ROWS
from runlens.plans.exports_sql import LATEST_CONTACTS

_NAME = ("nullif(trim(regexp_replace(translate(lower({c}), 'áéíóúñ', 'aeioun'), "
         "'[\\x09-\\x0D\\x20\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g')), '')")
_DIGITS = "CASE WHEN len(regexp_replace({c}, '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace({c}, '[^0-9]', '', 'g'), 10) END"

MATCH_UNRESOLVED_ROWS = f"""WITH {LATEST_CONTACTS},
u AS ({UNRESOLVED_ROSTER_ROWS.replace(" AND r.date = '15/03/2026'", "")}),
r AS (SELECT row_no, {_NAME.format(c='rp_name')} AS name, {_DIGITS.format(c='phone')} AS digits
      FROM roster_sheet WHERE row_no IN (SELECT row_no FROM u)),
c AS (SELECT uuid, {_NAME.format(c='name')} AS other, {_DIGITS.format(c='phone')} AS other_digits FROM lc),
x AS (SELECT *, coalesce(digits = other_digits, false) AS same_phone FROM r, c
      WHERE digits = other_digits OR abs(len(name) - len(other)) <= 2),
-- Distances count characters: letters beyond ASCII are first replaced by ones that names don't hold.
d AS (SELECT DISTINCT row_no, uuid, same_phone, greatest(len(name), len(other)) AS longer,
             CAST(levenshtein(translate(name, 'üçß', '{{}}~'), translate(other, 'üçß', '{{}}~')) AS INT) AS name_distance FROM x)
SELECT row_no, uuid, same_phone, name_distance FROM d
WHERE same_phone OR (name_distance <= 2 AND name_distance * 5 <= longer)"""
