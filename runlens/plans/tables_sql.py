"""Reference SQL (DuckDB dialect) for the cleaning, filter and lookup queries."""

from runlens.plans.exports_sql import LATEST_CONTACTS, LATEST_MESSAGES, SCRUBBED
from runlens.plans.run_steps_sql import LATEST_RUNS

# Characters with the Unicode White_Space property.
WHITE_SPACE = ("[\\x09-\\x0D\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
               "\\x{202F}\\x{205F}\\x{3000}]")

_STRIP = "regexp_replace(coalesce({c}, ''), '^' || '{ws}' || '+|' || '{ws}' || '+$', '', 'g')"

BLANK_AND_STRIP = f"""WITH {LATEST_CONTACTS}
SELECT uuid, {_STRIP.format(c='name', ws=WHITE_SPACE)} AS name, {_STRIP.format(c='phone', ws=WHITE_SPACE)} AS phone,
       {_STRIP.format(c='language', ws=WHITE_SPACE)} AS language FROM lc"""

_NOSPACE = "replace(phone, ' ', '')"

NORMALIZE_PHONES = f"""SELECT row_no,
  CASE WHEN {_NOSPACE} = '' THEN '' ELSE 'tel:+52' || {_NOSPACE} END AS phone_tel52,
  CASE WHEN {_NOSPACE} = '' THEN '' ELSE '+52' || {_NOSPACE} END AS phone_plus52,
  CASE WHEN {_NOSPACE} = '' THEN '' ELSE '+' || {_NOSPACE} END AS phone_plus
FROM roster_sheet"""

CONVERT_URNS = f"""WITH {LATEST_CONTACTS}
SELECT uuid, substr(urns[1], 5) AS urn_phone, 'tel:' || phone AS phone_urn FROM lc"""

_BAD = "CASE WHEN {c} = 'a punto' OR length({c}) > 10 THEN '' ELSE {c} END"

BLANK_BAD_DATES = f"""SELECT row_no, {_BAD.format(c='rp_duedate')} AS rp_duedate,
       {_BAD.format(c='rp_apptdate')} AS rp_apptdate FROM roster_sheet"""

SCRUB_TEXT = f"WITH {LATEST_MESSAGES}\nSELECT id, {SCRUBBED} AS text FROM lm"

TO_PRINTABLE_ASCII = f"""WITH {LATEST_MESSAGES}
SELECT id, regexp_replace(coalesce(text, ''), '[^\\x20-\\x7E]', ' ', 'g') AS text FROM lm"""

_FOLD = "translate({c}, 'áéíóúñÁÉÍÓÚÑ$ª', 'aeiounaeioun')"

FOLD_ACCENTS = f"""SELECT row_no, {_FOLD.format(c='observaciones')} AS observaciones,
       {_FOLD.format(c='nombre_clinica')} AS nombre_clinica,
       {_FOLD.format(c='connect_pbs_nres_action')} AS connect_pbs_nres_action FROM report_sheets"""

REFORMAT_DATES = """WITH p AS (
  SELECT row_no, CASE WHEN regexp_full_match(date, '(\\d{1,2})/(\\d{1,2})/(\\d{4})')
    THEN try_cast(regexp_extract(date, '(\\d{1,2})/(\\d{1,2})/(\\d{4})', 3) || '-' ||
                  lpad(regexp_extract(date, '(\\d{1,2})/(\\d{1,2})/(\\d{4})', 2), 2, '0') || '-' ||
                  lpad(regexp_extract(date, '(\\d{1,2})/(\\d{1,2})/(\\d{4})', 1), 2, '0') AS DATE) END AS d
  FROM roster_sheet)
SELECT row_no, strftime(d, '%Y-%m-%d') AS iso, strftime(d, '%d-%m-%Y') AS dmy,
       strftime(d + INTERVAL 1 DAY, '%Y-%m-%d') AS next_iso FROM p"""

FILTER_ENTRY_DATE = "SELECT row_no, sheet, date FROM roster_sheet WHERE date = '15/03/2026'"

FILTER_TIME_RANGE = f"""WITH {LATEST_RUNS}
SELECT id, modified_on FROM latest
WHERE modified_on >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND modified_on < TIMESTAMPTZ '2026-04-01 00:00:00+00'"""

FILTER_ATTRIBUTES = f"""WITH {LATEST_MESSAGES}
SELECT id, folder, status FROM lm WHERE folder = 'failed' AND status IN ('failed', 'errored')"""

UNRESPONDED_RUNS = f"""WITH {LATEST_RUNS}
SELECT id, flow.uuid AS flow_uuid, contact.uuid AS contact_uuid FROM latest WHERE NOT responded"""

FILTER_LOCAL_DAY = """SELECT contact, contact_created_on FROM processed_contacts
WHERE try_cast(contact_created_on AS TIMESTAMPTZ) > TIMESTAMPTZ '2026-03-15 06:00:00+00'
  AND try_cast(contact_created_on AS TIMESTAMPTZ) < TIMESTAMPTZ '2026-03-16 06:00:00+00'"""

FILTER_INCOMPLETE = """SELECT contact, phone, has_duedate, has_apptdate FROM processed_contacts
WHERE (has_duedate = '0' OR has_apptdate = '0') AND phone <> ''"""

ENRICH_TREATMENT_ARM = """SELECT r.row_no, r.ext_clues, c.cl_treatmentArm AS ext_cl_treatmentarm
FROM roster_sheet r LEFT JOIN clinic_list c ON c.clues = r.ext_clues AND r.ext_clues <> ''"""

RESOLVE_CONTACT_IDS = f"""WITH {LATEST_CONTACTS},
r AS (SELECT row_no, CASE WHEN replace(phone, ' ', '') = '' THEN ''
                          WHEN sheet = 'rescate' THEN '+' || replace(phone, ' ', '')
                          ELSE '+52' || replace(phone, ' ', '') END AS phone FROM roster_sheet)
SELECT r.row_no, r.phone, lc.uuid FROM r LEFT JOIN lc ON lc.phone = r.phone AND r.phone <> ''"""

HEAD_TAIL = """SELECT * FROM (SELECT row_no, 'head' AS part, sheet, phone FROM roster_sheet ORDER BY row_no LIMIT 5)
UNION ALL SELECT * FROM (SELECT row_no, 'tail' AS part, sheet, phone FROM roster_sheet ORDER BY row_no DESC LIMIT 5)"""

SLICE_BY_DAY = f"""WITH {LATEST_RUNS},
k AS (SELECT id, modified_on,
        CASE WHEN modified_on < TIMESTAMPTZ '2015-05-01 23:58:24.268244+00' THEN 0
             ELSE least(floor((epoch_us(modified_on) - epoch_us(TIMESTAMPTZ '2015-05-01 23:58:24.268244+00'))
                              / 86400000000)::BIGINT + 1,
                        date_diff('day', TIMESTAMPTZ '2015-05-01 23:58:24.268244+00', TIMESTAMPTZ '2026-08-01 00:00:00+00') + 1)
        END AS slice_no,
        (epoch_us(TIMESTAMPTZ '2026-08-01 00:00:00+00') - epoch_us(TIMESTAMPTZ '2015-05-01 23:58:24.268244+00'))
          // 86400000000 AS p
      FROM latest)
SELECT id, modified_on, slice_no,
       CASE WHEN slice_no > 0 THEN make_timestamptz(epoch_us(TIMESTAMPTZ '2015-05-01 23:58:24.268244+00')
                                                    + (slice_no - 1) * 86400000000) END AS slice_start,
       CASE WHEN slice_no <= p THEN make_timestamptz(epoch_us(TIMESTAMPTZ '2015-05-01 23:58:24.268244+00')
                                                     + slice_no * 86400000000) END AS slice_end
FROM k"""

HIGH_WATER_MARK = """SELECT max(greatest(list_max([p.time FOR p IN path]), list_max([v.time FOR v IN map_values("values")])))
         AS max_step_time, max(modified_on) AS max_modified_on, max(fetched_on) AS max_fetched_on FROM flow_runs"""
