"""Date and time expressions.

Everything here is computed from UTC instants with integer arithmetic, so
results never depend on the session time zone of whoever runs the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions import as_col

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Programme days are local days at UTC-6: day D runs from D 06:00Z to D+1 06:00Z.
LOCAL_UTC_OFFSET_HOURS = -6

# Date cells holding this placeholder carry no date.
DATE_PLACEHOLDER = "a punto"
MAX_DATE_CHARS = 10

_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+]00:00)\z"
_DMY = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"


def ts(text: str) -> Column:
    """A timestamp literal from ISO-8601 text with an explicit zone (e.g. ``Z``)."""
    return F.lit(text).cast("timestamp")


def micros(c) -> Column:
    return F.unix_micros(as_col(c))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond fraction."""
    return (micros(end) - micros(start)) / F.lit(1_000_000.0)


def local_day(c, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """The local calendar day holding the instant, for a fixed UTC offset."""
    shifted = micros(c) + F.lit(offset_hours * MICROS_PER_HOUR)
    day_index = (shifted - F.pmod(shifted, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day_index.cast("int"))


def utc_day(c) -> Column:
    return local_day(c, 0)


def instant_text(c) -> Column:
    """ISO-8601 text in UTC with six fractional digits."""
    rest = F.pmod(micros(c), F.lit(MICROS_PER_DAY))
    second = F.floor(rest / 1_000_000)
    return F.concat(F.date_format(utc_day(c), "yyyy-MM-dd"), F.format_string(
        "T%02d:%02d:%02d.%06dZ", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60, rest % 1_000_000))


def utc_month(c) -> Column:
    """'YYYY-MM' of the instant in UTC."""
    return F.date_format(utc_day(c), "yyyy-MM")


def parse_instant(c) -> Column:
    """Timestamp from ISO-8601 text in UTC, with up to six fractional digits; other text gives null."""
    col = as_col(c)
    return F.when(col.rlike(_INSTANT), col.try_cast("timestamp"))


def parse_dmy(c) -> Column:
    """Date from strict day/month/year text (1-2 digit day and month, 4 digit year).

    Blank cells, suffixes such as `` aprox`` and impossible days give null.
    """
    col = as_col(c)
    iso = F.concat_ws("-", F.regexp_extract(col, _DMY, 3),
                      F.lpad(F.regexp_extract(col, _DMY, 2), 2, "0"),
                      F.lpad(F.regexp_extract(col, _DMY, 1), 2, "0"))
    return F.when(col.rlike(_DMY), iso.try_cast("date"))


def dmy_to_date_literal(text: str) -> dt.date:
    """Python date of a ``DD/MM/YYYY`` parameter."""
    day, month, year = (int(p) for p in text.strip().split("/"))
    return dt.date(year, month, day)


def local_day_bounds(day_text: str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> tuple[Column, Column]:
    """Instants at which the local day ``DD/MM/YYYY`` begins and the next one begins."""
    start = dt.datetime.combine(dmy_to_date_literal(day_text), dt.time()) - dt.timedelta(hours=offset_hours)
    end = start + dt.timedelta(days=1)
    return ts(start.strftime("%Y-%m-%dT%H:%M:%SZ")), ts(end.strftime("%Y-%m-%dT%H:%M:%SZ"))


def blank_bad_date(c) -> Column:
    """'' for the placeholder or for cells longer than a date; others unchanged."""
    col = as_col(c)
    return F.when((col == F.lit(DATE_PLACEHOLDER)) | (F.length(col) > MAX_DATE_CHARS),
                  F.lit("")).otherwise(col)
