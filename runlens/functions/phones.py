"""Phone and URN expressions.

Rosters hold local ten-digit numbers typed by hand; the platform stores
``+52…`` phones and ``tel:+52…`` URNs. Only U+0020 spaces are removed: other
characters are kept so that a mistyped number stays visibly wrong instead of
matching somebody else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions import as_col

# The three prefixed forms the enrolment recipes use.
TEL_52 = "tel:+52"
PLUS_52 = "+52"
PLUS = "+"


def normalize_phone(c, prefix: str) -> Column:
    """``prefix`` + the phone without spaces; '' when nothing is left."""
    rest = F.replace(as_col(c), F.lit(" "), F.lit(""))
    return F.when(rest == F.lit(""), F.lit("")).otherwise(F.concat(F.lit(prefix), rest))


def urn_to_phone(c) -> Column:
    """Drop the URN scheme: the first four characters (``tel:``)."""
    return F.substring(as_col(c), 5, 1 << 30)


def phone_to_urn(c) -> Column:
    return F.concat(F.lit("tel:"), as_col(c))


def without_tel(c) -> Column:
    """A ``tel:`` form turned back into a bare phone; '' stays ''."""
    col = as_col(c)
    return F.when(col.startswith("tel:"), urn_to_phone(col)).otherwise(col)
