"""Text cleaning expressions.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions import as_col

# Characters deleted from message text before export: both quote marks, the
# CSV delimiters ';' and ',', the en dash U+2013 and the ellipsis U+2026.
SCRUBBED_CHARS = "\"';,–…"

# Spanish accent folding for report text: these letters, in either case,
# become the plain lower-case letter; '$' and the ordinal mark are deleted.
ACCENTED = "áéíóúñÁÉÍÓÚÑ"
FOLDED = "aeiounaeioun"
DELETED_MARKS = "$ª"

# Java regex class for the Unicode White_Space property.
_WHITE_SPACE = r"\p{IsWhite_Space}"


def blank(c) -> Column:
    """Text of a cell with missing values as ''."""
    return F.coalesce(as_col(c).cast("string"), F.lit(""))


def strip_white_space(c) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces)."""
    return F.regexp_replace(as_col(c), rf"^{_WHITE_SPACE}+|{_WHITE_SPACE}+$", "")


def blank_and_strip(c, strip: bool = True) -> Column:
    """Text cell: cast to string, missing as '', optionally stripped."""
    out = blank(c)
    return strip_white_space(out) if strip else out


def scrub_text(c) -> Column:
    """Delete quotes, ';', ',', en dashes and ellipses, then CR LF pairs.

    The deletions come first, so a comma between CR and LF makes a pair that is
    then removed. A lone CR or LF stays; null stays null.
    """
    return F.replace(F.translate(as_col(c), SCRUBBED_CHARS, ""), F.lit("\r\n"), F.lit(""))


def to_printable_ascii(c) -> Column:
    """Missing text as '', and every code point outside U+0020..U+007E as one space."""
    return F.regexp_replace(F.coalesce(as_col(c), F.lit("")), r"[^\x20-\x7E]", " ")


def fold_accents(c) -> Column:
    """Fold Spanish accents to plain lower-case letters and delete '$' and 'ª'."""
    return F.translate(as_col(c), ACCENTED + DELETED_MARKS, FOLDED)


def localize_text(msg, language: str = "spa") -> Column:
    """The ``language`` entry of a message stored as a JSON language map.

    A message that is a JSON object with a string member named ``language``
    gives that member; anything else (plain text, even text containing the
    letters of the language code, or a map without that member) is returned
    unchanged. Null stays null.
    """
    m = as_col(msg)
    parsed = F.try_parse_json(m)
    member = F.try_variant_get(parsed, f"$.{language}", "variant")
    return F.when(F.schema_of_variant(member) == F.lit("STRING"),
                  F.try_variant_get(parsed, f"$.{language}", "string")).otherwise(m)
