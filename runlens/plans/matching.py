"""Suggestions for roster rows that no contact's phone fits exactly.

Names are compared by edit distance, without comparing all names with each other. Two edits
leave at least two of four pieces of a name as they are, moved by two characters at most.
So names meet on two equal pieces at possible places, short ones on themselves with up to one
character left out, and only those that meet are measured. No pair within the limits is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.text import strip_white_space
from runlens.plans.enrolment import recipe_matches
from runlens.plans.exports import current_contacts

#: Most edits between names that fit, and the least characters of the longer name for each.
EDITS, PER_EDIT = 2, 5
PIECES = EDITS + 2
#: Names up to this length may differ by one edit only.
SHORT = EDITS * PER_EDIT - 1
#: Letters compared as plain ones.
ACCENTED, PLAIN = "áéíóúñ", "aeioun"


def comparable_name(name: str) -> Column:
    """Lower-case letters without Spanish accents, single spaces; null for blank names."""
    text = F.regexp_replace(strip_white_space(F.lower(name)), r"\p{IsWhite_Space}+", " ")
    text = F.translate(text, ACCENTED, PLAIN)
    return F.when(text != "", text)


def last_ten_digits(phone: str) -> Column:
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def _shifts() -> list[tuple[int, int, int, int, int]]:
    """How two pieces may have moved: their numbers, their shifts, and by how much the whole name is longer."""
    near = range(-EDITS, EDITS + 1)
    return [(i, j, a, b, longer) for i in range(PIECES) for j in range(i + 1, PIECES) for a in near for b in near for longer in near
            if abs(a) + abs(b - a) + abs(longer - b) <= EDITS]


def _short_keys(name: str) -> Column:
    """A short name and all that one character less leaves of it."""
    less = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.when(F.length(name) <= SHORT, F.array_union(F.array(name), less))


def _piece_keys(name: str, moved: bool) -> Column:
    """Pairs of pieces of a name, each with the length of the name it belongs to; ``moved``: where other names may have them."""
    shifts = _shifts() if moved else [s for s in _shifts() if s[2:] == (0, 0, 0)]
    shift = F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip("ijabl", s)]) for s in shifts])

    def key(s: Column) -> Column:
        length = F.length(name) - s["l"]
        begin = lambda piece: F.floor(piece * length / PIECES).cast("int")
        ends = F.when((begin(s["i"]) + s["a"] >= 0) & (begin(s["j"] + 1) + s["b"] <= F.length(name)) & (length > SHORT - EDITS), F.lit(":"))
        piece = lambda number, by: F.substring(name, begin(number) + by + 1, begin(number + 1) - begin(number))
        return F.concat(ends, length, ends, s["i"], ends, s["j"], ends, piece(s["i"], s["a"]), ends, piece(s["j"], s["b"]))

    return F.when(F.length(name) > SHORT - EDITS, F.array_distinct(F.array_compact(F.transform(shift, key))))


def _keys(name: str, moved: bool) -> Column:
    none = F.array().cast("array<string>")
    return F.concat(F.coalesce(_short_keys(name), none), F.coalesce(_piece_keys(name, moved), none))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a name of ``left`` and one of ``right`` (``name`` each) that fit, as ``name`` and ``other``."""
    # A name has up to some hundred keys, which size estimates don't count. So names are spread over all
    # partitions before, and the join is told not to broadcast their keys, which would fill the driver.
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = left.select("name").where("name IS NOT NULL").repartition(parts, "name").distinct().select(
        "name", F.explode(_keys("name", True)).alias("key"))
    known = right.select(F.col("name").alias("other")).where("other IS NOT NULL").repartition(parts, "other").distinct().select(
        "other", F.explode(_keys("other", False)).alias("key"))
    edits = F.levenshtein("name", "other", EDITS)
    fits = (edits >= 0) & (edits * PER_EDIT <= F.greatest(F.length("name"), F.length("other")))
    return asked.join(known.hint("merge"), "key").where(fits).select("name", "other").distinct()


def suggest_contacts(rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every contact (``uuid``, ``phone``, ``name``) that fits a row (``row_no``, ``phone``, ``name``) by phone or by name."""
    asked = rows.select("row_no", last_ten_digits("phone").alias("digits"), comparable_name("name").alias("name"))
    known = contacts.select("uuid", last_ten_digits("phone").alias("other_digits"), comparable_name("name").alias("other"))
    by_phone = asked.join(known, F.col("digits") == F.col("other_digits"))
    by_name = asked.join(similar_names(asked, known.select(F.col("other").alias("name"))), "name").join(known, "other")
    # A pair that fits both ways comes twice, the same each time.
    return by_phone.unionByName(by_name).distinct().select(
        "row_no", "uuid", F.coalesce(F.col("digits") == F.col("other_digits"), F.lit(False)).alias("same_phone"),
        F.levenshtein("name", "other").alias("name_distance"))


def match_unresolved_rows(spark: SparkSession, root: str) -> DataFrame:
    """Contacts that the unresolved roster rows of every date may belong to, despite mistyped phones and names."""
    rows = recipe_matches(spark, root, date=None).where("uuid IS NULL").select("row_no", "phone", F.col("rp_name").alias("name"))
    return suggest_contacts(rows, current_contacts(spark, root, ["phone", "name"]))
