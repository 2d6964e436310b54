"""CSV sources and sinks.

Exports are written as UTF-8 CSV with a header, one file per partition, in
a form that reads back exactly: quotes are escaped by doubling them, cells are
never trimmed, an empty string is written as ``""`` and a null as nothing,
and timestamps keep their microseconds and UTC offset.
"""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens.functions.text import blank_and_strip

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_EXACT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

# Encoding of spreadsheet exports read by the recipes (Latin-1).
SHEET_ENCODING = "ISO-8859-1"


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", mode: str = "overwrite",
              quote_all: bool = False, compression: str = "gzip") -> str:
    """Write ``df`` as CSV with a header, replacing what is at ``path``.

    Exports repeat each record's header in all its rows, so files are compressed
    (``.csv.gz``) unless ``compression`` is ``none``.
    """
    (df.write.mode(mode).options(**_EXACT).option("encoding", encoding).option("compression", compression)
     .option("quoteAll", str(quote_all).lower()).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read a CSV written by :func:`write_csv` back with its declared schema.

    The round trip is exact: '' and null stay apart, and timestamps keep
    their microseconds.
    """
    # A null marker made up after the file was written is in none of its cells; with any marker set,
    # a quoted empty cell ('') stays apart from an unquoted one (null).
    marker = uuid.uuid4().hex
    return (spark.read.options(**_EXACT).option("encoding", encoding).option("multiLine", "true")
            .option("nullValue", marker)
            .option("mode", "FAILFAST").schema(schema).csv(path))


def scan_text_csv(spark: SparkSession, path: str, subset: Sequence[str] | None = None,
                  encoding: str = SHEET_ENCODING, strip: bool = True) -> DataFrame:
    """Read a CSV export as a text table.

    Every column is a string, missing cells are '' and, with ``strip``, cells
    lose surrounding white space. ``subset`` keeps only the named columns; the
    scan then parses only those.
    """
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("multiLine", "true").option("encoding", encoding)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("inferSchema", "false").csv(path))
    cols = list(subset) if subset is not None else raw.columns
    return raw.select(*[blank_and_strip(F.col(f"`{c}`"), strip).alias(c) for c in cols])


def scan_worksheets(spark: SparkSession, root: str, sheets: Sequence[str] | None = None,
                    encoding: str = "UTF-8", sheet_col: str = "sheet") -> DataFrame:
    """Read worksheet exports laid out as ``<root>/sheet=<name>/`` into one text table.

    Each sheet is read on its own, because a multi-file CSV scan matches columns
    by position, then the sheets are stacked by column name; a column a sheet
    lacks is null there. Blank cells are '' and nothing is stripped. The
    sheet's name is added as ``sheet_col``. ``sheets`` selects folders by name.
    """
    if sheets is None:
        listing = spark.read.format("binaryFile").load(root).select("path")
        found = listing.select(F.regexp_extract("path", r"/sheet=([^/]+)/", 1).alias("sheet")).distinct()
        sheets = sorted(r.sheet for r in found.collect() if r.sheet)
    frames = []
    for sheet in sheets:
        raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
               .option("multiLine", "true").option("encoding", encoding)
               .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
               .csv(f"{root.rstrip('/')}/sheet={sheet}"))
        frames.append(raw.select(F.lit(sheet).alias(sheet_col),
                                 *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns]))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as an exact CSV export at ``path`` and return the export read back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
