"""Landed JSON pages: objects whose list ``results`` holds records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def scan_records(spark: SparkSession, path: str, schema: StructType, page_per_file: bool = False) -> DataFrame:
    """All records of the pages at ``path``, with the declared ``schema``.

    A page is a line, or with ``page_per_file`` a whole file. Keys that a record leaves out read as
    null. A landing without records gives an empty table; text that is no JSON stops the read.
    """
    pages = spark.read.schema(StructType([StructField("results", ArrayType(schema))])).options(
        mode="FAILFAST", multiLine=page_per_file).json(path)
    return pages.select(F.inline("results"))
