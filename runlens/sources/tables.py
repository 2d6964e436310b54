"""Loading the landed tables.

Each landed table lives under a root folder as ``<root>/<name>.parquet`` (a
file or a folder of part files). Reads always use the declared schema, so
Catalyst can prune columns (nested ones included) and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.sources.schemas import schema

TABLES = (
    "flow_runs", "flow_defs", "flow_list", "contact_records", "contact_groups", "contact_fields",
    "msg_records", "roster_sheet", "clinic_list", "processed_contacts", "report_sheets",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(root, name))
