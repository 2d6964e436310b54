"""Sinks: outbox tables, appends to partitioned histories and to worksheets.

Every sink writes under a path it is given and only adds or replaces its own
files there, so a job that is retried after losing an executor, or replayed,
writes the same result again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_outbox(requests: DataFrame, path: str, payload: Column, kind: str) -> DataFrame:
    """Write requests as outbox rows (typed columns, ``kind`` and JSON ``payload``) and read them back.

    ``kind`` fills the column of that name unless the requests carry their own.
    """
    if "kind" not in requests.columns:
        requests = requests.withColumn("kind", F.lit(kind))
    rows = requests.withColumn("payload", payload)
    rows.write.mode("overwrite").parquet(path)
    return requests.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def align(batch: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """``batch`` with exactly ``columns`` in that order, matched by name; absent ones are null."""
    types = types or {}
    present = set(batch.columns)
    return batch.select(*[
        (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c) if c in types
        else (F.col(c) if c in present else F.lit(None)).alias(c)
        for c in columns])
