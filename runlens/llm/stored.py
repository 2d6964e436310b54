"""Intermediate tables in the folder that the driver and all executors share.

A table written and read back survives the loss of executors, is computed once,
and is dealt out anew by a join, which lets adaptive execution split hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from runlens.session import fresh_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared one and return it read back."""
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
