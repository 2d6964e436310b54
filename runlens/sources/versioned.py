"""Versioned batch stores: upserts on plain Parquet, with compaction.

A store is a folder of batches, ``<store>/batch=<n>/``. Each load writes its
rows as a new batch, overwriting only its own folder, so replaying a load
rewrites the same files and changes nothing. Reading resolves the current
state: per key, the rows of the newest version (greatest version columns,
then greatest batch) win.

Many small batches make many small files and old versions, so :func:`compact` merges them.
It writes the newest versions of some batches as one *run*, then a manifest that names the
runs which stand for all batches up to some number. A reader takes the last manifest, its runs
and the later batches, so a compaction that stops before its manifest is there changes
nothing. Runs merge with earlier ones of similar size only: a row is rewritten
some log(rows) times, and there are some log(rows) runs. What a manifest no longer names isn't
read and can be removed when no reader is left that began before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from runlens.session import path_exists

BATCH_COL = "batch"
MANIFEST_SCHEMA = "generation long, run string, up_to long, rows long"
#: Rows in a file of a run, at most.
FILE_ROWS = 1_000_000
#: A run is merged with the one before it unless that has more than so many times its rows.
GROWTH = 2


def write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id``; a replay of the same batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{store.rstrip('/')}/{BATCH_COL}={int(batch_id)}")


def manifest(spark: SparkSession, store: str) -> list[Row]:
    """The runs of the store's newest manifest, oldest first; none before the first compaction."""
    path = f"{store.rstrip('/')}/_manifest"
    if not path_exists(spark, path):
        return []
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    # One row for each run, of which there are few.
    return sorted(rows.join(rows.agg(F.max("generation").alias("generation")), "generation").collect(), key=lambda r: r.up_to)


def _stored_rows(spark: SparkSession, store: str, schema: StructType, runs: Sequence[Row], after: int) -> DataFrame:
    """Rows of the given runs and of the batches after number ``after``."""
    whole = StructType([*schema.fields, StructField(BATCH_COL, LongType())])
    rows = spark.read.schema(whole).parquet(store).where(F.col(BATCH_COL) > after)
    if not runs:
        return rows
    return rows.unionByName(spark.read.schema(whole).parquet(*[f"{store.rstrip('/')}/_runs/{r.run}" for r in runs]))


def read_batches(spark: SparkSession, store: str, schema: StructType, up_to: int | None = None) -> DataFrame:
    """Rows of all batches, or of those up to number ``up_to``, with the number as ``batch``.

    Of batches that were compacted, only the newest version of each key is left.
    """
    runs = manifest(spark, store)
    rows = _stored_rows(spark, store, schema, runs, runs[-1].up_to if runs else -1)
    return rows if up_to is None else rows.where(F.col(BATCH_COL) <= up_to)


def _newest(rows: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Rows of the newest version of each key, found from the version columns alone, combined before the shuffle."""
    rank = F.struct(*version, BATCH_COL)
    newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max(rank).alias("_newest"))
    return rows.join(newest, F.col(key).eqNullSafe(F.col("_key")) & (rank == F.col("_newest")), "left_semi")


def read_current(spark: SparkSession, store: str, schema: StructType, key: str,
                 version: Sequence[str]) -> DataFrame:
    """Rows of the newest version of each ``key`` (version columns, then batch number)."""
    return _newest(read_batches(spark, store, schema), key, version).drop(BATCH_COL)


def compact(spark: SparkSession, store: str, schema: StructType, key: str, version: Sequence[str], up_to: int) -> None:
    """Merge the batches up to number ``up_to`` that no run stands for yet.

    They must be complete: none of them may be written again with other rows. ``key`` and
    ``version`` are those that the store is read with.
    """
    runs = manifest(spark, store)
    done = runs[-1].up_to if runs else -1
    new = _stored_rows(spark, store, schema, [], done).where(F.col(BATCH_COL) <= up_to)
    rows, merged = new.count(), []
    if not rows:
        return
    while runs and runs[-1].rows <= GROWTH * rows:
        merged.append(runs.pop())
        rows += merged[-1].rows
    if merged:
        new = _stored_rows(spark, store, schema, merged, done).where(F.col(BATCH_COL) <= up_to)
    run = uuid.uuid4().hex
    path = f"{store.rstrip('/')}/_runs/{run}"
    _newest(new, key, version).repartition(-(-rows // FILE_ROWS), key).write.parquet(path)
    kept = spark.read.parquet(path).count()
    generation = 1 + max((r.generation for r in [*runs, *merged]), default=0)
    entries = [(generation, r.run, r.up_to, r.rows) for r in runs] + [(generation, run, up_to, kept)]
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{store.rstrip('/')}/_manifest/of={generation}")
