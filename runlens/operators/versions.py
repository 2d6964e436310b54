"""Reducing repeated fetches of a record to its current version.

Landed exports hold every fetched version of a run, contact or message, plus
exact repeats. The current version of a key is the one with the greatest
(modified_on, fetched_on).

This is written as an aggregation, not a ranking window: ``max_by`` is
combined map-side, so a key with millions of versions is reduced inside each
input partition before the shuffle instead of landing whole on one task. The
result is hash-partitioned on the key, which later per-key steps reuse without
another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from runlens.functions.dates import ts

DEFAULT_ORDER = ("modified_on", "fetched_on")


def version_order(order: Sequence[str] = DEFAULT_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in order])


def tie_breakers(df: DataFrame, skip: Sequence[str]) -> list[Column]:
    """Columns that order two versions with equal version columns, in schema order.

    Scalars compare as they are, struct fields one by one, arrays and maps by
    size; nulls are lowest. Two versions that still tie are exact repeats as
    far as the exports can tell.
    """
    out: list[Column] = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StructType):
            out.extend(c.getField(sub.name) for sub in field.dataType.fields
                       if not isinstance(sub.dataType, (StructType, ArrayType, MapType)))
        elif isinstance(field.dataType, (ArrayType, MapType)):
            out.append(F.size(c))
        else:
            out.append(c)
    return out


def latest_versions(df: DataFrame, key: str, order: Sequence[str] = DEFAULT_ORDER,
                    columns: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` columns.

    Only ``columns`` (names or named expressions; all by default) of it go through the
    shuffle and are returned after the key, so a caller that needs few should say so.

    Versions that tie on ``order`` are ordered by :func:`tie_breakers`, so the
    choice never depends on how rows are partitioned.
    """
    rest = [c for c in df.columns if c != key] if columns is None else columns
    ranking = F.struct(*[F.col(c) for c in order], *tie_breakers(df, [key, *order]))
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*rest), ranking).alias("_latest"))
    # Keep the grouping column itself so its hash partitioning stays visible downstream.
    return latest.select(F.col(key), "_latest.*")


def latest_in_range(df: DataFrame, key: str, after: str | None = None, before: str | None = None,
                    columns: Sequence[str | Column] | None = None) -> DataFrame:
    """The latest version of each ``key``, if ``after <= modified_on < before``; a missing bound sets no limit.

    A version from before the range can't be the latest of a record that belongs to it, so the
    lower bound reaches the scan. The upper one can't: a later version takes the record out.
    ``columns``, if given, include ``modified_on``.
    """
    if after is not None:
        df = df.where(F.col("modified_on") >= ts(after))
    latest = latest_versions(df, key, columns=columns)
    return latest if before is None else latest.where(F.col("modified_on") < ts(before))


def comparable(df: DataFrame) -> DataFrame:
    """``df`` with map columns as sorted entry arrays, so rows can be compared and de-duplicated."""
    return df.select(*[
        F.array_sort(F.map_entries(F.col(f.name))).alias(f.name) if isinstance(f.dataType, MapType)
        else F.col(f.name) for f in df.schema.fields])


def version_counts(df: DataFrame, key: str) -> DataFrame:
    """Number of distinct versions per key, exact repeats counted once.

    Both steps combine map-side: exact repeats collapse before the first
    shuffle and counts before the second, so a hot key is never gathered whole.
    """
    return comparable(df).distinct().groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("n_versions"))
