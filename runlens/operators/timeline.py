"""What came before each row of a contact's history, for contacts of any size.

A ranking window over a contact would put its whole history in one task, and one contact may
have a third of all rows. So windows cover one day of a contact at most. What earlier days
carry over comes from a table with one row for each contact and day, filled map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.dates import utc_day


def greatest_before(rows: DataFrame, key: str, at: str, order: Sequence[str], value: Column, out: str,
                    with_itself: bool = True) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the rows of the same ``key`` up to each row in ``order``.

    ``order`` begins with the timestamp ``at`` or something that grows with it, and ``value`` must not
    decrease in that order where it isn't null. So it is the last value so far, null if there is none. ``with_itself``
    tells whether the row's own value counts. Rows without a key or a time are dropped.
    """
    dated = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).withColumns({"_day": utc_day(at), "_value": value})
    of_day = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if with_itself else -1)
    earlier = Window.partitionBy("_key").orderBy("_on").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_on")).agg(F.max("_value").alias("_last")).select(
        "_key", "_on", F.max("_last").over(earlier).alias("_carried"))
    found = dated.withColumn(out, F.max("_value").over(of_day))
    return found.join(days, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_on"))).withColumn(
        out, F.coalesce(out, "_carried")).drop("_day", "_value", "_key", "_on", "_carried")
