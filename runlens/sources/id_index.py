"""Which loads of a history may hold an id: a Bloom filter for each load, as a Parquet table.

A filter is a table of 64-bit words. An id's hash names its word and some bits of it, so a
look-up is a join on the word, distributed like any other. The number of words
is a power of two of a quarter to half of the load's ids, which gives about one false hit
in a thousand. A hit says that the load is worth reading, not that it holds the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import path_exists

INDEX_SCHEMA = "words long, word long, bits long"
#: Bits that each id sets in its word.
BITS = 8


def _word(key: Column, words: Column) -> Column:
    return F.pmod(F.xxhash64(key), words)


def _bits(key: Column) -> Column:
    """A mask with up to ``BITS`` bits, six bits of a second hash telling each."""
    spread = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        bit = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def write_id_index(ids: DataFrame, key: str, index: str, load: int, expected: int) -> None:
    """Write the filter of one load's ``ids``, about ``expected`` different ones; a retry overwrites it."""
    words = F.lit(1 << (expected // 4).bit_length()).cast("long")
    filled = ids.where(F.col(key).isNotNull()).groupBy(_word(F.col(key), words).alias("word")).agg(
        F.bit_or(_bits(F.col(key))).alias("bits"))
    filled.select(words.alias("words"), "word", "bits").write.mode("overwrite").parquet(f"{index}/load={load}")


def loads_that_may_hold(spark: SparkSession, ids: DataFrame, key: str, index: str, before: int) -> DataFrame:
    """``ids`` with each ``load`` before number ``before`` whose filter has them."""
    if not path_exists(spark, index):
        return ids.withColumn("load", F.lit(None).cast("long")).limit(0)
    filters = spark.read.schema(f"{INDEX_SCHEMA}, load long").parquet(index).where(F.col("load") < before)
    # Filters have some forty sizes at most, so an id looks up as many words, however many loads there are.
    sizes = [r.words for r in filters.select("words").distinct().collect()]
    asked = ids.select("*", F.explode(F.array(*map(F.lit, sizes)).cast("array<long>")).alias("words"))
    asked = asked.withColumns({"word": _word(F.col(key), F.col("words")), "_bits": _bits(F.col(key))})
    return asked.join(filters, ["words", "word"]).where(F.col("bits").bitwiseAND(F.col("_bits")) == F.col("_bits")).select(
        *ids.columns, "load")
