"""Exact copies of texts, found by recipes of content-defined chunks.

A text is cut where its content says so: after a given size, at the next end of a
sentence. Equal passages of different documents so give equal chunks. Each distinct
chunk is kept once and named by its digest, and the name is verified: should two
different chunks ever share one, the job stops instead of taking them for equal. A
document is then the ordered list of its chunks' names, and documents with the same list
are copies. Long texts are moved once, as distinct chunks; what is grouped is short.

Everything runs as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.stored import stored

SPACE = r"[\x20\x09-\x0D]+"
#: A chunk has 2048 characters, then runs on to the end of a sentence, but not beyond 8192.
CHUNK = r"(?s).{2048,8192}?[.!?] |.{1,8192}"


def normalised(text: Column) -> Column:
    """White space replaced by single spaces; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def chunks(text: Column) -> Column:
    """The chunks of a text, which joined give it; none for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def name(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def verify_names(texts: DataFrame) -> None:
    """Fail if one name stands for two different chunks of ``texts`` (``text``, normalised)."""
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    shared = distinct.groupBy(name(F.col("chunk")).alias("name")).count().where("count > 1")
    if not shared.isEmpty():
        raise ValueError("two different chunks have the same digest")


def find_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the document that stays of its group of equal texts.

    Texts are equal when they are the same after replacing white space by single spaces.
    Returns ``doc_id``, ``keep_id`` (smallest of the group), ``group_size`` (rows),
    ``kept`` and ``text_sha256`` (of the normalised text). Null counts as empty, and
    empty texts are copies of each other; rows that repeat an id count each and share
    their fate; other columns are ignored.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    verify_names(texts)
    recipes = stored(texts.select("doc_id", F.transform(chunks(F.col("text")), name).alias("recipe"),
                                  F.sha2("text", 256).alias("text_sha256")), "recipes")
    groups = stored(recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "copy-groups")
    return recipes.join(groups, "recipe", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"), "text_sha256")
