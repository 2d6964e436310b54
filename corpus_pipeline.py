"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that the one before kept and the folder
of the tables, and returns a DataFrame that is written before the next one reads it.
All but the last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import exact_copies, mixing, near_copies, packing, quality
from runlens.llm.encoding import tokenizer_path
from runlens.llm.queries import GOOD, quality_classifier, table
from runlens.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality_classifier(docs, sf_dir), GOOD)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of all with the same text, also where an id has several texts or a row repeats.

    Rows without an id are kept, as nothing tells them apart.
    """
    key = ["doc_id", "text_sha256"]
    rows = docs.select(F.struct("*").alias("document"), "doc_id",
                       F.sha2(exact_copies.normalised(F.col("text")), 256).alias("text_sha256"))
    copies = stored(exact_copies.find_copies(docs).where("group_size > 1").groupBy(*key).agg(
        F.first("kept").alias("kept"), F.count("*").alias("times")).where("times > 1 or not kept"), "text-copies")
    repeated = stored(copies.where("kept").select(key), "repeated-rows")
    once = rows.join(repeated, key, "left_semi").dropDuplicates(key)
    # The list of copies grows with the documents, so it is never broadcast.
    return rows.join(copies.hint("merge"), key, "left_anti").unionByName(once).select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; an id may have several texts."""
    row = F.xxhash64("doc_id", "text").alias("row")
    found = near_copies.find_near_copies(docs.select(row.alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    groups = found.groupBy("component_id").count().where("count > 1").select("component_id")
    members = stored(found.join(groups, "component_id").join(docs.select(row, "doc_id"), "row"), "near-copies")
    kept = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row"))["row"].alias("row"))
    copies = members.select("row").join(kept, "row", "left_anti").distinct()
    return docs.select(F.struct("*").alias("document"), row).join(copies, "row", "left_anti").select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source, some twice, until it has its share of the mix."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of the mix into training sequences."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("near-duplicate join", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
