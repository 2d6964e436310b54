"""Jobs over a folder of tables, each ``job(spark, root)`` with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import (exact_copies, hard_negatives, mixing, near_copies, near_vectors, packing, quality,
                         secret_scan, source_divergence, token_counts, token_files, url_filter)
from runlens.llm.encoding import tokenizer_path
from runlens.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: A text counts as good from this score on.
GOOD = 0.7
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def held_out() -> Column:
    """A quarter of all documents, told by their ids, from which no label is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_classifier(docs: DataFrame, root: str) -> quality.Classifier:
    """The classifier for ``docs``, its good examples named by the labels table."""
    good = table(docs.sparkSession, root, "labels").where("quality = 1").where(~held_out())
    return quality.train(docs, good, docs.where(~held_out()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality, with a classifier learnt from good examples and unlabelled text."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_classifier(docs, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of every document to token files and read place and checksum of each back from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=1)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the sources of all documents by weight into one and a half times their size."""
    return mixing.plan_mix(table(spark, root, "documents"))


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Name for every document the one that stays of all with the same text."""
    return exact_copies.find_copies(table(spark, root, "documents"))


def near_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share three quarters of their five-word shingles."""
    return near_copies.find_near_copies(table(spark, root, "documents"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings with a cosine of 0.9 or more, one of each group kept."""
    return near_vectors.find_near_vectors(table(spark, root, "embeddings"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge(table(spark, root, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of every document and mark those over 512."""
    counts = token_counts.count_tokens(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Count and place the secrets in every document, scanned through a new ledger."""
    found = secret_scan.find_secrets(table(spark, root, "documents"), fresh_dir(spark, "secret-ledger"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.RULES]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def source_distances(spark: SparkSession, root: str) -> DataFrame:
    """Compare the words of the sources of each language."""
    return source_divergence.divergence(table(spark, root, "documents"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Mine hard negatives for every fiftieth embedding; the label of every seventh is moved on by one of ten."""
    vectors = table(spark, root, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
