"""Secrets in texts, scanned once for each distinct text and version of a rule.

Every text is named by its digest, so copies and earlier versions of a document that come
back are one blob. A ledger remembers which rules each blob was scanned with and what they
found. A load scans only the pairs of blob and rule that the ledger lacks, appends them to
it, and findings are joined back to all rows with that text. A rule whose pattern or length
changes is a new version, so the next load scans all blobs with it, and with it alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.arrow import texts_of
from runlens.session import path_exists

LEDGER = "blob binary, rules array<string>, spans array<struct<rule: string, start: long, end: long>>, load long"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if their ``group`` has ``least`` characters or more."""

    pattern: str
    least: int
    group: int = 0

    @cached_property
    def version(self) -> str:
        return hashlib.sha256(f"{self.pattern} {self.least} {self.group}".encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Leftmost matches that don't overlap, as code points, the end exclusive."""
        for match in re.finditer(self.pattern, text):
            if match.end(self.group) - match.start(self.group) >= self.least:
                yield match.span()


#: Values assigned to telling names, access key ids and long hexadecimal keys. The names' first letters are only a
#: look-ahead that makes the search twice as fast.
RULES = {
    "assign": Rule(r"""(?ai:(?=[past])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6, 2),
    "access": Rule("AKIA[A-Z0-9]+", 20),
    "hex": Rule("[0-9a-f]{24,}", 24),
}


def blob(text: Column) -> Column:
    """The name of a text: the digest of its content; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger)


def update_ledger(docs: DataFrame, ledger: str, rules: Mapping[str, Rule] = RULES, load: int | None = None) -> int:
    """Scan the texts of ``docs`` with the ``rules`` that the ledger doesn't have for them; return the load's number.

    Each load has a folder of its own, so repeating a load that stopped, by its number,
    replaces what it left. The first load makes the ledger.
    """
    spark = docs.sparkSession
    earlier = read_ledger(spark, ledger)
    if load is None:
        last = earlier.agg(F.max("load")).first()[0]
        load = 0 if last is None else last + 1
    versions = {rule.version: rule for rule in rules.values()}
    known = earlier.where(F.col("load") < load).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
    texts = docs.select(blob(F.col("text")).alias("blob"), "text").groupBy("blob").agg(F.any_value("text").alias("text"))
    missing = F.array_except(F.array(*map(F.lit, versions)), F.coalesce("known", F.array().cast("array<string>")))
    unseen = texts.join(known, "blob", "left").select("blob", "text", missing.alias("rules")).where(F.size("rules") > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column("rules")
            found = [[{"rule": version, "start": start, "end": end} for version in wanted
                      for start, end in versions[version].spans(text)]
                     for text, wanted in zip(texts_of(batch.column("text")), asked.to_pylist())]
            spans = pa.array(found, pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("blob"), asked, spans], ["blob", "rules", "spans"])

    scanned = unseen.mapInArrow(scan, LEDGER.rsplit(", ", 1)[0])
    scanned.write.mode("overwrite").parquet(f"{ledger}/load={load}")
    return load


def findings(docs: DataFrame, ledger: str, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: what the ledger has of its text for the present ``rules``.

    ``spans`` holds structs of ``start``, ``place`` (of the rule in ``rules``), ``end`` and ``kind``
    in that order, and is empty if nothing was found or the text was never scanned.
    """
    named = F.create_map(*[F.lit(x) for place, (kind, rule) in enumerate(rules.items()) for x in (rule.version, f"{place}:{kind}")])
    known = read_ledger(docs.sparkSession, ledger).select("blob", F.explode("spans").alias("s")).withColumn(
        "name", F.try_element_at(named, F.col("s.rule"))).where("name IS NOT NULL")
    spans = known.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
        "s.start", F.split_part("name", F.lit(":"), F.lit(1)).cast("int").alias("place"), "s.end",
        F.split_part("name", F.lit(":"), F.lit(2)).alias("kind")))).alias("spans"))
    none = F.array().cast("array<struct<start: long, place: int, end: long, kind: string>>")
    return docs.select("doc_id", blob(F.col("text")).alias("blob")).join(spans, "blob", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans"))


def find_secrets(docs: DataFrame, ledger: str, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Scan what is new in ``docs`` (``doc_id``, ``text``) and return the findings in every row.

    A null text counts as empty and has none; rows that repeat an id or a text have findings
    each; other columns are ignored. An empty table gives no rows.
    """
    update_ledger(docs, ledger, rules)
    return findings(docs, ledger, rules)
