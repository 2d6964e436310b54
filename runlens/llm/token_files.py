"""Token ids in Parquet files for training jobs that read some documents or some columns.

One row is one document: ``doc_id``, ``part`` (number of its file, ascending with
``doc_id``), ``offset`` (tokens before it in its file), ``n_tokens`` and ``ids``.
Ids are dictionary-encoded (two bytes or less each for vocabularies of up to 65,536),
the ascending numbers delta-encoded. Row groups and pages are small, and the page
index lets a reader that filters on ``doc_id`` skip the other pages, and one that
needs no ids skip that column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.arrow import int_lists, packed_lists, portions, texts_of
from runlens.llm.encoding import encoder

SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text of ``docs`` (``doc_id``, ``text``), each followed by ``end_id``, to ``path``.

    A null text counts as empty and gives the end id alone; repeated rows stay;
    other columns are ignored. An empty table gives a folder without documents.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in portions(batches):
            ids = [x + end for x in tokens.encode(texts_of(batch.column("text")))]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            offsets = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(offsets),
                 pa.array(counts), int_lists(ids)], ["doc_id", "part", "offset", "n_tokens", "ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path`` with ``start``, the number of ids before each in all files."""
    files = spark.read.schema(SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row for each file, so it is broadcast and the ids stay where they are.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return files.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("offset")).alias("start"),
                                             "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit integers."""
    others = [c for c in tokens.columns if c != "ids"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = [zlib.crc32(x) for x in packed_lists(batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(crc, pa.int64())],
                                             [*others, "ids_crc32"])

    kept = ", ".join(f"{c} {t}" for c, t in tokens.dtypes if c != "ids")
    return tokens.mapInArrow(sums, f"{kept}, ids_crc32 long")
