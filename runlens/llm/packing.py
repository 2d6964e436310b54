"""Harmonic packing of documents into training sequences.

Lengths are classed by the reciprocal of the capacity: class k holds pieces of more
than capacity/(k+1) and at most capacity/k tokens, and a sequence of class k takes
exactly k of them. Documents are cut so that most pieces have the greatest length
of their class, and only a short tail is left as it falls. Each task packs its own
rows as they pass, without a shuffle, holding one unfinished sequence for each class.
At its end the pieces of unfinished sequences, a bounded number, are put
together first-fit, longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from runlens.llm.arrow import int_lists, portions, texts_of, tidy
from runlens.llm.encoding import encoder

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]


def cuts(length: int, capacity: int, classes: int) -> list[int]:
    """Lengths of the pieces of a document: full classes up to ``classes``, then the tail."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        per_sequence = -(-capacity // rest)
        piece = capacity // per_sequence if per_sequence <= classes else rest
        piece = min(piece, rest)
        pieces.append(piece)
        rest -= piece
    return pieces


def first_fit(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Sequences of the pieces (their third field is the length), longest first."""
    sequences: list[list[tuple]] = []
    room: list[int] = []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        i = next((i for i, left in enumerate(room) if left >= piece[2]), len(room))
        if i == len(room):
            sequences.append([])
            room.append(capacity)
        sequences[i].append(piece)
        room[i] -= piece[2]
    return sequences


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, classes: int = 16,
         with_ids: bool = False) -> DataFrame:
    """One row for each piece of each document of ``docs`` (``doc_id``, ``text``).

    ``start`` and ``length`` place the piece in its document of ``doc_tokens`` ids,
    the end id included; ``sequence_id`` and ``offset`` place it in its sequence;
    ``ids_crc32`` is its checksum and, if asked for, ``ids`` its ids. A null text
    counts as empty and gives the end id alone; repeated rows are packed each;
    other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = encoder(tokenizer), TaskContext.get().partitionId() << 32
        unfinished: dict[int, list[tuple]] = {}

        def rows(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    out.append((*piece[:5], number, offset, *piece[5:]))
                    offset += piece[2]
                number += 1
            columns = list(zip(*out)) or [()] * (8 if with_ids else 7)
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]] + [int_lists(list(c)) for c in columns[7:]]
            return pa.RecordBatch.from_arrays(arrays, COLUMNS + ["ids"] * with_ids)

        for batch in portions(batches):
            done = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(texts_of(batch.column("text")))):
                ids += end
                start, size = 0, len(ids) // 4
                for length in cuts(size, capacity, classes):
                    part = ids[4 * start:4 * (start + length)]
                    same = unfinished.setdefault(capacity // length, [])
                    same.append((doc, start, length, zlib.crc32(part), size, *[part] * with_ids))
                    if len(same) == capacity // length:
                        done.append(unfinished.pop(capacity // length))
                    start += length
            yield rows(done)
        yield rows(first_fit([p for same in unfinished.values() for p in same], capacity))

    return docs.select("doc_id", "text").mapInArrow(tidy(run), SCHEMA + ", ids array<int>" * with_ids)
