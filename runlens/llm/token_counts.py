"""Token counts of whole documents, huge ones in overlapping chunks.

A chunk that begins anywhere in a text may begin inside a word, so its first
token ids can differ from those of the whole text. They agree again from the
first place at which the tokenizer starts a new piece whatever stands before:
white space after another character. Neighbouring chunks overlap; the count
goes over from one to the next at such a place that both of them have. Without
one in the overlap, the overlap doubles until there is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from runlens.llm.arrow import texts_of
from runlens.llm.encoding import Encoder, encoder

CHUNK = 200_000
OVERLAP = 1_000


def _starts(units: list[str], at: int) -> list[int]:
    """Where each unit begins in the text; the first of a chunk may be cut and isn't proven."""
    return list(accumulate(map(len, units), initial=at))[:-1]


def count_in_chunks(tokens: Encoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, holding the units of two chunks at most."""
    total, begin, end = 0, 0, chunk
    units = tokens.split(text[:chunk])
    while end < len(text):
        starts, width = _starts(units, begin), overlap
        while True:
            again = max(begin, end - width)
            following = tokens.split(text[again:end + chunk])
            places = _starts(following, again)
            common = set(starts[1:]).intersection(places[1:])
            if common or again == begin:
                break
            width *= 2
        if common:
            splice = min(common)
            total += len(tokens.ids_of([units[:starts.index(splice)]])[0]) // 4
            units, begin = following[places.index(splice):], splice
        else:  # one unbroken run from the beginning: the chunk grows
            units = following
        end += chunk
    return total + len(tokens.ids_of([units])[0]) // 4


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of its file. A null text counts as empty and has
    no tokens; repeated rows are counted each; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for batch in batches:
            texts = texts_of(batch.column("text"))
            short = tokens.encode([t for t in texts if len(t) <= chunk])
            counts = [len(next(short)) // 4 if len(t) <= chunk else count_in_chunks(tokens, t, chunk, overlap)
                      for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
