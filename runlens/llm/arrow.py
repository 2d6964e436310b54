"""Arrow batches between Spark and numpy: texts in, packed columns out."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once.
PORTION = 2 << 20


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in portions of about 2 MB of ``text``, or of one longer text, so that results stay small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(batch):
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + PORTION, "right")))
            yield batch.slice(row, end - row)
            row = end


def give_back() -> None:
    """Return freed memory to the system; allocators otherwise keep it for a worker's next task, while others lack it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def tidy(work: Callable) -> Callable:
    """``work`` (on batches, or on the table of a group) that gives freed memory back when it is done."""
    def then_tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        give_back()

    def run(data):
        done = work(data)
        if not isinstance(done, pa.Table):
            return then_tidy(done)
        give_back()
        return done

    return run


def texts_of(column: pa.Array) -> list[str]:
    """A string column as a list; null counts as empty."""
    return ["" if text is None else text for text in column.to_pylist()]


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers each, without nulls, as the rows of an array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def int_lists(packed: list[bytes]) -> pa.ListArray:
    """Lists of 32-bit integers, each given as its packed little-endian bytes."""
    ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int64)
    values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
    return pa.LargeListArray.from_arrays(pa.array(ends), values).cast(pa.list_(pa.int32()))


def packed_lists(column: pa.Array) -> list[memoryview]:
    """The inverse of ``int_lists``: a view of each list's bytes."""
    column = column.cast(pa.large_list(pa.int32()))
    values = memoryview(np.ascontiguousarray(column.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
    ends = 4 * column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
