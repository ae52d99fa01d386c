"""Walking Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Text handled at once by a Python worker. Results never depend on it.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch so that a slice holds about `limit` bytes of `column`, and one row at least.

    Slices are copies: some text functions of Arrow misread a view into a larger array.
    """
    def rows(batch: pa.RecordBatch, start: int, end: int) -> pa.RecordBatch:
        return batch if end - start == len(batch) else batch.take(pa.array(range(start, end)))

    for batch in batches:
        sizes = [len(v.as_buffer()) if v.is_valid else 0 for v in batch.column(column)]
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and held + size > limit:
                yield rows(batch, start, row)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield rows(batch, start, len(batch))
