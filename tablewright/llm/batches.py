"""Arrow batches for operators that work on whole texts with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that an operator works on at once in a task; a longer text is worked on by itself.
BYTES_AT_ONCE = 2_000_000


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings laid end to end, and where each string begins and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def in_parts(batches: Iterator[pa.RecordBatch], column: str = "text",
             most_bytes: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded text; a null text becomes an empty one."""
    for batch in batches:
        batch = batch.set_column(batch.schema.get_field_index(column), column, batch.column(column).fill_null(""))
        offsets = text_buffer(batch.column(column))[1] if len(batch) else [0]
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
